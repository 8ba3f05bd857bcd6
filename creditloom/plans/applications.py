"""Validating, scoring and pricing credit applications.

Scoring uses the serving model in ``data_dir``, or the champion model saved in ``champion_dir``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.execution import checkpoint_to_storage, ensure_min_partitions
from creditloom.functions.features import DERIVED_FEATURES, MODEL_FEATURES
from creditloom.models.store import load_serving_model
from creditloom.operators import profiles, scoring
from creditloom.operators.customers import with_derived_features
from creditloom.operators.lookups import lookup_join
from creditloom.operators.scoring import PREDICTION_COLUMNS, REJECTED
from creditloom.plans.inputs import score_requests
from creditloom.sources import requests
from creditloom.sources.outputs import OutputFolder
from creditloom.sources.schemas import BATCH_REQUESTS, PROFILE_REQUESTS
from creditloom.sources.storage import require_path
from creditloom.sources.tables import read_table


def validate_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per validation error in the JSON applications, for the sender to fix."""
    records = requests.parse_records(score_requests(spark, data_dir))
    return records.select("request_id", F.inline("faults"))


def complete_request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid application's unscaled features and count of supplied derived features."""
    supplied_count = F.size(F.array_compact(F.array(*DERIVED_FEATURES)))
    records = requests.valid_records(score_requests(spark, data_dir))
    return with_derived_features(
        records.withColumn("supplied_count", supplied_count)
    ).select("request_id", "customer_id", *MODEL_FEATURES, "supplied_count")


def score_single_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    champion_dir: str | None = None,
) -> DataFrame:
    """Score each JSON application and quarantine rejected ones with their body and errors."""
    model = load_serving_model(spark, data_dir, champion_dir)
    scored_df = scoring.predict_records(
        requests.parse_records(score_requests(spark, data_dir)), model
    )
    outcomes = _materialize_outcomes(scored_df, "request_id")
    return OutputFolder.for_job(
        spark, "score_single_requests", output_dir
    ).with_quarantine(
        "predictions",
        outcomes.select("request_id", *PREDICTION_COLUMNS),
        outcomes.filter(F.col("status") == REJECTED).select(
            "request_id", "faults", "body"
        ),
    )


def score_batch_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    champion_dir: str | None = None,
) -> DataFrame:
    """Score the records of each JSON batch and compute per-batch totals.

    Invalid records are quarantined without failing the rest of their batch.
    """
    model = load_serving_model(spark, data_dir, champion_dir)
    keys = ("batch_id", "item_no")
    records = requests.parse_batches(read_table(spark, data_dir, BATCH_REQUESTS))
    scored_df = scoring.predict_records(records, model)
    status = F.coalesce("batch_problem", "status")
    outcomes = _materialize_outcomes(scored_df.withColumn("status", status), *keys)

    output = OutputFolder.for_job(spark, "score_batch_requests", output_dir)
    totals = output.parquet("batch_totals", scoring.batch_totals(outcomes))
    return output.with_quarantine(
        "predictions",
        lookup_join(outcomes.select(*keys, *PREDICTION_COLUMNS), totals, "batch_id"),
        outcomes.filter(F.col("status").isin(REJECTED, requests.UNREADABLE)).select(
            *keys, "status", "faults", "body"
        ),
    )


def validate_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per missing or out-of-range field in the profile requests."""
    invalid_df = profiles.filter_invalid_profiles(
        read_table(spark, data_dir, PROFILE_REQUESTS)
    )
    return invalid_df.select("request_id", "customer_id", F.inline("faults")).select(
        "request_id", "field_name", "customer_id", "problem", "given_value"
    )


def assess_profiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    champion_dir: str | None = None,
) -> DataFrame:
    """Compute a credit limit and interest rate for each valid profile request.

    Invalid requests are quarantined with their validation errors.
    """
    model = load_serving_model(spark, data_dir, champion_dir)
    profiles_df = read_table(spark, data_dir, PROFILE_REQUESTS)
    return OutputFolder.for_job(spark, "assess_profiles", output_dir).with_quarantine(
        "decisions",
        profiles.assess(profiles_df, model),
        profiles.filter_invalid_profiles(profiles_df),
    )


def assess_form_files(
    spark: SparkSession,
    data_dir: str,
    forms_dir: str,
    output_dir: str | None = None,
    champion_dir: str | None = None,
) -> DataFrame:
    """Validate and price profile requests from JSON Lines files, and return each line's outcome.

    Rejected and malformed lines are quarantined with their raw text and validation errors.
    """
    model = load_serving_model(spark, data_dir, champion_dir)
    lines = spark.read.text(require_path(spark, forms_dir)).toDF("line")
    outcomes = checkpoint_to_storage(
        profiles.assess_json_lines(ensure_min_partitions(lines), model)
    )
    output = OutputFolder.for_job(spark, "assess_form_files", output_dir)
    output.with_quarantine("decisions", *profiles.split_outcomes(outcomes))
    return outcomes.drop("line")


def decision_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    champion_dir: str | None = None,
) -> DataFrame:
    """Publish profile decisions as display text, flagging where the displayed risk band differs."""
    model = load_serving_model(spark, data_dir, champion_dir)
    decisions = profiles.assess(read_table(spark, data_dir, PROFILE_REQUESTS), model)
    report = checkpoint_to_storage(
        scoring.format_for_display(decisions, keep=["request_id", "customer_id"])
    )
    OutputFolder.for_job(spark, "decision_report", output_dir).csv(
        decision_report=report
    )
    return report


def _materialize_outcomes(scored_df: DataFrame, *keys: str) -> DataFrame:
    """Checkpoint the scored records so that parsing and scoring run once for all outputs.

    Request bodies are kept only for records that will be quarantined.
    """
    return checkpoint_to_storage(
        scored_df.select(
            *keys, *PREDICTION_COLUMNS, "faults", scoring.quarantine_body()
        )
    )
