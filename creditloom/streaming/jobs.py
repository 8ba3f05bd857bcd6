"""Streaming jobs that reuse the batch operators, so their results match the batch jobs.

Each job processes all available input and returns its output table. Rerunning with the same
``output_dir`` resumes from the checkpoint; setting ``every`` keeps the job running at that trigger
interval. Running aggregates are persisted in tables rather than in watermarked state, so late data
is never dropped and executors hold no state between micro-batches.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.times import utc_date
from creditloom.models.store import load_serving_model
from creditloom.operators import customers, profiles, scoring
from creditloom.sources.outputs import OutputFolder
from creditloom.sources.requests import parse_records
from creditloom.sources.schemas import (
    CORE_COLUMNS,
    PROFILE_REQUESTS,
    SCORE_REQUESTS,
    TRANSACTIONS,
)
from creditloom.sources.storage import require_path
from creditloom.streaming import state
from creditloom.streaming.runner import (
    MAX_BATCH_BYTES,
    append_batch,
    rate_limited_reader,
    read_appended_batches,
    read_stream,
    run_stream,
)

_REQUEST_KEYS = ("request_id", "received_at")


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    champion_dir: str | None = None,
    every: str | None = None,
    max_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Score incoming JSON applications and quarantine rejected ones with their errors."""
    model = load_serving_model(spark, data_dir, champion_dir)
    requests_df = read_stream(spark, data_dir, SCORE_REQUESTS, max_bytes=max_bytes)
    output = OutputFolder.for_job(spark, "stream_score_requests", output_dir)
    columns = (*_REQUEST_KEYS, *scoring.PREDICTION_COLUMNS)
    predictions_df = scoring.predict_records(parse_records(requests_df), model)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            rejected_df = batch_df.filter(F.col("status") == scoring.REJECTED)
            quarantine_df = rejected_df.select(*_REQUEST_KEYS, "faults", "body")
            append_batch(batch_df.select(*columns), output, "predictions", batch_id)
            append_batch(quarantine_df, output, "quarantine", batch_id)
        finally:
            batch_df.unpersist()

    run_stream(
        predictions_df.select(*columns, "faults", scoring.quarantine_body()),
        process_batch,
        output,
        every,
    )
    return read_appended_batches(
        output, "predictions", predictions_df.select(*columns).schema
    )


def stream_assess_profiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    champion_dir: str | None = None,
    every: str | None = None,
    max_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Score and price incoming profile requests and quarantine invalid ones with their errors."""
    model = load_serving_model(spark, data_dir, champion_dir)
    requests_df = read_stream(spark, data_dir, PROFILE_REQUESTS, max_bytes=max_bytes)
    output = OutputFolder.for_job(spark, "stream_assess_profiles", output_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(profiles.assess(batch_df, model), output, "decisions", batch_id)
        append_batch(
            profiles.filter_invalid_profiles(batch_df), output, "quarantine", batch_id
        )

    run_stream(requests_df, process_batch, output, every)
    return read_appended_batches(
        output, "decisions", profiles.assess(requests_df, model).schema
    )


def stream_assess_form_files(
    spark: SparkSession,
    data_dir: str,
    forms_dir: str,
    output_dir: str | None = None,
    champion_dir: str | None = None,
    every: str | None = None,
    max_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Validate and price profile requests from JSON Lines files; return each line's outcome."""
    model = load_serving_model(spark, data_dir, champion_dir)
    lines_df = (
        rate_limited_reader(spark, max_bytes)
        .text(require_path(spark, forms_dir))
        .toDF("line")
    )
    output = OutputFolder.for_job(spark, "stream_assess_form_files", output_dir)
    outcomes_df = profiles.assess_json_lines(lines_df, model)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stored_df = append_batch(batch_df, output, "outcomes", batch_id)
        for table_name, df in zip(
            ("decisions", "quarantine"), profiles.split_outcomes(stored_df)
        ):
            append_batch(df, output, table_name, batch_id)

    run_stream(outcomes_df, process_batch, output, every)
    return read_appended_batches(output, "outcomes", outcomes_df.schema).drop("line")


def stream_latest_decisions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    champion_dir: str | None = None,
    every: str | None = None,
    max_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Upsert the latest decision for each non-null customer ID.

    An older request that arrives late only increments ``request_count``.
    """
    model = load_serving_model(spark, data_dir, champion_dir)
    requests_df = read_stream(spark, data_dir, PROFILE_REQUESTS, max_bytes=max_bytes)
    decisions_df = profiles.assess(
        requests_df.filter(F.isnotnull("customer_id")), model, keep=_REQUEST_KEYS
    )
    counted_df = decisions_df.withColumn("request_count", F.lit(1))
    output = OutputFolder.for_job(spark, "stream_latest_decisions", output_dir)
    table = state.latest_decisions_table(spark, output.root)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(batch_id, state.newest_decisions(batch_df))

    run_stream(counted_df, process_batch, output, every)
    return table.read()


def stream_daily_decisions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    champion_dir: str | None = None,
    every: str | None = None,
    max_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Aggregate request counts, offered credit and expected loss by day and risk category.

    Invalid requests are counted under the ``Rejected`` category.
    """
    model = load_serving_model(spark, data_dir, champion_dir)
    requests_df = read_stream(spark, data_dir, PROFILE_REQUESTS, max_bytes=max_bytes)
    output = OutputFolder.for_job(spark, "stream_daily_decisions", output_dir)
    table = state.daily_totals_table(spark, output.root)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        decisions_df = profiles.assess(batch_df, model, keep=["received_at"])
        invalid_df = profiles.filter_invalid_profiles(batch_df)
        rejected_df = invalid_df.select(
            "received_at", F.lit("Rejected").alias("category")
        )
        per_request_df = decisions_df.unionByName(
            rejected_df, allowMissingColumns=True
        ).select(
            utc_date(F.col("received_at")).alias("received_date"),
            "category",
            F.lit(1).alias("request_count"),
            F.col("credit_limit").alias("total_limit"),
            F.col("expected_loss").alias("total_expected_loss"),
            F.col("risk_score").alias("total_risk_score"),
        )
        table.merge(batch_id, state.add_up_days(per_request_df))

    run_stream(requests_df, process_batch, output, every)
    return state.read_daily_decisions(spark, output.root)


def stream_customer_rfm(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    max_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Update each customer's recency, frequency and monetary value as transactions arrive."""
    transactions_df = read_stream(
        spark, data_dir, TRANSACTIONS, CORE_COLUMNS, max_bytes
    )
    output = OutputFolder.for_job(spark, "stream_customer_rfm", output_dir)
    table = state.activity_table(spark, output.root)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(batch_id, customers.summarize_activity(batch_df))

    run_stream(transactions_df, process_batch, output, every)
    return state.read_current_rfm(spark, output.root)
