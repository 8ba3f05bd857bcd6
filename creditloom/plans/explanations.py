"""Jobs that explain model predictions with SHAP values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.errors import MissingInputError
from creditloom.execution import (
    checkpoint_to_storage,
    create_local_dataframe,
    ensure_min_partitions,
)
from creditloom.functions.credit import STANDARD_POLICY
from creditloom.models.learners import FOREST_DEPTH, default_learners
from creditloom.models.risk_model import BOOSTING, RiskModel
from creditloom.models.store import load_model, load_serving_model
from creditloom.operators import explanations, training
from creditloom.operators.explanations import SHAP_COLUMNS
from creditloom.operators.sampling import TEST, sample_rows
from creditloom.operators.scoring import with_probability
from creditloom.operators.training import ROWS_PER_TASK
from creditloom.plans.inputs import (
    customer_features,
    load_request_features,
    load_training_set,
)
from creditloom.sources.outputs import OutputFolder
from creditloom.sources.schemas import RISK_LABELS
from creditloom.sources.tables import read_table

HOLDOUT_SAMPLE_SIZE = 200
_CHAMPION_EXPLANATION = (
    "model_name string, shap_unit string, customer_id string, is_high_risk int, "
    "risk_probability double, feature string, input_value double, shap_value double, "
    "base_value double"
)


def forest_shap_values(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute exact per-customer SHAP values (probability scale) for the saved random forest."""
    shap_df = _explain_customers(spark, data_dir, load_model(spark, data_dir, "forest"))
    output = OutputFolder.for_job(spark, "forest_shap_values", output_dir)
    return output.parquet(
        "explanations", explanations.explode_shap_values(shap_df, ["customer_id"])
    )


def boosting_shap_values(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute exact per-customer SHAP values (log-odds scale) for the saved boosting model."""
    shap_df = _explain_customers(
        spark, data_dir, load_model(spark, data_dir, "boosting")
    )
    output = OutputFolder.for_job(spark, "boosting_shap_values", output_dir)
    return output.parquet(
        "explanations", explanations.explode_shap_values(shap_df, ["customer_id"])
    )


def logistic_shap_values(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute per-customer SHAP values (probability scale) for the saved logistic model.

    The values are relative to a background sample of 20 customers.
    """
    shap_df = _explain_customers(
        spark, data_dir, load_model(spark, data_dir, "logistic")
    )
    exploded_df = explanations.explode_shap_values(
        shap_df, ["customer_id", "in_background"]
    ).select(
        "customer_id",
        "feature",
        "input_value",
        "in_background",
        "shap_value",
        "base_value",
    )
    output = OutputFolder.for_job(spark, "logistic_shap_values", output_dir)
    return output.parquet("explanations", exploded_df)


def shap_summary(
    spark: SparkSession, data_dir: str, champion_dir: str | None = None
) -> DataFrame:
    """Rank features by SHAP importance across all customers."""
    model = load_serving_model(spark, data_dir, champion_dir)
    return explanations.summarize_shap_values(
        _explain_customers(spark, data_dir, model)
    )


def shap_dependence(
    spark: SparkSession, data_dir: str, champion_dir: str | None = None
) -> DataFrame:
    """Compute SHAP dependence data (feature effect by feature value) across all customers."""
    model = load_serving_model(spark, data_dir, champion_dir)
    return explanations.dependence(
        ensure_min_partitions(customer_features(spark, data_dir)), model
    )


def shap_waterfall(
    spark: SparkSession, data_dir: str, champion_dir: str | None = None
) -> DataFrame:
    """Build a ten-step SHAP waterfall for each customer, largest contribution first."""
    model = load_serving_model(spark, data_dir, champion_dir)
    return explanations.waterfall(
        _explain_customers(spark, data_dir, model), ["customer_id"]
    )


def request_risk_reasons(
    spark: SparkSession, data_dir: str, champion_dir: str | None = None
) -> DataFrame:
    """Return up to three top risk reasons for each application flagged as high risk."""
    model = load_serving_model(spark, data_dir, champion_dir)
    scored_df = with_probability(load_request_features(spark, data_dir), model)
    high_risk_df = scored_df.filter(
        STANDARD_POLICY.is_high_risk(F.col("risk_probability"))
    )
    shap_df = explanations.explain(
        high_risk_df, model, population=scored_df, key="request_id"
    )
    key_cols = ("request_id", "customer_id", "risk_probability")
    return explanations.risk_reasons(shap_df, model, key_cols).select(
        "request_id",
        "reason_no",
        *key_cols[1:],
        "feature",
        "feature_value",
        "shap_value",
    )


def explain_holdout_sample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    champion_dir: str | None = None,
    labels_dir: str | None = None,
) -> DataFrame:
    """Explain a deterministic sample of holdout customers and write a model audit report.

    The report contains the SHAP values, the feature ranking, and waterfalls for the highest-risk
    and lowest-risk customers in the sample.
    """
    model = load_serving_model(spark, data_dir, champion_dir)
    if not model.scaler_mean:
        raise MissingInputError(f"Model {model.name} has no scaler.")
    labels_df = read_table(spark, labels_dir or data_dir, RISK_LABELS)
    holdout_df = training.split_customers(
        customer_features(spark, data_dir), labels_df
    ).side(TEST)
    sample_df = with_probability(
        sample_rows(holdout_df, "customer_id", HOLDOUT_SAMPLE_SIZE), model
    )
    shap_df = checkpoint_to_storage(explanations.explain(sample_df, model))

    extreme_ids = dict(
        explanations.extreme_customers(shap_df).drop("risk_probability").collect()
    )
    flags = {
        f"is_{extreme}": F.col("customer_id") == extreme_ids.get(extreme)
        for extreme in ("highest", "lowest")
    }
    flagged_df = shap_df.withColumns(flags)
    exploded_df = explanations.explode_shap_values(
        flagged_df, ["draw_no", "customer_id", "risk_probability", *flags]
    ).select(
        "draw_no",
        "feature",
        "customer_id",
        *SHAP_COLUMNS[1:],
        "risk_probability",
        *flags,
    )
    extremes_df = flagged_df.filter(F.col("is_highest") | F.col("is_lowest"))
    OutputFolder.for_job(spark, "explain_holdout_sample", output_dir).csv(
        explanations=exploded_df,
        feature_ranking=explanations.summarize_shap_values(shap_df),
        waterfalls=explanations.waterfall(extremes_df, ["customer_id", *flags]),
    )
    return exploded_df


def explain_trained_champion(
    spark: SparkSession,
    data_dir: str,
    labels_dir: str | None = None,
    forest_depth: int = FOREST_DEPTH,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Train the three models and compute the champion's SHAP values for every holdout customer.

    ``shap_unit`` indicates whether the values are on the probability or log-odds scale.
    """
    training_set = load_training_set(spark, data_dir, labels_dir)
    champion = training.select_model(
        training_set, default_learners(forest_depth), rows_per_task
    ).champion
    if champion is None:
        return create_local_dataframe(spark, [], _CHAMPION_EXPLANATION)
    holdout_df = with_probability(
        ensure_min_partitions(training_set.split.side(TEST)), champion
    )
    exploded_df = explanations.explode_shap_values(
        explanations.explain(holdout_df, champion),
        ["customer_id", "is_high_risk", "risk_probability"],
    )
    shap_unit = "log_odds" if champion.kind == BOOSTING else "probability"
    return exploded_df.select(
        F.lit(champion.name).alias("model_name"),
        F.lit(shap_unit).alias("shap_unit"),
        "*",
    )


def _explain_customers(
    spark: SparkSession, data_dir: str, model: RiskModel
) -> DataFrame:
    return explanations.explain(
        ensure_min_partitions(customer_features(spark, data_dir)), model
    )
