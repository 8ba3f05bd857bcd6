"""Batch scoring of the customer portfolio with saved models.

Scoring uses the serving model in ``data_dir``, or the champion saved in ``champion_dir``.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditloom.functions.credit import STANDARD_POLICY
from creditloom.models import store
from creditloom.operators import explanations, scoring
from creditloom.operators.customers import monthly_features
from creditloom.plans.inputs import customer_features
from creditloom.sources.outputs import OutputFolder
from creditloom.sources.tables import read_transactions


def score_customer_book(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    champion_dir: str | None = None,
    aggregates_dir: str | None = None,
) -> DataFrame:
    """Write each existing customer's risk band, credit limit, interest rate and expected loss."""
    decisions = _score_customers(spark, data_dir, champion_dir, aggregates_dir).select(
        "customer_id", "risk_probability", "is_high_risk", *scoring.OFFER_COLUMNS
    )
    output = OutputFolder.for_job(spark, "score_customer_book", output_dir)
    return output.parquet("decisions", decisions)


def backfill_risk_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    champion_dir: str | None = None,
) -> DataFrame:
    """Score and price the portfolio as of each month end, and count risk band transitions."""
    model = store.load_serving_model(spark, data_dir, champion_dir)
    decisions = scoring.with_credit_decisions(
        monthly_features(read_transactions(spark, data_dir)), model
    )
    customer_window = Window.partitionBy("customer_id").orderBy("month_start")
    history = decisions.select(
        "customer_id",
        "month_start",
        "risk_probability",
        "category",
        F.lag("category").over(customer_window).alias("previous_category"),
        "credit_limit",
        "expected_loss",
    )
    output = OutputFolder.for_job(spark, "backfill_risk_history", output_dir)
    saved_history = output.parquet("risk_history", history)
    transitions = saved_history.groupBy("month_start", "previous_category", "category")
    output.csv(band_moves=transitions.agg(F.count("*").alias("customer_count")))
    return saved_history


def portfolio_expected_loss(
    spark: SparkSession, data_dir: str, champion_dir: str | None = None
) -> DataFrame:
    """Sum the portfolio's credit limits and expected losses, per risk band and overall."""
    return scoring.portfolio_totals(_score_customers(spark, data_dir, champion_dir))


def extreme_customers(
    spark: SparkSession, data_dir: str, champion_dir: str | None = None
) -> DataFrame:
    """Return the customers with the highest and lowest risk probability."""
    return explanations.extreme_customers(
        _score_customers(spark, data_dir, champion_dir)
    )


def confident_examples(
    spark: SparkSession, data_dir: str, champion_dir: str | None = None
) -> DataFrame:
    """Select one high-confidence example customer for each of the high- and low-risk classes."""
    return explanations.confident_examples(
        _score_customers(spark, data_dir, champion_dir)
    )


def align_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved model's input features per customer, before and after scaling."""
    models = store.load_model_metadata(spark, data_dir)
    return scoring.model_inputs(
        customer_features(spark, data_dir), models, keep=["customer_id"]
    )


def rescore_with_saved_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive all saved models, reload them, and score every customer with each model."""
    archive_dir = OutputFolder.for_job(
        spark, "rescore_with_saved_models", output_dir
    ).path("models")
    store.save_models(spark, archive_dir, store.load_models(spark, data_dir))
    models = store.load_models(spark, archive_dir)
    scores = scoring.score_with_models(
        customer_features(spark, data_dir), models, ["customer_id"]
    )
    banded_scores = scores.withColumn(
        "risk_category", STANDARD_POLICY.band(F.col("score"))
    )
    return banded_scores.withColumnRenamed("score", "risk_probability")


def _score_customers(
    spark: SparkSession,
    data_dir: str,
    champion_dir: str | None,
    aggregates_dir: str | None = None,
) -> DataFrame:
    model = store.load_serving_model(spark, data_dir, champion_dir)
    return scoring.with_credit_decisions(
        customer_features(spark, data_dir, aggregates_dir), model
    )
