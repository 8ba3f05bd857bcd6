"""State tables maintained by the streaming jobs, with readers safe to use while a stream runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.execution import checkpoint_to_storage
from creditloom.operators import customers
from creditloom.operators.scoring import OFFER_COLUMNS
from creditloom.sources.schemas import ACTIVITY, TableSpec
from creditloom.sources.summary_table import SummaryTable

# Rewrite each state table in full once every this many micro-batches; the rest only write deltas.
COMPACTION_INTERVAL = 32

LATEST_DECISIONS = TableSpec(
    "latest_decisions",
    {
        "customer_id": "string",
        "request_id": "bigint",
        "received_at": "timestamp",
        "risk_score": "double",
        "category": "string",
        "credit_limit": "double",
        "interest_rate": "double",
        "expected_loss": "double",
        "request_count": "bigint",
    },
)
DAILY_TOTALS = TableSpec(
    "daily_totals",
    {
        "received_date": "date",
        "category": "string",
        "request_count": "bigint",
        "total_limit": "double",
        "total_expected_loss": "double",
        "total_risk_score": "double",
    },
)


def newest_decisions(decisions: DataFrame) -> DataFrame:
    """Return the latest decision for each customer, breaking ties by highest request ID."""
    decision_struct = F.struct(
        "received_at", "request_id", "risk_score", *OFFER_COLUMNS
    )
    return (
        decisions.groupBy("customer_id")
        .agg(
            F.max(decision_struct).alias("newest"),
            F.sum("request_count").alias("request_count"),
        )
        .select("customer_id", "newest.*", "request_count")
        .select(*LATEST_DECISIONS.columns)
    )


def add_up_days(totals: DataFrame) -> DataFrame:
    """Aggregate partial ``DAILY_TOTALS`` into one row per day and category."""
    group_keys = ("received_date", "category")
    sum_exprs = [
        F.sum(name).alias(name)
        for name in DAILY_TOTALS.columns
        if name not in group_keys
    ]
    return totals.groupBy(*group_keys).agg(*sum_exprs)


def latest_decisions_table(spark: SparkSession, output_dir: str) -> SummaryTable:
    """Return the state table holding each customer's latest decision."""
    return SummaryTable(
        spark, output_dir, LATEST_DECISIONS, newest_decisions, COMPACTION_INTERVAL
    )


def daily_totals_table(spark: SparkSession, output_dir: str) -> SummaryTable:
    """Return the state table holding totals by day and category."""
    return SummaryTable(
        spark, output_dir, DAILY_TOTALS, add_up_days, COMPACTION_INTERVAL
    )


def activity_table(spark: SparkSession, output_dir: str) -> SummaryTable:
    """Return the state table holding customer activity."""
    return SummaryTable(
        spark, output_dir, ACTIVITY, customers.combine_activity, COMPACTION_INTERVAL
    )


def read_daily_decisions(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the current daily totals, replacing the summed risk score with its mean."""
    totals_df = daily_totals_table(spark, output_dir).read()
    mean_risk = F.col("total_risk_score") / F.col("request_count")
    return totals_df.withColumn("mean_risk_score", mean_risk).drop("total_risk_score")


def read_current_rfm(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the current RFM values.

    Recency is computed at read time, so it advances for inactive customers without a rewrite.
    """
    activity_df = checkpoint_to_storage(activity_table(spark, output_dir).read())
    return customers.compute_rfm(
        activity_df, customers.compute_snapshot(activity_df), keep=["last_transaction"]
    )
