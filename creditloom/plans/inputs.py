"""Derived inputs shared by multiple jobs."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.execution import checkpoint_to_storage, ensure_min_partitions
from creditloom.operators import customers
from creditloom.operators.training import TrainingSet, prepare_training_set
from creditloom.operators.transactions import log_dropped_rows
from creditloom.sources import storage
from creditloom.sources.outputs import OutputFolder
from creditloom.sources.requests import valid_records
from creditloom.sources.schemas import CUSTOMER_AGGREGATES, RISK_LABELS, SCORE_REQUESTS
from creditloom.sources.tables import read_table, read_transactions

SNAPSHOT_REPORT = "snapshot"
# Encoders are fitted on transactions loaded before this cutoff date.
HISTORY_END = date(2024, 10, 1)


def customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transactions per customer in a single scan and checkpoint the result."""
    return checkpoint_to_storage(
        customers.summarize_activity(read_transactions(spark, data_dir))
    )


def build_rfm(activity_df: DataFrame, output: OutputFolder | None = None) -> DataFrame:
    """Build the RFM table, logging the dropped row count and writing it to ``output`` if given."""
    snapshot = customers.compute_snapshot(activity_df)
    log_dropped_rows(snapshot.untimed_rows)
    if output:
        output.report("dropped_rows", invalid_time=snapshot.untimed_rows)
    return customers.compute_rfm(activity_df, snapshot)


def customer_features(
    spark: SparkSession, data_dir: str, aggregates_dir: str | None = None
) -> DataFrame:
    """Compute the 15 model features for each customer from the transactions.

    If ``aggregates_dir`` is set, read the output of ``build_customer_aggregates`` instead of
    scanning the transactions.
    """
    if aggregates_dir is None:
        return customers.model_features(customer_activity(spark, data_dir))
    aggregates_df = read_table(spark, aggregates_dir, CUSTOMER_AGGREGATES)
    report = storage.read_json(
        spark, storage.join_path(aggregates_dir, f"{SNAPSHOT_REPORT}.json")
    )
    return customers.model_features(aggregates_df, as_of_day=report["latest_day"])


def load_training_set(
    spark: SparkSession,
    data_dir: str,
    labels_dir: str | None = None,
    aggregates_dir: str | None = None,
) -> TrainingSet:
    """Load the labelled customers and prepare the train/test split."""
    labels_df = read_table(spark, labels_dir or data_dir, RISK_LABELS)
    return prepare_training_set(
        customer_features(spark, data_dir, aggregates_dir), labels_df
    )


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw JSON applications, partitioned so that parsing uses all cores."""
    return ensure_min_partitions(read_table(spark, data_dir, SCORE_REQUESTS))


def load_request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid JSON applications with their 15 model features."""
    return customers.with_derived_features(
        valid_records(score_requests(spark, data_dir))
    )


def loaded_on_or_after(day: date) -> Column:
    """Return a predicate matching transactions loaded on or after the given UTC date."""
    return F.col("loaded_at") >= F.lit(f"{day.isoformat()}T00:00:00Z").cast("timestamp")
