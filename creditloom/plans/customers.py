"""Per-customer tables built from raw transactions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.execution import checkpoint_to_storage
from creditloom.functions import times
from creditloom.functions.features import MODEL_FEATURES, band_label_columns
from creditloom.operators import customers
from creditloom.operators.profiling import correlations
from creditloom.plans.inputs import (
    SNAPSHOT_REPORT,
    customer_activity,
    customer_features,
    loaded_on_or_after,
    build_rfm,
)
from creditloom.sources import storage
from creditloom.sources.outputs import OutputFolder
from creditloom.sources.schemas import CORE_COLUMNS, MONTHLY_ACTIVITY, RISK_LABELS
from creditloom.sources.summary_table import SummaryTable
from creditloom.sources.tables import read_table, read_transactions, write_parquet

# Compact the summary table twice a year; other monthly loads only append their customers' rows.
REWRITE_EVERY = 6
# Offset timestamps to count from year 1 so that load numbers stay positive.
_MICROS_BEFORE_1970 = date(1970, 1, 1).toordinal() * 86_400_000_000


def build_customer_aggregates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate each customer's transaction amounts and time range, and publish them as CSV."""
    activity = customers.summarize_activity(read_transactions(spark, data_dir))
    output = OutputFolder.for_job(spark, "build_customer_aggregates", output_dir)
    return publish_aggregates(activity, output)


def publish_aggregates(activity: DataFrame, output: OutputFolder) -> DataFrame:
    """Write the customer aggregates as CSV, along with a report of the latest transaction date.

    The date is reported separately because it may come from a row with no customer ID.
    """
    activity = checkpoint_to_storage(activity)
    aggregates = customers.customer_aggregates(activity)
    output.csv(customer_aggregates=aggregates)
    output.report(SNAPSHOT_REPORT, latest_day=customers.latest_day(activity))
    return aggregates


def merge_customer_aggregates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    until: date | None = None,
) -> DataFrame:
    """Incrementally merge new loads into the customer summary table, one calendar month at a time.

    Each merge's load number encodes its maximum ``loaded_at`` and acts as a high-water mark. Only
    later rows are aggregated, in a single scan, so a rerun resumes where the last run stopped, even
    mid-month. If ``until`` is set, loads from its month onward are left for a later run.
    """
    transactions = read_transactions(spark, data_dir, (*CORE_COLUMNS, "loaded_at"))
    table_dir = OutputFolder.for_job(
        spark, "merge_customer_aggregates", output_dir
    ).root
    table = SummaryTable(
        spark, table_dir, MONTHLY_ACTIVITY, customers.combine_months, REWRITE_EVERY
    )

    loaded_at = F.col("loaded_at")
    if (last_load_no := table.last_load()) is not None:
        high_water_mark = F.timestamp_micros(F.lit(last_load_no - _MICROS_BEFORE_1970))
        transactions = transactions.filter(loaded_at > high_water_mark)
    if until is not None:
        transactions = transactions.filter(~loaded_on_or_after(until.replace(day=1)))
    pending_df = transactions.withColumn("first_month", times.utc_month(loaded_at))
    load_no_expr = (F.unix_micros(F.max(loaded_at)) + _MICROS_BEFORE_1970).alias(
        "load_no"
    )
    summaries = customers.summarize_activity(pending_df, ["first_month"], load_no_expr)
    with storage.scratch_folder(spark, "monthly_loads") as staging_dir:
        staged_df = write_parquet(
            summaries, storage.join_path(staging_dir, "rows"), ["first_month"]
        )
        for month, load_no in sorted(
            staged_df.groupBy("first_month").max("load_no").collect()
        ):
            month_df = staged_df.filter(F.col("first_month") == month).drop("load_no")
            table.merge(
                load_no, month_df.withColumn("last_month", F.col("first_month"))
            )
    return customers.customer_aggregates(table.read(), keep=["load_count"])


def modeling_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the customer aggregates with risk labels; unlabelled customers default to low risk."""
    labels = read_table(spark, data_dir, RISK_LABELS)
    activity = customers.summarize_activity(read_transactions(spark, data_dir))
    dataset = checkpoint_to_storage(
        customers.with_labels(customers.customer_aggregates(activity), labels)
    )
    OutputFolder.for_job(spark, "modeling_dataset", output_dir).csv(
        modeling_dataset=dataset
    )
    return dataset


def customer_rfm(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each customer's recency, frequency and monetary value (RFM).

    Rows with no timestamp are reported.
    """
    output = OutputFolder.for_job(spark, "customer_rfm", output_dir)
    return build_rfm(customer_activity(spark, data_dir), output)


def rfm_monthly_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's RFM metrics as of the end of every month."""
    return customers.compute_monthly_rfm(read_transactions(spark, data_dir))


def customer_behaviour_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the profile request fields for each customer from their transactions."""
    return customers.build_behaviour_profiles(read_transactions(spark, data_dir))


def customer_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's 15 model features, plus text labels for the two band codes."""
    return customer_features(spark, data_dir).withColumns(band_label_columns())


def strong_feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of model features with a strong Pearson correlation."""
    pairs = correlations(customer_features(spark, data_dir), MODEL_FEATURES).filter(
        "is_strong"
    )
    return pairs.select(
        F.col("column_a").alias("feature_a"),
        F.col("column_b").alias("feature_b"),
        "pearson_r",
    )
