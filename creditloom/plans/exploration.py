"""Exploratory data analysis of raw transactions: the full report and its individual tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.execution import (
    checkpoint_to_storage,
    run_concurrently,
    create_local_dataframe,
)
from creditloom.operators import charts, profiling
from creditloom.operators.columns import (
    TEXT,
    available_columns,
    columns_of_kind,
    count_categories,
)
from creditloom.operators.quantiles import approximate_quantiles
from creditloom.sources.outputs import OutputFolder
from creditloom.sources.schemas import MEASURE_COLUMNS, MONEY_COLUMNS
from creditloom.sources.tables import read_transactions

# (column, bin count) pairs: coarse bins for all numeric columns, plus finer ones for monetary ones.
HISTOGRAMS = (
    *((name, 30) for name in MEASURE_COLUMNS),
    ("amount", 50),
    ("txn_value", 50),
    ("amount", 100),
)
# Percentiles used for medians, IQR outlier fences, WoE bins and capping.
PERCENTILES = (20, 25, 40, 50, 60, 75, 80, 99)
TOP_CUSTOMERS = 10


def explore_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the full report as CSV tables and return per-column summary statistics.

    The wide text columns are scanned once. Numeric columns need two passes for exact quartiles, and
    one pass each for the summaries, histograms and correlations.
    """
    df = read_transactions(spark, data_dir, required=())
    numeric_cols = available_columns(df, MEASURE_COLUMNS)
    text_cols = columns_of_kind(df, TEXT)
    frequency_cols = list(
        dict.fromkeys([*text_cols, *available_columns(df, ["fraud_result"])])
    )

    def profile_text_columns() -> tuple[DataFrame, DataFrame]:
        frequencies_df = checkpoint_to_storage(count_categories(df, frequency_cols))
        return frequencies_df, checkpoint_to_storage(
            profiling.describe_text(frequencies_df, text_cols)
        )

    quartiles, (frequencies_df, text_summary_df) = run_concurrently(
        spark, [partial(profiling.quartiles_of, df, numeric_cols), profile_text_columns]
    )
    text_stats = {row.column_name: row for row in text_summary_df.collect()}
    profile = profiling.compute_profile(
        df, quartiles, {name: text_stats[name].value_count for name in text_cols}
    )
    min_max_rows = (
        profile.numbers.select("column_name", "min_value", "max_value")
        .dropna()
        .collect()
    )
    categorical_cols = [
        name
        for name in text_cols
        if text_stats[name].distinct_count < profiling.CATEGORY_CARDINALITY_LIMIT
    ]

    def filter_frequencies(*names: str) -> DataFrame:
        return frequencies_df.filter(F.col("column_name").isin(*names))

    def get_value_counts(name: str) -> DataFrame:
        value = F.col("category").cast(df.schema[name].dataType)
        return filter_frequencies(name).select(value.alias(name), "row_count")

    tables = {
        "summary_statistics": profile.numbers.unionByName(
            text_summary_df, allowMissingColumns=True
        ),
        "column_overview": profile.overview,
        "histograms": charts.histograms(
            df, HISTOGRAMS, {name: bounds for name, *bounds in min_max_rows}
        ),
        "category_counts": profiling.category_counts(
            filter_frequencies(*categorical_cols)
        ),
        "correlation_matrix": profiling.correlation_matrix(df, numeric_cols),
        "box_and_outlier_summary": profile.boxes,
    }
    if "fraud_result" in frequency_cols:
        tables["fraud_distribution"] = profiling.with_percentages(
            get_value_counts("fraud_result")
        )
    if "customer_id" in frequency_cols:
        tables["top_customers"] = _rank_top_customers(get_value_counts("customer_id"))
    OutputFolder.for_job(spark, "explore_transactions", output_dir).csv(**tables)
    return tables["summary_statistics"]


def column_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the transaction columns with their data types, ranked by missing value count."""
    return profiling.column_overview(read_transactions(spark, data_dir, required=()))


def measure_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equal-width histograms for each numeric column."""
    return charts.histograms(
        read_transactions(spark, data_dir, MEASURE_COLUMNS), HISTOGRAMS
    )


def amount_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate for each monetary column."""
    return charts.density_curves(
        read_transactions(spark, data_dir, MONEY_COLUMNS), MONEY_COLUMNS
    )


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the values of each low-cardinality text column by frequency."""
    df = read_transactions(spark, data_dir, required=())
    return profiling.category_counts(
        count_categories(df, profiling.find_categorical_candidates(df))
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the numeric columns and flag strongly correlated pairs."""
    return profiling.correlation_matrix(
        read_transactions(spark, data_dir, MEASURE_COLUMNS), MEASURE_COLUMNS
    )


def box_and_outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics and the outlier percentage for each numeric column."""
    df = read_transactions(spark, data_dir, MEASURE_COLUMNS)
    return profiling.box_plot_summary(df, profiling.quartiles_of(df, MEASURE_COLUMNS))


def outlier_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every ``amount`` and ``txn_value`` outside its column's IQR fences."""
    key_cols = ("transaction_id", "customer_id")
    df = read_transactions(spark, data_dir, (*key_cols, *MONEY_COLUMNS))
    return profiling.find_outliers(
        df, profiling.quartiles_of(df, MONEY_COLUMNS), key_cols
    )


def amount_value_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transactions into a 2D histogram of signed amount against unsigned value."""
    bin_cols = {"amount_bin": "amount", "value_bin": "txn_value"}
    return (
        charts.with_grid_cells(
            read_transactions(spark, data_dir, MONEY_COLUMNS), bin_cols
        )
        .groupBy(*bin_cols)
        .agg(
            F.count("*").alias("row_count"),
            F.avg("amount").alias("mean_amount"),
            F.avg("txn_value").alias("mean_value"),
        )
    )


def fraud_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fraudulent and legitimate transactions to show the class imbalance."""
    df = read_transactions(spark, data_dir, ["fraud_result"])
    return profiling.class_distribution(df, "fraud_result")


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by transaction count."""
    df = read_transactions(spark, data_dir, ["customer_id"])
    return _rank_top_customers(profiling.value_counts(df, "customer_id"))


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate key percentiles of the numeric columns in one pass, with at most 0.1% rank error."""
    df = read_transactions(spark, data_dir, MEASURE_COLUMNS)
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    return create_local_dataframe(
        spark,
        [
            (name, percentile, distribution.count, estimate)
            for name, distribution in approximate_quantiles(
                df, MEASURE_COLUMNS, probabilities
            ).items()
            for percentile, estimate in zip(
                PERCENTILES, distribution.quantiles.values()
            )
        ],
        "column_name string, percentile_no int, value_count bigint, estimate double",
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each text column's cardinality to distinguish categorical columns from IDs."""
    df = read_transactions(spark, data_dir, required=())
    estimates_df = profiling.estimate_distinct(df, columns_of_kind(df, TEXT))
    is_low_cardinality = (
        F.col("distinct_estimate") < profiling.CATEGORY_CARDINALITY_LIMIT
    )
    return estimates_df.withColumn("looks_categorical", is_low_cardinality)


def _rank_top_customers(counts_df: DataFrame) -> DataFrame:
    ranked_df = profiling.top_values(
        counts_df, "customer_id", TOP_CUSTOMERS, "customer_rank"
    )
    return ranked_df.select("customer_id", "customer_rank", "row_count")
