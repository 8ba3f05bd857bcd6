"""Data profiling statistics. The number of Spark jobs does not grow with the number of columns."""

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from creditloom.execution import (
    checkpoint_to_storage,
    merge_group,
    create_local_dataframe,
)
from creditloom.functions.expressions import constant, inline_rows, rows_to_struct_array
from creditloom.functions.numbers import clamp, finite
from creditloom.operators import columns as cols
from creditloom.operators.ordering import rank_small_table, top_n_rows
from creditloom.operators.quantiles import Distribution, exact_quantiles

QUARTILES = (0.25, 0.5, 0.75)
IQR_MULTIPLIER = 1.5
STRONG_CORRELATION_THRESHOLD = 0.5
# A text column with fewer distinct values than this is treated as categorical.
CATEGORY_CARDINALITY_LIMIT = 20
# 2**14 HyperLogLog registers keep the standard error of a distinct count below 1%.
_SKETCH_BITS = 14


class DataProfile(NamedTuple):
    """Results of :func:`column_overview`, :func:`describe_numeric` and :func:`box_plot_summary`."""

    overview: DataFrame
    numbers: DataFrame
    boxes: DataFrame


def compute_profile(
    rows: DataFrame,
    quartiles: Mapping[str, Distribution],
    known_counts: Mapping[str, int],
) -> DataProfile:
    """Compute all three summaries in one pass, reusing the non-missing counts in ``known_counts``."""
    summaries_df = checkpoint_to_storage(
        cols.coerce_numeric(rows, quartiles).agg(
            _overview_structs(rows.schema, known_counts).alias("overview"),
            _numeric_summary_structs(quartiles).alias("numbers"),
            _box_plot_structs(quartiles).alias("boxes"),
        )
    )
    overview_df, numeric_df, box_plot_df = (
        summaries_df.select(F.inline(name)) for name in DataProfile._fields
    )
    return DataProfile(_rank_by_missing_count(overview_df), numeric_df, box_plot_df)


def column_overview(rows: DataFrame) -> DataFrame:
    """Return each column's data type, kind and count of missing (null, NaN or infinite) values."""
    return _rank_by_missing_count(
        rows.select(F.inline(_overview_structs(rows.schema, {})))
    )


def quartiles_of(rows: DataFrame, columns: Sequence[str]) -> dict[str, Distribution]:
    """Compute the exact quartiles shared by the numeric summaries in this module."""
    return exact_quantiles(rows, columns, QUARTILES)


def describe_numeric(
    rows: DataFrame, quartiles: Mapping[str, Distribution]
) -> DataFrame:
    """Return count, mean, sample stddev, min, max and quartiles for each column in ``quartiles``."""
    return cols.coerce_numeric(rows, quartiles).select(
        F.inline(_numeric_summary_structs(quartiles))
    )


def describe_text(counts_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's count, exact distinct count and mode from ``count_categories`` output."""
    summary_df = counts_df.groupBy("column_name").agg(
        F.sum("row_count").alias("value_count"),
        F.count("*").alias("distinct_count"),
        cols.most_frequent_category().alias("top_value"),
        F.max("row_count").alias("top_count"),
    )
    column_kinds = [(name, cols.TEXT) for name in columns]
    columns_df = create_local_dataframe(
        counts_df.sparkSession, column_kinds, "column_name string, kind string"
    )
    joined_df = columns_df.join(summary_df, "column_name", "left")
    return joined_df.fillna(0, ["value_count", "distinct_count"])


def estimate_distinct(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's ``value_count`` and HyperLogLog ``distinct_estimate`` in one pass."""

    def partial_agg(name: str) -> Column:
        # Hash the values first, because the sketch ignores empty strings.
        sketch = F.hll_sketch_agg(
            F.when(F.isnotnull(name), F.xxhash64(name)), _SKETCH_BITS
        )
        return F.struct(F.count(name).alias("count"), sketch.alias("sketch")).alias(
            name
        )

    def build_row(name: str) -> tuple:
        count = F.zeroifnull(F.sum(F.col(name)["count"]))
        sketch = F.col(name)["sketch"]
        return (
            name,
            count,
            F.least(F.hll_sketch_estimate(F.hll_union_agg(sketch)), count),
        )

    grouped = rows.withColumn("_merge_group", merge_group()).groupBy("_merge_group")
    output_schema = "column_name string, value_count bigint, distinct_estimate bigint"
    return grouped.agg(F.count("*"), *map(partial_agg, columns)).select(
        inline_rows(map(build_row, columns), output_schema)
    )


def find_categorical_candidates(
    rows: DataFrame, limit: int = CATEGORY_CARDINALITY_LIMIT
) -> list[str]:
    """Return text columns that may have fewer than ``limit`` distinct values, without shuffling rows.

    Each value is hashed into a 64-bit bitmap, so the number of set bits is a lower bound on the
    column's cardinality. This excludes IDs and free text, but never a categorical column.
    """
    text_cols = cols.columns_of_kind(rows, cols.TEXT)

    def count_set_bits(name: str) -> Column:
        bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.hash(name))
        return F.bit_count(F.bit_or(F.when(F.isnotnull(name), bit)))

    (lower_bounds,) = rows.agg(F.array(*map(count_set_bits, text_cols))).first()
    return [
        name for name, bound in zip(text_cols, lower_bounds) if bound and bound < limit
    ]


def category_counts(
    counts_df: DataFrame, limit: int = CATEGORY_CARDINALITY_LIMIT
) -> DataFrame:
    """Rank category counts of :func:`find_categorical_candidates` with cardinality below ``limit``."""
    column_window = Window.partitionBy("column_name")
    ranked_df = counts_df.withColumns(
        {
            "category_rank": F.row_number().over(
                column_window.orderBy(F.desc("row_count"), "category")
            ),
            "_categories": F.count("*").over(column_window),
        }
    )
    return ranked_df.filter(F.col("_categories") < limit).drop("_categories")


def value_counts(rows: DataFrame, column: str) -> DataFrame:
    """Return the ``row_count`` of each non-null value in a column."""
    return (
        rows.filter(F.isnotnull(column))
        .groupBy(column)
        .agg(F.count("*").alias("row_count"))
    )


def class_distribution(rows: DataFrame, column: str) -> DataFrame:
    """Return ``row_count`` and ``row_percent`` per non-null value of a label, flag or cluster column."""
    return with_percentages(value_counts(rows, column))


def with_percentages(counts_df: DataFrame) -> DataFrame:
    """Add ``row_percent``, each ``row_count`` as a percentage of the total."""
    total = counts_df.agg(F.sum("row_count")).scalar()
    return counts_df.withColumn("row_percent", 100 * F.col("row_count") / total)


def top_values(counts_df: DataFrame, column: str, n: int, rank_col: str) -> DataFrame:
    """Return the ``n`` most frequent values from :func:`value_counts`, ranked in ``rank_col``."""
    return top_n_rows(counts_df, n, rank_col, F.desc("row_count"), column)


def correlations(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the upper triangle of the Pearson correlation matrix, including the diagonal.

    Each pair uses the rows where both values are present. The coefficient is null if either column
    is constant over those rows.
    """
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    pair_structs = constant(
        [{"pair_no": i, "first": a, "second": b} for i, (a, b) in enumerate(pairs)],
        "array<struct<pair_no: int, first: int, second: int>>",
    )
    values = F.col("values")
    x = F.col("x")
    y = F.col("y")
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    pearson = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    stats_df = (
        rows.select(F.array(*map(finite, columns)).alias("values"))
        .select(values, F.inline(pair_structs))
        .select(
            "pair_no",
            values[F.col("first")].alias("x"),
            values[F.col("second")].alias("y"),
        )
        .filter(x.isNotNull() & y.isNotNull())
        .groupBy("pair_no")
        .agg(
            F.count("*").alias("pair_count"),
            F.when(both_vary, clamp(pearson, -1.0, 1.0)).alias("pearson_r"),
        )
    )
    pairs_df = create_local_dataframe(
        rows.sparkSession,
        [(i, columns[a], columns[b]) for i, (a, b) in enumerate(pairs)],
        "pair_no int, column_a string, column_b string",
    )
    is_strong = (F.col("column_a") != F.col("column_b")) & (
        F.abs("pearson_r") > STRONG_CORRELATION_THRESHOLD
    )
    return (
        pairs_df.join(stats_df, "pair_no", "left")
        .withColumn("is_strong", is_strong)
        .fillna({"pair_count": 0, "is_strong": False})
        .drop("pair_no")
    )


def correlation_matrix(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the full symmetric matrix: :func:`correlations` with each pair in both orders."""
    a, b = F.col("column_a"), F.col("column_b")
    symmetric_pairs = F.array(
        F.struct(a, b), F.struct(b.alias("column_a"), a.alias("column_b"))
    )
    return correlations(rows, columns).select(
        F.inline(F.array_distinct(symmetric_pairs)),
        "pair_count",
        "pearson_r",
        "is_strong",
    )


def box_plot_summary(
    rows: DataFrame, quartiles: Mapping[str, Distribution]
) -> DataFrame:
    """Return quartiles, fences, whiskers and outlier counts per non-empty column in ``quartiles``."""
    return cols.coerce_numeric(rows, quartiles).select(
        F.inline(_box_plot_structs(quartiles))
    )


def find_outliers(
    rows: DataFrame, quartiles: Mapping[str, Distribution], keep: Sequence[str]
) -> DataFrame:
    """Return one row per value that lies strictly outside its column's IQR fences."""

    def build_row(name: str, distribution: Distribution) -> tuple:
        value, (lower, upper) = finite(name), _iqr_fences(distribution)
        return (
            name,
            value,
            F.when(value < lower, "low").when(value > upper, "high"),
            lower,
            upper,
        )

    output_schema = (
        "column_name string, outlier_value double, side string, lower_fence double, "
        "upper_fence double"
    )
    row_exprs = [
        build_row(name, distribution)
        for name, distribution in quartiles.items()
        if distribution.count
    ]
    return rows.select(*keep, inline_rows(row_exprs, output_schema)).filter(
        F.isnotnull("side")
    )


def _overview_structs(schema: StructType, known_counts: Mapping[str, int]) -> Column:
    row_count = F.count("*")

    def build_row(field: StructField) -> tuple:
        kind = cols.column_kind(field)
        value_count = F.count(
            finite(field.name) if kind == cols.NUMERIC else field.name
        )
        missing_count = row_count - known_counts.get(field.name, value_count)
        metadata = (
            field.name,
            field.dataType.simpleString(),
            kind,
            cols.is_date_like(field),
        )
        return (
            *metadata,
            row_count,
            missing_count,
            F.try_divide(100 * missing_count, row_count),
        )

    output_schema = (
        "column_name string, data_type string, kind string, is_date_like boolean, "
        "row_count bigint, missing_count bigint, missing_percent double"
    )
    return rows_to_struct_array(map(build_row, schema), output_schema)


def _rank_by_missing_count(overview_df: DataFrame) -> DataFrame:
    return rank_small_table(
        overview_df, "missing_rank", F.desc("missing_count"), "column_name"
    )


def _numeric_summary_structs(quartiles: Mapping[str, Distribution]) -> Column:
    def build_row(name: str, distribution: Distribution) -> tuple:
        spread_stats = (
            F.stddev_samp(name),
            F.min(name),
            *distribution.quantiles.values(),
            F.max(name),
        )
        return name, cols.NUMERIC, F.count(name), F.avg(name), *spread_stats

    output_schema = (
        "column_name string, kind string, value_count bigint, mean_value double, std_value double, "
        "min_value double, p25 double, p50 double, p75 double, max_value double"
    )
    return rows_to_struct_array(
        [build_row(name, distribution) for name, distribution in quartiles.items()],
        output_schema,
    )


def _box_plot_structs(quartiles: Mapping[str, Distribution]) -> Column:
    def build_row(name: str, distribution: Distribution) -> tuple:
        value, (lower, upper) = F.col(name), _iqr_fences(distribution)
        p25, p50, p75 = (F.lit(distribution.quantiles[q]) for q in QUARTILES)
        lower_whisker = F.least(F.min(F.when(value >= lower, value)), p25)
        upper_whisker = F.greatest(F.max(F.when(value <= upper, value)), p75)
        outlier_count = F.count_if(~value.between(lower, upper))
        outlier_percent = 100 * outlier_count / F.count("*")
        return (
            name,
            p25,
            p50,
            p75,
            lower,
            upper,
            lower_whisker,
            upper_whisker,
            outlier_count,
            outlier_percent,
        )

    output_schema = (
        "column_name string, p25 double, p50 double, p75 double, lower_fence double, "
        "upper_fence double, lower_whisker double, upper_whisker double, outlier_count bigint, "
        "outlier_percent double"
    )
    row_exprs = [
        build_row(name, distribution)
        for name, distribution in quartiles.items()
        if distribution.count
    ]
    return rows_to_struct_array(row_exprs, output_schema)


def _iqr_fences(distribution: Distribution) -> tuple[float, float]:
    p25, _, p75 = (distribution.quantiles[q] for q in QUARTILES)
    return p25 - IQR_MULTIPLIER * (p75 - p25), p75 + IQR_MULTIPLIER * (p75 - p25)
