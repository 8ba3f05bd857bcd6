"""Ranking, top-N selection and running totals."""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANGES_PER_PARTITION = 4


def rank_small_table(
    df: DataFrame, rank_col: str, *order_by: Column | str
) -> DataFrame:
    """Add a 1-based row number to a small table, such as one row per column, feature or model.

    The window runs in a single partition, so do not use this on tables that grow with the data.
    """
    return df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))


def top_n_rows(
    df: DataFrame, n: int, rank_col: str, *order_by: Column | str
) -> DataFrame:
    """Return the top ``n`` rows of a table of any size, with a 1-based rank in ``rank_col``."""
    return rank_small_table(df.orderBy(*order_by).limit(n), rank_col, *order_by)


def running_totals(
    df: DataFrame, group_cols: Sequence[str], order_col: str, sum_cols: Sequence[str]
) -> DataFrame:
    """Add running (``{col}_so_far``) and total (``{col}_overall``) sums per group.

    Running sums follow ``order_col`` in descending order. ``df`` should be materialized, with one
    row per group and finite ``order_col`` value. Partitioning the window by group alone would sort
    each group in a single task. Instead, values are split into range buckets of roughly equal size,
    and each bucket is summed separately, starting from an offset row that holds the totals of the
    preceding buckets.
    """
    bucketed_df = _with_range_bucket(df, order_col, "_range")
    partition_cols = [*group_cols, "_range"]
    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy(F.desc("_range")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    bucket_totals = bucketed_df.groupBy(*partition_cols).agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    offsets_df = bucket_totals.select(
        *partition_cols,
        *(F.sum(name).over(preceding_window).alias(name) for name in sum_cols),
        *(F.sum(name).over(group_window).alias(f"{name}_overall") for name in sum_cols),
    )
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(F.desc_nulls_first(order_col))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total_exprs = {f"{name}_so_far": F.sum(name) for name in sum_cols}
    total_exprs |= {f"{name}_overall": F.first(f"{name}_overall") for name in sum_cols}
    totals_df = bucketed_df.unionByName(offsets_df, allowMissingColumns=True).select(
        *df.columns,
        *(expr.over(running_window).alias(name) for name, expr in total_exprs.items()),
    )
    return totals_df.filter(F.isnotnull(order_col))


def _with_range_bucket(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Add a range bucket index. The splits are literals, so they are stable across task retries."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = num_partitions * _RANGES_PER_PARTITION
    probabilities = [i / num_buckets for i in range(1, num_buckets)]
    boundaries = sorted(
        {0.0, *df.approxQuantile(input_col, probabilities, 0.25 / num_buckets)}
    )
    splits = [-math.inf, *boundaries, math.inf]
    return Bucketizer(
        splits=splits, inputCol=input_col, outputCol=output_col
    ).transform(df)
