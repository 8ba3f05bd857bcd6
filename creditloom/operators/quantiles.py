"""Exact and approximate quantiles of multiple columns at once.

Spark's ``percentile`` collects every distinct value of a column in a single task. The exact method
here uses iterative histogram refinement instead. The first pass counts values in logarithmic
buckets to locate the bucket containing each target rank. Later passes split only those buckets,
until each rank is the minimum or maximum of its bucket. Every pass is a map-side aggregation whose
output size is bounded by the number of buckets. Monetary amounts need two passes regardless of
table size, and no double column needs more than five.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.execution import merge_group, create_local_dataframe
from creditloom.functions.expressions import constant
from creditloom.functions.numbers import finite

_BUCKETS_PER_LOG_UNIT = 256
_BUCKETS_PER_SPLIT = 4096
# Shifts the logarithm of every double above zero, so the bucket ID's sign distinguishes x from -x.
_LOG_OFFSET = 750


@dataclass(frozen=True)
class Distribution:
    """A column's non-missing count, missing count and quantiles (None if it has no values)."""

    count: int
    missing: int
    quantiles: dict[float, float | None]


class _Bucket(NamedTuple):
    """A histogram bucket of one column, with its inclusive value range and rank range."""

    column: str
    low: float
    high: float
    first_rank: int
    last_rank: int

    def value_at(self, rank: int) -> float | None:
        if rank == self.first_rank or self.low == self.high:
            return self.low
        return self.high if rank == self.last_rank else None


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, Distribution]:
    """Compute linearly interpolated quantiles of each column's non-missing values."""
    if not columns:
        return {}
    magnitude = F.rint((F.log(F.abs("value")) + _LOG_OFFSET) * _BUCKETS_PER_LOG_UNIT)
    # Zeros and missing values share a bucket, because null keys bypass Spark's fast aggregation path.
    bucket_id = F.zeroifnull(F.signum("value") * magnitude)
    histogram = _histogram(_unpivot_columns(df, columns), "column_no", bucket_id)

    counts, buckets = {}, {}
    for column_idx, name in enumerate(columns):
        column_histogram = histogram[histogram["part"] == column_idx]
        count = int(column_histogram["present"].sum())
        counts[name] = count, int(column_histogram["rows"].sum()) - count
        ranks = {
            rank
            for q in probabilities
            if count
            for rank in _interpolation_ranks(q, count)[:2]
        }
        buckets.update(_locate_rank_buckets(column_histogram, name, 0, ranks))
    rank_values = _resolve_rank_values(df, buckets)

    def interpolate(name: str, probability: float, count: int) -> float | None:
        if not count:
            return None
        lower_rank, upper_rank, weight = _interpolation_ranks(probability, count)
        low = Fraction(rank_values[name, lower_rank])
        high = Fraction(rank_values[name, upper_rank])
        return float(low + weight * (high - low))

    return {
        name: Distribution(
            count,
            missing_count,
            {q: interpolate(name, q, count) for q in probabilities},
        )
        for name, (count, missing_count) in counts.items()
    }


def approximate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    rank_error: float = 0.001,
) -> dict[str, Distribution]:
    """Estimate quantiles in one pass, with a relative rank error of at most ``rank_error``.

    Each merge group is sketched separately as evenly spaced quantiles, which are then merged,
    weighted by value count. Probabilities 0 and 1 return the exact minimum and maximum.
    """
    if not columns:
        return {}
    # The sketch uses half of the error budget, and the spacing of the quantile grid a quarter.
    grid_size = math.ceil(2 / rank_error)
    grid = constant([(i + 0.5) / grid_size for i in range(grid_size)], "array<double>")
    unpivoted_df = _unpivot_columns(df, columns).withColumn(
        "merge_group", merge_group()
    )
    sketches_df = unpivoted_df.groupBy("column_no", "merge_group").agg(
        *_bucket_agg_exprs(),
        F.percentile_approx("value", grid, grid_size).alias("stand_ins")
    )
    sketches = sketches_df.toArrow().to_pandas()

    def merge_sketches(column_sketches: pd.DataFrame) -> Distribution:
        count = int(column_sketches["present"].sum())
        non_empty = column_sketches[column_sketches["present"] > 0]
        quantiles = {}
        if count:
            values = np.concatenate([*non_empty["stand_ins"]])
            weights = non_empty["present"].repeat(grid_size)
            estimates = np.quantile(
                values, probabilities, weights=weights, method="inverted_cdf"
            )
            min_max = {
                0: float(non_empty["low"].min()),
                1: float(non_empty["high"].max()),
            }
            quantiles = dict(zip(probabilities, estimates.tolist())) | min_max
        missing_count = int(column_sketches["rows"].sum()) - count
        return Distribution(
            count, missing_count, {q: quantiles.get(q) for q in probabilities}
        )

    return {
        name: merge_sketches(sketches[sketches["column_no"] == i])
        for i, name in enumerate(columns)
    }


def value_ranges(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, tuple[float, float]]:
    """Return the (min, max) of each column that has at least one non-missing value."""
    if not columns:
        return {}
    finite_df = df.select(*(finite(name).alias(name) for name in columns))
    bounds = finite_df.agg(
        *(F.array(F.min(name), F.max(name)) for name in columns)
    ).first()
    return {
        name: (low, high)
        for name, (low, high) in zip(columns, bounds)
        if low is not None
    }


def _interpolation_ranks(probability: float, count: int) -> tuple[int, int, Fraction]:
    """Return a quantile's lower rank, upper rank and upper weight, without floating-point error."""
    position = Fraction(probability).limit_denominator(10**9) * (count - 1)
    return math.floor(position), math.ceil(position), position % 1


def _unpivot_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(
        F.posexplode(F.array(*map(finite, columns))).alias("column_no", "value")
    )


def _histogram(values_df: DataFrame, group_col: str, bucket_id: Column) -> pd.DataFrame:
    counts_df = values_df.groupBy(
        F.col(group_col).alias("part"), bucket_id.alias("cell")
    ).agg(*_bucket_agg_exprs())
    return counts_df.toArrow().to_pandas()


def _bucket_agg_exprs() -> list[Column]:
    return [
        F.count("*").alias("rows"),
        F.count("value").alias("present"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    ]


def _locate_rank_buckets(
    histogram: pd.DataFrame, column: str, first_rank: int, ranks: Iterable[int]
) -> Iterator[tuple[tuple[str, int], _Bucket]]:
    """Yield ((column, rank), bucket) pairs from a histogram whose ranks start at ``first_rank``."""
    buckets = histogram[histogram["present"] > 0].sort_values("low")
    low, high, counts = (
        buckets[name].to_numpy() for name in ("low", "high", "present")
    )
    end_ranks = first_rank + counts.cumsum()
    for rank in ranks:
        idx = end_ranks.searchsorted(rank, side="right")
        start = int(end_ranks[idx] - counts[idx])
        end = int(end_ranks[idx])
        yield (column, rank), _Bucket(
            column, float(low[idx]), float(high[idx]), start, end - 1
        )


def _resolve_rank_values(
    df: DataFrame, buckets: dict[tuple[str, int], _Bucket]
) -> dict[tuple[str, int], float]:
    """Split buckets until the value at every target (column, rank) is resolved."""
    buckets = dict(buckets)
    while True:
        unresolved_ranks: dict[_Bucket, list[int]] = {}
        for (_, rank), bucket in buckets.items():
            if bucket.value_at(rank) is None:
                unresolved_ranks.setdefault(bucket, []).append(rank)
        if not unresolved_ranks:
            return {key: bucket.value_at(key[1]) for key, bucket in buckets.items()}
        histogram = _split_buckets(df, list(unresolved_ranks))
        for i, (bucket, ranks) in enumerate(unresolved_ranks.items()):
            buckets.update(
                _locate_rank_buckets(
                    histogram[histogram["part"] == i],
                    bucket.column,
                    bucket.first_rank,
                    ranks,
                )
            )


def _split_buckets(df: DataFrame, buckets: Sequence[_Bucket]) -> pd.DataFrame:
    """Compute a finer histogram within each bucket, reading only the columns involved."""
    columns = sorted({bucket.column for bucket in buckets})
    # Safe to broadcast: at most two buckets per column and quantile, regardless of table size.
    bounds_df = create_local_dataframe(
        df.sparkSession,
        [
            (i, columns.index(bucket.column), bucket.low, bucket.high)
            for i, bucket in enumerate(buckets)
        ],
        "part int, column_no int, low double, high double",
    )
    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    candidates_df = _unpivot_columns(df, columns).join(
        F.broadcast(bounds_df), "column_no"
    )
    sub_bucket_id = F.floor((value - low) / (high - low) * _BUCKETS_PER_SPLIT)
    return _histogram(
        candidates_df.where(value.between(low, high)), "part", sub_bucket_id
    )
