"""Binning for Weight of Evidence and drift: intervals for numbers, one bin per category."""

import math
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.expressions import constant
from creditloom.functions.numbers import finite, right_closed_bin
from creditloom.operators.columns import NUMERIC, columns_of_kind
from creditloom.operators.quantiles import Distribution, exact_quantiles, value_ranges

MISSING_BIN = "MISSING"
DEFAULT_BINS = 5


def quantile_levels(bins: int = DEFAULT_BINS) -> list[float]:
    """Return the quantile levels, from 0 to 1, that define ``bins`` equal-frequency bins."""
    return [i / bins for i in range(bins + 1)]


def category_bin(name: str) -> Column:
    """Return a categorical feature's bin: its value as a string, or ``MISSING_BIN`` if null."""
    return F.coalesce(F.col(name).cast("string"), F.lit(MISSING_BIN))


@dataclass(frozen=True)
class Binning:
    """The features to bin, with distinct bin edges in ascending order for the numeric ones.

    Intervals are right-closed and indexed from 0. The first and last are unbounded, so values
    outside the fitted range are still assigned to a bin.
    """

    features: list[str]
    edges: dict[str, list[float]]

    @classmethod
    def by_quantiles(
        cls,
        df: DataFrame,
        features: Sequence[str],
        bins: int = DEFAULT_BINS,
        categorical: Collection[str] = (),
    ) -> "Binning":
        """Bin by exact quantiles. Pass flags and codes as ``categorical``, or ties merge bins."""
        numeric_cols = _select_numeric_features(df, features, categorical)
        return cls.from_quantiles(
            features, exact_quantiles(df, numeric_cols, quantile_levels(bins))
        )

    @classmethod
    def from_quantiles(
        cls, features: Sequence[str], distributions: Mapping[str, Distribution]
    ) -> "Binning":
        """Build bins from precomputed exact or approximate quantiles."""
        edges = {
            name: sorted(set(distribution.quantiles.values()) - {None})
            for name, distribution in distributions.items()
        }
        return cls(list(features), edges)

    @classmethod
    def by_equal_width(
        cls,
        df: DataFrame,
        features: Sequence[str],
        bins: int = DEFAULT_BINS,
        categorical: Collection[str] = (),
    ) -> "Binning":
        """Split each numeric range into equal-width bins, for features with duplicate quantiles."""
        edges = {
            name: [] for name in _select_numeric_features(df, features, categorical)
        }
        for name, (low, high) in value_ranges(df, list(edges)).items():
            lower_edges = {low + (high - low) * i / bins for i in range(bins)}
            edges[name] = sorted(lower_edges | {high})
        return cls(list(features), edges)

    def by_interval(self, name: str, bin_values: Mapping[str, float]) -> Column:
        """Map a numeric feature to its bin's entry in ``bin_values``, using only comparisons."""
        inner_edges = self.edges[name][1:-1]
        interval_values = [bin_values.get(str(i)) for i in range(len(inner_edges) + 1)]
        bin_value = right_closed_bin(F.col(name), inner_edges, interval_values)
        return F.when(finite(name).isNull(), bin_values.get(MISSING_BIN)).otherwise(
            bin_value
        )

    def aggregate(
        self, df: DataFrame, *agg_exprs: Column, by: Sequence[str] = ()
    ) -> DataFrame:
        """Compute ``agg_exprs`` grouped by feature, bin and the ``by`` columns.

        Each output row has a ``feature`` and a ``bin``: an interval index as a string, a category
        or ``MISSING_BIN``. ``lower_edge`` and ``upper_edge`` are set only for intervals.
        """
        keys = ("_feature_no", "_interval", "_category")
        feature_idx, interval, category = map(F.col, keys)
        agg_df = self._stack(df).groupBy(*keys, *by).agg(*agg_exprs)
        all_edges = [self.edges.get(name, []) for name in self.features]
        edges = constant(all_edges, "array<array<double>>")[feature_idx]
        lower_edge = F.get(edges, interval)
        upper_edge = F.when(
            interval >= 0, F.coalesce(F.get(edges, interval + 1), lower_edge)
        )
        return agg_df.select(
            constant(self.features, "array<string>")[feature_idx].alias("feature"),
            F.when(interval >= 0, interval.cast("string"))
            .otherwise(category)
            .alias("bin"),
            lower_edge.alias("lower_edge"),
            upper_edge.alias("upper_edge"),
            *agg_df.columns[len(keys) :],
        )

    def _stack(self, df: DataFrame) -> DataFrame:
        """Unpivot to one row per input row and feature, with its interval or (if -1) its category.

        Binning after the unpivot keeps the generated code small regardless of the number of edges,
        and the grouping keys are cheap to hash.
        """
        numbers, categories = [], []
        for name in self.features:
            numbers.append(
                finite(name) if name in self.edges else F.lit(None).cast("double")
            )
            categories.append(
                F.lit(MISSING_BIN) if name in self.edges else category_bin(name)
            )
        unpivoted_df = df.withColumn("_categories", F.array(*categories)).select(
            "*", F.posexplode(F.array(*numbers)).alias("_feature_no", "_number")
        )
        feature_idx = F.col("_feature_no")
        number = F.col("_number")
        inner_edges = [self.edges.get(name, [])[1:-1] for name in self.features]
        above_edge_flags = [
            (number > constant(nth_edges, "array<double>")[feature_idx]).cast("int")
            for nth_edges in zip_longest(*inner_edges, fillvalue=math.inf)
        ]
        category = F.col("_categories")[feature_idx]
        return unpivoted_df.withColumns(
            {
                "_interval": F.when(number.isNull(), -1).otherwise(
                    sum(above_edge_flags)
                ),
                "_category": F.when(number.isNull(), category).otherwise(""),
            }
        )


def _select_numeric_features(
    df: DataFrame, features: Sequence[str], categorical: Collection[str]
) -> list[str]:
    numeric_cols = set(columns_of_kind(df, NUMERIC)) - set(categorical)
    return [name for name in features if name in numeric_cols]
