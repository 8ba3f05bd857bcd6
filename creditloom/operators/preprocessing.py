"""Imputation, outlier capping, scaling and one-hot encoding.

Each transformer is fitted on one DataFrame and can then be applied to any other, batch or streaming.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.execution import checkpoint_to_storage
from creditloom.functions.numbers import finite
from creditloom.operators.columns import coerce_numeric, most_frequent_category
from creditloom.operators.lookups import translate
from creditloom.operators.quantiles import exact_quantiles, value_ranges

# Values within this relative tolerance differ only by floating-point rounding error.
_CONSTANT_RANGE_TOLERANCE = 1e-14


@dataclass(frozen=True)
class Imputer:
    """Imputes missing values with a per-column fill value, which is None for an empty column."""

    fills: dict[str, float | str | None]

    @classmethod
    def fit_medians(cls, df: DataFrame, columns: Sequence[str]) -> "Imputer":
        """Fit an imputer on each column's exact median."""
        distributions = exact_quantiles(df, columns, [0.5])
        return cls({name: distributions[name].quantiles[0.5] for name in columns})

    @classmethod
    def fit_means(cls, df: DataFrame, columns: Sequence[str]) -> "Imputer":
        """Fit an imputer on each column's mean."""
        means = df.agg(*(F.avg(finite(name)) for name in columns)).first()
        return cls(dict(zip(columns, means)))

    @classmethod
    def fit_modes(cls, counts_df: DataFrame) -> "Imputer":
        """Fit an imputer on each column's mode, given the output of ``count_categories``."""
        return cls(
            dict(
                counts_df.groupBy("column_name").agg(most_frequent_category()).collect()
            )
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Fill missing values, leaving all other values unchanged."""
        return df.withColumns(
            {
                name: F.coalesce(
                    name if isinstance(fill_value, str) else finite(name),
                    F.lit(fill_value),
                )
                for name, fill_value in self.fills.items()
            }
        )


@dataclass(frozen=True)
class Standardizer:
    """Z-score scaler using the population standard deviation (0 for constant or empty columns)."""

    means: dict[str, float]
    deviations: dict[str, float]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Standardizer":
        """Compute the mean and standard deviation of all ``columns`` in one pass."""
        stats = coerce_numeric(df, columns).agg(*cls.moments(columns)).first()
        return cls.from_moments(columns, stats)

    @staticmethod
    def moments(columns: Sequence[str]) -> list[Column]:
        """Return [mean, stddev] aggregates for double columns whose values are finite or null."""
        # Merging partial aggregates can give a constant column a tiny stddev, so check min < max.
        return [
            F.array(F.avg(name), F.when(F.min(name) < F.max(name), F.stddev_pop(name)))
            for name in columns
        ]

    @classmethod
    def from_moments(cls, columns: Sequence[str], moments: Sequence) -> "Standardizer":
        """Build a standardizer from the collected results of :meth:`moments`."""
        stats = np.array(moments, float)
        means, stddevs = np.where(np.isfinite(stats), stats, 0.0).T.tolist()
        return cls(dict(zip(columns, means)), dict(zip(columns, stddevs)))

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each column with its z-score. Missing values and constant columns map to 0."""
        return df.withColumns({name: self._z_score(name) for name in self.means})

    def _z_score(self, name: str) -> Column:
        if not self.deviations[name]:
            return F.lit(0.0)
        return F.coalesce(
            (finite(name) - self.means[name]) / self.deviations[name], F.lit(0.0)
        )


@dataclass(frozen=True)
class OneHotEncoder:
    """One-hot encoder with a lexicographically indexed (column_name, category, position) table."""

    categories: DataFrame
    widths: dict[str, int]

    @classmethod
    def fit(cls, counts_df: DataFrame, columns: Sequence[str]) -> "OneHotEncoder":
        """Index the categories of ``columns``, given the output of ``count_categories``."""
        # Each window partition holds one column's categories, so it is no longer than an encoded array.
        position = (
            F.row_number().over(Window.partitionBy("column_name").orderBy("category"))
            - 1
        )
        categories_df = checkpoint_to_storage(
            counts_df.select("column_name", "category", position.alias("position"))
        )
        cardinalities = dict(categories_df.groupBy("column_name").count().collect())
        return cls(
            categories_df, {name: cardinalities.get(name, 0) for name in columns}
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each column with a one-hot array. Unseen categories map to all zeros."""
        key_exprs = {name: F.col(name).cast("string") for name in self.widths}
        encoded_cols = {
            name: _one_hot(F.col(f"{name}_position"), width)
            for name, width in self.widths.items()
        }
        indexed_df = translate(df, self.categories, key_exprs)
        return indexed_df.withColumns(encoded_cols).select(*df.columns)


def cap_long_tails(
    df: DataFrame,
    columns: Sequence[str],
    quantile: float = 0.99,
    median_multiple: float = 10.0,
) -> DataFrame:
    """Cap each column at ``quantile`` if that value exceeds ``median_multiple`` times the median."""
    capped_cols = {}
    for name, distribution in exact_quantiles(df, columns, [0.5, quantile]).items():
        median = distribution.quantiles[0.5]
        cap = distribution.quantiles[quantile]
        if distribution.count and cap > median_multiple * median:
            capped_cols[name] = F.when(finite(name) > cap, cap).otherwise(F.col(name))
    return df.withColumns(capped_cols)


def min_max_scale(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Scale each column to [0, 1]. Columns that are constant up to rounding error map to 0."""

    def scale_column(name: str, low: float, high: float) -> Column:
        is_constant = math.isclose(low, high, rel_tol=_CONSTANT_RANGE_TOLERANCE)
        return F.lit(0.0) if is_constant else (finite(name) - low) / (high - low)

    ranges = value_ranges(df, columns)
    return df.withColumns(
        {name: scale_column(name, *bounds) for name, bounds in ranges.items()}
    )


def _one_hot(position: Column, width: int) -> Column:
    zero = F.lit(0)
    encoded = F.concat(
        F.array_repeat(zero, position),
        F.array(F.lit(1)),
        F.array_repeat(zero, width - 1 - position),
    )
    return F.coalesce(encoded, F.array_repeat(zero, width))
