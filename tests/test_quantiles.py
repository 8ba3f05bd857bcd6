"""Test exact and approximate quantiles against sorted arrays."""

import math

import numpy as np
import pyarrow as pa
import pytest

from creditloom.execution import create_local_dataframe
from creditloom.operators.quantiles import approximate_quantiles, exact_quantiles

QUANTILE_LEVELS = [0, 0.2, 0.25, 0.5, 0.6, 0.99, 1]


@pytest.fixture(scope="module")
def columns():
    rng, size = np.random.default_rng(0), 30_001
    return {
        "heavy_tail": rng.lognormal(5, 3, size) * rng.choice([-1, 1], size),
        "hot_value": np.where(
            rng.random(size) < 1 / 3, 1000.0, rng.normal(1000, 1, size)
        ),
        "adjacent_doubles": 1 + rng.integers(0, 9000, size) * np.finfo(float).eps,
        "nested_clusters": 1e6 + 10.0 ** rng.uniform(-9, 3, size),
        "all_magnitudes": 10.0 ** rng.uniform(-320, 308, size),
        "zeros_and_signs": rng.choice([-1.0, -0.0, 0.0, 1.0], size),
        "constant": np.full(size, 0.1),
    }


def test_exact_quantiles_match_sorted_values(spark, columns):
    df = spark.createDataFrame(pa.table(columns)).repartition(7)
    summaries = exact_quantiles(df, list(columns), QUANTILE_LEVELS)
    for name, values in columns.items():
        ranks = [round(level * (len(values) - 1)) for level in QUANTILE_LEVELS]
        assert (
            list(summaries[name].quantiles.values()) == np.sort(values)[ranks].tolist()
        ), name


def test_quantiles_interpolate_and_exclude_missing_values(spark):
    values = [*range(1, 11), None, math.nan, math.inf]
    df = create_local_dataframe(
        spark, [(value, None) for value in values], "x double, blank double"
    )
    summaries = exact_quantiles(df, ["x", "blank"], [0, 0.2, 0.4, 0.6, 0.8, 1])
    assert list(summaries["x"].quantiles.values()) == [1, 2.8, 4.6, 6.4, 8.2, 10]
    assert (summaries["x"].count, summaries["x"].missing) == (10, 3)
    assert set(summaries["blank"].quantiles.values()) == {None}


def test_interpolation_between_extremes_does_not_overflow(spark):
    df = create_local_dataframe(spark, [(-1.7e308,), (1.7e308,)], "x double")
    assert exact_quantiles(df, ["x"], [0.5])["x"].quantiles == {0.5: 0.0}


def test_approximate_quantiles_stay_within_rank_error_bound(spark, columns):
    df = spark.createDataFrame(pa.table(columns)).repartition(23)
    for name, summary in approximate_quantiles(
        df, list(columns), QUANTILE_LEVELS
    ).items():
        values = columns[name]
        assert (summary.quantiles[0], summary.quantiles[1]) == (
            values.min(),
            values.max(),
        )
        for level, estimate in summary.quantiles.items():
            assert (values < estimate).sum() <= (level + 0.001) * len(values) + 1
            assert (values <= estimate).sum() >= (level - 0.001) * len(values) - 1
