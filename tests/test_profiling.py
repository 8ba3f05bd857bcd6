"""Test exploratory statistics against NumPy, pandas and hand-computed values."""

import math

import numpy as np
import pandas as pd
import pytest

from creditloom.execution import create_local_dataframe
from creditloom.functions.features import MODEL_FEATURES
from creditloom.operators import charts, profiling
from creditloom.operators.binning import Binning
from creditloom.operators.columns import count_categories
from creditloom.operators.drift import population_drift
from creditloom.operators.quantiles import approximate_quantiles
from creditloom.operators.woe import WoeEncoder
from creditloom.plans.customers import (
    customer_model_features,
    strong_feature_correlations,
)
from tests.support import to_pandas, records

# The quartiles are 2, 4 and 6, so the IQR fences are -4 and 12.
AMOUNTS = [-5, 1, 2, 3, 4, 5, 6, 12, 40, None, math.nan, math.inf]
CHANNELS = ["web", "app", "web", "app", "", "Web", *[None] * 6]


@pytest.fixture(scope="module")
def rows(spark):
    values = [(row_id, *row, None) for row_id, row in enumerate(zip(AMOUNTS, CHANNELS))]
    return create_local_dataframe(
        spark, values, "id int, amount double, channel string, start_time string"
    )


@pytest.fixture(scope="module")
def quartiles(rows):
    return profiling.quartiles_of(rows, ["amount"])


def test_overview_ranks_columns_by_missing_count(rows):
    assert records(profiling.column_overview(rows)) == [
        ("amount", "double", "numeric", False, 12, 3, 25, 3),
        ("channel", "string", "text", False, 12, 6, 50, 2),
        ("id", "int", "numeric", False, 12, 0, 0, 4),
        ("start_time", "string", "text", True, 12, 12, 100, 1),
    ]


def test_describe_numeric_excludes_missing_values(rows, quartiles):
    ((_, _, *stats),) = records(profiling.describe_numeric(rows, quartiles))
    assert stats == pytest.approx(
        [9, 68 / 9, np.std(AMOUNTS[:9], ddof=1), -5, 2, 4, 6, 40]
    )


def test_describe_text_is_exact_and_breaks_ties_lexicographically(rows):
    columns = ["channel", "start_time"]
    assert records(
        profiling.describe_text(count_categories(rows, columns), columns)
    ) == [
        ("channel", "text", 6, 4, "app", 2),
        ("start_time", "text", 0, 0, None, None),
    ]


def test_whiskers_end_at_most_extreme_values_within_inclusive_fences(rows, quartiles):
    ((_, *stats),) = records(profiling.box_plot_summary(rows, quartiles))
    assert stats == pytest.approx([2, 4, 6, -4, 12, 1, 12, 2, 100 * 2 / 12])
    assert records(profiling.find_outliers(rows, quartiles, ["id"])) == [
        (0, "amount", -5, "low", -4, 12),
        (8, "amount", 40, "high", -4, 12),
    ]


def test_category_counts_only_include_columns_below_cardinality_limit(rows):
    frequencies = count_categories(rows, profiling.find_categorical_candidates(rows))
    ranked = records(
        profiling.category_counts(frequencies, limit=5).drop("column_name")
    )
    assert ranked == [("", 1, 3), ("Web", 1, 4), ("app", 2, 1), ("web", 2, 2)]
    assert profiling.category_counts(frequencies, limit=4).isEmpty()


def test_class_distribution_and_top_values_exclude_nulls(rows):
    percentages = dict(
        records(profiling.class_distribution(rows, "channel").drop("row_count"))
    )
    assert percentages == pytest.approx(
        {"": 100 / 6, "Web": 100 / 6, "app": 100 / 3, "web": 100 / 3}
    )
    top_df = profiling.top_values(
        profiling.value_counts(rows, "channel"), "channel", 3, "rank"
    )
    assert records(top_df) == [("", 1, 3), ("app", 2, 1), ("web", 2, 2)]


def test_correlations_use_pairwise_complete_rows(spark):
    rng = np.random.default_rng(0)
    values = (
        rng.normal(size=(200, 3)) @ [[1, -1, 0, 0], [0, 1, 0.1, 0], [0, 0, 1, 0]] + 0.1
    )
    values[rng.random(values.shape) < 0.2] = np.nan
    df = create_local_dataframe(
        spark, values, "a double, b double, c double, d double"
    ).repartition(3)
    actual_pdf = to_pandas(profiling.correlation_matrix(df, df.columns))
    matrix = actual_pdf.pivot(index="column_a", columns="column_b")
    expected = pd.DataFrame(values).corr().to_numpy()
    valid_mask = np.isfinite(values).astype(int)
    assert matrix["pearson_r"].to_numpy() == pytest.approx(expected, nan_ok=True)
    assert (matrix["pair_count"].to_numpy() == valid_mask.T @ valid_mask).all()
    assert np.argwhere(matrix["is_strong"].to_numpy()).tolist() == [[0, 1], [1, 0]]


def test_strong_feature_pairs_have_absolute_correlation_above_threshold(
    spark, small_data
):
    matrix = to_pandas(customer_model_features(spark, small_data))[
        list(MODEL_FEATURES)
    ].corr()
    expected = matrix.where(np.triu(matrix.abs() > 0.5, k=1)).stack().dropna()
    actual = {
        (a, b): r for a, b, r in records(strong_feature_correlations(spark, small_data))
    }
    assert actual == pytest.approx(expected.to_dict())


def test_density_curve_matches_gaussian_kde(rows):
    values = np.array(AMOUNTS[:9])
    grid = np.linspace(-5, 40, 200)
    bandwidth = values.std(ddof=1) * 9**-0.2
    kernels = np.exp(-0.5 * ((grid[:, None] - values) / bandwidth) ** 2) / (
        bandwidth * math.tau**0.5
    )
    curve = np.array(
        records(charts.density_curves(rows, ["amount"]).drop("column_name"))
    )
    assert curve == pytest.approx(
        np.column_stack([range(200), grid, kernels.mean(axis=1)])
    )


def test_equal_width_bins_are_right_closed(spark):
    df = create_local_dataframe(
        spark, [(0, 0), (2, 0), (2, 1), (3, 0), (10, 1)], "x double, is_high_risk int"
    )
    woe_df = WoeEncoder.fit(df, Binning.by_equal_width(df, ["x"])).evidence()
    bins = records(woe_df.select("lower_edge", "upper_edge", "good", "bad", "woe"))
    assert [row[:4] for row in bins] == [(0, 2, 2, 1), (2, 4, 1, 0), (8, 10, 0, 1)]
    assert [row[4] for row in bins] == pytest.approx(np.log([4 / 3, 1e10 / 3, 2e-10]))


def test_drift_matches_population_stability_index(spark):
    baseline_df = create_local_dataframe(spark, zip([1, 2, 3, 4]), "x double")
    current_df = create_local_dataframe(
        spark, zip([1, 4, 0, 3, 4, 9], "aabbbb"), "x double, month string"
    )
    drift = records(population_drift(baseline_df, current_df, ["x"], "month", bins=2))
    assert drift == [("x", "a", 2, 0), ("x", "b", 4, pytest.approx(math.log(3) / 4))]


def test_sketches_stay_within_error_bounds_with_more_partitions_than_merge_groups(
    spark,
):
    df = spark.range(0, 100_000, 1, 150).selectExpr("id", "string(id % 5000) AS text")
    levels = [0, 0.2, 0.5, 0.99, 1]
    estimates = approximate_quantiles(df, ["id"], levels)["id"].quantiles
    assert estimates == pytest.approx(
        {level: level * 99_999 for level in levels}, abs=100
    )
    distinct_counts = records(profiling.estimate_distinct(df, ["text"]))
    assert distinct_counts == [("text", 100_000, pytest.approx(5000, rel=0.03))]
