"""Test fitted preprocessing steps and Weight of Evidence (WoE) against hand-computed values."""

import json
import math

import numpy as np
import pytest

from creditloom.errors import MissingInputError
from creditloom.execution import create_local_dataframe
from creditloom.operators.binning import Binning
from creditloom.operators.columns import coerce_numeric, count_categories
from creditloom.operators.preprocessing import (
    Imputer,
    OneHotEncoder,
    Standardizer,
    cap_long_tails,
    min_max_scale,
)
from creditloom.operators.woe import WoeEncoder, with_target
from creditloom.plans.evidence import build_woe_dataset, information_value_ranking
from tests.support import to_pandas, records


def column(spark, values, data_type="double"):
    return create_local_dataframe(spark, zip(values), f"x {data_type}")


def collect_values(df):
    return df.toArrow()["x"].to_pylist()


def test_imputer_fills_missing_values_with_interpolated_median_or_mean(spark):
    df = column(spark, [1, 2, 3, 10, None, math.nan])
    assert collect_values(Imputer.fit_medians(df, ["x"]).transform(df)) == [
        1,
        2,
        3,
        10,
        2.5,
        2.5,
    ]
    assert collect_values(Imputer.fit_means(df, ["x"]).transform(df)) == [
        1,
        2,
        3,
        10,
        4,
        4,
    ]


def test_mode_ties_are_broken_lexicographically(spark):
    df = column(spark, ["b", "b", "B", "B", "A", None], "string")
    assert Imputer.fit_modes(count_categories(df, ["x"])).fills == {"x": "B"}


def test_strings_are_coerced_to_numbers(spark):
    df = column(spark, ["1.5", "many", "NaN", None], "string")
    assert collect_values(coerce_numeric(df, ["x"])) == [1.5, None, None, None]


def test_only_very_long_tails_are_capped(spark):
    assert (
        collect_values(cap_long_tails(column(spark, [1, 1, 1, 1, 1000]), ["x"]))[-1]
        == 960.04
    )
    assert (
        collect_values(cap_long_tails(column(spark, [1, 2, 3, 4, 5]), ["x"]))[-1] == 5
    )


def test_standardized_columns_have_zero_mean_and_unit_population_stddev(spark):
    df = column(spark, np.random.default_rng(0).normal(5, 3, 100))
    scaled = np.array(collect_values(Standardizer.fit(df, ["x"]).transform(df)))
    assert (scaled.mean(), scaled.std()) == pytest.approx((0, 1))


def test_constant_column_scales_to_zero_regardless_of_partitioning(spark):
    scaler = Standardizer.fit(column(spark, [0.1] * 1000).repartition(7), ["x"])
    assert collect_values(scaler.transform(column(spark, [0.1, 5.0]))) == [0, 0]


def test_min_max_scaling(spark):
    assert collect_values(min_max_scale(column(spark, [2, 3, 6]), ["x"])) == [
        0,
        0.25,
        1,
    ]
    assert collect_values(min_max_scale(column(spark, [2, 2]), ["x"])) == [0, 0]


def test_unseen_category_is_encoded_as_all_zeros(spark):
    frequencies = count_categories(column(spark, ["web", "", "app"], "string"), ["x"])
    encoder = OneHotEncoder.fit(frequencies, ["x"])
    encoded_df = encoder.transform(column(spark, ["app", "App"], "string"))
    assert collect_values(encoded_df) == [[0, 1, 0], [0, 0, 0]]


def test_positive_woe_indicates_lower_risk(spark):
    rows = [("A", 0)] * 3 + [("A", 1), ("B", 0)] + [("B", 1)] * 3 + [("C", None)]
    df = create_local_dataframe(spark, rows, "x string, is_high_risk int")
    encoder = WoeEncoder.fit(df, Binning.by_quantiles(df, ["x"]))
    woe_by_category = dict(records(encoder.transform(df).select("x", "x_woe")))
    assert woe_by_category == pytest.approx(
        {"A": math.log(3), "B": -math.log(3), "C": 0}
    )
    iv_rows = records(encoder.information_values().select("iv", "strength"))
    assert iv_rows == [(pytest.approx(math.log(3)), "Strong")]


def test_binary_feature_collapses_into_one_bin_unless_declared_categorical(spark):
    df = create_local_dataframe(
        spark, [(0, 0)] * 70 + [(1, 1)] * 30, "x int, is_high_risk int"
    )
    for categorical, expected_bins in (((), 1), (("x",), 2)):
        binning = Binning.by_quantiles(df, ["x"], categorical=categorical)
        assert WoeEncoder.fit(df, binning).evidence().count() == expected_bins


def test_target_falls_back_from_label_to_fraud_result_to_negative_amount(spark):
    df = create_local_dataframe(
        spark, [(0, 2, -5.0)], "is_high_risk int, fraud_result int, amount double"
    )
    input_dfs = [df, df.drop("is_high_risk"), df.select("amount")]
    assert [with_target(input_df).first().is_high_risk for input_df in input_dfs] == [
        0,
        None,
        1,
    ]


def test_random_target_requires_opt_in(spark):
    with pytest.raises(MissingInputError):
        with_target(spark.range(1))
    placeholder_pdf = to_pandas(with_target(spark.range(10_000), random_key="id"))
    assert placeholder_pdf["is_high_risk"].mean() == pytest.approx(0.1, abs=0.01)


def test_woe_dataset_writes_bins_and_selected_features(spark, odd_data, tmp_path):
    result_df = build_woe_dataset(spark, odd_data, tmp_path)
    written_df = spark.read.parquet(f"{tmp_path}/encoded_transactions.parquet")
    assert {"memo", *result_df.columns} <= set(written_df.columns)
    reencoded_df = WoeEncoder.load(spark, f"{tmp_path}/bins").transform(written_df)
    assert records(reencoded_df.select(*result_df.columns)) == records(result_df)

    ranking_pdf = to_pandas(information_value_ranking(spark, odd_data)).sort_values(
        "iv_rank"
    )
    selected_features = (tmp_path / "selected_features.txt").read_text().split()
    report = json.loads((tmp_path / "feature_screening.json").read_text())
    assert selected_features == ranking_pdf["selected_name"].dropna().tolist()
    assert report["top_five"] == ranking_pdf["feature"].head().tolist()
    assert report["predictive_share"] == len(selected_features) / 12
