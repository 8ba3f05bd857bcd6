"""Tests of SHAP values against brute-force Shapley values, and of the tables derived from them."""

import shutil
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from creditloom.errors import MissingInputError
from creditloom.execution import create_local_dataframe
from creditloom.functions.features import MODEL_FEATURES
from creditloom.models.risk_model import RiskModel
from creditloom.models.store import load_model, save_models
from creditloom.operators.explanations import explain, explode_shap_values, waterfall
from creditloom.plans import explanations as jobs
from creditloom.plans.applications import (
    complete_request_features,
    score_single_requests,
)
from creditloom.plans.inputs import customer_features
from creditloom.plans.portfolio import rescore_with_saved_models
from creditloom.plans.training import prepare_training_data
from tests import brute_force
from tests.support import to_pandas, records

FEATURES = list(MODEL_FEATURES)
SUBSETS = brute_force.all_subsets(len(FEATURES))


def pivot_by_feature(shap_pdf, column="shap_value", key="customer_id"):
    return shap_pdf.pivot(index=key, columns="feature", values=column)[FEATURES]


@pytest.fixture(scope="module", params=["small_data", "odd_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def probabilities(spark, data_dir):
    scores_pdf = to_pandas(rescore_with_saved_models(spark, data_dir))
    return scores_pdf.pivot(
        index="customer_id", columns="model_name", values="risk_probability"
    )


@pytest.fixture(scope="module")
def forest_values(spark, data_dir):
    return to_pandas(jobs.forest_shap_values(spark, data_dir))


def test_tree_shap_matches_brute_force_at_varying_depths(spark):
    rng = np.random.default_rng(0)
    feature_names = MODEL_FEATURES[:6]
    trees = tuple(brute_force.random_tree(rng, 5, depth) for depth in (0, 1, 4, 9))
    inputs = rng.integers(-3, 4, (30, 6)) / 2
    inputs[0, :2] = -np.inf, np.inf
    schema = ", ".join(f"{name} double" for name in ("row_no", *feature_names))
    features_df = create_local_dataframe(
        spark, [(i, *row) for i, row in enumerate(inputs)], schema
    )
    model = RiskModel("made up", "boosting", feature_names, intercept=0.3, trees=trees)
    shap_pdf = to_pandas(explode_shap_values(explain(features_df, model), ["row_no"]))
    subsets = brute_force.all_subsets(6)
    for row_no, group in shap_pdf.groupby("row_no"):
        coalition_values = 0.3 + sum(
            brute_force.tree_coalition_values(t, inputs[int(row_no)], subsets)
            for t in trees
        )
        expected = brute_force.shapley_values(coalition_values, subsets)
        assert group["shap_value"].to_numpy() == pytest.approx(expected, abs=1e-12)
        assert group["base_value"].to_numpy() == pytest.approx(coalition_values[0])
        assert group["shap_value"].iloc[5] == 0
    assert "other" not in set(
        to_pandas(waterfall(explain(features_df, model), ["row_no"], 6))["feature"]
    )


def test_forest_shap_values_are_exact(spark, data_dir, forest_values, probabilities):
    shap_pdf = pivot_by_feature(forest_values)
    base_value = forest_values["base_value"].unique().item()
    totals = base_value + shap_pdf.sum(axis=1).to_numpy()
    assert totals == pytest.approx(probabilities["forest"], abs=1e-12)
    trees = load_model(spark, data_dir, "forest").trees
    row = pivot_by_feature(forest_values, "input_value").to_numpy()[0]
    coalition_values = np.mean(
        [brute_force.tree_coalition_values(tree, row, SUBSETS) for tree in trees],
        axis=0,
    )
    expected = brute_force.shapley_values(coalition_values, SUBSETS)
    assert shap_pdf.to_numpy()[0] == pytest.approx(expected, abs=1e-12)


def test_boosting_shap_values_sum_to_log_odds(spark, data_dir, probabilities):
    shap_pdf = to_pandas(jobs.boosting_shap_values(spark, data_dir))
    margins = (
        shap_pdf["base_value"].unique().item()
        + pivot_by_feature(shap_pdf).sum(axis=1).to_numpy()
    )
    assert brute_force.sigmoid(margins) == pytest.approx(
        probabilities["boosting"], abs=1e-12
    )


def test_logistic_shap_values_are_additive_and_close_to_exact(
    spark, data_dir, probabilities
):
    shap_pdf = to_pandas(jobs.logistic_shap_values(spark, data_dir))
    totals = (
        shap_pdf["base_value"].unique().item()
        + pivot_by_feature(shap_pdf).sum(axis=1).to_numpy()
    )
    assert totals == pytest.approx(probabilities["logistic"], abs=1e-9)

    model = load_model(spark, data_dir, "logistic")
    background = pivot_by_feature(
        shap_pdf[shap_pdf["in_background"]], "input_value"
    ).to_numpy()
    assert len(background) == 20
    background_terms = ~SUBSETS @ (background * model.coefficients).T
    for row, estimate in zip(
        pivot_by_feature(shap_pdf, "input_value").to_numpy()[:40],
        pivot_by_feature(shap_pdf).to_numpy(),
    ):
        row_terms = SUBSETS @ (row * model.coefficients)
        margins = model.intercept + row_terms[:, None] + background_terms
        exact = brute_force.shapley_values(
            brute_force.sigmoid(margins).mean(axis=1), SUBSETS
        )
        assert estimate == pytest.approx(exact, abs=0.02)
        assert np.abs(estimate - exact).mean() < 0.005


def test_summary_ranks_by_mean_absolute_shap_value(spark, data_dir, forest_values):
    summary_pdf = (
        to_pandas(jobs.shap_summary(spark, data_dir)).set_index("feature").loc[FEATURES]
    )
    shap_pdf = pivot_by_feature(forest_values)
    inputs_pdf = pivot_by_feature(forest_values, "input_value")
    covariance = (
        (shap_pdf - shap_pdf.mean()) * (inputs_pdf - inputs_pdf.mean())
    ).mean()
    mean_abs_shap = shap_pdf.abs().mean()
    expected = [
        mean_abs_shap,
        shap_pdf.min(),
        shap_pdf.max(),
        covariance,
        mean_abs_shap.rank(ascending=False),
    ]
    assert summary_pdf.to_numpy() == pytest.approx(np.column_stack(expected))


def test_dependence_bins_features_by_decile(spark, data_dir, forest_values):
    unscaled_pdf = to_pandas(customer_features(spark, data_dir)).set_index(
        "customer_id"
    )
    dependence_pdf = to_pandas(jobs.shap_dependence(spark, data_dir)).sort_values(
        "bin_no"
    )
    assert (
        dependence_pdf.groupby("feature")["row_count"].sum() == len(unscaled_pdf)
    ).all()
    for feature in ("total_amount", "monetary_per_day"):
        bins, edges = pd.qcut(
            unscaled_pdf[feature], 10, labels=False, retbins=True, duplicates="drop"
        )
        bin_stats = (
            pivot_by_feature(forest_values)[feature]
            .groupby(bins)
            .agg(["size", "mean", "min", "max"])
        )
        expected = [
            (bin_no, *edges[bin_no : bin_no + 2], *stats)
            for bin_no, *stats in bin_stats.itertuples()
        ]
        actual = dependence_pdf[dependence_pdf["feature"] == feature].drop(
            columns="feature"
        )
        assert actual.to_numpy() == pytest.approx(np.array(expected))


def test_waterfall_groups_six_smallest_contributions_as_other(
    spark, data_dir, forest_values
):
    steps_pdf = to_pandas(jobs.shap_waterfall(spark, data_dir)).sort_values("step_no")
    ranked_pdf = forest_values.assign(
        order=-forest_values["shap_value"].abs().round(12)
    )
    for customer_id, group in ranked_pdf.sort_values(["order", "feature"]).groupby(
        "customer_id"
    ):
        actual = steps_pdf[steps_pdf["customer_id"] == customer_id]
        shap_values = group["shap_value"].to_numpy()
        contributions = np.append(shap_values[:9], shap_values[9:].sum())
        assert actual["feature"].tolist() == [*group["feature"][:9], "other"]
        assert (
            actual["input_value"].dropna().tolist() == group["input_value"][:9].tolist()
        )
        assert actual["contribution"].to_numpy() == pytest.approx(contributions)
        running_totals = group["base_value"].iloc[0] + contributions.cumsum()
        assert actual["running_total"].to_numpy() == pytest.approx(running_totals)


def test_risk_reasons_are_top_positive_shap_values_of_high_risk_requests(
    spark, small_data
):
    features_df = complete_request_features(spark, small_data)
    explained_df = explain(features_df, load_model(spark, small_data, "forest"))
    high_risk_df = (
        score_single_requests(spark, small_data)
        .where("is_high_risk")
        .select("request_id")
    )
    shap_pdf = to_pandas(
        explode_shap_values(explained_df, ["request_id"]).join(
            high_risk_df, "request_id"
        )
    )
    positive_shap_pdf = shap_pdf.query("shap_value > 1e-9").sort_values(
        "shap_value", ascending=False
    )
    unscaled_pdf = to_pandas(features_df).set_index("request_id")
    expected = [
        (request_id, reason_no, feature, unscaled_pdf.at[request_id, feature])
        for request_id, group in positive_shap_pdf.groupby("request_id")
        for reason_no, feature in enumerate(group["feature"][:3], start=1)
    ]
    reasons_df = jobs.request_risk_reasons(spark, small_data)
    assert expected
    assert (
        records(reasons_df.drop("customer_id", "risk_probability", "shap_value"))
        == expected
    )


def test_holdout_sample_is_drawn_from_test_split(spark, medium_data, tmp_path):
    shap_pdf = to_pandas(jobs.explain_holdout_sample(spark, medium_data, tmp_path))
    sample_pdf = (
        shap_pdf.drop_duplicates("draw_no").set_index("customer_id").sort_index()
    )
    holdout_pdf = to_pandas(
        prepare_training_data(spark, medium_data).where("data_split = 'test'")
    )
    assert (
        sorted(sample_pdf["draw_no"]) == list(range(1, 201))
        and len(shap_pdf) == 200 * 15
    )
    assert sample_pdf.index.is_unique and set(sample_pdf.index) < set(
        holdout_pdf["customer_id"]
    )
    probability = sample_pdf["risk_probability"]
    totals = sample_pdf["base_value"] + pivot_by_feature(shap_pdf).sum(axis=1)
    assert totals.to_numpy() == pytest.approx(probability)
    assert list(sample_pdf.index[sample_pdf["is_highest"]]) == [probability.idxmax()]
    assert list(sample_pdf.index[sample_pdf["is_lowest"]]) == [probability.idxmin()]
    assert spark.read.csv(f"{tmp_path}/waterfalls.csv", header=True).count() == 20


def test_holdout_sample_requires_scaler(spark, small_data, tmp_path):
    for table in ("raw_transactions", "risk_labels"):
        shutil.copyfile(f"{small_data}/{table}.parquet", tmp_path / f"{table}.parquet")
    model_without_scaler = replace(
        load_model(spark, small_data, "forest"), scaler_mean=(), scaler_scale=()
    )
    save_models(spark, tmp_path, [model_without_scaler])
    with pytest.raises(MissingInputError, match="no scaler"):
        jobs.explain_holdout_sample(spark, tmp_path)
