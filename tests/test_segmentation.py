"""Test k-means clustering against a reference implementation, and the proxy labels derived from it."""

import json
from datetime import date, timedelta

import numpy as np
import pytest

from creditloom.execution import create_local_dataframe
from creditloom.operators import segments
from creditloom.operators.kmeans import assign_clusters, fit_kmeans, run_lloyd
from creditloom.operators.segments import CLUSTER_FEATURE_COLUMNS, DEFAULT_CENTRES
from creditloom.plans import segmentation
from creditloom.sources.schemas import RISK_LABELS, TRANSACTIONS, TableSpec
from creditloom.sources.tables import read_table
from tests import brute_force
from tests.support import to_pandas, records, write_rows

XY_COLUMNS = ("x", "y")


def make_points_df(spark, points):
    return create_local_dataframe(spark, points, "x double, y double")


@pytest.fixture(scope="module")
def points(spark, medium_data):
    inputs_pdf = to_pandas(segmentation.rfm_cluster_inputs(spark, medium_data))
    return inputs_pdf.sort_values("customer_id")[
        list(CLUSTER_FEATURE_COLUMNS)
    ].to_numpy()


def test_kmeans_recovers_true_clusters_regardless_of_row_order(spark):
    true_centres = np.array([[-10, 0], [0, 10], [10, 0]])
    samples = np.random.default_rng(0).normal(
        np.repeat(true_centres, [900, 60, 40], axis=0)
    )
    fit = fit_kmeans(make_points_df(spark, samples), XY_COLUMNS, [3])[3]
    reordered_fit = fit_kmeans(
        make_points_df(spark, samples[::-1]).repartition(3), XY_COLUMNS, [3]
    )[3]
    assert fit.sizes.tolist() == [900, 60, 40]
    assert fit.centres == pytest.approx(true_centres, abs=0.5)
    assert reordered_fit.centres == pytest.approx(fit.centres)


def test_cluster_count_is_capped_by_distinct_point_count(spark):
    fits = fit_kmeans(
        make_points_df(spark, [(0, 0), (0, 0), (1e-7, 0), (5, 5)]), XY_COLUMNS, [3, 4]
    )
    assert fits[3].sizes.tolist() == fits[4].sizes.tolist() == [2, 1, 1]


def test_ties_go_to_lowest_cluster_index_and_empty_cluster_keeps_its_centre(spark):
    df = make_points_df(spark, [(0, 0)])
    centres = [(1, 0), (-1, 0)]
    assert records(assign_clusters(df, XY_COLUMNS, centres)) == [(0, 0, 0, 1)]
    (fit,) = run_lloyd(df, XY_COLUMNS, [centres])
    assert (fit.means.tolist(), fit.iterations) == ([[0, 0], [-1, 0]], 2)


def test_least_engaged_cluster_is_high_risk(spark):
    means = [(0, 60, 2, 100), (1, 10, 20, 1000), (2, 35, 11, 550)]
    schema = "cluster_no int, recency double, frequency double, monetary_abs double"
    ranked_df = segments.rank_clusters(create_local_dataframe(spark, means, schema))
    actual = records(ranked_df.select("cluster_no", "risk_score", "is_high_risk"))
    assert actual == [(0, 1, 1), (1, 0, 0), (2, 0.5, 0)]


def test_missing_rfm_values_are_imputed_with_median(spark):
    rows = [(1, 0, -10), (None, 2, None), (5, 4, 30)]
    rfm_df = create_local_dataframe(
        spark, rows, "recency int, frequency int, monetary double"
    )
    assert records(segments.preprocess_rfm(rfm_df)) == [
        (1, 1, -10, 10),
        (3, 2, 10, 10),
        (5, 4, 30, 30),
    ]


def test_proxy_labels_are_derived_from_near_optimal_clustering(
    spark, medium_data, points, tmp_path
):
    labelled_df = segmentation.build_proxy_labels(spark, medium_data, tmp_path)
    result_pdf = to_pandas(labelled_df).sort_values("customer_id")
    assignments = result_pdf["cluster_no"].to_numpy()
    means = np.array(
        [points[assignments == cluster_no].mean(axis=0) for cluster_no in range(3)]
    )
    sse = np.square(points - means[assignments]).sum()
    assert sse <= 1.001 * brute_force.best_kmeans_sse(points, 3)

    profile = result_pdf.groupby("cluster_no")[list(segments.ENGAGEMENT_COLUMNS)].mean()
    recency, frequency, monetary = (
        (profile - profile.min()) / np.ptp(profile, axis=0)
    ).T.to_numpy()
    risk_scores = (recency + 1 - frequency + 1 - monetary) / 3
    assert result_pdf["risk_score"].to_numpy() == pytest.approx(
        risk_scores[assignments]
    )
    assert (result_pdf["is_high_risk"] == (assignments == risk_scores.argmax())).all()

    written_df = read_table(spark, tmp_path, RISK_LABELS)
    assert records(written_df) == records(labelled_df.select(*written_df.columns))
    assert json.loads((tmp_path / "dropped_rows.json").read_text())["invalid_time"] > 0


def test_refit_matches_reference_lloyd_and_supports_warm_start(
    spark, medium_data, points, tmp_path
):
    result_pdf = to_pandas(segmentation.refit_segments(spark, medium_data, tmp_path))
    result_pdf = result_pdf.sort_values("customer_id")
    centres, iterations = brute_force.lloyd(points, DEFAULT_CENTRES)
    distances = brute_force.squared_distances(points, centres)
    assert result_pdf["cluster_no"].tolist() == distances.argmin(axis=1).tolist()
    assert result_pdf["squared_distance"].to_numpy() == pytest.approx(
        distances.min(axis=1)
    )
    assert set(result_pdf["rounds"]) == {iterations}

    warm_start_pdf = to_pandas(
        segmentation.refit_segments(spark, medium_data, centres_dir=tmp_path)
    )
    assert set(warm_start_pdf["rounds"]) == {brute_force.lloyd(points, centres)[1]}


def test_sweep_reports_converged_clusterings(spark, medium_data, points):
    sweep_pdf = to_pandas(
        segmentation.segment_count_sweep(spark, medium_data)
    ).sort_values("cluster_no")
    assert sweep_pdf["k"].value_counts().to_dict() == {k: k for k in range(2, 7)}
    for k, clusters_pdf in sweep_pdf.groupby("k"):
        centres = clusters_pdf.filter(like="centre_").to_numpy()
        distances = brute_force.squared_distances(points, centres)
        assignments = distances.argmin(axis=1)
        cluster_sse = np.bincount(assignments, distances.min(axis=1))
        means = np.array(
            [points[assignments == cluster_no].mean(axis=0) for cluster_no in range(k)]
        )
        assert (
            clusters_pdf["customer_count"].tolist() == np.bincount(assignments).tolist()
        )
        assert clusters_pdf["squared_error"].to_numpy() == pytest.approx(cluster_sse)
        assert centres == pytest.approx(means, abs=0.01)
        assert cluster_sse.sum() <= 1.02 * brute_force.best_kmeans_sse(points, k)


def test_risk_grid_and_label_agreement_match_proxy_labels(spark, odd_data):
    labelled_pdf = to_pandas(segmentation.build_proxy_labels(spark, odd_data))
    axes = labelled_pdf[["recency", "frequency"]]
    cells = np.floor(50 * (axes - axes.min()) / np.ptp(axes, axis=0)).clip(upper=49)
    by_cell = labelled_pdf.groupby([cells["recency"], cells["frequency"]])[
        "is_high_risk"
    ]
    expected = by_cell.agg(["size", "mean"]).reset_index().to_numpy()
    assert records(segmentation.proxy_risk_grid(spark, odd_data)) == pytest.approx(
        expected
    )

    known_labels = dict(records(read_table(spark, odd_data, RISK_LABELS)))
    by_segment = labelled_pdf.assign(
        known=labelled_pdf["customer_id"].map(known_labels)
    ).groupby(["cluster_no", "risk_score", "is_high_risk"])
    expected = (
        by_segment["known"].agg(["size", "count", "mean"]).reset_index().to_numpy()
    )
    actual = np.array(
        records(segmentation.proxy_label_agreement(spark, odd_data)), float
    )
    assert actual == pytest.approx(expected, nan_ok=True)


def test_frozen_segments_write_cluster_label_for_every_customer(
    spark, odd_data, tmp_path
):
    clusters_df = segmentation.rank_frozen_segments(spark, odd_data, tmp_path)
    written_df = read_table(spark, tmp_path, RISK_LABELS)
    counts_df = written_df.groupBy(
        written_df["cluster_no"].cast("int"), "is_high_risk"
    ).count()
    expected_df = clusters_df.select("cluster_no", "is_high_risk", "customer_count")
    assert records(counts_df) == records(expected_df)


@pytest.mark.parametrize("partitions", [1, 3, 7])
@pytest.mark.parametrize("amount", [19.99, 1 / 3])
def test_floating_point_error_in_equal_spend_does_not_affect_cluster_ranking(
    spark, partitions, amount
):
    rows = [
        (cluster_no, 100 * cluster_no + 50, 1, amount)
        for cluster_no, size in enumerate((211, 452, 237))
        for _ in range(size)
    ]
    schema = "cluster_no int, recency double, frequency double, monetary_abs double"
    ranked_df = segments.rank_clusters(
        create_local_dataframe(spark, rows, schema).repartition(partitions)
    )
    actual = records(
        ranked_df.select(
            "cluster_no", "mean_monetary_abs", "monetary_norm", "is_high_risk"
        )
    )
    assert actual == [(0, amount, 0, 0), (1, amount, 0, 0), (2, amount, 0, 1)]


def test_least_recent_customers_are_high_risk_when_spend_is_equal(spark, tmp_path):
    dates = [str(date(2024, 1, 1) + timedelta(i * 365 // 900)) for i in range(900)]
    rows = [
        {"customer_id": str(i), "amount": 19.99, "start_time": d}
        for i, d in enumerate(dates)
    ]
    write_rows(tmp_path, TRANSACTIONS, rows)
    labelled_pdf = to_pandas(segmentation.build_proxy_labels(spark, tmp_path))
    recency_by_label = labelled_pdf.groupby("is_high_risk")["recency"]
    assert recency_by_label.min()[1] > recency_by_label.max()[0]
    frozen_pdf = to_pandas(
        segmentation.rank_frozen_segments(spark, tmp_path)
    ).sort_values("mean_recency")
    assert frozen_pdf[["monetary_norm", "is_high_risk"]].values.tolist() == [
        [0, 0],
        [0, 0],
        [0, 1],
    ]


def test_single_outlier_does_not_collapse_initialization_diversity(spark, points):
    # Simulate a customer whose last transaction was in 1900.
    samples = np.vstack([points * [0.2, 1, 1], [110, 0, 0]])
    df = create_local_dataframe(
        spark, samples, ", ".join(f"{name} double" for name in CLUSTER_FEATURE_COLUMNS)
    )
    fits = fit_kmeans(df, CLUSTER_FEATURE_COLUMNS, [3, 6])
    for k, fit in fits.items():
        assert fit.squared_errors.sum() <= 1.02 * brute_force.best_kmeans_sse(
            samples, k
        )
    single_start_fit = fit_kmeans(df, CLUSTER_FEATURE_COLUMNS, [6], starts=1)[6]
    assert fits[6].squared_errors.sum() < single_start_fit.squared_errors.sum()


def test_sensitivity_analysis_reproduces_proxy_labels_for_each_k(
    spark, small_data, tmp_path
):
    result_df = segmentation.proxy_label_sensitivity(
        spark, small_data, tmp_path, [2, 3, 4]
    )
    columns = ["customer_id", "cluster_no", "risk_score", "is_high_risk"]
    for k in (3, 4):
        single_k_df = segmentation.build_proxy_labels(spark, small_data, clusters=k)
        assert records(result_df.where(f"k = {k}").select(columns)) == records(
            single_k_df.select(columns)
        )
    written_df = read_table(spark, tmp_path / "clusters_4", RISK_LABELS)
    assert records(written_df) == records(single_k_df.select(*RISK_LABELS.columns))

    pivoted_pdf = to_pandas(result_df).pivot(index="customer_id", columns="k")
    flags = pivoted_pdf["is_high_risk"]
    assert pivoted_pdf["flagged_count"].eq(flags.sum(axis=1), axis=0).all(axis=None)
    sensitivity_spec = TableSpec(
        "label_sensitivity",
        dict.fromkeys(("k", "flagged_share", "changed_share"), "double"),
    )
    expected = [(k, flags[k].mean(), (flags[k] != flags[3]).mean()) for k in (2, 3, 4)]
    assert records(read_table(spark, tmp_path, sensitivity_spec)) == pytest.approx(
        np.array(expected)
    )
