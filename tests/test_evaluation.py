"""Tests of classifier metrics against hand-computed values, and approximations against exact ones."""

from functools import reduce

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from creditloom.execution import create_local_dataframe
from creditloom.operators import evaluation
from creditloom.operators.transactions import with_transaction_features
from creditloom.plans import evidence, exploration, monitoring
from creditloom.plans.monitoring_sql import MODEL_LEADERBOARD
from creditloom.sources.tables import read_transactions
from tests import brute_force
from tests.support import to_pandas, records, run_sql


def scored(spark, labels, scores):
    rows = [("m", label, score) for label, score in zip(labels, scores)]
    return create_local_dataframe(
        spark, rows, "model_name string, is_high_risk int, score double"
    )


@pytest.fixture(scope="module", params=["medium_data", "odd_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def transactions(spark, data_dir):
    features_pdf = to_pandas(
        with_transaction_features(read_transactions(spark, data_dir))
    )
    amounts_pdf = features_pdf[["amount", "txn_value"]]
    return features_pdf.assign(**amounts_pdf.where(np.isfinite(amounts_pdf)))


def assert_within_rank_error(values, quantile, estimate):
    assert (values < estimate).sum() <= (quantile + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - 0.001) * len(values) - 1


def test_threshold_metrics_match_hand_computed_values(spark):
    scores_df = scored(spark, [0, 1, 0, 1, 0, 1, 0, 1], [0, 1, 0, 0, 1, 1, 0, 1])
    assert records(
        evaluation.evaluate(scores_df).select(*evaluation.METRIC_COLUMNS)
    ) == [(0.75,) * 5]
    assert records(evaluation.confusion_matrix(scores_df)) == [
        ("m", 0, 3, 1),
        ("m", 1, 1, 3),
    ]


def test_tied_scores_share_one_roc_point_and_get_half_auc_credit(spark):
    scores_df = scored(spark, [0, 0, 1, 1], [0.1, 0.4, 0.4, 0.8])
    curve = records(
        evaluation.roc_curve(scores_df).select("point_no", "threshold", "tpr", "fpr")
    )
    assert curve == [
        (0, None, 0, 0),
        (1, 0.8, 0.5, 0),
        (2, 0.4, 1, 0.5),
        (3, 0.1, 1, 1),
    ]
    assert evaluation.evaluate(scores_df).first().roc_auc == 0.875


def test_single_class_has_null_auc_and_zero_precision(spark):
    metrics_df = evaluation.evaluate(scored(spark, [0, 0], [0.1, 0.2]))
    assert records(metrics_df.select(*evaluation.METRIC_COLUMNS)) == [
        (1, 0, 0, 0, None)
    ]


def test_approx_auc_is_accurate_for_narrow_score_range(spark):
    rng = np.random.default_rng(0)
    labels = (rng.random(20_000) < 0.05).astype("int32")
    scores = 0.5 + 1e-9 * (labels + rng.normal(size=len(labels)))
    table = pa.table(
        {"model_name": ["m"] * len(labels), "is_high_risk": labels, "score": scores}
    )
    estimate = evaluation.approximate_auc(
        spark.createDataFrame(table).repartition(9)
    ).first()
    assert (estimate.bad_count, estimate.good_count) == (
        labels.sum(),
        (1 - labels).sum(),
    )
    assert estimate.auc_estimate == pytest.approx(
        brute_force.roc_auc(labels, scores), abs=0.001
    )


def test_approx_auc_matches_exact_auc_on_score_log(spark, data_dir):
    expected = run_sql(data_dir, MODEL_LEADERBOARD).select(["model_name", "roc_auc"])
    estimates_df = monitoring.approx_roc_auc(spark, data_dir).select(
        "model_name", "auc_estimate"
    )
    assert dict(records(estimates_df)) == pytest.approx(
        dict(records(expected)), abs=0.001
    )


def test_approx_quantiles_are_within_rank_error(spark, data_dir, transactions):
    for column, percentile, count, estimate in records(
        exploration.approx_quantiles(spark, data_dir)
    ):
        assert count == transactions[column].count()
        assert_within_rank_error(
            transactions[column].dropna(), percentile / 100, estimate
        )


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir, transactions):
    for column, count, estimate, is_low_cardinality in records(
        exploration.approx_distinct_counts(spark, data_dir)
    ):
        assert count == transactions[column].count()
        assert estimate == pytest.approx(transactions[column].nunique(), rel=0.03)
        assert is_low_cardinality == (estimate < 20)


def test_approx_information_value_is_exact_for_its_cut_points(
    spark, data_dir, transactions
):
    for column, count, cut_points, iv, _ in records(
        evidence.approx_information_value(spark, data_dir)
    ):
        values = transactions[column]
        assert count == values.count()
        for quantile, cut_point in zip((0.2, 0.4, 0.6, 0.8), cut_points, strict=True):
            assert_within_rank_error(values.dropna(), quantile, cut_point)
        inner_edges = sorted({values.min(), *cut_points, values.max()})[1:-1]
        bins = np.where(values.isna(), 5, np.searchsorted(inner_edges, values))
        bins_by_class = (
            bins[transactions["fraud_result"] == label] for label in (0, 1)
        )
        good_dist, bad_dist = (
            np.bincount(class_bins, minlength=6) / len(class_bins)
            for class_bins in bins_by_class
        )
        assert iv == pytest.approx(
            (good_dist - bad_dist) @ np.log((good_dist + 1e-10) / (bad_dist + 1e-10))
        )


def test_best_cutoff_separates_classes_for_inverted_scores(spark):
    scores_df = scored(spark, [1, 1, 0, 0], [0.1, 0.2, 0.8, 0.9])
    assert records(evaluation.best_cutoffs(scores_df)) == [("m", 0.8, 0, 1, 1, True)]


def test_approx_auc_weights_skewed_partitions(spark):
    rng = np.random.default_rng(0)
    labels = np.sort(rng.random(5000) < 0.3).astype(int)
    scores = np.sort(rng.random(5000)) + rng.normal(0, 0.4, 5000)
    partition_dfs = [
        scored(spark, labels[indices], scores[indices])
        for indices in np.split(np.arange(5000), [50, 4000])
    ]
    _, bad_count, good_count, estimate = evaluation.approximate_auc(
        reduce(DataFrame.union, partition_dfs)
    ).first()
    assert (bad_count, good_count) == (labels.sum(), 5000 - labels.sum())
    assert estimate == pytest.approx(brute_force.roc_auc(labels, scores), abs=0.001)


def test_calibration_compares_mean_score_to_observed_rate_per_bin(spark):
    scores_df = scored(spark, [0, 0, 1, 1, 0, 1], [0.0, 0.05, 0.1, 0.9, 0.95, 1.0])
    expected = [("m", 0, 2, 0.025, 0), ("m", 1, 1, 0.1, 1), ("m", 9, 3, 0.95, 2 / 3)]
    assert records(evaluation.calibration(scores_df)) == [
        pytest.approx(row) for row in expected
    ]
