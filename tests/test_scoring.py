"""Test stored models, request validation and quarantine. The requests are synthetic."""

import json
import math

import numpy as np
import pytest
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.linalg import Vectors

from creditloom.errors import MissingInputError, ModelTooLargeError
from creditloom.execution import checkpoint_to_storage, create_local_dataframe
from creditloom.functions.features import MODEL_FEATURES
from creditloom.models import store
from creditloom.models.risk_model import RiskModel
from creditloom.operators.customers import with_derived_features
from creditloom.operators.explanations import confident_examples
from creditloom.operators.profiles import derive_profile_features
from creditloom.operators.scoring import predict_records, with_probability
from creditloom.plans import applications
from creditloom.sources.requests import parse_records
from tests import brute_force
from tests.odd_tables import EDGE_CASE_RECORDS, body
from tests.support import to_pandas, records

CONSTANT_RISK_MODEL = RiskModel(
    "flat", "logistic", ("none",), coefficients=(0,), intercept=-math.log(4)
)


def parse_bodies(spark, *bodies):
    return parse_records(create_local_dataframe(spark, zip(bodies), "body string"))


def test_requests_are_rejected_only_for_missing_or_wrong_type_fields(spark):
    requests_df = parse_bodies(
        spark,
        body(transaction_count=-5, days_since_last_transaction=-7),
        body(total_amount=1e15, transaction_count=1_000_000),
        body(total_amount=None, transaction_count=None),
        body(total_amount="not_a_number"),
    )
    predictions = predict_records(requests_df, CONSTANT_RISK_MODEL).collect()
    assert [row.status for row in predictions] == [
        "scored",
        "scored",
        "rejected",
        "rejected",
    ]
    assert [row.risk_probability for row in predictions] == pytest.approx(
        [0.2, 0.2, None, None]
    )
    assert predictions[2].faults == [
        ("total_amount", "missing"),
        ("transaction_count", "missing"),
    ]
    assert predictions[3].faults == [("total_amount", "wrong_type")]


def test_supplied_feature_overrides_only_its_own_derived_value(spark):
    features = with_derived_features(
        parse_bodies(spark, body(avg_amount=125.06, std_amount=3))
    ).first()
    assert (features.avg_amount, features.avg_txn_size) == (125.06, 125.0625)


def test_profile_features_assume_six_months_of_transactions(spark):
    forms = [(5, 35, 150_000), (90, 0.1, 25_000)]
    df = create_local_dataframe(
        spark, forms, "recency double, frequency double, avg_amount double"
    )
    derived_columns = (
        "transaction_count",
        "total_amount",
        "days_since_first_transaction",
    )
    expected = [(1, 25_000, 270), (210, 31_500_000, 185)]
    assert records(derive_profile_features(df).select(*derived_columns)) == expected


def test_trees_of_any_size_route_threshold_ties_left(spark):
    rng = np.random.default_rng(0)
    feature_names = MODEL_FEATURES[:5]
    trees = tuple(brute_force.random_tree(rng, 5, depth) for depth in (0, 1, 5, 10))
    assert len(trees[2].cover) < 64 and len(trees[3].cover) > 256
    inputs = rng.integers(-3, 4, (60, 5)) / 2
    full_coalition = np.ones((1, 5), bool)
    df = create_local_dataframe(
        spark, inputs, ", ".join(f"{name} double" for name in feature_names)
    )
    scored_pdf = to_pandas(
        with_probability(df, RiskModel("made up", "forest", feature_names, trees=trees))
    )
    expected = [
        np.mean(
            [brute_force.tree_coalition_values(t, x, full_coalition) for t in trees]
        )
        for x in inputs
    ]
    assert scored_pdf["risk_probability"].tolist() == pytest.approx(expected)


def test_extreme_inputs_saturate_probability_at_zero_or_one(spark):
    feature_names = ("total_amount", "avg_amount")
    model = RiskModel("steep", "logistic", feature_names, coefficients=(10.0, -10.0))
    inputs = [(1e308, 0), (0, 1e308), (0, 70), (math.inf, math.inf), (None, 0)]
    df = create_local_dataframe(spark, inputs, "total_amount double, avg_amount double")
    predictions = with_probability(df, model).collect()
    assert [row.risk_probability for row in predictions] == [1, 0, 0, 1, None]


def test_model_with_wrong_coefficient_count_is_rejected():
    with pytest.raises(ValueError, match="15 entries in coefficients"):
        RiskModel("narrow", "logistic", coefficients=(1.0, 2.0, 3.0))


def test_job_fails_when_serving_model_is_missing(spark, tmp_path):
    store.save_models(spark, tmp_path, [CONSTANT_RISK_MODEL])
    with pytest.raises(MissingInputError, match="no saved model called forest"):
        applications.assess_profiles(spark, tmp_path)


def test_load_model_rejects_oversized_trees(spark, small_data, monkeypatch):
    monkeypatch.setattr(store, "MAX_TREE_NODES", 100)
    with pytest.raises(ModelTooLargeError):
        store.load_model(spark, small_data, "forest")


def test_single_and_batch_requests_score_identically(spark, odd_data, tmp_path):
    single_df = applications.score_single_requests(spark, odd_data, tmp_path / "single")
    batch_df = applications.score_batch_requests(spark, odd_data, tmp_path / "batch")
    single_results = [row[1:] for row in records(single_df)[: len(EDGE_CASE_RECORDS)]]
    assert [
        row[2:7] for row in records(batch_df.where("batch_id = 0"))
    ] == single_results

    quarantine_pdf = to_pandas(
        spark.read.parquet(f"{tmp_path}/single/quarantine.parquet")
    )
    assert len(quarantine_pdf) == single_df.where("status = 'rejected'").count()
    assert quarantine_pdf["faults"].map(len).min() > 0 and body(CustomerId=17) in set(
        quarantine_pdf["body"]
    )

    quarantine_pdf = to_pandas(
        spark.read.parquet(f"{tmp_path}/batch/quarantine.parquet")
    )
    assert (
        len(quarantine_pdf)
        == batch_df.where("status IN ('rejected', 'unreadable')").count()
    )
    bodies = quarantine_pdf.set_index(["batch_id", "item_no"])["body"]
    assert json.loads(bodies[0, 9]) == json.loads(EDGE_CASE_RECORDS[8])
    assert bodies[6, 0] == '{"customers": "none"}'


def test_every_form_is_assessed_or_quarantined(spark, odd_data, tmp_path):
    assessed_df = applications.assess_profiles(spark, odd_data, tmp_path).select(
        "request_id"
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine.parquet").where(
        "size(faults) > 0"
    )
    assert records(assessed_df.union(quarantine_df.select("request_id"))) == list(
        zip(range(150))
    )


def test_confident_examples_fall_back_to_first_two_customers(spark):
    rows = [("b", 0.8), ("c", 0.5), ("a", 0.2)]
    scored_df = create_local_dataframe(
        spark, rows, "customer_id string, risk_probability double"
    )
    expected = [("high_risk", "a", 0.2, 0, True), ("low_risk", "b", 0.8, 0, True)]
    assert records(confident_examples(scored_df)) == expected


@pytest.mark.parametrize(
    "estimator, expected", [(LogisticRegression, 0.75), (LinearSVC, 1.0)]
)
def test_spark_ml_scoring_uses_probability_or_falls_back_to_prediction(
    spark, estimator, expected
):
    examples = [(Vectors.dense([0.0] * 15), label) for label in (0.0, 1.0, 1.0, 1.0)]
    train_df = checkpoint_to_storage(
        spark.createDataFrame(examples, ["features", "label"]).coalesce(1)
    )
    model = estimator(maxIter=5).fit(train_df)
    predictions = predict_records(parse_bodies(spark, body(), "{}"), model).collect()
    assert [row.risk_probability for row in predictions] == pytest.approx(
        [expected, None]
    )
