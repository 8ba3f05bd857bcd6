"""Tests for data preparation, model training, champion selection and the end-to-end pipeline."""

import json
import shutil
from dataclasses import dataclass
from datetime import date
from typing import ClassVar

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from creditloom.errors import ModelTooLargeError
from creditloom.execution import create_local_dataframe
from creditloom.functions.features import MODEL_FEATURES
from creditloom.models import store
from creditloom.models.learners import BoostingLearner, ForestLearner, LogisticLearner
from creditloom.models.registry import ModelRegistry, ModelVersion
from creditloom.models.risk_model import LOGISTIC, RiskModel
from creditloom.models.store import load_champion, load_models, save_models
from creditloom.operators import training
from creditloom.operators.scorecard import Scorecard
from creditloom.operators.scoring import with_probability
from creditloom.operators.transactions import with_transaction_features
from creditloom.plans import evidence
from creditloom.plans import training as jobs
from creditloom.plans.end_to_end import RECEIPT, transactions_to_decisions
from creditloom.plans.explanations import explain_trained_champion
from creditloom.plans.inputs import customer_features, load_training_set
from creditloom.plans.portfolio import score_customer_book
from creditloom.plans.promotion import retrain_and_promote
from creditloom.sources.tables import read_transactions
from tests import brute_force
from tests.support import assert_tables_equal, to_pandas, side_by_side

FEATURES = list(MODEL_FEATURES)


@dataclass(frozen=True)
class FailingLearner:
    name: ClassVar[str] = "Broken"

    def fit(self, examples, feature_names):
        raise RuntimeError("no luck")


def index_by_customer(pdf):
    return pdf.set_index("customer_id").sort_index()


def holdout_auc(scored):
    holdout = scored[scored["data_split"] == "test"]
    return brute_force.roc_auc(holdout["is_high_risk"], holdout["risk_probability"])


@pytest.fixture(scope="module")
def selection_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("selection")


@pytest.fixture(scope="module")
def result_of(spark, medium_data, selection_dir):
    """Yield a function that returns a full-size training job's result as a pandas DataFrame."""
    slow_jobs = (
        jobs.prepare_training_data,
        jobs.train_logistic,
        jobs.train_forest,
        jobs.train_boosting,
        jobs.trained_feature_importance,
        transactions_to_decisions,
        explain_trained_champion,
    )
    calls = {job: (job, medium_data) for job in slow_jobs}
    calls[jobs.train_and_select_model] = (
        jobs.train_and_select_model,
        medium_data,
        selection_dir,
    )
    with side_by_side(spark, calls) as futures:
        yield lambda job: futures[job].result().to_pandas()


@pytest.fixture(scope="module")
def prepared(result_of):
    return index_by_customer(result_of(jobs.prepare_training_data))


@pytest.fixture(scope="module")
def logistic_scores(result_of):
    return index_by_customer(result_of(jobs.train_logistic))


def test_scaling_and_class_weights_use_training_split_only(
    spark, medium_data, prepared
):
    raw = index_by_customer(to_pandas(customer_features(spark, medium_data))).loc[
        prepared.index
    ]
    is_train = prepared["data_split"] == "train"
    expected = (raw - raw[is_train].mean()) / raw[is_train].std(ddof=0)
    assert prepared[FEATURES].to_numpy() == pytest.approx(expected.to_numpy())
    class_totals = prepared.groupby("is_high_risk")["class_weight"].sum()
    assert class_totals.tolist() == pytest.approx([is_train.sum() / 2] * 2)
    assert prepared["class_weight"].notna().equals(is_train)


def test_logistic_regression_converges_to_reference_solution(prepared, logistic_scores):
    train = prepared[prepared["data_split"] == "train"]
    intercept, coefficients = brute_force.fit_logistic(
        *(
            train[columns].to_numpy()
            for columns in (FEATURES, "is_high_risk", "class_weight")
        )
    )
    expected = brute_force.sigmoid(
        intercept + prepared[FEATURES].to_numpy() @ coefficients
    )
    assert logistic_scores["risk_probability"].to_numpy() == pytest.approx(
        expected, abs=0.002
    )
    assert logistic_scores["data_split"].equals(prepared["data_split"])


def test_forest_holdout_auc_is_comparable_to_logistic(result_of, logistic_scores):
    scored = index_by_customer(result_of(jobs.train_forest))
    assert holdout_auc(scored) >= holdout_auc(logistic_scores) - 0.1
    assert (scored["predicted"] == (scored["risk_probability"] >= 0.5)).all()


def test_boosting_has_comparable_holdout_auc_and_is_calibrated(
    result_of, logistic_scores
):
    scored = index_by_customer(result_of(jobs.train_boosting))
    train = scored[scored["data_split"] == "train"]
    assert holdout_auc(scored) >= holdout_auc(logistic_scores) - 0.1
    assert train["risk_probability"].mean() == pytest.approx(
        train["is_high_risk"].mean(), abs=0.05
    )


@pytest.mark.parametrize(
    "learner, estimator, settings",
    [
        (
            ForestLearner(trees=5, max_depth=6),
            RandomForestClassifier,
            {
                "numTrees": 5,
                "maxDepth": 6,
                "featureSubsetStrategy": "3",
                "weightCol": "weight",
            },
        ),
        (BoostingLearner(trees=5), GBTClassifier, {"maxIter": 5, "maxDepth": 3}),
    ],
)
def test_exported_trees_match_mllib_predictions(
    spark, prepared, learner, estimator, settings
):
    df = spark.createDataFrame(prepared.dropna().reset_index())
    examples = training.prepare_examples(
        df, FEATURES, F.col("class_weight"), ["customer_id"], 1000
    )
    model = learner.fit(examples, MODEL_FEATURES).model
    feature_array = vector_to_array("features")
    mllib_df = (
        estimator(seed=42, **settings)
        .fit(examples)
        .transform(examples)
        .select(
            vector_to_array("probability")[1].alias("expected"),
            *(feature_array[i].alias(name) for i, name in enumerate(FEATURES)),
        )
    )
    scored = to_pandas(with_probability(mllib_df, model))
    assert scored["risk_probability"].to_numpy() == pytest.approx(
        scored["expected"], abs=1e-12
    )


def test_reloaded_model_handles_nulls_and_missing_features_identically(spark, tmp_path):
    rows = [(str(i), None if i % 9 == 0 else str(i), 7, int(i > 30)) for i in range(50)]
    schema = "customer_id string, total_amount string, transaction_count int, is_high_risk int"
    df = create_local_dataframe(spark, rows, schema)
    training_set = training.prepare_training_set(df.drop("is_high_risk"), df)
    (trained,) = training.train_models(training_set, [LogisticLearner()])
    assert trained.model.feature_names == ("total_amount", "transaction_count")
    train = to_pandas(training_set.split.side("train"))
    assert trained.model.fill_values == (train["total_amount"].median(), 7)

    save_models(spark, tmp_path, [trained.model])
    scored_df = with_probability(
        training_set.split.rows, load_champion(spark, tmp_path)
    )
    assert_tables_equal(
        scored_df, with_probability(training_set.split.rows, trained.model)
    )
    assert to_pandas(scored_df)["risk_probability"].between(0, 1).all()


def test_forest_does_not_depend_on_row_order(spark, medium_data, result_of, tmp_path):
    for table_name in ("raw_transactions", "risk_labels"):
        df = spark.read.parquet(f"{medium_data}/{table_name}.parquet")
        df.repartition(5).write.parquet(f"{tmp_path}/{table_name}.parquet")
    actual = index_by_customer(to_pandas(jobs.train_forest(spark, tmp_path)))[
        "risk_probability"
    ]
    expected = index_by_customer(result_of(jobs.train_forest))["risk_probability"]
    assert actual.to_numpy() == pytest.approx(expected, abs=1e-9)


def test_failed_learner_does_not_abort_other_learners(spark, odd_data):
    training_set = load_training_set(spark, odd_data)
    selection = training.select_model(
        training_set, [FailingLearner(), LogisticLearner()]
    )
    assert selection.champion.name == "Logistic Regression"
    assert selection.leaderboard.count() == 1
    with pytest.raises(RuntimeError, match="no luck"):
        training.train_models(training_set, [FailingLearner()])


def test_saved_champion_reproduces_its_holdout_metrics(
    spark, medium_data, result_of, prepared, selection_dir
):
    leaderboard = result_of(jobs.train_and_select_model)
    champion = leaderboard[leaderboard["is_champion"]].squeeze()
    assert champion["roc_auc"] == leaderboard["roc_auc"].max()
    parameters = json.loads((selection_dir / "parameters.json").read_text())
    assert (
        sorted(parameters) == sorted(leaderboard["model_name"]) and len(parameters) == 3
    )
    assert (selection_dir / "model_features.txt").read_text().split() == FEATURES

    portfolio_df = score_customer_book(
        spark, medium_data, champion_dir=f"{selection_dir}/champion"
    )
    scored = prepared.join(
        index_by_customer(to_pandas(portfolio_df))["risk_probability"]
    )
    predicted_positives = scored.query(
        "data_split == 'test' and risk_probability >= 0.5"
    )
    assert champion["roc_auc"] == pytest.approx(holdout_auc(scored))
    assert (champion["fp"], champion["tp"]) == tuple(
        np.bincount(predicted_positives["is_high_risk"])
    )


def test_champion_shap_values_cover_entire_holdout(result_of, prepared):
    shap_values = result_of(explain_trained_champion)
    champion = result_of(jobs.train_and_select_model).query("is_champion").squeeze()
    assert set(shap_values["model_name"]) == {champion["model_name"]}
    customers = shap_values.groupby("customer_id").first()
    assert customers.index.equals(prepared.query("data_split == 'test'").index)
    auc = brute_force.roc_auc(customers["is_high_risk"], customers["risk_probability"])
    assert auc == pytest.approx(champion["roc_auc"])
    totals = (
        customers["base_value"] + shap_values.groupby("customer_id")["shap_value"].sum()
    )
    if shap_values["shap_unit"].unique().item() == "log_odds":
        totals = brute_force.sigmoid(totals)
    assert totals.to_numpy() == pytest.approx(customers["risk_probability"], abs=1e-9)


def test_importances_rank_all_features_of_both_tree_models(result_of):
    importances = result_of(jobs.trained_feature_importance)
    assert set(importances["model_name"]) == {"Random Forest", "Gradient Boosting"}
    for _, group in importances.sort_values("importance_rank").groupby("model_name"):
        assert group["importance"].sum() == pytest.approx(1)
        assert group["importance"].is_monotonic_decreasing
        assert group["is_top"].tolist() == [True] * 10 + [False] * 5


@pytest.mark.parametrize("data", ["medium_data", "odd_data"])
def test_scorecard_minimizes_loss_over_all_labelled_rows(
    spark, request, data, tmp_path
):
    data_dir = request.getfixturevalue(data)
    terms = to_pandas(evidence.train_woe_logistic(spark, data_dir, tmp_path)).set_index(
        "term"
    )
    fitted_params = terms.at["intercept", "coefficient"], terms["coefficient"].drop(
        "intercept"
    )
    encoded = to_pandas(evidence.build_woe_dataset(spark, data_dir))
    labelled = encoded.dropna(subset="is_high_risk")
    labels = labelled["is_high_risk"].to_numpy(int)
    weights = len(labels) / 2 / np.bincount(labels)[labels]
    fit_args = labelled[fitted_params[1].index].to_numpy(), labels, weights
    min_loss = brute_force.logistic_objective(
        *fit_args, *brute_force.fit_logistic(*fit_args)
    )
    assert brute_force.logistic_objective(*fit_args, *fitted_params) == pytest.approx(
        min_loss, rel=1e-5
    )
    assert set(terms["train_rows"]) == {len(labelled)}

    features_df = with_transaction_features(read_transactions(spark, data_dir))
    scored = to_pandas(
        Scorecard.load(spark, f"{tmp_path}/model").transform(features_df)
    )
    expected = brute_force.sigmoid(
        fitted_params[0] + encoded[fitted_params[1].index] @ fitted_params[1]
    )
    assert np.sort(scored["score"]) == pytest.approx(np.sort(expected))


def test_scorecard_is_fitted_on_history_and_evaluated_on_every_month(
    spark, medium_data, tmp_path
):
    monthly_metrics = to_pandas(
        evidence.scorecard_out_of_time(spark, medium_data, tmp_path)
    )
    scorecard = Scorecard.load(spark, f"{tmp_path}/model")
    assert (
        scorecard.train_rows
        == monthly_metrics[monthly_metrics["in_history"]]["row_count"].sum()
    )

    features_df = with_transaction_features(read_transactions(spark, medium_data))
    scored = to_pandas(scorecard.transform(features_df)).dropna(subset="fraud_result")
    assert monthly_metrics["row_count"].sum() == len(scored) > scorecard.train_rows
    november = scored[scored["loaded_at"].dt.strftime("%Y-%m") == "2024-11"]
    expected_auc = brute_force.roc_auc(november["fraud_result"], november["score"])
    november_metrics = monthly_metrics.set_index("month_start").loc[date(2024, 11, 1)]
    assert (
        november_metrics["roc_auc"] == pytest.approx(expected_auc)
        and expected_auc > 0.6
    )


def test_end_to_end_pipeline_learns_proxy_label(spark, medium_data, result_of):
    decisions = result_of(transactions_to_decisions)
    labelled = decisions.dropna(subset="proxy_label")
    assert (
        len(labelled) < len(decisions) == customer_features(spark, medium_data).count()
    )
    assert decisions["model_name"].nunique() == 1
    assert (
        brute_force.roc_auc(labelled["proxy_label"], labelled["risk_probability"])
        >= 0.95
    )


def test_pipeline_resumes_after_failure_and_reruns_stale_stages(
    spark, odd_data, tmp_path
):
    def run_pipeline(learner):
        return transactions_to_decisions(spark, odd_data, tmp_path, [learner]).toArrow()

    def read_manifests():
        return {
            path.parent.name: path.read_text() for path in tmp_path.glob(f"*/{RECEIPT}")
        }

    with pytest.raises(RuntimeError, match="no luck"):
        run_pipeline(FailingLearner())
    partial_manifests = read_manifests()
    assert set(partial_manifests) == {"aggregates", "labels", "features"}

    decisions = run_pipeline(LogisticLearner())
    all_manifests = read_manifests()
    assert partial_manifests.items() < all_manifests.items()
    assert decisions["proxy_label"].null_count == 1

    (tmp_path / "training" / RECEIPT).write_text('{"built_on": "cut of')
    (tmp_path / "training" / f".{RECEIPT}.crc").unlink()
    assert_tables_equal(run_pipeline(LogisticLearner()), decisions)
    assert {stage for stage, _ in read_manifests().items() - all_manifests.items()} == {
        "training",
        "decisions",
    }


def test_pipeline_reruns_when_settings_or_input_change(
    spark, odd_data, small_data, tmp_path
):
    def run_pipeline(source_dir, learner):
        if source_dir:
            shutil.copyfile(
                f"{source_dir}/raw_transactions.parquet",
                tmp_path / "raw_transactions.parquet",
            )
        decisions = to_pandas(
            transactions_to_decisions(spark, tmp_path, tmp_path / "run", [learner])
        )
        return decisions, (tmp_path / "run" / "labels" / RECEIPT).read_text()

    baseline, baseline_manifest = run_pipeline(odd_data, LogisticLearner())
    regularized, rerun_manifest = run_pipeline(None, LogisticLearner(penalty=1e6))
    assert rerun_manifest == baseline_manifest
    assert (
        regularized["risk_probability"].std() < baseline["risk_probability"].std() / 10
    )
    rebuilt, _ = run_pipeline(small_data, LogisticLearner(penalty=1e6))
    assert len(rebuilt) == customer_features(spark, small_data).count() != len(baseline)


def test_forest_depth_is_configurable_and_rerun_without_fit_clears_model(
    spark, small_data, blank_data, tmp_path
):
    jobs.train_forest(spark, small_data, tmp_path, forest_depth=2, rows_per_task=30)
    trees = load_champion(spark, tmp_path / "model").trees
    assert (len(trees), max(len(list(tree.levels())) for tree in trees)) == (100, 2)
    jobs.train_forest(spark, blank_data, tmp_path)
    assert load_models(spark, tmp_path / "model") == []


def test_oversized_forest_raises_instead_of_being_skipped(spark, odd_data, monkeypatch):
    monkeypatch.setattr(store, "MAX_TREE_NODES", 1)
    with pytest.raises(ModelTooLargeError):
        training.train_models(
            load_training_set(spark, odd_data), [ForestLearner(2), LogisticLearner()]
        )


def test_challenger_is_promoted_only_if_it_is_strictly_better(
    spark, medium_data, tmp_path
):
    def run_promotion(incumbent_dir):
        options = {"champion_dir": incumbent_dir, "learners": [LogisticLearner()]}
        return to_pandas(retrain_and_promote(spark, medium_data, tmp_path, **options))

    save_models(
        spark,
        tmp_path / "coin",
        [RiskModel("coin", LOGISTIC, coefficients=(0.0,) * 15)],
    )
    promoted = run_promotion(tmp_path / "coin")
    auc = holdout_auc(
        promoted.rename(columns={"challenger_probability": "risk_probability"})
    )
    decision = (
        promoted[["incumbent_auc", "challenger_auc", "promoted"]]
        .drop_duplicates()
        .squeeze()
    )
    assert decision.tolist() == [0.5, pytest.approx(auc), True]
    assert promoted["served_probability"].equals(promoted["challenger_probability"])

    registry = ModelRegistry(spark, f"{tmp_path}/registry")
    tied = run_promotion(registry.path_of(ModelVersion(LogisticLearner.name, 1)))
    assert (
        tied["incumbent_auc"].equals(tied["challenger_auc"])
        and not tied["promoted"].any()
    )
    assert tied["served_probability"].equals(tied["incumbent_probability"])
    run_files = sorted(tmp_path.glob("registry/models/logistic_regression/*/run.json"))
    assert (
        len(run_files) == 3
        and json.loads(run_files[0].read_text())["parameters"]["penalty"] == 1
    )
    assert len(list(tmp_path.glob("registry/decisions/*.json"))) == 2
