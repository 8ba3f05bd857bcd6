"""Training risk models on labelled customers.

Labels are read from the ``risk_labels`` table in ``data_dir``, or from ``labels_dir`` if given
(for example, the output of ``build_proxy_labels``).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.credit import STANDARD_POLICY
from creditloom.models.learners import (
    FOREST_DEPTH,
    BoostingLearner,
    ForestLearner,
    Learner,
    LogisticLearner,
    default_learners,
)
from creditloom.models.store import load_champion, save_models
from creditloom.operators import evaluation, training
from creditloom.operators.scoring import with_probability
from creditloom.operators.training import LABEL_COLUMN, ROWS_PER_TASK, TrainingSet
from creditloom.plans.inputs import load_training_set
from creditloom.sources.outputs import OutputFolder
from creditloom.sources.schemas import RISK_LABELS
from creditloom.sources.tables import read_table, read_transactions

CHAMPION_FOLDER = "champion"


def training_class_balance(
    spark: SparkSession, data_dir: str, labels_dir: str | None = None
) -> DataFrame:
    """Return each class's size, training weight and count of labels with no matching customer."""
    labels = read_table(spark, labels_dir or data_dir, RISK_LABELS)
    return training.class_balance(
        read_transactions(spark, data_dir, ["customer_id"]), labels
    )


def prepare_training_data(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    labels_dir: str | None = None,
) -> DataFrame:
    """Create a stratified 80/20 split, with scaling and class weights fitted on the train split."""
    dataset = load_training_set(spark, data_dir, labels_dir)
    _publish_preprocessing_artifacts(
        dataset, OutputFolder.for_job(spark, "prepare_training_data", output_dir)
    )
    return dataset.scaled()


def train_logistic(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    labels_dir: str | None = None,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Train and save a class-balanced logistic regression, and score all labelled customers."""
    dataset = load_training_set(spark, data_dir, labels_dir)
    output = OutputFolder.for_job(spark, "train_logistic", output_dir)
    return _train_and_score(dataset, LogisticLearner(), output, rows_per_task)


def train_forest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    labels_dir: str | None = None,
    forest_depth: int = FOREST_DEPTH,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Train and save a depth-limited, 100-tree random forest, and score all labelled customers."""
    dataset = load_training_set(spark, data_dir, labels_dir)
    output = OutputFolder.for_job(spark, "train_forest", output_dir)
    return _train_and_score(
        dataset, ForestLearner(max_depth=forest_depth), output, rows_per_task
    )


def train_boosting(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    labels_dir: str | None = None,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Train and save 100 boosted trees of depth 3, and score all labelled customers."""
    dataset = load_training_set(spark, data_dir, labels_dir)
    output = OutputFolder.for_job(spark, "train_boosting", output_dir)
    return _train_and_score(dataset, BoostingLearner(), output, rows_per_task)


def trained_feature_importance(
    spark: SparkSession,
    data_dir: str,
    labels_dir: str | None = None,
    forest_depth: int = FOREST_DEPTH,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Train both tree models and rank features by importance, flagging each model's top ten."""
    dataset = load_training_set(spark, data_dir, labels_dir)
    learners = (ForestLearner(max_depth=forest_depth), BoostingLearner())
    return training.feature_importances(
        spark, training.train_models(dataset, learners, rows_per_task)
    )


def train_and_select_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    labels_dir: str | None = None,
    aggregates_dir: str | None = None,
    forest_depth: int = FOREST_DEPTH,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Train all three models, compare them on one holdout set and save the best as the champion."""
    dataset = load_training_set(spark, data_dir, labels_dir, aggregates_dir)
    output = OutputFolder.for_job(spark, "train_and_select_model", output_dir)
    return publish_model_selection(
        dataset, output, default_learners(forest_depth), rows_per_task
    )


def publish_model_selection(
    dataset: TrainingSet,
    output: OutputFolder,
    learners: Sequence[Learner],
    rows_per_task: int,
) -> DataFrame:
    """Select a champion, save it with the run artifacts, and return the model comparison."""
    selection = training.select_model(dataset, learners, rows_per_task)
    comparison = selection.leaderboard.select(
        "model_name",
        F.lit(len(dataset.feature_names)).alias("num_features"),
        F.lit(sum(dataset.split.train_sizes.values()))
        .cast("bigint")
        .alias("train_rows"),
        F.col("row_count").alias("test_rows"),
        *evaluation.CONFUSION_COUNT_COLUMNS,
        *evaluation.METRIC_COLUMNS,
        "model_rank",
        "is_champion",
    )
    _publish_preprocessing_artifacts(dataset, output)
    output.report(
        "parameters",
        **{result.model.name: result.parameters for result in selection.trained},
    )
    output.csv(
        model_comparison=comparison,
        confusion_matrices=evaluation.counts_to_confusion_matrix(comparison),
        feature_importances=training.feature_importances(
            output.spark, selection.trained
        ),
        roc_curves=evaluation.roc_curve(selection.holdout_scores),
    )
    champions = [selection.champion] if selection.champion else []
    save_models(output.spark, output.path(CHAMPION_FOLDER), champions)
    return comparison


def _publish_preprocessing_artifacts(
    dataset: TrainingSet, output: OutputFolder
) -> None:
    output.report(
        "scaler", means=dataset.scaler.means, deviations=dataset.scaler.deviations
    )
    output.name_list("model_features", dataset.feature_names)


def _train_and_score(
    dataset: TrainingSet, learner: Learner, output: OutputFolder, rows_per_task: int
) -> DataFrame:
    """Train, save and reload a model, then score with it. Scores are null if none was fitted."""
    spark = output.spark
    model_dir = output.path("model")
    trained_models = training.train_models(dataset, [learner], rows_per_task)
    save_models(spark, model_dir, [result.model for result in trained_models])
    if not isinstance(learner, LogisticLearner):
        output.csv(
            feature_importances=training.feature_importances(spark, trained_models)
        )
    if trained_models:
        scored_df = with_probability(
            dataset.split.rows, load_champion(spark, model_dir)
        )
    else:
        scored_df = dataset.split.rows.withColumn(
            "risk_probability", F.lit(None).cast("double")
        )
    predicted = STANDARD_POLICY.is_high_risk(F.col("risk_probability")).cast("int")
    return scored_df.select(
        "customer_id",
        LABEL_COLUMN,
        "data_split",
        "risk_probability",
        predicted.alias("predicted"),
    )
