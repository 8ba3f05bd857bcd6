"""Training data preparation, model fitting and model selection."""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditloom.errors import ModelTooLargeError
from creditloom.execution import (
    checkpoint_to_storage,
    run_concurrently,
    create_local_dataframe,
)
from creditloom.functions.expressions import lookup_number
from creditloom.functions.features import MODEL_FEATURES
from creditloom.models.learners import Learner
from creditloom.models.risk_model import RiskModel
from creditloom.operators import evaluation
from creditloom.operators.columns import available_columns, coerce_numeric
from creditloom.operators.customers import filter_labelled_customers
from creditloom.operators.preprocessing import Imputer, Standardizer
from creditloom.operators.sampling import (
    DEFAULT_SEED,
    TEST,
    TRAIN,
    TrainTestSplit,
    stratified_split,
)
from creditloom.operators.scoring import score_with_models

logger = logging.getLogger(__name__)

LABEL_COLUMN = "is_high_risk"
# Training rows per partition. A fit runs hundreds of short jobs, each with one task per partition.
ROWS_PER_TASK = 20_000


@dataclass(frozen=True)
class TrainingSet:
    """A train/test split of unscaled features, with preprocessing fitted on training rows only."""

    split: TrainTestSplit
    feature_names: tuple[str, ...]
    imputer: Imputer
    scaler: Standardizer

    def scaled(self) -> DataFrame:
        """Return all customers with standardized features; training rows get a ``class_weight``."""
        weight = F.when(
            F.col("data_split") == TRAIN, balanced_class_weight(self.split.train_sizes)
        )
        return self.scaler.transform(self.imputer.transform(self.split.rows)).select(
            "customer_id",
            LABEL_COLUMN,
            "data_split",
            weight.alias("class_weight"),
            *self.feature_names,
        )


@dataclass(frozen=True)
class TrainedModel:
    """A model that takes unscaled features, its hyperparameters and any feature importances."""

    model: RiskModel
    parameters: dict[str, float]
    importances: dict[str, float]


@dataclass(frozen=True)
class ModelSelection:
    """Trained models, their holdout scores and ranking, and the best one if any was fitted."""

    trained: list[TrainedModel]
    holdout_scores: DataFrame
    leaderboard: DataFrame
    champion: RiskModel | None


def balanced_class_weight(class_sizes: Mapping[int, int]) -> Column:
    """Return row weights that average 1 and give every class the same total weight."""
    mean_class_size = sum(class_sizes.values()) / max(len(class_sizes), 1)
    weights = {
        str(label): mean_class_size / size for label, size in class_sizes.items()
    }
    return lookup_number(F.col(LABEL_COLUMN).cast("string"), weights)


def class_balance(transactions: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each label's customer count, share, weight and count of IDs with no transactions."""
    known_customers = (
        transactions.select("customer_id").distinct().withColumn("_known", F.lit(True))
    )
    counts = (
        labels.join(known_customers, "customer_id", "left")
        .groupBy(LABEL_COLUMN)
        .agg(
            F.count("_known").alias("customer_count"),
            F.count_if(F.isnull("_known")).alias("unmatched_count"),
        )
    )
    class_size = F.nullifzero("customer_count")
    global_window = Window.partitionBy()
    total = F.sum(class_size).over(global_window)
    num_classes = F.count(class_size).over(global_window)
    return counts.withColumns(
        {
            "customer_percent": 100 * class_size / total,
            "class_weight": total / (num_classes * class_size),
        }
    )


def split_customers(
    features: DataFrame,
    labels: DataFrame,
    test_fraction: float = 0.2,
    seed: int = DEFAULT_SEED,
) -> TrainTestSplit:
    """Join the available model features to the labels and make a stratified train/test split."""
    feature_names = available_columns(features, MODEL_FEATURES)
    numeric_df = coerce_numeric(
        features.select("customer_id", *feature_names), feature_names
    )
    labelled_df = checkpoint_to_storage(filter_labelled_customers(numeric_df, labels))
    return stratified_split(
        labelled_df, "customer_id", LABEL_COLUMN, test_fraction, seed
    )


def prepare_training_set(
    features: DataFrame,
    labels: DataFrame,
    test_fraction: float = 0.2,
    seed: int = DEFAULT_SEED,
) -> TrainingSet:
    """Split the labelled customers, then fit a median imputer (if there are nulls) and a scaler."""
    split = split_customers(features, labels, test_fraction, seed)
    feature_names = available_columns(split.rows, MODEL_FEATURES)
    null_row_count = F.count_if(
        F.array_contains(F.array(*map(F.isnull, feature_names)), True)
    )
    split_stats = (
        split.rows.groupBy("data_split")
        .agg(null_row_count, *Standardizer.moments(feature_names))
        .collect()
    )
    moments_by_split = {split_name: moments for split_name, _, *moments in split_stats}
    if TRAIN in moments_by_split and not any(count for _, count, *_ in split_stats):
        scaler = Standardizer.from_moments(feature_names, moments_by_split[TRAIN])
        return TrainingSet(split, tuple(feature_names), Imputer({}), scaler)
    train_df = split.side(TRAIN)
    median_imputer = Imputer.fit_medians(train_df, feature_names)
    imputer = Imputer(
        {name: median or 0.0 for name, median in median_imputer.fills.items()}
    )
    scaler = Standardizer.fit(imputer.transform(train_df), feature_names)
    return TrainingSet(split, tuple(feature_names), imputer, scaler)


def prepare_examples(
    df: DataFrame,
    feature_names: Sequence[str],
    weight: Column,
    key_columns: Sequence[str],
    row_count: int,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Checkpoint ``row_count`` labelled rows as ``features``, ``label`` and ``weight`` columns.

    MLlib samples by row position. Partitioning and sorting by ``key_columns``, a unique key, makes
    a fit independent of input order, cluster size and executor loss.
    """
    num_partitions = max(math.ceil(row_count / rows_per_task), 1)
    sorted_df = df.repartition(num_partitions, *key_columns).sortWithinPartitions(
        *key_columns
    )
    assembler = VectorAssembler(inputCols=list(feature_names), outputCol="features")
    examples = assembler.transform(sorted_df).select(
        "features", F.col(LABEL_COLUMN).alias("label"), weight.alias("weight")
    )
    return checkpoint_to_storage(examples)


def train_models(
    training_set: TrainingSet,
    learners: Sequence[Learner],
    rows_per_task: int = ROWS_PER_TASK,
) -> list[TrainedModel]:
    """Fit the learners concurrently, or return no models if the training rows lack a class.

    A learner that fails is logged and skipped. If all fail, the first error is raised.
    ``ModelTooLargeError`` always propagates, because the caller must lower the tree depth.
    """
    if len(training_set.split.train_sizes) < 2:
        logger.warning("The training rows lack a class, so no model can be fitted.")
        return []
    row_count = sum(training_set.split.train_sizes.values())
    train_df = training_set.scaled().filter(F.col("data_split") == TRAIN)
    weight = F.col("class_weight")
    examples = prepare_examples(
        train_df,
        training_set.feature_names,
        weight,
        ["customer_id"],
        row_count,
        rows_per_task,
    )

    def try_train(learner: Learner) -> TrainedModel | Exception:
        try:
            return _train_model(learner, examples, training_set)
        except ModelTooLargeError:
            raise
        except Exception as error:
            logger.exception("%s could not be fitted.", learner.name)
            return error

    results = run_concurrently(
        examples.sparkSession, [partial(try_train, learner) for learner in learners]
    )
    trained_models = [result for result in results if isinstance(result, TrainedModel)]
    if results and not trained_models:
        raise results[0]
    return trained_models


def select_model(
    training_set: TrainingSet,
    learners: Sequence[Learner],
    rows_per_task: int = ROWS_PER_TASK,
) -> ModelSelection:
    """Train the learners and rank them by ROC-AUC on the test set."""
    trained_models = train_models(training_set, learners, rows_per_task)
    models_by_name = {trained.model.name: trained.model for trained in trained_models}
    holdout_df = training_set.split.side(TEST)
    scores = checkpoint_to_storage(
        score_with_models(
            holdout_df, list(models_by_name.values()), keep=[LABEL_COLUMN]
        )
    )
    leaderboard = checkpoint_to_storage(evaluation.leaderboard(scores))
    best = leaderboard.filter("is_champion").first()
    return ModelSelection(
        trained_models,
        scores,
        leaderboard,
        models_by_name[best.model_name] if best else None,
    )


def feature_importances(
    spark: SparkSession, trained_models: Sequence[TrainedModel], top_n: int = 10
) -> DataFrame:
    """Rank each tree model's features by impurity importance and flag the first ``top_n``."""
    rows = []
    for trained in trained_models:
        ranked = sorted(
            trained.importances.items(), key=lambda item: (-item[1], item[0])
        )
        rows += [
            (trained.model.name, feature, importance, rank, rank <= top_n)
            for rank, (feature, importance) in enumerate(ranked, start=1)
        ]
    schema = "model_name string, feature string, importance double, importance_rank int, is_top boolean"
    return create_local_dataframe(spark, rows, schema).orderBy(
        "model_name", "importance_rank"
    )


def _train_model(
    learner: Learner, examples: DataFrame, training_set: TrainingSet
) -> TrainedModel:
    feature_names = training_set.feature_names
    fit_result = learner.fit(examples, feature_names)
    # Fitted models never use a constant feature, so any positive scale works for it.
    model = replace(
        fit_result.model,
        scaler_mean=tuple(training_set.scaler.means[name] for name in feature_names),
        scaler_scale=tuple(
            training_set.scaler.deviations[name] or 1.0 for name in feature_names
        ),
        fill_values=tuple(training_set.imputer.fills.values()),
    )
    return TrainedModel(
        model, asdict(learner), dict(zip(feature_names, fit_result.importances))
    )
