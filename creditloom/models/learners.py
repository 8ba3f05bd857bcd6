"""Three classifiers that are trained with MLlib and exported as a :class:`RiskModel`.

A learner is a set of hyperparameters with a ``fit`` method, which takes a materialized DataFrame
with a ``features`` vector, a ``label`` and a class-balancing ``weight``.
"""

from dataclasses import dataclass
from typing import ClassVar, NamedTuple, Protocol

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.linalg import Vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.expressions import constant
from creditloom.models.kernels import Tree
from creditloom.models.risk_model import BOOSTING, FOREST, LOGISTIC, RiskModel
from creditloom.models.store import check_tree_node_limit
from creditloom.sources.storage import join_path, scratch_folder

FOREST_DEPTH = 8


class FitResult(NamedTuple):
    """A fitted model without a scaler, plus impurity-based feature importances for tree models."""

    model: RiskModel
    importances: tuple[float, ...] = ()


class Learner(Protocol):
    """Classifier interface used by model selection. Implementations are dataclasses."""

    name: ClassVar[str]

    def fit(self, train_df: DataFrame, feature_names: tuple[str, ...]) -> FitResult:
        """Train on ``train_df``."""


@dataclass(frozen=True)
class LogisticLearner:
    """Minimizes the weighted sum of log losses plus ``penalty`` / 2 times the squared L2 norm."""

    name: ClassVar[str] = "Logistic Regression"
    penalty: float = 1.0
    max_iterations: int = 1000
    tolerance: float = 1e-8

    def fit(self, train_df: DataFrame, feature_names: tuple[str, ...]) -> FitResult:
        """Train on ``train_df``."""
        # MLlib averages the loss instead of summing it, so divide the penalty by the total weight.
        total_weight = train_df.agg(F.sum("weight")).first()[0]
        fitted = LogisticRegression(
            regParam=self.penalty / total_weight,
            standardization=False,
            maxIter=self.max_iterations,
            tol=self.tolerance,
            weightCol="weight",
            family="binomial",
        ).fit(train_df)
        params = {
            "coefficients": _to_float_tuple(fitted.coefficients),
            "intercept": fitted.intercept,
        }
        return FitResult(RiskModel(self.name, LOGISTIC, feature_names, **params))


@dataclass(frozen=True)
class ForestLearner:
    """A class-balanced random forest with Gini impurity.

    Depth is capped because unbounded trees would grow with the number of customers.
    """

    name: ClassVar[str] = "Random Forest"
    trees: int = 100
    max_depth: int = FOREST_DEPTH
    features_per_split: int = 3
    seed: int = 42

    def fit(self, train_df: DataFrame, feature_names: tuple[str, ...]) -> FitResult:
        """Train on ``train_df``."""
        fitted = RandomForestClassifier(
            numTrees=self.trees,
            maxDepth=self.max_depth,
            featureSubsetStrategy=str(self.features_per_split),
            impurity="gini",
            weightCol="weight",
            seed=self.seed,
        ).fit(train_df)
        good = F.col("impurityStats")[0]
        bad = F.col("impurityStats")[1]
        trees = _export_trees(
            train_df.sparkSession, fitted, bad / (good + bad), good + bad
        )
        model = RiskModel(self.name, FOREST, feature_names, trees=trees)
        return FitResult(model, _to_float_tuple(fitted.featureImportances))


@dataclass(frozen=True)
class BoostingLearner:
    """Gradient-boosted trees with log loss and no class weights."""

    name: ClassVar[str] = "Gradient Boosting"
    trees: int = 100
    max_depth: int = 3
    learning_rate: float = 0.1
    seed: int = 42

    def fit(self, train_df: DataFrame, feature_names: tuple[str, ...]) -> FitResult:
        """Train on ``train_df``."""
        fitted = GBTClassifier(
            maxIter=self.trees,
            maxDepth=self.max_depth,
            stepSize=self.learning_rate,
            seed=self.seed,
        ).fit(train_df)
        # MLlib's weighted sum of trees is half the log-odds.
        tree_weight = constant(fitted.treeWeights, "array<double>")[F.col("treeID")]
        log_odds = 2 * tree_weight * F.col("prediction")
        trees = _export_trees(
            train_df.sparkSession, fitted, log_odds, F.col("impurityStats")[0]
        )
        model = RiskModel(self.name, BOOSTING, feature_names, trees=trees)
        return FitResult(model, _to_float_tuple(fitted.featureImportances))


def default_learners(forest_depth: int = FOREST_DEPTH) -> tuple[Learner, ...]:
    """Return the three candidate learners for champion model selection."""
    return LogisticLearner(), ForestLearner(max_depth=forest_depth), BoostingLearner()


def _to_float_tuple(vector: Vector) -> tuple[float, ...]:
    return tuple(vector.toArray().tolist())


def _export_trees(
    spark: SparkSession,
    ensemble: RandomForestClassificationModel | GBTClassificationModel,
    leaf_value: Column,
    cover: Column,
) -> tuple[Tree, ...]:
    """Save an ensemble and read its nodes back, since the Python API does not expose them."""
    check_tree_node_limit(ensemble.totalNumNodes)
    is_leaf = F.col("leftChild") < 0
    threshold = F.get("split.leftCategoriesOrThreshold", 0)
    fields = [
        F.col("split.featureIndex").cast("bigint").alias("split_feature"),
        F.when(is_leaf, 0.0).otherwise(threshold).alias("threshold"),
        F.col("leftChild").cast("bigint").alias("left_child"),
        F.col("rightChild").cast("bigint").alias("right_child"),
        F.when(is_leaf, leaf_value).otherwise(0.0).alias("leaf_value"),
        cover.alias("cover"),
    ]
    with scratch_folder(spark, "ensemble") as tmp_dir:
        ensemble.save(join_path(tmp_dir, "model"))
        saved_df = spark.read.parquet(join_path(tmp_dir, "model", "data"))
        nodes = (
            saved_df.select("treeID", "nodeData.*")
            .select("treeID", "id", *fields)
            .toArrow()
        )
    sorted_nodes = nodes.to_pandas().sort_values(["treeID", "id"])
    return tuple(
        Tree(*(tree_nodes[field].to_numpy() for field in Tree._fields))
        for _, tree_nodes in sorted_nodes.groupby("treeID")
    )
