"""Logistic regression on Weight of Evidence (WoE) features, interpretable for regulatory review."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.execution import checkpoint_to_storage
from creditloom.models.learners import LogisticLearner
from creditloom.operators.training import (
    LABEL_COLUMN,
    prepare_examples,
    balanced_class_weight,
)
from creditloom.operators.woe import WoeEncoder
from creditloom.sources import storage


@dataclass(frozen=True)
class Scorecard:
    """A fitted WoE encoder, an intercept and one coefficient per encoded column, in model order."""

    encoder: WoeEncoder
    train_rows: int
    intercept: float
    coefficients: dict[str, float]

    @classmethod
    def fit(
        cls, df: DataFrame, encoder: WoeEncoder, columns: Sequence[str]
    ) -> "Scorecard | None":
        """Fit a class-balanced model on the encoded ``columns``, or return None if a class is absent.

        Rows with identical WoE values and label are first aggregated into one weighted example. The
        objective is unchanged, and each iteration scans only the distinct combinations.
        """
        encoded_df = encoder.transform(df.filter(F.col(LABEL_COLUMN).isin(0, 1)))
        aggregated_df = checkpoint_to_storage(
            encoded_df.groupBy(LABEL_COLUMN, *columns).count()
        )
        class_stats = (
            aggregated_df.groupBy(LABEL_COLUMN)
            .agg(F.sum("count"), F.count("*"))
            .collect()
        )
        if len(class_stats) < 2:
            return None
        class_sizes = {label: size for label, size, _ in class_stats}
        train_rows = sum(class_sizes.values())
        if not columns:
            return cls(encoder, train_rows, 0.0, {})
        weight = F.col("count") * balanced_class_weight(class_sizes)
        num_examples = sum(distinct_count for _, _, distinct_count in class_stats)
        examples = prepare_examples(
            aggregated_df, columns, weight, [LABEL_COLUMN, *columns], num_examples
        )
        model = LogisticLearner().fit(examples, tuple(columns)).model
        return cls(
            encoder, train_rows, model.intercept, dict(zip(columns, model.coefficients))
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Encode ``df`` and add ``score``, the class-balanced probability of the bad (positive) class."""
        terms = (
            F.col(name) * coefficient for name, coefficient in self.coefficients.items()
        )
        log_odds = sum(terms, F.lit(self.intercept))
        return self.encoder.transform(df).withColumn(
            "score", 1 / (1 + F.exp(-log_odds))
        )

    def save(self, model_dir: str) -> None:
        """Save the model weights and WoE bins to ``model_dir``."""
        self.encoder.save(model_dir)
        weights = {
            "train_rows": self.train_rows,
            "intercept": self.intercept,
            "coefficients": self.coefficients,
        }
        path = storage.join_path(model_dir, "weights.json")
        storage.write_json(self.encoder.table.sparkSession, path, weights)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "Scorecard":
        """Load a scorecard written by :meth:`save`."""
        weights = storage.read_json(spark, storage.join_path(model_dir, "weights.json"))
        return cls(WoeEncoder.load(spark, model_dir), **weights)
