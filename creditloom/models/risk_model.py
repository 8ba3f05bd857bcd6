"""A fitted classifier together with its feature order and scaler."""

import math
from dataclasses import dataclass
from functools import partial
from itertools import repeat

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.features import MODEL_FEATURES
from creditloom.models.kernels import Tree, apply_kernel, sum_of_trees

FOREST = "forest"
BOOSTING = "boosting"
LOGISTIC = "logistic"
_MIN_PROBABILITY = 1e-300


@dataclass(frozen=True, eq=False)
class RiskModel:
    """Framework-independent model representation used for both scoring and explanations.

    A forest's probability is the mean of its tree outputs. Other kinds apply the logistic function
    to a margin: the intercept plus either the sum of the trees or the dot product of coefficients
    and inputs. The scaler and the ``fill_values`` used to impute nulls are optional, and must have
    one entry per feature if set.
    """

    name: str
    kind: str
    feature_names: tuple[str, ...] = MODEL_FEATURES
    scaler_mean: tuple[float, ...] = ()
    scaler_scale: tuple[float, ...] = ()
    coefficients: tuple[float, ...] = ()
    intercept: float = 0.0
    fill_values: tuple[float, ...] = ()
    trees: tuple[Tree, ...] = ()

    def __post_init__(self) -> None:
        if self.kind not in (FOREST, BOOSTING, LOGISTIC):
            raise ValueError(f"Model {self.name} is of the unknown kind {self.kind!r}.")
        n_features = len(self.feature_names)
        scaler_length = n_features if self.scaler_mean or self.scaler_scale else 0
        expected_lengths = {
            "scaler_mean": scaler_length,
            "scaler_scale": scaler_length,
            "coefficients": n_features if self.kind == LOGISTIC else 0,
            "fill_values": n_features if self.fill_values else 0,
        }
        for field, length in expected_lengths.items():
            if len(getattr(self, field)) != length:
                raise ValueError(
                    f"Model {self.name} needs {length} entries in {field}."
                )

    def raw_inputs(self, df: DataFrame) -> Column:
        """Return the features as an array column in model order, using 0 for missing columns."""
        return _sql_array(self._raw_terms(df))

    def inputs(self, df: DataFrame) -> Column:
        """Return :meth:`raw_inputs` with the scaler applied."""
        return _sql_array(self._scaled_terms(df))

    def probability(self, df: DataFrame) -> Column:
        """Return each row's high-risk probability, or null if a feature is null and not imputed."""
        if self.kind == LOGISTIC:
            return _logistic(self._linear_sum(df) + self.intercept)
        if not self.trees:
            raise ValueError(f"Model {self.name} has no trees.")
        tree_sum = apply_kernel(
            partial(sum_of_trees, self.trees), self.inputs(df), "double"
        )
        if self.kind == FOREST:
            return tree_sum / len(self.trees)
        return _logistic(tree_sum + self.intercept)

    # Build the terms as SQL strings so the whole expression reaches the JVM in a single call.
    # Only feature names allowlisted in MODEL_FEATURES are interpolated into the SQL.
    def _raw_terms(self, df: DataFrame) -> list[str]:
        available = set(df.columns) & set(MODEL_FEATURES)
        terms = [
            f"double({name})" if name in available else "0D"
            for name in self.feature_names
        ]
        if self.fill_values:
            return [
                f"coalesce({x}, {_sql(fill)})"
                for x, fill in zip(terms, self.fill_values)
            ]
        return terms

    def _scaled_terms(self, df: DataFrame) -> list[str]:
        terms = self._raw_terms(df)
        if not self.scaler_mean:
            return terms
        return [
            f"({x} - {_sql(mean)}) / {_sql(scale)}"
            for x, mean, scale in zip(terms, self.scaler_mean, self.scaler_scale)
        ]

    def _linear_sum(self, df: DataFrame) -> Column:
        """Sum the weighted inputs, folding scales into weights so the code fits the JIT limit."""
        means = self.scaler_mean or repeat(0.0)
        scales = self.scaler_scale or repeat(1.0)
        weights = [
            coefficient / scale for coefficient, scale in zip(self.coefficients, scales)
        ]
        terms = [
            f"({x} - {_sql(mean)}) * {_sql(weight)}"
            for x, mean, weight in zip(self._raw_terms(df), means, weights)
        ]
        # Terms that overflow to both +inf and -inf sum to NaN; treat such rows as maximum risk.
        return F.nanvl(F.expr(" + ".join(terms)), F.lit(math.inf))


def _sql(value: float) -> str:
    return f"double('{float(value)!r}')"


def _sql_array(terms: list[str]) -> Column:
    return F.expr(f"array({', '.join(terms)})")


def _logistic(margin: Column) -> Column:
    probability = 1 / (1 + F.exp(-margin))
    return F.when(probability < _MIN_PROBABILITY, 0.0).otherwise(probability)
