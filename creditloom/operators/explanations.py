"""Shapley (SHAP) explanations: each feature's contribution to a prediction, from the base value.

Each explained row stores its contributions in a single array column. Waterfalls and risk reasons
sort that array within the row, which avoids a per-customer shuffle.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.errors import ModelTooLargeError
from creditloom.execution import (
    with_columns_no_pushdown,
    checkpoint_to_storage,
    create_local_dataframe,
)
from creditloom.functions.expressions import constant
from creditloom.functions.numbers import rounded_sort_key
from creditloom.models import kernels
from creditloom.models.risk_model import FOREST, LOGISTIC, RiskModel
from creditloom.operators.binning import Binning
from creditloom.operators.ordering import rank_small_table
from creditloom.operators.sampling import DEFAULT_SEED, sample_rows

BACKGROUND_SIZE = 20
# Each random feature permutation is also reversed (antithetic sampling), which cancels most error.
PERMUTATIONS_PER_BACKGROUND_ROW = 8
SHAP_COLUMNS = ("feature", "input_value", "shap_value", "base_value")
_TIE_DECIMALS = 12
_MIN_REASON_CONTRIBUTION = 1e-9


def explain(
    df: DataFrame,
    model: RiskModel,
    population: DataFrame | None = None,
    key: str = "customer_id",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``base_value`` and ``contributions``, an array of feature, input_value and shap_value.

    Tree models get exact SHAP values: in probability space for forests and in log-odds for boosted
    trees. Logistic models are explained in probability space against a background sample of
    ``population`` (default: ``df``); the added ``in_background`` column flags the sampled keys.
    """
    if model.kind == LOGISTIC:
        population = df if population is None else population
        sample = sample_rows(population, key, BACKGROUND_SIZE, seed)
        background = sorted(sample.select(key, model.inputs(sample)).collect())
        df = df.withColumn(
            "in_background", F.col(key).isin([row_key for row_key, _ in background])
        )
        kernel, base_value = _logistic_explainer(
            model, [inputs for _, inputs in background], seed
        )
    else:
        kernel, base_value = _tree_explainer(model)
    inputs = model.inputs(df)
    contributions = F.arrays_zip(
        constant(model.feature_names, "array<string>").alias("feature"),
        inputs.alias("input_value"),
        kernels.apply_kernel(kernel, inputs, "array<double>").alias("shap_value"),
    )
    return with_columns_no_pushdown(
        df, contributions=contributions, base_value=F.lit(base_value)
    )


def explode_shap_values(explained: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Explode contributions into one row per feature, with ``keep`` and the ``SHAP_COLUMNS``."""
    return explained.select(*keep, F.inline("contributions"), "base_value")


def summarize_shap_values(explained: DataFrame) -> DataFrame:
    """Rank features by mean absolute SHAP value, and report their range and direction.

    ``direction`` is the covariance of input and SHAP value: positive if higher inputs raise risk.
    """
    x = F.col("input_value")
    shap = F.col("shap_value")
    both_vary = (F.min(x) < F.max(x)) & (F.min(shap) < F.max(shap))
    summary = (
        explode_shap_values(explained, keep=[])
        .groupBy("feature")
        .agg(
            F.avg(F.abs(shap)).alias("mean_abs_shap"),
            F.min(shap).alias("min_shap"),
            F.max(shap).alias("max_shap"),
            F.when(both_vary, F.covar_pop(x, shap)).otherwise(0.0).alias("direction"),
        )
    )
    importance = rounded_sort_key(F.col("mean_abs_shap"), _TIE_DECIMALS)
    return rank_small_table(summary, "feature_rank", importance.desc(), "feature")


def dependence(df: DataFrame, model: RiskModel, bins: int = 10) -> DataFrame:
    """Aggregate each feature's SHAP values by exact quantile bins of its unscaled value.

    Bins are zero-indexed and right-closed. Duplicate quantiles result in fewer bins.
    """
    input_cols = [f"input_{i}" for i in range(len(model.feature_names))]
    raw_inputs = model.raw_inputs(df)
    unscaled_df = df.select(
        *(raw_inputs[i].alias(name) for i, name in enumerate(input_cols))
    )
    binning = Binning.by_quantiles(unscaled_df, input_cols, bins)
    edges = constant(list(binning.edges.values()), "array<array<double>>")[
        F.col("input_no")
    ]
    num_edges_below = F.size(F.filter(edges, lambda edge: edge < F.col("value")))
    bin_no = F.col("bin_no")
    contribution = F.col("contributions")[F.col("input_no")]
    return (
        explain(df, model)
        .select("contributions", F.posexplode(raw_inputs).alias("input_no", "value"))
        .withColumn("bin_no", F.greatest(num_edges_below - 1, F.lit(0)))
        .groupBy(
            contribution["feature"].alias("feature"),
            bin_no,
            F.get(edges, bin_no).alias("lower_edge"),
            F.coalesce(F.get(edges, bin_no + 1), F.get(edges, bin_no)).alias(
                "upper_edge"
            ),
        )
        .agg(
            F.count("*").alias("row_count"),
            F.avg(contribution["shap_value"]).alias("mean_shap"),
            F.min(contribution["shap_value"]).alias("min_shap"),
            F.max(contribution["shap_value"]).alias("max_shap"),
        )
    )


def waterfall(
    explained: DataFrame, keep: Sequence[str], max_steps: int = 10
) -> DataFrame:
    """List each row's contributions by magnitude, with a running total starting at the base value.

    If there are more than ``max_steps`` features, the last step sums the smallest as ``other``.
    """
    ranked = F.col("ranked")
    step_no = F.col("step_no")
    num_features = F.size(ranked)
    is_other = (step_no == max_steps) & (num_features > max_steps)
    end = F.when(is_other, num_features).otherwise(step_no)

    def sum_values(start: Column, initial_value: Column) -> Column:
        values = F.slice("values", start, end - start + 1)
        return F.aggregate(values, initial_value, lambda acc, x: acc + x)

    entry = F.element_at(ranked, step_no)
    contribution = F.when(is_other, sum_values(step_no, F.lit(0.0))).otherwise(
        entry["shap_value"]
    )
    return (
        with_columns_no_pushdown(
            explained, ranked=_abs_contribution_sort_key(F.col("contributions"))
        )
        .withColumn("values", ranked["shap_value"])
        .withColumn(
            "step_no",
            F.explode(F.sequence(F.lit(1), F.least(num_features, F.lit(max_steps)))),
        )
        .select(
            *keep,
            step_no,
            F.when(is_other, "other").otherwise(entry["feature"]).alias("feature"),
            F.when(~is_other, entry["input_value"]).alias("input_value"),
            contribution.alias("contribution"),
            sum_values(F.lit(1), F.col("base_value")).alias("running_total"),
        )
    )


def risk_reasons(
    explained: DataFrame, model: RiskModel, keep: Sequence[str], top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` features that raise each row's risk most, with their unscaled values."""
    risk_drivers = F.filter(
        "contributions", lambda x: x["shap_value"] > _MIN_REASON_CONTRIBUTION
    )
    feature_names = constant(model.feature_names, "array<string>")
    reason = F.col("reason")
    input_no = F.array_position(feature_names, reason["feature"]).cast("int")
    return explained.select(
        *keep,
        model.raw_inputs(explained).alias("raw"),
        F.posexplode(F.slice(_abs_contribution_sort_key(risk_drivers), 1, top_n)).alias(
            "position", "reason"
        ),
    ).select(
        *keep,
        (F.col("position") + 1).alias("reason_no"),
        reason["feature"].alias("feature"),
        F.element_at("raw", input_no).alias("feature_value"),
        reason["shap_value"].alias("shap_value"),
    )


def extreme_customers(scored: DataFrame) -> DataFrame:
    """Return the ``highest`` and ``lowest`` risk customers, breaking ties by smallest id."""
    probability = F.col("risk_probability")
    agg_exprs = []
    for extreme, sort_key in (("highest", -probability), ("lowest", probability)):
        top_customer = F.min(
            F.struct(sort_key.alias("order"), "customer_id", probability)
        )
        agg_exprs.append(top_customer.withField("extreme", F.lit(extreme)))
    extremes_df = scored.agg(F.array(*agg_exprs).alias("ends")).select(F.inline("ends"))
    return extremes_df.dropna(subset="customer_id").select(
        "extreme", "customer_id", probability
    )


def confident_examples(
    scored: DataFrame, high_cutoff: float = 0.8, low_cutoff: float = 0.2
) -> DataFrame:
    """Return the first customer by id above ``high_cutoff`` and the first below ``low_cutoff``.

    If no customer qualifies, the high-risk example falls back to the first customer overall and
    the low-risk example to the second.
    """
    probability = F.col("risk_probability")
    customers = checkpoint_to_storage(scored.select("customer_id", probability))
    conditions = {
        "high_risk": probability > high_cutoff,
        "low_risk": probability < low_cutoff,
    }
    counts = customers.agg(*map(F.count_if, conditions.values())).first()
    rows = []
    for position, ((example, condition), count) in enumerate(
        zip(conditions.items(), counts)
    ):
        candidates, offset = (
            (customers.filter(condition), 0) if count else (customers, position)
        )
        selected = candidates.orderBy("customer_id").take(offset + 1)[offset:]
        rows += [(example, *customer, count, not count) for customer in selected]
    return create_local_dataframe(
        scored.sparkSession,
        rows,
        "example string, customer_id string, risk_probability double, candidate_count bigint, "
        "is_fallback boolean",
    )


def _tree_explainer(model: RiskModel) -> tuple[partial, float]:
    if len(model.feature_names) > kernels.MAX_EXPLAINED_INPUTS:
        raise ModelTooLargeError(
            f"Model {model.name} has too many inputs to be explained."
        )
    weight, offset = (
        (1 / len(model.trees), 0.0) if model.kind == FOREST else (1.0, model.intercept)
    )
    base_value = offset + weight * sum(map(kernels.expected_tree_value, model.trees))
    return partial(kernels.tree_shapley_values, model.trees, weight), base_value


def _logistic_explainer(
    model: RiskModel, background_inputs: Sequence[Sequence[float]], seed: int
) -> tuple[partial, float]:
    coefficients = np.array(model.coefficients)
    background = kernels.clip_inputs(
        np.array(background_inputs, float).reshape(-1, len(coefficients))
    )
    feature_indices = np.tile(
        np.arange(len(coefficients)),
        (len(background), PERMUTATIONS_PER_BACKGROUND_ROW, 1),
    )
    forward_permutations = np.random.default_rng(seed).permuted(feature_indices, axis=2)
    permutations = np.concatenate(
        [forward_permutations, forward_permutations[..., ::-1]], axis=1
    )
    probabilities = kernels.sigmoid(model.intercept + background @ coefficients)
    kernel = partial(
        kernels.logistic_shapley_values,
        coefficients,
        model.intercept,
        background,
        permutations,
    )
    return kernel, float(probabilities.sum() / max(len(background), 1))


def _abs_contribution_sort_key(contributions: Column) -> Column:
    """Sort contributions by descending absolute SHAP value, then by feature name."""

    def with_sort_key(entry: Column) -> Column:
        magnitude = rounded_sort_key(F.abs(entry["shap_value"]), _TIE_DECIMALS)
        fields = ("feature", "input_value", "shap_value")
        return F.struct(
            (-magnitude).alias("order"), *(entry[name].alias(name) for name in fields)
        )

    return F.sort_array(F.transform(contributions, with_sort_key))
