"""Mix data sources to target weights, using only DataFrame functions.

A token budget is allocated top-down over a hierarchy such as domain, language, source. Siblings
split their parent's budget by weight. A node's shortfall is redistributed to its siblings, and only
their combined shortfall is redistributed to the parent's siblings. Each leaf's documents are then
sampled in seeded epochs until its budget is met.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.functions.expressions import lookup_number
from creditloom.llm.arrays import WORD_PATTERN
from creditloom.llm.staging import checkpoint_stage
from creditloom.operators.lookups import lookup_join


@dataclass(frozen=True)
class MixtureConfig:
    """Weights and token budget for a data mixture.

    ``weights`` gives, per level, the weight of a node relative to its siblings, looked up by path
    ("web/en") and then by name ("en"); unlisted nodes get ``default_weight``. A weight of 0
    excludes a node. The budget is ``total_tokens`` if set, otherwise ``corpus_share`` of the
    available tokens. No document is sampled more than ``max_epochs`` times, even if that leaves the
    budget unmet.
    """

    weights: Mapping[str, Mapping[str, float]] = field(default_factory=dict)
    default_weight: float = 1.0
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        explicit_weights = (
            weight for level in self.weights.values() for weight in level.values()
        )
        values = (
            *explicit_weights,
            self.default_weight,
            self.total_tokens or 0,
            self.corpus_share,
        )
        if self.max_epochs < 1 or not all(0 <= value < math.inf for value in values):
            raise ValueError(
                "Weights and budgets must be finite and 0 or more; epochs 1 or more."
            )


def mix_sources(
    docs: DataFrame,
    levels: Mapping[str, Column],
    config: MixtureConfig,
    tokens: Column | None = None,
) -> DataFrame:
    """Return each sampled row once per epoch that includes it, with epoch (0-based) and n_tokens.

    ``levels`` maps each level name, from the top down, to the column holding a row's node at that
    level. ``tokens`` is a row's token count and defaults to the word count of ``text``. A leaf's
    final epoch is the shortest prefix that meets its budget, ordered by a hash of the seed, epoch,
    doc_id and text. Documents are filtered within their partitions; no leaf is sorted or collected.

    Null is treated as a regular node with the default weight. Rows without tokens are never
    sampled. Duplicate rows each count toward the budget and, because they share a sampling key, are
    sampled together. Existing epoch or n_tokens columns are overwritten, all other columns pass
    through, and empty input returns no rows.
    """
    annotated = docs.select(
        *_sampling_columns(levels, tokens), F.struct("*").alias("row")
    )
    doc_sizes = checkpoint_stage(annotated.drop("row"))
    plan = _with_sampling_cutoffs(
        doc_sizes, _compute_leaf_budgets(doc_sizes, list(levels), config), config.seed
    )
    in_last_epoch = F.coalesce(
        _sampling_key(config.seed) <= F.col("last_lot"), F.lit(False)
    )
    repeat_count = F.when(
        F.col("tokens") > 0, F.col("epochs") + in_last_epoch.cast("int")
    )
    sampled = lookup_join(annotated, plan, "leaf").select(
        "row",
        F.posexplode(F.array_repeat("tokens", repeat_count)).alias("epoch", "n_tokens"),
    )
    row = (
        F.col("row")
        .withField("epoch", F.col("epoch"))
        .withField("n_tokens", F.col("n_tokens"))
    )
    return sampled.select(row.alias("row")).select("row.*")


def plan_leaf_budgets(
    docs: DataFrame,
    levels: Mapping[str, Column],
    config: MixtureConfig,
    tokens: Column | None = None,
) -> DataFrame:
    """Return each leaf's path, available tokens (``supply``) and budget for :func:`mix_sources`."""
    doc_sizes = docs.select(*_sampling_columns(levels, tokens))
    return _compute_leaf_budgets(doc_sizes, list(levels), config).select(
        "path", "supply", "budget"
    )


def _sampling_columns(
    levels: Mapping[str, Column], tokens: Column | None
) -> list[Column]:
    token_count = (
        F.regexp_count("text", F.lit(WORD_PATTERN)) if tokens is None else tokens
    )
    return [
        F.to_json(F.array(*(node.cast("string") for node in levels.values()))).alias(
            "leaf"
        ),
        F.xxhash64("doc_id", "text").alias("identity"),
        F.greatest(token_count.cast("long"), F.lit(0)).alias("tokens"),
    ]


def _compute_leaf_budgets(
    doc_sizes: DataFrame, levels: list[str], config: MixtureConfig
) -> DataFrame:
    leaf_totals = doc_sizes.groupBy("leaf").agg(
        F.sum("tokens").alias("supply"), F.count("*").alias("rows")
    )
    weights = F.array(
        *(
            _lookup_node_weight(config, level, depth)
            for depth, level in enumerate(levels)
        )
    )
    leaves = checkpoint_stage(
        leaf_totals.filter(F.col("supply") > 0)
        .withColumn("path", F.from_json("leaf", "array<string>"))
        .withColumn("weights", weights)
    )
    total_budget = F.sum("supply") * config.corpus_share
    if config.total_tokens is not None:
        total_budget = F.lit(float(config.total_tokens))
    budgets = leaves.agg(
        F.array().cast("array<string>").alias("path"), total_budget.alias("budget")
    )
    capacity = F.when(F.array_min("weights") > 0, F.col("supply") * config.max_epochs)
    for depth in range(len(levels)):
        nodes = leaves.groupBy(F.slice("path", 1, depth + 1).alias("path")).agg(
            F.sum(capacity).alias("capacity"),
            F.max(F.col("weights")[depth]).alias("weight"),
        )
        children = nodes.filter("capacity > 0").withColumn(
            "parent", F.slice("path", 1, depth)
        )
        budgets = _allocate_budgets(
            children.join(budgets.toDF("parent", "budget"), "parent")
        )
    rounded_budget = F.zeroifnull(F.round("budget").cast("long"))
    return leaves.join(budgets, "path", "left").withColumn("budget", rounded_budget)


def _lookup_node_weight(config: MixtureConfig, level: str, depth: int) -> Column:
    level_weights = config.weights.get(level, {})
    keys = (F.array_join(F.slice("path", 1, depth + 1), "/", ""), F.col("path")[depth])
    lookups = (lookup_number(key, level_weights) for key in keys)
    return F.coalesce(*lookups, F.lit(float(config.default_weight)))


def _allocate_budgets(children: DataFrame) -> DataFrame:
    """Allocate by water-filling: each child gets its weight times a common rate, up to capacity.

    Children saturate in ascending order of capacity per weight. Assuming that only those before a
    given child are saturated yields a candidate rate: the remaining budget divided by the remaining
    weight. The actual rate is the largest candidate.
    """
    parent_window = Window.partitionBy("parent")
    ascending_window = parent_window.orderBy(
        F.col("capacity") / F.col("weight"), "path"
    )
    descending_window = parent_window.orderBy(
        F.desc(F.col("capacity") / F.col("weight")), F.desc("path")
    )
    preceding_capacity = F.sum("capacity").over(ascending_window) - F.col("capacity")
    rate = (F.col("budget") - preceding_capacity) / F.sum("weight").over(
        descending_window
    )
    allocation = F.least(
        F.col("weight") * F.max("rate").over(parent_window), "capacity"
    )
    return children.withColumn("rate", rate).select("path", allocation.alias("budget"))


def _with_sampling_cutoffs(
    doc_sizes: DataFrame, budgets: DataFrame, seed: int
) -> DataFrame:
    """Return each leaf's number of full epochs and the cutoff key for its final, partial epoch.

    The sampling keys of a leaf with n rows are bucketed into about sqrt(n) ranges. Only the range
    in which the budget is reached is searched for the exact cutoff (``last_lot``).
    """
    plan = checkpoint_stage(
        budgets.select(
            "leaf",
            F.expr("budget div supply").cast("int").alias("epochs"),
            (F.col("budget") % F.col("supply")).alias("wanted"),
            (63 - F.floor(F.log2("rows") / 2)).cast("int").alias("range_bits"),
        )
    )
    keyed = lookup_join(doc_sizes, plan, "leaf").withColumn(
        "last_lot", _sampling_key(seed)
    )
    bucketed = keyed.withColumn("range", F.expr("shiftright(last_lot, range_bits)"))
    cutoff_ranges = checkpoint_stage(
        _find_budget_cutoff(bucketed, "range").toDF("leaf", "last_range", "wanted")
    )
    candidates = lookup_join(bucketed.drop("wanted"), cutoff_ranges, "leaf").filter(
        "range = last_range"
    )
    cutoff_keys = _find_budget_cutoff(candidates, "last_lot")
    return checkpoint_stage(
        plan.join(cutoff_keys, "leaf", "left").select("leaf", "epochs", "last_lot")
    )


def _find_budget_cutoff(df: DataFrame, order_col: str) -> DataFrame:
    """Find the ``order_col`` value where each leaf's running token total reaches ``wanted``.

    In the result, ``wanted`` is the number of tokens still needed from the rows with that value.
    """
    totals = df.groupBy("leaf", "wanted", order_col).agg(
        F.sum("tokens").alias("tokens")
    )
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("leaf").orderBy(order_col)
    ) - F.col("tokens")
    remaining = totals.withColumn("wanted", F.col("wanted") - preceding_tokens)
    return remaining.filter("wanted BETWEEN 1 AND tokens").select(
        "leaf", order_col, "wanted"
    )


def _sampling_key(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "epochs", "identity")
