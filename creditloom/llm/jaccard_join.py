"""An exact similarity self-join of documents by the Jaccard index of their word shingles.

Documents with identical shingle sets are linked to the one with the smallest doc_id, which acts as
their representative. Representatives are assigned to candidate blocks without losing any similar
pair (:mod:`creditloom.llm.shingles`). Small blocks are packed into tiles of bounded size, and each
tile is joined using an R-tree of count vectors (:mod:`creditloom.llm.count_tree`). A large block is
sliced into tiles with a few pivot documents replicated to each, which connects a large cluster of
near-duplicates in linear time. Documents still outside the block's largest component are then
joined against every slice, so no link is missed.

Words are split on ASCII whitespace, A-Z is lowercased, and shingles are compared by 64-bit hashes.
A text shorter than a shingle yields one shingle; a null or blank text yields none and is never
linked. Rows that share a doc_id are treated as one document, which can match on any of its texts.
Rows with a null doc_id are never linked. Empty input produces empty output.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.llm.components import connected_components
from creditloom.llm.count_tree import link_similar_sets
from creditloom.llm.shingles import (
    assign_candidate_blocks,
    build_shingle_sets,
    compute_shingle_stats,
)
from creditloom.llm.staging import checkpoint_stage

_TILE_KEY = ("block", "slice", "probe_slice")
_LINK_FIELDS = "block long, root long, doc_id long, other_id long, similarity double"


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Join settings. The first two define similarity; the rest only tune partitioning and pruning."""

    shingle_words: int = 5
    threshold: float = 0.75
    groups: int = 256
    tile_shingles: int = 150_000
    pivots: int = 8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must lie in (0, 1]."
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, to avoid rounding errors in comparisons."""
        return Fraction(self.threshold).limit_denominator(10_000)


def cluster_near_duplicates(
    docs: DataFrame, config: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Return each row's doc_id, n_shingles and component_id (the smallest doc_id in its cluster)."""
    shingle_stats, links = _run_similarity_join(docs, config)
    roots = connected_components(links.select("doc_id", "other_id")).toDF(
        "doc_id", "root"
    )
    return shingle_stats.join(roots, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id")
    )


def find_similarity_links(
    docs: DataFrame, config: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Return verified (doc_id, other_id, similarity) links that span each cluster, not all pairs."""
    id_cols = ("doc_id", "other_id")
    links = _run_similarity_join(docs, config)[1].filter(
        F.col("doc_id") != F.col("other_id")
    )
    canonical_links = links.select(
        F.least(*id_cols), F.greatest(*id_cols), "similarity"
    )
    return canonical_links.toDF(*links.columns).distinct()


def drop_near_duplicates(
    docs: DataFrame, config: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Keep the document with the smallest doc_id in each cluster, preserving all columns.

    Rows with the same doc_id and text are deduplicated.
    """
    duplicates = connected_components(
        _run_similarity_join(docs, config)[1].select("doc_id", "other_id")
    )
    keyed_rows = docs.select(*_row_key(), F.struct("*").alias("row"))
    retained_rows = keyed_rows.join(
        duplicates.toDF("doc_id", "root"), "doc_id", "left_anti"
    )
    return retained_rows.dropDuplicates(["doc_id", "variant"]).select("row.*")


def _row_key() -> tuple[Column, Column]:
    text_hash = F.xxhash64(F.col("text").cast("string"))
    return F.col("doc_id").cast("long").alias("doc_id"), text_hash.alias("variant")


def _run_similarity_join(
    docs: DataFrame, config: JaccardJoinConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the per-row shingle statistics and the similarity links."""
    keyed_texts = docs.select(*_row_key(), F.col("text").cast("string").alias("text"))
    texts = keyed_texts.drop("variant")
    shingle_stats, frequent_shingles = compute_shingle_stats(
        texts, config.shingle_words
    )
    valid_sets = shingle_stats.filter("doc_id IS NOT NULL AND n_shingles > 0")
    grouped_sets = valid_sets.groupBy("digest", "n_shingles")
    representatives = checkpoint_stage(
        grouped_sets.agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    )
    duplicated_sets = representatives.filter("copies > 1").withColumnRenamed(
        "doc_id", "other_id"
    )
    exact_links = valid_sets.join(duplicated_sets, ["digest", "n_shingles"]).select(
        "doc_id", "other_id", F.lit(1.0)
    )
    members = checkpoint_stage(
        assign_candidate_blocks(
            texts,
            representatives,
            frequent_shingles,
            config.shingle_words,
            config.ratio,
        )
    )
    return shingle_stats, _link_blocks(keyed_texts, members, config).union(exact_links)


def _link_blocks(
    texts: DataFrame, members: DataFrame, config: JaccardJoinConfig
) -> DataFrame:
    blocks = checkpoint_stage(
        _compute_slice_counts(members, config).filter(F.col("members") > 1)
    )
    is_large = F.col("slices") > 1
    small_block_load, n_large_blocks = blocks.agg(
        F.sum(F.when(~is_large, F.col("load"))), F.count_if(is_large)
    ).first()
    n_packed_tiles = max(math.ceil((small_block_load or 0) / config.tile_shingles), 1)

    membership = F.struct("block", "members", "slices", "n_shingles", "n_shared")
    memberships = members.join(blocks, "block").groupBy("doc_id")
    with_blocks = texts.join(
        memberships.agg(F.collect_list(membership).alias("blocks")), "doc_id"
    )
    candidates = checkpoint_stage(with_blocks.dropDuplicates(["doc_id", "variant"]))
    block_docs = candidates.select("doc_id", "variant", "text", F.inline("blocks"))

    is_pivot = is_large & (
        F.pmod(F.xxhash64("doc_id", "block"), "members") < config.pivots
    )
    tile_id = F.when(is_large, _assign_slice("slices")).otherwise(
        F.pmod(F.xxhash64("block"), F.lit(n_packed_tiles))
    )
    tiles = block_docs.withColumns(
        {
            "slice": F.explode(
                F.when(is_pivot, _all_slice_ids("slices")).otherwise(F.array(tile_id))
            ),
            "probe_slice": F.lit(0),
            "is_pivot": is_pivot,
            "is_probe": F.lit(True),
        }
    )
    links = _link_tiles(
        tiles.withColumn("block", F.when(is_large, F.col("block"))), config
    )
    if n_large_blocks:
        links = links.unionByName(
            _link_remaining_members(block_docs.filter(is_large), links, config)
        )
    return links.select("doc_id", "other_id", "similarity")


def _link_remaining_members(
    block_docs: DataFrame, links: DataFrame, config: JaccardJoinConfig
) -> DataFrame:
    """Join the members outside each sliced block's largest component against every slice."""
    large_block_links = links.filter(F.isnotnull("block"))
    component_sizes = large_block_links.groupBy("block", "root").count()
    largest_components = component_sizes.groupBy("block").agg(
        F.max_by("root", "count").alias("root")
    )
    connected_docs = large_block_links.join(
        largest_components, ["block", "root"]
    ).select("block", F.explode(F.array("doc_id", "other_id")).alias("doc_id"))
    remaining_docs = checkpoint_stage(
        block_docs.join(connected_docs.distinct(), ["block", "doc_id"], "left_anti")
    )
    if remaining_docs.isEmpty():
        return links.limit(0)
    slice_counts = _compute_slice_counts(remaining_docs, config).select(
        "block", F.col("slices").alias("probe_slices")
    )
    join_inputs = block_docs.withColumn("is_probe", F.lit(False)).unionByName(
        remaining_docs.withColumn("is_probe", F.lit(True))
    )
    is_probe = F.col("is_probe")
    slices = F.when(is_probe, _all_slice_ids("slices")).otherwise(
        F.array(_assign_slice("slices"))
    )
    probe_slices = F.when(is_probe, F.array(_assign_slice("probe_slices"))).otherwise(
        _all_slice_ids("probe_slices")
    )
    tiles = (
        join_inputs.join(checkpoint_stage(slice_counts), "block")
        .withColumn("slice", F.explode(slices))
        .withColumn("probe_slice", F.explode(probe_slices))
    )
    return _link_tiles(tiles.withColumn("is_pivot", F.lit(False)), config)


def _compute_slice_counts(members: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    """Compute each block's member count, load and number of slices.

    A member's load covers its shingles and its count vector. The number of slices is capped so
    that a slice has more members than pivots.
    """
    load = F.sum(F.col("n_shingles") + config.groups // 4)
    n_slices = F.least(
        F.ceil(load / config.tile_shingles), F.ceil(F.count("*") / (config.pivots + 1))
    )
    return members.groupBy("block").agg(
        F.count("*").alias("members"), load.alias("load"), n_slices.alias("slices")
    )


def _assign_slice(count_col: str) -> Column:
    return F.pmod(F.xxhash64("doc_id", "variant"), count_col)


def _all_slice_ids(count_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(count_col) - 1)


def _link_tiles(tiles: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    """Find each tile's links, tagged with their component's root (a pivot, if it contains one)."""
    shingle_words = config.shingle_words
    threshold = config.ratio
    groups = config.groups

    def link_tile(tile: pa.Table) -> pa.Table:
        rows = tile.sort_by([("is_pivot", "descending"), ("doc_id", "ascending")])
        shingle_sets = build_shingle_sets(rows["text"].combine_chunks(), shingle_words)
        probes = np.flatnonzero(rows["is_probe"])
        doc_ids = rows["doc_id"].to_numpy()
        links = link_similar_sets(
            *shingle_sets, rows["n_shared"].to_numpy(), probes, threshold, groups
        )
        return pa.table(
            {
                "block": pa.repeat(rows["block"][0], len(links.lefts)),
                "root": doc_ids[links.roots[links.lefts]],
                "doc_id": doc_ids[links.lefts],
                "other_id": doc_ids[links.rights],
                "similarity": pa.array(links.similarities, pa.float64()),
            }
        )

    tile_inputs = tiles.select(
        *_TILE_KEY, "doc_id", "text", "n_shared", "is_pivot", "is_probe"
    )
    return checkpoint_stage(
        tile_inputs.groupBy(*_TILE_KEY).applyInArrow(link_tile, _LINK_FIELDS)
    )
