"""Generate and group the candidate passages needed to find every duplicate window of words.

Comparing every document with every reference would be quadratic. Instead each window gets an
*anchor*, a minimizer hash that depends only on its words, so equal windows have equal anchors. If
an anchor occurs in only one document, no other document contains its windows. The windows of any
other anchor all get the same grouping key, ``home``, derived from the anchor's location in the
first document that contains it, so adjacent windows of a copied passage stay together. Hashes are
used only for routing; the automata perform the exact matching.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.llm import arrays
from creditloom.llm.staging import checkpoint_stage

# A piece is a segment of a document beginning at word offset ``start``. ``variant`` distinguishes
# different texts that share a doc_id.
PIECE_KEY = ["doc_id", "variant", "start"]
ROLE_COLUMNS = ("is_reference", "is_reader", "is_crowded")
_PIECE_FIELDS = "doc_id long, variant int, start int"
_WORDS_PER_BUCKET = 1024


def find_shared_passages(
    pieces: DataFrame, window: int, anchor_words: int, max_anchor_frequency: int
) -> DataFrame:
    """Return the passages with shared anchors, with their ``home`` key and ``ROLE_COLUMNS`` flags.

    A window that also occurs in an earlier document appears in both a query passage (``is_reader``)
    and an earlier reference passage with the same ``home``. The exception is a hot anchor
    (``is_crowded``), one with more than ``max_anchor_frequency`` occurrences. Only its first
    occurrence is a reference, which bounds the number of references per group, and windows that do
    not match that reference remain unresolved.
    """
    doc_id = F.col("doc_id")
    position_bucket = F.floor((F.col("start") + F.col("first")) / _WORDS_PER_BUCKET)
    location_hash = F.xxhash64(doc_id, "variant", position_bucket)
    anchor_runs = checkpoint_stage(_find_anchor_runs(pieces, window, anchor_words))
    anchor_stats = anchor_runs.groupBy("anchor").agg(
        F.min(doc_id).alias("first_doc"),
        F.max(doc_id).alias("last_doc"),
        F.min_by(location_hash, doc_id).alias("home"),
        (F.count("*") > max_anchor_frequency).alias("is_crowded"),
    )
    # Checkpoint the aggregation separately so that Spark can split the join's skewed partitions.
    shared_anchors = checkpoint_stage(anchor_stats.filter("first_doc < last_doc"))
    is_hot_anchor = F.col("is_crowded")
    is_first = location_hash == F.col("home")
    run = F.struct(
        "home",
        "first",
        "last",
        F.when(is_hot_anchor, is_first)
        .otherwise(doc_id < F.col("last_doc"))
        .alias("is_reference"),
        F.when(is_hot_anchor, ~is_first)
        .otherwise(doc_id > F.col("first_doc"))
        .alias("is_reader"),
        is_hot_anchor,
    )
    runs_by_piece = anchor_runs.join(shared_anchors, "anchor").groupBy(PIECE_KEY)
    routes = checkpoint_stage(
        runs_by_piece.agg(F.sort_array(F.collect_set(run)).alias("runs"))
    )

    def extract_passage_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in arrays.chunk_by_bytes(batch["text"]):
                yield _extract_passages(batch[rows], window)

    routed_pieces = pieces.join(routes, PIECE_KEY).dropDuplicates(PIECE_KEY)
    role_schema = ", ".join(f"{role} boolean" for role in ROLE_COLUMNS)
    return checkpoint_stage(
        routed_pieces.mapInArrow(
            extract_passage_batches,
            f"{_PIECE_FIELDS}, text binary, home long, {role_schema}",
        )
    )


def _find_anchor_runs(pieces: DataFrame, window: int, anchor_words: int) -> DataFrame:
    """Return each run of consecutive windows with the same minimum ``anchor_words``-gram hash."""

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in arrays.chunk_by_bytes(batch["text"]):
                yield _compute_anchor_batch(batch[rows], window, anchor_words)

    return pieces.mapInArrow(
        find_anchors, f"{_PIECE_FIELDS}, anchor long, first int, last int"
    )


def _compute_anchor_batch(
    pieces: pa.RecordBatch, window: int, anchor_words: int
) -> pa.RecordBatch:
    words = arrays.split_words(pieces["text"])
    ngram_hashes = arrays.hash_ngrams(arrays.hash_words(words), anchor_words).view(
        np.int64
    )
    window_counts = np.maximum(np.diff(words.offsets) - window + 1, 0)
    positions = arrays.concat_ranges(words.offsets[:-1], window_counts)
    anchors = _sliding_minimum(ngram_hashes, window - anchor_words + 1)[positions]
    row_indices = arrays.offsets_to_segment_ids(arrays.sizes_to_offsets(window_counts))
    run_starts = arrays.find_run_starts(row_indices, anchors)
    first = positions[run_starts] - words.offsets[row_indices[run_starts]]
    last = first + np.diff(run_starts, append=len(anchors)) - 1
    key_columns = {
        name: pieces[name].take(row_indices[run_starts]) for name in PIECE_KEY
    }
    run_columns = {
        "anchor": anchors[run_starts],
        "first": first.astype(np.int32),
        "last": last.astype(np.int32),
    }
    return pa.record_batch(key_columns | run_columns)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _extract_passages(pieces: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Merge overlapping runs with the same ``home`` into one passage, OR-ing their role flags."""
    words = arrays.split_words(pieces["text"])
    runs = pieces["runs"].flatten()
    row_indices = arrays.offsets_to_segment_ids(pieces["runs"].offsets.to_numpy())
    first = runs.field("first").to_numpy()
    last = runs.field("last").to_numpy()
    island_ids = np.cumsum(first > np.roll(last, 1) + window)
    group_starts = arrays.find_run_starts(
        row_indices, runs.field("home").fill_null(0).to_numpy(), island_ids
    )
    row_indices = row_indices[group_starts]
    first = first[group_starts]
    last = np.maximum.reduceat(last, group_starts)
    byte_starts = words.starts[words.offsets[row_indices] + first]
    byte_ends = words.ends[words.offsets[row_indices] + last + window - 1]
    passages = {
        "doc_id": pieces["doc_id"].take(row_indices),
        "variant": pieces["variant"].take(row_indices),
        "start": pieces["start"].to_numpy()[row_indices] + first,
        "text": [
            words.data[start:end].tobytes()
            for start, end in zip(byte_starts, byte_ends)
        ],
        "home": runs.field("home").take(group_starts),
    }
    for role in ROLE_COLUMNS:
        passages[role] = np.logical_or.reduceat(
            np.asarray(runs.field(role)), group_starts
        )
    return pa.record_batch(passages)
