"""Word shingle sets and candidate blocking, such that every similar document pair shares a block.

Blocking uses prefix filtering. With shingles in a global order, rarest first, two sets with
similarity t have their first common shingle at a position where at least a fraction t of each set
remains. A document is assigned to one block per shingle in that prefix, keyed by the first document
containing the shingle. Near-duplicates therefore share only a few blocks, however many shingles
they have in common. Mostly unique documents get no blocks, and boilerplate sorts last, so it does
not generate candidate pairs.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditloom.llm import arrays
from creditloom.llm.staging import checkpoint_stage

MAX_FREQUENT_SHINGLES = 100_000
POSTINGS_PER_BUCKET = 1_000_000
_CHUNK_BYTES = 1 << 21
_MIN_CHUNK_FREQUENCY = 4
_CLASS_COLUMNS = ["doc_id", "holders", "block", "count"]


class ShingleSets(NamedTuple):
    """A ragged array of 64-bit hashes, sorted and deduplicated within each text."""

    hashes: np.ndarray
    offsets: np.ndarray


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> ShingleSets:
    """Hash each text's word n-grams of length ``shingle_size``, after ASCII lowercasing.

    A text with at least one word but fewer than ``shingle_size`` produces a single shingle.
    """
    words = arrays.split_words(pc.ascii_lower(texts))
    n_words = np.diff(words.offsets)
    padded_offsets = arrays.sizes_to_offsets(
        np.where(n_words > 0, np.maximum(n_words, shingle_size), 0)
    )
    padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
    padded_hashes[arrays.concat_ranges(padded_offsets[:-1], n_words)] = (
        arrays.hash_words(words)
    )
    counts = np.maximum(np.diff(padded_offsets) - shingle_size + 1, 0)
    hashes = arrays.hash_ngrams(padded_hashes, shingle_size)[
        arrays.concat_ranges(padded_offsets[:-1], counts)
    ]
    offsets = arrays.sizes_to_offsets(counts)
    for doc_hashes in np.split(hashes, offsets[1:-1]):
        doc_hashes.sort()
    distinct_idx = arrays.find_run_starts(
        arrays.offsets_to_segment_ids(offsets), hashes
    )
    return ShingleSets(hashes[distinct_idx], np.searchsorted(distinct_idx, offsets))


def compute_shingle_stats(
    texts: DataFrame, shingle_size: int
) -> tuple[DataFrame, DataFrame]:
    """Compute per-row digest and n_shingles, and frequent shingles, in one pass over (doc_id, text).

    The second DataFrame has (shingle, holders, block) for up to ``MAX_FREQUENT_SHINGLES`` shingles
    that recur within input chunks. It is only used to avoid shuffling those shingles and does not
    affect which documents are linked.
    """

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, shingle_sets in _iter_shingle_chunks(batches, shingle_size):
            digests = arrays.segment_sums(
                arrays.mix_hash64(shingle_sets.hashes), shingle_sets.offsets
            ).view(np.int64)
            set_stats = digests, np.diff(shingle_sets.offsets), np.arange(len(rows))
            for is_set, (hashes, counts, row_idx) in (
                (True, set_stats),
                (False, _find_frequent_shingles(shingle_sets)),
            ):
                is_set_flags = np.full(len(hashes), is_set)
                columns = [is_set_flags, rows["doc_id"].take(row_idx), hashes, counts]
                yield pa.record_batch(columns, ["is_set", "doc_id", "hash", "count"])

    schema = "is_set boolean, doc_id long, hash long, count long"
    stats = checkpoint_stage(texts.mapInArrow(count_shingles, schema))
    doc_stats = (
        stats.filter("is_set").drop("is_set").toDF("doc_id", "digest", "n_shingles")
    )
    partial_counts = stats.filter("NOT is_set AND doc_id IS NOT NULL")
    shingle_counts = partial_counts.groupBy(F.col("hash").alias("shingle")).agg(
        F.sum("count").alias("holders"), F.min("doc_id").alias("block")
    )
    return doc_stats, shingle_counts.orderBy(F.desc("holders"), "shingle").limit(
        MAX_FREQUENT_SHINGLES
    )


def assign_candidate_blocks(
    texts: DataFrame,
    distinct_sets: DataFrame,
    frequent_shingles: DataFrame,
    shingle_size: int,
    threshold: Fraction,
) -> DataFrame:
    """Assign documents to candidate blocks, returning (doc_id, block, n_shingles, n_shared).

    n_shared is an upper bound on the overlap with any other document. ``distinct_sets`` has the
    doc_id, n_shingles and number of ``copies`` of each distinct shingle set. Rows with the same
    doc_id combine their shingles and use the minimum n_shingles, which can only add blocks.
    """
    num_postings = (
        distinct_sets.agg(F.sum(F.col("n_shingles") * F.col("copies"))).first()[0] or 0
    )
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    num_buckets = max(math.ceil(num_postings / POSTINGS_PER_BUCKET), parallelism)
    shared_counts = _count_shared_shingles(
        texts.filter(F.isnotnull("doc_id")),
        frequent_shingles,
        shingle_size,
        num_buckets,
    )
    min_set_sizes = distinct_sets.groupBy("doc_id").agg(
        F.min("n_shingles").alias("n_shingles")
    )
    by_class = shared_counts.join(min_set_sizes, "doc_id").groupBy(
        "doc_id", "n_shingles", "holders", "block"
    )
    class_counts = by_class.agg(F.sum("count").alias("count"))
    doc_window = Window.partitionBy("doc_id")
    n_remaining = F.sum("count").over(
        doc_window.orderBy(F.desc("holders"), F.desc("block"))
    )
    ranked = class_counts.withColumns(
        {"to_go": n_remaining, "n_shared": F.sum("count").over(doc_window)}
    )
    in_prefix = (
        F.col("to_go") * threshold.denominator
        >= F.col("n_shingles") * threshold.numerator
    )
    return (
        ranked.filter(in_prefix)
        .select("doc_id", "block", "n_shingles", "n_shared")
        .distinct()
    )


def _count_shared_shingles(
    texts: DataFrame, frequent_shingles: DataFrame, shingle_size: int, num_buckets: int
) -> DataFrame:
    """Count each document's shared shingles by document frequency and first containing document.

    Frequent shingles use a broadcast lookup, so a hot shingle cannot skew a bucket. The rest are
    shuffled as packed arrays, identified by their bucket and another 32 hash bits. Collisions are
    harmless: colliding shingles just share a position in the global order.
    """
    frequent_bc = texts.sparkSession.sparkContext.broadcast(
        frequent_shingles.toArrow().combine_chunks()
    )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, shingle_sets in _iter_shingle_chunks(batches, shingle_size):
            doc_ids = np.repeat(
                rows["doc_id"].to_numpy(), np.diff(shingle_sets.offsets)
            )
            frequent_idx = pc.index_in(
                shingle_sets.hashes.view(np.int64), frequent_bc.value["shingle"]
            )
            is_rare = np.asarray(frequent_idx.is_null())
            matched = frequent_bc.value.take(frequent_idx.drop_null())
            class_counts = _count_classes(
                doc_ids[~is_rare], matched["holders"], matched["block"]
            )
            yield _pack_postings(
                shingle_sets.hashes[is_rare],
                doc_ids[is_rare],
                class_counts,
                num_buckets,
            )

    def aggregate_bucket(postings: pa.Table) -> pa.Table:
        keys = _unpack_array(postings["keys"], np.uint32)
        doc_ids = _unpack_array(postings["doc_ids"], np.int64)
        sorted_keys = np.sort(
            keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
        )
        doc_freqs = np.diff(arrays.find_run_starts(sorted_keys >> 32), append=len(keys))
        shared_doc_ids = doc_ids[
            sorted_keys[np.repeat(doc_freqs > 1, doc_freqs)].astype(np.uint32)
        ]
        doc_freqs = doc_freqs[doc_freqs > 1]
        min_doc_ids = np.minimum.reduceat(
            shared_doc_ids, arrays.sizes_to_offsets(doc_freqs)[:-1]
        )
        rare_counts = _count_classes(
            shared_doc_ids,
            np.repeat(doc_freqs, doc_freqs),
            np.repeat(min_doc_ids, doc_freqs),
        )
        frequent_counts = _unpack_array(postings["classes"], np.int64).reshape(
            -1, len(_CLASS_COLUMNS)
        )
        return pa.table(
            list(np.vstack([rare_counts, frequent_counts]).T), _CLASS_COLUMNS
        )

    packed_postings = texts.mapInArrow(
        emit_postings, "bucket int, keys binary, doc_ids binary, classes binary"
    )
    schema = ", ".join(f"{name} long" for name in _CLASS_COLUMNS)
    by_bucket = packed_postings.repartitionById(num_buckets, "bucket").groupBy("bucket")
    return by_bucket.applyInArrow(aggregate_bucket, schema)


def _iter_shingle_chunks(
    batches: Iterator[pa.RecordBatch], shingle_size: int
) -> Iterator[tuple[pa.RecordBatch, ShingleSets]]:
    for batch in batches:
        for chunk in arrays.chunk_by_bytes(batch["text"], _CHUNK_BYTES):
            yield batch[chunk], build_shingle_sets(batch["text"][chunk], shingle_size)


def _find_frequent_shingles(
    shingle_sets: ShingleSets,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a chunk's frequent shingles, their counts and the first row index containing each."""
    hashes = shingle_sets.hashes.view(np.int64)
    shingles, counts = np.unique(hashes, return_counts=True)
    shingles = shingles[counts >= _MIN_CHUNK_FREQUENCY]
    counts = counts[counts >= _MIN_CHUNK_FREQUENCY]
    positions = np.flatnonzero(pc.is_in(hashes, pa.array(shingles)))
    first_positions = positions[np.unique(hashes[positions], return_index=True)[1]]
    return (
        shingles,
        counts,
        np.searchsorted(shingle_sets.offsets, first_positions, side="right") - 1,
    )


def _count_classes(*keys: np.ndarray | pa.ChunkedArray) -> np.ndarray:
    """Count shingles by (doc_id, holders, block), returning a matrix of ``_CLASS_COLUMNS``."""
    key_names = _CLASS_COLUMNS[:-1]
    grouped = pa.table(keys, key_names).group_by(key_names, use_threads=False)
    counts = grouped.aggregate([([], "count_all")])
    return np.column_stack(
        [counts[name].to_numpy() for name in (*key_names, "count_all")]
    )


def _pack_postings(
    hashes: np.ndarray, doc_ids: np.ndarray, class_counts: np.ndarray, num_buckets: int
) -> pa.RecordBatch:
    """Pack postings into one row per non-empty bucket.

    The class counts of frequent shingles are included, spread evenly across buckets by doc_id.
    """
    buckets = ((hashes >> 32) % num_buckets).astype(np.min_scalar_type(num_buckets))
    order = np.argsort(buckets, kind="stable")
    sorted_counts = class_counts[np.argsort(class_counts[:, 0] % num_buckets)]
    used_buckets = np.union1d(
        buckets[order[arrays.find_run_starts(buckets[order])]],
        sorted_counts[:, 0] % num_buckets,
    )

    def pack_by_bucket(values: np.ndarray, sorted_buckets: np.ndarray) -> pa.Array:
        offsets = [
            *np.searchsorted(sorted_buckets, used_buckets.astype(sorted_buckets.dtype)),
            len(values),
        ]
        return pa.array(
            [values[start:end].tobytes() for start, end in pairwise(offsets)],
            pa.binary(),
        )

    return pa.record_batch(
        {
            "bucket": used_buckets.astype(np.int32),
            "keys": pack_by_bucket(hashes.astype(np.uint32)[order], buckets[order]),
            "doc_ids": pack_by_bucket(doc_ids[order], buckets[order]),
            "classes": pack_by_bucket(sorted_counts, sorted_counts[:, 0] % num_buckets),
        }
    )


def _unpack_array(packed: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), dtype)
