"""Substring deduplication: remove long passages that also appear in an earlier document.

Reference passages are hash-partitioned into shards of bounded size, and a suffix automaton is built
for each shard. Documents are streamed through the automata that could match them (see
:mod:`creditloom.llm.passages`) to compute their matching statistics. The maximal spans covered by
matches of at least the minimum length are then removed.

Automata for the most heavily probed shards are broadcast, up to a fixed word budget, so their
readers (the passages to check) are matched without a shuffle. Because the reference set grows with
the corpus, each remaining shard is copied only to the tasks that process its readers. Both
strategies produce the same result.
"""

import math
from collections.abc import Iterator, Mapping
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.llm import arrays, suffix_automaton
from creditloom.llm.passages import PIECE_KEY, find_shared_passages
from creditloom.llm.staging import checkpoint_stage

MIN_WORDS = 50
SHARD_WORDS = 32_768
MAX_BROADCAST_WORDS = 131_072
MAX_DOC_FREQUENCY = 16
_READER_SHARDS_PER_TASK = 8
# A span with null text is a confirmed duplicate; a span with text is unresolved.
_SPAN_FIELDS = "doc_id long, variant int, start int, end int, text binary"
_SPAN_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "variant": "int32",
        "start": "int32",
        "end": "int32",
        "text": "binary",
    }
)
_SPAN_LIST_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    shard_words: int = SHARD_WORDS,
    broadcast_words: int = MAX_BROADCAST_WORDS,
    max_holders: int = MAX_DOC_FREQUENCY,
) -> DataFrame:
    """Remove from ``text`` every run of ``min_words`` words that also occurs in a lower ``doc_id``.

    Words are split on ASCII whitespace and compared exactly, always against the original input.
    Adds n_words (before removal), n_removed, and removed_spans with each span's start and end word
    offsets. The remaining text keeps its formatting, and text without duplicates is returned
    unchanged. The other parameters only control how the work is distributed.

    Null text stays null and has zero words. Duplicates within a document are kept, as are those
    between rows with the same doc_id, which are evaluated independently. Rows with a null doc_id
    are excluded from matching and left unchanged. Existing columns with the output names are
    replaced and all others are preserved. Empty input returns no rows.
    """
    if min_words < 1:
        raise ValueError("A repeated passage must have at least one word.")
    text = F.col("text").cast("string")
    keys = (F.col("doc_id").cast("long").alias("doc_id"), F.hash(text).alias("variant"))
    segments = docs.filter(F.isnotnull("doc_id")).select(
        *keys, F.lit(0).alias("start"), text.cast("binary").alias("text")
    )

    def find_spans(
        df: DataFrame, anchor_words: int, max_doc_frequency: int
    ) -> DataFrame:
        passages = find_shared_passages(df, min_words, anchor_words, max_doc_frequency)
        return _find_duplicate_spans(passages, min_words, shard_words, broadcast_words)

    candidate_spans = checkpoint_stage(
        find_spans(segments, max(2 * min_words // 5, 1), max_holders)
    )
    unresolved = candidate_spans.filter(F.isnotnull("text"))
    if not unresolved.isEmpty():
        # Among segments with the same start, the longest contains all windows of the others. With
        # each full window as its own anchor, the first document containing it is the only
        # reference needed.
        longest_segments = unresolved.groupBy(PIECE_KEY).agg(
            F.max_by("text", "end").alias("text")
        )
        candidate_spans = candidate_spans.union(
            find_spans(
                checkpoint_stage(longest_segments), min_words, max_doc_frequency=1
            )
        )
    matches = candidate_spans.filter(F.isnull("text")).groupBy("doc_id", "variant")
    spans = checkpoint_stage(
        matches.agg(F.sort_array(F.collect_set(F.array("start", "end"))).alias("spans"))
    )

    remove_spans_udf = F.arrow_udf(
        _remove_spans,
        "text string, n_words long, n_removed long, "
        "removed_spans array<struct<start: int, end: int>>",
    )
    keyed_docs = docs.select(*keys, F.struct("*").alias("row"))
    docs_with_spans = keyed_docs.join(spans, ["doc_id", "variant"], "left")
    original_text = F.col("row.text").cast("string")
    deduplicated = docs_with_spans.select(
        "row", remove_spans_udf(original_text, "spans").alias("cut")
    )
    row = F.col("row").withField("text", F.coalesce("cut.text", original_text))
    for name in ("n_words", "n_removed", "removed_spans"):
        row = row.withField(name, F.col("cut")[name])
    return deduplicated.select(row.alias("row")).select("row.*")


def _find_duplicate_spans(
    passages: DataFrame, min_words: int, shard_words: int, broadcast_words: int
) -> DataFrame:
    """Find spans of reader passages that also occur in an earlier reference in the same shard."""
    n_words = F.size(F.split(F.col("text").cast("string"), r"[\x20\x09-\x0D]+"))
    word_count_aggs = [
        F.sum(F.col("n_words") * F.col(f"is_{role}").cast("int")).alias(f"{role}_words")
        for role in ("reference", "reader")
    ]
    key_stats = checkpoint_stage(
        passages.withColumn("n_words", n_words).groupBy("home").agg(*word_count_aggs)
    )
    total_reference_words = key_stats.agg(F.sum("reference_words")).first()[0] or 0
    shard = F.pmod(
        "home", F.lit(max(math.ceil(total_reference_words / shard_words), 1))
    ).alias("shard")
    shard_stats = key_stats.groupBy(shard).agg(
        *(F.sum(name).alias(name) for name in key_stats.columns[1:])
    )

    shards_by_load = shard_stats.orderBy(F.desc("reader_words"), "shard")
    top_shards = shards_by_load.take(2 * math.ceil(broadcast_words / shard_words))
    cumulative_words = accumulate(row.reference_words for row in top_shards)
    broadcast_shards = [
        row.shard
        for row, total in zip(top_shards, cumulative_words)
        if total <= broadcast_words
    ]
    sharded = passages.withColumn("shard", shard).drop("home")
    is_broadcast = F.col("shard").isin(broadcast_shards)
    return _match_broadcast(sharded.filter(is_broadcast), min_words).unionByName(
        _match_shuffled(
            sharded.filter(~is_broadcast), shard_stats, min_words, shard_words
        )
    )


def _match_broadcast(passages: DataFrame, min_words: int) -> DataFrame:
    """Match readers against broadcast automata.

    The caller must ensure that the references fit within the broadcast budget.
    """
    references = (
        passages.filter("is_reference").select("shard", "doc_id", "text").toArrow()
    )
    automata_bc = passages.sparkSession.sparkContext.broadcast(
        _build_automata(references)
    )

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _match_against_automata(
                batch, automata_bc.value, min_words
            ).to_batches()

    return passages.filter("is_reader").mapInArrow(match_batches, _SPAN_FIELDS)


def _match_shuffled(
    passages: DataFrame, shard_stats: DataFrame, min_words: int, shard_words: int
) -> DataFrame:
    """Match readers by shard, salting hot shards and replicating their references to each salt."""
    num_salts = F.ceil(
        F.col("reader_words") / (_READER_SHARDS_PER_TASK * shard_words)
    ).alias("salts")
    hot_shards = checkpoint_stage(
        shard_stats.select("shard", num_salts).filter(F.col("salts") > 1)
    )
    with_salt_counts = passages.join(hot_shards, "shard", "left").fillna({"salts": 1})
    reader_salt = F.pmod(F.xxhash64(*PIECE_KEY), "salts")
    reference_salts = F.when(
        F.col("is_reference"), F.sequence(F.lit(0), F.col("salts") - 1)
    )
    salted = with_salt_counts.withColumn(
        "salt", F.explode(reference_salts.otherwise(F.array(reader_salt)))
    )

    def match_shard(rows: pa.Table) -> pa.Table:
        automata = _build_automata(rows.filter(rows["is_reference"]))
        return _match_against_automata(
            rows.filter(rows["is_reader"]), automata, min_words
        )

    match_inputs = salted.withColumn(
        "is_reader", F.col("is_reader") & (F.col("salt") == reader_salt)
    )
    return match_inputs.groupBy("shard", "salt").applyInArrow(match_shard, _SPAN_FIELDS)


def _build_automata(references: pa.Table) -> dict[int, tuple]:
    """Build each shard's automaton as a plain tuple that can be unpickled without this package."""
    by_shard: dict[int, list] = {}
    for row in references.sort_by("doc_id").to_pylist():
        by_shard.setdefault(row["shard"], []).append(
            (row["doc_id"], row["text"].split())
        )
    return {
        shard: tuple(suffix_automaton.build_automaton(passages))
        for shard, passages in by_shard.items()
    }


def _match_against_automata(
    readers: pa.Table | pa.RecordBatch, automata: Mapping[int, tuple], min_words: int
) -> pa.Table:
    spans = []
    for row in readers.to_pylist():
        words, offset = row["text"].split(), row["start"]
        runs = suffix_automaton.iter_window_runs(
            automata[row["shard"]], row["doc_id"], words, min_words
        )
        for is_match, start, end in runs:
            if is_match or row["is_crowded"]:
                text = None if is_match else b" ".join(words[start:end])
                spans.append(
                    row | {"start": offset + start, "end": offset + end, "text": text}
                )
    return pa.Table.from_pylist(spans, _SPAN_SCHEMA)


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove the spans from each text. Unchanged text is returned as null to save serialization."""
    cleaned_texts = []
    n_words = []
    removed_spans = [_merge_spans(doc_spans or []) for doc_spans in spans.to_pylist()]
    for chunk in arrays.chunk_by_bytes(texts):
        words = arrays.split_words(texts[chunk])
        for doc_start, doc_end, doc_spans in zip(
            words.offsets, words.offsets[1:], removed_spans[chunk]
        ):
            n_words.append(doc_end - doc_start)
            cleaned_texts.append(
                _text_outside_spans(words, doc_start, doc_end, doc_spans)
                if doc_spans
                else None
            )
    columns = {
        "text": pa.array(cleaned_texts, pa.binary()).view(pa.string()),
        "n_words": pa.array(n_words, pa.int64()),
        "n_removed": pa.array(
            [
                sum(end - start for start, end in doc_spans)
                for doc_spans in removed_spans
            ],
            pa.int64(),
        ),
        "removed_spans": pa.array(removed_spans, _SPAN_LIST_TYPE),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def _merge_spans(spans: list[list[int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in spans:
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def _text_outside_spans(
    words: arrays.WordSpans, doc_start: int, doc_end: int, spans: list[tuple[int, int]]
) -> bytes:
    """Return the words in [doc_start, doc_end) outside ``spans``, with their original separators."""
    boundaries = [
        doc_start,
        *(doc_start + idx for span in spans for idx in span),
        doc_end,
    ]
    byte_offsets = [
        words.starts[idx] if idx < doc_end else words.ends[doc_end - 1]
        for idx in boundaries
    ]
    return b"".join(
        words.data[start:end].tobytes()
        for start, end in zip(byte_offsets[::2], byte_offsets[1::2])
    ).rstrip()
