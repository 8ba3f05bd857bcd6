"""SentencePiece encoding and decoding of whole documents, matching the library's ids exactly.

Each distinct word in the corpus is encoded once using :mod:`creditloom.llm.lattice`. Joining the
resulting lexicon back on every word would shuffle several times the corpus size, with skewed join
keys. Instead, the most frequent words are broadcast, up to a fixed byte budget, and only
occurrences of rare words are joined.
"""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from creditloom.llm import arrays
from creditloom.llm.lattice import encode_words
from creditloom.llm.piece_model import load_piece_model, split_words
from creditloom.llm.staging import checkpoint_stage, settled_table

MAX_BROADCAST_BYTES = 24 * 1024 * 1024
MAX_LATTICE_WORD_BYTES = 128
_WORDS_PER_TASK = 20_000
_ROW_KEY = ["doc_key", "text_key"]
_ID_LIST_TYPE = pa.list_(pa.int32())
_WORD_END_MARKER = -1
# Prepending this Unicode noncharacter stops SentencePiece from attaching its leading space to a word.
_OUT_OF_VOCAB_CHAR = "\U0010ffff"

# The 64-bit hashes of the broadcast words, and their token ids.
_CommonWords = tuple[pd.Index, pa.Array]


def encode_documents(
    docs: DataFrame, model_path: str, broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Tokenize each ``text`` in full, adding ids (without BOS or EOS tokens) and n_tokens.

    Null or empty text produces no ids. Lattice encoding is quadratic in word length, so words over
    ``MAX_LATTICE_WORD_BYTES`` fall back to the SentencePiece library, which gives the same ids.
    Rows are encoded independently, including duplicates and rows with a null ``doc_id``. Existing
    ids and n_tokens columns are replaced and all others are preserved. Empty input returns no rows.
    """
    model = load_piece_model(model_path)
    sc = docs.sparkSession.sparkContext
    text = F.col("text").cast("string")
    keys = (F.xxhash64("doc_id").alias("doc_key"), F.xxhash64(text).alias("text_key"))
    texts = docs.select(*keys, text.alias("text"))
    joinable = model.joinable
    with settled_table(_count_words(texts, joinable)) as word_counts:
        num_partitions = max(
            word_counts.count() // _WORDS_PER_TASK, sc.defaultParallelism
        )
        with settled_table(
            encode_words(word_counts.repartition(num_partitions, "word"), model)
        ) as lexicon:
            common_words_bc = sc.broadcast(
                _collect_common_words(lexicon, broadcast_bytes)
            )
            rare_ids_df = checkpoint_stage(
                _encode_rare_words(texts, lexicon, common_words_bc, joinable)
            )
    model_proto_bc = sc.broadcast(model.serialized)

    @F.arrow_udf("array<int>")
    def assemble_ids(texts: pa.Array, rare_ids: pa.Array) -> pa.Array:
        id_chunks = []
        for chunk in arrays.chunk_by_bytes(texts):
            words = split_words(texts[chunk], joinable)
            id_chunks.append(
                _assemble_token_ids(
                    words, rare_ids[chunk], common_words_bc.value, model_proto_bc.value
                )
            )
        return pa.chunked_array(id_chunks, _ID_LIST_TYPE).combine_chunks()

    joined = docs.select(*keys, F.struct("*").alias("row")).join(
        rare_ids_df, _ROW_KEY, "left"
    )
    ids = assemble_ids(F.col("row.text").cast("string"), "rare_ids")
    encoded = joined.select(F.col("row").withField("ids", ids).alias("row")).select(
        "row.*"
    )
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


def decode(ids: Column, model_path: str) -> Column:
    """Decode an array of token ids to text, returning null for a null array.

    This inverts encoding, except that a literal SentencePiece whitespace marker in the original
    text decodes to a space. Control ids produce no text, null and out-of-range ids decode to the
    unknown token, and invalid UTF-8 bytes decode to the replacement character.
    """
    model = load_piece_model(model_path)
    unk_id = SentencePieceProcessor(model_proto=model.serialized).unk_id()
    surfaces = model.surfaces
    keep_space_ids = (unk_id, model.byte_ids[ord(" ")])

    def decode_chunk(id_lists: pa.Array) -> Iterator[str]:
        token_ids = id_lists.flatten().fill_null(unk_id).to_numpy()
        token_ids = np.where(
            (token_ids >= 0) & (token_ids < len(surfaces)), token_ids, unk_id
        )
        data, piece_offsets = arrays.to_utf8_buffers(surfaces.take(token_ids))
        text_offsets = piece_offsets[arrays.sizes_to_offsets(_list_lengths(id_lists))]
        first_pieces = np.searchsorted(piece_offsets, text_offsets, side="right") - 1
        for start, end, first_piece in zip(
            text_offsets, text_offsets[1:], first_pieces
        ):
            text = data[start:end].tobytes().decode(errors="replace")
            yield (
                text.removeprefix(" ")
                if text and token_ids[first_piece] not in keep_space_ids
                else text
            )

    @F.arrow_udf("string")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        chunks = arrays.chunk_by_size(_list_lengths(id_lists), arrays.CHUNK_BYTES // 4)
        texts = [text for chunk in chunks for text in decode_chunk(id_lists[chunk])]
        return pa.array(texts, pa.string(), mask=np.asarray(id_lists.is_null()))

    return decode_ids(ids)


def _count_words(texts: DataFrame, joinable: np.ndarray) -> DataFrame:
    """Return (word, count) for each distinct word within the lattice's length limit."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for column in (batch["text"] for batch in batches):
            word_spans = (
                split_words(column[chunk], joinable)
                for chunk in arrays.chunk_by_bytes(column)
            )
            words = [
                arrays.from_utf8_buffers(spans.data, np.append(0, spans.ends))
                for spans in word_spans
            ]
            distinct_words, counts = pc.value_counts(
                pa.chunked_array(words, pa.string())
            ).flatten()
            fits_lattice = pc.less_equal(
                pc.binary_length(distinct_words), MAX_LATTICE_WORD_BYTES
            )
            yield pa.record_batch({"word": distinct_words, "count": counts}).filter(
                fits_lattice
            )

    partial_counts = texts.select("text").mapInArrow(
        count_words, "word string, count long"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _collect_common_words(lexicon: DataFrame, max_bytes: int) -> _CommonWords:
    """Collect the words in the highest frequency buckets whose total size fits in ``max_bytes``."""
    freq_bucket = F.floor(4 * F.log2("count"))
    entry_bytes = F.octet_length("word") + 4 * F.size("ids") + 8
    bucket_sizes = sorted(
        lexicon.groupBy(freq_bucket).agg(F.sum(entry_bytes)).collect(), reverse=True
    )
    cumulative_bytes = accumulate(size for _, size in bucket_sizes)
    selected_buckets = [
        bucket
        for (bucket, _), total in zip(bucket_sizes, cumulative_bytes)
        if total <= max_bytes
    ]
    common_words = (
        lexicon.where(freq_bucket.isin(selected_buckets))
        .select("word", "ids")
        .toArrow()
    )
    data, offsets = arrays.to_utf8_buffers(common_words["word"].combine_chunks())
    hashes, indices = np.unique(
        arrays.hash_spans(data, offsets[:-1], offsets[1:]), return_index=True
    )
    return pd.Index(hashes), common_words["ids"].cast(
        _ID_LIST_TYPE
    ).combine_chunks().take(indices)


def _encode_rare_words(
    texts: DataFrame,
    lexicon: DataFrame,
    common_words_bc: Broadcast,
    joinable: np.ndarray,
) -> DataFrame:
    """Return the token ids of each text's rare words in order, with an end marker after each word.

    Texts without rare words are omitted.
    """

    def extract_rare_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in arrays.chunk_by_bytes(batch["text"]):
                words = split_words(batch["text"][chunk], joinable)
                rare_idx = np.flatnonzero(
                    (_lookup_common_indices(words, common_words_bc.value) < 0)
                    & _fits_lattice(words)
                )
                row_idx = np.searchsorted(words.offsets, rare_idx, side="right") - 1
                keys = {key: batch[key][chunk].take(row_idx) for key in _ROW_KEY}
                positions = (rare_idx - words.offsets[row_idx]).astype(np.int32)
                yield pa.record_batch(
                    keys
                    | {
                        "position": positions,
                        "word": _take_word_strings(words, rare_idx),
                    }
                )

    rare_words = texts.mapInArrow(
        extract_rare_words, "doc_key long, text_key long, position int, word string"
    )
    sorted_words = F.sort_array(F.collect_set(F.struct("position", "ids")))
    encoded = rare_words.join(lexicon, "word").withColumn(
        "ids", F.array_append("ids", _WORD_END_MARKER)
    )
    return encoded.groupBy(_ROW_KEY).agg(
        F.flatten(sorted_words["ids"]).alias("rare_ids")
    )


def _assemble_token_ids(
    words: arrays.WordSpans,
    rare_ids: pa.Array,
    common_words: _CommonWords,
    model_proto: bytes,
) -> pa.Array:
    """Concatenate the token ids of common, rare and overlong words into one list per text."""
    common_idx = _lookup_common_indices(words, common_words)
    fits_lattice = _fits_lattice(words)
    rare_idx = np.flatnonzero((common_idx < 0) & fits_lattice)
    overlong_idx = np.flatnonzero(~fits_lattice)
    flat_rare_ids = rare_ids.flatten().to_numpy()
    fallback_ids = np.concatenate(
        [
            flat_rare_ids,
            *_encode_with_sentencepiece(
                _take_word_strings(words, overlong_idx), model_proto
            ),
        ]
    )
    word_ends = np.flatnonzero(fallback_ids == _WORD_END_MARKER)
    common_offsets = common_words[1].offsets.to_numpy()
    common_ids = common_words[1].values.to_numpy()
    starts = common_offsets[common_idx]
    stops = common_offsets[common_idx + 1]
    fallback_idx = np.concatenate([rare_idx, overlong_idx])
    starts[fallback_idx], stops[fallback_idx] = (
        len(common_ids) + np.append(0, word_ends + 1)[:-1],
        len(common_ids) + word_ends,
    )
    ids = np.concatenate([common_ids, fallback_ids])[
        arrays.concat_ranges(starts, stops - starts)
    ]
    offsets = arrays.sizes_to_offsets(stops - starts)[words.offsets]
    return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)


def _lookup_common_indices(
    words: arrays.WordSpans, common_words: _CommonWords
) -> np.ndarray:
    """Return each word's index in ``common_words``, or -1 if it is absent."""
    return common_words[0].get_indexer(arrays.hash_words(words))


def _fits_lattice(words: arrays.WordSpans) -> np.ndarray:
    return words.ends - words.starts <= MAX_LATTICE_WORD_BYTES


def _take_word_strings(words: arrays.WordSpans, indices: np.ndarray) -> pa.Array:
    return arrays.from_utf8_buffers(words.data, np.append(0, words.ends)).take(indices)


def _encode_with_sentencepiece(
    words: pa.Array, model_proto: bytes
) -> Iterator[np.ndarray]:
    if len(words):
        processor = SentencePieceProcessor(model_proto=model_proto)
        prefix_length = len(processor.encode(_OUT_OF_VOCAB_CHAR))
        for word in words.to_pylist():
            yield np.array(
                [
                    *processor.encode(_OUT_OF_VOCAB_CHAR + word)[prefix_length:],
                    _WORD_END_MARKER,
                ],
                np.int32,
            )


def _list_lengths(lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()
