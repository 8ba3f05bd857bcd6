"""Document fingerprints based on locally consistent parsing.

A text's bytes are split into phrases of about three symbols. Each phrase is replaced by a hash of
its content, and the hashes are parsed again until only one remains. Phrase boundaries come from
deterministic coin tossing (Cole and Vishkin, 1986) and depend only on a few neighbouring symbols,
so a passage yields the same interior phrases wherever it occurs. The fingerprint is a fixed-size
MinHash sketch of all the phrase hashes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.llm import arrays

NUM_SLOTS = 128
# Four rounds of coin tossing reduce any 64-bit symbols to six labels.
_COIN_TOSS_ROUNDS = 4
_CHUNK_BYTES = 1 << 18
_EMPTY_SLOT = np.uint64(2**64 - 1)
_FALLBACK_BIT = np.uint64(1 << 63)


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """Add a column with the :func:`fingerprint` of ``text``, without a shuffle.

    Rows are processed independently and are not deduplicated. An existing ``fingerprint`` column
    is replaced, and all other columns pass through.
    """
    return docs.withColumn("fingerprint", fingerprint(F.col("text")))


def fingerprint(text: Column) -> Column:
    """Fingerprint a whole text of any length as ``NUM_SLOTS`` slots of four hex digits each.

    Identical texts have identical fingerprints. Null or empty text yields all zeros.
    """

    @F.arrow_udf("string")
    def fingerprint_texts(texts: pa.Array) -> pa.Array:
        sketches = (
            sketch(texts[chunk]) for chunk in arrays.chunk_by_bytes(texts, _CHUNK_BYTES)
        )
        return pa.array(
            [row.tobytes().hex() for batch in sketches for row in batch], pa.string()
        )

    return fingerprint_texts(text.cast("string"))


def estimate_similarity(first: Column, second: Column) -> Column:
    """Estimate the fraction of phrases that two texts share from their fingerprints.

    The result ranges from 0 to 1, and is 1 for identical fingerprints. Null is treated as the
    fingerprint of an empty text.
    """

    @F.arrow_udf("double")
    def compare_fingerprints(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        left = _unpack_slots(left_batch)
        right = _unpack_slots(right_batch)
        n_occupied = np.count_nonzero(left | right, axis=1)
        return pa.array(
            1.0 - np.count_nonzero(left != right, axis=1) / np.maximum(n_occupied, 1)
        )

    return compare_fingerprints(first, second)


def sketch(texts: pa.Array) -> np.ndarray:
    """Return one row of slots per text, each holding 16 bits of its minimum hash, or 0 if empty.

    First-level phrases are common to all texts in a language, so they are only a fallback for
    slots that longer phrases leave empty, as happens in short texts.
    """
    min_hashes = np.full(len(texts) * NUM_SLOTS, _EMPTY_SLOT)
    for level, (text_indices, phrase_hashes) in enumerate(parse_phrases(texts)):
        slots = text_indices * NUM_SLOTS + (
            phrase_hashes & np.uint64(NUM_SLOTS - 1)
        ).view(np.int64)
        slot_hashes = phrase_hashes >> 8
        np.minimum.at(
            min_hashes, slots, slot_hashes if level else slot_hashes | _FALLBACK_BIT
        )
    return (
        np.where(min_hashes == _EMPTY_SLOT, 0, min_hashes % 0xFFFF + 1)
        .astype(">u2")
        .reshape(-1, NUM_SLOTS)
    )


def parse_phrases(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the source text index and the hash of every phrase, one parse level at a time."""
    symbols, offsets = arrays.to_utf8_buffers(texts)
    text_indices = np.flatnonzero(np.diff(offsets))
    offsets = np.unique(offsets)
    powers = np.full(len(symbols), arrays.HASH_BASE, np.uint64).cumprod()
    inverse_powers = np.full(
        len(symbols), pow(arrays.HASH_BASE, -1, 1 << 64), np.uint64
    ).cumprod()
    while len(symbols):
        starts = find_phrase_starts(symbols, offsets[:-1])
        bounds = np.append(starts, len(symbols))
        raw_hashes = (
            arrays.segment_sums(symbols * powers[: len(symbols)], bounds)
            * inverse_powers[starts]
        )
        phrase_hashes = arrays.mix_hash64(
            raw_hashes + (np.diff(bounds).view(np.uint64) << 32)
        )
        counts = np.diff(np.searchsorted(starts, offsets))
        yield np.repeat(text_indices, counts), phrase_hashes
        has_next_level = counts > 1
        symbols = phrase_hashes[np.repeat(has_next_level, counts)]
        text_indices = text_indices[has_next_level]
        offsets = arrays.sizes_to_offsets(counts[has_next_level])


def find_phrase_starts(symbols: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Return phrase start positions: each text's start, plus local maxima of the coin-toss labels.

    A run of equal symbols is treated as one symbol. Each round relabels a symbol with the position
    of the lowest bit that differs from its left neighbour and its own value at that bit, which
    keeps adjacent labels distinct.
    """
    is_run_start = np.ones(len(symbols), bool)
    is_run_start[1:] = symbols[1:] != symbols[:-1]
    is_run_start[text_starts] = True
    run_starts = np.flatnonzero(is_run_start)
    first_runs = np.searchsorted(run_starts, text_starts)
    labels = symbols[run_starts]
    for _ in range(_COIN_TOSS_ROUNDS):
        diff_bits = labels ^ np.roll(labels, 1)
        diff_bits[first_runs] = 1
        lowest_bit = diff_bits & -diff_bits
        labels = 2 * np.bitwise_count(lowest_bit - 1) + (labels & lowest_bit != 0)
    is_start = (labels > np.roll(labels, 1)) & (labels > np.roll(labels, -1))
    is_start[first_runs - 1] = is_start[(first_runs + 1) % len(run_starts)] = False
    is_start[first_runs] = True
    return run_starts[np.flatnonzero(is_start)]


def _unpack_slots(fingerprints: pa.Array) -> np.ndarray:
    hex_digits, _ = arrays.to_utf8_buffers(fingerprints.fill_null("0000" * NUM_SLOTS))
    packed = bytes.fromhex(hex_digits.tobytes().decode())
    return np.frombuffer(packed, np.uint16).reshape(len(fingerprints), NUM_SLOTS)
