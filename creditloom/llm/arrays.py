"""Vectorized word splitting and hashing of Arrow string batches using flat NumPy arrays.

A ragged array is a flat array with *offsets*: segment ``i`` is ``flat[offsets[i]:offsets[i + 1]]``.
Null texts are treated as empty strings throughout.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
CHUNK_BYTES = 1 << 20
# SplitMix64 constants: the increment and the finalizer multipliers.
HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class WordSpans(NamedTuple):
    """Word spans: word ``j`` is ``data[starts[j]:ends[j]]``; ``offsets`` groups words by text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def chunk_by_bytes(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts, about ``max_bytes`` per slice, to bound task memory usage."""
    return chunk_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices whose total size, excluding each slice's last item, is below ``limit``."""
    chunk_starts = find_run_starts(sizes_to_offsets(sizes)[:-1] // limit).tolist()
    return (slice(start, stop) for start, stop in pairwise([*chunk_starts, len(sizes)]))


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their offsets."""
    binary_array = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = binary_array.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary_array) + 1, 8 * binary_array.offset
    )
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from bytes and offsets. Inverse of :func:`to_utf8_buffers`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.string(), len(offsets) - 1, buffers)


def split_words(texts: pa.Array) -> WordSpans:
    """Return the byte spans of all ``WORD_PATTERN`` matches."""
    data, text_offsets = to_utf8_buffers(texts)
    is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    return WordSpans(data, starts, ends, np.searchsorted(starts, text_offsets))


def hash_words(words: WordSpans) -> np.ndarray:
    """Compute a 64-bit hash of each word."""
    return hash_spans(words.data, words.starts, words.ends)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span, reading them in 8-byte lanes."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lane_counts = (ends - starts + 7) >> 3
    lane_starts = concat_ranges(starts, lane_counts, step=8)
    remaining_bytes = np.repeat(ends, lane_counts) - lane_starts
    lanes = uint64_view[lane_starts] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    return segment_sums(
        mix_hash64(mix_hash64(lanes) + remaining_bytes.view(np.uint64)),
        sizes_to_offsets(lane_counts),
    )


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Compute a polynomial hash of each window of ``ngram_size`` hashes by repeated doubling."""
    if ngram_size == 1:
        return hashes
    if len(hashes) < ngram_size:
        return hashes[:0]
    if ngram_size % 2:
        return (
            hash_ngrams(hashes[:-1], ngram_size - 1) * np.uint64(HASH_BASE)
            + hashes[ngram_size - 1 :]
        )
    half_size = ngram_size // 2
    half_hashes = hash_ngrams(hashes, half_size)
    return (
        half_hashes[:-half_size] * np.uint64(pow(HASH_BASE, half_size, 1 << 64))
        + half_hashes[half_size:]
    )


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= np.uint64(_MIX_MULTIPLIERS[0])
    mixed ^= mixed >> 27
    mixed *= np.uint64(_MIX_MULTIPLIERS[1])
    mixed ^= mixed >> 31
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to ragged array offsets."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element of a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, counts: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` values from ``starts[i]``, spaced by ``step``."""
    offsets = sizes_to_offsets(counts)
    return np.repeat(starts - offsets[:-1] * step, counts) + np.arange(
        0, offsets[-1] * step, step
    )


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of a ragged array of 64-bit integers, wrapping on overflow."""
    prefix_sums = np.zeros(len(values) + 1, values.dtype)
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])
