"""Hashed n-gram features for the quality models."""

import numpy as np
import pyarrow as pa

from creditloom.llm import arrays

_LONG_WORD_LENGTH = 12
# Non-ASCII bytes count as lowercase letters; each non-alphanumeric ASCII byte is its own class.
_BYTE_CLASS = np.arange(256, dtype=np.uint64)
_BYTE_CLASS[ord("0") : ord("9") + 1] = ord("0")
_BYTE_CLASS[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_CLASS[ord("a") : ord("z") + 1] = _BYTE_CLASS[0x80:] = ord("a")


def compute_ngram_buckets(
    texts: pa.Array, bits: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return four hash buckets per word, and the offsets that delimit each text's words.

    The buckets are for the unigram and the bigram ending at the word, computed over both words and
    word shapes. Shapes generalize to unseen words, so all-caps text, repeated words and symbol runs
    are captured regardless of language.
    """
    words = arrays.split_words(texts)
    text_starts = words.offsets[:-1][np.diff(words.offsets) > 0]
    hashes = arrays.hash_words(words)
    ngrams = []
    for symbols in (
        hashes,
        _hash_word_shapes(words, hashes == _lag_symbols(hashes, text_starts)),
    ):
        ngrams += [
            symbols,
            _lag_symbols(symbols, text_starts) * np.uint64(arrays.HASH_BASE) + symbols,
        ]
    return [(ngram >> (64 - bits)).view(np.int64) for ngram in ngrams], words.offsets


def _lag_symbols(symbols: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    shifted = np.roll(symbols, 1)
    shifted[text_starts] = 1
    return shifted


def _hash_word_shapes(words: arrays.WordSpans, is_repeat: np.ndarray) -> np.ndarray:
    """Hash each word's first and last byte class, length bucket and repeated-word flag."""
    lengths = np.minimum(words.ends - words.starts, _LONG_WORD_LENGTH).view(np.uint64)
    first_class = _BYTE_CLASS[words.data[words.starts]]
    last_class = _BYTE_CLASS[words.data[words.ends - 1]]
    return arrays.mix_hash64(
        first_class << 24 | last_class << 16 | (lengths + 2) // 3 << 8 | is_repeat
    )
