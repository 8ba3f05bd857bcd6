"""Token counting for a byte-level BPE vocabulary, without materializing the tokens.

Each word starts as a linked list of bytes. A heap yields the lowest-ranked adjacent pair, which is
merged in place, and the token count is the number of bytes minus the number of merges. This is a
map-only transformation: nothing is shuffled, and only the merge ranks are broadcast.
"""

import heapq
import json
import re
import sys
import unicodedata
from collections.abc import Callable, Iterator
from functools import cache, lru_cache
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

MergeRanks = dict[tuple[bytes, bytes], int]

WORD_CACHE_SIZE = 400_000
# Byte-level BPE pre-tokenization pattern. Merges never cross the resulting word boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes stored as-is in a vocabulary file; the rest map to code points starting at U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def with_token_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add n_tokens, the token count of each full ``text``, using a ``tokenizers`` JSON file.

    BOS and EOS tokens are not counted, and each added token in the text counts as one. Null or
    empty text has a count of 0. Rows are counted independently, including duplicates. An existing
    n_tokens column is replaced and all others are preserved.
    """
    ranks, added_tokens = load_merges(tokenizer_path)
    ranks_bc = docs.sparkSession.sparkContext.broadcast(ranks)
    unsupported_chars = too_new_characters()

    @F.arrow_udf("long")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token_counter = make_token_counter(
            ranks_bc.value, added_tokens, make_pretokenizer(unsupported_chars)
        )
        for texts in batches:
            yield pa.array(
                [token_counter(text.as_py() or "") for text in texts], pa.int64()
            )

    return docs.withColumn(
        "n_tokens", count_tokens(F.make_valid_utf8(F.col("text").cast("string")))
    )


def load_merges(tokenizer_path: str) -> tuple[MergeRanks, list[str]]:
    """Load the merge ranks and added tokens from a tokenizer file.

    Raises ValueError for unsupported configurations that would produce incorrect counts.
    """
    tokenizer = json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    added_tokens = tokenizer["added_tokens"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or tokenizer["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError(f"{tokenizer_path} is not a plain byte-level BPE vocabulary.")

    unprintable_bytes = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    codepoint_to_byte = {
        0x100 + idx: byte for idx, byte in enumerate(unprintable_bytes)
    }
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    ranks = {
        tuple(
            symbol.translate(codepoint_to_byte).encode("latin-1") for symbol in pair
        ): rank
        for rank, pair in enumerate(pairs)
    }
    return ranks, [token["content"] for token in added_tokens]


@cache
def too_new_characters() -> str:
    """Return letters and digits from recent Unicode versions that ``tokenizers`` treats as symbols."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    alphanumeric_chars = regex.findall(
        r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    unassigned_chars = (
        char for char in alphanumeric_chars if unicodedata.category(char) == "Cn"
    )
    return "".join(
        c for c in unassigned_chars if len(pre_tokenizer.pre_tokenize_str(f"!{c}")) == 1
    )


def make_pretokenizer(unsupported_chars: str) -> Callable[[str], list[str]]:
    """Return a ``SPLIT_PATTERN`` pre-tokenizer that treats ``unsupported_chars`` as symbols."""
    pattern = regex.compile(SPLIT_PATTERN)
    symbol_translation = dict.fromkeys(map(ord, unsupported_chars), "!")
    unsupported_range = re.compile(
        f"[{unsupported_chars[:1] or chr(sys.maxunicode)}-{chr(sys.maxunicode)}]"
    )

    def pretokenize(text: str) -> list[str]:
        if text.isascii() or not unsupported_range.search(text):
            return pattern.findall(text)
        matches = pattern.finditer(text.translate(symbol_translation))
        return [text[match.start() : match.end()] for match in matches]

    return pretokenize


def make_token_counter(
    ranks: MergeRanks, added_tokens: list[str], pretokenize: Callable[[str], list[str]]
) -> Callable[[str], int]:
    """Return a function that counts the tokens in a text, with an LRU cache of per-word counts."""
    longest_first = sorted(added_tokens, key=len, reverse=True)
    split_on_added_tokens = regex.compile(
        "|".join(map(regex.escape, longest_first)) or "(?!)"
    ).split

    @lru_cache(WORD_CACHE_SIZE)
    def count_word_tokens(word: str) -> int:
        word_bytes = word.encode()
        return len(word_bytes) - count_merges(word_bytes, ranks)

    def count_text_tokens(text: str) -> int:
        segments = split_on_added_tokens(text)
        return (
            len(segments)
            - 1
            + sum(sum(map(count_word_tokens, pretokenize(s))) for s in segments)
        )

    return count_text_tokens


def count_merges(word: bytes, ranks: MergeRanks) -> int:
    """Count the BPE merges applied to ``word``, lowest rank first and leftmost first on ties.

    Each symbol is identified by the offset of its first byte. A heap entry holds a pair's three
    boundaries and is stale once they are no longer adjacent in the linked list.
    """
    size, get_rank = len(word), ranks.get
    next_pos = list(range(1, size + 2))
    prev_pos = list(range(-1, size))
    heap = [
        (rank, left, left + 1, left + 2)
        for left in range(size - 1)
        if (rank := get_rank((word[left : left + 1], word[left + 1 : left + 2])))
        is not None
    ]
    heapq.heapify(heap)
    num_merges = 0
    while heap:
        _, left, middle, end = heapq.heappop(heap)
        if next_pos[left] != middle or next_pos[middle] != end:
            continue
        next_pos[left], next_pos[middle], prev_pos[end] = end, -1, left
        num_merges += 1
        merged = word[left:end]
        prev_start = prev_pos[left]
        next_end = next_pos[end]
        if left and (rank := get_rank((word[prev_start:left], merged))) is not None:
            heapq.heappush(heap, (rank, prev_start, left, end))
        if end < size and (rank := get_rank((merged, word[end:next_end]))) is not None:
            heapq.heappush(heap, (rank, left, end, next_end))
    return num_merges
