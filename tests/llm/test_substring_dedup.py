"""Tests for substring deduplication against a brute-force sliding-window reference."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from creditloom.llm import jobs, jobs_sql, suffix_automaton
from creditloom.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    random_words,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_tables_equal, records, run_sql

SEQUENCES = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=20)


def reference_substring_dedup(rows, window_size):
    """Return (doc_id, words) per row, dropping windows that also occur under a smaller doc_id."""
    tokenized = [(doc_id, split_words(text)) for doc_id, text in rows]
    first_doc_by_window, deduplicated = {}, []
    for doc_id, words in sorted(tokenized):
        duplicate_positions = set()
        for start in range(len(words) - window_size + 1):
            if (
                first_doc_by_window.setdefault(
                    tuple(words[start : start + window_size]), doc_id
                )
                < doc_id
            ):
                duplicate_positions.update(range(start, start + window_size))
        deduplicated.append(
            (
                doc_id,
                [word for i, word in enumerate(words) if i not in duplicate_positions],
            )
        )
    return sorted(deduplicated)


@given(st.lists(SEQUENCES, max_size=4), st.integers(0, 4), SEQUENCES)
def test_matching_statistics_use_only_earlier_documents(passages, doc_id, words):
    earlier_text = b"|".join(map(b"".join, passages[:doc_id]))
    expected = [
        max(
            length
            for length in range(end + 1)
            if b"".join(words[end - length : end]) in earlier_text
        )
        for end in range(1, len(words) + 1)
    ]
    automaton = suffix_automaton.build_automaton(enumerate(passages))
    assert (
        list(suffix_automaton.matching_statistics(automaton, doc_id, words)) == expected
    )


@pytest.mark.parametrize(
    "layout",
    [
        {},
        {"shard_words": 40, "broadcast_words": 0, "max_holders": 3},
        {"shard_words": 500, "broadcast_words": 1500},
    ],
    ids=["broadcast", "shuffled and salted", "both"],
)
def test_every_partitioning_strategy_matches_reference(spark, layout):
    rng = random.Random(0)
    boilerplate = random_words(0, 30)
    original = random_words(1, 90)
    texts = [random_words(seed, rng.randrange(70), vocabulary=2) for seed in range(40)]
    texts += [
        random_words(seed, seed % 15)
        + boilerplate[seed % 5 :]
        + random_words(-seed, seed % 7)
        for seed in range(100, 180)
    ]
    texts += [replace_random_words(original, seed, seed % 5) for seed in range(60)]
    rng.shuffle(texts)
    rows = [
        (i // 2 if i < 20 else i, " ".join(words)) for i, words in enumerate(texts, -10)
    ]
    actual = records(
        remove_repeated_passages(documents(spark, rows), 10, **layout).drop(
            "removed_spans"
        )
    )
    assert sorted(
        (doc_id, split_words(text)) for doc_id, text, *_ in actual
    ) == reference_substring_dedup(rows, 10)
    assert all(
        len(split_words(text)) == n_words - n_removed
        for _, text, n_words, n_removed in actual
    )


def test_handles_edge_case_rows_and_preserves_whitespace(spark):
    rows = [
        (20, "a b c d"),
        *[(21, "keep\n\nthis a b c\tand  that b c d\n")] * 2,
        (22, "a b c"),
    ]
    rows += [
        (None, "a b c d"),
        (23, "A b c"),
        (24, "ab " * 30_001),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    deduplicated_df = remove_repeated_passages(
        with_conflicting_columns(documents(spark, rows)), 3
    )
    assert records(deduplicated_df.select("doc_id", "text", "n_removed", "row")) == [
        (None, "a b c d", 0, "extra"),
        *((doc_id, text, 0, "extra") for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
        (20, "a b c d", 0, "extra"),
        *[(21, "keep\n\nthis and  that", 6, "extra")] * 2,
        (22, "", 3, "extra"),
        (23, "A b c", 0, "extra"),
        (24, "", 30_001, "extra"),
    ]
    assert deduplicated_df.filter("doc_id = 21").first().removed_spans == [
        (2, 5),
        (7, 10),
    ]
    assert remove_repeated_passages(documents(spark, [])).isEmpty()


def test_job_matches_reference_sql(spark, medium_data):
    expected = run_sql(medium_data, jobs_sql.DEDUPLICATE_PASSAGES)
    assert_tables_equal(jobs.deduplicate_passages(spark, medium_data), expected)
