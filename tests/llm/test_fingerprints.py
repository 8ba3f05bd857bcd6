"""Tests for locally consistent parsing and the document fingerprints built on it."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from creditloom.execution import create_local_dataframe
from creditloom.llm import fingerprints, jobs
from creditloom.llm.fingerprints import (
    fingerprint,
    estimate_similarity,
    with_fingerprints,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import to_pandas, records


def random_text(seed, length):
    return "".join(random.Random(seed).choices("abcdefghijklmnop ", k=length))


def fingerprints_by_level(text):
    return [
        set(hashes.tolist())
        for _, hashes in fingerprints.parse_phrases(pa.array([text]))
    ]


@pytest.mark.parametrize("offset", [1, 2, 3, 17, 1000])
def test_interior_phrases_are_shift_invariant(offset):
    passage = random_text(0, 20_000)
    standalone = fingerprints_by_level(passage)
    embedded = fingerprints_by_level(random_text(1, offset) + passage + "end")
    assert len(standalone[4]) > 50
    assert all(
        len(original - shifted) <= 8 for original, shifted in zip(standalone, embedded)
    )


def test_phrase_length_is_bounded():
    symbols = np.random.default_rng(0).integers(0, 2**64, 50_000, np.uint64)
    for sequence in (symbols, np.arange(50_000, dtype=np.uint64)):
        lengths = np.diff(fingerprints.find_phrase_starts(sequence, np.array([0])))
        assert lengths.min() >= 2 and lengths.max() <= 11


@settings(deadline=None)
@given(st.lists(st.text("ab\0é", max_size=30) | st.none(), min_size=1, max_size=6))
def test_fingerprint_is_independent_of_batching(texts):
    unbatched = [
        fingerprints.sketch(pa.array([text], pa.string()))[0] for text in texts
    ]
    assert np.array_equal(fingerprints.sketch(pa.array(texts, pa.string())), unbatched)


def test_similarity_estimate_approximates_phrase_jaccard(spark):
    text = random_text(0, 8000)
    variants = [
        random_text(1, shift) + text[: 8000 - shift]
        for shift in (0, 800, 2000, 4000, 8000)
    ]
    pairs_df = create_local_dataframe(
        spark, [(text, variant) for variant in variants], "a string, b string"
    )
    estimates = to_pandas(
        pairs_df.select(
            estimate_similarity(fingerprint(F.col("a")), fingerprint(F.col("b")))
        )
    )
    base_set, *variant_sets = (
        set.union(*fingerprints_by_level(doc)[1:]) for doc in (text, *variants)
    )
    exact = [len(base_set & other) / len(base_set | other) for other in variant_sets]
    assert estimates.squeeze().tolist() == pytest.approx(exact, abs=0.12)
    assert exact[0] == 1 and exact[-1] < 0.01


def test_handles_edge_case_rows(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), *((None, text) for text in EDGE_CASE_TEXTS)]
    result_df = with_fingerprints(with_conflicting_columns(documents(spark, rows)))
    by_text = records(result_df.select("text", "fingerprint").distinct())
    assert len(by_text) == len(EDGE_CASE_TEXTS) == len({fp for _, fp in by_text}) + 1
    assert by_text[0][1] == by_text[1][1] == "0" * 4 * fingerprints.NUM_SLOTS
    null_similarity_df = result_df.select(
        estimate_similarity(F.col("fingerprint"), F.lit(None).cast("string"))
    )
    assert records(null_similarity_df) == [(0,)] * 12 + [(1,)] * 4
    assert with_fingerprints(documents(spark, [])).isEmpty()


def test_job_assigns_same_fingerprint_to_exact_duplicates(spark, small_data):
    docs = jobs.read_corpus_table(spark, small_data, "documents")
    result = to_pandas(
        jobs.fingerprint_documents(spark, small_data).join(docs, "doc_id")
    )
    assert len(result) == docs.count() > result["text"].nunique()
    assert result.groupby("text")["fingerprint"].nunique().max() == 1
