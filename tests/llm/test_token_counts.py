"""Tests for token counting against the Hugging Face tokenizers library."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from creditloom.llm import jobs, token_counts
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import physical_plan, records

FRAGMENTS = st.sampled_from(
    [" ", "  ", "\n", "'s", "'LL", "aaaa", "<|endoftext|>", "<|end", "12", "\x1c"]
)


@pytest.fixture(scope="module")
def path():
    return jobs.resolve_tokenizer_path(jobs.BYTE_BPE_FILE)


@pytest.fixture(scope="module")
def library_count(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def own_count(path):
    pretokenize = token_counts.make_pretokenizer(token_counts.too_new_characters())
    return token_counts.make_token_counter(*token_counts.load_merges(path), pretokenize)


@settings(max_examples=500, deadline=None)
@given(parts=st.lists(FRAGMENTS | st.text()))
def test_token_count_matches_library_for_arbitrary_text(
    own_count, library_count, parts
):
    assert own_count("".join(parts)) == library_count("".join(parts))


def test_handles_edge_case_rows(spark, path, library_count):
    rows = [*[(None, "twice")] * 2, *enumerate([*EDGE_CASE_TEXTS, "a\u0558's \u088f1"])]
    docs = with_conflicting_columns(documents(spark, rows))
    result_df = token_counts.with_token_counts(docs, path).select("doc_id", "n_tokens")
    assert records(result_df) == [
        (doc_id, library_count(text)) for doc_id, text in rows
    ]
    assert token_counts.with_token_counts(docs.limit(0), path).isEmpty()


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        token_counts.load_merges(jobs.resolve_tokenizer_path("word_bpe_49k.json"))


def test_job_counts_tokens_without_shuffle(
    spark, small_data, path, library_count, capsys
):
    docs = jobs.read_corpus_table(spark, small_data, "documents")
    expected_counts = [
        (doc_id, len(text.encode()), library_count(text))
        for doc_id, text, *_ in records(docs)
    ]
    actual = records(jobs.count_document_tokens(spark, small_data))
    assert actual == [(*row, row[-1] > 1024) for row in expected_counts]
    assert "Exchange" not in physical_plan(
        token_counts.with_token_counts(docs, path), capsys
    )
