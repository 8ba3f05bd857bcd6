"""End-to-end tests for the corpus pipeline stages."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from creditloom.execution import checkpoint_to_storage, create_local_dataframe
from creditloom.llm import jobs
from creditloom.llm.sentence_pieces import decode
from tests.llm.corpora import EDGE_CASE_TEXTS, with_conflicting_columns, split_words
from tests.support import to_pandas, records


@pytest.fixture(scope="module")
def stages(spark, small_data):
    """Return the pipeline input (test corpus plus synthetic cases) and each stage's output."""
    docs = jobs.read_corpus_table(spark, small_data, "documents")
    labels = jobs.read_corpus_table(spark, small_data, "labels")
    high_quality_df = docs.join(labels, "doc_id").where("quality = 1")
    base_words = split_words(
        high_quality_df.where("n_chars > 2500").orderBy("doc_id").first().text
    )
    injected_docs = {
        1001: base_words,
        1002: [*base_words[:100], "changed", *base_words[101:]],
        1003: [*base_words[::-1], *base_words[20:80]],
        1004: [f"{word.upper()}!!" for word in base_words],
    }
    rows = [
        (doc_id, " ".join(words), "en", "src1", 0)
        for doc_id, words in injected_docs.items()
    ]
    rows += [
        (doc_id, text, None, None, None)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS, 2000)
    ]
    rows += [(None, " ".join(base_words[::2]), None, None, None)] * 2
    stage_dfs = [
        with_conflicting_columns(
            docs.union(create_local_dataframe(spark, rows, docs.schema.toDDL()))
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(checkpoint_to_storage(stage(spark, stage_dfs[-1], small_data)))
    return stage_dfs


def test_all_stages_except_last_preserve_schema(stages):
    assert all(df.dtypes == stages[0].dtypes for df in stages[:-1])
    assert records(stages[-2].select("n_words", "epoch", "row").distinct()) == [
        ("extra",) * 3
    ]


def test_injected_cases_are_handled_by_expected_stage(stages):
    filtered, deduplicated, trimmed = (
        to_pandas(df).set_index("doc_id") for df in stages[1:4]
    )
    assert {1001, 1002, 1003} <= set(filtered.index)
    assert not {1004, 2000, 2001} & set(filtered.index)
    assert not {1001, 1002} & set(deduplicated.index) and deduplicated["text"].is_unique
    assert (
        split_words(trimmed.at[1003, "text"])
        == split_words(deduplicated.at[1003, "text"])[:-60]
    )
    assert trimmed.at[1003, "n_chars"] == len(trimmed.at[1003, "text"])


def test_encoded_output_decodes_to_mixed_documents(stages):
    mixed_counts = Counter(records(stages[4].select("doc_id", "text")))
    assert set(mixed_counts) < set(records(stages[3].select("doc_id", "text")))
    assert 1 < max(mixed_counts.values()) <= jobs.MIXTURE.max_epochs
    decoded_text = decode(
        F.col("ids"), jobs.resolve_tokenizer_path(jobs.PIECE_MODEL_FILE)
    )
    assert Counter(records(stages[5].select("doc_id", decoded_text))) == mixed_counts


def test_handles_empty_input_tables(spark, small_data, tmp_path):
    for name in ("documents", "labels"):
        empty_df = jobs.read_corpus_table(spark, small_data, name).limit(0)
        empty_df.write.parquet(f"{tmp_path}/{name}.parquet")
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.isEmpty() and {"doc_id", "ids", "n_tokens"} <= set(
        result_df.columns
    )
