"""Tests for importance resampling against a NumPy reference and held-out labels."""

import numpy as np
import pyarrow as pa
import pytest

from creditloom.execution import create_local_dataframe
from creditloom.llm import jobs
from creditloom.llm.gram_features import compute_ngram_buckets
from creditloom.llm.quality import ResamplingConfig, fit_selection
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    with_conflicting_columns,
)
from tests.support import to_pandas, records


def labels(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id long, quality int")


def test_predicts_held_out_labels(spark, medium_data):
    docs, labels_df = (
        jobs.read_corpus_table(spark, medium_data, name)
        for name in ("documents", "labels")
    )
    decisions = fit_selection(docs, labels_df.where("doc_id % 2 = 0")).decisions()
    keep_by_label = to_pandas(
        decisions.join(labels_df.where("doc_id % 2 = 1"), "doc_id")
    ).groupby("quality")["keep"]
    assert keep_by_label.mean()[1] >= 0.98 and keep_by_label.mean()[0] <= 0.05


def test_weights_match_likelihood_ratios_and_top_k_are_selected(spark):
    # Every fourth text is a synthetic low-quality document.
    texts = [
        " ".join(random_words(i, 20 + i, 30)) + " !!" * 20 * (i % 4 == 0)
        for i in range(80)
    ]
    config = ResamplingConfig(
        bucket_bits=8, prior_count=2, passage_words=50, keep_share=0.4
    )
    docs = documents(spark, enumerate(texts))
    selection = fit_selection(
        docs, labels(spark, [(i, i % 4) for i in range(40)]), config
    )
    decisions = to_pandas(selection.decisions()).sort_values("doc_id")

    ngram_buckets = (
        np.concatenate(compute_ngram_buckets(pa.array([text]), 8)[0]) for text in texts
    )
    counts = np.array(
        [np.bincount(buckets, minlength=256) for buckets in ngram_buckets]
    )
    target = counts[[i for i in range(40) if i % 4]].sum(axis=0)
    raw = counts.sum(axis=0)
    log_ratios = np.log(target + 2) - np.log(raw * target.sum() / raw.sum() + 2)
    expected = counts @ log_ratios * np.minimum(50 / decisions["n_words"].to_numpy(), 1)
    assert decisions["log_weight"].to_numpy() == pytest.approx(expected, abs=1e-4)
    top_k_ids = sorted(decisions.nlargest(32, "gumbel_key")["doc_id"])
    assert decisions[decisions["keep"]]["doc_id"].tolist() == top_k_ids
    assert records(selection.apply(docs.repartition(2)).select("doc_id")) == list(
        zip(top_k_ids)
    )


def test_noise_is_standard_gumbel(spark):
    docs = documents(spark, [(doc_id, "same text") for doc_id in range(5000)])
    decisions = to_pandas(fit_selection(docs, labels(spark, [])).decisions())
    assert decisions["keep"].all()
    moments = decisions["gumbel_key"].mean(), decisions["gumbel_key"].var()
    assert moments == pytest.approx((np.euler_gamma, np.pi**2 / 6), rel=0.1)


def test_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(
        documents(spark, [*enumerate(EDGE_CASE_TEXTS), *[(None, "twice")] * 2])
    )
    labels_df = labels(spark, [(0, 0), (3, 1), (3, 1), (4, None), (None, 0), (99, 0)])
    selected_df = fit_selection(docs, labels_df).apply(docs)
    assert selected_df.columns == docs.columns
    assert records(selected_df.select("doc_id")) == list(
        zip([None, None, 3, 4, 5, 6, 7])
    )
    assert fit_selection(docs, labels(spark, [(3, 1), (3, 0)])).apply(docs).isEmpty()
    assert fit_selection(docs.limit(0), labels_df).decisions().isEmpty()


def test_job_returns_one_decision_per_document(spark, small_data):
    decisions = to_pandas(jobs.select_quality_documents(spark, small_data))
    assert decisions["doc_id"].is_unique and 0.7 < decisions["keep"].mean() < 0.95
    assert (
        len(decisions) == jobs.read_corpus_table(spark, small_data, "documents").count()
    )
