"""Tests for source mixing against hand-computed token budgets and a sort-based reference."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from creditloom.execution import create_local_dataframe
from creditloom.llm import jobs
from creditloom.llm.mixing import MixtureConfig, plan_leaf_budgets, mix_sources
from tests.llm.corpora import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import to_pandas, physical_plan, records

SCHEMA = "doc_id long, text string, domain string, lang string, source string"
TOKENS_BY_SOURCE = {
    "web/en/a": 1000,
    "web/en/b": 10,
    "web/de/a": 1000,
    "books/en/c": 100,
    "books/de/d": 20,
}


def levels():
    return {name: F.col(name) for name in ("domain", "lang", "source")}


@pytest.mark.parametrize(
    "recipe, budgets",
    [
        (MixtureConfig(total_tokens=80), [10, 10, 20, 20, 20]),
        # Unused budget is reallocated from source b to source a, and from books/de to books/en.
        (MixtureConfig(total_tokens=200, max_epochs=1), [40, 10, 50, 80, 20]),
        # Budget is reallocated to the web domain only once all book sources are exhausted.
        (MixtureConfig(total_tokens=1000, max_epochs=2), [360, 20, 380, 200, 40]),
        (MixtureConfig(corpus_share=9, max_epochs=2), [2000, 20, 2000, 200, 40]),
        (
            MixtureConfig({"lang": {"en": 3, "books/en": 0}}, total_tokens=80),
            [15, 15, 10, 0, 40],
        ),
    ],
)
def test_reallocates_unused_budget_to_siblings_before_ancestors(spark, recipe, budgets):
    rows = [
        (n_tokens, "w " * n_tokens, *path.split("/"))
        for path, n_tokens in TOKENS_BY_SOURCE.items()
    ]
    plan = records(
        plan_leaf_budgets(create_local_dataframe(spark, rows, SCHEMA), levels(), recipe)
    )
    assert {"/".join(path): budget for path, _, budget in plan} == dict(
        zip(TOKENS_BY_SOURCE, budgets)
    )


def test_each_leaf_selects_shortest_prefix_meeting_its_budget(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, "w " * rng.randint(1, 40), "web", "en", rng.choice("aaaaaaaaabbc"))
        for doc_id in range(900)
    ]
    docs = create_local_dataframe(spark, rows, SCHEMA)
    config = MixtureConfig(total_tokens=12_000, seed=5)
    doc_epochs_df = docs.withColumn("epoch", F.explode(F.lit([0, 1, 2, 3])))
    sort_key = F.xxhash64(F.lit(config.seed), "epoch", F.xxhash64("doc_id", "text"))
    tokens_used, expected = Counter(), []
    for row in doc_epochs_df.orderBy("epoch", sort_key).collect():
        if tokens_used[row.source] < 4000:
            tokens_used[row.source] += len(row.text.split())
            expected.append((row.doc_id, row.epoch))
    mixed_df = mix_sources(docs.repartition(5), levels(), config)
    assert records(mixed_df.select("doc_id", "epoch")) == sorted(expected)


def test_handles_edge_case_rows(spark):
    rows = [
        (doc_id, text, None, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(None, "twice", "web", None, "")] * 2
    docs = with_conflicting_columns(create_local_dataframe(spark, rows, SCHEMA))
    mixed_df = mix_sources(docs, levels(), MixtureConfig(corpus_share=2, max_epochs=2))
    assert mixed_df.columns == docs.columns
    token_counts = [(None, 1), (None, 1), (3, 1), (4, 2), (5, 5), (6, 1), (7, 30_000)]
    actual = records(mixed_df.select("doc_id", "n_tokens", "epoch", "leaf"))
    assert Counter(actual) == Counter(
        (*row, epoch, "extra") for row in token_counts for epoch in (0, 1)
    )
    assert mix_sources(docs.limit(0), levels(), MixtureConfig()).isEmpty()


def test_job_matches_domain_weights_without_python_udfs(spark, medium_data, capsys):
    mixed_df = jobs.mix_documents(spark, medium_data)
    tokens_by_domain = to_pandas(mixed_df).groupby("domain")["n_tokens"].sum()
    shares = (tokens_by_domain / tokens_by_domain.sum()).to_dict()
    assert shares == pytest.approx(jobs.MIXTURE.weights["domain"], abs=0.03)
    plan = physical_plan(mixed_df, capsys)
    assert "Python" not in plan and "hashpartitioning(doc_id" not in plan
