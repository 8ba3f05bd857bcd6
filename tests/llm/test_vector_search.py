"""Tests for M-tree vector search, validated against brute-force search."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditloom.execution import create_local_dataframe
from creditloom.llm import jobs, jobs_sql, mtree
from creditloom.llm.vector_search import build_index, quantize, search_index
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_tables_equal, records, run_sql


def brute_force_top_k(vectors, query_ids, k):
    hits = []
    for query_id in query_ids:
        scores = (vectors @ vectors[query_id]).tolist()
        ranked = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate(scores)
            if vec_id != query_id
        )
        hits += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], start=1)
        ]
    return hits


def clustered(random):
    centroids = random.integers(-500, 500, (30, 8))
    return np.repeat(centroids, 60, axis=0) + random.integers(-9, 9, (1800, 8))


@pytest.mark.parametrize(
    "make",
    [
        clustered,
        lambda random: random.integers(-1, 2, (700, 3)),
        lambda random: np.zeros((300, 4), int),
        lambda random: 10**9 + random.integers(0, 3, (300, 4)),
        lambda random: random.integers(-9, 9, (600, 5))
        * 10 ** random.integers(0, 6, (600, 1)),
    ],
    ids=["clustered", "many ties", "all zero", "beyond doubles", "uneven norms"],
)
def test_mtree_returns_exact_top_k(make):
    vectors = make(np.random.default_rng(0))
    ids = np.arange(len(vectors))
    hits = mtree.search(*mtree.bulk_load(ids, vectors, 8), ids[::25], vectors[::25], 7)
    expected = [
        (q // 25, vec_id, score)
        for q, _, vec_id, score in brute_force_top_k(vectors, ids[::25], 7)
    ]
    assert list(zip(hits.queries, hits.ids, hits.scores)) == expected


def test_bounds_prune_most_dot_products_on_clustered_data():
    vectors = clustered(np.random.default_rng(1))
    ids = np.arange(len(vectors))
    pages, sphere = mtree.bulk_load(ids, vectors, 16)
    assert max(len(page.targets) for page in pages) <= 16
    assert mtree.search(pages, sphere, ids, vectors, 5).products < len(ids) ** 2 / 3


def test_sharded_index_with_query_blocks_matches_brute_force(spark, tmp_path):
    vectors = np.random.default_rng(2).integers(-8, 8, (400, 6)) / 4
    vectors[::3] = vectors[0]
    embeddings_df = create_local_dataframe(
        spark, enumerate(vectors), "vec_id long, embedding array<double>"
    )
    build_index(embeddings_df, shard_rows=60, page_entries=4).write.parquet(
        f"{tmp_path}/index"
    )
    index_df = spark.read.parquet(f"{tmp_path}/index")
    hits_df = search_index(
        index_df, embeddings_df.filter("vec_id % 10 = 0"), 9, block_queries=15
    )
    assert records(hits_df) == brute_force_top_k(vectors, range(0, 400, 10), 9)


def test_search_handles_edge_case_rows_and_empty_inputs(spark):
    rows = [
        (0, [1, -0.01]),
        *[(1, [2, 0])] * 2,
        (2, [2]),
        (3, []),
        (4, [0, 1, 5]),
        (None, [9, 9]),
    ]
    rows += enumerate(
        [None, [None, 1], [math.nan, 1], [math.inf, 1], [1e30, 1]], start=5
    )
    embeddings_df = create_local_dataframe(
        spark, rows, "vec_id long, embedding array<float>"
    )
    quantized_df = with_conflicting_columns(
        embeddings_df.withColumn("embedding", quantize(F.col("embedding"), 64))
    )
    hits_df = search_index(
        build_index(quantized_df), quantized_df.filter("vec_id IN (0, 5, 7)"), 20
    )
    assert records(hits_df) == [
        (0, 1, 1, 8192),
        (0, 2, 2, 8192),
        (0, 3, 3, 0),
        (0, 4, 4, -64),
    ]
    assert search_index(build_index(quantized_df.limit(0)), quantized_df, 3).isEmpty()
    assert search_index(build_index(quantized_df), quantized_df.limit(0), 3).isEmpty()


def test_nearest_embeddings_matches_reference_sql(spark, small_data):
    expected = run_sql(small_data, jobs_sql.NEAREST_EMBEDDINGS)
    assert_tables_equal(jobs.nearest_embeddings(spark, small_data), expected)
