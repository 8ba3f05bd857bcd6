"""Tests for the Jaccard similarity join and connected components against an all-pairs reference."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from creditloom.execution import create_local_dataframe
from creditloom.llm import jaccard_join, jobs, jobs_sql
from creditloom.llm.components import connected_components
from creditloom.llm.count_tree import CountTree, build_count_vectors
from creditloom.llm.jaccard_join import JaccardJoinConfig
from creditloom.llm.shingles import build_shingle_sets
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    random_words,
    with_conflicting_columns,
)
from tests.support import assert_tables_equal, records, run_sql


def shingles(words, size):
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def jaccard(left, right):
    return Fraction(len(left & right), len(left | right) or 1)


def roots(nodes, edges):
    root_by_node = {node: node for node in nodes}
    for edge in edges:
        low, high = sorted(root_by_node[endpoint] for endpoint in edge)
        root_by_node = {
            node: low if root == high else root for node, root in root_by_node.items()
        }
    return root_by_node


def make_near_duplicate_corpus():
    """Build a corpus with similarity chains, near misses, large clusters and heavy boilerplate."""
    long_text = random_words(0, 400)
    original = random_words(1, 120)
    boilerplate = random_words(2, 40)
    texts = [
        long_text[start : start + 60] for start in range(0, 300, 7) if start != 140
    ]
    texts += [replace_random_words(original, seed, seed % 6) for seed in range(90)]
    texts += [boilerplate + random_words(seed, seed % 14) for seed in range(100, 170)]
    texts += [random_words(seed, seed % 12, vocabulary=2) for seed in range(60)]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoinConfig(),
        JaccardJoinConfig(2, 0.5, groups=8),
        JaccardJoinConfig(tile_shingles=900, pivots=1),
    ],
    ids=["production", "coarse", "sliced"],
)
def test_clusters_match_all_pairs_reference(spark, join):
    texts = make_near_duplicate_corpus()
    shingle_sets = [shingles(words, join.shingle_words) for words in texts]
    pairs = combinations(range(len(shingle_sets)), 2)
    edges = (
        (a, b)
        for a, b in pairs
        if jaccard(shingle_sets[a], shingle_sets[b]) >= join.ratio
    )
    root_by_node = roots(range(len(shingle_sets)), edges)
    result_df = jaccard_join.cluster_near_duplicates(
        documents(spark, enumerate(map(" ".join, texts))), join
    )
    assert records(result_df) == [
        (i, len(shingle_set), root_by_node[i])
        for i, shingle_set in enumerate(shingle_sets)
    ]


def test_threshold_is_inclusive_and_links_include_similarity(spark):
    rows = enumerate(
        ["a b c d e f g h", "A B C\td e f g", "a b c d e f", "b c d e f g h i"]
    )
    assert records(jaccard_join.find_similarity_links(documents(spark, rows))) == [
        (0, 1, 0.75)
    ]


def test_count_tree_candidates_match_brute_force_overlap_bound():
    shingle_sets = build_shingle_sets(
        pa.array([" ".join(words) for words in make_near_duplicate_corpus() if words]),
        5,
    )
    counts = build_count_vectors(*shingle_sets, groups=64)
    sizes = np.diff(shingle_sets.offsets)
    tree, n_candidates = CountTree(counts, sizes), 0
    for query, size in zip(counts, sizes):
        overlap_bounds = np.minimum(counts, query).sum(axis=1)
        candidates = sorted(tree.candidates(query, size, Fraction(3, 4)))
        assert (
            candidates
            == np.flatnonzero(
                4 * overlap_bounds >= 3 * (size + sizes - overlap_bounds)
            ).tolist()
        )
        n_candidates += len(candidates)
    assert n_candidates < len(sizes) ** 2 / 4


def test_handles_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *enumerate(EDGE_CASE_TEXTS, 10),
        (None, "one"),
        (3, "one"),
    ]
    rows += [(20, "ONE"), (21, "éa"), (22, "Éa"), (23, "éa"), (23, "Éa")]
    docs = with_conflicting_columns(documents(spark, rows))
    sizes = [0, 0, 0, 1, 1, 1, 1, 1]
    assert records(jaccard_join.cluster_near_duplicates(docs)) == [
        (None, 1, None),
        *sorted([(3, 1, 3), *((i, size, i) for i, size in enumerate(sizes))]),
        *((i + 10, size, i if size else i + 10) for i, size in enumerate(sizes)),
        (20, 1, 3),
        *((doc_id, 1, 21) for doc_id in (21, 22, 23, 23)),
    ]
    deduplicated_df = jaccard_join.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert records(deduplicated_df.select("doc_id")) == list(
        zip([None, *range(8), 10, 11, 12, 21])
    )
    assert jaccard_join.cluster_near_duplicates(documents(spark, [])).isEmpty()


def test_connected_components_handles_long_chains_and_stars(spark):
    chain = random.Random(0).sample(range(60), 60)
    edges = [*zip(chain, chain[1:]), *((node, node + 1) for node in range(100, 160))]
    edges += [(node, 300) for node in range(200, 260)]
    result_df = connected_components(
        create_local_dataframe(spark, edges, "a long, b long")
    )
    expected = roots({node for edge in edges for node in edge}, edges)
    assert dict(records(result_df)) == {
        node: root for node, root in expected.items() if node != root
    }


def test_job_matches_reference_sql(spark, medium_data):
    expected = run_sql(medium_data, jobs_sql.NEAR_DUPLICATE_CLASSES)
    assert_tables_equal(jobs.near_duplicate_classes(spark, medium_data), expected)
