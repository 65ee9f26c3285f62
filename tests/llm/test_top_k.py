"""Tests for block-max top-k search against brute-force scoring."""

import numpy as np
import pytest

from tests.llm.support import assert_matches_sql, with_extra_columns
from tests.support import INF, NAN, assert_rows, make_df
from tidemark.llm import queries, queries_sql, top_k
from tidemark.llm.top_k import BlockIndex, SearchLayout, route, search
from tidemark.llm.vectors import INT64_INFO, quantise

VECTORS_SCHEMA = "vec_id long, vector array<long>"
NO_SCORE_THRESHOLDS = np.full(50, INT64_INFO.min)


def reference_search(corpus, query_rows, k):
    hits = []
    for query_id, query in query_rows:
        scores = [
            (-sum(a * b for a, b in zip(query, v)), i)
            for i, v in corpus
            if i != query_id
        ]
        ranked = enumerate(sorted(scores)[:k], 1)
        hits += [(query_id, rank, vec_id, -score) for rank, (score, vec_id) in ranked]
    return hits


@pytest.mark.parametrize("magnitude", [2, 10**6, 10**9])
def test_search_across_shards_and_batches_matches_brute_force(large_spark, magnitude):
    vectors = (
        np.random.default_rng(1).integers(-magnitude, magnitude, (300, 4)).tolist()
    )
    corpus = list(enumerate(vectors + [vectors[7]] * 150))
    input_dfs = (
        make_df(large_spark, VECTORS_SCHEMA, rows) for rows in (corpus, corpus[::7])
    )
    result = search(*input_dfs, k=5, layout=SearchLayout(block=4, shard=100, batch=30))
    assert_rows(result, reference_search(corpus, corpus[::7], 5))


def make_clustered_vectors():
    rng = np.random.default_rng(1)
    vectors = rng.integers(-50, 50, (40, 16)).repeat(100, 0) + rng.integers(
        -2, 3, (4000, 16)
    )
    return rng.permutation(vectors)


def test_index_prunes_most_blocks_for_clustered_vectors():
    vectors = make_clustered_vectors().astype(float)
    index = BlockIndex(np.arange(4000), vectors, block=8)
    *_, scores = index.top(vectors[:50], 10, NO_SCORE_THRESHOLDS)
    assert (
        scores.tolist()
        == (-np.sort(-vectors[:50] @ vectors.T))[:, :10].ravel().tolist()
    )
    assert index.blocks_scored < 0.2 * 50 * 500


def test_routing_prunes_most_shards_for_clustered_vectors(spark, monkeypatch):
    def route_spy(*args):
        routed_df = route(*args)
        routed_pairs.extend(routed_df.select("shard", "batch").collect())
        return routed_df

    corpus = list(enumerate(make_clustered_vectors().tolist()))
    routed_pairs = []
    monkeypatch.setattr(top_k, "route", route_spy)
    input_dfs = (make_df(spark, VECTORS_SCHEMA, rows) for rows in (corpus, corpus[:79]))
    result = search(*input_dfs, k=5, layout=SearchLayout(block=8, shard=51, batch=4))
    assert_rows(result, reference_search(corpus, corpus[:79], 5))
    assert len(routed_pairs) < 0.25 * 79 * 79 and len(set(routed_pairs)) < 0.5 * 79 * 20


def test_score_threshold_prunes_blocks_and_keeps_ties():
    vectors = np.random.default_rng(1).integers(-50, 50, (4000, 3)).astype(float)
    baseline_index, thresholded_index = (
        BlockIndex(np.arange(4000), vectors, block=8) for _ in range(2)
    )
    hits = baseline_index.top(vectors[:50], 40, NO_SCORE_THRESHOLDS)
    thresholds = hits[2, 1::40]
    thresholded_hits = thresholded_index.top(vectors[:50], 40, thresholds)
    assert thresholded_hits.tolist() == hits[:, hits[2] >= thresholds[hits[0]]].tolist()
    assert thresholded_index.blocks_scored < baseline_index.blocks_scored / 2


def test_first_pass_with_fewer_than_k_vectors_does_not_prune(spark):
    corpus = [(n, [n % 7 - 3, -n]) for n in range(40)]
    df = make_df(spark, VECTORS_SCHEMA, corpus)
    assert_rows(
        search(df, df, 12, SearchLayout(block=2, shard=2)),
        reference_search(corpus, corpus, 12),
    )


def test_edge_case_rows_match_brute_force(spark):
    valid_rows = [(1, [1, 2]), (1, [1, 2]), (2, [3]), (3, []), (4, [-1] * 50_000)]
    df = with_extra_columns(
        make_df(
            spark,
            VECTORS_SCHEMA,
            [*valid_rows, (5, None), (6, [1, None]), (None, [9, 9])],
        )
    )
    assert_rows(search(df, df, k=20), reference_search(valid_rows, valid_rows, 20))


def test_can_include_self_matches_and_clips_overflowing_scores(spark):
    df = make_df(spark, VECTORS_SCHEMA, [(1, [2**62]), (2, [-(2**62)])])
    result = search(df, df.where("vec_id = 1"), k=2, skip_own_id=False)
    assert_rows(result, [(1, 1, 1, 2**63 - 1), (1, 2, 2, -(2**63))])


def test_quantise_rounds_down_and_maps_non_finite_values_to_null(spark):
    df = make_df(spark, "x array<float>", [([0.5, -0.01, NAN, -INF, None],)])
    assert df.select(quantise("x", 64)).first()[0] == [32, -1, None, None, None]


def test_empty_corpus_or_queries_return_no_rows(spark):
    non_empty_df = make_df(spark, VECTORS_SCHEMA, [(1, [1])])
    empty_df = make_df(spark, VECTORS_SCHEMA, [])
    assert (
        search(non_empty_df, empty_df, k=3).collect()
        == search(empty_df, non_empty_df, k=3).collect()
        == []
    )


def test_query_matches_reference_sql(spark, sample_tables):
    result = queries.nearest_vectors(spark, sample_tables)
    assert_matches_sql(result, sample_tables, queries_sql.NEAREST_VECTORS)
