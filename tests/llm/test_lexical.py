"""Test the treap against a dense matrix, and ranked search against brute-force scoring."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    with_extra_columns,
    documents,
    random_text,
)
from tests.support import assert_rows, make_df
from tidemark.llm import queries, queries_sql
from tidemark.llm.lexical import TERM_PATTERN, LexicalIndex, SizeLimits
from tidemark.llm.treap import TopKSearch, Treap

QUERIES_SCHEMA = "query_id long, text string"


def count_terms(text):
    return Counter(
        term.encode().lower() for term in re.findall(TERM_PATTERN, text or "")
    )


def reference_search(docs, query_rows, k):
    docs = [
        (doc_id, terms)
        for doc_id, text in docs
        if doc_id is not None and (terms := count_terms(text))
    ]
    n_terms = sum(terms.total() for _, terms in docs)
    doc_freqs = Counter(term for _, terms in docs for term in terms)

    def score_bm25(query, terms):
        length_norm = 12 * (75 + 25 * terms.total() * len(docs) // n_terms)
        return sum(
            query[term]
            * math.floor(
                1000 * math.log((2 * len(docs) + 2) / (2 * doc_freqs[term] + 1))
            )
            * (10**9 * terms[term] // (1000 * terms[term] + length_norm))
            for term in query.keys() & terms.keys()
        )

    for query_id, query in [
        (query_id, count_terms(text)) for query_id, text in query_rows
    ]:
        ranked = enumerate(
            sorted((-score_bm25(query, terms), doc_id) for doc_id, terms in docs)[:k], 1
        )
        yield from (
            (query_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in ranked
            if neg_score
        )


def build_treap(matrix):
    rows, columns = np.nonzero(matrix)
    return Treap.unpack(**Treap.of(rows, columns, matrix[rows, columns]).pack())


def test_treap_matches_hand_computed_example():
    treap = build_treap(
        np.array([[5, 0, 0, 0], [0, 3, 9, 0], [0, 0, 0, 0], [0, 0, 4, 7]])
    )
    assert (treap.height, treap.top) == (2, 9)
    assert treap.quarters.tolist() == [0b1001, 0b1000, 0b0100, 0, 0]
    assert treap.drop.tolist() == [0, 9 - 5, 9 - 7, 5 - 3, 7 - 4]
    assert list(zip(treap.row, treap.column)) == [
        (1, 2),
        (0, 0),
        (1, 1),
        (0, 0),
        (0, 0),
    ]


@settings(deadline=None)
@given(
    arrays(
        np.int64,
        array_shapes(min_dims=2, max_dims=2, max_side=70),
        elements=st.integers(0, 4),
    ),
    st.integers(1, 5),
    st.integers(0, 99),
)
def test_top_k_search_returns_exactly_the_columns_at_or_above_kth_score(
    matrix, k, seed
):
    matrix[-1, -1], rng = 1, np.random.default_rng(seed)
    weights = rng.integers(0, 3, (3, len(matrix)))
    columns = range(seed % matrix.shape[1], matrix.shape[1])
    exact_scores = (weights @ matrix)[:, columns]
    previous_scores = rng.integers(0, 3, (3, k)) * (seed % 20)
    kth_scores = np.sort(np.hstack([exact_scores, previous_scores]))[:, -k]
    query_indices, rows = np.nonzero(weights)
    actual = TopKSearch(
        build_treap(matrix), query_indices, rows, weights[query_indices, rows]
    ).sums(columns, previous_scores)
    assert (
        actual.tolist()
        == np.where(exact_scores >= kth_scores[:, None], exact_scores, 0).tolist()
    )


def test_rare_high_weight_term_prunes_most_cells_of_common_terms():
    rng = np.random.default_rng(1)
    densities = 1 / np.arange(1, 1025)[:, None]
    matrix = (rng.random((1024, 4096)) < densities) * rng.integers(
        500, 1000, (1024, 4096)
    )
    treap, visited_counts = build_treap(matrix), []
    assert len(treap.pack()["nodes"]) < 4 * np.count_nonzero(matrix)
    for k in (3, 4096):
        search = TopKSearch(
            treap, *np.array([[0, 0, 0, 0], [0, 1, 2, 700], [1, 1, 1, 50]])
        )
        search.sums(range(4096), np.zeros((1, k), int))
        visited_counts.append(search.cells_opened)
    assert visited_counts[0] < visited_counts[1] / 4


@pytest.mark.parametrize(
    "session, sizes",
    [
        ("spark", SizeLimits()),
        ("large_spark", SizeLimits(40, 9000, batch_terms=300, paths=2000)),
    ],
)
def test_search_matches_reference_on_edge_cases_across_size_limits(
    request, session, sizes
):
    spark = request.getfixturevalue(session)
    rng = random.Random(1)

    def generate_text(n_words):
        words = [
            f"{rng.choice('wW')}{int(rng.paretovariate(0.6))}" for _ in range(n_words)
        ]
        return "".join(word + rng.choice(" ,_-\n") for word in words)

    docs = [(n - 20, generate_text(rng.randrange(1, 80))) for n in range(300)]
    docs += [(900 - n, docs[0][1]) for n in range(150)]
    docs += [
        *docs[1:4],
        (None, docs[1][1]),
        (999, random_text(60_000, 1)),
        *enumerate(EDGE_CASE_TEXTS, 1000),
    ]
    query_rows = [(n, generate_text(rng.randrange(1, 30))) for n in range(25)]
    query_rows += [
        query_rows[0],
        (None, docs[0][1]),
        (50, random_text(900, 2)),
        (51, "unheard of"),
        (52, "é x"),
    ]
    query_rows += enumerate(EDGE_CASE_TEXTS, 60)
    index = LexicalIndex.build(
        with_extra_columns(documents(spark, docs), "terms"), sizes=sizes
    )
    result_df = index.search(
        with_extra_columns(
            make_df(spark, QUERIES_SCHEMA, query_rows), "term", "doc_id"
        ),
        7,
        sizes,
    )
    assert_rows(result_df, reference_search(docs, query_rows, 7))


def test_reloaded_index_is_searchable_and_term_in_every_document_scores_zero(
    spark, out
):
    docs = [(n, "the" + " cat" * (n == 7)) for n in range(1000)]
    LexicalIndex.build(documents(spark, docs), out)
    queries_df = make_df(
        spark, "query_id string, text string", [("a", "the"), ("b", "The CAT cat")]
    )
    idf = math.floor(1000 * math.log(2002 / 3))
    length_norm = 12 * (75 + 25 * 2 * 1000 // 1001)
    expected = [("b", 1, 7, 2 * idf * (10**9 // (1000 + length_norm)))]
    assert_rows(LexicalIndex.load(spark, out).search(queries_df, 20), expected)


def test_ranked_documents_query_matches_sql_reference(spark, sample_tables):
    result_df = queries.ranked_documents(spark, sample_tables)
    assert_matches_sql(result_df, sample_tables, queries_sql.RANKED_DOCUMENTS)
