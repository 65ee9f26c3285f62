"""Tests for the repetition filters against brute-force n-gram counting."""

import os
from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    assert_matches_sql,
    with_extra_columns,
    documents,
    random_text,
    records,
    split_words,
)
from tests.support import assert_rows
from tidemark.llm import queries, queries_sql
from tidemark.llm.repetition import drop_repetitive, evaluate_repetition, suffix_array


def covered(words, length):
    ngrams = [tuple(words[i : i + length]) for i in range(len(words) - length + 1)]
    counts = Counter(ngrams)
    return len(
        {
            i + k
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for k in range(length)
        }
    )


@given(st.lists(st.integers(0, 2), max_size=40))
def test_suffix_array_matches_naive_sort(symbols):
    symbols = [*symbols, -1]
    suffixes, lcp = suffix_array(np.array(symbols))
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    adjacent_suffixes = [
        [symbols[a:], symbols[b:]] for a, b in zip(expected, expected[1:])
    ]
    assert suffixes.tolist() == expected
    assert lcp.tolist() == [
        len(os.path.commonprefix(pair)) for pair in adjacent_suffixes
    ]


def test_metrics_match_brute_force(spark):
    rng = np.random.default_rng(1)
    texts = [" ".join(rng.choice(list("ab#é"[:n]), 70)) for n in (1, 2, 2, 3, 4, 4)]
    texts += [
        *EDGE_CASE_TEXTS,
        f"{random_text(12, 1)} {random_text(40, 2)}\n{random_text(12, 1)}",
    ]
    docs = with_extra_columns(
        documents(spark, [(None, text) for text in texts * 2]), "kept"
    )
    rows = records(evaluate_repetition(docs))
    assert len(rows) == 2 * len(texts)
    assert_extra_columns_preserved(rows)
    for row in rows:
        words = split_words(row["text"])
        lines = [line for line in (row["text"] or "").split("\n") if split_words(line)]
        assert row["n_words"] == len(words)
        assert row["word_chars"] == sum(map(len, words))
        assert row["n_symbols"] == "".join(words).count("#")
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["n_repeat_words"] == covered(words, 3)
        assert row["covered_fraction"] == covered(words, 10) / max(len(words), 1)
        lengths = [length for length in range(1, len(words)) if covered(words, length)]
        assert row["longest_repeat"] == max(lengths, default=0)


def test_drops_documents_just_past_each_threshold(spark):
    def make_repeated_text(repeat_len, total_len):
        return f"{random_text(repeat_len, 1)} {random_text(total_len - 2 * repeat_len, 2)} {random_text(repeat_len, 1)}"

    phrases = " ".join(
        f"a{n} b{n} c{n} d{n} e{n} x{n} a{n} b{n} c{n} d{n} e{n}" for n in range(5)
    )
    texts = [
        *(
            random_text(50, 3),
            make_repeated_text(20, 100),
            make_repeated_text(250, 2000),
            f"{phrases} {random_text(45, 4)}",
        ),
        *(
            random_text(49, 3),
            make_repeated_text(21, 100),
            make_repeated_text(251, 2000),
            f"{phrases} {random_text(44, 4)}",
        ),
        *EDGE_CASE_TEXTS,
    ]
    docs = documents(spark, enumerate(texts))
    filtered_df = drop_repetitive(docs)
    assert filtered_df.columns == docs.columns
    assert_rows(filtered_df, [(0,), (1,), (2,), (3,)], "doc_id")


def test_long_texts_are_evaluated_without_truncation(spark):
    texts = [
        "x " * 600_000,
        f"{random_text(30, 1)} {random_text(300_000, 2)} {random_text(30, 1)}",
    ]
    result = evaluate_repetition(documents(spark, enumerate(texts)))
    expected = [(600_000, 599_999, False), (300_060, 30, True)]
    assert_rows(result, expected, "n_words", "longest_repeat", "kept")


def test_filter_evaluates_udf_once_without_shuffle(spark, sample_tables):
    filtered_df = drop_repetitive(
        spark.read.parquet(f"{sample_tables}/documents.parquet")
    )
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
    assert "Exchange" not in plan


def test_empty_input_returns_no_rows(spark):
    assert evaluate_repetition(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_tables):
    result = queries.repetition_verdicts(spark, sample_tables)
    assert_matches_sql(result, sample_tables, queries_sql.REPETITION_COUNTS)
