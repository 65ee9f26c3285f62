"""Tests for hard negative mining against a reference that scores and sorts every pair."""

from itertools import chain, count, islice

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import assert_matches_sql, with_extra_columns
from tests.support import assert_rows, make_df
from tidemark.llm import queries, queries_sql
from tidemark.llm.negatives import (
    NEGATIVE,
    POSITIVE,
    BlockSizes,
    MiningConfig,
    mine_negatives,
    pack_key,
    sweep,
    unpack_key,
)

VECTORS_SCHEMA = "vec_id long, vector array<long>, label int"
LONGS = st.integers(-(2**63), 2**63 - 1)


def reference_triples(rows, anchors, config):
    for anchor_id, anchor, anchor_label in anchors:
        scores = [
            (sum(a * b for a, b in zip(anchor, v)), i, label) for i, v, label in rows
        ]
        ranked = sorted(
            (p for p in scores if p[1] != anchor_id), key=lambda p: (-p[0], p[1])
        )
        for positive_score, positive_id, _ in [
            p for p in ranked if p[2] == anchor_label
        ][: config.positives]:
            low, high = (
                config.low_percent * positive_score,
                config.high_percent * positive_score,
            )
            hard_negatives = [
                p for p in ranked if p[2] != anchor_label and low <= 100 * p[0] <= high
            ]
            for rank, (score, negative_id, _) in enumerate(
                hard_negatives[: config.negatives], 1
            ):
                yield anchor_id, positive_id, rank, negative_id, positive_score, score


@given(st.lists(st.tuples(LONGS, st.sampled_from([POSITIVE, NEGATIVE]), LONGS)))
def test_keys_sort_by_descending_score_then_kind_then_id(pairs):
    keys = sorted(pack_key(3, -4, *pair) for pair in pairs)
    expected = sorted(pairs, key=lambda pair: (-pair[0], *pair[1:]))
    assert list(map(unpack_key, keys)) == [(3, -4, *pair) for pair in expected]


def test_sweep_yields_triples_lazily():
    infinite_keys = (pack_key(0, 7, 92 - n, NEGATIVE, n) for n in count())
    triples = sweep(
        MiningConfig(), chain([pack_key(0, 7, 100, POSITIVE, 8)], infinite_keys)
    )
    assert list(islice(triples, 2)) == [(7, 8, 1, 2, 100, 90), (7, 8, 2, 3, 100, 89)]


def test_score_window_is_inclusive_and_handles_zero_score(spark):
    positives = [(50, [10], 0), (51, [0], 0), (52, [-10], 0)]
    negatives = [(n + 20, [n], 1) for n in (10, 9, 3, 2, 0, -3, -5, -9)]
    df = make_df(spark, VECTORS_SCHEMA, [(0, [1], 0), *positives, *negatives])
    expected = [(0, 50, 1, 29, 10, 9), (0, 50, 2, 23, 10, 3), (0, 51, 1, 20, 0, 0)]
    assert_rows(mine_negatives(df, df.where("vec_id = 0")), expected)


@pytest.mark.parametrize(
    "mining, cells",
    [
        (MiningConfig(), BlockSizes(shard=70, batch=9)),
        (MiningConfig(2, 30, 0, 100), BlockSizes()),
    ],
)
def test_matches_brute_force_with_ties_label_skew_and_duplicates(spark, mining, cells):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-3, 4, (400, 4)).tolist() + [[2, 1, 0, 1]] * 200
    rows = [
        (n - 300, v, int(rng.choice([0, 0, 0, 1, 2]))) for n, v in enumerate(vectors)
    ]
    rows += [
        *rows[:30],
        (1000, [], 1),
        (1020, [3], 9),
        (1021, [1, 1, 1, 1, 9], 9),
        (1040, [1], 8),
    ]
    df = make_df(spark, VECTORS_SCHEMA, rows).repartition(3)
    result = mine_negatives(df, df.where("vec_id % 20 = 0"), mining, cells)
    expected = list(
        reference_triples(rows, [row for row in rows if row[0] % 20 == 0], mining)
    )
    assert len(expected) > 1000
    assert_rows(result, expected)


def test_ignores_nulls_and_clips_overflowing_scores(spark):
    invalid_rows = [(None, [4], 0), (5, None, 1), (6, [2, None], 1), (7, [2], None)]
    rows = [(0, [2**61], 0), (1, [9], 0), (2, [2], 1), *invalid_rows]
    df = with_extra_columns(
        make_df(spark, VECTORS_SCHEMA, rows), "key", "shard", "batch", "positive_scores"
    )
    result = mine_negatives(df, df.where("vec_id IS NULL OR vec_id NOT IN (1, 2)"))
    assert_rows(result, [(0, 1, 1, 2, 2**63 - 1, 2**62)])
    assert mine_negatives(df.limit(0), df).isEmpty()


def test_config_rejects_high_percent_above_100():
    with pytest.raises(ValueError, match="percent"):
        MiningConfig(high_percent=110)


def test_query_matches_reference_sql(spark, sample_tables):
    result = queries.hard_negatives(spark, sample_tables)
    assert_matches_sql(result, sample_tables, queries_sql.HARD_NEGATIVES)
