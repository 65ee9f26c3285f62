"""Test ordering, join and interval operators against simple reference implementations."""

import random
from collections import Counter
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, make_df, collect_sorted_rows
from tidemark.operators.joins import Lookup, null_safe_join, spread
from tidemark.operators.ordering import consecutive_runs, number_rows, running_totals

KEYS = ["hot"] * 6 + ["a", "b", "", None]


def make_keyed_rows(n_rows=900):
    rng = random.Random(1)
    return [
        (rng.choice(KEYS), position, rng.randrange(-3, 9))
        for position in rng.sample(range(5 * n_rows), n_rows)
    ]


def group_rows_by_key(rows):
    return {key: sorted(row for row in rows if row[0] == key) for key in set(KEYS)}


def test_row_numbers_continue_across_partitions(large_spark):
    rows = make_keyed_rows()
    offsets = {"hot": 1000, None: 5, "gone": 3}
    offsets_df = make_df(large_spark, "key string, group_size bigint", offsets.items())
    df = make_df(large_spark, "key string, place int, weight int", rows)
    expected = [
        (key, position, offsets.get(key, 0) + row_no, offsets.get(key, 0) + len(group))
        for key, group in group_rows_by_key(rows).items()
        for row_no, (_, position, _) in enumerate(group, 1)
    ]
    numbered_df = number_rows(df, ["key"], ["place"], offsets_df)
    assert_rows(numbered_df, expected, "key", "place", "row_no", "group_size")


def test_duplicates_get_distinct_row_numbers_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    duplicates_df = session.range(0, 8000, 1, 16).selectExpr(
        "'hot' AS key", "int(id % 2) * id AS place"
    )
    numbered_df = number_rows(duplicates_df, ["key"], ["place"])
    assert collect_sorted_rows(numbered_df, "row_no") == [(n,) for n in range(1, 8001)]
    assert numbered_df.where("place = 0").agg(F.max("row_no")).first()[0] == 4000
    assert (
        max(
            Counter(
                collect_sorted_rows(numbered_df.select(F.spark_partition_id()))
            ).values()
        )
        <= 2000
    )


def test_running_totals_continue_across_partitions(large_spark):
    rows = make_keyed_rows()
    expected = []
    for group in group_rows_by_key(rows).values():
        totals = list(accumulate(weight for _, _, weight in group))
        next_positions = [position for _, position, _ in group[1:]] + [None]
        expected += [
            (*row, *rest, totals[-1])
            for row, *rest in zip(group, next_positions, totals)
        ]
    df = make_df(large_spark, "key string, place int, weight int", rows)
    assert_rows(running_totals(df, ["key"], ["place"], ["weight"]), expected)


@pytest.mark.parametrize("block", [1, 7, 4096])
def test_consecutive_runs_are_merged_across_blocks(spark, block):
    rng = random.Random(2)
    rows = [
        (key, 15 * step, rng.random())
        for key, density in (("a", 0.95), ("b", 0.5), (None, 1.0))
        for step in range(-60, 60)
        if rng.random() < density
    ]
    expected = []
    islands = [((row[0], row[1] - 15 * index), row) for index, row in enumerate(rows)]
    for _, group in groupby(islands, lambda pair: pair[0]):
        run = [row for _, row in group]
        expected.append((run[0][0], run[0][1], run[-1][1], max(row[2] for row in run)))
    df = make_df(spark, "key string, tick bigint, peak double", rows)
    assert_rows(consecutive_runs(df, ["key"], "tick", 15, ["peak"], block), expected)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(large_spark, how):
    df = make_df(large_spark, "key string, place int, weight int", make_keyed_rows())
    lookup_df = make_df(
        large_spark,
        "key string, word string",
        [("hot", "x"), ("hot", "y"), (None, "z")],
    )
    lookup = Lookup.of(lookup_df, ["key"])
    assert not lookup.fits_broadcast
    assert collect_sorted_rows(lookup.onto(df, how)) == collect_sorted_rows(
        null_safe_join(df, lookup_df, ["key"], how)
    )


def test_salted_lookup_distributes_duplicate_rows_across_partitions(large_spark):
    skewed_df = large_spark.range(0, 16_000, 1, 16).selectExpr(
        "if(id % 4 = 0, id, -1) AS key"
    )
    joined_df = Lookup.of(large_spark.range(-1, 16_000).toDF("key"), ["key"]).onto(
        skewed_df
    )
    key_partition_counts = Counter(
        collect_sorted_rows(joined_df.select("key", F.spark_partition_id()))
    )
    assert max(key_partition_counts.values()) <= 6000


def test_salted_lookup_distributes_hot_key_from_single_partition(large_spark):
    skewed_df = large_spark.range(0, 16_000, 1, 1).selectExpr("-1L AS key", "id")
    joined_df = Lookup.of(large_spark.range(-1, 9).toDF("key"), ["key"]).onto(skewed_df)
    assert (
        max(
            Counter(
                collect_sorted_rows(joined_df.select(F.spark_partition_id()))
            ).values()
        )
        <= 6000
    )


def test_lookup_size_includes_nested_fields(spark):
    nested_expr = (
        "map('k', array(struct(repeat('x', 1000), sequence(1, 125)))) AS `a.b`"
    )
    assert (
        20_000
        < Lookup.of(spark.range(10).selectExpr(nested_expr), []).size_in_bytes
        < 22_000
    )
    assert Lookup.of(spark.range(0), ["id"]).is_empty


def test_spread_repartitions_only_inputs_with_too_few_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(0, 100, 1, parallelism)
    assert spread(partitioned_df, "id") is partitioned_df
    assert spread(spark.range(0, 100, 1, 1), "id").rdd.getNumPartitions() == parallelism
