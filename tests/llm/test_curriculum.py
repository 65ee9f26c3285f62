"""Test source mixing against hand-computed targets and schedule integrals."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    assert_extra_columns_preserved,
    assert_matches_sql,
    with_extra_columns,
    records,
)
from tests.support import assert_rows, make_df, collect_sorted_rows
from tidemark.llm import queries, queries_sql
from tidemark.llm.curriculum import Curriculum, assign_positions, mix, add_progress

SIZED_DOCS_SCHEMA = "doc_id long, source string, size long"


def test_caps_targets_and_redistributes_excess(spark):
    """With a budget of 1,500 and weights 3, 1, 2, 3, B, null and é are capped in turn, leaving 300."""
    sizes = {"B": 50, "a": 400, "é": 250, None: 300}
    rows = [
        (n, source, 10) for source, size in sizes.items() for n in range(size // 10)
    ]
    positions_df = assign_positions(
        make_df(spark, SIZED_DOCS_SCHEMA, rows), queries.CURRICULUM, F.col("size")
    )
    expected = [
        ("B", 50, 100.0),
        ("a", 400, 300.0),
        ("é", 250, 500.0),
        (None, 300, 600.0),
    ]
    assert_rows(
        positions_df.select("source", "source_size", "target").distinct(), expected
    )


def test_each_source_follows_schedule_integral(large_spark):
    schedules = {"early": [2, 0], "late": [0, 0, 4], "steady": [1]}
    integrals = {
        "early": lambda t: 2 * t - t * t,
        "late": lambda t: 4 * max(t - 0.5, 0) ** 2,
        "steady": lambda t: t,
    }
    rows = [
        (n, source, 1 + n % 3)
        for source in [*schedules, "unlisted"]
        for n in range(300)
    ]
    docs_df = make_df(large_spark, SIZED_DOCS_SCHEMA, rows)
    mixed_rows = records(
        mix(docs_df, Curriculum(schedules, 1.125, max_epochs=3), F.col("size"))
    )
    assert [row["position"] for row in mixed_rows] == sorted(
        row["position"] for row in mixed_rows
    )
    cumulative_sizes = Counter()
    for row in mixed_rows:
        midpoint = cumulative_sizes[row["source"]] + row["size"] / 2
        assert midpoint == pytest.approx(
            900 * integrals[row["source"]](row["position"])
        )
        cumulative_sizes[row["source"]] += row["size"]
    assert cumulative_sizes == pytest.approx(dict.fromkeys(schedules, 900), abs=1.5)
    assert set(
        Counter((row["source"], row["doc_id"]) for row in mixed_rows).values()
    ) == {1, 2}


def test_positions_are_independent_of_partitioning_and_row_order(spark, large_spark):
    rows = [(n, f"s{n % 3 and n % 5}", n % 11) for n in range(500)]
    input_dfs = make_df(spark, SIZED_DOCS_SCHEMA, rows), make_df(
        large_spark, SIZED_DOCS_SCHEMA, rows[::-1]
    ).repartition(5)
    first_df, second_df = (
        assign_positions(df, queries.CURRICULUM, F.col("size")) for df in input_dfs
    )
    assert_rows(first_df, collect_sorted_rows(second_df))


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "a", None),
        (2, "a", 0),
        (3, "void", 0),
        (4, "b", 10**12),
        *[(None, "a", 4)] * 100,
    ]
    docs_df = with_extra_columns(make_df(spark, SIZED_DOCS_SCHEMA, rows), "target")
    result_rows = records(assign_positions(docs_df, queries.CURRICULUM, F.col("size")))
    assert_extra_columns_preserved(result_rows)
    row_counts = Counter((row["doc_id"], len(row["positions"])) for row in result_rows)
    assert row_counts == {(1, 0): 1, (2, 0): 1, (3, 0): 1, (4, 1): 1, (None, 2): 100}


def test_progress_follows_input_order(spark, out):
    spark.range(0, 40, numPartitions=4).write.parquet(out)
    assert_rows(add_progress(spark.read.parquet(out)), [(n, n / 40) for n in range(40)])
    assert_rows(add_progress(spark.range(1)), [(0, 0.0)])
    for df in (spark.range(40), spark.read.parquet(out)):
        descending_df = df.toDF("row").orderBy(F.desc("row"))
        assert_rows(add_progress(descending_df), [(39 - n, n / 40) for n in range(40)])


def test_sample_counts_match_sequential_reference(large_spark):
    rows = [(n, "abbccc"[n % 6], n * n % 17) for n in range(400)]
    docs_df = make_df(large_spark, SIZED_DOCS_SCHEMA, rows)
    curriculum = queries.CURRICULUM
    positions_df = assign_positions(docs_df, curriculum, F.col("size"))
    ordered_rows = records(
        positions_df.orderBy(F.xxhash64(F.lit(curriculum.seed), "doc_id", "size"))
    )
    for source in "abc":
        source_rows, cumulative_size, sample_counts = (
            [row for row in ordered_rows if row["source"] == source],
            0,
            Counter(),
        )
        for row in source_rows * curriculum.max_epochs:
            if cumulative_size + row["size"] / 2 >= row["target"]:
                break
            cumulative_size += row["size"]
            sample_counts[row["doc_id"]] += row["size"] > 0
        assert [len(row["positions"]) for row in source_rows] == [
            sample_counts[row["doc_id"]] for row in source_rows
        ]


@pytest.mark.parametrize("schedules", [[], [[]], [[1, -1]]])
def test_rejects_invalid_schedules(schedules):
    with pytest.raises(ValueError, match="schedule"):
        Curriculum(schedules)


def test_empty_input_returns_no_rows(spark):
    assert (
        mix(
            make_df(spark, SIZED_DOCS_SCHEMA, []), queries.CURRICULUM, F.col("size")
        ).collect()
        == []
    )


def test_source_mix_query_meets_sql_reference_targets(spark, sample_tables):
    result_df = queries.source_mix(spark, sample_tables)
    assert_matches_sql(result_df, sample_tables, queries_sql.SOURCE_TARGETS)
    is_near_target = F.abs(F.sum("taken") - F.max("target")) <= F.max("size") / 2
    is_within_epoch_cap = F.bool_and(F.col("taken") <= 2 * F.col("size"))
    assert all(
        is_valid
        for _, is_valid in result_df.groupBy("source")
        .agg(is_near_target & is_within_epoch_cap)
        .collect()
    )
