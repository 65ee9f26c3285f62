"""Test line deduplication against a dictionary-based reference implementation."""

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    assert_matches_sql,
    with_extra_columns,
    documents,
    records,
)
from tests.support import assert_rows
from tidemark.llm import line_dedup, queries, queries_sql
from tidemark.llm.line_dedup import (
    apply_bitmaps,
    build_keep_bitmaps,
    remove_repeated_lines,
)

FOOTER = "All rights reserved"


def reference_dedup(docs):
    def normalize(line):
        return line.strip(" \t\n\x0b\x0c\r").encode().lower().decode()

    first_doc_by_line = {}
    for doc_id, text in sorted(docs, key=lambda doc: (doc[0] is None, doc[0])):
        for line in (text or "").split("\n"):
            first_doc_by_line.setdefault(normalize(line), doc_id)
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if len(normalize(line)) < 10 or first_doc_by_line[normalize(line)] == doc_id
        ]
        yield doc_id, text and "\n".join(kept_lines), len(lines), len(lines) - len(
            kept_lines
        )


def assert_matches_reference(spark, docs):
    result_df = remove_repeated_lines(documents(spark, docs))
    assert_rows(
        result_df, reference_dedup(docs), "doc_id", "text", "n_lines", "n_dropped"
    )


def test_first_document_keeps_all_occurrences_of_duplicate_line(spark):
    docs = [
        (7, f"own line of seven\n \tALL RIGHTS reserved\r\nnine long\n{FOOTER}"),
        (3, f"{FOOTER}\nnine long\n{FOOTER}"),
        (9, FOOTER),
    ]
    expected = [(3, docs[1][1], 0), (7, "own line of seven\nnine long", 2), (9, "", 1)]
    result_df = remove_repeated_lines(documents(spark, docs))
    assert_rows(result_df, expected, "doc_id", "text", "n_dropped")


def test_normalization_is_ascii_only_and_lengths_are_in_code_points(spark):
    first_lines = [
        "Ésta Es Una Línea",
        "𝔘" * 9,
        "𝔘" * 10,
        " no-break space",
        "kelvin sign k",
    ]
    second_lines = [
        "ésta es una línea",
        "Ésta es una LíNEA",
        *first_lines[1:3],
        "no-break space",
    ]
    assert_matches_reference(
        spark,
        [(1, "\n".join(first_lines)), (2, "\n".join([*second_lines, "kelvin sign K"]))],
    )


@pytest.mark.parametrize("session", ["spark", "large_spark"])
def test_handles_frequent_lines_edge_case_texts_null_ids_and_duplicate_rows(
    request, session
):
    rng = random.Random(1)

    def generate_line():
        return rng.choice([FOOTER, f"line number {rng.randrange(900)}", "short", ""])

    docs = [
        (n - 50, "\n".join(generate_line() for _ in range(rng.randrange(1, 20))))
        for n in range(300)
    ]
    docs += [
        *docs[:2],
        *docs[-2:],
        (5, FOOTER),
        (None, f"{FOOTER}\nonly without an id"),
    ]
    docs += [(None, "only without an id"), *enumerate(EDGE_CASE_TEXTS, 1000)]
    assert_matches_reference(request.getfixturevalue(session), docs)


def test_bitmap_stores_only_words_with_dropped_lines(spark):
    lines = [f"line number {n}" for n in range(200_000)]
    dropped_indices = [63, 64, 199_999]
    docs = [(1, "\n".join(lines[n] for n in dropped_indices)), (2, "\n".join(lines))]
    (bitmap,) = records(build_keep_bitmaps(documents(spark, docs)))
    words = [(run["full"], run["bits"]) for run in bitmap["keep"]]
    assert (bitmap["doc_id"], words) == (
        2,
        [(0, 2**63 - 1), (0, -2), (3122, 2**63 - 1)],
    )
    assert_matches_reference(spark, docs)


def test_stale_bitmap_is_not_applied_to_changed_text(spark):
    bitmaps_df = build_keep_bitmaps(
        documents(spark, [(1, FOOTER), (2, FOOTER), (3, FOOTER)])
    )
    result_df = apply_bitmaps(
        documents(spark, [(2, "written anew"), (3, FOOTER)]), bitmaps_df
    )
    assert_rows(result_df, [(2, "written anew"), (3, "")], "doc_id", "text")


def test_skewed_key_is_split_across_partitions_in_one_shuffle(large_spark):
    key = F.expr("if(id % 2 = 0, 0, xxhash64(id))")
    columns = {"high": key, "low": key, "doc_id": F.col("id"), "position": F.lit(0)}
    result_df = line_dedup._with_first_document(
        large_spark.range(40_000).withColumns(columns), 40_000
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert (
        plan.count("Exchange rangepartitioning") == 1 and "hashpartitioning" not in plan
    )
    partition_sizes = (
        result_df.groupBy(F.spark_partition_id()).agg(F.count("first_doc")).collect()
    )
    assert max(size for _, size in partition_sizes) < 40_000 / 4
    assert_rows(result_df.where("high = 0").select("first_doc").distinct(), [(0,)])


def test_preserves_extra_columns_and_handles_empty_input(spark):
    docs_df = documents(spark, [(1, FOOTER), (2, FOOTER)])
    docs_df = docs_df.selectExpr("doc_id AS `a.no`", "text AS body")
    docs_df = with_extra_columns(docs_df, "text", "keep", "text_hash", "n_dropped")
    rows = records(
        remove_repeated_lines(docs_df, doc_id="a.no", text="body").orderBy("`a.no`")
    )
    assert_extra_columns_preserved(rows)
    assert [(r["body"], r["n_dropped"], r["text"], r["keep"]) for r in rows] == [
        (FOOTER, 0, "text", "keep"),
        ("", 1, "text", "keep"),
    ]
    assert remove_repeated_lines(documents(spark, [])).isEmpty()


def test_deduplicated_lines_query_matches_sql_reference_without_python_udfs(
    spark, sample_tables, monkeypatch
):
    plans = []
    original_checkpoint = type(spark.range(0)).checkpoint

    def record_plan_and_checkpoint(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_checkpoint(df)

    monkeypatch.setattr(type(spark.range(0)), "checkpoint", record_plan_and_checkpoint)
    result_df = queries.deduplicated_lines(spark, sample_tables).checkpoint()
    assert not [
        keyword
        for keyword in ("Python", "Arrow", "Pandas")
        if keyword in "".join(plans)
    ]
    assert_matches_sql(result_df, sample_tables, queries_sql.DEDUPLICATED_LINES)
    assert not result_df.where("n_dropped > 0").isEmpty()
