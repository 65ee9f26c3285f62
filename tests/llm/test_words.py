"""Tests for the helpers shared by all corpus operators."""

from itertools import accumulate

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, records, split_words
from tests.support import make_df
from tidemark.llm.frames import restore_columns, add_cumulative_weight, set_aside
from tidemark.llm.words import Words, cut, iter_text_slices, word_count
from tidemark.operators.joins import Lookup


@given(st.lists(st.text(" \t\n\r\x0b\x0c\x1c\u00a0aZé", max_size=12), max_size=6))
def test_tokenisation_matches_reference_regex(texts):
    words = Words.of(pa.array(["left out", *texts], pa.binary())[1:])
    actual = [
        word.decode()[:-1] for word in cut(words.spaced, words.bounds).to_pylist()
    ]
    assert actual == [word for text in texts for word in split_words(text)]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]


@given(st.lists(st.binary(max_size=30)))
def test_slices_cover_each_text_exactly_once(texts):
    slices = iter_text_slices(pa.array(texts, pa.binary()), size=16)
    assert [text for text_slice in slices for text in texts[text_slice]] == texts


def test_spark_word_count_matches_reference(spark):
    df = make_df(spark, "text string", [(text,) for text in EDGE_CASE_TEXTS])
    for row in records(df.withColumn("n", word_count("text"))):
        assert row["n"] == len(split_words(row["text"]))


def test_restore_columns_overwrites_existing_columns_case_insensitively(spark):
    df = make_df(spark, "`a.b` int, KEPT string, row int", [(1, "old", 2)])
    result = restore_columns(set_aside(df), kept=F.lit(True))
    assert records(result) == [{"a.b": 1, "kept": True, "row": 2}]


def test_cumulative_weight_spreads_hot_key_across_partitions(large_spark):
    df = large_spark.range(3000).selectExpr(
        "if(id % 10 = 0, NULL, 'hot') AS key",
        "xxhash64(id) AS draw",
        "id % 7 AS weight",
    )
    shares_df = make_df(
        large_spark, "key string, share double", [("hot", 0.9), (None, 0.1)]
    )
    cumulative_df = add_cumulative_weight(
        df, ["key"], "draw", F.col("weight"), Lookup.of(shares_df, ["key"])
    )
    result = records(cumulative_df.withColumn("task", F.spark_partition_id()))
    for key in ("hot", None):
        group = sorted(
            (row for row in result if row["key"] == key), key=lambda row: row["draw"]
        )
        running_totals = list(accumulate((row["weight"] for row in group), initial=0))
        assert [row["ahead"] for row in group] == running_totals[:-1]
    assert len({row["task"] for row in result if row["key"] == "hot"}) >= 6
