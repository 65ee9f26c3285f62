"""Helpers for building and checking small test corpora. All texts, URLs and ratings are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import diff_tables, make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names the operators use internally, plus a dotted name that needs quoting.
INTERNAL_COLUMN_NAMES = (
    "row",
    "id",
    "digest",
    "draw",
    "lane",
    "ahead",
    "serial",
    "figures",
    "tokens",
    "best",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "É\u00a0é 日本語\x00 𝔘\u2003x",
    "a b\r\na b\n\n a b\na b",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(n_words: int, seed: int) -> str:
    """Generate random text that is unlikely to contain repeated word sequences."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(n_words))


def documents(
    spark: SparkSession, rows: Iterable[tuple], n_partitions: int = 3
) -> DataFrame:
    return make_df(spark, DOCUMENTS_SCHEMA, rows).repartition(n_partitions)


def with_extra_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add a column for each internal and extra name, with the name as its literal value."""
    return df.select(
        "*",
        *[F.lit(name).alias(name) for name in (*INTERNAL_COLUMN_NAMES, *extra_names)],
    )


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_extra_columns_preserved(rows: list[dict]) -> None:
    assert rows
    assert all(row[name] == name for row in rows for name in INTERNAL_COLUMN_NAMES)


def assert_matches_sql(result_df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that the DataFrame matches the DuckDB query result on the query's columns."""
    with duckdb.connect() as conn:
        for name in ("documents", "pages", "embeddings", "benchmark"):
            conn.sql(f"CREATE VIEW {name} AS FROM '{Path(data_dir, name)}.parquet'")
        expected = pa.table(conn.sql(query).arrow())
    assert not diff_tables(result_df.select(*expected.column_names).toArrow(), expected)
