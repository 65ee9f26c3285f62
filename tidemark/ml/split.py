"""Identify the rows a classifier can use and split them into training and test sets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import draws
from tidemark.functions.numeric import all_finite
from tidemark.operators.prepare import feature_columns

SEED = 42
TEST_FRACTION = 0.2


def is_held_out(test_fraction: float = TEST_FRACTION, seed: int = SEED) -> Column:
    """Return whether a row is in the test set, sampled deterministically by ``row_id``."""
    return draws.uniform("row_id", seed, "split") < test_fraction


def with_split(baseline: DataFrame) -> DataFrame:
    """Add a ``split`` column: 'train', 'test', or null for unusable rows.

    A usable row has a label of 0 or 1, finite values in all feature columns, and a non-null
    ``segment`` if the table has that column.
    """
    is_usable = all_finite(feature_columns(baseline)) & F.expr("target IN (0, 1)")
    if "segment" in baseline.columns:
        is_usable &= F.isnotnull("segment")
    split = F.when(is_held_out(), "test").otherwise("train")
    return baseline.withColumn("split", F.when(is_usable, split))


def usable_rows(baseline: DataFrame) -> DataFrame:
    """Return the complete, labelled rows with finite features, with a ``split`` column added."""
    return with_split(baseline).where("split IS NOT NULL")


def split_counts() -> list[Column]:
    """Return the ``usable_rows``, ``training_samples`` and ``test_samples`` aggregates."""
    return [
        F.expr("count(split) AS usable_rows"),
        F.expr("count_if(split = 'train') AS training_samples"),
        F.expr("count_if(split = 'test') AS test_samples"),
    ]


def counts_per_model(baseline: DataFrame) -> DataFrame:
    """Compute :func:`split_counts` per model, including models with no usable rows."""
    return with_split(baseline).groupBy("model_name").agg(*split_counts())
