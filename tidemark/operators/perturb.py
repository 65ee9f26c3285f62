"""Inject synthetic drift into a dataset to test detectors and models.

Random values are derived from the row's ``key`` and the seed, so they are reproducible across runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tidemark.functions import draws
from tidemark.functions.numeric import nan_to_null

SEED = 42


def shift(df: DataFrame, column: str, amount: float) -> DataFrame:
    """Add a constant to a column; missing values stay missing."""
    return df.withColumn(column, nan_to_null(column) + amount)


def replace_with_normal(
    df: DataFrame, column: str, mean: float, stddev: float, key: str, seed: int = SEED
) -> DataFrame:
    """Replace all values in a column, including missing ones, with normal random samples."""
    return df.withColumn(
        column, draws.normal(key, seed, f"replace/{column}", mean, stddev)
    )


def replace_with_uniform(
    df: DataFrame, column: str, low: float, high: float, key: str, seed: int = SEED
) -> DataFrame:
    """Replace all values in a column, including missing ones, with uniform random samples."""
    return df.withColumn(
        column, draws.uniform(key, seed, f"replace/{column}", low, high)
    )


def add_noise(
    df: DataFrame,
    columns: Sequence[str],
    mean: float,
    stddev: float,
    key: str,
    seed: int = SEED,
) -> DataFrame:
    """Add independent Gaussian noise to each of the columns; missing values stay missing."""
    return df.withColumns(
        {
            name: nan_to_null(name)
            + draws.normal(key, seed, f"noise/{name}", mean, stddev)
            for name in columns
        }
    )
