"""Integer vector utilities for exact inner products that are reproducible across machines."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.frames import named
from tidemark.sources.scratch import materialize_with_metrics

INT64_INFO = np.iinfo(np.int64)


def quantise(vector: Column | str, scale: int) -> Column:
    """Quantise each component to ``floor(scale * x)``; non-finite components become null."""

    def quantise_component(value: Column) -> Column:
        return F.when(F.abs(value) < math.inf, F.floor(value.cast("double") * scale))

    return F.transform(vector, quantise_component)


def select_valid_vectors(
    df: DataFrame, id_col: str, vector_col: str, **extra_cols: Column
) -> tuple[DataFrame, int]:
    """Return the rows with no null values or vector components, along with their count.

    The output columns are ``id``, ``vector``, any ``extra_cols`` and a unique ``serial``.
    """
    columns = [
        named(id_col).cast("long"),
        named(vector_col).cast("array<long>"),
        *extra_cols.values(),
    ]
    df = df.select(*columns).toDF("id", "vector", *extra_cols).dropna()
    df = df.where("forall(vector, x -> x IS NOT NULL)")
    df = df.withColumn("serial", F.monotonically_increasing_id())
    df, (n_rows,) = materialize_with_metrics(df, F.count("*"))
    return df, n_rows or 0


def to_matrices(left: pa.Table, right: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Convert each table's ``vector`` column to a matrix with one zero-padded row per vector.

    Uses the fastest dtype in which all inner products are exact.
    """
    vector_arrays = [
        table["vector"].combine_chunks().cast(pa.list_(pa.int64()))
        for table in (left, right)
    ]
    vectors = pa.concat_arrays(vector_arrays)
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    product_bound = np.square(matrix, dtype=float).max(axis=0, initial=0).sum()
    exact_dtype = (
        np.float32
        if product_bound < 2**23
        else float if product_bound < 2**52 else object
    )
    return matrix[: len(left)].astype(exact_dtype), matrix[len(left) :].astype(
        exact_dtype
    )


def clip_to_int64(products: np.ndarray) -> np.ndarray:
    """Cast products of :func:`to_matrices` outputs to int64, clipping out-of-range values."""
    clipped = (
        products.clip(INT64_INFO.min, INT64_INFO.max)
        if products.dtype == object
        else products
    )
    return clipped.astype(np.int64)
