"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemark.operators.joins import Lookup, shuffle_partitions
from tidemark.sources.scratch import resolve_output_dir

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20

_BUCKETS_PER_PARTITION = 4
_BUCKET_BITS = 31


def named(name: str) -> Column:
    """Reference a column by its exact name, quoting it so that dots are treated literally."""
    return F.col("`" + name.replace("`", "``") + "`")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already sets a limit.

    Several copies of each batch are held off-heap, so Spark's 64 MB default exceeds the memory
    overhead available to a small executor.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def release_memory() -> None:
    """Return memory freed by a task to the operating system.

    Spark reuses Python workers, whose allocators would otherwise retain one task's peak memory
    through all later stages.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def set_aside(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Pack the input columns into a ``row`` struct and add working columns without name collisions."""
    columns = [column.alias(name) for name, column in working_cols.items()]
    return df.select(F.struct("*").alias("row"), *columns)


def restore_columns(
    df: DataFrame, *result_cols: str, **computed_cols: Column
) -> DataFrame:
    """Undo :func:`set_aside` and add the result columns, replacing any with the same name."""
    added_struct = F.struct(
        *result_cols, *[column.alias(name) for name, column in computed_cols.items()]
    )
    nested_df = df.select("row", added_struct.alias("added"))
    columns = {
        name.lower(): nested_df[field.name][name].alias(name)
        for field in nested_df.schema
        for name in field.dataType.names
    }
    return nested_df.select(*columns.values())


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from local rows via Arrow, so no Python task has to deserialize them."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def stage_to_parquet(df: DataFrame, job_name: str) -> DataFrame:
    """Materialize a wide DataFrame as a Parquet table in the shared directory and read it back.

    Unlike a checkpoint, Parquet allows column pruning in later steps. Spark does not clean up the
    table; it remains until the shared directory's retention policy expires it.
    """
    spark = df.sparkSession
    path = resolve_output_dir(spark, None, job_name)
    df.write.option("compression", "zstd").option(
        "parquet.block.size", 32 << 20
    ).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def add_cumulative_weight(
    df: DataFrame,
    keys: Sequence[str],
    hash_col: str,
    weight: Column,
    group_lookup: Lookup,
) -> DataFrame:
    """Add ``ahead``: the total weight of the preceding rows in each row's group.

    Groups are ordered by ``hash_col``, a uniform 64-bit hash, so they can be split into evenly
    sized buckets without sampling. ``group_lookup`` holds each group's ``share`` of all rows, which
    determines its bucket count; the lookup's other columns are added too. One task computes each
    bucket's running sum, which is then offset by the totals of the preceding buckets. The input is
    read twice and shuffled once.
    """
    n_buckets = F.ceil(
        F.col("share") * _BUCKETS_PER_PARTITION * shuffle_partitions(df.sparkSession)
    )
    top_bits = F.shiftright(hash_col, 64 - _BUCKET_BITS) + 2 ** (_BUCKET_BITS - 1)
    bucket = F.shiftright(top_bits * n_buckets, _BUCKET_BITS)
    bucketed_df = group_lookup.onto(df, "inner").withColumns(
        {"lane": bucket, "own": weight}
    )
    totals_df = bucketed_df.groupBy(*keys, "lane").agg(F.sum("own").alias("own"))
    offsets_df = totals_df.select(
        *keys, "lane", _exclusive_running_sum(keys, "lane").alias("lane_start")
    )
    return (
        Lookup.of(offsets_df, [*keys, "lane"])
        .onto_even(bucketed_df, "inner")
        .withColumn(
            "ahead",
            F.col("lane_start") + _exclusive_running_sum([*keys, "lane"], hash_col),
        )
        .drop("share", "lane", "own", "lane_start")
    )


def _exclusive_running_sum(keys: Sequence[str], order: str) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("own").over(window) - F.col("own")
