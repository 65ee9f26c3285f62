"""Join utilities that handle skewed keys by broadcasting or salting."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from tidemark.sources.scratch import materialize, materialize_with_metrics

BROADCAST_SETTING = "spark.tidemark.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024
ROWS_PER_TASK = 250_000

# Keep salt buckets smaller than partitions, since several can hash to the same partition.
_PARTS_PER_PARTITION = 4
_SLOT_BYTES = 8


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_threshold_bytes(spark: SparkSession) -> int:
    """Return the maximum size of a table that may be broadcast, in bytes."""
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def spread(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition a scan with few splits across all cores before expensive per-row work.

    Inputs with enough splits, which includes all large inputs, are returned without a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *columns)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], n_rows: int
) -> DataFrame:
    """Repartition by ``keys``, deriving the partition count from the estimated ``n_rows``.

    Spark sizes tasks by compressed bytes, which are a poor proxy for CPU and memory cost.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(parallelism, math.ceil(n_rows / ROWS_PER_TASK)), *keys)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on the shared ``keys`` columns, treating nulls as equal, as ``groupBy`` does."""
    right_aliases = {key: f"{key}__right" for key in keys}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in right_aliases.items())
    )
    joined = left.join(right.withColumnsRenamed(right_aliases), condition, how)
    if how == "full":
        joined = joined.withColumns(
            {key: F.coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the in-memory size of each row, in bytes."""
    return F.expr(
        " + ".join(
            _bytes(_quote_identifier(field.name), field.dataType) for field in df.schema
        )
    )


@dataclass(frozen=True)
class Lookup:
    """A lookup table with few rows per key, prepared for joins with much larger DataFrames.

    The table is materialized once and its size estimated. If it is within
    ``spark.tidemark.broadcastBytes``, it is broadcast and the large side is not shuffled.
    Otherwise a salted shuffle join spreads each skewed key across tasks in proportion to its
    share of the rows.
    """

    table: DataFrame
    keys: tuple[str, ...]
    size_in_bytes: int

    @classmethod
    def of(cls, table: DataFrame, keys: Sequence[str]) -> Lookup:
        """Materialize the table and estimate its size in the same pass."""
        table, (size,) = materialize_with_metrics(
            table, F.sum(estimate_row_bytes(table))
        )
        return cls(table, tuple(keys), size or 0)

    @property
    def is_empty(self) -> bool:
        """Whether the table was empty when it was materialized."""
        return self.size_in_bytes == 0

    @property
    def fits_broadcast(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.size_in_bytes <= broadcast_threshold_bytes(self.table.sparkSession)

    def keyed_by(self, *keys: str) -> Lookup:
        """Return a lookup on the same table with different join keys."""
        return replace(self, keys=keys)

    def select(self, *columns: Column | str) -> Lookup:
        """Return a lookup with only the join keys and the given columns."""
        return replace(self, table=self.table.select(*self.keys, *columns))

    def where(self, condition: Column | str) -> Lookup:
        """Return a lookup filtered by ``condition``."""
        return replace(self, table=self.table.where(condition))

    def distinct(self) -> Lookup:
        """Return a lookup with duplicate rows removed."""
        return replace(self, table=self.table.distinct())

    def onto(
        self, df: DataFrame, how: str = "left", like: DataFrame | None = None
    ) -> DataFrame:
        """Join ``df`` to the lookup using ``left``, ``inner``, ``left_semi`` or ``left_anti``.

        A lookup without keys has a single row, whose values are added to every row of ``df``.
        Skew detection takes an extra pass, so if ``df`` is expensive to compute, pass a cheaper
        DataFrame with a similar key distribution as ``like``.
        """
        if not self.keys:
            names = self.table.columns
            return df.withColumns(
                {name: self.table.select(name).scalar() for name in names}
            )
        if self.fits_broadcast:
            return null_safe_join(df, F.broadcast(self.table), self.keys, how)
        salted_df, replicated_df = self._salted(df, df if like is None else like)
        return null_safe_join(
            salted_df, replicated_df.hint("merge"), [*self.keys, "_salt"], how
        ).drop("_salt")

    def onto_in_parts(
        self, df: DataFrame, how: str = "left", *, like: DataFrame
    ) -> DataFrame:
        """Join as in :meth:`onto`, deriving the partition count from the row count of ``like``.

        The join keys must not be null.
        """
        if self.fits_broadcast:
            return self.onto(df, how)
        keys, n_rows = [*self.keys, "_salt"], like.count()
        salted_df, replicated_df = (
            repartition_by_row_count(side, keys, n_rows)
            for side in self._salted(df, like)
        )
        # Use a plain equi-join, since a null-safe join would shuffle both sides again.
        value_cols = [name for name in self.table.columns if name not in self.keys]
        return salted_df.join(replicated_df.hint("merge"), keys, how).select(
            *df.columns, *value_cols
        )

    def onto_even(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join as in :meth:`onto`, skipping skew detection for evenly distributed keys like IDs."""
        table = F.broadcast(self.table) if self.fits_broadcast else self.table
        return null_safe_join(df, table, self.keys, how)

    def _salted(self, df: DataFrame, like: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return ``df`` with its skewed keys salted, and the table replicated per ``_salt``."""
        skewed_keys = F.broadcast(_find_skewed_keys(like, self.keys))
        # Column values spread the rows within a partition, and the partition ID spreads identical
        # rows from different partitions. Unlike a random salt, both are stable across task retries.
        atomic_cols = [
            _quote_identifier(f.name)
            for f in df.schema
            if isinstance(f.dataType, AtomicType)
        ]
        row_hash = F.xxhash64(F.spark_partition_id(), *atomic_cols)
        salted_df = null_safe_join(df, skewed_keys, self.keys, "left").withColumn(
            "_salt", F.pmod(row_hash, F.coalesce("_salts", F.lit(1))).cast("int")
        )
        replicated_df = null_safe_join(
            self.table, skewed_keys, self.keys, "left"
        ).withColumn("_salt", F.expr("explode(sequence(0, coalesce(_salts, 1) - 1))"))
        return salted_df.drop("_salts"), replicated_df.drop("_salts")


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _bytes(value: str, kind: DataType) -> str:
    """Build SQL estimating a value's size in bytes: a fixed slot plus any variable-length data."""
    content_size = "0"
    if isinstance(kind, StringType | BinaryType):
        content_size = f"octet_length({value})"
    elif isinstance(kind, StructType):
        content_size = " + ".join(
            _bytes(f"{value}.{_quote_identifier(f.name)}", f.dataType) for f in kind
        )
    elif isinstance(kind, MapType):
        keys_size = _bytes(f"map_keys({value})", ArrayType(kind.keyType))
        content_size = (
            f"{keys_size} + {_bytes(f'map_values({value})', ArrayType(kind.valueType))}"
        )
    elif isinstance(kind, ArrayType) and isinstance(kind.elementType, NumericType):
        content_size = f"{_SLOT_BYTES}L * array_size({value})"
    elif isinstance(kind, ArrayType):
        content_size = f"aggregate({value}, 0L, (n, item) -> n + {_bytes('item', kind.elementType)})"
    return f"({_SLOT_BYTES}L + coalesce({content_size}, 0))"


def _find_skewed_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that need more than one salt bucket, with the bucket count for each.

    Buckets are sized as a fixed fraction of all rows, which bounds the number of keys returned.
    """
    n_buckets = _PARTS_PER_PARTITION * shuffle_partitions(df.sparkSession)
    key_counts = df.groupBy(*keys).agg(F.count("*").alias("_rows"))
    n_salts = F.ceil(
        F.col("_rows") / key_counts.agg(F.sum("_rows")).scalar() * n_buckets
    ).cast("int")
    return materialize(
        key_counts.select(*keys, n_salts.alias("_salts")).where("_salts > 1")
    )
