"""File-based logs and tables, versioned by step number.

Each step is written to its own folder, which becomes visible only when complete and is immutable
afterwards. Writes are therefore atomic and idempotent: a job that retries a step after a crash,
such as a stream replaying its last micro-batch, writes only what is missing. Each store supports a
single writer at a time. Nothing is deleted here: ``superseded`` lists the folders safe to expire.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from tidemark.operators.joins import Lookup, null_safe_join
from tidemark.sources.files import (
    Schema,
    as_struct,
    list_complete_folders,
    glob_path_parts,
    is_complete,
    create_marker_file,
    empty_dataframe,
    read_folder,
    write_folder,
)

# Number of runs merged into one when a tiered store is compacted.
FAN_IN = 8

_PREFIX = "step="
# Spark readers skip this underscore-prefixed folder, so compacted rows are never read twice.
_SEGMENTS = "_segments"
_KEYS = "_key_columns"
_COPIES_AT_ONCE = 65_536


@dataclass(frozen=True)
class _VersionedStore:
    spark: SparkSession
    path: str
    file_format: str = "parquet"
    partition_by: tuple[str, ...] = ()

    def folder(self, step: int | str) -> str:
        """Return the folder path of a step, or a glob matching all steps for ``*``."""
        return f"{self.path}/{_PREFIX}{step}"

    def has(self, step: int) -> bool:
        """Return whether the step has been committed."""
        return is_complete(self.spark, self.folder(step))

    def steps(self) -> list[int]:
        """List the committed steps, oldest first."""
        names = list_complete_folders(self.spark, self.path)
        return sorted(
            int(name.removeprefix(_PREFIX))
            for name in names
            if name.startswith(_PREFIX)
        )

    def next_step(self) -> int:
        """Return the step number following the last committed step."""
        return max(self.steps(), default=-1) + 1

    def write(self, df: DataFrame, step: int | None = None) -> None:
        """Write ``df`` as the given step (default: the next), unless it is already committed."""
        step = self.next_step() if step is None else step
        if not self.has(step):
            write_folder(df, self.folder(step), self.file_format, self.partition_by)

    def read_step(self, step: int, schema: Schema | None = None) -> DataFrame:
        """Read the rows of a single step."""
        return self._load([self.folder(step)], schema)

    def _steps_before(self, before: int | None) -> list[int]:
        if before == 0:
            return []
        return [step for step in self.steps() if before is None or step < before]

    def _load(self, folders: list[str], schema: Schema | None) -> DataFrame:
        if folders:
            df = read_folder(
                self.spark, folders, schema, self.file_format, basePath=self.path
            )
            return df.drop("step")
        if schema is None:
            raise FileNotFoundError(f"nothing is stored in {self.path}")
        return empty_dataframe(self.spark, schema)


class AppendOnlyLog(_VersionedStore):
    """An append-only table, read as the union of all its steps.

    Compaction merges consecutive steps into a *segment*, which is numbered after the last of them
    and is read in their place.
    """

    def has(self, step: int) -> bool:
        """Return whether the step has been committed, even if it has since expired."""
        return super().has(step) or 0 <= step < self._segments.next_step()

    def steps(self) -> list[int]:
        """List the committed steps, oldest first, including expired ones."""
        return sorted({*range(self._segments.next_step()), *super().steps()})

    def read(
        self, schema: Schema | None = None, skip_steps: Collection[int] = ()
    ) -> DataFrame:
        """Read all rows, omitting ``skip_steps`` unless compacted. An empty log needs a schema."""
        segments, steps = self._segments.steps(), [
            n for n in super().steps() if n not in skip_steps
        ]
        uncompacted_folders = [
            self.folder(n) for n in steps if not segments or n > segments[-1]
        ]
        if not segments:
            return self._load(uncompacted_folders, schema)
        compacted_df = self._segments._load(
            [self._segments.folder(n) for n in segments], schema
        )
        return compacted_df.unionByName(
            self._load(uncompacted_folders, compacted_df.schema)
        )

    def compact(self, schema: Schema) -> None:
        """Compact the small files written since the last segment, without reading older segments.

        The latest step is excluded because a restarted job may read it on its own. So is everything
        after a missing step, which may still be written. The schema must include every column;
        schema inference could drop columns or alter values.
        """
        start = end = self._segments.next_step()
        eligible_steps = set(self.steps()[:-1])
        while end in eligible_steps:
            end += 1
        df = self._load([self.folder(step) for step in range(start, end)], schema)
        if end - start > 1 and not df.isEmpty():
            self._segments.write(df.hint("rebalance", *self.partition_by), end - 1)

    def superseded(self) -> list[str]:
        """List the folders of steps that have been compacted into segments."""
        n_compacted = self._segments.next_step()
        return [self.folder(step) for step in super().steps() if step < n_compacted]

    def unseen(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return rows whose keys are not in the log. Equal keys must be in the same partition."""
        if self.next_step() == 0:
            return df
        return null_safe_join(
            df, self._keys_near(df, keys).distinct(), keys, "left_anti"
        )

    def surplus(
        self, df: DataFrame, keys: Sequence[str], skip_steps: Collection[int] = ()
    ) -> DataFrame:
        """Return the multiset difference of ``df`` and the log. Equal keys must imply equal rows.

        ``skip_steps`` lists steps known to contain none of the input rows.
        """
        if self.next_step() == 0:
            return df
        existing_keys = self._keys_near(df, keys, skip_steps).withColumn(
            "_due", F.lit(-1)
        )
        deltas = df.select(*keys).withColumn("_due", F.lit(1)).union(existing_keys)
        missing_counts = (
            deltas.groupBy(*keys).agg(F.sum("_due").alias("_due")).where("_due > 0")
        )
        return (
            Lookup.of(missing_counts, keys)
            .onto(df, "inner")
            .dropDuplicates(list(keys))
            .selectExpr(
                "*", f"explode(sequence(0, _due - 1, {_COPIES_AT_ONCE})) AS _done"
            )
            .selectExpr(
                "*",
                f"explode(sequence(1, least(_due - _done, {_COPIES_AT_ONCE}))) AS _no",
            )
            .select(*df.columns)
        )

    def append_new(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append the rows whose keys are not in the log yet."""
        self.write(self.unseen(df, keys))

    def _keys_near(
        self, df: DataFrame, keys: Sequence[str], skip_steps: Collection[int] = ()
    ) -> DataFrame:
        """Read the stored keys that could match ``df``, avoiding a full scan of the log."""
        # CSV columns are resolved by position, so only CSV logs must be read with the full schema.
        projected_df = (
            df if self.file_format == "csv" else df.select(*{*keys, *self.partition_by})
        )
        existing_df = self.read(projected_df.schema, skip_steps)
        return existing_df.where(near(df, keys, self.partition_by)).select(*keys)

    @property
    def _segments(self) -> _VersionedStore:
        return _VersionedStore(
            self.spark, f"{self.path}/{_SEGMENTS}", self.file_format, self.partition_by
        )


class SnapshotTable(_VersionedStore):
    """A mutable table that stores a full snapshot per step; the latest snapshot is current."""

    def read(
        self, schema: Schema | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the latest snapshot, optionally before a step. An empty table needs a schema."""
        # Fast path: streams request the previous step, which can be found without a listing.
        if before is not None and self.has(before - 1):
            return self.read_step(before - 1, schema)
        latest = self._steps_before(before)[-1:]
        return self._load([self.folder(step) for step in latest], schema)

    def superseded(self) -> list[str]:
        """List all snapshot folders but the last two, as a retried step reads the previous one."""
        return [self.folder(step) for step in self.steps()[:-2]]


class PartitionedTable(_VersionedStore):
    """A table too large to rewrite in full: each step is a dynamic partition overwrite."""

    def __init__(self, spark: SparkSession, path: str, column: str) -> None:
        super().__init__(spark, path, partition_by=(column,))

    def read(
        self, schema: Schema | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the latest version of each partition. The partition column comes last."""
        return self._load(list(self._partitions(before).values()), schema)

    def superseded(self) -> list[str]:
        """List the partition folders that were replaced before the latest step.

        Age alone cannot identify them: the oldest step may still hold a partition's current rows.
        """
        versions = self._copies(self.next_step() - 1)
        retained_folders = set(dict(versions).values())
        return [folder for _, folder in versions if folder not in retained_folders]

    def _partitions(self, before: int | None) -> dict[str, str]:
        """Map each partition value to the folder of its latest version."""
        return dict(self._copies(before))

    def _copies(self, before: int | None) -> list[tuple[str, str]]:
        """List ``(partition value, folder)`` for every partition version, oldest first."""
        steps = {f"{_PREFIX}{step}": step for step in self._steps_before(before)}
        matches = glob_path_parts(
            self.spark, self.path, f"{_PREFIX}*", f"{self.partition_by[0]}=*"
        )
        committed = sorted(
            (steps[step], name) for step, name in matches if step in steps
        )
        return [
            (name.partition("=")[2], f"{self.folder(step)}/{name}")
            for step, name in committed
        ]


class TieredLog(_VersionedStore):
    """An append-only table that uses tiered compaction to keep the number of *runs* small.

    Every eighth step merges in the previous seven, every 64th also the seven runs before those, and
    so on. Each row is thus rewritten once per power of eight. The active runs can be derived from
    the step count, so a stream finds them without a directory listing. Steps must be consecutive.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        period: Column | None = None,
    ) -> None:
        """Files are sorted by ``keys`` and partitioned by ``period``, an integer such as a day."""
        super().__init__(
            spark, path, partition_by=() if period is None else ("period",)
        )
        self.keys = list(keys)
        self.filing = {} if period is None else {"period": period}

    def read(
        self,
        schema: Schema | None = None,
        before: int | None = None,
        only: Column | None = None,
    ) -> DataFrame:
        """Read the current rows, or those before a step. An empty table needs a schema.

        ``only`` is a predicate on the keys and ``period``, pushed down to skip non-matching files.
        """
        runs = _runs(self.next_step() if before is None else before)
        if not runs:
            return self._load([], schema)
        schema = schema or self._labelled(runs, None).drop("step").schema
        base_df = self._labelled(runs[:1], schema, only).drop("step")
        if len(runs) == 1:
            return base_df
        return self._current(base_df, self._labelled(runs[1:], schema, only))

    def append(self, df: DataFrame, step: int | None = None) -> None:
        """Append ``df`` as the given step (default: the next), unless it is already committed."""
        step = self.next_step() if step is None else step
        if self.has(step):
            return
        if runs_to_compact := [
            run for run in _runs(step) if run not in _runs(step + 1)
        ]:
            base_df = self._labelled(runs_to_compact[:1], df.schema).drop("step")
            delta_df = self._labelled(runs_to_compact[1:], df.schema)
            df = self._current(
                base_df, delta_df.unionByName(df.withColumn("step", F.lit(step)))
            )
        rebalanced_df = df.withColumns(self.filing).hint(
            "rebalance", *self.partition_by
        )
        sort_keys = [*self.partition_by, *self.keys]
        self.write(
            (
                rebalanced_df.sortWithinPartitions(*sort_keys)
                if sort_keys
                else rebalanced_df
            ),
            step,
        )

    def superseded(self) -> list[str]:
        """List the folders of steps that were compacted into a run before the latest step."""
        retained_steps = {*_runs(self.next_step()), *_runs(self.next_step() - 1)}
        return [
            self.folder(step) for step in self.steps() if step not in retained_steps
        ]

    def _labelled(
        self, runs: list[int], schema: Schema | None, only: Column | None = None
    ) -> DataFrame:
        """Read the given runs, with a ``step`` column identifying each row's run."""
        partition_schema = StructType.fromDDL(
            ", ".join(f"{name} long" for name in ("step", *self.filing))
        )
        schema = schema and StructType([*as_struct(schema), *partition_schema])
        df = read_folder(
            self.spark, [*map(self.folder, runs)], schema, basePath=self.path
        )
        return (df if only is None else df.where(only)).drop("period")

    def _current(self, base_df: DataFrame, delta_df: DataFrame) -> DataFrame:
        return base_df.unionByName(delta_df.drop("step"))


class MergeOnReadTable(TieredLog):
    """A merge-on-read table: upserts write only their own rows; reads return the latest per key.

    Only the keys of the newer runs are aggregated, so while those are small, the oldest and largest
    run is read without a shuffle. ``period`` must be derived from the keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] | None = None,
        period: Column | None = None,
    ) -> None:
        """Readers may omit ``keys``, which are then loaded from the table's metadata."""
        if keys is None:
            keys = [
                unquote(name) for _, name in glob_path_parts(spark, path, _KEYS, "*")
            ]
        super().__init__(spark, path, keys, period)

    def upsert(self, df: DataFrame, step: int | None = None) -> None:
        """Upsert ``df`` by key. If the table has no keys, replace all existing rows."""
        for key in self.keys:
            create_marker_file(self.spark, f"{self.path}/{_KEYS}/{quote(key, safe='')}")
        self.append(df, step)

    def _current(self, base_df: DataFrame, delta_df: DataFrame) -> DataFrame:
        latest_steps = delta_df.groupBy(*self.keys).agg(F.max("step").alias("step"))
        if not self.keys:
            return delta_df.where(F.col("step") == latest_steps.scalar()).drop("step")
        latest_df = null_safe_join(
            delta_df, latest_steps, latest_steps.columns, "left_semi"
        ).drop("step")
        return null_safe_join(
            base_df, latest_steps.drop("step"), self.keys, "left_anti"
        ).unionByName(latest_df)


def near(
    df: DataFrame, keys: Sequence[str], partition_cols: Sequence[str] = ()
) -> Column:
    """Build a data-skipping predicate that holds for every stored row whose keys appear in ``df``.

    It filters on the partition values and the min/max of the integer keys in ``df``. Parquet skips
    the other row groups using their statistics; a late row only widens the range.
    """
    integer_keys = [
        key for key in keys if isinstance(df.schema[key].dataType, IntegralType)
    ]
    agg_exprs = {key: F.array(F.min(key), F.max(key)) for key in integer_keys}
    agg_exprs |= {column: F.collect_set(column) for column in partition_cols}
    predicate = F.lit(True)
    for name, values in zip(
        agg_exprs, df.agg(*agg_exprs.values()).first() if agg_exprs else ()
    ):
        column = F.col(name)
        matches = (
            column.isin(values) if name in partition_cols else column.between(*values)
        )
        predicate &= matches | column.isNull()
    return predicate


def _runs(n_steps: int) -> list[int]:
    """List the active runs, oldest first. Each base-``FAN_IN`` digit counts one tier's runs."""
    runs, run_size = [], 1
    while n_steps > 0:
        while n_steps % (run_size * FAN_IN) == 0:
            run_size *= FAN_IN
        runs.append(n_steps - 1)
        n_steps -= run_size
    return runs[::-1]
