"""Reshape baseline and current DataFrames into long format for two-sample tests."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tidemark.operators.joins import Lookup
from tidemark.operators.prepare import feature_summaries, quoted, shared_columns


@dataclass(frozen=True)
class Comparison:
    """Baseline and current DataFrames, and the columns to compare within each ``by`` group."""

    baseline: DataFrame
    current: DataFrame
    numeric: Sequence[str]
    text: Sequence[str] = ()
    by: Sequence[str] = ()

    @classmethod
    def of_shared_columns(
        cls, baseline: DataFrame, current: DataFrame, by: Sequence[str] = ()
    ) -> Comparison:
        """Compare all shared columns, treating a column as text unless it is numeric in both."""
        baseline, current = shared_columns(baseline, current)
        names = [name for name in baseline.columns if name not in by]
        numeric = [
            name
            for name in names
            if isinstance(baseline.schema[name].dataType, NumericType)
            and isinstance(current.schema[name].dataType, NumericType)
        ]
        return cls(
            baseline, current, numeric, [n for n in names if n not in numeric], by
        )

    @property
    def keys(self) -> list[str]:
        """The key columns that identify a single test."""
        return [*self.by, "column_name"]

    def cells(self) -> DataFrame:
        """Unpivot to one row per finite ``number`` or non-null ``text`` value.

        The 0/1 flags ``ref`` and ``cur`` indicate which DataFrame the value came from.
        """
        return self._cells_of(self._rows())

    def cells_with(self, column_stats: DataFrame) -> DataFrame:
        """Return the unpivoted cells, inner-joined with ``column_stats``.

        Each group's statistics are packed into one map, so the join runs once per input row
        rather than once per cell.
        """
        stat_cols = [name for name in column_stats.columns if name not in self.keys]
        stats_map = F.map_from_entries(
            F.collect_list(F.struct("column_name", F.struct(*stat_cols)))
        )
        stats_lookup = Lookup.of(
            column_stats.groupBy(*self.by).agg(stats_map.alias("facts")), self.by
        )
        return (
            self._cells_of(stats_lookup.onto(self._rows()), "facts")
            .withColumn("facts", F.expr("facts[column_name]"))
            .where("facts IS NOT NULL")
            .select("*", "facts.*")
            .drop("facts")
        )

    def fingerprints(self) -> DataFrame:
        """Compute an order-independent ``fingerprint`` of both sides' compared rows per group."""
        df = self._rows()
        # xxhash64 skips nulls, so also hash a null indicator for each column.
        hash_inputs = [
            expr for name in df.columns for expr in (F.isnull(name), F.col(name))
        ]
        hash_sum = F.sum(F.xxhash64(*hash_inputs).cast("decimal(28, 0)"))
        return df.groupBy(*self.by).agg(F.xxhash64(hash_sum).alias("fingerprint"))

    def sizes(self) -> DataFrame:
        """Count each column's valid values as ``total_ref`` and ``total_cur``.

        ``rough_categories`` holds the approximate distinct count.
        """
        aliases = self._slots()
        text_aliases = [alias for alias, name in aliases.items() if name in self.text]
        text_hashes = {
            alias: F.when(F.isnotnull(alias), F.xxhash64(alias))
            for alias in text_aliases
        }
        summaries = feature_summaries(
            self._rows().withColumns(text_hashes),
            self.by,
            list(aliases),
            total_ref="count(if(ref = 1, {x}, NULL))",
            total_cur="count(if(cur = 1, {x}, NULL))",
            rough_categories="approx_count_distinct({x}, 0.1)",
        )
        named_summaries = summaries.replace(aliases, subset="feature")
        return named_summaries.withColumnRenamed("feature", "column_name")

    def _slots(self) -> dict[str, str]:
        """Map positional aliases to input column names, which could collide with internal ones."""
        return {f"_{i}": name for i, name in enumerate([*self.numeric, *self.text])}

    def _rows(self) -> DataFrame:
        cast_exprs = [
            f"{'string' if name in self.text else 'double'}({quoted(name)}) AS {alias}"
            for alias, name in self._slots().items()
        ]
        baseline = self.baseline.selectExpr(
            *self.by, "1 AS ref", "0 AS cur", *cast_exprs
        )
        return baseline.union(self.current.selectExpr(*self.by, "0", "1", *cast_exprs))

    def _cells_of(self, df: DataFrame, *passthrough_cols: str) -> DataFrame:
        null_number = F.expr("double(NULL)")
        null_text = F.expr("string(NULL)")
        cells = [
            (
                (F.lit(name), null_number, alias)
                if name in self.text
                else (F.lit(name), alias, null_text)
            )
            for alias, name in self._slots().items()
        ]
        stacked = F.stack(F.lit(len(cells)), *chain.from_iterable(cells))
        return df.select(
            *self.by,
            *passthrough_cols,
            "ref",
            "cur",
            stacked.alias("column_name", "number", "text"),
        ).where("abs(number) < double('inf') OR text IS NOT NULL")
