"""Outboxes and other text logs with a key index to detect new entries without parsing the log."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.joins import null_safe_join
from tidemark.sources.scratch import materialize
from tidemark.sources.stores import AppendOnlyLog, TieredLog, near


@dataclass(frozen=True)
class IndexedLog:
    """A JSON or CSV log with a Parquet index of its ``keys`` in the ``_keys`` subdirectory.

    ``day`` is a date derived from the keys and the log's partition columns. The index is partitioned
    by it, so an append reads only the keys for the days it touches. If a message contains multiple
    entries, ``listed_in`` names the array column that holds them.

    Each index step is written after the matching log step. If a run fails between the two writes,
    or the log predates its index, the next append first backfills the missing index steps.
    """

    log: AppendOnlyLog
    keys: Sequence[str]
    day: Column | None = None
    listed_in: str | None = None

    @property
    def index(self) -> TieredLog:
        """The index of all entry keys."""
        period = None if self.day is None else F.unix_date(self.day)
        return TieredLog(self.log.spark, f"{self.log.path}/_keys", self.keys, period)

    def append_new(
        self,
        entries_df: DataFrame,
        to_messages: Callable[[DataFrame], DataFrame] | None = None,
        is_materialized: bool = False,
    ) -> None:
        """Append entries whose keys are not yet logged, applying ``to_messages`` if given.

        The entries are read twice. Set ``is_materialized`` if they come directly from a checkpoint,
        so the first append, where every entry is new, can skip checkpointing them again.
        """
        index, step = self.index, self.log.next_step()
        for missing_step in range(index.next_step(), step):
            index.append(
                self._entries_of(missing_step, entries_df).select(*self._indexed),
                missing_step,
            )
        if step > 0:
            pruning_filter = near(
                entries_df.withColumns(index.filing), self.keys, index.partition_by
            )
            existing_df = index.read(
                entries_df.select(*self._indexed).schema, step, pruning_filter
            )
            entries_df = null_safe_join(
                entries_df,
                existing_df.select(*self.keys).distinct(),
                self.keys,
                "left_anti",
            )
        new_df = (
            entries_df if is_materialized and step == 0 else materialize(entries_df)
        )
        self.log.write(to_messages(new_df) if to_messages else new_df, step)
        index.append(new_df.select(*self._indexed), step)

    @property
    def _indexed(self) -> list[str]:
        return list(dict.fromkeys([*self.keys, *self.log.partition_by]))

    def _entries_of(self, step: int, template_df: DataFrame) -> DataFrame:
        if self.listed_in is None:
            return self.log.read_step(step, template_df.schema)
        partition_cols = self.log.partition_by
        entries_array = F.array(
            F.struct(*[key for key in self.keys if key not in partition_cols])
        )
        message_schema = template_df.select(
            *partition_cols, entries_array.alias(self.listed_in)
        ).schema
        messages_df = self.log.read_step(step, message_schema)
        return messages_df.select(*partition_cols, F.inline(self.listed_in))
