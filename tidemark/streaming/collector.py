"""Aggregate a stream of operational events into current metric values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.labels import format_labels
from tidemark.operators import exposition
from tidemark.operators.exposition import STATE_KEY
from tidemark.operators.metrics import fan_out
from tidemark.sources.actions import together
from tidemark.sources.id_sets import IdSet
from tidemark.sources.scratch import materialize
from tidemark.sources.stores import MergeOnReadTable
from tidemark.streaming.consumer import Consumer


class MetricsCollector(Consumer):
    """Upserts the value of every counter, gauge and histogram series into the ``metrics`` table.

    Updates can be merged in any order, so each task pre-aggregates its events and a hot series
    produces only one row per task. The ``counted`` bitmap deduplicates events by ID, so each is
    counted once even if it arrives late or is redelivered.

    Each micro-batch first persists its aggregated updates together with their event IDs. All other
    writes derive from that data, so the two stay consistent even if the input changes on a retry.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.counted = IdSet(spark, f"{folder}/counted", "event_id")
        self._state = MergeOnReadTable(spark, f"{folder}/state", STATE_KEY)
        self._metrics = MergeOnReadTable(
            spark, f"{folder}/metrics", ["metric", "labels"]
        )

    def metrics(self) -> DataFrame:
        """Return the current ``metric, labels, value`` of each series."""
        return self._metrics.read("metric string, labels string, value double")

    def process(self, batch_df: DataFrame, step: int) -> None:
        new_events = materialize(self.counted.unseen(batch_df, step))
        updates = exposition.fold(fan_out(new_events))
        updates_and_ids = updates.unionByName(
            new_events.select("event_id"), allowMissingColumns=True
        )
        self.table("changes").write(updates_and_ids, step)
        changes = self.table("changes").read_step(step, updates_and_ids.schema)
        together(
            self.spark,
            lambda: self.counted.add(changes.where("metric IS NULL"), step),
            lambda: self._merge(
                changes.where("metric IS NOT NULL").drop("event_id"), step
            ),
        )

    def _merge(self, updates: DataFrame, step: int) -> None:
        affected_state = self._state.read(updates.schema, step).join(
            updates, list(STATE_KEY), "left_semi"
        )
        state = materialize(exposition.merged(affected_state.unionByName(updates)))
        series = exposition.exposed_series(state).withColumn(
            "labels", format_labels("labels")
        )
        together(
            self.spark,
            lambda: self._state.upsert(state, step),
            lambda: self._metrics.upsert(series, step),
        )
