"""Drift history by event date, updated incrementally as batches arrive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.clock import utc_date
from tidemark.operators.profiles import Profile
from tidemark.sources.scratch import materialize
from tidemark.sources.stores import PartitionedTable

_DAILY_KEYS = ["model_name", "event_date", "feature"]
_HISTORY_SCHEMA = """
    model_name string, event_date date, feature string, n_cur bigint, n_late bigint,
    psi_score double, drift_status string,
    batches map<date, struct<n_rows: bigint, n_late: bigint, counts: array<bigint>>>"""


class DriftHistory:
    """Maintains the ``history`` table, with one score per model, event date and feature.

    Each row stores one histogram per contributing batch, so late-arriving data updates its event
    date without a rescan of earlier rows, and reprocessing a batch overwrites its contribution.
    Histograms are only valid for the profile that produced them; a new baseline needs a new history.
    """

    def __init__(self, spark: SparkSession, folder: str, profile: Profile) -> None:
        self.profile = profile
        self._table = PartitionedTable(spark, f"{folder}/history", "event_date")

    def take_in(self, current: DataFrame) -> None:
        """Run one upsert per batch in ``current``, which must contain complete batches.

        Batches may arrive in any order. The input is scanned once, regardless of the batch count.
        """
        dated_df = current.withColumn(
            "event_date", F.coalesce(utc_date("ts"), "batch_date")
        )
        histograms = materialize(
            self.profile.bins.count(dated_df, per=["event_date", "batch_date"])
        )
        event_dates_by_batch = (
            histograms.groupBy("batch_date").agg(F.collect_set("event_date")).collect()
        )
        for batch_date, event_dates in sorted(event_dates_by_batch):
            self._upsert(
                histograms.where(F.col("batch_date") == batch_date), event_dates
            )

    def read(self) -> DataFrame:
        """Return the current drift scores."""
        scores = self._table.read(_HISTORY_SCHEMA)
        return scores.select(
            *_DAILY_KEYS, "n_cur", "n_late", "psi_score", "drift_status"
        )

    def _upsert(self, histograms: DataFrame, event_dates: list[dt.date]) -> None:
        """Upsert one batch, reading and writing only the affected event date partitions."""
        contribution_sql = (
            "struct(n_rows, if(batch_date > event_date, n_rows, 0L) AS n_late, counts)"
        )
        incoming_df = histograms.selectExpr(
            *_DAILY_KEYS, f"map(batch_date, {contribution_sql}) AS arrived"
        )
        existing_df = self._table.read(_HISTORY_SCHEMA).where(
            F.col("event_date").isin(event_dates)
        )
        merge_batches_sql = """map_zip_with(
            ifnull(batches, map()), ifnull(arrived, map()), (day, old, new) -> ifnull(new, old))"""
        merged_df = existing_df.join(incoming_df, _DAILY_KEYS, "full").selectExpr(
            *_DAILY_KEYS, f"{merge_batches_sql} AS batches"
        )
        self._table.write(
            self.profile.score(_sum_batch_histograms(merged_df)).select(
                *existing_df.columns
            )
        )


def _sum_batch_histograms(daily_df: DataFrame) -> DataFrame:
    total_sql = """aggregate(slice(shares, 2, size(shares)), shares[0], (a, b) -> struct(
        a.n_rows + b.n_rows AS n_rows,
        a.n_late + b.n_late AS n_late,
        zip_with(a.counts, b.counts, (x, y) -> x + y) AS counts))"""
    return (
        daily_df.withColumn("shares", F.map_values("batches"))
        .withColumn("total", F.expr(total_sql))
        .select(*daily_df.columns, "total.*")
    )
