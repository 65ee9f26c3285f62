"""The drift log and the outbox used to deliver drift alerts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.bands import DRIFT_STATUS
from tidemark.functions.clock import LOG_TIME_FORMAT, format_utc
from tidemark.functions.numeric import finite_or_null
from tidemark.sources.actions import together
from tidemark.sources.indexed_logs import IndexedLog
from tidemark.sources.stores import AppendOnlyLog

LOG_DECIMAL_PLACES = 4


def build_log_entries(
    scores: DataFrame, keys: Sequence[str], ts: Column | str
) -> DataFrame:
    """Build a log entry for each ``psi_score``, with a ``message`` if it triggers an alert.

    The status uses the unrounded score, so 0.09997 is logged as 0.1 and "No Drift".
    """
    message = F.format_string(
        "Drift detected: PSI %s, status %s", _format_score(), "drift_status"
    )
    return scores.select(
        *keys,
        format_utc(ts, LOG_TIME_FORMAT).alias("logged_at"),
        F.bround(finite_or_null("psi_score"), LOG_DECIMAL_PLACES).alias("psi_score"),
        DRIFT_STATUS.label("psi_score").alias("drift_status"),
        DRIFT_STATUS.code("psi_score").alias("status_code"),
    ).withColumn("message", F.when(F.col("status_code") > 0, message))


class DriftLog:
    """Writes one CSV row per score to ``drift_log`` and one JSON message per alert to ``outbox``."""

    def __init__(self, spark: SparkSession, folder: str, by_day: bool = False) -> None:
        """Set ``by_day`` to partition by ``day``, so appends read only the affected partitions."""
        self.spark = spark
        self.lines = AppendOnlyLog(
            spark, f"{folder}/drift_log", "csv", ("day",) if by_day else ()
        )
        self.outbox = replace(self.lines, path=f"{folder}/outbox", file_format="json")
        self._day = F.col("day") if by_day else None

    def append_new(self, entries: DataFrame, keys: Sequence[str]) -> None:
        """Append the entries from :func:`build_log_entries` whose keys are not already logged."""
        together(
            self.spark,
            lambda: IndexedLog(self.lines, keys, self._day).append_new(_lines(entries)),
            lambda: IndexedLog(self.outbox, keys, self._day).append_new(
                _alerts(entries)
            ),
        )

    def write(self, entries: DataFrame, step: int | None = None) -> None:
        """Write the entries from :func:`build_log_entries` for one run or micro-batch."""
        together(
            self.spark,
            lambda: self.lines.write(_lines(entries), step),
            lambda: self.outbox.write(_alerts(entries), step),
        )


def _format_score() -> Column:
    """Format the score with fixed decimal places to avoid scientific notation such as 2.0E-4."""
    return F.when(
        F.isnotnull("psi_score"),
        F.format_string(f"%.{LOG_DECIMAL_PLACES}f", "psi_score"),
    )


def _lines(entries: DataFrame) -> DataFrame:
    lines = entries.drop("status_code", "message").withColumn(
        "psi_score", _format_score()
    )
    return lines.withColumnRenamed("logged_at", "timestamp")


def _alerts(entries: DataFrame) -> DataFrame:
    return entries.where("message IS NOT NULL")
