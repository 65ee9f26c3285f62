"""Queries and dashboard data for scraped time series, evaluated at 15-second ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.jobs.archive import MetricArchive
from tidemark.operators import dashboard, series_views
from tidemark.operators.series import LOOKBACK_SECONDS, TickRange
from tidemark.sources.scratch import resolve_output_dir
from tidemark.sources.stores import SnapshotTable
from tidemark.sources.tables import read_table


def series_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest sample of each series as of every tick, with a five-minute lookback."""
    return series_views.latest_values(*_read_samples_and_ticks(spark, data_dir))


def counter_increase(
    spark: SparkSession, data_dir: str, range_seconds: int = LOOKBACK_SECONDS
) -> DataFrame:
    """Compute each counter's increase over the trailing window at every tick, handling resets."""
    return series_views.increases(
        *_read_counters_and_ticks(spark, data_dir), range_seconds
    ).drop("rate")


def counter_rate(
    spark: SparkSession, data_dir: str, range_seconds: int = LOOKBACK_SECONDS
) -> DataFrame:
    """Compute each counter's per-second rate over the trailing window and flag stalled counters."""
    rates = series_views.increases(
        *_read_counters_and_ticks(spark, data_dir), range_seconds
    )
    return rates.selectExpr("metric", "labels", "tick", "rate", "rate = 0 AS stalled")


def counter_irate(
    spark: SparkSession, data_dir: str, range_seconds: int = LOOKBACK_SECONDS
) -> DataFrame:
    """Compute each counter's instantaneous rate at every tick from its last two samples."""
    return series_views.instant_rates(
        *_read_counters_and_ticks(spark, data_dir), range_seconds
    )


def message_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-second producer and consumer message rates for each topic and flag stalls."""
    return series_views.message_rates(*_read_samples_and_ticks(spark, data_dir))


def cpu_usage_by_instance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each host's CPU usage percentage over time."""
    return series_views.cpu_usage(*_read_samples_and_ticks(spark, data_dir))


def series_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute memory, disk and container percentages from pairs of series with matching labels."""
    return series_views.compute_ratios(*_read_samples_and_ticks(spark, data_dir))


def histogram_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 95th percentile of each scraped latency histogram at every tick."""
    return series_views.histogram_p95(*_read_samples_and_ticks(spark, data_dir))


def threshold_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each drift score and run count a colour based on the dashboard thresholds."""
    return dashboard.coloured_samples(read_table(spark, data_dir, "metric_samples"))


def dashboard_refresh(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Overwrite the snapshot of the eight dashboard panels with the latest hour of data."""
    panels = dashboard.panel_data(read_table(spark, data_dir, "metric_samples"))
    panels_table = SnapshotTable(
        spark, f"{resolve_output_dir(spark, out, 'dashboard')}/panels"
    )
    panels_table.write(panels)
    return panels_table.read(panels.schema)


def archive_metric_history(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Downsample each series to five-minute aggregates, archived beyond raw sample retention."""
    archive = MetricArchive(spark, resolve_output_dir(spark, out, "metric-archive"))
    archive.take_in(read_table(spark, data_dir, "metric_samples"))
    return archive.read()


def _read_samples_and_ticks(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, TickRange]:
    samples = read_table(spark, data_dir, "metric_samples")
    return samples, TickRange.of(samples)


def _read_counters_and_ticks(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, TickRange]:
    samples, ticks = _read_samples_and_ticks(spark, data_dir)
    return samples.where(F.col("metric").endswith("_total")), ticks
