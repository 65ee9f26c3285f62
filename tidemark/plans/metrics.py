"""Counters, gauges, histograms and run statistics from the collector's event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import metrics
from tidemark.sources.tables import read_table


def metric_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive all counter, gauge and histogram updates from the operational events."""
    return metrics.observations(_read_metric_events(spark, data_dir))


def counter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each counter's running total at every tick where it changed."""
    return metrics.counter_totals(_read_metric_events(spark, data_dir))


def gauge_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value of each gauge and the event that set it."""
    return metrics.latest_gauges(_read_metric_events(spark, data_dir))


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative histograms of message, prediction, flow and stage durations."""
    return metrics.cumulative_histograms(_read_metric_events(spark, data_dir))


def latency_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 95th percentile of each latency and duration, within 0.1% rank error."""
    return metrics.sketched_p95(_read_metric_events(spark, data_dir))


def metrics_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute twelve summary metrics for messaging, drift, models, flows and the registry."""
    return metrics.headline_figures(_read_metric_events(spark, data_dir))


def run_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the runs of each flow and stage by outcome, with their durations."""
    return metrics.run_statistics(_read_metric_events(spark, data_dir))


def _read_metric_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metric_events")
