"""Entry points for data outside the table directory: CSV pairs, Kafka topics and stored logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.jobs import psi_checks, publishing
from tidemark.jobs.reports import report_on_comparison, report_on_exports
from tidemark.operators.binning import DEFAULT_BINS
from tidemark.operators.comparison import Comparison
from tidemark.operators.count_windows import MESSAGE_WINDOW, CountWindow
from tidemark.operators.profiles import Profile
from tidemark.sources import broker
from tidemark.sources.csv_drops import CsvFolder, read_pairs
from tidemark.sources.files import glob_path_parts, read_csv
from tidemark.sources.scratch import resolve_output_dir, materialize_with_metrics
from tidemark.sources.stores import AppendOnlyLog
from tidemark.sources.tables import (
    FEATURES,
    TOPIC_KEY,
    read_table,
    read_topic_baselines,
)
from tidemark.streaming.windows import DriftConsumer


def csv_drift_report(
    spark: SparkSession, baseline_csv: str, current_csv: str, out: str | None = None
) -> DataFrame:
    """Test the columns shared by two CSV datasets, save the report, and alert on drift."""
    comparison = _read_csv_comparison(spark, baseline_csv, current_csv)
    return report_on_comparison(
        comparison, resolve_output_dir(spark, out, "csv-report")
    )


def csv_folder_drift_report(
    spark: SparkSession, csv_dir: str, pairs: str, out: str | None = None
) -> DataFrame:
    """Test all columns of arbitrary CSV exports against their baselines; save reports and alerts.

    ``pairs`` is a CSV or Parquet table of ``file_id``, ``baseline_id`` and ``file_name``.
    """
    files = CsvFolder(csv_dir, read_pairs(spark, pairs))
    return report_on_exports(files, resolve_output_dir(spark, out, "export-report"))


def csv_psi_check(
    spark: SparkSession,
    baseline_csv: str,
    current_csv: str,
    buckets: int = DEFAULT_BINS,
) -> DataFrame:
    """Compute PSI and drift status for two CSV datasets' numeric columns, on baseline quantiles."""
    comparison = _read_csv_comparison(spark, baseline_csv, current_csv)
    return psi_checks.check_on_quantiles(
        comparison.baseline, comparison.current, comparison.numeric, buckets=buckets
    )


def kafka_publish(
    spark: SparkSession, data_dir: str, bootstrap_servers: str
) -> DataFrame:
    """Publish the current rows to their models' Kafka topics and return the count per topic."""
    messages = publishing.feature_messages(read_table(spark, data_dir, "current_rows"))
    messages, (total,) = materialize_with_metrics(messages, F.count("*"))
    if (sent := broker.send_to_kafka(messages, bootstrap_servers)) < (total or 0):
        raise OSError(f"Kafka took {sent} of {total} messages")
    return (
        messages.groupBy(*TOPIC_KEY).count().withColumnRenamed("count", "sent_messages")
    )


def kafka_drift_detection(
    spark: SparkSession,
    data_dir: str,
    bootstrap_servers: str,
    topics: str,
    out: str,
    window_size: int = MESSAGE_WINDOW.size,
    check_interval: int = MESSAGE_WINDOW.interval,
    run_seconds: float = 300,
) -> DataFrame:
    """Check the comma-separated Kafka topics against their baselines; return the checks so far."""
    profile = Profile.of(read_topic_baselines(spark, data_dir), FEATURES, TOPIC_KEY)
    consumer = DriftConsumer(
        spark, out, profile, CountWindow(window_size, check_interval)
    )
    consumer.run(
        broker.kafka_stream(spark, bootstrap_servers, topics.split(",")), run_seconds
    )
    return consumer.checks()


def compact_log(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the small files of a stream's Parquet log; return directories that can be expired."""
    if glob_path_parts(spark, folder, "step=*", "*=*"):
        raise ValueError(
            "a partitioned log does not store all its types; use Log.compact"
        )
    log = AppendOnlyLog(spark, folder)
    log.compact(log.read().schema)
    return spark.createDataFrame(
        [(path,) for path in log.superseded()], "superseded string"
    )


def _read_csv_comparison(
    spark: SparkSession, baseline_csv: str, current_csv: str
) -> Comparison:
    return Comparison.of_shared_columns(
        read_csv(spark, baseline_csv), read_csv(spark, current_csv)
    )
