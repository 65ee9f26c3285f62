"""Batch jobs for feature messages: publishing, decoding and replaying drift checks from the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.clock import MESSAGE_TIME_FORMAT, format_utc
from tidemark.jobs import publishing
from tidemark.operators import count_windows, messages
from tidemark.operators.count_windows import MESSAGE_WINDOW, CountWindow
from tidemark.operators.joins import spread
from tidemark.operators.messages import ARRIVAL_ORDER, OFFSET_KEY
from tidemark.operators.profiles import Profile
from tidemark.sources.scratch import resolve_output_dir, materialize
from tidemark.sources.tables import (
    FEATURES,
    TOPIC_KEY,
    read_with_inferred_schema,
    read_table,
    read_topic_baselines,
)


def publish_feature_batch(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    key_column: str = "row_id",
) -> DataFrame:
    """Publish the current rows as keyed JSON messages, one topic per model."""
    current = spread(read_table(spark, data_dir, "current_rows"), "row_id")
    output_dir = resolve_output_dir(spark, out, "publish")
    published = publishing.publish(
        publishing.feature_messages(current, key_column), output_dir
    )
    sent_time = format_utc("ts", MESSAGE_TIME_FORMAT).alias("sent_time")
    return published.select("topic", "msg_key", "payload", sent_time)


def publish_partitioned_log(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    key_column: str = "segment",
    partitions: int = 4,
) -> DataFrame:
    """Publish each batch's new rows to a partitioned log, preserving per-key ordering."""
    current = spread(
        read_with_inferred_schema(spark, data_dir, "current_rows"), "row_id"
    )
    output_dir = resolve_output_dir(spark, out, "partitioned-log")
    return publishing.publish_by_key(current, output_dir, key_column, partitions)


def decode_messages(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Decode the message log into a typed table; quarantine payloads that are not JSON objects."""
    return publishing.store_decoded(
        _read_message_log(spark, data_dir), resolve_output_dir(spark, out, "decode")
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the offset lag per consumer group and partition."""
    log = read_table(spark, data_dir, "feature_messages")
    return messages.consumer_lag(log, read_table(spark, data_dir, "consumer_commits"))


def window_drift_backfill(
    spark: SparkSession,
    data_dir: str,
    window_size: int = MESSAGE_WINDOW.size,
    check_interval: int = MESSAGE_WINDOW.interval,
) -> DataFrame:
    """Backfill per-feature drift scores for every sliding-window check over the stored log."""
    return _compute_window_scores(
        spark, data_dir, CountWindow(window_size, check_interval)
    ).drop("ts")


def window_drift(
    spark: SparkSession,
    data_dir: str,
    window_size: int = MESSAGE_WINDOW.size,
    check_interval: int = MESSAGE_WINDOW.interval,
) -> DataFrame:
    """Recompute the streaming consumer's drift checks from the stored log in one batch."""
    scores = _compute_window_scores(
        spark, data_dir, CountWindow(window_size, check_interval)
    )
    return count_windows.window_checks(scores, TOPIC_KEY)


def window_drift_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic's drift episodes with their start time, peak PSI and recovery time."""
    return count_windows.drift_episodes(
        window_drift(spark, data_dir), TOPIC_KEY, MESSAGE_WINDOW
    )


def _read_message_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "feature_messages"), *OFFSET_KEY)


def _compute_window_scores(
    spark: SparkSession, data_dir: str, window: CountWindow
) -> DataFrame:
    profile = Profile.of(read_topic_baselines(spark, data_dir), FEATURES, TOPIC_KEY)
    decoded = messages.decode_messages(_read_message_log(spark, data_dir)).where(
        "accepted"
    )
    # The sort reads its input twice, so materialize to avoid repeating the expensive parsing.
    accepted = materialize(decoded.select(*TOPIC_KEY, *ARRIVAL_ORDER, *FEATURES))
    return count_windows.window_scores(accepted, ARRIVAL_ORDER, profile, window)
