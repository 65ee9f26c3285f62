"""Publish feature rows as messages, and decode messages into stored feature rows."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.clock import utc_midnight
from tidemark.operators.messages import (
    PARTITION_KEY,
    OFFSET_KEY,
    decode_messages,
    encode_messages,
    log_ends,
)
from tidemark.operators.ordering import number_rows
from tidemark.operators.prepare import feature_columns
from tidemark.sources.actions import together
from tidemark.sources.scratch import materialize
from tidemark.sources.stores import AppendOnlyLog, SnapshotTable
from tidemark.sources.tables import FEATURES

logger = logging.getLogger(__name__)


def feature_messages(
    current: DataFrame,
    key_column: str = "row_id",
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Encode each row as a message on its model's topic, using the batch date if ``ts`` is null."""
    fields = [*feature_columns(current), "segment", "target"]
    event_time = F.coalesce("ts", utc_midnight("batch_date"))
    return encode_messages(
        current,
        fields,
        "model_name",
        "row_id",
        key_column,
        event_time,
        passthrough_columns,
    )


def open_message_log(spark: SparkSession, folder: str) -> AppendOnlyLog:
    """Open the ``messages`` log, which emulates the message broker."""
    return AppendOnlyLog(spark, f"{folder}/messages")


def publish(messages: DataFrame, folder: str) -> DataFrame:
    """Append messages to the message log and return the stored rows.

    The attempted and sent counts are written to the ``publish_reports`` log.
    """
    spark = messages.sparkSession
    message_log = open_message_log(spark, folder)
    step = message_log.next_step()
    message_log.write(messages, step)
    sent_messages = message_log.read_step(step, messages.schema)
    attempted_count = messages.agg(F.count("*")).scalar()
    report = materialize(
        sent_messages.agg(F.count("*").alias("sent")).withColumn(
            "attempted", attempted_count
        )
    )
    AppendOnlyLog(spark, f"{folder}/publish_reports", "json").write(report, step)
    logger.info("sent %d of %d messages", *report.first())
    return sent_messages


def publish_by_key(
    current: DataFrame, folder: str, key_column: str, num_partitions: int
) -> DataFrame:
    """Append unpublished rows to the partitioned ``messages`` log and return the full log.

    Messages are hash-partitioned by key, or by ``row_id`` if the key is null. If ``key_column`` is
    missing, ``row_id`` is the key. Offsets continue from each partition's end offset, ordered by
    batch date and row ID. Attempted and sent counts per batch go to ``publish_reports``.
    """
    spark = current.sparkSession
    message_log = AppendOnlyLog(
        spark, f"{folder}/messages", partition_by=("batch_date",)
    )
    unpublished_df = message_log.surplus(current, ["row_id"])
    partition_hash = F.expr("if(msg_key IS NULL, xxhash64(row_id), xxhash64(msg_key))")
    messages = (
        feature_messages(
            unpublished_df,
            key_column if key_column in current.columns else "row_id",
            ["row_id", "batch_date"],
        )
        .withColumn("partition_id", F.pmod(partition_hash, num_partitions))
        .drop("ts")
    )
    end_offsets = log_ends(message_log.read(messages.schema)).withColumnRenamed(
        "end_offset", "group_size"
    )
    numbered_messages = number_rows(
        messages, PARTITION_KEY, ["batch_date", "row_id"], end_offsets
    )
    step = message_log.next_step()
    message_log.write(
        numbered_messages.withColumn("msg_offset", F.expr("row_no - 1")).select(
            messages.columns
        )
    )
    attempted_counts = current.groupBy("batch_date").agg(
        F.count("*").alias("attempted")
    )
    sent_messages = message_log.read_step(step, messages.schema)
    sent_counts = sent_messages.groupBy("batch_date").agg(F.count("*").alias("sent"))
    report = attempted_counts.join(sent_counts, "batch_date", "left").fillna(0)
    AppendOnlyLog(spark, f"{folder}/publish_reports", "json").write(report, step)
    return message_log.read(messages.schema)


def store_decoded(messages: DataFrame, folder: str) -> DataFrame:
    """Decode and return all messages, writing the accepted ones to the ``decoded`` table.

    Rejected messages go to the ``quarantine`` table with their raw payload.
    """
    spark = messages.sparkSession
    value_columns = [*FEATURES, "target", "event_time"]
    rejected_payload_sql = "if(accepted, NULL, payload) AS payload"
    decoded_df = materialize(
        decode_messages(messages).selectExpr(
            *OFFSET_KEY, "accepted", *value_columns, rejected_payload_sql
        )
    )
    accepted_df = decoded_df.where("accepted").select(*OFFSET_KEY, *value_columns)
    rejected_df = decoded_df.where("NOT accepted").select(*OFFSET_KEY, "payload")
    together(
        spark,
        lambda: SnapshotTable(spark, f"{folder}/decoded").write(accepted_df),
        lambda: SnapshotTable(spark, f"{folder}/quarantine").write(rejected_df),
    )
    return decoded_df.drop("payload")
