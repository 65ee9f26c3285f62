"""Encode and decode feature rows as JSON messages, and compute consumer lag."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.clock import MESSAGE_TIME_FORMAT, floor_time, format_utc
from tidemark.functions.numeric import finite_or_null
from tidemark.operators.joins import Lookup
from tidemark.sources.tables import FEATURES

PARTITION_KEY = ("topic", "partition_id")
OFFSET_KEY = (*PARTITION_KEY, "msg_offset")
ARRIVAL_ORDER = ("ts", "partition_id", "msg_offset")

_LAG_BLOCK_SECONDS = 600
_BARE_LITERAL_PATTERN = r"(?<=[:,\[\s])(?:null|NaN|-?Infinity)"
# Matches the opening quote of a value that could be mistaken for a number or a "_"-prefixed string.
_AMBIGUOUS_STRING_PATTERN = r'(:\s*")(?=[-0-9\\_])'
_ISO_TIMESTAMP_PATTERN = (
    r"\A_(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
)


def json_payload(*fields: Column | str) -> Column:
    """Serialize fields to a JSON object, keeping nulls since consumers read a missing key as 0."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def encode_messages(
    df: DataFrame,
    fields: Sequence[str],
    topic_col: str,
    offset_col: str,
    key_col: str,
    timestamp: Column,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Encode each row as a message whose payload holds ``fields`` and the producer ``timestamp``.

    ``offset_col`` holds the message's offset in the topic. ``key_col`` is cast to a string to form
    the message key, with an empty string becoming null. JSON does not support NaN or infinity, so
    those are encoded as null.
    """
    dtypes = dict(df.dtypes)
    values = [
        finite_or_null(name).alias(name) if dtypes[name] == "double" else name
        for name in fields
    ]
    return df.select(
        F.col(topic_col).alias("topic"),
        F.lit(0).cast("bigint").alias("partition_id"),
        F.col(offset_col).alias("msg_offset"),
        timestamp.alias("ts"),
        F.nullif(F.col(key_col).cast("string"), F.lit("")).alias("msg_key"),
        json_payload(
            *values, format_utc(timestamp, MESSAGE_TIME_FORMAT).alias("timestamp")
        ).alias("payload"),
        *passthrough_cols,
    )


def decode_messages(
    messages: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Decode JSON payloads, adding ``accepted``, the features, ``target`` and ``event_time``.

    Supports batch and streaming input. A message is accepted if its payload is exactly one JSON
    object. A missing feature or target defaults to 0, and a missing timestamp to the broker's.
    Invalid values are null, as are all values of a rejected message. For duplicate JSON keys, the
    last value is used.
    """
    # Parsing values as strings makes null indistinguishable from a missing key, and "1" from 1.
    # To tell them apart, replace bare null, NaN and Infinity with true, which is equally invalid,
    # and prefix ambiguous strings with "_".
    payload = F.col("payload")
    has_literal = (
        payload.contains("null")
        | payload.contains("NaN")
        | payload.contains("Infinity")
    )
    normalized = F.when(
        has_literal, F.regexp_replace(payload, _BARE_LITERAL_PATTERN, "true")
    ).otherwise(payload)
    escaped = F.regexp_replace(normalized, _AMBIGUOUS_STRING_PATTERN, "$1_")
    # Spark's parser ignores anything after the first value. Append a sentinel that the payload
    # cannot predict: it is the second array element only if the payload is exactly one value.
    sentinel = F.xxhash64("payload")
    wrapped = F.concat(
        F.lit("["), escaped, F.lit(',{"_seal":'), sentinel.cast("string"), F.lit("}]")
    )
    fields_ddl = ", ".join(
        f"`{name}`: string" for name in (*features, "target", "timestamp", "_seal")
    )
    options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    parsed = F.from_json(wrapped, f"array<struct<{fields_ddl}>>", options)
    is_accepted = F.expr(
        """size(_parsed) = 2 AND get(_parsed, 0) IS NOT NULL
        AND try_cast(get(_parsed, 1)._seal AS bigint) = xxhash64(payload)"""
    ).eqNullSafe(True)
    # The explode blocks predicate pushdown, so downstream filters do not re-parse the payload.
    parsed_df = (
        messages.withColumn("_parsed", F.explode(F.array(parsed)))
        .withColumn("accepted", is_accepted)
        .withColumn("_body", F.expr("if(accepted, get(_parsed, 0), NULL)"))
    )
    typed_df = parsed_df.selectExpr(
        "*",
        *[
            f"""CASE WHEN NOT accepted THEN NULL WHEN _body.`{name}` IS NULL THEN 0D
            WHEN contains('-0123456789', left(_body.`{name}`, 1))
            THEN try_cast(_body.`{name}` AS double) END AS `{name}`"""
            for name in (*features, "target")
        ],
        "_body.timestamp AS _time",
    )
    event_time = F.when(F.expr("accepted AND _time IS NULL"), F.col("ts")).when(
        F.col("_time").rlike(_ISO_TIMESTAMP_PATTERN),
        F.expr("try_cast(substr(_time, 2) || 'Z' AS timestamp)"),
    )
    return typed_df.select(
        *messages.columns,
        "accepted",
        *[finite_or_null(name).alias(name) for name in features],
        F.expr("int(if(target IN (0, 1), target, NULL)) AS target"),
        event_time.alias("event_time"),
    )


def prediction_inputs(
    predictions: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Flatten the ``features`` map into columns. As in messages, missing features default to 0."""
    expr_template = (
        "if(map_contains_key(features, '{0}'), features['{0}'], 0D) AS `{0}`"
    )
    return predictions.selectExpr("*", *map(expr_template.format, features)).drop(
        "features"
    )


def consumer_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute each consumer group's lag on every partition of the topics it has committed to.

    The latest commit is used, even if it rewinds the offset. Partitions without a commit fall back
    to their earliest offset.
    """
    offset_ranges = messages.groupBy("topic", "partition_id").agg(
        F.min("msg_offset").alias("first_offset"),
        (F.max("msg_offset") + 1).alias("end_offset"),
    )
    committed_offsets = commits.groupBy("group_id", "topic", "partition_id").agg(
        F.expr("max(struct(committed_at, next_offset)).next_offset AS committed")
    )
    subscriptions = commits.select("group_id", "topic").distinct()
    return (
        Lookup.of(subscriptions, ["topic"])
        .onto(offset_ranges, "inner")
        .join(committed_offsets, ["group_id", "topic", "partition_id"], "left")
        .withColumn("next_offset", F.coalesce("committed", "first_offset"))
        .withColumn("lag", F.expr("end_offset - next_offset"))
        .select("group_id", "topic", "partition_id", "end_offset", "next_offset", "lag")
    )


def log_ends(messages: DataFrame) -> DataFrame:
    """Return each partition's ``end_offset``: the offset of its last message plus one."""
    return messages.groupBy(*PARTITION_KEY).agg(
        (F.max("msg_offset") + 1).alias("end_offset")
    )


def reader_lag(consumed: DataFrame, end_offsets: DataFrame) -> DataFrame:
    """Compute a consumer's lag on each partition it has consumed from."""
    positions = log_ends(consumed).withColumnRenamed("end_offset", "next_offset")
    return (
        positions.join(end_offsets, list(PARTITION_KEY), "left")
        .withColumn("end_offset", F.greatest("end_offset", "next_offset"))
        .withColumn("lag", F.expr("end_offset - next_offset"))
    )


def lag_at_commits(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute the lag as of each commit's ``ts``, omitting commits made before any message.

    If a group has several commits at the same time, the highest offset is used. The log end offset
    is a running maximum, computed in time buckets to spread a hot partition across tasks.
    """
    message_offsets = messages.groupBy(*PARTITION_KEY, "ts").agg(
        F.max("msg_offset").alias("offset")
    )
    committed_offsets = commits.groupBy("group_id", *PARTITION_KEY, "ts").agg(
        F.max("next_offset").alias("next")
    )
    events = message_offsets.unionByName(committed_offsets, allowMissingColumns=True)
    events = events.withColumn("block", floor_time("ts", _LAG_BLOCK_SECONDS))
    bucket_keys = [*PARTITION_KEY, "block"]
    partition_window = Window.partitionBy(*PARTITION_KEY).orderBy("block")
    preceding_max = F.max(F.max("offset")).over(
        partition_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_running_max = F.max("offset").over(
        Window.partitionBy(*bucket_keys).orderBy("ts")
    )
    return (
        events.join(
            events.groupBy(*bucket_keys).agg(preceding_max.alias("carried")),
            bucket_keys,
        )
        .withColumn("end_offset", F.greatest("carried", bucket_running_max) + 1)
        .where("group_id IS NOT NULL AND end_offset IS NOT NULL")
        .selectExpr(
            "group_id",
            *PARTITION_KEY,
            "ts AS committed_at",
            "end_offset",
            "next AS next_offset",
            "end_offset - next AS lag",
        )
    )
