"""Assemble WARC records into one nested row per capture.

A *capture* is a response, revisit or resource record. Crawlers link requests and metadata to it via
``WARC-Concurrent-To``, but the link direction varies by crawler, and some link metadata to the
request instead. Records may appear in any order and in any file, so they are joined by ID.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.frames import stage_to_parquet
from tidemark.operators.joins import Lookup
from tidemark.sources.scratch import materialize

CAPTURE_TYPES = ("response", "revisit", "resource")


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return the ``response``, ``requests``, ``metadata`` and ``original`` of each capture.

    The input requires ``record_id``, ``record_type``, ``concurrent_to`` and ``refers_to``. Records
    are nested with all their columns, so prune unneeded columns first. ``requests`` and
    ``metadata`` are arrays sorted by ID. ``original`` holds the same three fields for the capture
    that a revisit refers to; it is null for non-revisits or if the referenced capture is missing.

    Orphan records and dangling references are dropped. Null IDs and links never match. A duplicated
    capture produces two rows; all other records are deduplicated. A record referenced by many
    captures is nested in each, using joins that Spark can split, and revisits of a common payload
    are distributed across tasks. All records of a capture must fit in a single row. Empty input
    produces empty output.
    """
    records = stage_to_parquet(
        records.select(
            F.col("record_id").alias("id"),
            F.col("record_type").alias("type"),
            F.col("concurrent_to").alias("names"),
            "refers_to",
            F.struct("*").alias("record"),
        ),
        "captures",
    )
    captures = records.where(F.col("type").isin(*CAPTURE_TYPES))
    linked_records = _get_capture_members(records).join(
        records.where("type IN ('request', 'metadata')"), "id"
    )
    transactions = linked_records.groupBy(F.col("capture").alias("id")).agg(
        _collect_records("request").alias("requests"),
        _collect_records("metadata").alias("metadata"),
    )
    transactions = materialize(transactions)

    def join_transactions(captures_df: DataFrame, *extra_columns: str) -> DataFrame:
        record_arrays = [
            F.coalesce(name, F.array()).alias(name) for name in ("requests", "metadata")
        ]
        joined_df = captures_df.join(transactions, "id", "left")
        return joined_df.select(
            F.col("record").alias("response"), *record_arrays, *extra_columns
        )

    is_linked_revisit = F.expr("type = 'revisit' AND refers_to IS NOT NULL")
    revisits = captures.where(is_linked_revisit)
    referenced_ids = revisits.select(F.col("refers_to").alias("id")).distinct()
    originals = captures.where("type != 'revisit'").join(
        referenced_ids, "id", "left_semi"
    )
    originals = join_transactions(originals.dropDuplicates(["id"])).select(
        F.col("response.record_id").alias("refers_to"), F.struct("*").alias("original")
    )
    resolved_revisits = (
        Lookup.of(originals, ["refers_to"])
        .onto(join_transactions(revisits, "id", "refers_to"), like=revisits)
        .drop("id", "refers_to")
    )
    return join_transactions(captures.where(~is_linked_revisit)).unionByName(
        resolved_revisits, allowMissingColumns=True
    )


def _collect_records(record_type: str) -> Column:
    """Build an aggregate that collects the distinct records of one type, sorted by ID."""
    matching_records = F.collect_set(
        F.when(F.col("type") == record_type, F.struct("id", "record"))
    )
    return F.array_distinct(F.sort_array(matching_records))["record"]


def _get_capture_members(records: DataFrame) -> DataFrame:
    """Return the ``id`` of each record linked to a ``capture``, directly or via its request."""
    links = records.select("id", "type", F.explode("names").alias("named"))
    is_capture = F.col("type").isin(*CAPTURE_TYPES)
    direct_links = links.select(
        F.when(is_capture, F.col("id")).otherwise(F.col("named")).alias("capture"),
        F.when(is_capture, F.col("named")).otherwise(F.col("id")).alias("id"),
        "type",
    )
    request_links = (
        direct_links.where("type != 'metadata'")
        .selectExpr("capture", "id AS named")
        .distinct()
    )
    indirect_links = links.where("type = 'metadata'").join(request_links, "named")
    return (
        direct_links.select("capture", "id")
        .union(indirect_links.select("capture", "id"))
        .distinct()
    )
