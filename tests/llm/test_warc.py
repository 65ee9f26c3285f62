"""Tests for WARC round trips and capture assembly from hand-written records. All traffic is synthetic."""

import gzip
import hashlib
import random
import zlib
from collections import Counter
from pathlib import Path

from pyspark.sql import functions as F

from tests.llm.support import with_extra_columns, records
from tests.support import assert_rows, at, make_df
from tidemark.llm import queries
from tidemark.llm.captures import assemble_captures
from tidemark.llm.warc import (
    find_archives,
    read_records,
    build_transaction_records,
    write_archives,
    read_manifest,
)

FETCHES_SCHEMA = """
    id long, url string, fetched_at timestamp, request string, response string, payload binary"""
RECORDS_SCHEMA = "record_id string, record_type string, concurrent_to array<string>, refers_to string"
PAGES_SCHEMA = "page_id long, html string, url string, request string"
GET = "GET / HTTP/1.1\r\nHost: a.test\r\n\r\n"
HTTP_GONE_RESPONSE = "HTTP/1.1 410 Gone\r\n\r\n"


def test_round_trip_preserves_fetches(spark, out):
    warc_like_payload = b"\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
    payloads = [b"", bytes(range(256)), warc_like_payload, b"x" * 9_000_000]
    rows = [
        (n, f"http://a.test/é{n}", at(n), GET, HTTP_GONE_RESPONSE, body)
        for n, body in enumerate(payloads)
    ]
    fetches = make_df(
        spark,
        FETCHES_SCHEMA,
        [*rows, {"url": "a\r\nWARC-Type: forged", "fetched_at": at(9)}],
    )
    write_archives(build_transaction_records(fetches).coalesce(1), out, file_bytes=1)
    Path(out, "left-by-a-lost-task.warc.gz").write_bytes(b"\x1f\x8b")
    captures = assemble_captures(read_records(read_manifest(spark, out))).select(
        F.col("metadata.payload").cast("array<string>"),
        "requests.http",
        *[f"response.{name}" for name in ("target_uri", "date", "http", "payload")],
    )
    expected = [
        ([f"id: {n}\r\n"], [GET], url, ts, HTTP_GONE_RESPONSE, body)
        for n, url, ts, _, _, body in rows
    ]
    minimal_capture = (
        [""],
        [],
        "a%0D%0AWARC-Type: forged",
        at(9),
        "HTTP/1.1 200 OK\r\n\r\n",
        b"",
    )
    assert_rows(captures.toDF(*"abcdef"), [*expected, minimal_capture])
    assert_rows(read_manifest(spark, out), [(2,), (3,), (3,), (3,), (3,)], "n_records")


def test_each_record_is_a_separate_gzip_member(spark, out):
    fetches = make_df(
        spark, FETCHES_SCHEMA, [(1, "u", at(0), GET, HTTP_GONE_RESPONSE, b"p")]
    )
    write_archives(build_transaction_records(fetches), out)
    (archive,) = Path(out).glob("*.warc.gz")
    remaining, blocks = archive.read_bytes(), []
    while remaining:
        decompressor = zlib.decompressobj(31)
        header, block = decompressor.decompress(remaining).split(b"\r\n\r\n", 1)
        assert header.startswith(b"WARC/1.1\r\n")
        assert header.endswith(b"Content-Length: %d" % (len(block) - 4))
        assert b"WARC-Date: 2025-03-03T00:00:00Z" in header
        remaining = decompressor.unused_data
        blocks = [*blocks, block.removesuffix(b"\r\n\r\n").decode()]
    assert blocks == [f"{HTTP_GONE_RESPONSE}p", GET, "id: 1\r\n"]


def test_reads_external_archives_up_to_first_corrupt_record(spark, tmp_path):
    record = (
        b"WARC/1.0\r\nwarc-type:resource\r\nWARC-Concurrent-To: <a>\r\n"
        b"WARC-Concurrent-To:\r\n\t<b>\r\nCONTENT-LENGTH: 2\r\n\r\nhi\r\n\r\n"
    )
    # The last three files are deliberately corrupted.
    files = {
        "plain file.warc": record,
        "whole.warc.gz": gzip.compress(record * 2),
        "empty.warc": b"",
        "cut.warc": record + record[:-5],
        "cut.warc.gz": gzip.compress(record) + gzip.compress(record)[:30],
        "junk.warc": b"<html>",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    rows = records(read_records(find_archives(spark, str(tmp_path))))
    valid_records = [
        (r["record_type"], r["concurrent_to"], r["payload"])
        for r in rows
        if not r["error"]
    ]
    assert valid_records == [("resource", ["<a>", "<b>"], b"hi")] * 5
    assert {Path(r["file"]).name for r in rows if r["error"]} == set(list(files)[-3:])


def test_links_records_regardless_of_reference_direction(large_spark):
    rows = [
        ("r1", "response", [], None),
        ("q1", "request", ["r1"], None),
        ("m1", "metadata", ["r1", "q1"], None),
        ("m1", "metadata", ["r1", "q1"], None),
        ("r2", "response", ["q2", "missing"], None),
        ("q2", "request", None, None),
        ("m2", "metadata", ["q2"], None),
        ("m3", "metadata", ["r1", "r2", None], None),
        ("v1", "revisit", None, "r2"),
        ("v1", "revisit", None, "r2"),
        ("v2", "revisit", None, "missing"),
        (None, "resource", None, None),
        ("q3", "request", ["missing"], None),
        (None, None, None, None),
    ]
    records_df = with_extra_columns(
        make_df(large_spark, RECORDS_SCHEMA, rows), "type"
    ).repartition(3)
    captures = assemble_captures(records_df)
    fields = [
        "response",
        "requests",
        "metadata",
        "original.response",
        "original.requests",
    ]
    expected = [
        ("r1", ["q1"], ["m1", "m3"], None, None),
        ("r2", ["q2"], ["m2", "m3"], None, None),
        *[("v1", [], [], "r2", ["q2"])] * 2,
        ("v2", [], [], None, None),
        (None, [], [], None, None),
    ]
    assert_rows(
        captures.select([f"{field}.record_id" for field in fields]).toDF(*"abcde"),
        expected,
    )


def test_large_payloads_are_deduplicated_keeping_highest_id(large_spark):
    large_html, small_html = "é" * 500, "x" * 999
    pages = [(n, large_html) for n in (3, 9, 5, 5, None)] + [
        (1, small_html),
        (2, small_html),
        (4, None),
        (6, ""),
    ]

    def make_expected_row(page_id, html):
        payload = (html or "").encode()
        refers_to = 9 if html == large_html and page_id != 9 else None
        record_type = "revisit" if refers_to else "response"
        return (
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            record_type,
            refers_to,
            0,
        )

    result = queries.archive_round_trip(
        with_extra_columns(make_df(large_spark, PAGES_SCHEMA, pages))
    )
    assert_rows(result, [make_expected_row(*page) for page in pages])


def test_empty_input_returns_no_rows(spark):
    assert queries.archive_round_trip(make_df(spark, PAGES_SCHEMA, [])).collect() == []


def test_assembles_shuffled_transactions_regardless_of_reference_direction(large_spark):
    rng, rows, transactions = random.Random(1), [], {}
    for n in range(200):
        capture_id, request_id, metadata_id = (f"{prefix}{n}" for prefix in "cqm")
        concurrent_to = {capture_id: ["nowhere"], request_id: [], metadata_id: []}
        has_request = rng.random() < 0.8
        has_metadata = rng.random() < 0.6
        request_links = [
            rng.choice([(capture_id, request_id), (request_id, capture_id)])
        ] * has_request
        metadata_link_options = [
            (capture_id, metadata_id),
            (metadata_id, capture_id),
            *[(metadata_id, request_id)] * has_request,
        ]
        for source_id, target_id in (
            request_links + [rng.choice(metadata_link_options)] * has_metadata
        ):
            concurrent_to[source_id].append(target_id)
        original_id = (
            rng.choice([None, "c0", "c0", f"c{rng.randrange(20)}"]) if n >= 20 else None
        )
        rows.append(
            (
                capture_id,
                "revisit" if original_id else "response",
                concurrent_to[capture_id],
                original_id,
            )
        )
        rows += (
            [(request_id, "request", concurrent_to[request_id])]
            * has_request
            * rng.choice([1, 2])
        )
        rows += [(metadata_id, "metadata", concurrent_to[metadata_id])] * has_metadata
        transactions[capture_id] = (
            [request_id] * has_request,
            [metadata_id] * has_metadata,
            original_id,
        )
    shuffled_df = make_df(
        large_spark, RECORDS_SCHEMA, rng.sample(rows, len(rows))
    ).repartition(5)
    expected = [
        (
            capture_id,
            request_ids,
            metadata_ids,
            original_id and transactions[original_id][0],
        )
        for capture_id, (request_ids, metadata_ids, original_id) in transactions.items()
    ]
    fields = ("response", "requests", "metadata", "original.requests")
    assert_rows(
        assemble_captures(shuffled_df),
        expected,
        *(f"{field}.record_id" for field in fields),
    )


def test_revisits_of_one_payload_are_spread_across_partitions(large_spark):
    rows = [
        ("r", "response", [], None),
        *[(f"v{n}", "revisit", [], "r") for n in range(3000)],
    ]
    captures = assemble_captures(make_df(large_spark, RECORDS_SCHEMA, rows))
    result = records(
        captures.selectExpr("spark_partition_id() AS task", "original.response")
    )
    partition_counts = Counter(row["task"] for row in result if row["response"])
    assert partition_counts.total() == 3000
    assert max(partition_counts.values()) < 1000
