"""Reader and writer for WARC archives (ISO 28500), with one gzip member per record.

Record headers are built and parsed in Spark. Tasks stream the files through Arrow filesystems, so
archives must be on storage that Arrow can access: a shared mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

import gzip
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tidemark.functions.clock import format_utc
from tidemark.llm.frames import limit_arrow_batch_size, named
from tidemark.llm.words import encode_utf8
from tidemark.operators.joins import Lookup
from tidemark.sources.files import qualify_path
from tidemark.sources.scratch import materialize_with_metrics

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "_manifest"

_DATE_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"
_CRLF = "\r\n"
_HEADER_TERMINATOR = b"\r\n\r\n"
_BATCH_BYTES = 8 << 20
_MAX_HEADER_BYTES = 16 << 20
_GZIP_WINDOW = 31
_CONTENT_LENGTH = re.compile(rb"\ncontent-length:[ \t]*(\d{1,18})\s", re.IGNORECASE)
_HTTP_CONTENT_TYPE = re.compile(
    rb"\ncontent-type:[ \t]*application/http", re.IGNORECASE
)
_RAW_RECORD_SCHEMA = pa.schema(
    {
        "file": "string",
        "head": "binary",
        "http": "binary",
        "payload": "binary",
        "error": "string",
    }
)


def build_transaction_records(
    fetches: DataFrame, min_revisit_bytes: int = 1000
) -> DataFrame:
    """Build the ``records`` of each fetch: a response or revisit, a request and a metadata record.

    The input columns are ``id``, ``url``, ``fetched_at``, the HTTP ``request`` and ``response``
    headers through their terminating blank line, and ``payload``. The metadata record stores the
    id. Payloads of at least ``min_revisit_bytes`` are deduplicated: the fetch with the highest id
    stores the payload, and the others get revisit records that refer to it. Record ids are derived
    from the id, URL and payload.

    A null payload defaults to empty, a null URL to ``about:blank``, a null timestamp to the write
    time and a null response to a plain 200. A null request produces no record, and a null id sorts
    lowest. Duplicate rows are stored again with the same record ids; other ties on id are broken
    by record id. Payloads are never truncated. Other columns are ignored, and empty input yields
    empty output.
    """
    df = fetches.select(
        "id",
        _escape_header_value(F.coalesce("url", F.lit("about:blank"))).alias("url"),
        format_utc(F.coalesce("fetched_at", F.current_timestamp()), _DATE_FORMAT).alias(
            "date"
        ),
        "request",
        F.coalesce("response", F.lit(f"HTTP/1.1 200 OK{_CRLF * 2}")).alias("response"),
        F.coalesce(F.col("payload").cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumn("digest", F.sha1("payload"))
    df = df.withColumn("name", F.md5(F.to_json(F.struct("id", "url", "digest"))))
    originals = (
        df.where(F.length("payload") >= min_revisit_bytes)
        .select("digest", F.struct("id", "name", "url").alias("original"))
        .groupBy("digest")
        .agg(F.count("*").alias("copies"), F.max("original").alias("original"))
    )
    df = Lookup.of(originals.where("copies > 1"), ["digest"]).onto(df)

    is_revisit = F.col("original.name") != F.col("name")
    http_type_prefix = "application/http; msgtype="
    capture_id = _record_id("name", 0)
    capture = _serialize_record(
        F.when(is_revisit, "revisit").otherwise("response"),
        capture_id,
        f"{http_type_prefix}response",
        F.concat(
            encode_utf8("response"),
            F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")),
        ),
        {
            "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
            "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
            "WARC-Refers-To": F.when(is_revisit, _record_id("original.name", 0)),
            "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("original.url")),
        },
    )
    concurrent_to = {"WARC-Concurrent-To": capture_id}
    request = _serialize_record(
        "request",
        _record_id("name", 1),
        f"{http_type_prefix}request",
        encode_utf8("request"),
        concurrent_to,
    )
    metadata_block = encode_utf8(
        F.concat(
            F.lit("id: "),
            _escape_header_value(F.col("id").cast("string")),
            F.lit(_CRLF),
        )
    )
    metadata = _serialize_record(
        "metadata",
        _record_id("name", 2),
        "application/warc-fields",
        metadata_block,
        concurrent_to,
    )
    records = F.array(capture, F.when(F.isnotnull("request"), request), metadata)
    return df.select(records.alias("records"))


def write_archives(
    transactions: DataFrame, folder: str, file_bytes: int = 256 << 20, level: int = 1
) -> DataFrame:
    """Write files of about ``file_bytes`` to a new folder, keeping each row's ``records`` together.

    Returns a manifest with the ``path``, ``n_records`` and ``n_bytes`` of each file, which is also
    saved in the folder. Only the files it lists are valid: failed tasks may leave orphan files.
    """
    spark = transactions.sparkSession
    limit_arrow_batch_size(spark)
    write_partition = partial(
        _write_files, folder=qualify_path(spark, folder), limit=file_bytes, level=level
    )
    manifest_df = transactions.select("records").mapInArrow(
        write_partition, "path string, n_records long, n_bytes long"
    )
    manifest_df.write.parquet(f"{folder}/{MANIFEST}")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest that :func:`write_archives` saved in a folder."""
    return spark.read.parquet(f"{folder}/{MANIFEST}")


def find_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path`` of every archive in a folder written by another tool."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    return (
        reader.option("pathGlobFilter", "*.{warc,warc.gz}").load(folder).select("path")
    )


def read_records(archives: DataFrame, path_col: str = "path") -> DataFrame:
    """Read all records from plain or gzipped archives, streaming each file in a single task.

    ``headers`` holds all named fields with lowercased names; the common ones are also columns.
    ``http`` holds the HTTP message headers, and ``payload`` the rest of the block, undecoded.
    A corrupt file yields the records read so far, followed by one row with only an ``error``.
    """
    paths, (n_files,) = materialize_with_metrics(
        archives.select(named(path_col)).dropna(), F.count("*")
    )
    raw_df = paths.repartition(n_files or 1).mapInArrow(
        _read_files, from_arrow_schema(_RAW_RECORD_SCHEMA)
    )
    unfolded_header = F.regexp_replace(F.col("head").cast("string"), r"\r\n[ \t]+", " ")
    lines = F.split(F.make_valid_utf8(unfolded_header), _CRLF)
    fields = F.transform(
        F.filter(lines, lambda line: line.contains(":")),
        lambda line: F.struct(
            F.lower(F.substring_index(line, ":", 1)).alias("name"),
            F.trim(F.substr(line, F.instr(line, ":") + 1)).alias("value"),
        ),
    )

    def get_header_values(name: str) -> Column:
        return F.filter("headers", lambda field: field["name"] == f"warc-{name}")[
            "value"
        ]

    return raw_df.withColumn("headers", fields).select(
        "file",
        F.get(get_header_values("type"), 0).alias("record_type"),
        *[
            F.get(get_header_values(name), 0).alias(name.replace("-", "_"))
            for name in ("record-id", "target-uri", "payload-digest", "refers-to")
        ],
        F.try_to_timestamp(F.get(get_header_values("date"), 0)).alias("date"),
        get_header_values("concurrent-to").alias("concurrent_to"),
        "headers",
        F.make_valid_utf8(F.col("http").cast("string")).alias("http"),
        "payload",
        "error",
    )


def _escape_header_value(text: Column) -> Column:
    """Percent-encode CR and LF to prevent header injection."""
    return F.replace(
        F.replace(text, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )


def _record_id(hash_col: str, record_index: int) -> Column:
    """Build a version 8 UUID from a transaction's hex hash and the record's index within it."""
    uuid_template = rf"<urn:uuid:$1-$2-8$3-8{record_index}$4-$5>"
    return F.regexp_replace(
        hash_col, r"(.{8})(.{4})(.{3})(.{2})(.{12}).*", uuid_template
    )


def _serialize_record(
    record_type: Column | str,
    record_id: Column,
    content_type: str,
    block: Column,
    extra_fields: dict[str, Column],
) -> Column:
    """Serialize a record to bytes, omitting header fields whose value is null."""
    fields = {
        "WARC-Type": F.lit(record_type),
        "WARC-Record-ID": record_id,
        "WARC-Date": F.col("date"),
        "WARC-Target-URI": F.col("url"),
        **extra_fields,
        "Content-Type": F.lit(content_type),
        "Content-Length": F.length(block).cast("string"),
    }
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()]
    header = F.concat_ws(_CRLF, F.lit("WARC/1.1"), *lines).cast("binary")
    return F.concat(header, F.lit(_HEADER_TERMINATOR), block, F.lit(_HEADER_TERMINATOR))


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe=":/@"))


def _write_files(
    batches: Iterator[pa.RecordBatch], folder: str, limit: int, level: int
) -> Iterator[pa.RecordBatch]:
    filesystem, directory = _resolve_filesystem(folder)
    transactions = (row.as_py() for batch in batches for row in batch["records"])
    for first_transaction in transactions:
        filename, n_records = f"{uuid.uuid4()}.warc.gz", 0
        filesystem.create_dir(directory)
        with filesystem.open_output_stream(
            f"{directory}/{filename}", None, _BATCH_BYTES
        ) as archive:
            for records in chain([first_transaction], transactions):
                for record in filter(None, records or []):
                    archive.write(zlib.compress(record, level, _GZIP_WINDOW))
                    n_records += 1
                if (n_bytes := archive.tell()) >= limit:
                    break
        manifest_entry = {
            "path": f"{folder}/{filename}",
            "n_records": n_records,
            "n_bytes": n_bytes,
        }
        yield pa.RecordBatch.from_pylist([manifest_entry])


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    for uri in (uri for batch in batches for uri in batch[0].to_pylist()):
        for record in _read_file(uri):
            rows.append({"file": uri, **record})
            n_bytes += sum(map(len, record.values()))
            if n_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RAW_RECORD_SCHEMA)
                rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RAW_RECORD_SCHEMA)


def _read_file(uri: str) -> Iterator[dict]:
    filesystem, path = _resolve_filesystem(uri)
    with io.BufferedReader(
        filesystem.open_input_stream(path, None), 1 << 20
    ) as raw_stream:
        stream = (
            gzip.open(raw_stream)
            if raw_stream.peek(2).startswith(b"\x1f\x8b")
            else raw_stream
        )
        try:
            while header := _read_header(stream):
                yield _read_block(stream, header)
        except (ValueError, EOFError, zlib.error, gzip.BadGzipFile) as exc:
            yield {"error": str(exc)}


def _read_header(stream: io.BufferedIOBase) -> bytes:
    header = bytearray()
    while (line := stream.readline(_MAX_HEADER_BYTES)).strip() or line and not header:
        header += line.lstrip(b"\r\n")
        if (
            header
            and not header.startswith(b"WARC/")
            or len(header) > _MAX_HEADER_BYTES
        ):
            raise ValueError("no WARC header where a record must start")
    return bytes(header)


def _read_block(stream: io.BufferedIOBase, header: bytes) -> dict:
    if not (length_match := _CONTENT_LENGTH.search(header)):
        raise ValueError("a record has no length")
    # Read in chunks so that a corrupt Content-Length cannot allocate more than the file contains.
    chunks, remaining_bytes = [], int(length_match[1])
    while remaining_bytes and (
        chunk := stream.read(min(remaining_bytes, _BATCH_BYTES))
    ):
        chunks.append(chunk)
        remaining_bytes -= len(chunk)
    if remaining_bytes:
        raise EOFError("the file ends inside a record")
    if not _HTTP_CONTENT_TYPE.search(header):
        return {"head": header, "payload": b"".join(chunks)}
    http_header, terminator, payload = b"".join(chunks).partition(_HEADER_TERMINATOR)
    return {"head": header, "http": http_header + terminator, "payload": payload}
