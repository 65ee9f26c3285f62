"""Read and write Parquet, JSON and CSV directories with options that round-trip values."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.functions.numeric import nan_to_null

Schema = StructType | str

# Values may contain newlines, so each CSV file is read by a single task and its size must be capped.
CSV_ROWS_PER_FILE = 500_000

# The leading underscore makes Spark's readers skip this directory.
BACKUP_FOLDER = "_replaced"

_SUCCESS_MARKER = "_SUCCESS"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_LISTING_TASKS_PER_CORE = 4
_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_CSV_OPTIONS = {"header": "true", "escape": '"'}
_WRITE_OPTIONS = {
    "parquet": {},
    "json": {**_TIMESTAMP_OPTIONS, "ignoreNullFields": "false"},
    "csv": {
        **_TIMESTAMP_OPTIONS,
        **_CSV_OPTIONS,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "maxRecordsPerFile": str(CSV_ROWS_PER_FILE),
    },
}
_READ_OPTIONS = {
    "parquet": {},
    "json": _TIMESTAMP_OPTIONS,
    # A null sentinel that never occurs in the data distinguishes quoted empty strings from empty fields.
    "csv": {
        **_TIMESTAMP_OPTIONS,
        **_CSV_OPTIONS,
        "multiLine": "true",
        "lineSep": "\n",
        "nullValue": chr(0xFFFF),
    },
}


def write_folder(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> None:
    """Replace the directory's contents with ``df`` and write a ``_SUCCESS`` marker."""
    options = _WRITE_OPTIONS[file_format]
    if file_format == "csv" and len(df.columns) - len(partition_by) == 1:
        # In a single-column CSV, a null becomes a blank line that readers skip. Quote it to keep the row.
        options = options | {"nullValue": '""'}
    move_to_backup(df.sparkSession, path)
    (
        df.write.format(file_format)
        .options(**options)
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        .partitionBy(*partition_by)
        .save(path)
    )


def write_text_files(lines_df: DataFrame, path: str, line_sep: str = "\n") -> None:
    """Write one text file per integer key in the first column, using the lines in the second.

    Each file's lines must be contiguous and ordered within a single partition. Files are written
    to ``<column>=<key>`` in a new directory at ``path``.
    """
    spark, (key_col, text_col) = lines_df.sparkSession, lines_df.columns
    move_to_backup(spark, path)
    scheme, _, local_path = qualify_path(spark, path).partition(":")
    if scheme != "file":
        lines_df.write.partitionBy(key_col).text(path, lineSep=line_sep)
        return

    # On a mounted filesystem, Hadoop spawns processes to set permissions on each file and directory,
    # and the driver then moves them serially. Write directly from each task to avoid that overhead.
    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            zip(*batch.to_pydict().values()) for batch in batches
        )
        line_sep_bytes = line_sep.encode()
        for key, file_rows in groupby(rows, itemgetter(0)):
            partition_dir = Path(
                local_path, f"{key_col}={_NULL_PARTITION if key is None else key}"
            )
            partition_dir.mkdir(parents=True, exist_ok=True)
            temp_path = partition_dir / f".{uuid.uuid4().hex}"
            with temp_path.open("wb") as file:
                file.writelines((line or b"") + line_sep_bytes for _, line in file_rows)
            temp_path.replace(partition_dir / "part-00000.txt")
        yield from ()

    lines_df.select(key_col, F.col(text_col).cast("binary")).mapInArrow(
        write_partition, "nothing int"
    ).collect()
    create_marker_file(spark, f"{path}/{_SUCCESS_MARKER}")


def read_with_bounded_listing(
    spark: SparkSession, read_fn: Callable[[DataFrameReader], DataFrame]
) -> DataFrame:
    """Call ``read_fn`` with file listing parallelism capped at a few tasks per core.

    Spark would otherwise launch a task per path. The cap is session-scoped, so a cloned session is used.
    """
    listing_session = spark.newSession()
    for name, value in spark.conf.getAll.items() - listing_session.conf.getAll.items():
        listing_session.conf.set(name, value)
    listing_session.conf.set(
        _LISTING_PARALLELISM_KEY,
        _LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
    )
    df = read_fn(listing_session.read)
    # A union inherits the session of its left side, which rebinds the result to the caller's session.
    return empty_dataframe(spark, df.schema).union(df)


def read_folder(
    spark: SparkSession,
    paths: str | list[str],
    schema: Schema | None = None,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read data written by :func:`write_folder`."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return (
        reader.format(file_format)
        .options(**_READ_OPTIONS[file_format], **options)
        .load(paths)
    )


def read_csv(spark: SparkSession, path: str, schema: Schema | None = None) -> DataFrame:
    """Read a CSV dataset with a header. Without a schema, an extra pass infers the types."""
    return spark.read.csv(path, schema=schema, header=True, inferSchema=schema is None)


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Replace a CSV directory with ``df``, writing NaN as an empty field, and read it back."""
    double_cols = [name for name, dtype in df.dtypes if dtype == "double"]
    write_folder(
        df.withColumns({name: nan_to_null(name) for name in double_cols}), path, "csv"
    )
    return read_folder(df.sparkSession, path, df.schema, "csv")


def empty_dataframe(spark: SparkSession, schema: Schema) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    row = F.lit(None).cast(as_struct(schema))
    return spark.range(1).select(row.alias("row")).select("row.*").limit(0)


def as_struct(schema: Schema) -> StructType:
    """Return the schema as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the directory has a ``_SUCCESS`` marker from a completed write."""
    filesystem, marker_path = _get_filesystem_and_path(
        spark, f"{path}/{_SUCCESS_MARKER}"
    )
    return filesystem.exists(marker_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.isDirectory(hadoop_path)


def glob_path_parts(spark: SparkSession, path: str, *patterns: str) -> list[list[str]]:
    """Glob under ``path`` with one pattern per level and return each match's relative path components."""
    filesystem, glob_path = _get_filesystem_and_path(spark, "/".join([path, *patterns]))
    matches = filesystem.globStatus(glob_path) or []
    return [
        match.getPath().toString().split("/")[-len(patterns) :] for match in matches
    ]


def list_complete_folders(spark: SparkSession, path: str) -> list[str]:
    """Return the names of the immediate subdirectories that have a ``_SUCCESS`` marker."""
    return [name for name, _ in glob_path_parts(spark, path, "*", _SUCCESS_MARKER)]


def get_folder_size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


def create_marker_file(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not already exist."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    filesystem.createNewFile(hadoop_path)


def move_to_backup(spark: SparkSession, path: str) -> None:
    """Move any existing data at ``path`` into the sibling ``_replaced`` directory.

    Spark's overwrite mode would delete it, regardless of who wrote it, before computing the new rows.
    """
    filesystem, hadoop_path = _get_filesystem_and_path(spark, qualify_path(spark, path))
    if filesystem.exists(hadoop_path):
        backup_name = f"{hadoop_path.getName()}-{uuid.uuid4().hex[:12]}"
        _rename(
            spark,
            path,
            f"{hadoop_path.getParent().toString()}/{BACKUP_FOLDER}/{backup_name}",
        )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify the path with its scheme and host so other libraries resolve it the same way."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def _rename(spark: SparkSession, source: str, target: str) -> None:
    filesystem, target_path = _get_filesystem_and_path(spark, target)
    filesystem.mkdirs(target_path.getParent())
    if not filesystem.rename(_get_filesystem_and_path(spark, source)[1], target_path):
        raise OSError(f"cannot move {source} to {target}")


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path``, which support every scheme Spark can read."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
