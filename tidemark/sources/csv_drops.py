"""Sources for directories of CSV feature files, where each file has its own header.

Spark's CSV reader assumes one header for all files and provides no line numbers, so the files are
read as text. Large files are read in parallel splits, and line numbers are reconstructed afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.csv_cells import plain_cells, quoted_cells, strip_trailing_cr
from tidemark.operators.csv_records import assemble_records
from tidemark.operators.joins import Lookup, shuffle_partitions
from tidemark.operators.ordering import number_presorted_rows
from tidemark.sources.files import (
    qualify_path,
    read_csv,
    read_with_bounded_listing,
    write_text_files,
)
from tidemark.sources.scratch import materialize_with_metrics
from tidemark.sources.stores import AppendOnlyLog
from tidemark.sources.tables import read_table

MANIFEST = (
    "file_id bigint, baseline_id bigint, model_name string, delivered_at timestamp"
)

_BYTE_ORDER_MARK = chr(0xFEFF)


class CsvFolder:
    """Externally written CSV files listed in a file-to-baseline pairs table. Fields may be quoted."""

    cells = staticmethod(quoted_cells)

    def __init__(self, path: str, pairs: DataFrame) -> None:
        """Match ``pairs`` (``file_id``, ``baseline_id``, ``file_name``) to the files under ``path``.

        Raises an error if the directory is unreadable or contains none of the listed files.
        """
        self.spark = pairs.sparkSession
        listing_df = list_files(self.spark, path)
        found_df = listing_df.select(
            "path", F.xxhash64("length", "modificationTime").alias("revision")
        )
        expected_df = pairs.select(
            *[F.col(name).cast("bigint") for name in ("file_id", "baseline_id")],
            F.concat(F.lit(f"{qualify_path(self.spark, path)}/"), "file_name").alias(
                "path"
            ),
        )
        self._files, (n_expected, n_found) = materialize_with_metrics(
            expected_df.join(found_df, "path", "left"),
            F.count("*"),
            F.count("revision"),
        )
        if n_expected and not n_found:
            raise FileNotFoundError(
                f"none of the {n_expected} paired files is in {path}"
            )

    def manifest(self) -> DataFrame:
        """Return one row per listed file. ``revision`` tracks changes and is null if missing or empty."""
        return self._files.drop("path")

    def lines(self, only: DataFrame | None = None) -> DataFrame:
        """Return ``file_id, line_no, line`` for all files, or for the manifest rows in ``only``.

        Each ``line`` is a complete CSV record, including newlines within quoted fields, unless
        ``problem`` is set.
        """
        files_df = self._files.where("revision IS NOT NULL").select("file_id", "path")
        files_df = (
            files_df if only is None else files_df.join(only, "file_id", "left_semi")
        )
        # Collecting is safe: Spark holds the input file list on the driver anyway.
        paths = [path for (path,) in files_df.select("path").distinct().collect()]
        path = F.expr("url_decode(replace(_metadata.file_path, '+', '%2B'))")
        records_df = assemble_records(_split_lines(self.spark, paths, F.xxhash64(path)))
        file_id_lookup = Lookup.of(
            files_df.select("file_id", F.xxhash64("path").alias("file")), ["file"]
        )
        return file_id_lookup.onto(records_df).select(
            "file_id", "line_no", "line", "problem"
        )


class LandingZone:
    """A landing zone for immutable files that arrive in numbered deliveries.

    Each file is stored as plain CSV under ``files/delivery=<n>/file_id=<id>/``, with quotes treated
    as literal text. Step ``n`` of the ``manifest`` log lists that delivery's files and commits it.
    """

    cells = staticmethod(plain_cells)

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._manifest = AppendOnlyLog(spark, f"{path}/manifest")

    def deliver(self, files_df: DataFrame) -> None:
        """Write the files not yet delivered, given their manifest columns and ``content``."""
        new_files_df = self._manifest.unseen(files_df, ["file_id"])
        delivery = self._manifest.next_step()
        if delivery > 0 and new_files_df.isEmpty():
            return
        # The reader strips one byte order mark (BOM) and the writer appends a line separator.
        # Doubling the BOM and using CRLF as the separator lets every line round-trip exactly.
        has_bom = F.col("content").startswith(_BYTE_ORDER_MARK)
        text = F.concat(F.when(has_bom, _BYTE_ORDER_MARK).otherwise(""), "content")
        text_df = new_files_df.where("content <> ''").select(
            "file_id", text.alias("text")
        )
        # Creating the files costs more than shuffling their text, so spread them evenly across tasks.
        text_df = text_df.repartition(shuffle_partitions(self.spark), "file_id")
        write_text_files(
            text_df.sortWithinPartitions("file_id"), self._folder(delivery), "\r\n"
        )
        metadata_cols = {
            "revision": F.lit(delivery),
            "has_content": F.expr("content <> ''"),
        }
        self._manifest.write(
            new_files_df.withColumns(metadata_cols).drop("content"), delivery
        )

    def deliveries(self) -> list[int]:
        """Return the committed delivery numbers."""
        return self._manifest.steps()

    def manifest(self) -> DataFrame:
        """Return one row per delivered file, even if empty. ``revision`` is its delivery number."""
        return self._manifest.read(f"{MANIFEST}, revision int, has_content boolean")

    def lines(self, only: DataFrame | None = None) -> DataFrame:
        """Return ``file_id, line_no, line`` for all files, or for the manifest rows in ``only``."""
        if only is None:
            return self.delivered_lines(self.deliveries())
        files = only.where("has_content").select("revision", "file_id").collect()
        return self._lines(
            [
                f"{self._folder(delivery)}/file_id={file_id}"
                for delivery, file_id in files
            ]
        )

    def delivered_lines(self, deliveries: Sequence[int]) -> DataFrame:
        """Return :meth:`lines` for the files in the given deliveries."""
        return self._lines([self._folder(delivery) for delivery in deliveries])

    def _lines(self, folders: list[str]) -> DataFrame:
        path_suffix = F.substring_index("_metadata.file_path", "/file_id=", -1)
        file_id = F.substring_index(path_suffix, "/", 1).cast("bigint")
        return _read_numbered_lines(self.spark, folders, file_id).withColumnRenamed(
            "file", "file_id"
        )

    def _folder(self, delivery: int) -> str:
        return f"{self.path}/files/delivery={delivery}"


CsvFiles = CsvFolder | LandingZone


def read_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Read the pairs table (``file_id``, ``baseline_id``, ``file_name``) from CSV or Parquet."""
    return read_csv(spark, path) if path.endswith(".csv") else spark.read.parquet(path)


def resolve_csv_files(
    spark: SparkSession, data_dir: str, pairs: str | None, drop_folder: str
) -> CsvFiles:
    """Return the ``data_dir`` files listed in ``pairs``, or a landing zone loaded from ``batch_files``."""
    if pairs is not None:
        return CsvFolder(data_dir, read_pairs(spark, pairs))
    landing_zone = LandingZone(spark, drop_folder)
    landing_zone.deliver(read_table(spark, data_dir, "batch_files"))
    return landing_zone


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list each file's ``path``, ``length`` and ``modificationTime``."""

    def read(reader: DataFrameReader) -> DataFrame:
        return reader.load(folder, "binaryFile", recursiveFileLookup=True).drop(
            "content"
        )

    return read_with_bounded_listing(spark, read)


def _split_lines(spark: SparkSession, paths: list[str], file: Column) -> DataFrame:
    """Read the text files under ``paths`` as ``file, split, line``, using LF as the separator."""

    def read(reader: DataFrameReader) -> DataFrame:
        return reader.text(paths, lineSep="\n", recursiveFileLookup=True).select(
            file.alias("file"),
            F.col("_metadata.file_block_start").alias("split"),
            F.col("value").alias("line"),
        )

    return read_with_bounded_listing(spark, read)


def _read_numbered_lines(
    spark: SparkSession, paths: list[str], file: Column
) -> DataFrame:
    """Read the text files under ``paths`` as ``file, line_no, line``, accepting LF or CRLF."""
    lines_df = _split_lines(spark, paths, file).withColumn(
        "line", strip_trailing_cr("line")
    )
    # Coalesce to avoid creating a task and a checkpoint file for every few small files.
    n_partitions = max(shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
    numbered_df = number_presorted_rows(
        lines_df.coalesce(n_partitions), ["file"], F.col("split")
    )
    return numbered_df.selectExpr("file", "row_no AS line_no", "line")
