"""From raw documents to packed training sequences.

    spark-submit corpus_pipeline.py <sf_dir> <out>

``sf_dir`` is the directory of corpus tables. Each stage takes ``(spark, docs, sf_dir)`` and
processes the full output of the previous stage. All stages but the last preserve their input
columns, regardless of name, and empty input produces empty output. Each stage is checkpointed to
Parquet, so a rerun with the same output directory resumes after the last completed stage. If the
input documents have changed, the rerun fails instead, because the checkpoints would be stale.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.curriculum import mix, add_progress
from tidemark.llm.frames import restore_columns, set_aside
from tidemark.llm.packing import pack
from tidemark.llm.queries import CURRICULUM
from tidemark.llm.repetition import drop_repetitive
from tidemark.llm.simhash import SimHashConfig, drop_near_duplicates
from tidemark.llm.suffix_dedup import remove_repeated_passages
from tidemark.llm.tokens import checksum, tokenize_into_chunks
from tidemark.llm.words import word_count
from tidemark.session import build_session
from tidemark.sources.scratch import resolve_output_dir
from tidemark.sources.stores import SnapshotTable
from tidemark.sources.tables import read_with_inferred_schema

# The vocabulary has fewer than 65,536 token ids.
ID_BYTES = 2


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are repetitive or too short, including null and empty texts.

    Each text is evaluated independently and without truncation, so duplicate rows are either all
    kept or all dropped.
    """
    return drop_repetitive(docs)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each cluster of exact or near duplicates.

    Null and empty texts form a single cluster, so one of them is kept. Null ids sort last, and
    ties on id are broken by text hash. Long texts are fingerprinted without truncation.
    """
    return drop_near_duplicates(docs, SimHashConfig(shingle_words=4, max_distance=4))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that duplicate earlier ones, and drop documents left empty as a result.

    ``n_chars``, if present, is recomputed for modified texts. Other rows, including null and empty
    texts, pass through unchanged. Long texts are searched in full, including for internal repeats.
    """
    deduped_df = remove_repeated_passages(
        set_aside(docs, doc_id=F.col("doc_id"), text=F.col("text"))
    )
    is_unchanged = F.col("n_removed_words") == 0
    n_chars = F.when(is_unchanged, F.col("row.n_chars")).otherwise(F.length("text"))
    # Filter on the removed spans so the optimizer need not rebuild each text for the predicate.
    is_fully_removed = F.when(is_unchanged, False).otherwise(
        F.col("n_removed_words") == word_count("row.text")
    )
    updated_columns = {"n_chars": n_chars} if "n_chars" in docs.columns else {}
    return restore_columns(
        deduped_df.where(~is_fully_removed), "text", **updated_columns
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample non-empty documents according to the curriculum and return them in training order.

    Null is treated as a regular source, and duplicate rows count separately. Long texts are never
    split. Rows scheduled at the same position are ordered by source, then by id.
    """
    keyed_df = set_aside(docs, doc_id=F.col("doc_id"), source=F.col("source"))
    return restore_columns(mix(keyed_df, CURRICULUM, word_count("row.text")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack the documents, returning each chunk with its token ids and position.

    Sequence ids increase by phase, following the input order, whether the input is read from files
    or comes directly from the mixing stage. Long texts are split into chunks, duplicate rows are
    packed separately, and a null text yields only the end-of-document token.
    """
    chunks_df = tokenize_into_chunks(
        add_progress(docs.select("doc_id", "text")), id_bytes=ID_BYTES
    )
    packed_df = pack(chunks_df, progress=F.col("progress")).drop("progress")
    return packed_df.withColumn("ids_crc32", checksum("ids", ID_BYTES))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, writing stage n's output to ``<out>/step=n``."""
    checkpoints = SnapshotTable(spark, resolve_output_dir(spark, out, "corpus"))
    docs = read_with_inferred_schema(spark, sf_dir, "documents")
    _require_same_input(docs, checkpoints.path)
    for step, (_, stage) in enumerate(STAGES):
        if not checkpoints.has(step):
            checkpoints.write(stage(spark, docs, sf_dir), step)
        docs = spark.read.parquet(checkpoints.folder(step))
    return docs


def _require_same_input(docs: DataFrame, folder: str) -> None:
    """Write an input file manifest on the first run, and raise if a later run's input differs."""
    metadata_columns = ["file_name", "file_size", "file_modification_time"]
    files_df = docs.select(
        [f"_metadata.{column}" for column in metadata_columns]
    ).distinct()
    manifest = SnapshotTable(docs.sparkSession, f"{folder}/_input")
    if not manifest.has(0):
        manifest.write(files_df)
    elif (
        not files_df.union(manifest.read())
        .groupBy(metadata_columns)
        .count()
        .where("count = 1")
        .isEmpty()
    ):
        raise ValueError(
            f"{folder} holds stages of other documents; give a new output folder"
        )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("sf_dir", help="the folder that holds documents.parquet")
    parser.add_argument("out", help="the folder for the stages' results")
    run(build_session("corpus pipeline"), **vars(parser.parse_args()))
