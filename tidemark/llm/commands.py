"""Command-line interface: ``python -m tidemark.llm <command> <folder> [--save <new folder>]``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import cli
from tidemark.llm import queries
from tidemark.llm.captures import assemble_captures
from tidemark.llm.packing import assemble_sequences
from tidemark.llm.warc import find_archives, read_records


def crawl_captures(
    spark: SparkSession, archives: str, skip_damage: bool = False
) -> DataFrame:
    """Read a folder of WARC files from any crawler into one nested row per capture.

    A corrupt file raises an error. With ``skip_damage``, records before the corruption are kept.
    """
    records = read_records(find_archives(spark, archives))
    on_corrupt_record = (
        F.lit(False)
        if skip_damage
        else F.raise_error(F.concat_ws(": ", "file", "error"))
    )
    is_valid = F.when(F.isnull("error"), True).otherwise(on_corrupt_record)
    return assemble_captures(records.where(is_valid).drop("error"))


def training_sequences(spark: SparkSession, pieces: str) -> DataFrame:
    """Assemble a Parquet folder of packed pieces into one row of token IDs per sequence."""
    return assemble_sequences(spark.read.parquet(pieces))


COMMANDS = (
    crawl_captures,
    queries.url_verdicts,
    queries.url_rule_quality,
    queries.repetition_verdicts,
    queries.quality_grades,
    queries.predicted_languages,
    queries.simhash_groups,
    queries.deduplicated_passages,
    queries.deduplicated_lines,
    queries.source_mix,
    queries.packed_pieces,
    training_sequences,
    queries.nearest_vectors,
    queries.ranked_documents,
    queries.hard_negatives,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and show or save its result."""
    cli.main(
        argv,
        cli.build_plan_parser(
            COMMANDS, "tidemark.llm", "Preparing a text corpus on Spark."
        ),
    )
