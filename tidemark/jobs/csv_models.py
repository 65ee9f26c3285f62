"""Train a model on each CSV training file and score the files that use it as their baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.ml.fleet import ModelFleet
from tidemark.ml.split import is_held_out
from tidemark.operators.csv_lines import feature_lists, parse_lines_as_inputs
from tidemark.operators.joins import Lookup
from tidemark.sources.actions import together
from tidemark.sources.csv_drops import CsvFiles
from tidemark.sources.scratch import materialize
from tidemark.sources.stores import SnapshotTable


def train_and_score(files: CsvFiles, folder: str) -> DataFrame:
    """Train the models and return each valid line with its ``split`` and prediction.

    For each file without a baseline, a forest is trained on the feature columns in its header and
    saved to the ``fleet`` table. Files that use it as their baseline are scored with the saved
    forest. Rejected lines and files are written to ``unusable_lines`` and ``unusable_files`` with
    a reason, and ``cleaning`` records missing values and dropped lines per training file.
    """
    manifest = files.manifest().selectExpr(
        "file_id",
        "ifnull(baseline_id, file_id) AS model_id",
        "baseline_id IS NULL AS trains",
    )
    raw_lines = files.lines()
    training_lines = raw_lines.join(manifest.where("trains"), "file_id", "left_semi")
    features = feature_lists(training_lines, files.cells).toDF("model_id", "features")
    file_roles = materialize(Lookup.of(features, ["model_id"]).onto(manifest))
    reject_reason = """CASE
        WHEN NOT valid THEN 'invalid line'
        WHEN exists(inputs, x -> x IS NULL) THEN 'missing feature'
        WHEN trains AND target IS NULL THEN 'missing target'
    END"""
    lines = parse_lines_as_inputs(
        raw_lines, file_roles.where("size(features) > 0"), files.cells
    )
    lines = materialize(lines.withColumn("problem", F.expr(reject_reason)))
    examples = _build_examples(lines.where("problem IS NULL"))
    fleet = ModelFleet(files.spark, folder, "model_id", "bigint")
    together(
        files.spark,
        lambda: fleet.train_on(examples.where("trains")),
        lambda: _write_rejects(lines, file_roles, examples, folder),
    )
    return fleet.predict_on(examples).select(
        "file_id",
        "line_no",
        "model_id",
        "features",
        "split",
        "target",
        "prediction",
        "confidence",
    )


def _build_examples(valid_lines: DataFrame) -> DataFrame:
    """Keep the lines that have a model and assign each a ``split``.

    The first valid line of a training file is never held out.
    """
    first_lines = (
        valid_lines.where("trains")
        .groupBy("model_id")
        .agg(F.min("line_no").alias("opening"))
    )
    held_out = is_held_out() & F.expr("line_no > opening")
    split = F.when(~F.col("trains"), "score").when(held_out, "test").otherwise("train")
    return (
        Lookup.of(first_lines, ["model_id"])
        .onto(valid_lines, "inner")
        .withColumn("row_id", F.struct("file_id", "line_no"))
        .withColumn("split", split)
    )


def _write_rejects(
    lines: DataFrame, file_roles: DataFrame, examples: DataFrame, folder: str
) -> None:
    missing_count = (
        "if(valid, size(filter(inputs, x -> x IS NULL)) + int(target IS NULL), 0)"
    )
    cleaning_stats = lines.groupBy("file_id").agg(
        F.count("*").alias("lines_read"),
        F.expr(f"sum({missing_count}) AS missing_cells"),
        F.count("problem").alias("lines_dropped"),
    )
    reject_reason = """CASE
        WHEN NOT trains AND has_model IS NULL THEN 'no usable training file'
        WHEN size(features) = 0 THEN 'no feature column'
        ELSE 'no usable line'
    END AS reason"""
    models = examples.select("model_id", F.lit(True).alias("has_model")).distinct()
    rejected_files = file_roles.join(
        examples.select("file_id").distinct(), "file_id", "left_anti"
    )
    rejected_lines = lines.where("problem IS NOT NULL")
    tables = {
        "cleaning": file_roles.where("trains")
        .select("file_id")
        .join(cleaning_stats, "file_id", "left"),
        "unusable_lines": rejected_lines.selectExpr(
            "file_id", "line_no", "line", "problem AS reason"
        ),
        "unusable_files": rejected_files.join(models, "model_id", "left").selectExpr(
            "file_id", reject_reason
        ),
    }
    for name, df in tables.items():
        SnapshotTable(df.sparkSession, f"{folder}/{name}", "json").write(df.fillna(0))
