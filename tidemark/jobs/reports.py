"""Persist drift reports and raise an alert for each drifted dataset."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators import perturb
from tidemark.operators.comparison import Comparison
from tidemark.operators.csv_lines import parse_lines
from tidemark.operators.csv_records import non_empty_cells, with_cells
from tidemark.operators.joins import Lookup
from tidemark.operators.shared_baselines import (
    report_against_baselines,
    report_on_untyped,
)
from tidemark.operators.two_sample import (
    column_report,
    detect_dataset_drift,
    with_dataset_drift,
)
from tidemark.sources.actions import together
from tidemark.sources.csv_drops import CsvFiles, CsvFolder
from tidemark.sources.files import export_csv
from tidemark.sources.indexed_logs import IndexedLog
from tidemark.sources.scratch import materialize
from tidemark.sources.stores import MergeOnReadTable, AppendOnlyLog, SnapshotTable
from tidemark.sources.tables import FEATURES, MODEL_KEY

DRILL_COLUMNS = ("feature1", "feature2", "feature3", "target")

_PROCESSED_PAIR_SCHEMA = (
    "file_id bigint, baseline_id bigint, fingerprint bigint, reason string"
)


def report_on_comparison(comparison: Comparison, folder: str) -> DataFrame:
    """Test every column of a comparison for drift and publish the report."""
    column_results = column_report(comparison)
    return publish_report(
        column_results, comparison.by, folder, comparison.fingerprints()
    )


def publish_report(
    column_results: DataFrame,
    by: Sequence[str],
    folder: str,
    fingerprints: DataFrame | None = None,
) -> DataFrame:
    """Persist a column report and return it with a ``dataset_drift`` flag per ``by`` group.

    Each group's report is upserted into the ``reports`` table. Each drifted group gets an alert in
    ``outbox`` with the report's location. ``fingerprints`` holds a ``fingerprint`` of each group's
    data, which is used to deduplicate alerts; if omitted, every run is treated as new data.
    """
    report = materialize(with_dataset_drift(column_results, by))
    spark = report.sparkSession
    reports_table = MergeOnReadTable(spark, f"{folder}/reports", by)
    step = reports_table.next_step()
    reports_table.upsert(report, step)
    sample_sizes = [F.max("n_ref").alias("n_ref"), F.max("n_cur").alias("n_cur")]
    drifted_groups = (
        detect_dataset_drift(report, by, *sample_sizes)
        .where("dataset_drift")
        .drop("dataset_drift")
    )
    if fingerprints is None:
        drifted_groups = drifted_groups.withColumn(
            "fingerprint", F.lit(step).cast("bigint")
        )
    else:
        drifted_groups = Lookup.of(fingerprints, by).onto(drifted_groups)
    report_path = F.lit(reports_table.folder(step))
    message = F.format_string(
        "Data drift detected in %d of %d columns; see the report for %s in %s",
        "n_drifted",
        "n_columns",
        F.concat_ws("/", *by) if by else F.lit("the data set"),
        report_path,
    )
    alerts = drifted_groups.withColumns({"report": report_path, "message": message})
    IndexedLog(
        AppendOnlyLog(spark, f"{folder}/outbox", "json"), [*by, "fingerprint"]
    ).append_new(alerts)
    return report


def report_on_files(
    files: CsvFiles, folder: str, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compare each file's features and label against its baseline file.

    A column missing from either header has no values in that file, so only shared ones are tested.
    """
    columns = [*features, "target"]

    def compare_pairs(
        lines: DataFrame, pairs: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        parsed_df = parse_lines(lines, features, split=files.cells)
        valid_df = materialize(parsed_df.where("valid").select("file_id", *columns))
        return report_against_baselines(valid_df, pairs, columns), valid_df

    return _report_incrementally(files, folder, compare_pairs)


def report_on_exports(files: CsvFolder, folder: str) -> DataFrame:
    """Compare all columns that each file shares with its baseline file, regardless of type.

    The schema is inferred from the files, values are not trimmed, and only empty cells count as
    missing. Unparseable records go to the ``malformed`` log, with the error in ``problem``.
    """

    def compare_pairs(
        records: DataFrame, pairs: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        parsed_df = with_cells(materialize(records))
        parsed_df = materialize(
            parsed_df.withColumn("line", F.when(F.isnotnull("problem"), F.col("line")))
        )
        revisions = Lookup.of(
            files.manifest().select("file_id", "revision"), ["file_id"]
        )
        malformed_df = revisions.onto(
            parsed_df.where("problem IS NOT NULL").drop("names", "cells")
        )
        malformed_log = AppendOnlyLog(files.spark, f"{folder}/malformed", "json")
        column_results, _ = together(
            files.spark,
            lambda: report_on_untyped(non_empty_cells(parsed_df), pairs),
            lambda: IndexedLog(
                malformed_log, ["file_id", "revision", "line_no"]
            ).append_new(malformed_df),
        )
        return column_results, parsed_df.where("problem IS NULL")

    return _report_incrementally(files, folder, compare_pairs)


def _report_incrementally(
    files: CsvFiles, folder: str, compare_pairs: Callable
) -> DataFrame:
    """Process new or changed file pairs and return the reports for all files.

    Only files in those pairs are read. ``compare_pairs`` takes their lines and the pairs, and
    returns the column report and the valid rows. The ``examined`` table tracks every pair, and
    ``skipped`` lists those that cannot be compared, with the reason.
    """
    spark, manifest = files.spark, files.manifest()
    processed_table = MergeOnReadTable(spark, f"{folder}/examined", ["file_id"])
    baselines = manifest.selectExpr(
        "file_id AS baseline_id", "struct(revision) AS baseline"
    )
    pairs = manifest.where("baseline_id IS NOT NULL").join(
        baselines, "baseline_id", "left"
    )
    pair_state = F.to_json(F.struct("revision", "baseline_id", "baseline"))
    pairs = pairs.withColumn("fingerprint", F.xxhash64(pair_state))
    pending_pairs = materialize(
        pairs.join(
            processed_table.read(_PROCESSED_PAIR_SCHEMA),
            ["file_id", "fingerprint"],
            "left_anti",
        )
    )
    required_file_ids = pending_pairs.select(
        F.explode(F.array("file_id", "baseline_id")).alias("file_id")
    ).distinct()
    files_to_read = (
        manifest.join(required_file_ids, "file_id", "left_semi")
        if processed_table.next_step()
        else None
    )

    column_results, valid_df = compare_pairs(
        files.lines(files_to_read), pending_pairs.select("file_id", "baseline_id")
    )
    report = publish_report(
        column_results,
        ["file_id"],
        folder,
        pending_pairs.select("file_id", "fingerprint"),
    )
    processed_table.upsert(_with_reasons(pending_pairs, report, valid_df))
    outcomes = (
        processed_table.read(_PROCESSED_PAIR_SCHEMA)
        .join(pairs, "file_id", "left_semi")
        .drop("fingerprint")
    )
    SnapshotTable(spark, f"{folder}/skipped", "json").write(
        outcomes.where("reason IS NOT NULL")
    )
    stored_reports = MergeOnReadTable(spark, f"{folder}/reports", ["file_id"]).read(
        report.schema
    )
    return stored_reports.join(outcomes.where("reason IS NULL"), "file_id", "left_semi")


def _with_reasons(
    pairs: DataFrame, report: DataFrame, valid_df: DataFrame
) -> DataFrame:
    def flag_file_ids(df: DataFrame, join_key: str, flag_column: str) -> DataFrame:
        return df.select("file_id", F.lit(True)).distinct().toDF(join_key, flag_column)

    reason_sql = """CASE
        WHEN reported THEN NULL
        WHEN baseline IS NULL THEN 'unknown baseline'
        WHEN revision IS NULL THEN 'file is missing or empty'
        WHEN filled IS NULL THEN 'no valid line'
        WHEN baseline_filled IS NULL THEN 'no valid line in the baseline'
        ELSE 'no shared column with values'
    END AS reason"""
    return (
        pairs.join(flag_file_ids(report, "file_id", "reported"), "file_id", "left")
        .join(flag_file_ids(valid_df, "file_id", "filled"), "file_id", "left")
        .join(
            flag_file_ids(valid_df, "baseline_id", "baseline_filled"),
            "baseline_id",
            "left",
        )
        .selectExpr("file_id", "baseline_id", "fingerprint", reason_sql)
    )


def run_alert_drill(
    baseline: DataFrame, folder: str, seed: int = perturb.SEED
) -> DataFrame:
    """Inject strong drift into two of four columns, export the copy, and report on the export."""
    original_df = baseline.select("row_id", *MODEL_KEY, *DRILL_COLUMNS)
    shifted_df = perturb.shift(original_df, "feature1", 100)
    drifted_df = perturb.replace_with_uniform(
        shifted_df, "feature2", 1000, 2000, "row_id", seed
    )
    exported_df = export_csv(drifted_df, f"{folder}/drifted_copy")
    return report_on_comparison(
        Comparison(original_df, exported_df, DRILL_COLUMNS, by=MODEL_KEY), folder
    )
