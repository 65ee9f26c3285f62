"""Test the CLI and its commands for CSV datasets and Kafka."""

import datetime as dt

import pytest

from tests.support import assert_rows
from tidemark import cli
from tidemark.plans import external
from tidemark.sources.stores import AppendOnlyLog


def test_help_lists_every_plan():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.available_plans())


def test_compact_log_preserves_rows_and_rejects_partitioned_logs(spark, tmp_path, out):
    log = AppendOnlyLog(spark, out)
    partitioned_log = AppendOnlyLog(spark, f"{tmp_path}/daily", partition_by=("day",))
    for batch_id in range(3):
        log.write(spark.range(batch_id, batch_id + 1))
    assert_rows(external.compact_log(spark, out), [(log.folder(0),), (log.folder(1),)])
    assert_rows(log.read(), [(0,), (1,), (2,)])
    partitioned_log.write(spark.range(1).selectExpr("id", "'01' AS day"))
    with pytest.raises(ValueError, match="partitioned"):
        external.compact_log(spark, partitioned_log.path)


def test_csv_files_are_compared_on_common_columns(spark, tmp_path, out):
    baseline_path = tmp_path / "baseline.csv"
    current_path = tmp_path / "current.csv"
    baseline_path.write_text(
        "value,target\n" + "".join(f"{n},{n % 2}\n" for n in range(100))
    )
    current_path.write_text(
        "target,new,value\n" + "".join(f"{n % 2},x,{n + 60}\n" for n in range(100))
    )
    report_df = external.csv_drift_report(
        spark, str(baseline_path), str(current_path), out
    )
    assert_rows(
        report_df, [("value", True), ("target", False)], "column_name", "drifted"
    )
    expected = [
        ("value", "Significant drift detected!"),
        ("target", "No significant drift."),
    ]
    psi_df = external.csv_psi_check(spark, str(baseline_path), str(current_path))
    assert_rows(psi_df, expected, "feature", "verdict")


def test_csv_commands_accept_arbitrary_column_names(spark, tmp_path):
    columns = [
        "sepal.length",
        "width (cm)",
        "ref",
        "cur",
        "feature",
        "edges",
        "n_rows",
        "{x}",
        "it's",
    ]
    path = tmp_path / "data.csv"
    path.write_text("\n".join(",".join(row) for row in [columns, "1" * 9, "2" * 9]))
    expected = [(name,) for name in columns]
    assert_rows(
        external.csv_drift_report(spark, str(path), str(path)), expected, "column_name"
    )
    assert_rows(
        external.csv_psi_check(spark, str(path), str(path)), expected, "feature"
    )
