"""Test jobs that read plain CSV files. All files are synthetic, some with deliberately corrupt lines."""

import csv
import io
import random
from unittest import mock

import pytest
from pyspark.errors import AnalysisException

from tests.support import assert_rows, make_df, collect_sorted_rows
from tidemark.functions.csv_cells import quoted_cells
from tidemark.ml.fleet import ModelFleet
from tidemark.operators.comparison import Comparison
from tidemark.operators.csv_records import assemble_records
from tidemark.operators.shared_baselines import report_on_untyped
from tidemark.operators.two_sample import column_report
from tidemark.plans import external, models, reports
from tidemark.sources import csv_drops
from tidemark.sources.stores import AppendOnlyLog, SnapshotTable


def write_csv_files(folder, files, baseline_ids):
    """Write the CSV files and a table mapping each to its baseline, and return that table's path."""
    for name, content in files.items():
        (folder / name).write_text(content)
    lines = [
        f"{file_id},{baseline_ids[name] or ''},{name}"
        for file_id, name in enumerate(baseline_ids, 1)
    ]
    (folder / "pairs.csv").write_text(
        "\n".join(["file_id,baseline_id,file_name", *lines])
    )
    return str(folder / "pairs.csv")


def make_numeric_csv(start):
    return "feature1\n" + "\n".join(map(str, range(start, start + 50)))


def test_incremental_report_reads_only_changed_files_and_their_baselines(
    spark, tmp_path_factory, out
):
    folder = tmp_path_factory.mktemp("csv")
    files = {
        "base+é.csv": make_numeric_csv(0),
        "old one.csv": make_numeric_csv(1),
        "today.csv": make_numeric_csv(100),
    }
    baseline_ids = {
        "base+é.csv": None,
        "old one.csv": 1,
        "today.csv": 1,
        "absent.csv": 1,
    }
    pairs_path = write_csv_files(folder, files, baseline_ids)
    reports.daily_drift_report(spark, str(folder), out, pairs_path)
    (folder / "today.csv").write_text(make_numeric_csv(1000))
    with mock.patch.object(
        csv_drops, "_split_lines", wraps=csv_drops._split_lines
    ) as spy:
        report_df = reports.daily_drift_report(spark, str(folder), out, pairs_path)
    _, paths, _ = spy.call_args.args
    assert {path.rpartition("/")[2] for path in paths} == {"base+é.csv", "today.csv"}
    assert_rows(
        report_df, [(2, 50, False), (3, 50, True)], "file_id", "n_cur", "dataset_drift"
    )
    assert_rows(
        AppendOnlyLog(spark, f"{out}/outbox", "json").read(), [(3,), (3,)], "file_id"
    )
    skipped_df = SnapshotTable(spark, f"{out}/skipped", "json").read()
    assert_rows(skipped_df, [(4, "file is missing or empty")], "file_id", "reason")


def test_unreadable_folder_raises(spark, tmp_path):
    pairs_path = write_csv_files(tmp_path, {}, {"absent.csv": None})
    with pytest.raises(FileNotFoundError):
        reports.daily_drift_report(spark, str(tmp_path), pairs=pairs_path)
    with pytest.raises(AnalysisException):
        models.csv_train_and_score(spark, str(tmp_path / "nowhere"), pairs=pairs_path)


def test_each_model_scores_paired_files_using_its_training_features(
    spark, tmp_path_factory, out
):
    folder = tmp_path_factory.mktemp("csv")
    rng = random.Random(1)
    lines = [
        f"{x},{rng.random()},{int(x > 0)}"
        for x in (rng.gauss(0, 1) for _ in range(200))
    ]
    files = {
        "train.csv": "\n".join(
            ["feature_x,feature_y,target", *lines, "1,,1", "1,1,", "oops"]
        ),
        "follow.csv": 'note,feature_y,"feature_x"\na,0.5,-2\n\n"b,\n",0.5,"2"\nc,0.5,NaN',
        "tiny.csv": "target,feature1\n1,7",
        "lacking.csv": "feature_x\n1",
        "bare.csv": "x,target\n1,1",
        "orphan.csv": "x\n1",
    }
    pairs_path = write_csv_files(
        folder, files, dict(zip(files, [None, 1, None, 1, None, 5]))
    )
    result_df = models.csv_train_and_score(
        spark, str(folder), out, pairs_path
    ).checkpoint()
    features = ["feature_x", "feature_y"]
    expected = [
        (2, 2, 1, features, "score", None, 0),
        (2, 4, 1, features, "score", None, 1),
    ]
    expected.append((3, 2, 3, ["feature1"], "train", 1, 1))
    assert_rows(result_df.where("file_id > 1").drop("confidence"), expected)
    model = (
        ModelFleet(spark, out, "model_id", "bigint")
        .models()
        .where("model_id = 1")
        .first()
    )
    assert (model.usable_rows, model.n_trees, model.features) == (200, 100, features)
    assert (
        model.test_samples
        == result_df.where("split = 'test'").count()
        == pytest.approx(40, abs=29)
    )
    assert model.accuracy > 0.9

    def read_snapshot(name):
        return SnapshotTable(spark, f"{out}/{name}", "json").read()

    cleaning_columns = ("file_id", "lines_read", "missing_cells", "lines_dropped")
    assert_rows(
        read_snapshot("cleaning").where("file_id = 1"),
        [(1, 203, 2, 3)],
        *cleaning_columns,
    )
    expected_reasons = [
        (4, "no usable line"),
        (5, "no feature column"),
        (6, "no usable training file"),
    ]
    assert_rows(read_snapshot("unusable_files"), expected_reasons)
    assert read_snapshot("unusable_lines").count() == 5


def test_parsing_across_input_splits_matches_python_csv_reader(spark, tmp_path):
    rng = random.Random(5)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 700)

    def make_random_cell():
        size = rng.choice([0, 1, 2, 5] * 40 + [1500])
        if rng.random() < 0.4:
            return "".join(rng.choices('aé "', k=size)).lstrip('"')
        return (
            '"'
            + "".join(rng.choices(["é", ",", '""', "\n", "\r\n", "\\"], k=size))
            + '"'
        )

    records = [",".join(make_random_cell() for _ in range(3)) for _ in range(700)]
    text = "".join(record + rng.choice(["\n", "\r\n"]) for record in records).rstrip()
    reader = csv.reader(io.StringIO(text, newline=""), strict=True)
    expected = []
    for _ in records:
        expected.append((reader.line_num + 1, next(reader)))
    pairs_path = write_csv_files(tmp_path, {"a.csv": text}, {"a.csv": None})
    assert session.read.text(str(tmp_path / "a.csv")).rdd.getNumPartitions() > 40
    lines_df = csv_drops.CsvFolder(
        str(tmp_path), csv_drops.read_pairs(session, pairs_path)
    ).lines()
    assert_rows(lines_df.select("line_no", quoted_cells("line")), expected)


def test_oversized_and_unterminated_records_are_not_assembled(spark):
    lines = ['"a', "b" * 20, 'c"', '"d', 'e"', '"f', "g"]
    lines_df = make_df(
        spark, "file int, split int, line string", [(1, 0, line) for line in lines]
    )
    errors = [*["record too long"] * 3, None, *["unclosed quote"] * 2]
    records_df = assemble_records(lines_df.coalesce(1), max_bytes=20)
    assert_rows(records_df, zip([1, 2, 3, 4, 6, 7], errors), "line_no", "problem")


def test_parses_very_long_quoted_cell(spark):
    df = make_df(spark, "line string", [('"' + 'a"",' * 200_000 + '",1',)])
    assert df.select(quoted_cells("line")).first()[0] == ['a",' * 200_000, "1"]


def test_drift_report_uses_per_file_headers_and_logs_malformed_records(
    spark, tmp_path, out
):
    baseline_records = [f'{n},"{n % 2}","x,\r\n""y""",{n},\r\n' for n in range(30)]
    current_records = [f'"x,\r\n""y""",{n + 100},{n % 2} ,"",7\n' for n in range(20)]
    files = {
        "base.csv": "".join(
            [
                '\ufeff"feature1",code,"two\nlines",only here,blank\r\n',
                *baseline_records,
            ]
        ),
        "today.csv": "".join(
            [
                '"two\nlines",feature1,code,blank,code\n',
                *current_records,
                '1,2\n"a"b\n"c',
            ]
        ),
        "headless.csv": '"a"b\n1',
    }
    pairs_path = write_csv_files(tmp_path, files, dict(zip(files, [None, 1, 1])))
    report_df = external.csv_folder_drift_report(spark, str(tmp_path), pairs_path, out)
    expected = [
        ("feature1", "number", None, "ks", True),
        ("code", "text", "0 ", "chi_square", True),
        ("two\nlines", "text", 'x,\r\n"y"', "z_test", False),
    ]
    assert_rows(
        report_df,
        expected,
        "column_name",
        "column_type",
        "top_text",
        "method",
        "drifted",
    )
    assert_rows(
        report_df, [(2, 30, 20, True)] * 3, "file_id", "n_ref", "n_cur", "dataset_drift"
    )
    errors = ["2 cells instead of 5", "text after a closing quote", "unclosed quote"]
    expected_malformed = [
        (2, line_no, error) for line_no, error in enumerate(errors, 43)
    ]
    expected_malformed += [(3, 1, errors[1]), (3, 2, "malformed header")]
    malformed_df = AppendOnlyLog(spark, f"{out}/malformed", "json").read()
    assert_rows(malformed_df, expected_malformed, "file_id", "line_no", "problem")
    assert_rows(
        SnapshotTable(spark, f"{out}/skipped", "json").read(),
        [("no valid line",)],
        "reason",
    )
    assert_rows(AppendOnlyLog(spark, f"{out}/outbox", "json").read(), [(2,)], "file_id")
    feature_report_df = reports.daily_drift_report(
        spark, str(tmp_path), pairs=pairs_path
    )
    assert_rows(
        feature_report_df, [("feature1", 30, 20)], "column_name", "n_ref", "n_cur"
    )


def test_large_shared_text_baseline_matches_replicated_baseline(spark):
    rng = random.Random(2)
    sizes = {1: (3000, 900), 2: (200, 1000), 3: (50, 2)}
    cells = [
        (n, "c", f"v{rng.randrange(sizes[n][1])}")
        for n in sizes
        for _ in range(sizes[n][0])
    ]
    cells = make_df(spark, "file_id long, column_name string, text string", cells)
    pairs_df = make_df(spark, "file_id long, baseline_id long", [(2, 1), (3, 1)])
    replicated_df = cells.where("file_id = 1").selectExpr(
        "explode(array(2L, 3L)) AS file_id", "text"
    )
    expected_df = column_report(
        Comparison(replicated_df, cells.where("file_id > 1"), [], ["text"], ["file_id"])
    )
    columns = ("file_id", "n_ref", "n_cur", "method", "score")
    assert_rows(
        report_on_untyped(cells, pairs_df),
        collect_sorted_rows(expected_df, *columns),
        *columns,
    )
