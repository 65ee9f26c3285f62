"""Test CSV ingestion, cleaning, and exporting datasets with injected drift."""

import numpy as np
import pytest

from tests.support import (
    NAN,
    assert_rows,
    at,
    make_df,
    collect_sorted_rows,
    write_tables,
)
from tidemark.jobs.ingest import ingest
from tidemark.operators import perturb
from tidemark.plans import datasets
from tidemark.sources.csv_drops import LandingZone
from tidemark.sources.stores import AppendOnlyLog
from tidemark.sources.tables import FEATURES, read_table


def deliver(landing_zone, **contents):
    files = [
        (int(name[1:]), None, "m", at(0), content) for name, content in contents.items()
    ]
    landing_zone.deliver(make_df(landing_zone.spark, "batch_files", files))


def test_ingest_loads_each_file_once_and_quarantines_malformed_lines(spark, out):
    landing_zone = LandingZone(spark, f"{out}/drops")
    # Synthetic lines, two of which are deliberately corrupt.
    first_csv = "target,feature1\r\n1.0,2e0\r\n\r\n1,two\r\n0\r\n"
    deliver(landing_zone, f1=first_csv)
    ingest(landing_zone, out)
    deliver(landing_zone, f1=first_csv, f2="feature1\nNaN")
    deliver(landing_zone, f2="feature1\nNaN")
    ingest(landing_zone, out)
    expected = [
        (1, 2, True, 2.0),
        (1, 4, False, None),
        (1, 5, False, None),
        (2, 2, True, None),
    ]
    assert_rows(
        ingest(landing_zone, out), expected, "file_id", "line_no", "valid", "feature1"
    )
    quarantine_df = AppendOnlyLog(spark, f"{out}/quarantine").read()
    assert_rows(
        quarantine_df, [(1, 4, "1,two"), (1, 5, "0")], "file_id", "line_no", "line"
    )


def test_line_numbers_are_preserved_across_input_splits(spark, out):
    landing_zone = LandingZone(spark.newSession(), out)
    deliver(landing_zone, f1="\n".join(map(str, range(1, 3001))), f2="1\n2")
    landing_zone.spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    lines_df = landing_zone.lines()
    assert lines_df.count() == lines_df.where("line = string(line_no)").count() == 3002


def test_cleaning_reports_dropped_rows_and_is_idempotent(spark, tmp_path, out):
    rows = [
        (1, "m", 1.0, 1.0, 1.0, 1.0, 1.0, "", 0),
        (2, "m", NAN, None, 1.0, 1.0, 1.0, "x", None),
    ]
    complete_rows = collect_sorted_rows(
        datasets.drop_incomplete(
            spark, write_tables(tmp_path / "a", baseline_rows=rows), out
        )
    )
    assert complete_rows == rows[:1]
    assert_rows(
        datasets.drop_incomplete(
            spark, write_tables(tmp_path / "b", baseline_rows=complete_rows), out
        ),
        complete_rows,
    )
    report_df = AppendOnlyLog(spark, f"{out}/cleaning", "json").read()
    assert_rows(
        report_df, [(2, 3, 1), (1, 0, 0)], "rows_read", "missing_cells", "rows_dropped"
    )


def to_pandas_by_row_id(df):
    return df.toPandas().set_index("row_id").sort_index()


@pytest.fixture(scope="module")
def original(spark, awkward_tables):
    return to_pandas_by_row_id(read_table(spark, awkward_tables, "baseline_rows"))


def test_drifted_export(spark, awkward_tables, original):
    result_df = datasets.export_drifted_dataset(spark, awkward_tables)
    assert result_df.where("isnan(feature1) OR isnan(feature3)").isEmpty()
    exported_pdf = to_pandas_by_row_id(result_df)
    unchanged_columns = ["model_name", *FEATURES[2:], "target"]
    assert exported_pdf[unchanged_columns].equals(original[unchanged_columns])
    assert exported_pdf.feature1.equals(original.feature1 + 50)
    samples = exported_pdf.feature2.to_numpy()
    assert (samples.mean(), samples.std()) == pytest.approx(
        (1000, 10), abs=50 / len(samples) ** 0.5
    )


def test_noisy_export(spark, awkward_tables, original):
    exported_pdf = to_pandas_by_row_id(
        datasets.export_noisy_dataset(spark, awkward_tables)
    )
    features = list(FEATURES)
    assert exported_pdf[["model_name", "target"]].equals(
        original[["model_name", "target"]]
    )
    is_finite = np.isfinite(original[features])
    assert exported_pdf[features][~is_finite].equals(original[features][~is_finite])
    noise = (exported_pdf[features] - original[features]).dropna()
    tolerance = 2.5 / len(noise) ** 0.5
    assert np.allclose([noise.mean(), noise.std()], 0.5, atol=tolerance)
    assert np.allclose(noise.corr(), np.eye(len(features)), atol=2 * tolerance)


def test_noise_depends_on_key_and_seed_but_not_partitioning(spark):
    def collect_noisy_rows(n_partitions, seed):
        df = spark.range(200).repartition(n_partitions).selectExpr("id", "0D AS x")
        return collect_sorted_rows(perturb.add_noise(df, ["x"], 0, 1, "id", seed))

    assert (
        collect_noisy_rows(1, seed=1)
        == collect_noisy_rows(5, seed=1)
        != collect_noisy_rows(5, seed=2)
    )
