"""Tests for two-sample statistics (against published values and NumPy) and drift report jobs."""

import math
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_rows,
    at,
    diff_tables,
    make_df,
    collect_sorted_rows,
    run_duckdb_query,
    write_tables,
)
from tidemark.functions.tails import chi_square_survival, kolmogorov_tail
from tidemark.jobs.reports import publish_report
from tidemark.operators import shared_baselines, sketches, two_sample
from tidemark.operators.comparison import Comparison
from tidemark.operators.shared_baselines import MOST_COPIED_VALUES
from tidemark.plans import reports, reports_sql
from tidemark.sources.scratch import materialize
from tidemark.sources.stores import MergeOnReadTable, AppendOnlyLog, SnapshotTable


@pytest.mark.parametrize(
    ("statistic", "degrees", "tail"),
    [
        (3.841459, 1, 0.05),
        (5.991465, 2, 0.05),
        (15.086272, 5, 0.01),
        (124.342113, 100, 0.05),
        (1_000_000, 1_000_000, 0.499812),
        (0, 3, 1),
        (0, 0, 1),
        (500, 2, 0),
        (math.inf, 4, 0),
    ],
)
def test_chi_square_tail(statistic, degrees, tail):
    (actual,) = chi_square_survival(np.array([statistic]), np.array([degrees]))
    assert actual == pytest.approx(tail, abs=1e-6)


def test_kolmogorov_tail(spark):
    tails_df = spark.range(1).select(
        [kolmogorov_tail(F.lit(x)) for x in (0.1, 1.358099, 1.627624, 9.0)]
    )
    assert list(tails_df.first()) == pytest.approx([1, 0.05, 0.01, 0], abs=1e-6)


@pytest.fixture(scope="module")
def hard_cases(large_spark):
    """Return baseline and current DataFrames of sketch edge cases, with their exact distances."""
    rng = np.random.default_rng(5)
    normal = rng.normal(size=40_000)
    cases = {
        "same": (normal, rng.normal(size=30_000)),
        "shifted": (normal, normal + 0.3),
        "far from zero": (normal + 1e9, rng.normal(1e9, 2, 5000)),
        "apart": (normal[:500], normal[:700] + 1e4),
        "outliers": (np.append(normal, -999), np.append(normal[:9000], [1e7, -1e5])),
        "ties": (rng.poisson(0.3, 20_000), rng.poisson(0.4, 20_000)),
        "long tail": (rng.lognormal(0, 2, 20_000), rng.lognormal(0.2, 2, 20_000)),
        "constant": (np.ones(50), np.append(np.ones(999), 1.0004)),
        "tiny": (np.array([1.0]), np.array([0.0, 1.0, 2.0])),
    }
    expected = {}
    for name, (ref, cur) in cases.items():
        grid = np.unique(np.concatenate([ref, cur]))
        ecdfs = [
            np.searchsorted(np.sort(sample), grid, "right") / len(sample)
            for sample in (ref, cur)
        ]
        ecdf_diffs = np.abs(ecdfs[0] - ecdfs[1])
        score = (ecdf_diffs[:-1] * np.diff(grid)).sum() / max(ref.std(), 0.001)
        expected[name] = {
            "sizes": (len(ref), len(cur)),
            "ks": ecdf_diffs.max(),
            "wasserstein": score,
        }
    datasets = [
        [(name, float(x)) for name, case in cases.items() for x in case[i]]
        for i in (0, 1)
    ]
    dfs = [
        make_df(large_spark, "name string, x double", rows).repartition(7)
        for rows in datasets
    ]
    return [materialize(df) for df in dfs], expected


def test_exact_distances(hard_cases):
    dfs, expected = hard_cases
    comparison = Comparison(*dfs, ["x"], by=["name"])
    statistics = dict(
        collect_sorted_rows(
            two_sample.kolmogorov_smirnov(comparison), "name", "statistic"
        )
    )
    assert statistics == pytest.approx(
        {name: metrics["ks"] for name, metrics in expected.items()}
    )
    scores = dict(
        collect_sorted_rows(two_sample.wasserstein(comparison), "name", "score")
    )
    assert scores == pytest.approx(
        {name: metrics["wasserstein"] for name, metrics in expected.items()}
    )


def test_sketched_ks_is_within_error_bound(hard_cases):
    dfs, expected = hard_cases
    rows = sketches.sketched_ks(*dfs, ["x"], ["name"]).collect()
    assert len(rows) == len(expected)
    for row in rows:
        assert (row.n_ref, row.n_cur) == expected[row.name]["sizes"]
        assert abs(row.statistic - expected[row.name]["ks"]) <= 0.004


def test_sketched_wasserstein_is_within_error_bound(hard_cases):
    dfs, expected = hard_cases
    rows = sketches.sketched_wasserstein(*dfs, ["x"], ["name"]).collect()
    assert len(rows) == len(expected)
    for row in rows:
        exact_score = expected[row.name]["wasserstein"]
        assert (row.n_ref, row.n_cur) == expected[row.name]["sizes"]
        assert abs(row.score - exact_score) <= 0.005 * (1.5 + exact_score)
        assert row.drifted == (row.score >= 0.1)


@pytest.mark.parametrize(
    ("sketched", "exact", "figure", "error"),
    [
        (reports.drift_ks_approx, reports.drift_ks, "statistic", {"abs": 0.004}),
        (
            reports.drift_wasserstein_approx,
            reports.drift_wasserstein,
            "score",
            {"abs": 0.0075},
        ),
    ],
)
def test_sketches_exclude_same_values_as_exact_tests(
    spark, awkward_tables, sketched, exact, figure, error
):
    columns = ("model_name", "column_name", "n_ref", "n_cur", figure)
    actual, expected = (
        {
            row[:4]: row[4]
            for row in collect_sorted_rows(plan(spark, awkward_tables), *columns)
        }
        for plan in (sketched, exact)
    )
    assert actual == pytest.approx(expected, **error)


def test_compares_tables_on_shared_columns(spark, out):
    baseline_df = spark.range(300).selectExpr(
        "id AS x", "id % 2 AS flag", "string(id % 4) AS kind", "0 AS old"
    )
    current_df = spark.range(300).selectExpr(
        "0 AS new", "'other' AS kind", "id % 2 AS flag", "id + 99 AS x"
    )
    column_report_df = two_sample.column_report(
        Comparison.of_shared_columns(baseline_df, current_df)
    )
    expected = [
        ("x", "ks", True, True),
        ("flag", "z_test", False, True),
        ("kind", "chi_square", True, True),
    ]
    report_df = publish_report(column_report_df, [], out)
    assert_rows(
        report_df, expected, "column_name", "method", "drifted", "dataset_drift"
    )
    assert AppendOnlyLog(spark, f"{out}/outbox", "json").read().count() == 1


def test_two_sample_tests_work_without_grouping_keys(spark):
    baseline_df, current_df = (
        spark.range(300).selectExpr(f"int(id < {n}) AS x") for n in (150, 180)
    )
    comparison = Comparison(baseline_df, current_df, ["x"])
    assert two_sample.chi_square(comparison).first().statistic == pytest.approx(12)
    expected_z = -0.1 / math.sqrt(0.55 * 0.45 * 2 / 300)
    assert two_sample.proportion_z_test(comparison).first().z == pytest.approx(
        expected_z
    )
    approx_df = sketches.sketched_wasserstein(baseline_df, current_df, ["x"])
    assert approx_df.first().score == pytest.approx(0.2)


def test_emits_one_alert_with_report_path_per_drifted_model(spark, awkward_tables, out):
    reports.dataset_drift(spark, awkward_tables, out)
    drifted_models = collect_sorted_rows(
        reports.dataset_drift(spark, awkward_tables, out).where("dataset_drift"),
        "model_name",
    )
    alerts_df = AppendOnlyLog(spark, f"{out}/outbox", "json").read()
    assert (
        drifted_models
        and collect_sorted_rows(alerts_df, "model_name") == drifted_models
    )
    linked_report_df = spark.read.parquet(alerts_df.first().report)
    assert (
        linked_report_df.count()
        == MergeOnReadTable(spark, f"{out}/reports").read().count()
    )


def test_daily_report_is_idempotent_and_records_skipped_files(
    spark, awkward_tables, out
):
    first_run_rows = collect_sorted_rows(
        reports.daily_drift_report(spark, awkward_tables, out)
    )
    assert_rows(reports.daily_drift_report(spark, awkward_tables, out), first_run_rows)
    assert MergeOnReadTable(spark, f"{out}/reports").read().count() == len(
        first_run_rows
    )
    expected = [
        *[(file_id, "no valid line") for file_id in (7, 8, 9)],
        (10, "no shared column with values"),
        (11, "no valid line in the baseline"),
        (12, "unknown baseline"),
    ]
    assert_rows(
        SnapshotTable(spark, f"{out}/skipped", "json").read(),
        expected,
        "file_id",
        "reason",
    )


def test_large_shared_baseline_uses_rank_based_wasserstein_and_matches_sql(
    spark, tmp_path
):
    rng = np.random.default_rng(6)

    def make_csv(values):
        return "feature1,target\n" + "\n".join(
            f"{x:.4f},{int(x > 500)}" for x in values
        )

    baseline = rng.normal(500, 1, MOST_COPIED_VALUES // 2)
    current_samples = [
        baseline,
        baseline[:77],
        rng.normal(500.2, 3, 300),
        [-1e6],
        [500.0] * 9,
        [900, 901],
    ]
    files = [(0, None, "m", at(0), make_csv(baseline))]
    files += [
        (n, 0, "m", at(0), make_csv(values))
        for n, values in enumerate(current_samples, 1)
    ]
    data_dir = write_tables(tmp_path, batch_files=files)
    by_rank = shared_baselines.wasserstein_by_rank
    with mock.patch.object(
        shared_baselines, "wasserstein_by_rank", wraps=by_rank
    ) as spy:
        report = reports.daily_drift_report(spark, data_dir).toArrow()
    assert spy.called
    assert (
        diff_tables(report, run_duckdb_query(data_dir, reports_sql.DAILY_DRIFT_REPORT))
        == ""
    )


def test_drift_drill_alerts_without_flagging_unmodified_columns(
    spark, awkward_tables, out
):
    report_df = reports.drift_alarm_drill(spark, awkward_tables, out)
    for row in report_df.collect():
        if row.column_name in ("feature3", "target"):
            no_drift_score = 1 if row.method in ("ks", "chi_square", "z_test") else 0
            assert (row.score, row.drifted) == (no_drift_score, False)
        elif row.model_name not in ("one row", "retired"):
            assert row.drifted and row.dataset_drift
    drifted_models_df = report_df.where("dataset_drift").select("model_name").distinct()
    assert_rows(
        AppendOnlyLog(spark, f"{out}/outbox", "json").read(),
        collect_sorted_rows(drifted_models_df),
        "model_name",
    )
    exported_df = spark.read.csv(f"{out}/drifted_copy", header=True, escape='"')
    assert (
        exported_df.where("double(feature2) BETWEEN 1000 AND 2000").count()
        == exported_df.count()
        == 2603
    )


def test_small_baselines_produce_same_report_without_replication(spark, large_spark):
    rng, rows = np.random.default_rng(7), []
    for file_id, size in enumerate([1200, 300, 150, 90, 1, 40]):
        columns = (
            rng.normal(size=size).round(1),
            rng.integers(0, 4, size),
            rng.random(size) < 0.3,
        )
        rows += [(file_id, *map(float, values)) for values in zip(*columns)]
    rows += [(3, -0.0, 9.0, None), (6, None, math.inf, 1.0)]
    pairs = [(2, 0), (3, 1), (4, 0), (5, 1), (6, 1), (1, 0), (0, 77)]

    def build_report(session):
        files_df = make_df(session, "file_id long, a double, b double, c double", rows)
        pairs_df = make_df(session, "file_id long, baseline_id long", pairs)
        return shared_baselines.report_against_baselines(
            files_df, pairs_df, ["a", "b", "c"]
        ).toArrow()

    with mock.patch.object(
        shared_baselines, "_report_on_copies", side_effect=AssertionError
    ):
        report = build_report(spark)
    assert len(set(report["method"].to_pylist())) == 5
    assert diff_tables(report, build_report(large_spark)) == ""
