"""Per-column statistical drift tests, drift reports and dataset-level drift detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.jobs import reports
from tidemark.operators import sketches, two_sample
from tidemark.operators.comparison import Comparison
from tidemark.operators.perturb import SEED
from tidemark.sources.csv_drops import resolve_csv_files
from tidemark.sources.scratch import resolve_output_dir
from tidemark.sources.tables import (
    FEATURES,
    MODEL_KEY,
    read_baseline_and_current,
    read_table,
)


def drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each model's columns for drift, choosing the test by column type and baseline size."""
    return two_sample.column_report(_read_full_comparison(spark, data_dir))


def dataset_drift(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Flag dataset drift per model (null if no column is testable); save the report and alerts."""
    comparison = _read_full_comparison(spark, data_dir)
    output_dir = resolve_output_dir(spark, out, "dataset-drift")
    report = reports.report_on_comparison(comparison, output_dir)
    models = (
        comparison.baseline.select(*MODEL_KEY)
        .union(comparison.current.select(*MODEL_KEY))
        .distinct()
    )
    drift_results = two_sample.detect_dataset_drift(report, MODEL_KEY)
    return models.join(drift_results, list(MODEL_KEY), "left").fillna(
        0, ["n_columns", "n_drifted"]
    )


def daily_drift_report(
    spark: SparkSession, data_dir: str, out: str | None = None, pairs: str | None = None
) -> DataFrame:
    """Compare each incoming CSV file with its baseline file; save the reports and alerts.

    Files are read from the ``batch_files`` table by default. If ``pairs`` is given (a CSV or
    Parquet manifest of ``file_id``, ``baseline_id`` and ``file_name``), they are read directly
    from ``data_dir`` instead.
    """
    output_dir = resolve_output_dir(spark, out, "daily-report")
    files = resolve_csv_files(spark, data_dir, pairs, f"{output_dir}/drops")
    return reports.report_on_files(files, output_dir).drop("threshold")


def drift_alarm_drill(
    spark: SparkSession, data_dir: str, out: str | None = None, seed: int = SEED
) -> DataFrame:
    """Verify alerting by running the report on a copy of the baseline with injected drift."""
    baseline = read_table(spark, data_dir, "baseline_rows")
    report = reports.run_alert_drill(
        baseline, resolve_output_dir(spark, out, "drill"), seed
    )
    return report.drop("n_ref", "n_cur", "threshold")


def drift_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the two-sample Kolmogorov-Smirnov test on every feature of every model."""
    return two_sample.kolmogorov_smirnov(_read_feature_comparison(spark, data_dir))


def drift_wasserstein(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's Wasserstein distance, scaled by the baseline standard deviation."""
    return two_sample.wasserstein(_read_feature_comparison(spark, data_dir))


def drift_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square goodness-of-fit test on each categorical column against the baseline."""
    return two_sample.chi_square(_read_full_comparison(spark, data_dir))


def drift_z_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a two-proportion z-test on binary columns, such as the label."""
    return two_sample.proportion_z_test(_read_full_comparison(spark, data_dir))


def drift_jensen_shannon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Jensen-Shannon distance between baseline and current category distributions."""
    return two_sample.jensen_shannon(_read_full_comparison(spark, data_dir))


def drift_ks_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the Kolmogorov-Smirnov statistic to within 0.004 in one pass, without sorting."""
    return sketches.sketched_ks(
        *read_baseline_and_current(spark, data_dir), FEATURES, MODEL_KEY
    )


def drift_wasserstein_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the Wasserstein score to within 0.0075 plus 0.5%, without sorting."""
    return sketches.sketched_wasserstein(
        *read_baseline_and_current(spark, data_dir), FEATURES, MODEL_KEY
    )


def _read_feature_comparison(spark: SparkSession, data_dir: str) -> Comparison:
    return Comparison(
        *read_baseline_and_current(spark, data_dir), FEATURES, by=MODEL_KEY
    )


def _read_full_comparison(spark: SparkSession, data_dir: str) -> Comparison:
    return Comparison(
        *read_baseline_and_current(spark, data_dir),
        [*FEATURES, "target"],
        ["segment"],
        MODEL_KEY,
    )
