"""Loading, validating, reshaping and exporting feature datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.numeric import nan_to_null
from tidemark.jobs.ingest import clean, ingest
from tidemark.operators import perturb, prepare
from tidemark.operators.csv_lines import column_overlap
from tidemark.operators.perturb import SEED
from tidemark.sources.csv_drops import LandingZone
from tidemark.sources.files import export_csv
from tidemark.sources.scratch import resolve_output_dir
from tidemark.sources.tables import (
    FEATURES,
    MODEL_KEY,
    read_with_inferred_schema,
    read_table,
)


def ingest_csv_batches(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load CSV files with differing headers into one typed table, and quarantine bad lines."""
    output_dir = resolve_output_dir(spark, out, "ingest")
    landing_zone = LandingZone(spark, f"{output_dir}/drops")
    landing_zone.deliver(read_table(spark, data_dir, "batch_files"))
    return ingest(landing_zone, output_dir)


def align_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns each CSV file shares with its baseline, and those unique to either."""
    return column_overlap(read_table(spark, data_dir, "batch_files"))


def select_features(
    spark: SparkSession, data_dir: str, prefix: str = prepare.FEATURE_PREFIX
) -> DataFrame:
    """Select the current rows' feature columns by prefix and unpivot them to long format."""
    current = read_with_inferred_schema(spark, data_dir, "current_rows")
    features = prepare.feature_columns(current, prefix)
    unpivoted = prepare.unpivot_features(current, ["row_id", *MODEL_KEY], features)
    return unpivoted.withColumn("value", nan_to_null("value"))


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and NaN values in the baseline and current rows, per model and column."""
    baseline, current = (
        prepare.count_missing_by_column(
            read_with_inferred_schema(spark, data_dir, name).drop("row_id"), MODEL_KEY
        ).select(F.lit(name).alias("table_name"), "*")
        for name in ("baseline_rows", "current_rows")
    )
    return baseline.unionByName(current)


def drop_incomplete(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Drop baseline rows with missing values, and report the read, missing and dropped counts."""
    return clean(
        read_table(spark, data_dir, "baseline_rows"),
        resolve_output_dir(spark, out, "clean"),
    )


def export_drifted_dataset(
    spark: SparkSession, data_dir: str, out: str | None = None, seed: int = SEED
) -> DataFrame:
    """Export the baseline as CSV with one feature shifted and one replaced, to test detectors."""
    shifted = perturb.shift(_read_labelled_features(spark, data_dir), "feature1", 50)
    drifted = perturb.replace_with_normal(shifted, "feature2", 1000, 10, "row_id", seed)
    return export_csv(drifted, f"{resolve_output_dir(spark, out, 'export')}/drifted")


def export_noisy_dataset(
    spark: SparkSession, data_dir: str, out: str | None = None, seed: int = SEED
) -> DataFrame:
    """Export the baseline as CSV with biased noise added to every feature and labels unchanged."""
    baseline = _read_labelled_features(spark, data_dir)
    noisy = perturb.add_noise(
        baseline, FEATURES, mean=0.5, stddev=0.5, key="row_id", seed=seed
    )
    return export_csv(noisy, f"{resolve_output_dir(spark, out, 'export')}/noisy")


def _read_labelled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    baseline = read_table(spark, data_dir, "baseline_rows")
    return baseline.select("row_id", *MODEL_KEY, *FEATURES, "target")
