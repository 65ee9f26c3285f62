"""Queries over model registry versions and the register, deploy and evaluate calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tidemark.operators import registry
from tidemark.operators.quality import deployed_health
from tidemark.operators.registry import EVENT_TYPES, VERSION_KEY
from tidemark.sources.scratch import resolve_output_dir
from tidemark.sources.stores import SnapshotTable
from tidemark.sources.tables import (
    FEATURES,
    MODEL_KEY,
    read_baseline_and_current,
    read_table,
)


def latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's highest version (the load and deploy default) and next version number."""
    return registry.latest_versions(_read_model_versions(spark, data_dir)).drop("parts")


def model_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each model's versions by training date, newest first."""
    return registry.version_history(_read_model_versions(spark, data_dir))


def registry_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total and deployed version counts and the mean accuracy across all versions."""
    return registry.registry_totals(_read_model_versions(spark, data_dir))


def model_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count registered versions by model type, ranked by descending frequency."""
    return registry.type_counts(_read_model_versions(spark, data_dir))


def deployed_model_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each deployed version's latest metrics, flagged if any breaches an alert threshold."""
    return deployed_health(
        _read_model_versions(spark, data_dir),
        read_table(spark, data_dir, "metric_events"),
    )


def register_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a version number and fill in default metadata for each register call."""
    return registry.new_versions(
        _read_model_versions(spark, data_dir), _read_registry_calls(spark, data_dir)
    ).selectExpr(
        "call_id",
        *VERSION_KEY,
        "model_type",
        "accuracy",
        "features",
        "size(hyperparameters) AS n_hyperparameters",
        "training_date",
        "deployment_status",
        "model_path",
    )


def served_version_audit(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Count predictions by point-in-time version status; save those from undeployed versions."""
    predictions = read_table(spark, data_dir, "served_predictions")
    versions = _read_model_versions(spark, data_dir)
    calls = _read_registry_calls(spark, data_dir)
    predictions_with_status = registry.with_status_as_of_prediction(
        predictions, versions, calls
    )
    findings_table = SnapshotTable(
        spark, f"{resolve_output_dir(spark, out, 'version-audit')}/findings"
    )
    findings_table.write(predictions_with_status.where("NOT deployed").drop("deployed"))
    return predictions_with_status.groupBy(
        *MODEL_KEY, "model_version", "status", "deployed"
    ).agg(
        F.count("*").alias("n_predictions"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def _read_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_versions")


def _read_registry_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "registry_calls")
