"""Classifier training, scoring, retraining and production performance monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.bands import POSSIBLE_DRIFT_THRESHOLD
from tidemark.jobs import csv_models, training
from tidemark.jobs.challengers import evaluate_challengers
from tidemark.jobs.registry import ModelRegistry
from tidemark.jobs.training import DEFAULT_MODEL_NAME, model_folder
from tidemark.ml.classifier import MODEL_VERSION, Classifier
from tidemark.ml.fleet import ModelFleet
from tidemark.ml.split import usable_rows
from tidemark.operators import count_windows, quality
from tidemark.operators.backtest import RETRAIN_THRESHOLD
from tidemark.operators.joins import spread
from tidemark.operators.metrics import latest_overall_psi
from tidemark.operators.prepare import feature_columns
from tidemark.operators.profiles import Profile
from tidemark.plans.messages import window_drift
from tidemark.sources.csv_drops import resolve_csv_files
from tidemark.sources.scratch import resolve_output_dir
from tidemark.sources.tables import (
    FEATURES,
    MODEL_KEY,
    TOPIC_KEY,
    read_with_inferred_schema,
    read_table,
)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random 80/20 train/test split of the usable baseline rows."""
    return usable_rows(_read_baseline(spark, data_dir)).select(
        "row_id", *MODEL_KEY, "target", "split"
    )


def train_classifier(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    model_name: str = DEFAULT_MODEL_NAME,
) -> DataFrame:
    """Train and save one random forest on all baselines; return predictions for the usable rows."""
    usable_df = usable_rows(spread(_read_baseline(spark, data_dir), "row_id"))
    model_path = model_folder(resolve_output_dir(spark, out, "training"), model_name)
    predictions = Classifier.train(usable_df, model_path).predict(usable_df)
    return predictions.select("row_id", "split", "target", "prediction")


def train_per_model(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Train, save and evaluate a random forest for each model on its own baseline."""
    results = ModelFleet(spark, resolve_output_dir(spark, out, "fleet")).train(
        _read_baseline(spark, data_dir)
    )
    return results.select(
        *MODEL_KEY, "usable_rows", "training_samples", "test_samples", "accuracy"
    )


def score_batch(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    model_name: str = DEFAULT_MODEL_NAME,
) -> DataFrame:
    """Score the current rows with the saved classifier, training it first if none exists."""
    baseline, current = _read_model_inputs(spark, data_dir)
    output_dir = resolve_output_dir(spark, out, "scoring")
    classifier = training.stored_or_trained(
        baseline, model_folder(output_dir, model_name)
    )
    return training.score_and_publish(classifier, current, output_dir).select(
        "row_id",
        *MODEL_KEY,
        "prediction",
        "confidence",
        F.lit(MODEL_VERSION).alias("model_version"),
    )


def score_per_model(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Score each current row with its model's random forest, training the fleet first if needed."""
    baseline, current = _read_model_inputs(spark, data_dir)
    fleet = _load_or_train_fleet(baseline, out)
    predictions = fleet.predict(
        training.scorable_rows(current, feature_columns(baseline))
    )
    return predictions.select("row_id", *MODEL_KEY, "prediction", "confidence")


def retrain_and_compare(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Retrain each model to full depth on production data; promote it if it beats the champion."""
    baseline, current = _read_model_inputs(spark, data_dir)
    return evaluate_challengers(
        _load_or_train_fleet(baseline, out), current, feature_columns(baseline)
    )


def csv_train_and_score(
    spark: SparkSession, data_dir: str, out: str | None = None, pairs: str | None = None
) -> DataFrame:
    """Train a random forest on each training CSV's own features and score the subsequent files.

    Files are read from the ``batch_files`` table by default. If ``pairs`` is given (a CSV or
    Parquet manifest of ``file_id``, ``baseline_id`` and ``file_name``), they are read directly
    from ``data_dir`` instead.
    """
    output_dir = resolve_output_dir(spark, out, "csv-models")
    return csv_models.train_and_score(
        resolve_csv_files(spark, data_dir, pairs, f"{output_dir}/drops"), output_dir
    )


def train_score_watch(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    model_name: str = DEFAULT_MODEL_NAME,
) -> DataFrame:
    """Run the weekly pipeline: clean, train, score, check the scored rows for drift, and report."""
    output_dir = resolve_output_dir(spark, out, "weekly")
    return training.train_score_and_watch(
        *_read_model_inputs(spark, data_dir), output_dir, model_name
    )


def retrain_on_drift(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    threshold: float = RETRAIN_THRESHOLD,
) -> DataFrame:
    """Retrain the models whose latest reported drift score exceeds the threshold."""
    psi_scores = latest_overall_psi(read_table(spark, data_dir, "metric_events"))
    output_dir = resolve_output_dir(spark, out, "retraining")
    decisions = training.retrain_drifted(
        _read_baseline(spark, data_dir), psi_scores, output_dir, threshold
    )
    return decisions.select(
        *MODEL_KEY, "latest_psi", "usable_rows", "retrained", "accuracy"
    )


def drift_to_new_version(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    threshold: float = POSSIBLE_DRIFT_THRESHOLD,
) -> DataFrame:
    """Retrain, register and deploy a new version for each topic whose latest check shows drift."""
    output_dir = resolve_output_dir(spark, out, "release")
    check_summary = count_windows.summarise_checks(
        window_drift(spark, data_dir), TOPIC_KEY
    )
    latest_checks = check_summary.withColumnRenamed("topic", "model_name")
    registry = ModelRegistry(
        spark, output_dir, read_table(spark, data_dir, "model_versions")
    )
    baseline = _read_baseline(spark, data_dir)
    return training.release_drifted(
        baseline, latest_checks, registry, output_dir, threshold
    ).select(
        *MODEL_KEY,
        "latest_psi",
        "usable_rows",
        "accuracy",
        "previous_version",
        "version",
        "deployment_status",
    )


def served_model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy on the available labels and mean confidence per served model version."""
    return quality.served_accuracy(read_table(spark, data_dir, "served_predictions"))


def accuracy_versus_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily accuracy and input drift per model to show whether drift degrades accuracy."""
    profile = Profile.of(_read_baseline(spark, data_dir), FEATURES, MODEL_KEY)
    predictions = read_table(spark, data_dir, "served_predictions")
    return quality.daily_accuracy_and_drift(predictions, profile)


def _load_or_train_fleet(baseline: DataFrame, out: str | None) -> ModelFleet:
    fleet = ModelFleet(
        baseline.sparkSession, resolve_output_dir(baseline.sparkSession, out, "fleet")
    )
    if not fleet.is_stored():
        fleet.train(baseline)
    return fleet


def _read_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the baseline with an inferred schema so training can detect feature columns by name."""
    return read_with_inferred_schema(spark, data_dir, "baseline_rows")


def _read_model_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return _read_baseline(spark, data_dir), read_with_inferred_schema(
        spark, data_dir, "current_rows"
    )
