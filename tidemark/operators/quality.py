"""Quality metrics and health checks for production models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.bands import LIKELY_DRIFT_THRESHOLD
from tidemark.functions.clock import utc_date
from tidemark.functions.numeric import finite_or_null
from tidemark.operators.drift import mean_psi
from tidemark.operators.joins import Lookup
from tidemark.operators.messages import prediction_inputs
from tidemark.operators.metrics import latest_overall_psi, latest_quality
from tidemark.operators.profiles import Profile
from tidemark.operators.registry import VERSION_KEY, is_deployed

MIN_ACCURACY = 0.8
MIN_CONFIDENCE = 0.7


def accuracy() -> Column:
    """Return an aggregate for the fraction of correct predictions among labelled rows."""
    return F.expr("avg(int(prediction = target))")


def served_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute accuracy and mean confidence per model version over deduplicated predictions."""
    return (
        predictions.drop("ts", "features")
        .fillna("unknown", ["model_version"])
        .distinct()
        .groupBy("model_name", "model_version")
        .agg(
            F.count("*").alias("n_predictions"),
            F.count("target").alias("n_labelled"),
            accuracy().alias("accuracy"),
            F.avg(finite_or_null("confidence")).alias("mean_confidence"),
        )
    )


def daily_accuracy_and_drift(predictions: DataFrame, profile: Profile) -> DataFrame:
    """Compute accuracy and the mean PSI of the input features per model and day."""
    daily_keys = ["model_name", "event_date"]
    features = profile.bins.features
    deduplicated_df = (
        prediction_inputs(predictions, features)
        .withColumn("event_date", utc_date("ts"))
        .select("prediction_id", *daily_keys, "prediction", "target", *features)
        .distinct()
    )
    daily_quality = deduplicated_df.groupBy(*daily_keys).agg(
        F.count("*").alias("n_predictions"), accuracy().alias("accuracy")
    )
    daily_drift = mean_psi(
        profile.compare(deduplicated_df, per=["event_date"]), daily_keys
    )
    return daily_quality.join(daily_drift, daily_keys).select(
        *daily_quality.columns,
        "avg_psi",
        "drift_status",
        (F.col("accuracy") < MIN_ACCURACY).alias("degraded"),
    )


def deployed_health(versions: DataFrame, events: DataFrame) -> DataFrame:
    """Return deployed versions with their latest metrics; missing metrics never set ``at_risk``."""
    deployed_versions = versions.where(is_deployed()).select(
        *VERSION_KEY, "deployment_status"
    )
    version_metrics = deployed_versions.join(
        latest_quality(events), VERSION_KEY, "left"
    )
    is_at_risk = (
        (F.col("live_accuracy") < MIN_ACCURACY)
        | (F.col("live_confidence") < MIN_CONFIDENCE)
        | (F.col("latest_psi") > LIKELY_DRIFT_THRESHOLD)
    )
    psi_lookup = Lookup.of(latest_overall_psi(events), ["model_name"])
    return psi_lookup.onto(version_metrics).withColumn(
        "at_risk", is_at_risk.eqNullSafe(True)
    )
