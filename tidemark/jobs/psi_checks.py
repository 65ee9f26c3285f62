"""Scheduled PSI checks for daily batches, a standalone decile check, and profile storage."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.bands import DRIFT_STATUS, DRIFT_VERDICT
from tidemark.jobs.drift_log import DriftLog, build_log_entries
from tidemark.operators.binning import DEFAULT_BINS, quantile_edges
from tidemark.operators.drift import quantile_psi
from tidemark.operators.profiles import Bins, Profile, profile_rows
from tidemark.sources.actions import together
from tidemark.sources.scratch import materialize
from tidemark.sources.stores import AppendOnlyLog, SnapshotTable
from tidemark.sources.tables import FEATURES, MODEL_KEY

logger = logging.getLogger(__name__)

_COMPARISON_KEYS = ["model_name", "batch_date", "feature"]


def store_profile(
    baseline: DataFrame, folder: str, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Rebuild the ``profile`` table rows for the models in ``baseline``, preserving all others."""
    table = SnapshotTable(baseline.sparkSession, f"{folder}/profile")
    bins = Bins.equal_width(baseline, features, MODEL_KEY)
    rebuilt_df = profile_rows(bins, baseline)
    # A rebuilt model with no finite values has no new rows, but its old rows must still be removed.
    unchanged_df = table.read(rebuilt_df.schema).join(
        bins.groups.table, list(MODEL_KEY), "left_anti"
    )
    table.write(unchanged_df.unionByName(rebuilt_df))
    return table.read(rebuilt_df.schema)


def load_profile(
    spark: SparkSession, folder: str, features: Sequence[str] = FEATURES
) -> Profile:
    """Load the profile written by :func:`store_profile`, raising an error if none exists."""
    return Profile.from_rows(
        SnapshotTable(spark, f"{folder}/profile").read(), features, MODEL_KEY
    )


def check_batches(
    profile: Profile, current: DataFrame, folder: str, batch_date: dt.date | None = None
) -> DataFrame:
    """Score the batch for ``batch_date``, or all batches if omitted, and persist the results.

    Scores go to the drift log and its outbox, the latest scores to the ``gauges`` table, and
    comparisons missing baseline or current data to the ``failed`` log. Reruns add no duplicates.
    """
    if batch_date is not None:
        current = current.where(F.col("batch_date") == batch_date)
    status_code = DRIFT_STATUS.code("psi_score")
    scores = materialize(
        profile.compare(current, per=["batch_date"])
        .select(*_COMPARISON_KEYS, "n_cur", "psi_score", "drift_status")
        .withColumns({"status_code": status_code, "alert": status_code > 0})
    )
    spark = current.sparkSession
    entries = build_log_entries(
        scores.where("psi_score IS NOT NULL"), _COMPARISON_KEYS, F.current_timestamp()
    )
    entries, failures = (
        df.withColumn("day", F.col("batch_date"))
        for df in (entries, _failed_comparisons(profile, scores, batch_date))
    )
    together(
        spark,
        lambda: DriftLog(spark, folder, by_day=True).append_new(
            entries, _COMPARISON_KEYS
        ),
        lambda: AppendOnlyLog(spark, f"{folder}/failed", "json", ("day",)).append_new(
            failures, _COMPARISON_KEYS
        ),
        lambda: _update_gauges(SnapshotTable(spark, f"{folder}/gauges"), scores),
    )
    return scores


def _failed_comparisons(
    profile: Profile, scores: DataFrame, batch_date: dt.date | None
) -> DataFrame:
    batch_dates = (
        F.array(F.lit(batch_date))
        if batch_date
        else scores.agg(F.collect_set("batch_date")).scalar()
    )
    expected_df = profile.histograms.table.select(
        "model_name", "feature", batch_dates.alias("days")
    ).select("model_name", F.explode("days").alias("batch_date"), "feature")
    missing_df = expected_df.join(scores, _COMPARISON_KEYS, "left_anti")
    unscored_df = scores.where("psi_score IS NULL")
    return unscored_df.selectExpr(
        *_COMPARISON_KEYS, "'no finite baseline value' AS reason"
    ).unionByName(
        missing_df.selectExpr(*_COMPARISON_KEYS, "'no current rows' AS reason")
    )


def _update_gauges(gauges: SnapshotTable, scores: DataFrame) -> None:
    """Keep the latest batch per model and feature, so backfills never overwrite newer scores."""
    incoming_df = scores.select(
        "model_name", "feature", "batch_date", "psi_score", "status_code"
    )
    existing_df = gauges.read(incoming_df.schema)
    gauges.write(
        incoming_df.withColumn("is_fresh", F.lit(True))
        .unionByName(existing_df.withColumn("is_fresh", F.lit(False)))
        .groupBy("model_name", "feature")
        .agg(
            F.expr(
                "max(struct(batch_date, is_fresh, psi_score, status_code)) AS newest"
            )
        )
        .select("model_name", "feature", "newest.*")
        .drop("is_fresh")
    )


def check_on_quantiles(
    baseline: DataFrame,
    current: DataFrame,
    features: Sequence[str],
    by: Sequence[str] = (),
    buckets: int = DEFAULT_BINS,
) -> DataFrame:
    """Compute PSI and a verdict on exact baseline quantiles; warn if ties reduce the bin count."""
    bins = Bins.of(
        quantile_edges(baseline, features, by, buckets), features, by, buckets
    )
    keys = [*by, "feature"]
    collapsed_edges = bins.edges().where(F.size("edges") <= buckets)
    n_affected, example = collapsed_edges.agg(
        F.count("*"), F.min(F.to_json(F.struct(*keys)))
    ).first()
    if n_affected:
        logger.warning(
            "ties leave %d features under %d bins, such as %s",
            n_affected,
            buckets,
            example,
        )
    return quantile_psi(bins, baseline, current).select(
        *keys, "n_bins", "psi_score", DRIFT_VERDICT.label("psi_score").alias("verdict")
    )
