"""Streaming alerts that identify which feature drifted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.clock import TICK_SECONDS, ceil_time
from tidemark.operators.episodes import transitions
from tidemark.operators.profiles import Profile
from tidemark.operators.rules import RuleBook
from tidemark.sources.actions import together
from tidemark.sources.stores import MergeOnReadTable
from tidemark.streaming.alerts import Clock, HeldRules
from tidemark.streaming.windows import DriftConsumer

GAUGE_INTERVAL_SECONDS = 10

_EPISODE_KEY = ["alertname", "model_name", "feature", "active_at"]
_ALERT_SCHEMA = """
    alertname string, model_name string, feature string, active_at timestamp, fired_at timestamp,
    resolved_at timestamp, value double, severity string, summary string"""


class FeatureAlertConsumer(DriftConsumer):
    """Updates the drift gauges with each check's scores and evaluates alert rules against them.

    The ``gauges`` table holds the latest PSI per model and feature, with the mean under 'overall'.
    Alerts are upserted into the ``alerts`` table, and each firing and resolution is appended to the
    ``alert_outbox`` log.
    """

    def __init__(
        self, spark: SparkSession, folder: str, profile: Profile, rules: RuleBook
    ) -> None:
        super().__init__(spark, folder, profile)
        self._clock = Clock(self)
        self._rules = HeldRules(self, rules, GAUGE_INTERVAL_SECONDS)
        self._alerts = MergeOnReadTable(spark, f"{folder}/alerts", _EPISODE_KEY)

    def alerts(self) -> DataFrame:
        """Return the state of every fired alert, assuming no more messages arrive."""
        finalized = self._alerts.read(_ALERT_SCHEMA)
        step = self._alerts.next_step() - 1
        pending_tick = self._clock.unsettled_tick(step)
        if pending_tick is None:
            return finalized
        provisional = _select_fired_alerts(self._rules.preview(pending_tick, step))
        return provisional.unionByName(
            finalized.join(provisional, _EPISODE_KEY, "left_anti")
        )

    def process(self, batch_df: DataFrame, step: int) -> None:
        super().process(batch_df, step)
        ticks = self._clock.advance(batch_df, step)
        scores = self._scores(step)
        fired = _select_fired_alerts(
            self._rules.evaluate(
                self._rules.levels(_build_gauge_updates(scores), step), ticks, step
            )
        )
        new_transitions = transitions(fired).where(
            F.unix_seconds("tick") >= ticks.first
        )
        combined_scores = (
            self.table("gauges").read(scores.schema, before=step).union(scores)
        )
        latest_score = F.max(F.struct("message_count", "ts", "psi_score")).alias("last")
        gauges = combined_scores.groupBy("model_name", "feature").agg(latest_score)
        together(
            self.spark,
            lambda: self.table("gauges").write(
                gauges.select("*", "last.*").drop("last"), step
            ),
            lambda: self.log("alert_outbox", "json").write(new_transitions, step),
            lambda: self._alerts.upsert(fired, step),
        )

    def _scores(self, step: int) -> DataFrame:
        overall_scores = (
            self.log("checks").read_step(step).withColumn("feature", F.lit("overall"))
        )
        scores = overall_scores.unionByName(self.log("feature_scores").read_step(step))
        return scores.where("psi_score IS NOT NULL").selectExpr(
            "topic AS model_name", "feature", "message_count", "ts", "psi_score"
        )


def _build_gauge_updates(scores: DataFrame) -> DataFrame:
    """Build updates for both gauges, each visible from the first tick after the next sample."""
    unpivot_expr = """stack(2,
        'drift_detection_psi_score', map('feature', feature, 'model_name', model_name),
        'feature_drift_psi_score', map('feature_name', feature, 'model_name', model_name))"""
    return (
        scores.selectExpr("*", f"{unpivot_expr} AS (metric, labels)")
        .where("metric = 'drift_detection_psi_score' OR feature <> 'overall'")
        .select(
            "metric",
            "labels",
            F.col("psi_score").alias("value"),
            F.unix_seconds(
                ceil_time(ceil_time("ts", GAUGE_INTERVAL_SECONDS), TICK_SECONDS)
            ).alias("since"),
            F.col("message_count").alias("turn"),
        )
    )


def _select_fired_alerts(episodes: DataFrame) -> DataFrame:
    labels = F.map_from_entries("label_entries")
    return episodes.where("fired_at IS NOT NULL").select(
        "alertname",
        labels["model_name"].alias("model_name"),
        F.coalesce(labels["feature"], labels["feature_name"]).alias("feature"),
        *("active_at", "fired_at", "resolved_at", "value", "severity", "summary"),
    )
