"""Dispatch notifications as alerts fire and resolve, using route and inhibition rule tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.clock import utc_date
from tidemark.jobs.alerting import DECISION, NOTICE, outbox_messages, receiver_outbox
from tidemark.operators import policies, routing
from tidemark.operators.routing import STANDARD_POLICY, Policy
from tidemark.sources.actions import together
from tidemark.sources.id_sets import IdSet
from tidemark.sources.scratch import materialize_with_metrics
from tidemark.sources.stores import TieredLog
from tidemark.sources.tables import SCHEMAS
from tidemark.streaming.consumer import Consumer

ALERT_CHANGE_KEY = ("alert_id", "resolved_at")

_ALERT_SCHEMA = SCHEMAS["received_alerts"]
_ALERT_DETAIL_COLUMNS = (
    "alertname",
    "labels",
    "severity",
    "team",
    "fired_at",
    "summary",
)


class PolicyDispatcher(Consumer):
    """Routes each notification when it is due, writing to the ``decisions`` and ``outbox`` logs.

    The clock is the maximum event time seen so far. The cost of a micro-batch scales with its own
    changes and the alerts still ``firing``. For in-order input, the decisions match those of
    :func:`~tidemark.jobs.alerting.dispatch_by_tables` regardless of micro-batch boundaries.

    Decisions are never retracted, even for a late source alert or resolution, or a new route or
    rule. A late alert gets all its notifications at once, each inhibited by the alerts firing at
    its time; the relevant daily partitions of the ``ended`` log are read for this. Further updates
    to a resolved alert are ignored.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        routes: DataFrame,
        inhibit_rules: DataFrame,
        policy: Policy = STANDARD_POLICY,
    ) -> None:
        super().__init__(spark, folder)
        self.routes = routes
        self.rules = inhibit_rules
        self.policy = policy
        self._ended = TieredLog(
            spark, f"{folder}/ended", ["resolved_at"], _day("resolved_at")
        )
        self._ended_ids = IdSet(spark, f"{folder}/ended_ids", "alert_id")

    @staticmethod
    def changes(alerts: DataFrame) -> DataFrame:
        """Convert stored alerts into firing and resolution events, with event time in ``ts``."""
        firing = alerts.withColumn("resolved_at", F.lit(None).cast("timestamp"))
        events = firing.unionByName(alerts.where("resolved_at IS NOT NULL"))
        return events.withColumn("ts", F.greatest("fired_at", "resolved_at"))

    def decisions(self) -> DataFrame:
        """Return the route, any inhibition rule and sent status per notification and receiver."""
        return self.log("decisions").read().select(*DECISION)

    def process(self, batch_df: DataFrame, step: int) -> None:
        (previous_us, now_us), (alerts, earliest_new_us) = together(
            self.spark,
            lambda: self._advance(batch_df, step),
            lambda: self._in_play(batch_df, step),
        )
        source_alerts = alerts.drop("heard")
        if None not in (previous_us, earliest_new_us) and earliest_new_us < previous_us:
            source_alerts = source_alerts.unionByName(
                self._ended_after(earliest_new_us, step)
            )
        decisions = policies.apply_notification_policies(
            self._due(alerts, previous_us, now_us),
            source_alerts,
            self.routes,
            self.rules,
            self.policy.default_receiver,
            announced=F.col("heard"),
        )
        # Derive later writes from the persisted decisions, in case the tables change before a retry.
        self.log("decisions").write(decisions, step)
        sent = self.log("decisions").read_step(step, decisions.schema).where("sent")
        notified_alerts = sent.select("alert_id", "sent").distinct()
        firing = (
            alerts.where("resolved_at IS NULL")
            .join(notified_alerts, "alert_id", "left")
            .withColumn("heard", F.coalesce("sent", "heard", F.lit(False)))
            .drop("sent")
        )
        resolved = alerts.where("resolved_at IS NOT NULL").drop("heard")
        outbox = receiver_outbox(self.spark, self.folder)
        together(
            self.spark,
            lambda: outbox.write(outbox_messages(sent, self.policy), step),
            lambda: self.table("firing").write(firing, step),
            lambda: self._ended.append(resolved, step),
            lambda: self._ended_ids.add(resolved, step),
        )

    def _advance(self, batch_df: DataFrame, step: int) -> tuple[int | None, int | None]:
        """Advance the event-time clock and return its previous and new values in microseconds."""
        clock = self.table("clock")
        previous_clock = clock.read("now_us long", before=step).selectExpr(
            "now_us AS before_us", "now_us"
        )
        event_times = batch_df.selectExpr(
            "NULL", "unix_micros(greatest(fired_at, resolved_at))"
        )
        previous_us, now_us = (
            previous_clock.union(event_times)
            .agg(F.max("before_us"), F.max("now_us"))
            .first()
        )
        clock.write(
            self.spark.range(1).select(F.lit(now_us).cast("long").alias("now_us")), step
        )
        return previous_us, now_us

    def _in_play(self, batch_df: DataFrame, step: int) -> tuple[DataFrame, int | None]:
        """Return previously firing and new alerts, and the earliest firing time of the new ones.

        ``heard`` indicates whether a notification was sent for the alert, and is null if it is new.
        """
        firing = self.table("firing").read(
            f"{_ALERT_SCHEMA}, heard boolean", before=step
        )
        merged = (
            firing.unionByName(batch_df, allowMissingColumns=True)
            .groupBy("alert_id")
            .agg(
                *[F.any_value(name).alias(name) for name in _ALERT_DETAIL_COLUMNS],
                F.min("resolved_at").alias("resolved_at"),
                F.max("heard").alias("heard"),
            )
        )
        earliest_new_expr = F.expr(
            "unix_micros(min(if(heard IS NULL, fired_at, NULL)))"
        )
        alerts, (earliest_new_us,) = materialize_with_metrics(
            self._ended_ids.unseen(merged, step), earliest_new_expr
        )
        return alerts, earliest_new_us

    def _due(
        self, alerts: DataFrame, previous_us: int | None, now_us: int | None
    ) -> DataFrame:
        """Return the due notifications not handled by an earlier batch, with their group keys."""
        is_new = F.isnull("heard")
        pending_since = F.when(is_new, F.col("fired_at")).otherwise(
            _time((previous_us or 0) + 1)
        )
        due = routing.notices(
            alerts, _time(now_us), self.policy, F.least(pending_since, "resolved_at")
        )
        due = due.where(is_new | (F.col("notice") != "firing"))
        grouped = routing.with_group(due, "notify_at", self.policy)
        return grouped.select(
            *self.policy.group_by, "window_start", *NOTICE, "summary", "heard"
        )

    def _ended_after(self, time_us: int, step: int) -> DataFrame:
        since = _time(time_us)
        predicate = (F.col("period") >= _day(since)) & (F.col("resolved_at") > since)
        return self._ended.read(_ALERT_SCHEMA, step, predicate)


def _time(micros: int | None) -> Column:
    return F.timestamp_micros(F.lit(micros).cast("long"))


def _day(time_col: Column | str) -> Column:
    return F.unix_date(utc_date(time_col))
