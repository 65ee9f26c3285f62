"""Route and inhibit alerts using route and rule tables of any size.

A row's *matchers* are a map of the labels that an alert must have. An alert's ``alertname``,
``severity`` and ``team`` columns are treated as labels and override labels of the same name.
Absent, null and empty values are equivalent, so an empty matcher requires the label to be missing,
and an empty map matches every alert.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.labels import label
from tidemark.operators.intervals import mark_covered
from tidemark.operators.joins import Lookup
from tidemark.operators.routing import OWN_COLUMNS

# Sentinel entry added to every alert, so matchers with no non-empty value still have a join key.
_WILDCARD_MATCHER = "array(named_struct('key', '', 'value', ''))"


def all_labels() -> Column:
    """Merge an alert's ``OWN_COLUMNS`` into its labels and drop empty values."""
    column_labels = F.map_from_arrays(F.lit(list(OWN_COLUMNS)), F.array(*OWN_COLUMNS))
    other_labels = F.map_filter("labels", lambda name, _: ~name.isin(*OWN_COLUMNS))
    return F.map_filter(
        F.map_concat(column_labels, other_labels), lambda _, value: value != ""
    )


def match_alerts(alerts: DataFrame, policies: DataFrame) -> DataFrame:
    """Join each alert to every distinct policy row whose ``matchers`` its ``labels`` satisfy.

    This is relational division: a row matches if its satisfied and total matcher counts are equal.
    Joining on all matchers would pair each alert with every route that names its severity, so only
    the most selective matcher is used as the join key, and the count is checked after the join.
    """
    alert_entries = alerts.withColumn(
        "_entry", F.expr(f"explode(map_entries(labels) || {_WILDCARD_MATCHER})")
    )
    entry_counts = Lookup.of(
        alert_entries.groupBy("_entry").agg(F.count("*").alias("_alerts")), ["_entry"]
    )
    matchers_df = policies.withColumn("matchers", F.map_entries("matchers"))
    non_empty_sql = "filter(matchers, own -> own.value <> '')"
    policy_entries = matchers_df.withColumn(
        "_entry", F.expr(f"explode({non_empty_sql} || {_WILDCARD_MATCHER})")
    )
    join_key = F.expr("min(struct(ifnull(_alerts, 0), _entry))._entry AS _entry")
    keyed_policies = (
        entry_counts.onto(policy_entries).groupBy(*matchers_df.columns).agg(join_key)
    )
    n_matched = F.size(
        F.filter(
            "matchers",
            lambda matcher: label("labels", matcher["key"]) == matcher["value"],
        )
    )
    candidates = Lookup.of(keyed_policies, ["_entry"]).onto(alert_entries, "inner")
    return candidates.where(n_matched == F.size("matchers")).drop("_entry", "matchers")


def resolve_receivers(alerts: DataFrame, routes: DataFrame) -> DataFrame:
    """Return the lowest applied ``route_id`` for each ``alert_id`` and ``receiver``.

    Matching routes apply in ID order, up to and including the first where ``keep_going`` is false.
    Unmatched alerts are omitted.
    """
    applied_routes = _evaluate_routes(alerts, routes).where("applies")
    return applied_routes.groupBy("alert_id", "receiver").agg(
        F.min("route_id").alias("route_id")
    )


def route_usage(alerts: DataFrame, routes: DataFrame) -> DataFrame:
    """Compute usage counts and a ``status`` per ``route_id`` and ``receiver`` over distinct alerts.

    A route is *unused* if it matches no alert, and *shadowed* if an earlier route always stops
    evaluation first; ``shadowed_by`` is the lowest route ID that ever does. ``n_needed`` counts the
    alerts it applies to for which it is the only route to its receiver, or for which it blocks a
    later route. If there are none, it is *redundant*: removing only this route would not have
    changed any notifications. Any other route is *needed*.
    """
    route_keys = ["route_id", "receiver"]
    needed_sql = """applies AND (
        count_if(applies) OVER (PARTITION BY alert_id, receiver) = 1
        OR NOT keep_going AND route_id < max(route_id) OVER (PARTITION BY alert_id))"""
    # Rows with the same ID and receiver form one route, which is counted once per alert.
    usage = (
        _evaluate_routes(alerts, routes)
        .groupBy("alert_id", *route_keys, "stop", "applies")
        .agg(F.every("keep_going").alias("keep_going"))
        .withColumn("needed", F.expr(needed_sql))
        .groupBy(*route_keys)
        .agg(
            F.expr("count(*) AS n_fitting"),
            F.expr("count_if(applies) AS n_applying"),
            F.expr("count_if(needed) AS n_needed"),
            F.expr("min(if(applies, NULL, stop)) AS shadowed_by"),
        )
    )
    status_sql = """CASE WHEN n_fitting = 0 THEN 'unused' WHEN n_applying = 0 THEN 'shadowed'
        WHEN n_needed = 0 THEN 'redundant' ELSE 'needed' END"""
    return (
        routes.select(*route_keys)
        .distinct()
        .join(usage, route_keys, "left")
        .fillna(0, ["n_fitting", "n_applying", "n_needed"])
        .withColumn("status", F.expr(status_sql))
    )


def find_inhibiting_rules(
    due_notifications: DataFrame, alerts: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return ``alert_id``, ``notify_at`` and the lowest ``rule_id`` per inhibited notification.

    A rule inhibits its targets while a source alert with the same ``equal_labels`` values is
    firing. An alert that matches both sides is inhibited only by sources that are not also targets.
    """
    unpivot_sql = "stack(2, true, source_matchers, false, target_matchers) AS (as_source, matchers)"
    labelled_alerts = alerts.select(
        "alert_id", "fired_at", "resolved_at", all_labels().alias("labels")
    )
    rule_matches = (
        match_alerts(
            labelled_alerts, rules.selectExpr("rule_id", "equal_labels", unpivot_sql)
        )
        .withColumn(
            "agreed", F.transform("equal_labels", lambda name: label("labels", name))
        )
        .groupBy("alert_id", "fired_at", "resolved_at", "rule_id", "agreed")
        .agg(
            F.expr("any(as_source) AS is_source"),
            F.expr("any(NOT as_source) AS is_target"),
        )
    )
    # Targets that are also sources use a separate scope, containing only source-only intervals.
    scope_template = "to_json(struct(rule_id, agreed, {} AS of_sources)) AS scope"
    source_intervals = (
        rule_matches.where("is_source")
        .withColumn(
            "entered", F.expr("explode(array_distinct(array(false, NOT is_target)))")
        )
        .selectExpr(
            scope_template.format("entered"), "alert_id", "fired_at", "resolved_at"
        )
        .toDF("scope", "interval_id", "start", "end")
    )
    targets = rule_matches.where("is_target").join(
        due_notifications.select("alert_id", "notify_at"), "alert_id"
    )
    notification_times = targets.selectExpr(
        scope_template.format("is_source"), "notify_at AS at", "alert_id", "rule_id"
    )
    return (
        mark_covered(notification_times, source_intervals)
        .where("covered")
        .groupBy("alert_id", F.col("at").alias("notify_at"))
        .agg(F.min("rule_id").alias("rule_id"))
    )


def apply_notification_policies(
    due_notifications: DataFrame,
    alerts: DataFrame,
    routes: DataFrame,
    rules: DataFrame,
    default_receiver: str,
    announced: Column | bool = False,
) -> DataFrame:
    """Add ``receiver``, ``route_id``, ``rule_id`` and ``sent`` to distinct alerts' notifications.

    A resolved notification is never inhibited, but is sent only if another notification for its
    alert is sent, or if the alert was ``announced`` before this batch.
    """
    is_firing = F.col("notice") != "resolved"
    inhibited = find_inhibiting_rules(due_notifications.where(is_firing), alerts, rules)
    should_notify = is_firing & F.isnull("rule_id")
    was_notified = F.max((should_notify | announced).eqNullSafe(True)).over(
        Window.partitionBy("alert_id")
    )
    return (
        due_notifications.join(inhibited, ["alert_id", "notify_at"], "left")
        .withColumn("rule_id", F.when(is_firing, F.col("rule_id")))
        .withColumn("sent", F.when(is_firing, should_notify).otherwise(was_notified))
        .join(resolve_receivers(alerts, routes), "alert_id", "left")
        .fillna(default_receiver, ["receiver"])
    )


def _evaluate_routes(alerts: DataFrame, routes: DataFrame) -> DataFrame:
    """Match alerts to routes, adding the terminating route ID ``stop`` and an ``applies`` flag."""
    matches = match_alerts(
        alerts.select("alert_id", all_labels().alias("labels")), routes
    )
    stop_route_id = F.min(F.when(~F.col("keep_going"), F.col("route_id")))
    matches_with_stop = matches.withColumn(
        "stop", stop_route_id.over(Window.partitionBy("alert_id"))
    )
    return matches_with_stop.withColumn(
        "applies", F.expr("route_id <= ifnull(stop, route_id)")
    )
