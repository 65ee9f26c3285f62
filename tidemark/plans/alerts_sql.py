"""DuckDB reference queries for :mod:`tidemark.plans.alerts`."""

from tidemark.plans.common_sql import format_labels_sql
from tidemark.plans.series_sql import (
    SAMPLE_CTES,
    LAST_TICK,
    RATIO_EXPR,
    USED_RATIO_EXPR,
    as_of_sql,
    growth,
    p95,
)

_BREACH_CONDITION = """CASE op WHEN '>' THEN value > threshold WHEN '<' THEN value < threshold
    WHEN '==' THEN value = threshold END"""

METRIC_FILTER = f"""
    SELECT alertname, sample_id, metric, {format_labels_sql("labels")} AS labels, ts, value
    FROM metric_samples s JOIN alert_rules USING (metric)
    WHERE formula = 'value' AND isfinite(value) AND {_BREACH_CONDITION}
        AND list_has_all(map_entries(s.labels), map_entries(matchers))"""


def _join_rules_sql(source: str, formulas: str, join_keys: str = "metric") -> str:
    return f"""(
        FROM {source} JOIN alert_rules USING ({join_keys}) JOIN label_sets USING (series)
        WHERE formula IN ({formulas})
            AND list_has_all(map_entries(label_map), map_entries(matchers)))"""


def _episodes_sql(source: str) -> str:
    """Build a subquery of alert episodes from ``alertname, labels, label_map, t, value`` rows."""
    return f"""(
        SELECT alertname, labels, to_timestamp(since // 1000000) AS active_at,
            to_timestamp(min(t) FILTER (held) // 1000000) AS fired_at,
            to_timestamp(nullif(max(t), {LAST_TICK}) // 1000000 + 15) AS resolved_at,
            arg_min(value, t) FILTER (held) AS value, any_value(label_map) AS label_map,
            list({{'t': t, 'value': value}} ORDER BY t) FILTER (held) AS while_firing
        FROM (
            SELECT *, min(t) OVER (PARTITION BY alertname, labels, run) AS since,
                t - since >= for_seconds * 1000000 AS held
            FROM (
                SELECT *, t - 15000000 * row_number() OVER (
                    PARTITION BY alertname, labels ORDER BY t) AS run
                FROM ({source}) JOIN alert_rules USING (alertname) WHERE {_BREACH_CONDITION}))
        GROUP BY alertname, labels, since)"""


_HAS_ALERT_RULE = "metric IN (SELECT unnest([metric, other_metric]) FROM alert_rules)"
_LEVELS = f"WITH {SAMPLE_CTES}, levels AS MATERIALIZED {as_of_sql(_HAS_ALERT_RULE)}"
_INSTANT_VALUES = f"""
    SELECT alertname, series AS labels, label_map, t, value FROM {_join_rules_sql("levels", "'value'")}"""

SUSTAINED_ALERTS = f"""{_LEVELS}
    SELECT alertname, labels, active_at, fired_at, resolved_at,
        CASE WHEN resolved_at IS NULL AND fired_at IS NULL THEN 'pending'
            WHEN resolved_at IS NULL THEN 'firing' WHEN fired_at IS NULL THEN 'cleared'
            ELSE 'resolved' END AS state
    FROM {_episodes_sql(_INSTANT_VALUES)}"""

_RANGE_SAMPLES = """(FROM kept JOIN (
    SELECT DISTINCT metric, range_seconds FROM alert_rules WHERE range_seconds > 0)
    USING (metric))"""
_ALL_VALUES = f"""{_INSTANT_VALUES}
    UNION ALL SELECT alertname, labels, label_map, t, p95
        FROM {p95(_join_rules_sql("levels", "'p95'"), "alertname")}
    UNION ALL SELECT alertname, a.series, label_map, a.t,
            if(formula = 'percent', {RATIO_EXPR}, {USED_RATIO_EXPR}) * 100
        FROM {_join_rules_sql("levels", "'percent', 'used_percent'")} a
        JOIN levels b ON b.metric = other_metric AND b.series = a.series AND b.t = a.t
    UNION ALL SELECT alertname, series, label_map, t,
            if(formula = 'rate', increase / range_seconds, increase)
        FROM {_join_rules_sql("rises", "'rate', 'increase'", "metric, range_seconds")}
    UNION ALL SELECT alertname, 'instance=' || host, MAP {{'instance': host}}, t, busy
        FROM (
            SELECT alertname, coalesce(label_map['instance'], '') AS host, t,
                100 - 100 * avg(irate) AS busy
            FROM {_join_rules_sql("rises", "'busy_percent'", "metric, range_seconds")} GROUP BY ALL)"""


def _filled(template: str, replacement: str = "label_map[part[2:-2]]") -> str:
    return rf"""coalesce(array_to_string(list_transform(
        regexp_extract_all({template}, '\{{[^{{}}]+\}}|.', 0, 's'),
        lambda part: if(len(part) > 1, coalesce({replacement}, ''), part)), ''), '')"""


EVALUATE_ALERT_RULES = f"""{_LEVELS}, rises AS MATERIALIZED {growth(_RANGE_SAMPLES)}
    SELECT alertname, labels, active_at, fired_at, resolved_at, value, severity, team,
        {_filled("summary")} AS summary
    FROM {_episodes_sql(_ALL_VALUES)} JOIN alert_rules USING (alertname) WHERE fired_at IS NOT NULL"""

# Number formatting can vary, so the description keeps its ``{$value}`` placeholder here.
NOTICES_WITHOUT_NUMBERS = f"""{_LEVELS}, rises AS MATERIALIZED {growth(_RANGE_SAMPLES)},
    fired AS MATERIALIZED (FROM {_episodes_sql(_ALL_VALUES)} WHERE fired_at IS NOT NULL),
    notices AS (
        SELECT *, if(tick.t = epoch_us(fired_at), 'firing', 'repeat') AS notice,
            make_timestamptz(tick.t) AS notify_at
        FROM (SELECT *, unnest(while_firing) AS tick FROM fired)
        WHERE (tick.t - epoch_us(fired_at)) % 3600000000 = 0
        UNION ALL SELECT *, while_firing[-1], 'resolved', resolved_at FROM fired
        WHERE resolved_at IS NOT NULL)
    SELECT alertname, labels, active_at, notice, notify_at, tick.value AS value,
        {_filled("summary")} AS summary,
        if(d.description IS NULL, NULL,
            {_filled("d.description", "if(part = '{$value}', part, label_map[part[2:-2]])")})
            AS description
    FROM notices JOIN alert_rules USING (alertname)
    LEFT JOIN alert_descriptions d USING (alertname)"""

_ALERT_CTES = """
    WITH alerts AS (
        SELECT DISTINCT * EXCLUDE (labels), coalesce(labels['cluster'], '') AS cluster,
            coalesce(labels['service'], '') AS service, coalesce(labels['dev'], '') AS dev,
            coalesce(labels['instance'], '') AS instance,
            coalesce(labels['model_name'], '') AS model_name
        FROM received_alerts),
    matched AS (
        SELECT alert_id, 'slack-' || severity AS receiver FROM alerts
        WHERE severity IN ('critical', 'warning')
        UNION ALL SELECT alert_id, 'ml-team' FROM alerts
        WHERE alertname IN ('HighDriftDetected', 'ModelPerformanceDegraded')
        UNION ALL SELECT alert_id, 'devops-team' FROM alerts WHERE alertname = 'PipelineFailure'),
    routed AS (
        SELECT alerts.*, coalesce(receiver, 'web.hook') AS receiver
        FROM alerts LEFT JOIN matched USING (alert_id)),
    notices AS (
        SELECT alert_id, 'firing' AS notice, fired_at AS notify_at FROM alerts
        UNION ALL SELECT alert_id, 'resolved', resolved_at FROM alerts WHERE resolved_at NOT NULL
        UNION ALL SELECT alert_id, 'repeat', make_timestamptz(unnest(range(
            epoch_us(fired_at) + 3600000000,
            coalesce(epoch_us(resolved_at),
                (SELECT epoch_us(greatest(max(fired_at), max(resolved_at))) + 1 FROM alerts)),
            3600000000)))
        FROM alerts),
    muted AS (
        SELECT notices.*, min(s.alert_id) AS source_id
        FROM notices JOIN alerts t USING (alert_id)
        JOIN alerts s ON s.fired_at <= notify_at AND notify_at < coalesce(s.resolved_at, 'infinity')
        WHERE s.severity = 'critical' AND t.severity = 'warning'
                AND (s.alertname, s.dev, s.instance) = (t.alertname, t.dev, t.instance)
            OR s.alertname = 'HighDriftDetected' AND t.alertname = 'ModelPerformanceDegraded'
                AND s.model_name = t.model_name
        GROUP BY ALL)"""

ROUTE_ALERTS = (
    f"{_ALERT_CTES} SELECT alert_id, receiver, alertname, severity FROM routed"
)

ALERT_NOTIFICATIONS = f"""{_ALERT_CTES}
    SELECT notices.*, alertname FROM notices JOIN alerts USING (alert_id)"""

INHIBIT_ALERTS = f"""{_ALERT_CTES}
    SELECT alert_id, alertname, source_id IS NOT NULL AS inhibited, source_id
    FROM alerts LEFT JOIN (FROM muted WHERE notice = 'firing') USING (alert_id)"""

GROUP_ALERTS = f"""{_ALERT_CTES}
    SELECT receiver, alertname, cluster, service, to_timestamp(slot) AS window_start,
        to_timestamp(slot + 10) AS send_at, count(*) AS n_alerts,
        list(alert_id ORDER BY alert_id) AS alert_ids
    FROM (SELECT *, epoch_us(fired_at) // 10000000 * 10 AS slot FROM routed) GROUP BY ALL"""

DISPATCH_ALERTS = f"""{_ALERT_CTES},
    heard AS (
        FROM notices ANTI JOIN muted USING (alert_id, notice, notify_at)
        WHERE notice <> 'resolved'),
    sent AS (
        FROM heard UNION ALL
        FROM notices SEMI JOIN heard USING (alert_id) WHERE notice = 'resolved')
    SELECT receiver, alertname, cluster, service,
        to_timestamp(epoch_us(notify_at) // 10000000 * 10) AS window_start,
        count(*) FILTER (notice <> 'resolved') AS n_firing,
        count(*) FILTER (notice = 'resolved') AS n_resolved,
        list(DISTINCT alert_id ORDER BY alert_id) AS alert_ids
    FROM sent JOIN routed USING (alert_id) GROUP BY ALL"""


def _label_value_sql(alias: str, label_name: str) -> str:
    return f"""coalesce(CASE {label_name} WHEN 'alertname' THEN {alias}.alertname
        WHEN 'severity' THEN {alias}.severity WHEN 'team' THEN {alias}.team
        ELSE {alias}.labels[{label_name}] END, '')"""


def _fits(matchers: str) -> str:
    return f"len([m FOR m IN map_entries({matchers}) IF {_label_value_sql('a', 'm.key')} <> m.value]) = 0"


DISPATCH_BY_POLICY = f"""{_ALERT_CTES},
    whole AS (SELECT DISTINCT ON (alert_id) * FROM received_alerts),
    fitting AS MATERIALIZED (
        SELECT alert_id, r.* FROM whole a, alert_routes r WHERE {_fits("matchers")}),
    applying AS (
        SELECT alert_id, receiver, min(route_id) AS route_id FROM fitting f
        WHERE NOT EXISTS (
            FROM fitting e
            WHERE e.alert_id = f.alert_id AND e.route_id < f.route_id AND NOT e.keep_going)
        GROUP BY ALL),
    sides AS MATERIALIZED (
        SELECT alert_id, fired_at, resolved_at, rule_id, {_fits("source_matchers")} AS is_source,
            {_fits("target_matchers")} AS is_target,
            [{_label_value_sql("a", "label_name")} FOR label_name IN equal_labels] AS agreed
        FROM whole a, inhibit_rules),
    ruled AS (
        SELECT notices.*, min(t.rule_id) AS rule_id
        FROM notices JOIN sides t USING (alert_id) JOIN sides s USING (rule_id, agreed)
        WHERE notice <> 'resolved' AND t.is_target AND s.is_source
            AND NOT (t.is_source AND s.is_target)
            AND s.fired_at <= notify_at AND notify_at < coalesce(s.resolved_at, 'infinity')
        GROUP BY ALL),
    judged AS (
        SELECT *, notice <> 'resolved' AND rule_id IS NULL AS heard
        FROM notices LEFT JOIN ruled USING (alert_id, notice, notify_at))
    SELECT alert_id, notice, notify_at, coalesce(receiver, 'web.hook') AS receiver, route_id,
        rule_id, if(notice = 'resolved', bool_or(heard) OVER (PARTITION BY alert_id), heard) AS sent
    FROM judged LEFT JOIN applying USING (alert_id)"""

ROUTE_AUDIT = f"""
    WITH whole AS (SELECT DISTINCT ON (alert_id) * FROM received_alerts),
    fitting AS MATERIALIZED (
        SELECT alert_id, route_id, receiver, bool_and(keep_going) AS keep_going
        FROM whole a, alert_routes r WHERE {_fits("matchers")} GROUP BY ALL),
    tried AS MATERIALIZED (
        SELECT *, (
            SELECT min(e.route_id) FROM fitting e
            WHERE e.alert_id = f.alert_id AND e.route_id < f.route_id AND NOT e.keep_going) AS ender
        FROM fitting f),
    judged AS (
        SELECT *, ender IS NULL AND (
            NOT EXISTS (
                FROM tried o WHERE o.alert_id = t.alert_id AND o.receiver = t.receiver
                    AND o.route_id <> t.route_id AND o.ender IS NULL)
            OR NOT keep_going AND EXISTS (
                FROM tried o WHERE o.alert_id = t.alert_id AND o.route_id > t.route_id)) AS needed
        FROM tried t)
    SELECT route_id, receiver, count(alert_id) AS n_fitting,
        count(alert_id) FILTER (ender IS NULL) AS n_applying,
        count(alert_id) FILTER (needed) AS n_needed, min(ender) AS shadowed_by,
        CASE WHEN n_fitting = 0 THEN 'unused' WHEN n_applying = 0 THEN 'shadowed'
            WHEN n_needed = 0 THEN 'redundant' ELSE 'needed' END AS status
    FROM (SELECT DISTINCT route_id, receiver FROM alert_routes)
        LEFT JOIN judged USING (route_id, receiver)
    GROUP BY route_id, receiver"""
