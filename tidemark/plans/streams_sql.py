"""DuckDB SQL batch equivalents of the final results of :mod:`tidemark.plans.streams`."""

from tidemark.plans.alerts_sql import DISPATCH_BY_POLICY, SUSTAINED_ALERTS
from tidemark.plans.common_sql import FEATURE_LIST, PREDICTION_INPUTS, window_checks_sql
from tidemark.plans.messages_sql import NUMBERED_LOG, WINDOW_DRIFT
from tidemark.plans.metrics_sql import (
    GAUGE_LATEST,
    LATENCY_HISTOGRAM,
    METRIC_OBSERVATIONS,
)
from tidemark.plans.registry_sql import REGISTRY_EVENTS

_BASELINE_SIZE = "(SELECT count(*) FROM baseline_rows b WHERE b.model_name = topic)"

STREAM_DRIFT_DETECTION = WINDOW_DRIFT

STREAM_DISPATCH_BY_POLICY = DISPATCH_BY_POLICY

STREAM_PREDICTION_DRIFT = f"""
    WITH numbered AS (
        SELECT model_name, ts, {PREDICTION_INPUTS},
            row_number() OVER (PARTITION BY model_name ORDER BY prediction_id) AS n
        FROM served_predictions),
    {window_checks_sql("numbered", 500, 50)}
    FROM checks"""

STREAM_WINDOW_CONTENTS = f"""
    WITH {NUMBERED_LOG}
    SELECT topic, n AS message_no, partition_id, msg_offset, {FEATURE_LIST}, target FROM numbered
    QUALIFY n > max(n) OVER (PARTITION BY topic) - 1000"""

STREAM_MILESTONES = f"""
    WITH {NUMBERED_LOG}
    SELECT topic, n AS message_count, ts, least(n, 500) AS window_size
    FROM numbered WHERE n % 100 = 0"""

STREAM_CONSUMER_STATUS = f"""
    WITH {NUMBERED_LOG}
    SELECT topic, count(n) AS message_count, count(*) - count(n) AS rejected_count,
        least(count(n), 1000) AS window_size,
        arg_max(m.ts, n) FILTER (n % 100 = 0) AS last_drift_check,
        {_BASELINE_SIZE} AS reference_data_size
    FROM feature_messages m LEFT JOIN numbered USING (topic, partition_id, msg_offset)
    GROUP BY topic"""

PUBLISH_AND_DETECT = f"""
    WITH numbered AS (
        SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY row_id) AS n
        FROM current_rows),
    {window_checks_sql("numbered", 1000, 100)}
    SELECT topic, sent AS sent_messages, sent AS message_count, least(sent, 1000) AS window_size,
        count(checks.message_count) AS n_checks, count(*) FILTER (psi_score >= 0.1) AS n_drifted,
        last(psi_score ORDER BY checks.message_count) AS last_psi,
        last(drift_status ORDER BY checks.message_count) AS last_status,
        {_BASELINE_SIZE} AS reference_data_size
    FROM (SELECT model_name AS topic, count(*) AS sent FROM current_rows GROUP BY ALL)
    LEFT JOIN checks ON checks.model_name = topic GROUP BY topic, sent"""

STREAM_METRICS_COLLECTOR = f"""
    WITH buckets AS ({LATENCY_HISTOGRAM})
    SELECT metric, labels, value FROM ({GAUGE_LATEST})
    UNION ALL SELECT metric, labels, count(*) FROM ({METRIC_OBSERVATIONS})
        WHERE metric_type = 'counter' GROUP BY ALL
    UNION ALL SELECT metric || '_count', labels, total_count FROM buckets WHERE le = '+Inf'
    UNION ALL SELECT metric || '_sum', labels, total_sum FROM buckets WHERE le = '+Inf'
    UNION ALL SELECT metric || '_bucket',
        if(labels < 'le', labels || ',le=' || le, 'le=' || le || ',' || labels), bucket_count
        FROM buckets"""

STREAM_LIVE_DEPLOYMENTS = f"""
    SELECT model_name, environment, last(version ORDER BY ts, call_id) AS version,
        max(ts) AS deployed_at, count(*) AS n_deployments
    FROM ({REGISTRY_EVENTS}) WHERE event_type = 'model_deployed' GROUP BY model_name, environment"""

STREAM_ALERT_STATE = f"""
    FROM (
        SELECT alertname, labels, active_at, unnest(['firing', 'resolved']) AS transition,
            unnest([fired_at, resolved_at]) AS tick, severity, team
        FROM ({SUSTAINED_ALERTS}) JOIN alert_rules USING (alertname) WHERE fired_at IS NOT NULL)
    WHERE tick IS NOT NULL"""

STREAM_LAG_HISTORY = """
    SELECT group_id, topic, partition_id, committed_at, max(msg_offset) + 1 AS end_offset,
        max(next_offset) AS next_offset, max(msg_offset) + 1 - max(next_offset) AS lag
    FROM consumer_commits JOIN feature_messages USING (topic, partition_id)
    WHERE ts <= committed_at GROUP BY group_id, topic, partition_id, committed_at"""

STREAM_FEATURE_ALERTS = rf"""
    WITH {NUMBERED_LOG}, {window_checks_sql("numbered", 1000, 100)},
    settings AS (
        FROM (
            SELECT 'drift_detection_psi_score' AS metric, 'feature' AS label, model_name, feature,
                epoch_us(ts) AS us, message_count, psi_score AS value FROM scores
            UNION ALL SELECT 'feature_drift_psi_score', 'feature_name', model_name, feature,
                epoch_us(ts), message_count, psi_score FROM scores
            UNION ALL SELECT 'drift_detection_psi_score', 'feature', model_name, 'overall',
                epoch_us(ts), message_count, psi_score FROM checks)
        WHERE value IS NOT NULL
        QUALIFY message_count = max(message_count) OVER (
            PARTITION BY metric, model_name, feature, us)),
    ticks AS (
        SELECT metric, model_name, feature, last_tick,
            unnest(generate_series(min(us) // 15000000 * 15, last_tick, 15)) AS t
        FROM settings,
            (SELECT max(epoch_us(ts)) // 15000000 * 15 AS last_tick FROM feature_messages)
        GROUP BY metric, model_name, feature, last_tick),
    readings AS (
        SELECT s.*, t, last_tick
        FROM (SELECT *, t // 10 * 10000000 AS us FROM ticks)
        ASOF JOIN settings s USING (metric, model_name, feature, us)),
    breaches AS (
        SELECT *, t - 15 * row_number() OVER (
            PARTITION BY alertname, model_name, feature ORDER BY t) AS run
        FROM readings JOIN alert_rules USING (metric)
        WHERE formula = 'value'
            AND list_has_all(
                map_entries(map([label, 'model_name'], [feature, model_name])),
                map_entries(matchers))
            AND CASE op WHEN '>' THEN value > threshold WHEN '<' THEN value < threshold
                WHEN '==' THEN value = threshold END),
    timed AS (
        SELECT *, min(t) OVER (PARTITION BY alertname, model_name, feature, run) AS since,
            t - since >= for_seconds AS held
        FROM breaches)
    SELECT alertname, model_name, feature, to_timestamp(since) AS active_at,
        to_timestamp(min(t)) AS fired_at,
        to_timestamp(nullif(max(t), last_tick) + 15) AS resolved_at,
        arg_min(value, t) AS value, severity,
        regexp_replace(
            replace(replace(summary, '{{model_name}}', model_name), '{{' || label || '}}', feature),
            '\{{[^{{}}]+\}}', '', 'g') AS summary
    FROM timed WHERE held
    GROUP BY alertname, model_name, feature, since, last_tick, severity, summary, label"""
