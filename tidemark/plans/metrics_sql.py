"""DuckDB SQL equivalents of the queries in :mod:`tidemark.plans.metrics`."""

_VERSION_LABELS = "'model_name=' || model_name || ',version=' || version"

# Metric name -> (event filter, labels expression, value expression).
_METRIC_UPDATES = {
    "kafka_producer_messages_total": (
        "kind = 'kafka' AND operation = 'produce'",
        "'status=' || status || ',topic=' || topic",
        "1",
    ),
    "kafka_consumer_messages_total": (
        "kind = 'kafka' AND operation = 'consume'",
        "'group_id=' || group_id || ',topic=' || topic",
        "1",
    ),
    "kafka_message_latency_seconds": (
        "kind = 'kafka'",
        "'operation=' || operation || ',topic=' || topic",
        "latency",
    ),
    "drift_detection_psi_score": (
        "kind = 'drift'",
        "'feature=' || feature || ',model_name=' || model_name",
        "psi_score",
    ),
    "feature_drift_psi_score": (
        "kind = 'drift' AND feature <> 'overall'",
        "'feature_name=' || feature || ',model_name=' || model_name",
        "psi_score",
    ),
    "drift_detection_alerts_total": (
        "kind = 'drift' AND severity <> ''",
        "'model_name=' || model_name || ',severity=' || severity",
        "1",
    ),
    "model_accuracy": ("kind = 'model'", _VERSION_LABELS, "accuracy"),
    "model_confidence_score": ("kind = 'model'", _VERSION_LABELS, "confidence"),
    "model_prediction_latency_seconds": ("kind = 'model'", _VERSION_LABELS, "latency"),
    "model_predictions_total": (
        "kind = 'model'",
        "'model_name=' || model_name || ',status=' || status || ',version=' || version",
        "1",
    ),
    "prefect_flow_runs_total": (
        "kind = 'flow'",
        "'flow_name=' || flow_name || ',status=' || status",
        "1",
    ),
    "prefect_flow_duration_seconds": (
        "kind = 'flow'",
        "'flow_name=' || flow_name",
        "duration",
    ),
    "pipeline_stage_duration_seconds": (
        "kind = 'pipeline'",
        "'pipeline_name=' || flow_name || ',stage_name=' || stage_name",
        "duration",
    ),
    "model_registry_operations_total": (
        "kind = 'registry'",
        "'operation=' || operation || ',status=' || status",
        "1",
    ),
    "model_registry_total_models": (
        "kind = 'registry'",
        "'status=' || status",
        "model_count",
    ),
    "data_quality_score": (
        "kind = 'data_quality'",
        "'dataset=' || dataset || ',metric=' || e.metric",
        "score",
    ),
    "business_impact_score": (
        "kind = 'business_impact'",
        "'metric=' || e.metric || ',model_name=' || model_name",
        "score",
    ),
}
_ALL_UPDATES = " UNION ALL ".join(
    f"""SELECT event_id, '{metric}' AS metric, {labels} AS labels, ts, {value}::DOUBLE AS value
    FROM filled e WHERE {event_filter}"""
    for metric, (event_filter, labels, value) in _METRIC_UPDATES.items()
)

METRIC_OBSERVATIONS = f"""
    WITH filled AS (
        SELECT DISTINCT event_id, ts, kind, latency, duration, psi_score, accuracy, confidence,
            score, model_count, coalesce(status, 'success') AS status,
            coalesce(feature, 'overall') AS feature, coalesce(model_name, 'default') AS model_name,
            coalesce(nullif(group_id, ''), 'default') AS group_id,
            coalesce(COLUMNS(
                '^(topic|operation|version|severity|flow_name|stage_name|dataset|metric)$'), '')
        FROM metric_events)
    SELECT event_id, metric,
        CASE WHEN suffix(metric, '_total') THEN 'counter'
            WHEN suffix(metric, '_seconds') THEN 'histogram' ELSE 'gauge' END AS metric_type,
        labels, ts, value
    FROM ({_ALL_UPDATES}) WHERE isfinite(value)"""

COUNTER_TOTALS = f"""
    SELECT metric, labels, to_timestamp((epoch_us(ts) + 14999999) // 15000000 * 15) AS tick,
        count(*) AS added,
        (sum(count(*)) OVER (PARTITION BY metric, labels ORDER BY tick))::BIGINT AS running_total
    FROM ({METRIC_OBSERVATIONS}) WHERE metric_type = 'counter' GROUP BY metric, labels, tick"""

GAUGE_LATEST = f"""
    SELECT metric, labels, value, ts, event_id FROM ({METRIC_OBSERVATIONS})
    WHERE metric_type = 'gauge'
    QUALIFY row_number() OVER (PARTITION BY metric, labels ORDER BY ts DESC, event_id DESC) = 1"""

LATENCY_HISTOGRAM = f"""
    SELECT metric, labels, le,
        count(*) FILTER (le = '+Inf' OR value <= try_cast(le AS DOUBLE)) AS bucket_count,
        count(*) AS total_count, sum(value) AS total_sum
    FROM (
        SELECT *, unnest(['0.005', '0.01', '0.025', '0.05', '0.075', '0.1', '0.25', '0.5', '0.75',
            '1.0', '2.5', '5.0', '7.5', '10.0', '+Inf']) AS le
        FROM ({METRIC_OBSERVATIONS}) WHERE metric_type = 'histogram')
    GROUP BY ALL"""

_COUNT = "count(*) FILTER (metric = '{}')".format
_MEAN = "avg(value) FILTER (metric = '{}')".format
_LAST = "last(value ORDER BY ts, event_id) FILTER (metric = '{}')".format

METRICS_SUMMARY = f"""
    SELECT {_COUNT("kafka_producer_messages_total")} AS producer_messages,
        {_COUNT("kafka_consumer_messages_total")} AS consumer_messages,
        {_MEAN("kafka_message_latency_seconds")} AS avg_latency,
        {_LAST("drift_detection_psi_score")} AS current_psi,
        {_COUNT("drift_detection_alerts_total")} AS drift_alerts,
        {_LAST("model_accuracy")} AS accuracy,
        {_LAST("model_confidence_score")} AS confidence,
        {_COUNT("model_predictions_total")} AS predictions,
        {_COUNT("prefect_flow_runs_total")} AS flow_runs,
        {_MEAN("prefect_flow_duration_seconds")} AS avg_duration,
        ({_LAST("model_registry_total_models")})::BIGINT AS total_models,
        {_COUNT("model_registry_operations_total")} AS registry_operations
    FROM ({METRIC_OBSERVATIONS})"""

RUN_STATS = """
    SELECT if(kind = 'flow', 'flow', 'stage') AS run_level, coalesce(flow_name, '') AS flow_name,
        if(kind = 'flow', '', coalesce(stage_name, '')) AS stage_name, count(*) AS n_runs,
        count(*) FILTER (status = 'completed') AS n_completed,
        count(*) FILTER (status = 'failed') AS n_failed,
        count(*) FILTER (status = 'running') AS n_running,
        count(*) FILTER (isfinite(duration)) AS n_timed,
        avg(duration) FILTER (isfinite(duration)) AS avg_duration,
        max(duration) FILTER (isfinite(duration)) AS max_duration
    FROM (SELECT DISTINCT * FROM metric_events WHERE kind IN ('flow', 'pipeline'))
    GROUP BY 1, 2, 3"""
