"""DuckDB SQL equivalents of the queries in :mod:`tidemark.plans.series`."""

from tidemark.plans.common_sql import DECIMAL_PATTERN, format_labels_sql, status

# Timestamps are in microseconds: ``us`` is the sample time and ``t`` is the evaluation tick.
SAMPLE_CTES = f"""
    kept AS MATERIALIZED (
        SELECT metric, labels AS label_map, {format_labels_sql("labels")} AS series,
            epoch_us(ts) AS us, value
        FROM metric_samples WHERE isfinite(value)
        QUALIFY row_number() OVER (PARTITION BY metric, series, ts ORDER BY sample_id DESC) = 1),
    label_sets AS (SELECT DISTINCT ON (series) series, label_map FROM kept)"""
LAST_TICK = "(SELECT max(epoch_us(ts)) // 15000000 * 15000000 FROM metric_samples)"


def range_join_sql(samples: str) -> str:
    """Build SQL joining each sample to every tick whose ``range_seconds`` lookback contains it."""
    return f"""(
        FROM (
            SELECT metric, series, range_seconds, us, value, unnest(range(
                us // 15000000 * 15000000, us + range_seconds * 1000000, 15000000)) AS t
            FROM {samples})
        WHERE t BETWEEN us AND {LAST_TICK})"""


def five_minute_samples_sql(condition: str) -> str:
    """Build SQL that filters the deduplicated samples and adds the default five-minute lookback."""
    return f"(SELECT *, 300::BIGINT AS range_seconds FROM kept WHERE {condition})"


def as_of_sql(condition: str) -> str:
    """Build SQL for the latest value of each series at each tick."""
    return f"""(
        SELECT metric, series, t, max(us) AS us, arg_max(value, us) AS value
        FROM {range_join_sql(five_minute_samples_sql(condition))} GROUP BY metric, series, t)"""


def growth(samples: str) -> str:
    """Build SQL for the ``increase`` and ``irate`` of each series at each tick."""
    return f"""(
        SELECT metric, series, range_seconds, t, n, delta, irate,
            delta * (span + if(delta > 0 AND v >= 0, least(lead_in, span * v / delta), lead_in)
                + lead_out) / span AS increase
        FROM (
            SELECT metric, series, range_seconds, t, count(*) AS n, sum(rise) AS delta,
                arg_max(rise / pause, us) AS irate, arg_min(value, us) AS v,
                max(us) - min(us) AS span, min(us) - t + range_seconds * 1000000 AS early,
                t - max(us) AS late,
                if(early * (n - 1) * 10 >= span * 11, span / (n - 1) / 2, early) AS lead_in,
                if(late * (n - 1) * 10 >= span * 11, span / (n - 1) / 2, late) AS lead_out
            FROM (
                SELECT *, (us - lag(us) OVER w) / 1e6 AS pause,
                    if(value < lag(value) OVER w, value, value - lag(value) OVER w) AS rise
                FROM {range_join_sql(samples)}
                WINDOW w AS (PARTITION BY metric, series, range_seconds, t ORDER BY us))
            GROUP BY metric, series, range_seconds, t HAVING count(*) >= 2))"""


_COUNTER_INCREASES = growth(five_minute_samples_sql("suffix(metric, '_total')"))
_SERIES_TICK_COLUMNS = "metric, series AS labels, to_timestamp(t // 1000000) AS tick"
_IS_MESSAGE_COUNTER = (
    "metric IN ('kafka_producer_messages_total', 'kafka_consumer_messages_total')"
)

SERIES_ASOF = f"""
    WITH {SAMPLE_CTES}
    SELECT {_SERIES_TICK_COLUMNS}, make_timestamptz(us) AS sample_ts, value FROM {as_of_sql("true")}"""

COUNTER_INCREASE = f"""
    WITH {SAMPLE_CTES} SELECT {_SERIES_TICK_COLUMNS}, n AS n_samples, delta, increase FROM {_COUNTER_INCREASES}"""

COUNTER_RATE = f"""
    SELECT metric, labels, tick, increase / 300 AS rate, increase = 0 AS stalled
    FROM ({COUNTER_INCREASE})"""

COUNTER_IRATE = (
    f"WITH {SAMPLE_CTES} SELECT {_SERIES_TICK_COLUMNS}, irate FROM {_COUNTER_INCREASES}"
)

MESSAGE_RATES = f"""
    WITH {SAMPLE_CTES}
    SELECT coalesce(label_map['topic'], '') AS topic, to_timestamp(t // 1000000) AS tick,
        sum(increase / 300) FILTER (metric LIKE '%producer%') AS produce_rate,
        sum(increase / 300) FILTER (metric LIKE '%consumer%') AS consume_rate,
        produce_rate = 0 AS producer_stalled, consume_rate = 0 AS consumer_stalled
    FROM {growth(five_minute_samples_sql(_IS_MESSAGE_COUNTER))} JOIN label_sets USING (series)
    GROUP BY topic, tick"""

_IS_IDLE_CPU = "metric = 'node_cpu_seconds_total' AND label_map['mode'] = 'idle'"

CPU_USAGE_BY_INSTANCE = f"""
    WITH {SAMPLE_CTES}
    SELECT coalesce(label_map['instance'], '') AS instance, to_timestamp(t // 1000000) AS tick,
        count(*) AS n_series, 100 - 100 * avg(irate) AS busy_percent
    FROM {growth(five_minute_samples_sql(_IS_IDLE_CPU))} JOIN label_sets USING (series) GROUP BY instance, tick"""


def _ratio_sql(
    name: str,
    left_metric: str,
    right_metric: str,
    ratio_expr: str,
    condition: str = "true",
) -> str:
    return f"""
    SELECT '{name}' AS ratio_name, series AS labels, to_timestamp(t // 1000000) AS tick,
        {ratio_expr} * 100 AS percent
    FROM {as_of_sql(f"metric = '{left_metric}' AND {condition}")} a
    JOIN {as_of_sql(f"metric = '{right_metric}'")} b USING (series, t)"""


RATIO_EXPR = "a.value / nullif(b.value, 0)"
USED_RATIO_EXPR = "(a.value - b.value) / nullif(a.value, 0)"

SERIES_RATIO = f"WITH {SAMPLE_CTES}" + " UNION ALL ".join(
    [
        _ratio_sql(
            "memory_used",
            "node_memory_MemTotal_bytes",
            "node_memory_MemAvailable_bytes",
            USED_RATIO_EXPR,
        ),
        _ratio_sql(
            "disk_free",
            "node_filesystem_avail_bytes",
            "node_filesystem_size_bytes",
            RATIO_EXPR,
            "label_map['mountpoint'] = '/'",
        ),
        _ratio_sql(
            "container_memory",
            "container_memory_usage_bytes",
            "container_spec_memory_limit_bytes",
            RATIO_EXPR,
        ),
    ]
)


def p95(buckets: str, group_by: str) -> str:
    """Build SQL for the p95 per ``group_by``, label set (minus ``le``) and tick from labeled as-of rows."""
    return f"""(
        SELECT {group_by}, labels, t, label_map, total,
            CASE WHEN total IS NULL OR total <= 0 THEN NULL WHEN isinf(bounds[i]) THEN bounds[i - 1]
                WHEN i = 1 THEN bounds[1] * 0.95 * total / counts[1]
                ELSE bounds[i - 1] + (bounds[i] - bounds[i - 1])
                    * (0.95 * total - counts[i - 1]) / (counts[i] - counts[i - 1]) END AS p95
        FROM (
            SELECT *, list_position(list_transform(counts, lambda n: n >= 0.95 * total), true) AS i
            FROM (
                SELECT {group_by}, labels, t, any_value(label_map) AS label_map,
                    list(bound ORDER BY bound) AS bounds, list(n ORDER BY bound) AS counts,
                    max(n) FILTER (isinf(bound)) AS total
                FROM (
                    SELECT {group_by}, {format_labels_sql("label_map", "e.key <> 'le'")} AS labels, t,
                        try_cast(ltrim(label_map['le'], '+') AS DOUBLE) AS bound, sum(value) AS n,
                        map_from_entries(list_filter(map_entries(any_value(label_map)),
                            lambda e: e.key <> 'le')) AS label_map
                    FROM {buckets} WHERE regexp_full_match(label_map['le'], '[+]Inf|{DECIMAL_PATTERN}')
                    GROUP BY ALL)
                GROUP BY ALL)))"""


_BUCKETS = f"""(FROM {as_of_sql("suffix(metric, '_bucket')")} JOIN label_sets USING (series))"""

HISTOGRAM_QUANTILE = f"""
    WITH {SAMPLE_CTES}
    SELECT metric, labels, to_timestamp(t // 1000000) AS tick, total, p95
    FROM {p95(_BUCKETS, "metric")}"""

_PSI_BAND = status("value", ("green", "yellow", "red"))
_RUN_BAND = """CASE WHEN value >= 5 THEN 'red' WHEN value >= 1 THEN 'yellow'
    WHEN value < 1 THEN 'green' END"""

THRESHOLD_BANDS = f"""
    SELECT *, if(metric = 'prefect_flow_runs_total', {_RUN_BAND}, {_PSI_BAND}) AS band
    FROM (
        SELECT * REPLACE (
            {format_labels_sql("labels")} AS labels, if(isfinite(value), value, NULL) AS value)
        FROM metric_samples WHERE metric IN (
            'drift_detection_psi_score', 'feature_drift_psi_score', 'prefect_flow_runs_total'))"""


def _panel_sql(
    name: str, source: str, lookback_seconds: int, band_expr: str = "NULL"
) -> str:
    return f"""
    SELECT '{name}' AS panel, {_SERIES_TICK_COLUMNS}, value, {band_expr} AS band
    FROM {source} WHERE t > {LAST_TICK} - {lookback_seconds}000000"""


_IS_PSI_METRIC = "metric = 'drift_detection_psi_score'"
_IS_OVERVIEW_METRIC = f"{_IS_MESSAGE_COUNTER} OR {_IS_PSI_METRIC} OR metric = 'model_registry_total_models'"
_IS_FLOW_RUN_METRIC = """metric = 'prefect_flow_runs_total'
    AND label_map['status'] IN ('completed', 'running', 'failed')"""
_RATES = f"(SELECT *, increase / 300 AS value FROM {growth(five_minute_samples_sql(_IS_MESSAGE_COUNTER))})"
_IS_QUALITY_METRIC = "metric IN ('model_accuracy', 'model_confidence_score')"
_IS_RESOURCE_METRIC = (
    "metric IN ('process_cpu_seconds_total', 'process_resident_memory_bytes')"
)

DASHBOARD_REFRESH = f"WITH {SAMPLE_CTES}" + " UNION ALL ".join(
    [
        _panel_sql("overview", as_of_sql(_IS_OVERVIEW_METRIC), 1),
        _panel_sql(
            "drift_alerts",
            f"(FROM {as_of_sql(_IS_PSI_METRIC)} WHERE value > 0.1)",
            1,
            _PSI_BAND,
        ),
        _panel_sql("run_status", as_of_sql(_IS_FLOW_RUN_METRIC), 1, _RUN_BAND),
        _panel_sql(
            "feature_psi", as_of_sql("metric = 'feature_drift_psi_score'"), 1, _PSI_BAND
        ),
        _panel_sql("psi", as_of_sql(_IS_PSI_METRIC), 3600, _PSI_BAND),
        _panel_sql("model_performance", as_of_sql(_IS_QUALITY_METRIC), 3600),
        _panel_sql("resources", as_of_sql(_IS_RESOURCE_METRIC), 3600),
        _panel_sql("message_rate", _RATES, 3600),
    ]
)

ARCHIVE_METRIC_HISTORY = f"""
    WITH {SAMPLE_CTES}
    SELECT metric, series AS labels, to_timestamp(us // 300000000 * 300) AS period_start,
        count(*) AS n_samples, min(value) AS min_value, max(value) AS max_value,
        avg(value) AS mean_value, arg_max(value, us) AS last_value,
        if(regexp_matches(metric, '_(total|sum|count|bucket)$'),
            sum(if(value < previous, value, value - previous)), NULL) AS growth
    FROM (
        SELECT *, lag(value, 1, value) OVER (PARTITION BY metric, series ORDER BY us) AS previous
        FROM kept)
    GROUP BY metric, series, period_start"""
