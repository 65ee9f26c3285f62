"""DuckDB SQL equivalents of the queries in :mod:`tidemark.plans.psi`."""

from tidemark.plans.common_sql import (
    FEATURE_LIST,
    IN_BIN,
    long,
    psi_scores_sql,
    status,
    equal_width_bins_sql,
)


def _feature_drift_sql(group_by: str, baseline: str, current: str) -> str:
    return f"""
    WITH {psi_scores_sql(current, baseline=baseline, by=group_by)}
    SELECT {group_by}, feature, coalesce(n_ref, 0) AS n_ref, coalesce(n_cur, 0) AS n_cur, psi_score,
        drift_status
    FROM extremes FULL JOIN scores USING ({group_by}, feature)"""


FEATURE_DRIFT = _feature_drift_sql("model_name", "baseline_rows", "current_rows")

OVERALL_DRIFT = f"""
    SELECT model_name, count(psi_score)::INT AS n_features, avg(psi_score) AS avg_psi,
        {status("avg(psi_score)")} AS overall_status
    FROM ({FEATURE_DRIFT}) GROUP BY model_name"""

_SEGMENTED = "(SELECT * REPLACE (coalesce(segment, '(none)') AS segment) FROM {})"
_SEGMENT_SCORES = _feature_drift_sql(
    "model_name, segment",
    _SEGMENTED.format("baseline_rows"),
    _SEGMENTED.format("current_rows"),
)

SEGMENT_DRIFT = f"""
    SELECT model_name, segment, n_ref, n_cur, avg(psi_score) AS avg_psi,
        {status("avg(psi_score)")} AS drift_status, max(psi_score) AS worst_psi
    FROM ({_SEGMENT_SCORES}) GROUP BY model_name, segment, n_ref, n_cur"""

BASELINE_PROFILE = f"""
    WITH {equal_width_bins_sql()}
    SELECT model_name, feature, bin, lower_edge, upper_edge, ref_count AS bin_count,
        n_ref AS n_rows, ref_count / n_ref AS share
    FROM bins"""

APPLY_BINS = f"""
    WITH {equal_width_bins_sql()},
    slots AS (
        FROM bins
        UNION ALL SELECT * REPLACE (unnest([-2, -1]) AS bin) FROM bins WHERE bins.bin = 0
        UNION ALL SELECT * REPLACE (10 AS bin) FROM bins WHERE bins.bin = 9)
    SELECT model_name, feature, bin,
        count(*) FILTER (CASE bin
            WHEN -2 THEN value IS NULL OR isnan(value)
            WHEN -1 THEN value < lower_edge
            WHEN 10 THEN value > upper_edge AND NOT isnan(value)
            ELSE {IN_BIN} END) AS cur_count,
        cur_count / count(*) AS cur_share
    FROM slots JOIN {long("current_rows", "model_name")} USING (model_name, feature)
    GROUP BY model_name, feature, bin"""

DAILY_PSI_CHECK = f"""
    WITH {psi_scores_sql(per="batch_date")}
    SELECT *, coalesce((psi_score >= 0.1)::INT + (psi_score >= 0.25)::INT, -1) AS status_code,
        status_code > 0 AS alert
    FROM scores"""

INCREMENTAL_DRIFT_HISTORY = f"""
    WITH dated AS (
        SELECT *, coalesce(make_timestamp(epoch_us(ts))::DATE, batch_date) AS event_date
        FROM current_rows),
    late AS (
        SELECT model_name, event_date, count(*) FILTER (batch_date > event_date) AS n_late
        FROM dated GROUP BY ALL),
    {psi_scores_sql("dated", "event_date")}
    SELECT model_name, event_date, feature, n_cur, n_late, psi_score, drift_status
    FROM scores JOIN late USING (model_name, event_date)"""

RETRAIN_BACKTEST = f"""
    WITH RECURSIVE days AS (
        SELECT *, dense_rank() OVER (PARTITION BY model_name ORDER BY batch_date) AS day
        FROM current_rows SEMI JOIN baseline_rows USING (model_name)),
    candidates AS (
        SELECT model_name, 0 AS base_day, {FEATURE_LIST} FROM baseline_rows
        UNION ALL SELECT model_name, day, {FEATURE_LIST} FROM days),
    {psi_scores_sql("(SELECT *, unnest(range(day)) AS base_day FROM days)", "day, batch_date",
                "candidates", "model_name, base_day")},
    means AS MATERIALIZED (
        SELECT model_name, base_day, day, batch_date, avg(psi_score) AS avg_psi,
            coalesce(avg(psi_score) > 0.15, false) AS retrain
        FROM scores GROUP BY model_name, base_day, day, batch_date),
    walk AS (
        SELECT *, NULL::DATE AS reference_date FROM means WHERE day = 1
        UNION ALL
        SELECT m.*, if(w.retrain, w.batch_date, w.reference_date)
        FROM walk w JOIN means m ON m.model_name = w.model_name AND m.day = w.day + 1
            AND m.base_day = if(w.retrain, w.day, w.base_day))
    SELECT model_name, batch_date, reference_date, avg_psi, retrain FROM walk"""

DRIFT_LOG_APPEND = f"""
    WITH reported AS (
        SELECT DISTINCT event_id, model_name, ts, if(isfinite(psi_score), psi_score, NULL) AS exact
        FROM metric_events WHERE kind = 'drift'),
    scaled AS (SELECT *, exact::VARCHAR::DECIMAL(32, 22) * 10000 AS x FROM reported)
    SELECT event_id, coalesce(model_name, 'default') AS model_name,
        strftime(make_timestamp(epoch_us(ts)), '%Y-%m-%d %H:%M:%S') AS logged_at,
        if(x - floor(x) = 0.5, 2 * floor((x + 1) / 2), round(x))::DOUBLE / 10000 AS psi_score,
        {status("exact")} AS drift_status,
        coalesce((exact >= 0.1)::INT + (exact >= 0.25)::INT, -1) AS status_code,
        if(status_code > 0,
            printf('Drift detected: PSI %.4f, status %s', psi_score, drift_status), NULL) AS message
    FROM scaled"""

QUANTILE_BINS = f"""
    WITH sorted AS (
        SELECT model_name, feature, list(value ORDER BY value) AS v, unnest(range(11)) AS k
        FROM {long("baseline_rows", "model_name")} WHERE isfinite(value)
        GROUP BY model_name, feature),
    places AS (
        SELECT *, (len(v) - 1) * k // 10 + 1 AS i, (len(v) - 1) * k % 10 / 10 AS part FROM sorted),
    deciles AS (
        SELECT DISTINCT model_name, feature,
            if(part = 0, v[i], v[i] + (v[i + 1] - v[i]) * part) AS edge
        FROM places)
    SELECT model_name, feature,
        (row_number() OVER (PARTITION BY model_name, feature ORDER BY edge) - 1)::INT AS edge_no,
        edge, (count(*) OVER (PARTITION BY model_name, feature) - 1)::INT AS n_bins,
        n_bins < 10 AS reduced
    FROM deciles"""

_IN_DECILE = "value >= edge AND (value < top OR edge_no = n_bins - 1 AND value = top)"
_DECILE_SHARE = f"""(
    SELECT model_name, feature, n_bins, edge_no,
        coalesce(nullif(count(*) FILTER ({_IN_DECILE}), 0) / count(*), 1e-6) AS {{}}
    FROM deciles JOIN {{}} USING (model_name, feature) GROUP BY ALL)"""
_DRIFT_MESSAGES = (
    "No significant drift.",
    "Moderate drift detected.",
    "Significant drift detected!",
)

QUANTILE_PSI_CHECK = f"""
    WITH deciles AS (
        SELECT *, lead(edge) OVER (PARTITION BY model_name, feature ORDER BY edge) AS top
        FROM ({QUANTILE_BINS}))
    SELECT model_name, feature, n_bins, sum((p - q) * ln(p / q)) AS psi_score,
        {status("psi_score", _DRIFT_MESSAGES)} AS verdict
    FROM {_DECILE_SHARE.format("p", long("baseline_rows", "model_name"))}
    JOIN {_DECILE_SHARE.format("q", long("current_rows", "model_name"))}
        USING (model_name, feature, n_bins, edge_no)
    GROUP BY model_name, feature, n_bins"""


def _rank_buckets_sql(table: str) -> str:
    return f"""
    SELECT row_id, feature, model_name, value, value_rank,
        if(n > 1, greatest(0, ((value_rank - 1) * 10 + n - 2) // (n - 1) - 1), NULL)::INT AS bucket
    FROM (
        SELECT *, count(*) OVER (PARTITION BY model_name, feature) AS n,
            row_number() OVER (PARTITION BY model_name, feature ORDER BY value, row_id)
                AS value_rank
        FROM {long(table, "row_id, model_name")} WHERE isfinite(value))"""


def _bucket_proportions_sql(
    table: str, finite_count_col: str, proportion_col: str
) -> str:
    return f"""(
    SELECT model_name, feature, bucket, {finite_count_col}, coalesce(size / n_rows, 0.0001) AS {proportion_col}
    FROM (
        SELECT model_name, feature, count(*) AS n_rows,
            count(*) FILTER (isfinite(value)) AS {finite_count_col}, unnest(range(10)) AS bucket
        FROM {long(table, "model_name")} GROUP BY model_name, feature)
    LEFT JOIN (
        SELECT model_name, feature, bucket, count(*) AS size FROM ({_rank_buckets_sql(table)}) GROUP BY ALL)
        USING (model_name, feature, bucket))"""


RANK_BUCKETS = _rank_buckets_sql("baseline_rows")

PSI_RANK = f"""
    SELECT model_name, feature, finite_ref, finite_cur,
        if(least(finite_ref, finite_cur) >= 2, sum((p - q) * ln(p / q)), NULL) AS psi_score
    FROM {_bucket_proportions_sql("baseline_rows", "finite_ref", "p")}
    JOIN {_bucket_proportions_sql("current_rows", "finite_cur", "q")} USING (model_name, feature, bucket)
    GROUP BY model_name, feature, finite_ref, finite_cur"""
