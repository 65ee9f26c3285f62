"""DuckDB SQL equivalents of the queries in :mod:`tidemark.plans.registry`."""

from tidemark.plans.common_sql import FEATURE_LIST, status
from tidemark.plans.psi_sql import FEATURE_DRIFT

_IS_VALID_VERSION = r"regexp_full_match(v.version, '\d{1,9}\.\d{1,9}\.\d{1,9}')"
_VERSION_PARTS = "try_cast(split(v.version, '.') AS BIGINT[])"

_HIGHEST_VERSION = f"""
    SELECT model_name, version, model_path, {_VERSION_PARTS} AS parts FROM model_versions v
    WHERE {_IS_VALID_VERSION}
    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY parts DESC, version DESC) = 1"""

LATEST_VERSION = f"""
    SELECT * EXCLUDE (parts), concat_ws('.', parts[1], parts[2], parts[3] + 1) AS next_version
    FROM ({_HIGHEST_VERSION})"""

MODEL_HISTORY = """
    SELECT model_name, version,
        row_number() OVER (PARTITION BY model_name ORDER BY training_date DESC, version DESC)
            AS history_rank,
        training_date, model_type, accuracy, deployment_status, drift_score,
        len(features)::INT AS n_features
    FROM model_versions"""

REGISTRY_STATS = """
    SELECT count(*) AS total_models,
        count(*) FILTER (deployment_status LIKE '%deployed%') AS deployed_models,
        avg(accuracy) FILTER (isfinite(accuracy)) AS avg_accuracy
    FROM model_versions"""

MODEL_TYPE_COUNTS = """
    SELECT model_type, count(*) AS n_versions, count(*) / sum(count(*)) OVER () AS share,
        (row_number() OVER (ORDER BY count(*) DESC, model_type))::INT AS type_rank
    FROM model_versions GROUP BY model_type"""


def _latest_metric_sql(metric_col: str, condition: str) -> str:
    return f"""(
        SELECT last(e.{metric_col} ORDER BY ts, event_id) FROM metric_events e
        WHERE e.model_name = v.model_name AND isfinite(e.{metric_col}) AND {condition})"""


_MATCHES_VERSION = "kind = 'model' AND e.version = v.version"
_IS_OVERALL_DRIFT = "kind = 'drift' AND coalesce(feature, 'overall') = 'overall'"

DEPLOYED_MODEL_HEALTH = f"""
    SELECT *, coalesce(live_accuracy < 0.8 OR live_confidence < 0.7 OR latest_psi > 0.25, false)
        AS at_risk
    FROM (
        SELECT model_name, version, deployment_status,
            {_latest_metric_sql("accuracy", _MATCHES_VERSION)} AS live_accuracy,
            {_latest_metric_sql("confidence", _MATCHES_VERSION)} AS live_confidence,
            {_latest_metric_sql("psi_score", _IS_OVERALL_DRIFT)} AS latest_psi
        FROM model_versions v WHERE deployment_status LIKE '%deployed%')"""

REGISTER_MODELS = f"""
    SELECT call_id, model_name,
        if(parts IS NULL, '1.0.' || (turn - 1), concat_ws('.', parts[1], parts[2], parts[3] + turn))
            AS version,
        coalesce(model_type, 'sklearn') AS model_type,
        if(accuracy IS NULL OR isnan(accuracy), 0, accuracy) AS accuracy,
        coalesce(features, []) AS features,
        coalesce(cardinality(hyperparameters), 0)::INT AS n_hyperparameters, ts AS training_date,
        'registered' AS deployment_status,
        'models/' || replace(url_encode(model_name), '%20', '+') || '/' || version AS model_path
    FROM (
        SELECT * EXCLUDE (version),
            row_number() OVER (PARTITION BY model_name ORDER BY ts, call_id) AS turn
        FROM (SELECT DISTINCT ON (call_id) * FROM registry_calls WHERE operation = 'register'))
    LEFT JOIN (SELECT model_name, parts FROM ({_HIGHEST_VERSION})) USING (model_name)"""

_LIFECYCLE_CTES = f"""
    WITH all_versions AS MATERIALIZED (
        FROM model_versions UNION ALL BY NAME FROM ({REGISTER_MODELS})),
    changes AS (
        SELECT c.call_id,
            if(operation = 'deploy', 'model_deployed', 'model_promoted') AS event_type,
            ts, v.model_name, v.version, v.model_type, v.accuracy, v.drift_score,
            if(operation = 'deploy', 'deployed_' || coalesce(stage, 'production'),
                'promoted_' || coalesce(stage, 'staging')) AS deployment_status,
            if(operation = 'deploy', coalesce(stage, 'production'), NULL) AS environment,
            if(operation = 'promote', coalesce(stage, 'staging'), NULL) AS promotion_level
        FROM registry_calls c JOIN all_versions v ON v.model_name = c.model_name
        WHERE operation IN ('deploy', 'promote')
            AND (v.call_id IS NULL OR (v.training_date, v.call_id) < (c.ts, c.call_id))
            AND (c.version = v.version
                OR c.version IS NULL AND operation = 'deploy' AND {_IS_VALID_VERSION})
        QUALIFY row_number() OVER (
            PARTITION BY c.call_id ORDER BY {_VERSION_PARTS} DESC, v.version DESC) = 1)"""

REGISTRY_EVENTS = f"""{_LIFECYCLE_CTES}
    FROM changes UNION ALL
    SELECT call_id, 'model_registered', training_date, model_name, version, model_type, accuracy,
        drift_score, deployment_status, NULL, NULL
    FROM all_versions WHERE call_id IS NOT NULL"""

REGISTRY_UPSERT = f"""{_LIFECYCLE_CTES}
    SELECT model_name, version, model_type, accuracy, training_date,
        coalesce(final_status, deployment_status) AS deployment_status, drift_score
    FROM all_versions LEFT JOIN (
        SELECT model_name, version, last(deployment_status ORDER BY ts, call_id) AS final_status
        FROM changes GROUP BY ALL) USING (model_name, version)"""

SERVED_VERSION_AUDIT = f"""{_LIFECYCLE_CTES},
    served AS (
        SELECT DISTINCT prediction_id, ts, model_name, coalesce(model_version, '') AS model_version
        FROM served_predictions),
    audited AS (
        SELECT *, coalesce(
            (SELECT last(c.deployment_status ORDER BY c.ts, c.call_id) FROM changes c
            WHERE c.model_name = p.model_name AND c.version = p.model_version AND c.ts <= p.ts),
            (SELECT any_value(v.deployment_status) FROM all_versions v
            WHERE v.model_name = p.model_name AND v.version = p.model_version
                AND (v.call_id IS NULL OR v.training_date <= p.ts)),
            'unknown') AS status
        FROM served p)
    SELECT model_name, model_version, status, contains(status, 'deployed') AS deployed,
        count(*) AS n_predictions, min(ts) AS first_ts, max(ts) AS last_ts
    FROM audited GROUP BY ALL"""

_FEATURE_SCORES = ", ".join(
    f"max(psi_score) FILTER (feature = '{feature}') AS {feature}_psi"
    for feature in FEATURE_LIST.split(", ")
)

EVALUATE_MODEL_DRIFT = f"""
    WITH measured AS (
        SELECT model_name, {_FEATURE_SCORES}, avg(psi_score) AS drift_score,
            {status("drift_score")} AS overall_status
        FROM ({FEATURE_DRIFT}) GROUP BY model_name HAVING count(psi_score) > 0),
    asked AS (
        SELECT model_name, version, max(ts) AS asked_at FROM registry_calls
        WHERE operation = 'evaluate' GROUP BY ALL)
    SELECT model_name, version, measured.* EXCLUDE (model_name), v.drift_score AS previous_score,
        asked_at AS last_evaluation
    FROM model_versions v JOIN asked USING (model_name, version) JOIN measured USING (model_name)"""
