"""DuckDB SQL equivalents of the :mod:`tidemark.plans.models` queries that need no trained model."""

from tidemark.plans.common_sql import PREDICTION_INPUTS, psi_scores_sql, status

_DEDUPLICATED_PREDICTIONS = (
    "(SELECT DISTINCT ON (prediction_id) * FROM served_predictions)"
)

SERVED_MODEL_ACCURACY = f"""
    SELECT model_name, coalesce(model_version, 'unknown') AS model_version,
        count(*) AS n_predictions, count(target) AS n_labelled,
        count(*) FILTER (prediction = target) / nullif(count(target), 0) AS accuracy,
        avg(confidence) FILTER (isfinite(confidence)) AS mean_confidence
    FROM {_DEDUPLICATED_PREDICTIONS} GROUP BY 1, 2"""

ACCURACY_VERSUS_DRIFT = f"""
    WITH inputs AS (
        SELECT model_name, make_timestamp(epoch_us(ts))::DATE AS event_date, prediction, target,
            {PREDICTION_INPUTS}
        FROM {_DEDUPLICATED_PREDICTIONS}),
    days AS (
        SELECT model_name, event_date, count(*) AS n_predictions,
            count(*) FILTER (prediction = target) / nullif(count(target), 0) AS accuracy
        FROM inputs GROUP BY ALL),
    {psi_scores_sql("inputs", "event_date")}
    SELECT days.*, avg(psi_score) AS avg_psi, {status("avg(psi_score)")} AS drift_status,
        accuracy < 0.8 AS degraded
    FROM days JOIN scores USING (model_name, event_date) GROUP BY ALL"""
