"""DuckDB reference queries for :mod:`tidemark.plans.messages`."""

from tidemark.plans.common_sql import FEATURE_LIST, window_checks_sql


def _json_number_sql(key: str) -> str:
    return f"""CASE WHEN NOT accepted THEN NULL WHEN NOT json_exists(body, '$.{key}') THEN 0
        WHEN json_type(body, '$.{key}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            AND isfinite(try_cast(body ->> '$.{key}' AS DOUBLE))
        THEN try_cast(body ->> '$.{key}' AS DOUBLE) END"""


DECODED_LOG = rf"""
    SELECT topic, partition_id, msg_offset, ts,
        coalesce(json_type(body) = 'OBJECT', false) AS accepted,
        {", ".join(f"{_json_number_sql(name)} AS {name}" for name in FEATURE_LIST.split(", "))},
        if({_json_number_sql("target")} IN (0, 1), {_json_number_sql("target")}, NULL)::INT AS target,
        CASE WHEN NOT accepted THEN NULL WHEN NOT json_exists(body, '$.timestamp') THEN ts
            WHEN regexp_full_match(
                body ->> '$.timestamp', '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{{1,6}})?')
            THEN try_cast((body ->> '$.timestamp') || 'Z' AS TIMESTAMPTZ) END AS event_time
    FROM (SELECT *, if(json_valid(payload), payload, NULL) AS body FROM feature_messages)"""

DECODE_MESSAGES = f"SELECT * EXCLUDE (ts) FROM ({DECODED_LOG})"

NUMBERED_LOG = f"""
    numbered AS MATERIALIZED (
        SELECT *, topic AS model_name,
            row_number() OVER (PARTITION BY topic ORDER BY ts, partition_id, msg_offset) AS n
        FROM ({DECODED_LOG}) WHERE accepted)"""

_CHECK_CTES = f"WITH {NUMBERED_LOG}, {window_checks_sql('numbered', 1000, 100)}"

WINDOW_DRIFT_BACKFILL = f"""{_CHECK_CTES}
    SELECT model_name AS topic, message_count, feature, n_cur AS window_size, psi_score,
        drift_status
    FROM scores"""

WINDOW_DRIFT = f"{_CHECK_CTES} SELECT * RENAME (model_name AS topic) FROM checks"

WINDOW_DRIFT_EPISODES = f"""
    SELECT topic, min(message_count) AS first_count, max(message_count) AS last_count,
        count(*) AS n_checks, first(ts ORDER BY message_count) AS started_at,
        last(next_ts ORDER BY message_count) AS cleared_at, max(psi_score) AS peak_psi
    FROM (
        SELECT *, lead(ts) OVER so_far AS next_ts,
            count(*) FILTER (coalesce(psi_score, 0) < 0.1) OVER so_far AS calm_checks
        FROM ({WINDOW_DRIFT}) WINDOW so_far AS (PARTITION BY topic ORDER BY message_count))
    WHERE psi_score >= 0.1 GROUP BY topic, calm_checks"""

CONSUMER_LAG = """
    WITH partitions AS (
        SELECT topic, partition_id, min(msg_offset) AS start, max(msg_offset) + 1 AS end_offset
        FROM feature_messages GROUP BY ALL),
    positions AS (
        SELECT group_id, topic, partition_id,
            last(next_offset ORDER BY committed_at, next_offset) AS reached
        FROM consumer_commits GROUP BY ALL)
    SELECT group_id, topic, partition_id, end_offset, coalesce(reached, start) AS next_offset,
        end_offset - next_offset AS lag
    FROM (SELECT DISTINCT group_id, topic FROM consumer_commits) JOIN partitions USING (topic)
    LEFT JOIN positions USING (group_id, topic, partition_id)"""
