"""DuckDB SQL equivalents of the queries in :mod:`tidemark.plans.reports`."""

from tidemark.plans.common_sql import FEATURE_LIST, long
from tidemark.plans.datasets_sql import INGEST_CSV_BATCHES


def _cells(table: str, group_by: str, side: str, with_segment: bool) -> str:
    typed_table = f"(SELECT * REPLACE (target::DOUBLE AS target) FROM {table})"
    numeric_sql = f"""
        SELECT {group_by}, feature AS column_name, value AS x, NULL::VARCHAR AS word, '{side}' AS side
        FROM {long(typed_table, group_by, f"{FEATURE_LIST}, target")} WHERE isfinite(value)"""
    categorical_sql = f"SELECT {group_by}, 'segment', NULL, segment, '{side}' FROM {table} WHERE segment NOT NULL"
    return f"{numeric_sql} UNION ALL {categorical_sql}" if with_segment else numeric_sql


def _chi_square_p_value_sql(statistic: str, dof: str) -> str:
    """Build SQL for the chi-square p-value using the incomplete gamma function.

    Uses a power series, switching to a continued fraction in the upper tail.
    """
    x, a = f"({statistic} / 2)", f"({dof} / 2)"
    lower_gamma = f"""list_sum(list_transform(range(200 + {dof}), lambda k:
        exp(({a} + k) * ln({x}) - {x} - lgamma({a} + k + 1))))"""
    continued_fraction = f"""list_reduce(range(200 + {dof}, 0, -1)::DOUBLE[], lambda rest, k:
        k * ({a} - k) / ({x} + 2 * k + 1 - {a} + rest))"""
    return f"""CASE WHEN {dof} = 0 OR {x} = 0 THEN 1 WHEN {x} < {a} + 1 THEN 1 - {lower_gamma}
        ELSE exp({a} * ln({x}) - {x} - lgamma({a})) / ({x} + 1 - {a} + {continued_fraction}) END"""


def _drift_tests_sql(
    baseline: str, current: str, group_by: str, with_segment: bool
) -> str:
    value_queries = _cells(baseline, group_by, "ref", with_segment), _cells(
        current, group_by, "cur", with_segment
    )
    return column_tests_sql(" UNION ALL ".join(value_queries), group_by)


def column_tests_sql(values_sql: str, group_by: str) -> str:
    """Build the CTEs ending in ``tests``, which holds all test statistics for each column.

    ``values_sql`` supplies numeric values in ``x`` and string categories in ``word``.
    """
    return f"""
    counts AS (
        SELECT {group_by}, column_name, x, word, count(*) FILTER (side = 'ref') AS r,
            count(*) FILTER (side = 'cur') AS c
        FROM ({values_sql})
        GROUP BY ALL),
    steps AS (
        SELECT *, (sum(r) OVER whole)::BIGINT AS n_ref, (sum(c) OVER whole)::BIGINT AS n_cur,
            sum(r * x) OVER whole AS ref_sum, sum(r) OVER upto AS r_upto,
            sum(c) OVER upto AS c_upto, lead(x) OVER upto - x AS width
        FROM counts
        WINDOW whole AS (PARTITION BY {group_by}, column_name),
            upto AS (PARTITION BY {group_by}, column_name ORDER BY x, word)),
    shares AS (
        SELECT *, r / n_ref AS p, c / n_cur AS q, abs(r_upto / n_ref - c_upto / n_cur) AS gap
        FROM steps WHERE n_ref > 0 AND n_cur > 0),
    figures AS (
        SELECT {group_by}, column_name, n_ref, n_cur, count(*) AS d, max(gap) AS ks,
            count(word) = 0 AS of_numbers,
            ks * sqrt(n_ref * n_cur / (n_ref + n_cur)) AS scaled_ks,
            coalesce(sum(gap * width), 0) AS distance,
            distance / greatest(0.001, sqrt(sum(p * (x - ref_sum / n_ref) ** 2))) AS wasserstein,
            if(min(r) > 0, sum((c - p * n_cur) ** 2 / nullif(p * n_cur, 0)), NULL) AS chi,
            sqrt(abs(sum(coalesce(p * ln(nullif(p, 0) / ((p + q) / 2)), 0)
                + coalesce(q * ln(nullif(q, 0) / ((p + q) / 2)), 0))) / 2) AS jensen_shannon,
            last(p ORDER BY x, word) AS share_ref, last(q ORDER BY x, word) AS share_cur,
            last(r + c ORDER BY x, word) / (n_ref + n_cur) AS pooled,
            if(d = 1, 0, (share_ref - share_cur)
                / sqrt(pooled * (1 - pooled) * (1 / n_ref + 1 / n_cur))) AS z
        FROM shares GROUP BY {group_by}, column_name, n_ref, n_cur),
    tails AS (
        SELECT *,
            if(scaled_ks < 0.2, 1, least(1, 2 * list_sum(list_transform(range(1, 101), lambda k:
                (-1) ** (k - 1) * exp(-2 * k * k * scaled_ks ** 2))))) AS ks_tail,
            coalesce({_chi_square_p_value_sql("chi", "(d - 1)")}, 0) AS chi_tail,
            {_chi_square_p_value_sql("z * z", "1")} AS z_tail
        FROM figures),
    tests AS (
        SELECT *, if(ks_tail < 1e-12, 0, ks_tail) AS ks_p, if(z_tail < 1e-12, 0, z_tail) AS z_p,
            if(chi_tail < 1e-12, 0, chi_tail) AS chi_p,
            d > 5 AND of_numbers AS continuous
        FROM tails)"""


def drift_report_sql(group_by: str) -> str:
    """Build the drift report query over the ``tests`` CTE."""
    return f"""
    SELECT {group_by}, column_name, n_ref, n_cur,
        CASE WHEN n_ref > 1000 THEN if(continuous, 'wasserstein', 'jensen_shannon')
            WHEN continuous THEN 'ks' WHEN d <= 2 THEN 'z_test' ELSE 'chi_square' END AS method,
        CASE method WHEN 'ks' THEN ks_p WHEN 'z_test' THEN z_p WHEN 'chi_square' THEN chi_p
            WHEN 'wasserstein' THEN wasserstein ELSE jensen_shannon END AS score,
        if(n_ref > 1000, 0.1, 0.05)::DOUBLE AS threshold,
        if(n_ref > 1000, score >= threshold, score < threshold) AS drifted
    FROM tests"""


_MODEL_TESTS = f"WITH {_drift_tests_sql('baseline_rows', 'current_rows', 'model_name', with_segment=True)}"
_TEST_RESULT_COLUMNS = "model_name, column_name, n_ref, n_cur"

DRIFT_KS = f"""{_MODEL_TESTS}
    SELECT {_TEST_RESULT_COLUMNS}, ks AS statistic, ks_p AS p_value, ks_p < 0.05 AS drifted
    FROM tests WHERE column_name LIKE 'feature%'"""

DRIFT_WASSERSTEIN = f"""{_MODEL_TESTS}
    SELECT {_TEST_RESULT_COLUMNS}, distance, wasserstein AS score, wasserstein >= 0.1 AS drifted
    FROM tests WHERE column_name LIKE 'feature%'"""

DRIFT_CHI_SQUARE = f"""{_MODEL_TESTS}
    SELECT {_TEST_RESULT_COLUMNS}, d AS n_categories, chi AS statistic, chi_p AS p_value, chi_p < 0.05 AS drifted
    FROM tests WHERE NOT continuous"""

DRIFT_JENSEN_SHANNON = f"""{_MODEL_TESTS}
    SELECT {_TEST_RESULT_COLUMNS}, jensen_shannon AS score, jensen_shannon >= 0.1 AS drifted
    FROM tests WHERE NOT continuous"""

DRIFT_Z_TEST = f"""{_MODEL_TESTS}
    SELECT {_TEST_RESULT_COLUMNS}, share_ref, share_cur, z, z_p AS p_value, z_p < 0.05 AS drifted
    FROM tests WHERE d <= 2"""

DRIFT_REPORT = f"{_MODEL_TESTS} {drift_report_sql('model_name')}"

DATASET_DRIFT = f"""
    SELECT model_name, count(drifted)::INT AS n_columns,
        (count(*) FILTER (drifted))::INT AS n_drifted, avg(drifted::INT) AS drifted_share,
        drifted_share >= 0.5 AS dataset_drift
    FROM (SELECT model_name FROM baseline_rows UNION SELECT model_name FROM current_rows)
    LEFT JOIN ({DRIFT_REPORT}) USING (model_name) GROUP BY model_name"""

DAILY_DRIFT_REPORT = f"""
    WITH loaded AS (FROM ({INGEST_CSV_BATCHES}) WHERE valid),
    baselines AS (
        SELECT f.file_id, loaded.* EXCLUDE (file_id)
        FROM batch_files f JOIN loaded ON loaded.file_id = f.baseline_id),
    {_drift_tests_sql("baselines", "loaded", "file_id", with_segment=False)}
    SELECT * EXCLUDE (threshold),
        avg(drifted::INT) OVER (PARTITION BY file_id) >= 0.5 AS dataset_drift
    FROM ({drift_report_sql("file_id")})"""
