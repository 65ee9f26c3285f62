"""DuckDB SQL fragments shared by the reference queries.

The queries deliberately use naive range joins and whole-group windows, so that they share
little logic with the Spark plans that are tested against them.
"""

FEATURE_LIST = "feature1, feature2, feature3, feature4, feature5"
DECIMAL_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"


def status(
    score: str, labels: tuple[str, ...] = ("No Drift", "Possible Drift", "Likely Drift")
) -> str:
    """Build a CASE expression that maps a PSI score to a drift status label."""
    return f"""CASE WHEN {score} < 0.1 THEN '{labels[0]}' WHEN {score} < 0.25 THEN '{labels[1]}'
        WHEN {score} IS NOT NULL THEN '{labels[2]}' END"""


def long(source: str, id_columns: str, features: str = FEATURE_LIST) -> str:
    """Build a subquery that unpivots ``source`` to one row per input row and feature."""
    return f"""(FROM (SELECT {id_columns}, {features} FROM {source})
        UNPIVOT INCLUDE NULLS (value FOR feature IN ({features})))"""


def format_labels_sql(labels: str, predicate: str = "true") -> str:
    """Format the label map entries ``e`` that satisfy ``predicate`` as sorted key=value pairs."""
    entries = f"list_sort(list_filter(map_entries({labels}), lambda e: {predicate}))"
    pairs = f"list_transform({entries}, lambda e: e.key || '=' || e.value)"
    return f"coalesce(array_to_string({pairs}, ','), '')"


def equal_width_bins_sql(
    baseline: str = "baseline_rows", by: str = "model_name"
) -> str:
    """Build the CTEs ``ref`` (baseline values) and ``bins`` (ten equal-width bins per feature)."""
    return f"""
    ref AS {long(baseline, by)},
    extremes AS (
        SELECT {by}, feature, count(*) AS n_ref,
            min(value) FILTER (isfinite(value)) AS low, max(value) FILTER (isfinite(value)) AS high
        FROM ref GROUP BY ALL),
    cuts AS (
        SELECT {by}, feature, n_ref, unnest(range(10))::INT AS bin,
            if(low = high, low - 0.5, low) AS lo, if(low = high, high + 0.5, high) AS hi
        FROM extremes WHERE low IS NOT NULL),
    bounds AS (
        SELECT {by}, feature, n_ref, bin, bin * ((hi - lo) / 10) + lo AS lower_edge,
            if(bin = 9, hi, (bin + 1) * ((hi - lo) / 10) + lo) AS upper_edge
        FROM cuts),
    bins AS (
        SELECT bounds.*, count(*) FILTER ({IN_BIN}) AS ref_count
        FROM bounds JOIN ref USING ({by}, feature) GROUP BY ALL)"""


IN_BIN = (
    "value >= lower_edge AND (value < upper_edge OR bin = 9 AND value = upper_edge)"
)


def psi_scores_sql(
    current: str = "current_rows",
    per: str = "",
    baseline: str = "baseline_rows",
    by: str = "model_name",
) -> str:
    """Build the ``scores`` CTE: PSI of the current rows by group, ``per`` value and feature."""
    keys = f"{by}, {per}" if per else by
    return f"""{equal_width_bins_sql(baseline, by)},
    cur AS {long(current, keys)},
    shares AS (
        SELECT {keys}, feature, bin, count(*) AS n_cur, any_value(ref_count / n_ref) AS p,
            count(*) FILTER ({IN_BIN}) / count(*) AS q
        FROM cur LEFT JOIN bins USING ({by}, feature) GROUP BY ALL),
    sums AS (
        SELECT {keys}, feature, n_cur, sum((p - q) * ln((p + 1e-6) / (q + 1e-6))) AS psi_score
        FROM shares GROUP BY ALL),
    scores AS (SELECT *, {status("psi_score")} AS drift_status FROM sums)"""


def window_checks_sql(source: str, size: int, interval: int) -> str:
    """Build the ``scores`` and ``checks`` CTEs from rows with ``model_name``, ``n`` and ``ts``."""
    return f"""
    due AS (
        SELECT model_name, n AS message_count, ts FROM {source}
        WHERE n % {interval} = 0 AND least(n, {size}) >= 100),
    windows AS (
        SELECT due.*, {FEATURE_LIST} FROM due JOIN {source} m ON m.model_name = due.model_name
            AND m.n <= message_count AND m.n > message_count - {size}),
    {psi_scores_sql("windows", "message_count, ts")},
    checks AS (
        SELECT model_name, message_count, n_cur AS window_size, ts, avg(psi_score) AS psi_score,
            {status("avg(psi_score)")} AS drift_status
        FROM scores GROUP BY model_name, message_count, n_cur, ts)"""


PREDICTION_INPUTS = ", ".join(
    f"if(map_contains(features, '{name}'), features['{name}'], 0) AS {name}"
    for name in FEATURE_LIST.split(", ")
)
