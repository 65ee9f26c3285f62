"""DuckDB reference queries for :mod:`tidemark.plans.datasets`."""

from tidemark.plans.common_sql import DECIMAL_PATTERN, FEATURE_LIST, long

_FEATURES = FEATURE_LIST.split(", ")
_INPUT_COLUMNS = [*_FEATURES, "target"]
_FEATURE_CASTS = ", ".join(
    f"if(valid, try_cast(own[{i}] AS DOUBLE), NULL) AS {name}"
    for i, name in enumerate(_FEATURES, 1)
)

INGEST_CSV_BATCHES = rf"""
    WITH files AS (SELECT *, regexp_split_to_array(content, '\r?\n') AS texts FROM batch_files),
    lines AS (
        SELECT file_id, model_name, split(texts[1], ',') AS header, unnest(texts) AS line,
            generate_subscripts(texts, 1) AS line_no
        FROM files),
    cells AS (
        SELECT *, list_transform({_INPUT_COLUMNS}, lambda name:
            nullif(nullif(split(line, ',')[list_position(header, name)], ''), 'NaN')) AS own
        FROM lines WHERE line_no > 1 AND line <> '')
    SELECT file_id, line_no, model_name,
        len(split(line, ',')) = len(header)
            AND len(list_filter(own, lambda cell: NOT (
                regexp_full_match(cell, '{DECIMAL_PATTERN}') AND isfinite(try_cast(cell AS DOUBLE))))) = 0
            AND coalesce(try_cast(own[6] AS DOUBLE), 0) IN (0, 1) AS valid,
        {_FEATURE_CASTS}, if(valid, try_cast(own[6] AS DOUBLE), NULL)::INT AS target
    FROM cells"""

ALIGN_COLUMNS = r"""
    WITH headers AS (
        SELECT *, split(regexp_split_to_array(coalesce(content, ''), '\r?\n')[1], ',') AS cells
        FROM batch_files),
    files AS (
        SELECT file_id, baseline_id,
            list_filter(cells, lambda name, i: name <> '' AND list_position(cells, name) = i) AS own
        FROM headers)
    SELECT c.file_id, c.baseline_id,
        list_filter(b.own, lambda name: list_contains(c.own, name)) AS shared_columns,
        list_filter(b.own, lambda name: NOT list_contains(c.own, name)) AS baseline_only,
        list_filter(c.own, lambda name: NOT list_contains(b.own, name)) AS current_only
    FROM files c JOIN files b ON b.file_id = c.baseline_id"""

SELECT_FEATURES = f"""
    SELECT row_id, model_name, feature, if(isnan(value), NULL, value) AS value
    FROM {long("current_rows", "row_id, model_name", f"{FEATURE_LIST}, feature6")}"""


def _missing_counts_sql(
    table: str, double_columns: list[str], other_columns: list[str]
) -> str:
    predicates = {name: f"{name} IS NULL OR isnan({name})" for name in double_columns}
    predicates |= {name: f"{name} IS NULL" for name in other_columns}
    return " UNION ALL ".join(
        f"""SELECT '{table}' AS table_name, model_name, '{name}' AS column_name, count(*) AS n_rows,
            count(*) FILTER ({predicate}) AS n_missing FROM {table} GROUP BY model_name"""
        for name, predicate in predicates.items()
    )


MISSING_VALUES = f"""
    SELECT *, (count(*) OVER model)::INT AS n_columns,
        (sum(n_missing) OVER model)::BIGINT AS total_missing
    FROM (
        {_missing_counts_sql("baseline_rows", _FEATURES, ["segment", "target"])} UNION ALL
        {_missing_counts_sql("current_rows", [*_FEATURES, "feature6"],
                  ["batch_date", "ts", "segment", "target"])})
    WINDOW model AS (PARTITION BY table_name, model_name)"""

DROP_INCOMPLETE = """
    FROM baseline_rows
    WHERE NOT isnan(COLUMNS('^feature')) AND segment IS NOT NULL AND target IS NOT NULL"""
