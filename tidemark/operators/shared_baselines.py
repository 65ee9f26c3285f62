"""Drift reports for many datasets that share a few baselines.

Replicating each baseline for every dataset would multiply the work by the number of datasets.
A baseline column is replicated, as value counts, only if it is small or rarely used. All other
columns are tested with the Wasserstein distance, computed against a single sorted baseline.
If a column's cells across all datasets fit in one task, replication happens locally in that task.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemark.functions.numeric import is_finite, parse_decimal
from tidemark.operators.joins import (
    Lookup,
    broadcast_threshold_bytes,
    repartition_by_row_count,
    shuffle_partitions,
)
from tidemark.operators.ordering import running_totals
from tidemark.operators.prepare import unpivot_features
from tidemark.operators.two_sample import (
    DISTANCE_THRESHOLD,
    MAX_CATEGORICAL_CARDINALITY,
    MIN_STDDEV,
    SMALL_BASELINE_MAX_ROWS,
    SUMMARY_SCHEMA,
    report_on_counts,
    report_on_summaries,
    summarise_column,
)
from tidemark.sources.scratch import materialize, materialize_with_metrics

MOST_COPIED_VALUES = 50_000

_BASELINE = ["baseline_id", "column_name"]
_FILE = ["file_id", "column_name"]
_CELL_BYTES = 32


def report_against_baselines(
    df: DataFrame, pairs: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Test the numeric columns of each file for drift against its baseline file.

    ``df`` contains the rows of all files, identified by ``file_id``. ``pairs`` maps each file to
    test to its ``baseline_id``. Returns a :func:`~.two_sample.column_report` by ``file_id``.
    """
    pair_lookup = Lookup.of(pairs, ["baseline_id"])
    baseline_rows = pair_lookup.onto(
        df.withColumnRenamed("file_id", "baseline_id"), "left_semi"
    )
    current_rows = pair_lookup.keyed_by("file_id").onto(df, "inner")
    ref = _cells(baseline_rows, ["baseline_id"], columns).withColumn(
        "is_ref", F.lit(True)
    )
    cur = _cells(current_rows, ["file_id", "baseline_id"], columns).withColumn(
        "is_ref", F.lit(False)
    )
    return _report_on_numbers(
        cur.unionByName(ref, allowMissingColumns=True), pair_lookup
    )


def report_on_untyped(cells: DataFrame, pairs: DataFrame) -> DataFrame:
    """Like :func:`report_against_baselines`, for rows of ``file_id``, ``column_name`` and ``text``.

    ``column_type`` is inferred per pair: 'number' if all values in both files parse as decimals,
    otherwise 'text'. For text columns, ``top_text`` is the current file's most frequent value,
    with ties broken by the smallest value.
    """
    cells = materialize(cells.withColumn("number", parse_decimal(F.col("text"))))
    column_types = Lookup.of(
        cells.groupBy(*_FILE).agg(F.every(F.isnotnull("number")).alias("own")), _FILE
    )
    baseline_types = Lookup.of(column_types.table.toDF(*_BASELINE, "theirs"), _BASELINE)
    pair_types = baseline_types.onto(column_types.table.join(pairs, "file_id"), "inner")
    pair_types = pair_types.selectExpr(
        *_FILE, "baseline_id", "own AND theirs AS numeric"
    )
    ref_exprs = (
        "baseline_id AS file_id",
        "column_name",
        "baseline_id",
        "numeric",
        "true",
    )
    roles = pair_types.selectExpr("*", "false AS is_ref").union(
        pair_types.selectExpr(*ref_exprs).distinct()
    )
    roles = Lookup.of(roles, _FILE)
    numeric_cells = roles.where("numeric").onto(
        cells.where("number IS NOT NULL").drop("text"), "inner"
    )
    ref, cur = (
        roles.where(f"{side} AND NOT numeric").onto(cells.drop("number"), "inner")
        for side in ("is_ref", "NOT is_ref")
    )
    report = _report_on_numbers(
        numeric_cells.drop("numeric"), Lookup.of(pairs, ["baseline_id"])
    )
    report = report.unionByName(_report_on_texts(ref, cur), True)
    return report.withColumn("column_type", F.expr("nvl2(top_text, 'text', 'number')"))


def _report_on_texts(ref: DataFrame, cur: DataFrame) -> DataFrame:
    """Build the drift report for text columns.

    Small baselines are replicated per file; large ones are joined on the file's values only.
    Baseline values missing from the file are merged into one category, which does not change the
    distance between the distributions.
    """
    ref = materialize(ref.groupBy(*_BASELINE, "text").agg(F.count("*").alias("ref")))
    cur = materialize(
        cur.groupBy("baseline_id", *_FILE, "text").agg(F.count("*").alias("cur"))
    )
    sizes = Lookup.of(
        ref.groupBy(*_BASELINE).agg(F.sum("ref").alias("n_ref")), _BASELINE
    )
    small_baselines = sizes.where(f"n_ref <= {SMALL_BASELINE_MAX_ROWS}")
    top_text = F.expr("min(struct(-cur, text)).text AS top_text")
    top_values = cur.groupBy("baseline_id", *_FILE).agg(top_text)
    file_lookup = Lookup.of(top_values, _BASELINE)
    replicated = file_lookup.select("file_id").onto(
        small_baselines.onto(ref, "left_semi"), "inner"
    )
    joined = (
        Lookup.of(small_baselines.onto(ref, "left_anti"), [*_BASELINE, "text"])
        .onto(cur)
        .fillna(0, ["ref"])
    )
    matched_totals = joined.groupBy("baseline_id", *_FILE).agg(
        F.sum("ref").alias("n_met")
    )
    unmatched = (
        sizes.where(f"n_ref > {SMALL_BASELINE_MAX_ROWS}")
        .onto(matched_totals, "inner")
        .where("n_met < n_ref")
    )
    counts = (
        joined.select(*_FILE, "text", "ref", "cur")
        .union(replicated.selectExpr(*_FILE, "text", "ref", "0"))
        .union(unmatched.selectExpr(*_FILE, "''", "n_ref - n_met", "0"))
    )
    report = report_on_counts(
        counts.withColumn("number", F.expr("double(NULL)")), _FILE
    )
    return file_lookup.keyed_by(*_FILE).select("top_text").onto_even(report)


def _report_on_numbers(cells: DataFrame, pair_lookup: Lookup) -> DataFrame:
    """Build the drift report for numeric cells, where ``is_ref`` marks the baseline side."""
    strategies, (n_copartitioned, n_replicated, n_ranked) = materialize_with_metrics(
        _choose_strategies(cells, pair_lookup.table),
        *[
            F.expr(f"sum(if(way = '{strategy}', n_cells, 0))")
            for strategy in ("together", "copy", "rank")
        ],
    )
    if not (n_replicated or n_ranked):
        return _report_copartitioned(cells, n_copartitioned or 0)
    large_columns = Lookup.of(
        strategies.where("way <> 'together'").drop("n_cells"), _BASELINE
    )
    report = _report_copartitioned(
        large_columns.onto(cells, "left_anti"), n_copartitioned or 0
    )

    def split_sides(strategy: str) -> tuple[DataFrame, DataFrame]:
        selected = large_columns.where(F.col("way") == strategy).onto(cells, "inner")
        selected = materialize(
            selected.selectExpr(*cells.columns, "(number - centre) / spread AS z")
        )
        return selected.where("is_ref").drop("file_id"), selected.where("NOT is_ref")

    if n_replicated:
        report = report.unionByName(
            _report_on_copies(*split_sides("copy"), pair_lookup)
        )
    return (
        report.unionByName(wasserstein_by_rank(*split_sides("rank")))
        if n_ranked
        else report
    )


def _cells(df: DataFrame, id_cols: Sequence[str], columns: Sequence[str]) -> DataFrame:
    cells = unpivot_features(df, id_cols, columns).where(is_finite("value"))
    return cells.withColumnsRenamed({"feature": "column_name", "value": "number"})


def _choose_strategies(cells: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return each baseline column's ``n_cells``, ``centre``, ``spread`` and cheapest strategy.

    The strategy (``way``) is 'rank' for large continuous columns that are too costly to replicate,
    otherwise 'together' if the cells fit in one task, otherwise 'copy'. All produce the same report.
    Distinct counts are approximate, so 'rank' requires a cardinality well above the categorical limit.
    """
    baseline_value = "if(is_ref, number, NULL)"
    stats = cells.groupBy(*_BASELINE).agg(
        F.expr("count(*) AS n_cells"),
        F.expr("count_if(is_ref) AS n_ref"),
        F.expr(f"approx_count_distinct({baseline_value}, 0.1) AS values"),
        F.expr(f"avg({baseline_value}) AS centre"),
        F.expr(f"greatest(stddev_pop({baseline_value}), {MIN_STDDEV}D) AS spread"),
    )
    # A file paired more than once gets a single report across its pairings, which rules out 'together'.
    paired_once = pairs.groupBy("file_id").count().where("count > 1").isEmpty()
    max_cells = (
        broadcast_threshold_bytes(cells.sparkSession) // _CELL_BYTES
        if paired_once
        else 0
    )
    strategy_sql = f"""CASE
        WHEN n_ref > {SMALL_BASELINE_MAX_ROWS} AND values > {10 * MAX_CATEGORICAL_CARDINALITY}
            AND (users - 1) * values > {MOST_COPIED_VALUES} THEN 'rank'
        ELSE if(n_cells <= {max_cells}, 'together', 'copy')
    END AS way"""
    file_counts = pairs.groupBy("baseline_id").agg(F.expr("count(*) AS users"))
    joined = stats.join(file_counts, "baseline_id", "left")
    return joined.selectExpr(*_BASELINE, "n_cells", "centre", "spread", strategy_sql)


def _report_copartitioned(cells: DataFrame, n_cells: int) -> DataFrame:
    """Build the report in one shuffle by co-partitioning each baseline column with its files."""
    key_ddl = ", ".join(
        f"{name} {dtype}" for name, dtype in cells.select(*_FILE).dtypes
    )
    schema = StructType.fromDDL(f"{key_ddl}, {SUMMARY_SCHEMA}")
    arrow_schema = to_arrow_schema(schema)

    def summarise_group(group: pa.Table) -> pa.Table:
        sides = group.group_by(["is_ref", "file_id"], use_threads=False)
        sides = sides.aggregate([("number", "list")]).sort_by(
            [("is_ref", "descending")]
        )
        if not sides["is_ref"][0].as_py():
            return arrow_schema.empty_table()
        ref_values, *values_per_file = (
            values.values.to_numpy() for values in sides["number_list"]
        )
        ref_distinct, ref_counts = np.unique(ref_values, return_counts=True)
        name = group["column_name"][0].as_py()
        summaries = []
        for file_id, cur_values in zip(
            sides["file_id"].to_pylist()[1:], values_per_file
        ):
            values, indices = np.unique(
                np.append(ref_distinct, cur_values), return_inverse=True
            )
            ref = np.bincount(indices[: len(ref_distinct)], ref_counts, len(values))
            cur = np.bincount(indices[len(ref_distinct) :], None, len(values))
            summaries.append(
                {
                    "file_id": file_id,
                    "column_name": name,
                    **summarise_column(values, ref, cur),
                }
            )
        return pa.Table.from_pylist(summaries, arrow_schema)

    grouped = repartition_by_row_count(cells, _BASELINE, n_cells).groupBy(*_BASELINE)
    return report_on_summaries(grouped.applyInArrow(summarise_group, schema))


def _report_on_copies(ref: DataFrame, cur: DataFrame, pair_lookup: Lookup) -> DataFrame:
    """Build the report by replicating the baseline's value counts for each file that uses it."""
    value_keys = [*_BASELINE, "number"]
    # Repartition before the join so that a widely shared baseline does not fan out in a single task.
    counts = (
        ref.groupBy(*value_keys)
        .count()
        .repartition(shuffle_partitions(ref.sparkSession), *value_keys)
    )
    replicated = pair_lookup.onto(counts, "inner").selectExpr(
        *_FILE, "number", "count AS ref", "0 AS cur"
    )
    combined = replicated.union(cur.selectExpr(*_FILE, "number", "0", "1"))
    return report_on_counts(combined.withColumn("text", F.expr("string(NULL)")), _FILE)


def wasserstein_by_rank(ref: DataFrame, cur: DataFrame) -> DataFrame:
    """Compute the Wasserstein distance of standardised values ``z``, linear in each file's size.

    In sorted order, a current value z is matched to baseline ranks a to b, of which those up to m
    have values below z. With G(t) the sum of the t smallest baseline values, the transport cost is
    z(2m - a - b) + G(a) + G(b) - 2G(m). G is looked up in the baseline's cumulative sums.
    """
    counts = cur.groupBy("baseline_id", *_FILE, "z").agg(F.expr("count(*) AS cur"))
    cumulative_counts = running_totals(counts, _FILE, ["z"], ["cur"]).drop("next_z")
    baseline_rows = ref.selectExpr(*_BASELINE, "z", "1 AS ref", "z AS sum")
    probes = cumulative_counts.selectExpr("*", "0 AS ref", "0D AS sum")
    merged = baseline_rows.unionByName(probes, allowMissingColumns=True)
    with_totals = materialize(running_totals(merged, _BASELINE, ["z"], ["ref", "sum"]))
    prefix_sums = with_totals.where("ref = 1").selectExpr(
        *_BASELINE, "running_ref AS rank", "z AS ranked_z", "running_sum AS ranked_sum"
    )
    terms = (
        with_totals.where("ref = 0")
        .withColumn("a", F.expr("(running_cur - cur) / total_cur * total_ref"))
        .withColumn("b", F.expr("running_cur / total_cur * total_ref"))
        .withColumn("m", F.expr("greatest(a, least(b, running_ref))"))
        .selectExpr("*", "stack(3, a, 1, b, 1, m, -2) AS (t, sign)")
        .withColumn("rank", F.expr("greatest(ceil(t), 1)"))
    )
    cost = "sign * (ranked_sum - (rank - t) * ranked_z - z * t)"
    return (
        Lookup.of(prefix_sums, [*_BASELINE, "rank"])
        .onto(terms)
        .groupBy(
            *_FILE, F.col("total_ref").alias("n_ref"), F.col("total_cur").alias("n_cur")
        )
        .agg(F.expr(f"greatest(sum({cost} / total_ref), 0D) AS score"))
        .withColumns(
            {"method": F.lit("wasserstein"), "threshold": F.lit(DISTANCE_THRESHOLD)}
        )
        .withColumn("drifted", F.expr("score >= threshold"))
    )
