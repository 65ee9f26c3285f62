"""Exact two-sample tests and distances, and a drift report that selects a method per column.

All methods operate on value counts: one row per group, column and distinct value, with its
baseline and current counts. Nulls, NaN and infinities are excluded, and a column is tested only
if it has a value in both samples. Results contain the ``by`` columns, ``column_name``, ``n_ref``,
``n_cur`` and the test's statistics.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.tails import (
    chi_square_tail,
    kolmogorov_tail,
    two_sided_normal_tail,
)
from tidemark.operators.comparison import Comparison
from tidemark.operators.ordering import running_totals

SIGNIFICANCE = 0.05
DISTANCE_THRESHOLD = 0.1
SMALL_BASELINE_MAX_ROWS = 1000
MAX_CATEGORICAL_CARDINALITY = 5
MIN_STDDEV = 0.001
DATASET_DRIFT_THRESHOLD = 0.5

# Aggregates over one column's value counts. ``ref`` and ``cur`` are a value's baseline and current
# counts, ``p`` and ``q`` its proportions, and ``gap`` the absolute CDF difference at that value.
_AGGREGATES = {
    "n_ref": "sum(ref)",
    "n_cur": "sum(cur)",
    "n_categories": "count(*)",
    "is_text": "count(text) > 0",
    "largest_gap": "max(gap)",
    "area": "coalesce(sum(if(gap > 0, gap * (next_number - number), 0D)), 0D)",
    "spread": "sqrt(sum(if(ref > 0, p * pow(number - total_ref_sum / total_ref, 2), 0D)))",
    "chi_square": "if(min(ref) > 0, sum(try_divide(pow(q - p, 2), p) * total_cur), NULL)",
    "jensen_shannon": """sqrt(greatest(0D, sum(
        if(ref > 0, p * ln(2 * p / (p + q)), 0D) + if(cur > 0, q * ln(2 * q / (p + q)), 0D)
    ) / 2))""",
    "greatest_value": "max(struct(number, text, ref, cur))",
    # For two values, the square of the pooled two-proportion z-statistic.
    "z_squared": "sum(pow(q - p, 2) * total_ref * total_cur / (ref + cur))",
}
_REPORTED_AGGREGATES = [
    name for name in _AGGREGATES if name not in ("n_ref", "n_cur", "greatest_value")
]

SUMMARY_SCHEMA = """
    n_ref long, n_cur long, n_categories long, is_text boolean, largest_gap double, area double,
    spread double, chi_square double, jensen_shannon double, z_squared double"""


def kolmogorov_smirnov(comparison: Comparison) -> DataFrame:
    """Compute the KS statistic (the maximum CDF difference) and its asymptotic p-value."""
    return (
        _ordered_summary(comparison.cells(), comparison.keys, "largest_gap")
        .withColumn("p_value", _ks_p_value())
        .withColumnRenamed("largest_gap", "statistic")
        .withColumn("drifted", F.col("p_value") < SIGNIFICANCE)
    )


def wasserstein(comparison: Comparison) -> DataFrame:
    """Compute the area between the CDFs; ``score`` is in baseline standard deviations."""
    return (
        _ordered_summary(comparison.cells(), comparison.keys, "area", "spread")
        .withColumn("score", _wasserstein_score())
        .withColumnRenamed("area", "distance")
        .withColumn("drifted", F.col("score") >= DISTANCE_THRESHOLD)
        .drop("spread")
    )


def chi_square(comparison: Comparison) -> DataFrame:
    """Run Pearson's chi-square test of current counts against baseline proportions.

    Applies to text and low-cardinality columns. A category missing from the baseline has no
    expected count, so the statistic is null and the p-value is 0.
    """
    p_value = chi_square_tail(F.col("statistic"), F.col("n_categories") - 1)
    return (
        _categorical_summary(comparison, "chi_square")
        .withColumnRenamed("chi_square", "statistic")
        .withColumn("p_value", F.coalesce(p_value, F.lit(0.0)))
        .withColumn("drifted", F.col("p_value") < SIGNIFICANCE)
    )


def jensen_shannon(comparison: Comparison) -> DataFrame:
    """Compute the Jensen-Shannon distance (Lin, 1991) for text and low-cardinality columns."""
    return (
        _categorical_summary(comparison, "jensen_shannon")
        .withColumnRenamed("jensen_shannon", "score")
        .withColumn("drifted", F.col("score") >= DISTANCE_THRESHOLD)
        .drop("n_categories")
    )


def proportion_z_test(comparison: Comparison) -> DataFrame:
    """Run a pooled z-test on the larger value's proportion, for binary or constant columns."""
    z = "(share_ref - share_cur) / sqrt(pooled * (1 - pooled) * (1 / n_ref + 1 / n_cur))"
    counts = _category_counts(comparison, _approx_cardinality_filter(2))
    return (
        _summarise(counts, comparison.keys, "n_categories", "greatest_value")
        .where("n_categories <= 2")
        .selectExpr(
            "*",
            "greatest_value.ref / n_ref AS share_ref",
            "greatest_value.cur / n_cur AS share_cur",
            "(greatest_value.ref + greatest_value.cur) / (n_ref + n_cur) AS pooled",
        )
        .withColumn("z", F.expr(f"if(n_categories = 1, 0D, {z})"))
        .withColumn("p_value", two_sided_normal_tail(F.col("z")))
        .withColumn("drifted", F.col("p_value") < SIGNIFICANCE)
        .drop("n_categories", "greatest_value", "pooled")
    )


def column_report(comparison: Comparison) -> DataFrame:
    """Test each column with a suitable method and return ``method, score, threshold, drifted``.

    Small baselines use a significance test. Large baselines use a distance instead, because
    even negligible differences are statistically significant at that size.
    """
    return report_on_counts(comparison.cells(), comparison.keys)


def report_on_counts(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a :func:`column_report` from raw or pre-aggregated :meth:`Comparison.cells` rows."""
    return report_on_summaries(_ordered_summary(cells, keys, *_REPORTED_AGGREGATES))


def summarise_column(values: np.ndarray, ref: np.ndarray, cur: np.ndarray) -> dict:
    """Compute a column's :data:`SUMMARY_SCHEMA` fields in memory from sorted values and counts."""
    n_ref, n_cur = int(ref.sum()), int(cur.sum())
    p, q = ref / n_ref, cur / n_cur
    cdf_diff = np.abs(ref.cumsum() / n_ref - cur.cumsum() / n_cur)
    with np.errstate(all="ignore"):
        divergence = sum(
            np.where(pmf > 0, pmf * np.log(2 * pmf / (p + q)), 0) for pmf in (p, q)
        )
        variance_terms = p * (values - (ref * values).sum() / n_ref) ** 2
        return {
            "n_ref": n_ref,
            "n_cur": n_cur,
            "n_categories": len(values),
            "is_text": False,
            "largest_gap": cdf_diff.max(),
            "area": (cdf_diff[:-1] * np.diff(values))[cdf_diff[:-1] > 0].sum(),
            "spread": np.sqrt(variance_terms[ref > 0].sum()),
            "chi_square": ((q - p) ** 2 / p * n_cur).sum() if ref.all() else None,
            "jensen_shannon": np.sqrt(max(0.0, divergence.sum() / 2)),
            "z_squared": ((q - p) ** 2 * n_ref * n_cur / (ref + cur)).sum(),
        }


def report_on_summaries(summaries: DataFrame) -> DataFrame:
    """Build a :func:`column_report` from each column's keys and :data:`SUMMARY_SCHEMA` fields."""
    continuous = f"n_categories > {MAX_CATEGORICAL_CARDINALITY} AND NOT is_text"
    uses_p_value = F.col("n_ref") <= SMALL_BASELINE_MAX_ROWS
    method = F.expr(f"""CASE
            WHEN n_ref > {SMALL_BASELINE_MAX_ROWS} THEN if({continuous}, 'wasserstein', 'jensen_shannon')
            WHEN {continuous} THEN 'ks'
            ELSE if(n_categories <= 2, 'z_test', 'chi_square')
        END""")
    # z squared is chi-square with one degree of freedom, so both tests share one tail function.
    chi2_stat = (
        "CASE method WHEN 'z_test' THEN z_squared WHEN 'chi_square' THEN chi_square END"
    )
    score = (
        F.when(F.expr("method = 'wasserstein'"), _wasserstein_score())
        .when(F.expr("method = 'jensen_shannon'"), F.col("jensen_shannon"))
        .when(F.expr("method = 'ks'"), _ks_p_value())
        .otherwise(
            F.zeroifnull(chi_square_tail(F.expr(chi2_stat), F.expr("n_categories - 1")))
        )
    )
    drifted = F.when(uses_p_value, F.expr("score < threshold")).otherwise(
        F.expr("score >= threshold")
    )
    return (
        summaries.withColumn("method", method)
        .withColumn("score", score)
        .withColumn(
            "threshold",
            F.when(uses_p_value, SIGNIFICANCE).otherwise(DISTANCE_THRESHOLD),
        )
        .withColumn("drifted", drifted)
        .drop(*_REPORTED_AGGREGATES)
    )


def detect_dataset_drift(
    report: DataFrame, by: Sequence[str] = (), *extra_aggs: Column
) -> DataFrame:
    """Return one row per group, flagging whether at least half of its tested columns drifted.

    ``extra_aggs`` are additional aggregates over the report to include in the result.
    """
    counts = [
        F.expr("int(count(*)) AS n_columns"),
        F.expr("int(count_if(drifted)) AS n_drifted"),
    ]
    return (
        report.groupBy(*by)
        .agg(*counts, *extra_aggs)
        .withColumn("drifted_share", F.try_divide("n_drifted", "n_columns"))
        .withColumn("dataset_drift", F.col("drifted_share") >= DATASET_DRIFT_THRESHOLD)
    )


def with_dataset_drift(report: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add each group's ``dataset_drift`` flag to a report with one row per group and column."""
    drifted_share = F.avg(F.col("drifted").cast("int")).over(Window.partitionBy(*by))
    return report.withColumn("dataset_drift", drifted_share >= DATASET_DRIFT_THRESHOLD)


def _value_counts(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    return cells.groupBy(*keys, "number", "text").agg(
        F.sum("ref").alias("ref"), F.sum("cur").alias("cur")
    )


def _ordered_summary(
    cells: DataFrame, keys: Sequence[str], *stat_names: str
) -> DataFrame:
    """Compute statistics that need both CDFs, using a sort that is unaffected by group skew."""
    counts = _value_counts(cells, keys).withColumn("ref_sum", F.expr("ref * number"))
    weights = ["ref", "cur", "ref_sum"] if "spread" in stat_names else ["ref", "cur"]
    counts = counts.select(*keys, "number", "text", *weights)
    cumulative_counts = (
        running_totals(counts, keys, ["number", "text"], weights)
        .where("total_ref > 0 AND total_cur > 0")
        .withColumn(
            "gap", F.expr("abs(running_ref / total_ref - running_cur / total_cur)")
        )
    )
    return _summarise(cumulative_counts, keys, *stat_names)


def _approx_cardinality_filter(max_cardinality: int) -> str:
    """Build a predicate that keeps every column with up to ``max_cardinality`` distinct values.

    This is safe because the approximate distinct count is nearly exact at low cardinality.
    """
    return f"rough_categories <= {2 * max_cardinality + 2}"


def _category_counts(comparison: Comparison, column_filter: str) -> DataFrame:
    """Compute value counts for the categorical columns only.

    A first pass estimates each column's cardinality, so that continuous columns, which would
    account for nearly all shuffled data, are filtered out before the shuffle.
    """
    keys = [*comparison.keys, "total_ref", "total_cur"]
    candidate_columns = (
        comparison.sizes()
        .withColumn("is_text", F.col("column_name").isin(list(comparison.text)))
        .where(f"total_ref > 0 AND total_cur > 0 AND ({column_filter})")
    )
    return _value_counts(comparison.cells_with(candidate_columns.select(*keys)), keys)


def _categorical_summary(comparison: Comparison, stat_name: str) -> DataFrame:
    counts = _category_counts(
        comparison,
        f"is_text OR {_approx_cardinality_filter(MAX_CATEGORICAL_CARDINALITY)}",
    )
    return (
        _summarise(counts, comparison.keys, "is_text", "n_categories", stat_name)
        .where(f"is_text OR n_categories <= {MAX_CATEGORICAL_CARDINALITY}")
        .drop("is_text")
    )


def _summarise(counts: DataFrame, keys: Sequence[str], *stat_names: str) -> DataFrame:
    proportions = counts.selectExpr("*", "ref / total_ref AS p", "cur / total_cur AS q")
    aggregates = [
        F.expr(_AGGREGATES[name]).alias(name)
        for name in ("n_ref", "n_cur", *stat_names)
    ]
    return proportions.groupBy(*keys).agg(*aggregates)


def _ks_p_value() -> Column:
    return kolmogorov_tail(
        F.expr("largest_gap * sqrt(double(n_ref) * n_cur / (n_ref + n_cur))")
    )


def _wasserstein_score() -> Column:
    return F.expr(f"area / greatest(spread, {MIN_STDDEV}D)")
