"""Approximate drift distances with error bounds, for features too large to sort.

Each task aggregates its rows into a sketch of bounded size, and only the sketches are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.comparison import Comparison
from tidemark.operators.joins import null_safe_join
from tidemark.operators.prepare import feature_summaries
from tidemark.operators.two_sample import DISTANCE_THRESHOLD, MIN_STDDEV


def sketched_ks(
    baseline: DataFrame,
    current: DataFrame,
    features: Sequence[str],
    by: Sequence[str] = (),
    max_error: float = 0.004,
) -> DataFrame:
    """Approximate the Kolmogorov-Smirnov ``statistic`` to within ``max_error``.

    Each side is represented by equally weighted quantiles at the midpoints of equal rank steps.
    Half a step and the sketch's rank error each contribute a quarter of ``max_error``, so the
    error in each side's CDF is at most ``max_error / 2``.
    """
    n_quantiles = math.ceil(2 / max_error)
    probabilities = ", ".join(f"{(k + 0.5) / n_quantiles}D" for k in range(n_quantiles))
    sketch = f"percentile_approx({{x}}, array({probabilities}), {2 * n_quantiles})"

    def sketch_side(df: DataFrame, side: str) -> DataFrame:
        aggregations = {f"n_{side}": "count({x})", side: sketch}
        summaries = feature_summaries(df, by, features, **aggregations)
        return summaries.where(f"n_{side} > 0").drop("n_rows")

    keys = [*by, "feature"]
    steps = """inline(concat(
        transform(ref, x -> named_struct('x', x, 'step', 1)),
        transform(cur, x -> named_struct('x', x, 'step', -1))))"""
    # An ordered window's default RANGE frame includes ties, so equal values form a single CDF step.
    cdf_gap = (
        F.abs(F.sum("step").over(Window.partitionBy(*keys).orderBy("x"))) / n_quantiles
    )
    return (
        null_safe_join(sketch_side(baseline, "ref"), sketch_side(current, "cur"), keys)
        .selectExpr(*keys, "n_ref", "n_cur", steps)
        .withColumn("gap", cdf_gap)
        .groupBy(*keys, "n_ref", "n_cur")
        .agg(F.max("gap").alias("statistic"))
        .withColumnRenamed("feature", "column_name")
    )


def sketched_wasserstein(
    baseline: DataFrame,
    current: DataFrame,
    features: Sequence[str],
    by: Sequence[str] = (),
    resolution: float = 0.005,
) -> DataFrame:
    """Approximate the Wasserstein ``score`` to within ``resolution * (1.5 + score)``.

    Values are standardised against the baseline and grouped into bins of width ``resolution`` on
    an ``asinh`` scale: uniform near the mean and proportionally wider far from it. Replacing each
    side's values with their bin mean shifts them by at most half a bin on average, so extreme
    outliers keep their weight. A double column occupies at most ``1420 / resolution`` bins.
    """
    comparison = Comparison(baseline, current, features, by=by)
    keys = comparison.keys
    stddev_template = f"greatest(stddev_pop({{x}}), {MIN_STDDEV}D)"
    baseline_stats = feature_summaries(
        baseline, by, features, centre="avg({x})", spread=stddev_template
    )
    baseline_stats = baseline_stats.where("centre IS NOT NULL").withColumnRenamed(
        "feature", "column_name"
    )
    bins = (
        comparison.cells_with(baseline_stats.drop("n_rows"))
        .withColumn("z", F.expr("(number - centre) / spread"))
        .groupBy(*keys, F.col("ref").alias("side"), F.floor(F.asinh("z") / resolution))
        .agg(
            F.expr("avg(z) AS z"), F.expr("sum(ref) AS ref"), F.expr("sum(cur) AS cur")
        )
    )
    running_window = Window.partitionBy(*keys).orderBy("z")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ref_cdf, cur_cdf = (
        F.try_divide(F.sum(side).over(running_window), F.sum(side).over(full_window))
        for side in ("ref", "cur")
    )
    segment_area = F.abs(ref_cdf - cur_cdf) * (
        F.lead("z").over(running_window) - F.col("z")
    )
    return (
        bins.withColumn("strip", segment_area)
        .groupBy(*keys)
        .agg(
            F.expr("sum(ref) AS n_ref"),
            F.expr("sum(cur) AS n_cur"),
            F.expr("sum(strip) AS score"),
        )
        .where("n_cur > 0")
        .withColumn("drifted", F.col("score") >= DISTANCE_THRESHOLD)
    )
