"""Compute bin edges from a baseline and assign values to bins.

An edges table has one row per group and feature: ``*by, feature, edges``. Edges are computed from
finite values only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.numeric import ceil_div, is_finite
from tidemark.operators.ordering import number_rows, running_totals
from tidemark.operators.prepare import feature_summaries, unpivot_features

DEFAULT_BINS = 10
MISSING_BIN = -2
UNDERFLOW_BIN = -1


def bin_of_value(bins: int) -> Column:
    """Return the bin index of ``value``, given ``edges`` that define at most ``bins`` bins.

    Each bin includes its lower edge, and the last also includes its upper edge. Other values map to
    ``MISSING_BIN``, ``UNDERFLOW_BIN`` or, above the top edge, ``bins``. Edges are compared one by
    one because dividing by the bin width, as ``width_bucket`` does, misassigns boundary values.
    """
    when_clauses = " ".join(
        f"WHEN value < get(edges, {i}) THEN {i - 1}" for i in range(1, bins)
    )
    return F.expr(f"""CASE
            WHEN value IS NULL OR isnan(value) OR edges IS NULL THEN {MISSING_BIN}
            WHEN value < edges[0] THEN {UNDERFLOW_BIN}
            WHEN value > element_at(edges, -1) THEN {bins}
            {when_clauses}
            ELSE size(edges) - 2
        END""")


def equal_width_edges(
    baseline: DataFrame,
    features: Sequence[str],
    by: Sequence[str] = (),
    bins: int = DEFAULT_BINS,
) -> DataFrame:
    """Compute evenly spaced edges from minimum to maximum, or null if there are no finite values.

    A constant feature gets a range of width 1 around its value.
    """
    _validate_bin_count(bins)
    return (
        feature_summaries(baseline, by, features, lo="min({x})", hi="max({x})")
        .withColumn("margin", F.expr("if(lo = hi, 0.5D, 0D)"))
        .withColumns({"lo": F.expr("lo - margin"), "hi": F.expr("hi + margin")})
        .select(
            *by,
            "feature",
            F.expr(f"""if(lo IS NULL, NULL, transform(sequence(0, {bins}), i -> CASE i
                    WHEN 0 THEN lo WHEN {bins} THEN hi ELSE i * ((hi - lo) / {bins}) + lo
                END))""").alias("edges"),
        )
    )


def quantile_edges(
    baseline: DataFrame,
    features: Sequence[str],
    by: Sequence[str] = (),
    bins: int = DEFAULT_BINS,
) -> DataFrame:
    """Compute edges as the distinct exact quantiles, using linear interpolation.

    Features with no finite values are omitted. Spark's ``percentile`` collects all of a group's
    values in one task. This instead uses running counts to find each distinct value's rank range,
    and keeps only the values adjacent to a quantile.
    """
    _validate_bin_count(bins)
    keys = [*by, "feature"]
    value_counts = (
        _finite_values(baseline, by, features).groupBy(*keys, "value").count()
    )
    quantile_bounds = (
        running_totals(value_counts, keys, ["value"], ["count"])
        .withColumn("k", F.explode(F.lit(list(range(bins + 1)))))
        .withColumn("position", F.expr(f"(total_count - 1) * k DIV {bins}"))
        .where("position < running_count AND position + 1 >= running_count - count")
        .groupBy(*keys, "k")
        .agg(
            F.min("value").alias("lower"),
            F.max("value").alias("upper"),
            F.expr(f"max((total_count - 1) * k % {bins}) / {bins}").alias("fraction"),
        )
    )
    edge = F.expr("if(fraction = 0, lower, lower + (upper - lower) * fraction)")
    edges = F.array_distinct(F.sort_array(F.collect_list(edge)))
    return quantile_bounds.groupBy(*keys).agg(edges.alias("edges"))


def sketched_quantiles(
    baseline: DataFrame,
    features: Sequence[str],
    by: Sequence[str] = (),
    bins: int = DEFAULT_BINS,
    rank_error: float = 0.0005,
) -> DataFrame:
    """Compute approximate quantile edges in one pass, without sorting.

    Each edge is within ``rank_error`` of its target rank. Besides ``edges``, the result contains
    ``n_finite`` and all ``bins + 1`` ``quantiles``, whose first and last entries are the exact
    minimum and maximum.
    """
    _validate_bin_count(bins)
    probabilities = ", ".join(f"{k / bins}D" for k in range(bins + 1))
    summaries = feature_summaries(
        baseline,
        by,
        features,
        n_finite="count({x})",
        lo="min({x})",
        hi="max({x})",
        sketch=f"percentile_approx({{x}}, array({probabilities}), {round(1 / rank_error)})",
    )
    quantiles = F.expr(f"concat(array(lo), slice(sketch, 2, {bins - 1}), array(hi))")
    return (
        summaries.where("n_finite > 0").select(
            *by, "feature", "n_finite", quantiles.alias("quantiles")
        )
        # Add zero to normalize -0.0 to 0.0, since array_distinct treats them as different values.
        .withColumn(
            "edges", F.expr("array_distinct(transform(quantiles, q -> q + 0D))")
        )
    )


def rank_buckets(
    df: DataFrame,
    features: Sequence[str],
    row_key: str,
    by: Sequence[str] = (),
    buckets: int = DEFAULT_BINS,
) -> DataFrame:
    """Rank the finite values, breaking ties by ``row_key``, and assign equal-sized buckets.

    Bucket boundaries are the quantiles of the ranks, which differs from ``ntile``. A group with
    only one value gets a null bucket.
    """
    _validate_bin_count(buckets)
    values = _finite_values(df, [row_key, *by], features)
    ranked_df = number_rows(values, [*by, "feature"], ["value", row_key])
    bucket_number = ceil_div(
        F.expr(f"(row_no - 1) * {buckets}"), F.expr("group_size - 1")
    )
    bucket = F.when(
        F.expr("group_size > 1"), F.greatest(bucket_number - 1, F.lit(0)).cast("int")
    )
    rank = F.col("row_no").alias("value_rank")
    return ranked_df.select(
        row_key, "feature", *by, "value", rank, bucket.alias("bucket")
    )


def rank_bucket_sizes(n: str, buckets: int) -> Column:
    """Compute the bucket sizes :func:`rank_buckets` produces for ``n`` values, without sorting."""
    return F.expr(
        f"""if({n} < 2, NULL, transform(sequence(0, {buckets - 1}), b ->
            (b + 1) * ({n} - 1) DIV {buckets} - b * ({n} - 1) DIV {buckets} + int(b = 0)))"""
    )


def _finite_values(
    df: DataFrame, id_cols: Sequence[str], features: Sequence[str]
) -> DataFrame:
    return unpivot_features(df, id_cols, features).where(is_finite("value"))


def _validate_bin_count(bins: int) -> None:
    if bins < 1:
        raise ValueError(f"at least one bin is needed, not {bins}")
