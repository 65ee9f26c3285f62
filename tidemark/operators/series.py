"""Operators that evaluate scraped time series at regular ticks.

A series is identified by its metric name and labels. Samples are shuffled as narrow *points*,
keyed by a 128-bit hash instead of those strings. Name lookup, label matching and formatting use
the *catalogue*, which has one row per series. ``tick`` is in epoch seconds and ``us`` in epoch
microseconds. The lookback range of a tick is ``(tick - range_seconds, tick]``.

No step requires an entire series in one partition. Points are first aggregated into *panes*
(points in range of the same ticks) to handle dense series, and ticks are then processed in time
blocks to handle long histories. Points are counted up front so that the number of partitions,
rather than their size, grows with the input.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidemark.functions.clock import MICROS_PER_SECOND, TICK_SECONDS, recency_key
from tidemark.functions.labels import label, sorted_labels
from tidemark.functions.numeric import is_finite, parse_decimal
from tidemark.operators.joins import repartition_by_row_count

SERIES_KEY = ("series_high", "series_low")
LOOKBACK_SECONDS = 300
BLOCK_SECONDS = 2 * 3600

_KEY = (*SERIES_KEY, "range_seconds")
_MIN_TICK = -(10**11) * TICK_SECONDS


@dataclass(frozen=True)
class TickRange:
    """The ticks to evaluate, from ``first`` to ``last`` inclusive."""

    last: int
    first: int = _MIN_TICK

    @classmethod
    def of(cls, samples: DataFrame) -> TickRange:
        """Return the range of all ticks up to the latest sample, regardless of its value."""
        latest_seconds = samples.agg(F.unix_seconds(F.max("ts"))).first()[0]
        return cls(last=(latest_seconds or 0) // TICK_SECONDS * TICK_SECONDS)


def series_key_columns(
    name: Column | str, labels: Column | str, key: Sequence[str] = SERIES_KEY
) -> list[Column]:
    """Hash a name and label set into two key columns, independent of label order."""
    entries = sorted_labels(labels)
    return [
        F.xxhash64(F.lit(key_name), name, entries).alias(key_name) for key_name in key
    ]


def catalogue(samples: DataFrame) -> DataFrame:
    """Return one row per series with its key, ``metric`` and ``labels``."""
    return (
        samples.select("metric", sorted_labels("labels").alias("entries"))
        .distinct()
        .select("metric", F.map_from_entries("entries").alias("labels"))
        .select(*series_key_columns("metric", "labels"), "*")
    )


def points(samples: DataFrame, range_seconds: int = LOOKBACK_SECONDS) -> DataFrame:
    """Convert samples with finite values to points with a lookback of ``range_seconds``.

    ``metric`` is kept for filtering and is pruned before the first shuffle.
    """
    return _as_points(
        samples.select(*series_key_columns("metric", "labels"), "*"), range_seconds
    )


def _as_points(keyed_samples: DataFrame, range_seconds: int) -> DataFrame:
    return keyed_samples.where(is_finite("value")).selectExpr(
        *SERIES_KEY,
        "metric",
        f"{range_seconds}L AS range_seconds",
        "unix_micros(ts) AS us",
        "sample_id",
        "value",
    )


@dataclass(frozen=True)
class ScrapedSamples:
    """Samples split into their :func:`catalogue` and :func:`points`."""

    catalogue: DataFrame
    points: DataFrame

    @classmethod
    def of(cls, samples: DataFrame) -> ScrapedSamples:
        """Build from a DataFrame with the ``metric_samples`` schema."""
        return cls(catalogue(samples), points(samples))

    @classmethod
    def repeated(cls, repeated_samples: DataFrame) -> ScrapedSamples:
        """Build from ``metric, labels, value`` rows, with one sample per entry in ``times``."""
        keyed_samples = repeated_samples.select(
            *series_key_columns("metric", "labels"), "*"
        )
        exploded = keyed_samples.selectExpr(
            "*", "explode(times) AS ts", "0L AS sample_id"
        )
        return cls(catalogue(repeated_samples), _as_points(exploded, LOOKBACK_SECONDS))

    def union(self, other: ScrapedSamples) -> ScrapedSamples:
        """Union both sets of samples, deduplicating the catalogue."""
        merged_catalogue = catalogue(self.catalogue.union(other.catalogue))
        return ScrapedSamples(merged_catalogue, self.points.union(other.points))


def as_of(series: DataFrame, ticks: TickRange) -> DataFrame:
    """Return each series' latest ``value`` and its timestamp ``us`` in each tick's range.

    Throughout this module, timestamp ties are resolved in favour of the last delivered sample.
    """
    n_points = series.count()
    latest_per_pane = (
        _repartition_by_pane(series, ticks, n_points)
        .groupBy(*_KEY, "first_tick", "last_tick")
        .agg(
            F.max_by("value", recency_key("us", "sample_id")).alias("value"),
            F.max("us").alias("us"),
        )
    )
    blocks = _assign_panes_to_blocks(latest_per_pane, ticks, n_points)
    return _explode_latest_pane_ticks(blocks).select(*_KEY, "tick", "us", "value")


def increase(series: DataFrame, ticks: TickRange) -> DataFrame:
    """Compute the counter increase for each tick with at least two samples in range.

    ``delta`` is the increase between samples, treating any decrease as a reset to 0. ``increase``
    extrapolates it towards each range boundary: fully if a sample is within about one sampling
    interval of the boundary, otherwise by half an interval, and never back past the point where
    the counter would be zero. The result also includes ``irate``, as in :func:`instant_rate`.
    """
    # Grouping by block reuses the existing partitioning and avoids a shuffle.
    ranges = (
        _explode_ticks(_linked_panes(series, ticks), "until_tick")
        .groupBy(*_KEY, "block", "tick")
        .agg(
            F.expr("sum(n) AS n_samples"),
            F.expr("sum(if(tick <= link_until, link, 0D) + growth) AS delta"),
            F.expr("min(first_us) AS first_us"),
            F.expr("max(last_us) AS last_us"),
            F.expr("min_by(first_value, first_us) AS first_value"),
            F.expr("max_by(irate, last_us) AS irate"),
        )
    )
    return with_extrapolated_increase(ranges).select(
        *_KEY, "tick", "n_samples", "delta", "increase", "irate"
    )


def with_extrapolated_increase(ranges: DataFrame) -> DataFrame:
    """Keep range summaries with at least two samples and add their :func:`increase`."""
    # Gaps of 1.1 sampling intervals or more are extrapolated by only half an interval.
    # Integer arithmetic keeps the comparison exact.
    gap_template = "if(10 * ({0}) > (11 * span - 1) DIV (n_samples - 1), span / (n_samples - 1) / 2, {0})"
    start_gap = gap_template.format(
        f"first_us - (tick - range_seconds) * {MICROS_PER_SECOND}"
    )
    end_gap = gap_template.format(f"tick * {MICROS_PER_SECOND} - last_us")
    time_since_zero = (
        "if(delta > 0 AND first_value >= 0, span * first_value / delta, NULL)"
    )
    extrapolated = (
        f"delta * (span + least({start_gap}, {time_since_zero}) + {end_gap}) / span"
    )
    with_span = ranges.where("n_samples >= 2").withColumn(
        "span", F.expr("last_us - first_us")
    )
    return with_span.withColumn(
        "increase", F.expr(f"if(span > 0, {extrapolated}, NULL)")
    )


def instant_rate(series: DataFrame, ticks: TickRange) -> DataFrame:
    """Compute ``irate``, the per-second counter rate between the last two samples in each range."""
    return (
        _explode_latest_pane_ticks(_linked_panes(series, ticks))
        .where(f"before_us > (tick - range_seconds) * {MICROS_PER_SECOND}")
        .select(*_KEY, "tick", "irate")
    )


def repartition_by_tick(
    df: DataFrame, keys: Sequence[str], n_rows: int | None = None
) -> DataFrame:
    """Repartition about ``n_rows`` rows so grouping by keys and ``tick`` needs no extra shuffle."""
    # Spark normalises doubles in grouping keys, so partitioning by one would cause a second shuffle.
    partition_cols = [
        name for name, dtype in df.select(*keys, "tick").dtypes if dtype != "double"
    ]
    return repartition_by_row_count(
        df, partition_cols, df.count() if n_rows is None else n_rows
    )


def bucket_bound(labels: Column | str) -> Column:
    """Parse a histogram bucket's upper bound from its ``le`` label; null if missing or invalid."""
    le = label(labels, "le")
    return F.when(le == "+Inf", float("inf")).otherwise(parse_decimal(le))


def bucket_quantile(
    buckets: DataFrame,
    keys: Sequence[str],
    quantile: float = 0.95,
    n_rows: int | None = None,
) -> DataFrame:
    """Compute ``total`` and ``quantile`` per histogram and tick from cumulative buckets.

    ``buckets`` contains the keys, ``tick``, ``bound`` and the count as ``value``. The quantile is
    interpolated within its bucket and capped at the highest finite bound. Pass an approximate
    ``n_rows`` to avoid an extra pass to count the buckets.
    """
    histogram_keys = [*keys, "tick"]
    bound_window = Window.partitionBy(*histogram_keys).orderBy("bound")
    full_window = bound_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bucket_offset = f"(bound - ifnull(lower, 0D)) * try_divide({quantile}D * total - below, n - below)"
    estimate = f"if(bound = double('inf'), lower, ifnull(lower, 0D) + {bucket_offset})"
    candidate_bound = f"if(total > 0 AND n >= {quantile}D * total, bound, NULL)"
    return (
        repartition_by_tick(buckets, keys, n_rows)
        .groupBy(*histogram_keys, "bound")
        .agg(F.sum("value").alias("n"))
        .select(
            "*",
            F.lag("bound").over(bound_window).alias("lower"),
            F.lag("n", default=0.0).over(bound_window).alias("below"),
            F.max(F.expr("if(bound = double('inf'), n, NULL)"))
            .over(full_window)
            .alias("total"),
        )
        .groupBy(*histogram_keys)
        .agg(
            F.max("total").alias("total"),
            F.expr(f"min_by({estimate}, {candidate_bound}) AS quantile"),
        )
    )


def paired(df: DataFrame, keys: Sequence[str], n_rows: int | None = None) -> DataFrame:
    """Pivot ``value`` by ``operand`` into ``a`` and ``b`` per key and tick, keeping complete pairs."""
    operands = [
        F.expr(f"max(if(operand = '{name}', value, NULL)) AS {name}") for name in "ab"
    ]
    pairs = repartition_by_tick(df, keys, n_rows).groupBy(*keys, "tick").agg(*operands)
    return pairs.where("a IS NOT NULL AND b IS NOT NULL")


def percentage() -> Column:
    """Evaluate ``formula`` as a percentage: ``a / b`` for 'percent', ``(a - b) / a`` for 'used_percent'."""
    return F.expr(
        "if(formula = 'percent', try_divide(a, b), try_divide(a - b, a)) * 100"
    )


def busy_percent() -> Column:
    """Aggregate the ``irate`` of per-core idle seconds into a CPU utilisation percentage."""
    return F.expr("100 - 100 * avg(irate)")


def growth(previous: Column, current: Column) -> Column:
    """Return the counter increase between two values, treating a decrease as a reset to 0."""
    return F.when(current < previous, current).otherwise(current - previous)


def _with_tick_bounds(series: DataFrame, ticks: TickRange) -> DataFrame:
    """Add the first and last tick whose range contains each point; drop out-of-range points."""
    ceil_template = f"(({{0}}) + pmod(-({{0}}), {TICK_SECONDS * MICROS_PER_SECOND})) DIV {MICROS_PER_SECOND}"
    return series.selectExpr(
        "*",
        f"{ceil_template.format('us')} AS first_tick",
        f"{ceil_template.format(f'us + range_seconds * {MICROS_PER_SECOND}')} - {TICK_SECONDS} AS last_tick",
    ).where(f"greatest(first_tick, {ticks.first}) <= least(last_tick, {ticks.last})")


def _repartition_by_pane(
    series: DataFrame, ticks: TickRange, n_points: int
) -> DataFrame:
    """Add tick bounds and repartition the points by series key and first tick.

    Repartitioning precedes aggregation because most panes contain a single point. Map-side
    aggregation would hold an entire file split in memory without reducing the shuffle.
    """
    return repartition_by_row_count(
        _with_tick_bounds(series, ticks), [*SERIES_KEY, "first_tick"], n_points
    )


def _aggregate_panes(series: DataFrame, ticks: TickRange, n_points: int) -> DataFrame:
    """Aggregate points that fall in the ranges of exactly the same ticks into one pane."""
    pane_keys = [*_KEY, "first_tick", "last_tick"]
    pane_window = Window.partitionBy(*pane_keys).orderBy("us")
    by_timestamp = _repartition_by_pane(series, ticks, n_points).groupBy(
        *pane_keys, "us"
    )
    return (
        by_timestamp.agg(F.max_by("value", "sample_id").alias("value"))
        .withColumns(
            {
                f"before_{name}": F.lag(name).over(pane_window)
                for name in ("us", "value")
            }
        )
        .groupBy(*pane_keys)
        .agg(
            F.expr("count(*) AS n"),
            F.zeroifnull(F.sum(growth(F.col("before_value"), F.col("value")))).alias(
                "growth"
            ),
            F.expr("min(us) AS first_us"),
            F.expr("max(us) AS last_us"),
            F.expr("min_by(value, us) AS first_value"),
            F.expr("max_by(value, us) AS last_value"),
            F.expr("max(before_us) AS before_us"),
            F.expr("max_by(before_value, us) AS before_value"),
        )
    )


def _linked_panes(series: DataFrame, ticks: TickRange) -> DataFrame:
    """Return panes assigned to blocks, each with the ``irate`` at its last sample.

    ``link`` is the increase since the previous pane, which is in range through tick ``link_until``.
    """
    prev_us, prev_value, prev_tick = (
        F.lag(f"last_{name}").over(_block_window()) for name in ("us", "value", "tick")
    )
    n_points = series.count()
    linked = _assign_panes_to_blocks(
        _aggregate_panes(series, ticks, n_points), ticks, n_points
    ).withColumns(
        {
            "link": growth(prev_value, F.col("first_value")),
            "link_until": prev_tick,
            "before_us": F.coalesce("before_us", prev_us),
            "before_value": F.coalesce("before_value", prev_value),
        }
    )
    last_delta = growth(F.col("before_value"), F.col("last_value"))
    return linked.withColumn(
        "irate", last_delta / F.expr(f"(last_us - before_us) / {MICROS_PER_SECOND}")
    )


def _assign_panes_to_blocks(
    panes: DataFrame, ticks: TickRange, n_points: int
) -> DataFrame:
    """Explode each pane into the time blocks it overlaps, clipping its tick range to each block."""
    first = f"greatest(first_tick, {ticks.first})"
    last = f"least(last_tick, {ticks.last})"
    blocks = (
        f"sequence({first} - pmod({first}, {BLOCK_SECONDS}), {last}, {BLOCK_SECONDS})"
    )
    exploded = panes.selectExpr("*", f"explode({blocks}) AS block")
    # Don't partition by range_seconds: it is often a constant, which Spark removes from window keys.
    # The mismatch would trigger a second shuffle with a partition count chosen by Spark.
    return repartition_by_row_count(
        exploded, [*SERIES_KEY, "block"], n_points
    ).selectExpr(
        "*",
        f"greatest({first}, block) AS from_tick",
        f"least({last}, block + {BLOCK_SECONDS - TICK_SECONDS}) AS until_tick",
    )


def _block_window() -> WindowSpec:
    return Window.partitionBy(*_KEY, "block").orderBy("first_tick", "last_tick")


def _explode_ticks(panes: DataFrame, end_col: str) -> DataFrame:
    return panes.where(f"from_tick <= {end_col}").selectExpr(
        "*", f"explode(sequence(from_tick, {end_col}, {TICK_SECONDS})) AS tick"
    )


def _explode_latest_pane_ticks(panes: DataFrame) -> DataFrame:
    """Explode each pane into one row per tick for which it is the latest pane in range."""
    next_first_tick = F.lead("first_tick").over(_block_window())
    end_tick = F.least("until_tick", next_first_tick - TICK_SECONDS)
    return _explode_ticks(panes.withColumn("newest_until", end_tick), "newest_until")
