"""Readable views of scraped series: values, rates, ratios and quantiles at each tick.

``samples`` has the schema of the ``metric_samples`` table. In the results, ``labels`` is a string
and ``tick`` a timestamp. ``ticks`` is passed separately because it is derived from the whole
table, not just the metrics that a view reads.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.labels import label, format_labels, drop_label
from tidemark.operators import series
from tidemark.operators.joins import Lookup
from tidemark.operators.series import LOOKBACK_SECONDS, SERIES_KEY, TickRange

PRODUCED = "kafka_producer_messages_total"
CONSUMED = "kafka_consumer_messages_total"
CPU_SECONDS = "node_cpu_seconds_total"


@dataclass(frozen=True)
class Ratio:
    """A percentage computed from series of metrics ``a`` and ``b`` with identical labels."""

    name: str
    formula: str
    a: str
    b: str
    matchers: Mapping[str, str] = field(default_factory=dict)


# Resource percentages, using the metric names of the node and container exporters.
RESOURCE_RATIOS = (
    Ratio(
        "memory_used",
        "used_percent",
        "node_memory_MemTotal_bytes",
        "node_memory_MemAvailable_bytes",
    ),
    Ratio(
        "disk_free",
        "percent",
        "node_filesystem_avail_bytes",
        "node_filesystem_size_bytes",
        {"mountpoint": "/"},
    ),
    Ratio(
        "container_memory",
        "percent",
        "container_memory_usage_bytes",
        "container_spec_memory_limit_bytes",
    ),
)


def build_series_lookup(samples: DataFrame, *columns: Column | str) -> Lookup:
    """Build a per-series lookup of columns derived from ``metric`` and ``labels``, to join to ticks."""
    return Lookup.of(
        series.catalogue(samples).select(*SERIES_KEY, *columns), SERIES_KEY
    )


def names(samples: DataFrame) -> Lookup:
    """Build a lookup of each series' ``metric`` and formatted ``labels``."""
    return build_series_lookup(
        samples, "metric", format_labels("labels").alias("labels")
    )


def tick_time() -> Column:
    """Convert ``tick`` from epoch seconds to a timestamp."""
    return F.timestamp_seconds("tick").alias("tick")


def latest_values(samples: DataFrame, ticks: TickRange) -> DataFrame:
    """Return the latest sample per series and tick, with a five-minute lookback."""
    points = series.points(samples)
    values = names(samples).onto_in_parts(series.as_of(points, ticks), like=points)
    sample_ts = F.timestamp_micros("us").alias("sample_ts")
    return values.select("metric", "labels", tick_time(), sample_ts, "value")


def increases(
    samples: DataFrame, ticks: TickRange, range_seconds: int = LOOKBACK_SECONDS
) -> DataFrame:
    """Compute each series' counter increase and per-second rate over the lookback range."""
    points = series.points(samples, range_seconds)
    counter_increases = names(samples).onto_in_parts(
        series.increase(points, ticks), like=points
    )
    rate = F.expr("increase / range_seconds AS rate")
    return counter_increases.select(
        "metric", "labels", tick_time(), "n_samples", "delta", "increase", rate
    )


def instant_rates(
    samples: DataFrame, ticks: TickRange, range_seconds: int = LOOKBACK_SECONDS
) -> DataFrame:
    """Compute each series' per-second rate between the last two samples in each range."""
    points = series.points(samples, range_seconds)
    rates = names(samples).onto_in_parts(
        series.instant_rate(points, ticks), like=points
    )
    return rates.select("metric", "labels", tick_time(), "irate")


def cpu_usage(samples: DataFrame, ticks: TickRange) -> DataFrame:
    """Compute each instance's CPU utilisation percentage from its per-core idle counters."""
    idle = samples.where(
        (F.col("metric") == CPU_SECONDS) & (label("labels", "mode") == "idle")
    )
    return (
        build_series_lookup(idle, label("labels", "instance").alias("instance"))
        .onto_in_parts(
            series.instant_rate(series.points(idle), ticks), like=series.points(idle)
        )
        .groupBy("instance", tick_time())
        .agg(
            F.count("*").alias("n_series"), series.busy_percent().alias("busy_percent")
        )
    )


def message_rates(samples: DataFrame, ticks: TickRange) -> DataFrame:
    """Compute messages produced and consumed per second by topic, flagging a rate of 0 as stalled."""
    counters = samples.where(F.col("metric").isin(PRODUCED, CONSUMED))
    points = series.points(counters)
    rate_template = "sum(if(metric = '{}', increase / range_seconds, NULL))"
    return (
        build_series_lookup(counters, "metric", label("labels", "topic").alias("topic"))
        .onto_in_parts(series.increase(points, ticks), like=points)
        .groupBy("topic", tick_time())
        .agg(
            F.expr(rate_template.format(PRODUCED)).alias("produce_rate"),
            F.expr(rate_template.format(CONSUMED)).alias("consume_rate"),
        )
        .selectExpr(
            "*",
            "produce_rate = 0 AS producer_stalled",
            "consume_rate = 0 AS consumer_stalled",
        )
    )


def histogram_p95(samples: DataFrame, ticks: TickRange) -> DataFrame:
    """Compute the ``total`` and interpolated 95th percentile of each scraped histogram."""
    buckets = samples.where(F.col("metric").endswith("_bucket"))
    bounds = build_series_lookup(
        buckets,
        "metric",
        format_labels(drop_label("labels", "le")).alias("labels"),
        series.bucket_bound("labels").alias("bound"),
    ).where("bound IS NOT NULL")
    points = series.points(buckets)
    latest = series.as_of(points, ticks)
    counts = bounds.onto_in_parts(latest, "inner", like=points)
    return series.bucket_quantile(
        counts, ["metric", "labels"], n_rows=latest.count()
    ).select("metric", "labels", tick_time(), "total", F.col("quantile").alias("p95"))


def compute_ratios(
    samples: DataFrame, ticks: TickRange, ratios: Sequence[Ratio] = RESOURCE_RATIOS
) -> DataFrame:
    """Compute each ratio's ``percent`` per label set and tick; null where the denominator is 0."""
    inputs = samples.where(
        F.col("metric").isin([name for r in ratios for name in (r.a, r.b)])
    )
    roles = F.array(
        *[_operand_role(ratio, operand) for ratio in ratios for operand in "ab"]
    )
    points = series.points(inputs)
    operands = build_series_lookup(
        inputs,
        format_labels("labels").alias("labels"),
        F.inline(F.array_compact(roles)),
    ).onto_in_parts(series.as_of(points, ticks), "inner", like=points)
    return series.paired(
        operands, ["ratio_name", "formula", "labels"], points.count()
    ).select("ratio_name", "labels", tick_time(), series.percentage().alias("percent"))


def _operand_role(ratio: Ratio, operand: str) -> Column:
    """Return a struct of ratio name, formula and operand if the series matches, otherwise null."""
    matches = F.col("metric") == getattr(ratio, operand)
    for name, value in ratio.matchers.items():
        matches &= label("labels", name) == value
    role = {"ratio_name": ratio.name, "formula": ratio.formula, "operand": operand}
    return F.when(
        matches, F.struct(*[F.lit(value).alias(name) for name, value in role.items()])
    )
