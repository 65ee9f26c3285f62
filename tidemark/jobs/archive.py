"""A long-term archive of scraped metric series, downsampled to five-minute periods."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.clock import floor_time, utc_date
from tidemark.operators import series, series_views
from tidemark.operators.joins import Lookup
from tidemark.operators.series import SERIES_KEY
from tidemark.sources.actions import together
from tidemark.sources.files import glob_path_parts
from tidemark.sources.scratch import materialize, materialize_with_metrics
from tidemark.sources.stores import MergeOnReadTable

PERIOD_SECONDS = 300

_PERIOD_KEYS = [*SERIES_KEY, "period_start"]
_COUNTER_PATTERN = r"_(total|sum|count|bucket)\z"
_SERIES_ID_SCHEMA = "series_high bigint, series_low bigint"
_SERIES_SCHEMA = f"{_SERIES_ID_SCHEMA}, metric string, labels string"
_POINT_SCHEMA = f"{_SERIES_ID_SCHEMA}, period_start timestamp, us bigint, sample_id bigint, value double"
_STAT_TYPES = {
    "n_samples": "bigint",
    "min_value": "double",
    "max_value": "double",
    "total": "double",
    "first_value": "double",
    "last_value": "double",
    "first_us": "bigint",
    "last_us": "bigint",
    "inner_growth": "double",
}
_SUMMARY_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in _STAT_TYPES.items())
_ARCHIVE_SCHEMA = f"{_SERIES_SCHEMA}, period_start timestamp, {_SUMMARY_SCHEMA}, growth double, sealed struct<{_SUMMARY_SCHEMA}>"


class MetricArchive:
    """The ``archive`` table of aggregates, partitioned by day and kept after raw samples expire.

    A late or corrected sample updates its period even if the period has partly expired, and a
    counter's growth continues from its last archived value regardless of age. Once all of a
    period's archived samples have expired from the raw data, it accepts only samples later than
    its last one; the rest are quarantined in ``set_aside``.

    To support this, ``points`` stores the timestamp, ID and value of each accepted sample. Points
    are needed only while raw samples for their day exist; :meth:`expirable` lists the partitions
    that can be deleted. Each ``archive`` step is derived from the matching ``points`` step, so an
    interrupted run is completed by the next one.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self._archive = MergeOnReadTable(
            spark, f"{folder}/archive", _PERIOD_KEYS, _day()
        )
        self._points = MergeOnReadTable(
            spark, f"{folder}/points", [*_PERIOD_KEYS, "us"], _day()
        )
        self._names = MergeOnReadTable(spark, f"{folder}/series", SERIES_KEY)
        self._refused = MergeOnReadTable(
            spark, f"{folder}/set_aside", [*_PERIOD_KEYS, "sample_id"], _day()
        )

    def read(self) -> DataFrame:
        """Return the aggregates per series and period; ``growth`` is null except for counters."""
        return self._archive.read(_ARCHIVE_SCHEMA).select(
            *(
                "metric",
                "labels",
                "period_start",
                "n_samples",
                "min_value",
                "max_value",
            ),
            F.expr("total / n_samples AS mean_value"),
            "last_value",
            F.when(F.col("metric").rlike(_COUNTER_PATTERN), F.col("growth")).alias(
                "growth"
            ),
        )

    def set_aside(self) -> DataFrame:
        """Return the quarantined late samples.

        These arrived after their period had fully expired and are no later than its last sample.
        """
        return self._named(self._refused.read(_POINT_SCHEMA)).selectExpr(
            "sample_id", "metric", "labels", "timestamp_micros(us) AS ts", "value"
        )

    def expirable(self, samples: DataFrame) -> list[str]:
        """List the ``points`` partition paths for days before the oldest raw sample."""
        min_day = samples.agg(F.min(F.unix_date(utc_date("ts")))).first()[0]
        partitions = (
            glob_path_parts(self.spark, self._points.path, "step=*", "period=*")
            if min_day
            else []
        )
        expired = [
            parts
            for parts in partitions
            if int(parts[1].removeprefix("period=")) < min_day
        ]
        return ["/".join([self._points.path, *parts]) for parts in expired]

    def take_in(self, samples: DataFrame) -> None:
        """Archive new data from the full set of raw samples, writing only changed periods."""
        step = self._points.next_step()
        if step > 0 and not self._archive.has(step - 1):
            self._summarise(step - 1)
        period_start = floor_time(F.timestamp_micros("us"), PERIOD_SECONDS).alias(
            "period_start"
        )
        raw = series.points(samples).select(
            *SERIES_KEY, period_start, "us", "sample_id", "value"
        )
        changes = materialize(self._judged(raw, step))
        names = series_views.names(samples).table
        together(
            self.spark,
            lambda: self._names.upsert(
                names.join(self._names.read(_SERIES_SCHEMA), [*SERIES_KEY], "left_anti")
            ),
            lambda: self._refused.upsert(changes.where("too_late").drop("too_late")),
        )
        self._points.upsert(changes.where("NOT too_late").drop("too_late"), step)
        self._summarise(step)

    def _judged(self, raw: DataFrame, step: int) -> DataFrame:
        """Return new and corrected points, flagging those ``too_late`` for their period."""
        deduplicated = raw.groupBy(*_PERIOD_KEYS, "us").agg(
            F.expr("max(sample_id) AS sample_id"),
            F.expr("max_by(value, sample_id) AS value"),
            F.expr("min(sample_id) AS first_id"),
        )
        deduplicated, (days,) = materialize_with_metrics(
            deduplicated, F.collect_set(_day())
        )
        partition_filter = F.col("period").isin(days or [])
        stored = self._points.read(_POINT_SCHEMA, step, partition_filter)
        stored = stored.selectExpr(
            *_PERIOD_KEYS, "us", "struct(sample_id, value) AS stored"
        )
        archived = self._archive.read(_ARCHIVE_SCHEMA, step, partition_filter)
        quarantined = self._refused.read(_POINT_SCHEMA, only=partition_filter)
        has_raw_samples = F.max(F.expr("first_id <= stored.sample_id")).over(
            Window.partitionBy(*_PERIOD_KEYS)
        )
        is_changed = "sample_id = stored.sample_id AND value <> stored.value"
        return (
            deduplicated.join(stored, [*_PERIOD_KEYS, "us"], "left")
            .withColumn("is_alive", has_raw_samples)
            .where(f"stored IS NULL OR sample_id > stored.sample_id OR {is_changed}")
            .join(quarantined, [*_PERIOD_KEYS, "sample_id"], "left_anti")
            .join(archived, _PERIOD_KEYS, "left")
            .withColumn("closed_until", F.expr("if(is_alive, sealed.last_us, last_us)"))
            .selectExpr(*raw.columns, "ifnull(us <= closed_until, false) AS too_late")
        )

    def _summarise(self, step: int) -> None:
        """Recompute and upsert the periods affected by one step of ``points``."""
        affected = (
            self._points.read_step(step, _POINT_SCHEMA).select(*_PERIOD_KEYS).distinct()
        )
        affected, (days,) = materialize_with_metrics(affected, F.collect_set(_day()))
        partition_filter = F.col("period").isin(days or [])
        points = self._points.read(_POINT_SCHEMA, step + 1, partition_filter).join(
            affected, _PERIOD_KEYS, "left_semi"
        )
        stored = self._archive.read(_ARCHIVE_SCHEMA, step, partition_filter)
        updated = _merge_with_sealed(_summarise_periods(points), stored)
        affected_series = Lookup.of(affected.select(*SERIES_KEY).distinct(), SERIES_KEY)
        is_older = F.col("period") < min(days or [0])
        older, newer = (
            affected_series.onto_even(
                self._archive.read(_ARCHIVE_SCHEMA, step, predicate), "left_semi"
            )
            for predicate in (is_older, ~is_older)
        )
        other_periods = newer.join(affected, _PERIOD_KEYS, "left_anti").drop(
            "metric", "labels"
        )
        self._archive.upsert(
            self._named(_recompute_growth(updated, other_periods, older)), step
        )

    def _named(self, df: DataFrame) -> DataFrame:
        return Lookup.of(self._names.read(_SERIES_SCHEMA), SERIES_KEY).onto(df)


def _day() -> Column:
    return F.unix_date(utc_date("period_start"))


def _summarise_periods(points: DataFrame) -> DataFrame:
    """Aggregate points by period, with ``inner_growth`` from the first point to the last."""
    initial_stats = {
        "n_samples": "1L",
        "first_us": "us",
        "last_us": "us",
        "inner_growth": "0D",
    }
    stat_exprs = [
        f"{initial_stats.get(name, 'value')} AS {name}" for name in _STAT_TYPES
    ]
    return _merge_partial_summaries(points.selectExpr(*_PERIOD_KEYS, *stat_exprs))


def _merge_partial_summaries(partials: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge consecutive partial aggregates into one summary per period."""
    prev_value = F.lag("last_value").over(
        Window.partitionBy(*_PERIOD_KEYS).orderBy("first_us")
    )
    return (
        partials.withColumn(
            "link", F.zeroifnull(series.growth(prev_value, F.col("first_value")))
        )
        .groupBy(*_PERIOD_KEYS)
        .agg(
            F.expr("sum(n_samples) AS n_samples"),
            F.expr("min(min_value) AS min_value"),
            F.expr("max(max_value) AS max_value"),
            F.expr("sum(total) AS total"),
            F.expr("min_by(first_value, first_us) AS first_value"),
            F.expr("max_by(last_value, first_us) AS last_value"),
            F.expr("min(first_us) AS first_us"),
            F.expr("max(last_us) AS last_us"),
            F.expr("sum(inner_growth + link) AS inner_growth"),
            *extra_aggs,
        )
    )


def _merge_with_sealed(summaries: DataFrame, stored: DataFrame) -> DataFrame:
    """Merge each summary with the earlier ``sealed`` aggregate of its period.

    ``sealed`` covers the points that were deleted. If the remaining points start after the stored
    summary ends, the whole stored summary becomes ``sealed``.
    """
    stats = F.struct(*_STAT_TYPES)
    joined = summaries.join(
        stored.select(*_PERIOD_KEYS, "sealed", stats.alias("old")), _PERIOD_KEYS, "left"
    )
    joined = joined.withColumn(
        "sealed", F.expr("if(first_us > old.last_us, old, sealed)")
    )
    partials = joined.select(
        *_PERIOD_KEYS, "sealed", F.inline(F.array_compact(F.array("sealed", stats)))
    )
    return _merge_partial_summaries(partials, F.first("sealed").alias("sealed"))


def _recompute_growth(
    updated: DataFrame, other_periods: DataFrame, older: DataFrame
) -> DataFrame:
    """Recompute ``growth``, returning the updated periods and any others whose growth changed."""
    prior_values = older.groupBy(*SERIES_KEY).agg(
        F.expr("max_by(last_value, period_start) AS last_value")
    )
    periods = updated.unionByName(other_periods, allowMissingColumns=True)
    series_window = Window.partitionBy(*SERIES_KEY).orderBy(
        F.asc_nulls_first("period_start")
    )
    boundary_growth = series.growth(
        F.lag("last_value").over(series_window), F.col("first_value")
    )
    return (
        periods.withColumnRenamed("growth", "stored_growth")
        .unionByName(prior_values, allowMissingColumns=True)
        .withColumn("growth", F.col("inner_growth") + F.zeroifnull(boundary_growth))
        .where("growth IS DISTINCT FROM stored_growth")
        .drop("stored_growth")
    )
