"""An incrementally updated baseline, stored as mergeable KLL sketches (Karnin et al. 2016)."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.bands import DRIFT_VERDICT
from tidemark.functions.psi import floored_psi
from tidemark.operators.binning import DEFAULT_BINS
from tidemark.operators.prepare import feature_summaries
from tidemark.operators.profiles import Bins, alias_histograms
from tidemark.sources.actions import together
from tidemark.sources.scratch import materialize
from tidemark.sources.stores import MergeOnReadTable, SnapshotTable
from tidemark.sources.tables import FEATURES, MODEL_KEY

# A sketch of this size takes up to 200 kB and has a rank error within 0.00036 at 99% confidence.
SKETCH_SIZE = 8192

# Spark's rank lookup only accepts constants, so ranks come from a grid of evenly spaced quantiles.
_GRID_SIZE = 500 * DEFAULT_BINS
_KEYS = [*MODEL_KEY, "feature"]
_SCORE_SCHEMA = """
    model_name string, batch_date date, feature string, n_ref bigint, n_cur bigint,
    edges array<double>, ref_shares array<double>, psi_score double, verdict string"""
_PROCESSED_BATCH_SCHEMA = "batch_date date, n_rows bigint, built_on int, summed_in int"


class GrowingBaseline:
    """Scores each daily batch on the deciles of all earlier data, then merges it into the baseline.

    The ``summaries`` table stores a sketch and the exact counts, minimum and maximum per model and
    feature, so neither the baseline nor earlier batches are rescanned. Scores go to ``history``.
    The ``batches`` table is written last and points to the committed summary, so an interrupted
    run has no effect.

    Sketches do not support deletion. If a batch arrives out of order or gains rows, all batches
    since the last summary before it are reprocessed, which requires the later batches to still be
    available.
    """

    def __init__(
        self, spark: SparkSession, folder: str, features: Sequence[str] = FEATURES
    ) -> None:
        self.spark, self.features = spark, features
        self.summaries = SnapshotTable(spark, f"{folder}/summaries")
        self._batches = SnapshotTable(spark, f"{folder}/batches")
        self._history = MergeOnReadTable(spark, f"{folder}/history", ["batch_date"])

    def history(self) -> DataFrame:
        """Return the scores of all processed batches, per model and feature."""
        return self._history.read(_SCORE_SCHEMA)

    def start_from(self, baseline: DataFrame) -> None:
        """Write the initial baseline summary if it does not exist yet."""
        self.summaries.write(self._sketched(baseline, MODEL_KEY), 0)

    def take_in(self, current: DataFrame, batch_date: dt.date | None = None) -> None:
        """Score and merge all new batches, or only ``batch_date`` and any earlier pending ones."""
        processed = {
            batch.batch_date: batch
            for batch in self._batches.read(_PROCESSED_BATCH_SCHEMA).collect()
        }
        date_col = F.col("batch_date")
        is_due = (date_col == batch_date) | (
            (date_col < batch_date) & ~date_col.isin(list(processed))
        )
        row_counts = _count_rows_by_batch(
            current if batch_date is None else current.where(is_due)
        )
        pending_dates = [
            day
            for day, n_rows in row_counts.items()
            if day not in processed or n_rows > processed[day].n_rows
        ]
        if not pending_dates:
            return
        latest_step = max((batch.summed_in for batch in processed.values()), default=0)
        base_step = min(
            [
                latest_step,
                *(
                    batch.built_on
                    for day, batch in processed.items()
                    if day >= min(pending_dates)
                ),
            ]
        )
        replay_dates = [
            day for day, batch in processed.items() if batch.summed_in > base_step
        ]
        row_counts |= (
            _count_rows_by_batch(current.where(date_col.isin(replay_dates)))
            if replay_dates
            else {}
        )
        if incomplete_dates := [
            str(day)
            for day in replay_dates
            if row_counts.get(day, 0) < processed[day].n_rows
        ]:
            raise ValueError(
                f"taking in {min(pending_dates)} needs the rows of {', '.join(incomplete_dates)} again"
            )
        batch_dates = sorted({*pending_dates, *replay_dates})
        step = self.summaries.next_step()
        self._score_and_add(current.where(date_col.isin(batch_dates)), base_step, step)
        processed |= {
            day: (day, row_counts[day], base_step, step) for day in batch_dates
        }
        self._batches.write(
            self.spark.createDataFrame(
                list(processed.values()), _PROCESSED_BATCH_SCHEMA
            ).coalesce(1)
        )

    def _score_and_add(self, df: DataFrame, base_step: int, step: int) -> None:
        """Score and merge any number of batches in two scans: one for sketches, one for counts."""
        batch_summaries = self._sketched(df, [*MODEL_KEY, "batch_date"])
        all_summaries = materialize(
            batch_summaries.unionByName(
                self.summaries.read_step(base_step), allowMissingColumns=True
            )
        )
        date_window = Window.partitionBy(*_KEYS).orderBy(
            F.asc_nulls_first("batch_date")
        )
        preceding_window = date_window.rowsBetween(Window.unboundedPreceding, -1)
        prior_summaries = all_summaries.select(
            *_KEYS,
            "batch_date",
            *_merge_aggregates(lambda agg: agg.over(preceding_window)),
        )
        references = materialize(_with_deciles(prior_summaries.where("n_finite > 0")))
        bins = Bins.of(references, self.features, [*MODEL_KEY, "batch_date"])
        scores = alias_histograms(bins.count(df), "cur").join(references, bins.keys)
        scores = scores.withColumn(
            "cur_counts", F.slice("cur_counts", 1, F.size("ref_counts"))
        )
        scores = scores.withColumn("psi_score", floored_psi()).select(
            *(*bins.keys, "n_ref", "n_cur", F.col("deciles").alias("edges")),
            F.expr("transform(ref_counts, n -> n / n_ref) AS ref_shares"),
            "psi_score",
            DRIFT_VERDICT.label("psi_score").alias("verdict"),
        )
        merged_summaries = all_summaries.groupBy(*_KEYS).agg(
            *_merge_aggregates(lambda agg: agg)
        )
        together(
            self.spark,
            lambda: self._history.upsert(scores),
            lambda: self.summaries.write(merged_summaries, step),
        )

    def _sketched(self, df: DataFrame, by: Sequence[str]) -> DataFrame:
        # Adding zero normalises -0.0 to 0.0; the sketch would otherwise treat them as distinct.
        return feature_summaries(
            df,
            by,
            self.features,
            n_finite="count({x})",
            lo="min({x} + 0D)",
            hi="max({x} + 0D)",
            sketch=f"kll_sketch_agg_double({{x}} + 0D, {SKETCH_SIZE})",
        )


def _count_rows_by_batch(df: DataFrame) -> dict[dt.date, int]:
    return dict(df.groupBy("batch_date").count().dropna().collect())


def _merge_aggregates(wrap_agg: Callable[[Column], Column]) -> list[Column]:
    """Build the aggregates that merge summaries; ``wrap_agg`` can apply a window to each."""
    return [
        wrap_agg(F.sum("n_rows")).alias("n_rows"),
        wrap_agg(F.sum("n_finite")).alias("n_finite"),
        wrap_agg(F.min("lo")).alias("lo"),
        wrap_agg(F.max("hi")).alias("hi"),
        wrap_agg(F.kll_merge_agg_double("sketch", SKETCH_SIZE)).alias("sketch"),
    ]


def _with_deciles(summaries: DataFrame) -> DataFrame:
    """Compute ``deciles``, deduplicated bin ``edges`` and per-bin ``ref_counts`` from sketches."""
    ranks = ",".join(str(point / _GRID_SIZE) for point in range(1, _GRID_SIZE))
    quantiles_sql = f"kll_sketch_get_quantile_double(sketch, cast(split('{ranks}', ',') AS array<double>))"
    decile_indices_sql = f"sequence(0, {_GRID_SIZE}, {_GRID_SIZE // DEFAULT_BINS})"
    # Rounding up gives the exact count as long as there are fewer values than grid points.
    count_below_sql = f"(greatest(array_position(grid, edge) - 2, 0) * n_finite + {_GRID_SIZE - 1}) DIV {_GRID_SIZE}"
    bin_counts_sql = (
        "transform(below, (n, i) -> ifnull(get(below, i + 1), n_finite) - n)"
    )
    # Emitting the grid from a generator makes Spark evaluate it once instead of once per edge.
    return (
        summaries.withColumn(
            "grid", F.expr(f"explode(array(array(lo) || {quantiles_sql} || array(hi)))")
        )
        .withColumn(
            "deciles", F.expr(f"transform({decile_indices_sql}, point -> grid[point])")
        )
        .withColumn("edges", F.array_distinct("deciles"))
        .withColumn("lower_edges", F.expr("slice(edges, 1, size(edges) - 1)"))
        .withColumn(
            "below", F.expr(f"transform(lower_edges, edge -> {count_below_sql})")
        )
        .selectExpr(
            *_KEYS,
            "batch_date",
            "n_rows AS n_ref",
            "deciles",
            "edges",
            f"{bin_counts_sql} AS ref_counts",
        )
    )
