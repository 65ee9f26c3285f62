"""Dashboard panel definitions and the queries that populate them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.bands import (
    POSSIBLE_DRIFT_THRESHOLD,
    PSI_COLOURS,
    RUN_COLOURS,
    Bands,
)
from tidemark.functions.clock import TICK_SECONDS
from tidemark.functions.labels import format_labels
from tidemark.functions.numeric import finite_or_null
from tidemark.operators import series
from tidemark.operators.series import LOOKBACK_SECONDS, SERIES_KEY, TickRange
from tidemark.operators.series_views import (
    CONSUMED,
    PRODUCED,
    build_series_lookup,
    tick_time,
)

OVERALL_PSI = "drift_detection_psi_score"
FEATURE_PSI = "feature_drift_psi_score"
FLOW_RUNS = "prefect_flow_runs_total"
DISPLAY_WINDOW_SECONDS = 3600


@dataclass(frozen=True)
class Panel:
    """Configuration for a dashboard panel.

    By default, a panel shows raw metric values at the latest tick. ``over_time`` shows the time
    series and ``as_rate`` shows rates. ``series_filter`` is a SQL predicate on ``labels``, and
    ``above`` is a threshold that values must exceed to be shown.
    """

    name: str
    metrics: tuple[str, ...]
    over_time: bool = False
    as_rate: bool = False
    series_filter: str = "true"
    above: float | None = None
    colours: Bands | None = None


PANELS = (
    Panel("overview", (CONSUMED, PRODUCED, OVERALL_PSI, "model_registry_total_models")),
    Panel("psi", (OVERALL_PSI,), over_time=True, colours=PSI_COLOURS),
    Panel("message_rate", (CONSUMED, PRODUCED), over_time=True, as_rate=True),
    Panel(
        "drift_alerts",
        (OVERALL_PSI,),
        above=POSSIBLE_DRIFT_THRESHOLD,
        colours=PSI_COLOURS,
    ),
    Panel(
        "model_performance",
        ("model_accuracy", "model_confidence_score"),
        over_time=True,
    ),
    Panel(
        "run_status",
        (FLOW_RUNS,),
        series_filter="labels['status'] IN ('completed', 'running', 'failed')",
        colours=RUN_COLOURS,
    ),
    Panel("feature_psi", (FEATURE_PSI,), colours=PSI_COLOURS),
    Panel(
        "resources",
        ("process_cpu_seconds_total", "process_resident_memory_bytes"),
        over_time=True,
    ),
)


def panel_data(
    samples: DataFrame,
    panels: Sequence[Panel] = PANELS,
    window_seconds: int = DISPLAY_WINDOW_SECONDS,
) -> DataFrame:
    """Return one row per panel, series and tick in the latest window, with its colour ``band``.

    Only samples of the panels' metrics within that window and its lookback are read.
    """
    last_tick = TickRange.of(samples).last
    ticks = TickRange(
        last_tick, first=last_tick - (window_seconds - 1) // TICK_SECONDS * TICK_SECONDS
    )
    recent_samples = samples.where(
        F.col("ts") > F.timestamp_seconds(F.lit(ticks.first - LOOKBACK_SECONDS))
    )

    def filter_samples(selected_panels: Sequence[Panel]) -> DataFrame:
        return recent_samples.where(
            F.col("metric").isin([name for p in selected_panels for name in p.metrics])
        )

    instant_values = series.as_of(
        series.points(filter_samples([p for p in panels if not p.as_rate])), ticks
    )
    increases = series.increase(
        series.points(filter_samples([p for p in panels if p.as_rate])), ticks
    )
    values = instant_values.selectExpr(
        *SERIES_KEY, "tick", "value", "false AS is_rate"
    ).union(
        increases.selectExpr(*SERIES_KEY, "tick", "increase / range_seconds", "true")
    )
    panel_lookup = build_series_lookup(
        filter_samples(panels),
        "metric",
        format_labels("labels").alias("labels"),
        F.expr(f"inline(array_compact(array({', '.join(map(_place, panels))})))"),
    )
    bands = [
        F.when(F.col("panel") == p.name, p.colours.label("value"))
        for p in panels
        if p.colours
    ]
    return (
        panel_lookup.onto(values, "inner")
        .where(f"as_rate = is_rate AND (over_time OR tick = {last_tick})")
        .where("above IS NULL OR value > above")
        .withColumn("band", F.coalesce(*bands, F.expr("string(NULL)")))
        .select("panel", "metric", "labels", tick_time(), "value", "band")
    )


def _place(panel: Panel) -> str:
    """Build SQL that yields the panel's display settings for a matching series, otherwise null."""
    metrics = ", ".join(f"'{name}'" for name in panel.metrics)
    return f"""if(metric IN ({metrics}) AND {panel.series_filter}, struct(
        '{panel.name}' AS panel,
        {panel.over_time} AS over_time,
        {panel.as_rate} AS as_rate,
        double({"NULL" if panel.above is None else panel.above}) AS above), NULL)"""


def coloured_samples(samples: DataFrame) -> DataFrame:
    """Return the raw drift score and run count samples, labelled with their colour ``band``."""
    band = F.when(F.col("metric") == FLOW_RUNS, RUN_COLOURS.label("value")).otherwise(
        PSI_COLOURS.label("value")
    )
    return samples.where(
        F.col("metric").isin(OVERALL_PSI, FEATURE_PSI, FLOW_RUNS)
    ).select(
        "sample_id",
        "metric",
        format_labels("labels").alias("labels"),
        "ts",
        finite_or_null("value").alias("value"),
        band.alias("band"),
    )
