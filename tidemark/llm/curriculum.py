"""Mix data sources using weights that change over the course of training.

A source's *schedule* gives its weight at evenly spaced points from the start to the end of
training, with linear interpolation in between. The integral of the schedule is the source's overall
weight, which determines its target size. The integral up to a given point, scaled to that target,
is the source's cumulative demand. Its documents are arranged in a seeded order that repeats every
epoch, and each is assigned the ``position`` at which cumulative demand reaches the document's
midpoint. Sorting by ``position`` interleaves all sources.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.frames import (
    restore_columns,
    add_cumulative_weight,
    named,
    set_aside,
    stage_to_parquet,
)
from tidemark.operators.joins import Lookup
from tidemark.operators.ordering import number_rows, running_totals
from tidemark.sources.scratch import materialize_with_metrics

Schedule = Sequence[float]


@dataclass(frozen=True)
class Curriculum:
    """Configuration for how much to sample from each source over the course of training."""

    schedules: Mapping[str | None, Schedule] | Sequence[Schedule]
    """Either a mapping from source to schedule, where omitted sources get zero weight, or a list
    of schedules assigned round-robin to the sources sorted by name, nulls last."""
    budget: float = 1.0
    """The size of the mix, as a multiple of the corpus size."""
    max_epochs: int = 1
    """Maximum number of times a document can be sampled. An exhausted source's shortfall is
    redistributed to the other sources by weight."""
    seed: int = 42

    def __post_init__(self) -> None:
        is_mapping = isinstance(self.schedules, Mapping)
        schedules = self.schedules.values() if is_mapping else self.schedules
        if not schedules or not all(
            schedule and min(schedule) >= 0 for schedule in schedules
        ):
            raise ValueError(
                "give at least one schedule, each of weights that are not negative"
            )
        if self.max_epochs < 1 or self.budget < 0:
            raise ValueError(
                "max_epochs must be at least 1, and the budget not negative"
            )


def assign_positions(
    docs: DataFrame,
    curriculum: Curriculum,
    size: Column,
    doc_id: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """Add ``positions``: the points in training, from 0 to 1, at which each row is sampled.

    Also adds the row's ``size`` and its source's ``source_size`` and ``target``. The amount sampled
    from a source differs from its target by at most half a document. The result depends only on
    ids, sources, sizes and the seed, not on row order or partitioning.

    A null source is treated like any other source. Rows with a null or zero size are never sampled,
    and long rows are never truncated. Duplicate rows count separately; rows with the same id, source
    and size are assigned their positions in arbitrary order. Empty input produces empty output.
    Other columns are preserved unless an output column has the same name.
    """
    df = set_aside(
        docs,
        id=named(doc_id),
        source=named(source),
        size=F.greatest(size.cast("long"), F.lit(0)),
    )
    df = stage_to_parquet(df, "curriculum")
    df = df.withColumn("draw", F.xxhash64(F.lit(curriculum.seed), "id", "size"))
    source_lookup = Lookup.of(_compute_source_targets(df, curriculum), ["source"])
    cumulative_df = add_cumulative_weight(
        df, ["source"], "draw", F.col("size"), source_lookup
    )

    epochs = F.sequence(F.lit(0), F.lit(curriculum.max_epochs - 1))
    midpoints = F.transform(
        epochs, lambda epoch: epoch * F.col("source_size") + F.expr("ahead + size / 2")
    )
    sampled = F.filter(
        midpoints, lambda midpoint: (midpoint < F.col("target")) & (F.col("size") > 0)
    )
    positions = F.transform(
        sampled, lambda midpoint: _position_at_share(midpoint / F.col("target"))
    )
    return restore_columns(
        cumulative_df, "size", "source_size", "target", positions=positions
    )


def mix(
    docs: DataFrame,
    curriculum: Curriculum,
    size: Column,
    doc_id: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """Return the rows in training order, once per position from :func:`assign_positions`.

    Adds a ``position`` column. The output is range-partitioned and sorted by position, source and id.
    """
    keyed_df = set_aside(docs, doc_id=named(doc_id), source=named(source), size=size)
    sampled_df = assign_positions(keyed_df, curriculum, F.col("size")).select(
        "row", "doc_id", "source", F.explode("positions").alias("position")
    )
    sort_keys = ["position", "source", "doc_id"]
    return restore_columns(
        sampled_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys),
        "position",
    )


def add_progress(docs: DataFrame) -> DataFrame:
    """Add ``progress``, the fraction of rows before each row, to a mix stored without positions.

    Rows read directly from Parquet are ordered by file name, which matches the order written by a
    range sort. Any other input is first staged to Parquet in partition order.
    """
    progress_df = _add_progress_by_file(docs)
    if progress_df is None:
        staged_df = stage_to_parquet(set_aside(docs), "progress")
        progress_df = restore_columns(_add_progress_by_file(staged_df), "progress")
    return progress_df


def _add_progress_by_file(docs: DataFrame) -> DataFrame | None:
    file_name = F.substring_index(F.input_file_name(), "/", -1)
    try:
        df = set_aside(docs, file=file_name, index=F.col("_metadata.row_index"))
    except AnalysisException:
        return None
    file_counts_df = df.groupBy("file").agg(F.expr("max(index) + 1 AS n"))
    file_counts_df, (has_empty_file_name,) = materialize_with_metrics(
        file_counts_df, F.expr("any(file = '')")
    )
    if has_empty_file_name:
        return None
    joined_df = Lookup.of(
        running_totals(file_counts_df, [], ["file"], ["n"]), ["file"]
    ).onto(df)
    return restore_columns(
        joined_df, progress=F.expr("(running_n - n + index) / total_n")
    )


def _compute_source_targets(df: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Compute each source's size, row share, schedule, cumulative ``integral`` and target size."""
    sizes_df = df.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n")
    )
    integral_sql = """aggregate(
        sequence(1, size(schedule) - 1),
        array(0D),
        (sums, i) -> sums || array(
            sums[i - 1] + (schedule[i - 1] + schedule[i]) / 2 / (size(schedule) - 1)))"""
    weighted_df = (
        _with_schedules(sizes_df, curriculum)
        .withColumn("integral", F.expr(integral_sql))
        .withColumn("weight", F.element_at("integral", -1))
        .withColumn("most", F.col("source_size") * curriculum.max_epochs)
    )
    weighted_df, (total_size, n_rows) = materialize_with_metrics(
        weighted_df, F.sum("source_size"), F.sum("n")
    )
    target_per_weight = _solve_target_per_weight(
        weighted_df, curriculum.budget * (total_size or 0)
    )
    return weighted_df.select(
        "source",
        "source_size",
        "schedule",
        "integral",
        (F.col("n") / (n_rows or 1)).alias("share"),
        F.least(F.col("weight") * target_per_weight, "most").alias("target"),
    )


def _with_schedules(sources_df: DataFrame, curriculum: Curriculum) -> DataFrame:
    def to_array_literal(schedule: Schedule) -> Column:
        return F.lit(
            [float(weight) for weight in schedule] * (2 if len(schedule) == 1 else 1)
        )

    if isinstance(curriculum.schedules, Mapping):
        cases = [
            F.when(F.col("source").eqNullSafe(name), to_array_literal(schedule))
            for name, schedule in curriculum.schedules.items()
        ]
        return sources_df.withColumn(
            "schedule", F.coalesce(*cases, to_array_literal([0]))
        )
    schedule_idx = ((F.col("row_no") - 1) % len(curriculum.schedules)).cast("int")
    numbered_df = number_rows(sources_df, [], [F.asc_nulls_last("source")])
    return numbered_df.withColumn(
        "schedule", F.array(*map(to_array_literal, curriculum.schedules))[schedule_idx]
    )


def _solve_target_per_weight(sources_df: DataFrame, budget: float) -> float:
    """Find the target size per unit weight that fills the budget, capping sources at ``most``."""
    target_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * target_per_weight >= F.col("most")
        capped_size, uncapped_weight = sources_df.agg(
            F.sum(F.when(is_capped, F.col("most"))),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        candidate = (
            (budget - (capped_size or 0)) / uncapped_weight
            if uncapped_weight
            else target_per_weight
        )
        if candidate <= target_per_weight:
            return target_per_weight
        target_per_weight = candidate


def _position_at_share(share: Column) -> Column:
    """Invert the schedule's integral to find where demand reaches ``share`` of the source's target."""
    integral = F.col("integral")
    schedule = F.col("schedule")
    n_steps = F.size(schedule) - 1
    demand = share * F.element_at(integral, -1)
    step = F.size(F.filter(integral, lambda cumulative: cumulative < demand)) - 1
    weight = schedule[step]
    slope = schedule[step + 1] - schedule[step]
    area = (demand - integral[step]) * n_steps
    # Solve slope / 2 * x^2 + weight * x = area, using a form that also works for a zero slope.
    root = (
        2
        * area
        / (weight + F.sqrt(F.greatest(weight * weight + 2 * slope * area, F.lit(0))))
    )
    return (step + root) / n_steps
