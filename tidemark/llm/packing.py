"""Bin packing of document pieces into as few training sequences as possible, without splitting.

Spark computes a histogram of piece lengths. The packing plan for that histogram assigns a position
to the n-th piece of each length, and Spark then ranks the pieces and joins them to the plan.
"""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.frames import (
    restore_columns,
    add_cumulative_weight,
    named,
    set_aside,
    create_local_df,
    stage_to_parquet,
)
from tidemark.llm.packing_plan import LinearGrouping, Placement, PackingPlan
from tidemark.operators.joins import Lookup

N_PHASES = 8

_SIZE_CLASS_KEYS = ["phase", "length"]


def pack(
    pieces: DataFrame,
    config: LinearGrouping = LinearGrouping(),
    length: str = "length",
    progress: Column | None = None,
) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` within it, leaving no gaps.

    ``progress`` is a piece's position in the training schedule, from 0 to 1. If given, pieces are
    packed in :data:`N_PHASES` consecutive phases regardless of input size, so ascending sequence
    ids follow a curriculum. Sequences never mix phases, and each phase is packed by length.

    Pieces of equal length are interchangeable, and duplicate rows are placed separately. Pieces
    with a null or non-positive length get null in both columns. A piece longer than the capacity
    raises an error and must be split first. Empty input returns no rows. Other columns are
    preserved unless they share a name with an output column.
    """
    spark = pieces.sparkSession
    phase = F.floor(F.coalesce(F.lit(progress), F.lit(0.0)) * N_PHASES)
    df = set_aside(
        pieces,
        phase=F.greatest(F.least(phase, F.lit(N_PHASES - 1)), F.lit(0)),
        length=F.greatest(named(length).cast("long"), F.lit(0)),
        draw=F.xxhash64(F.monotonically_increasing_id()),
    )
    df = stage_to_parquet(df, "packing")
    # Put all oversized pieces in one bucket to keep the histogram bounded for any input.
    clipped_length = F.least("length", F.lit(config.capacity + 1))
    counts = df.groupBy("phase", clipped_length).count().collect()
    histograms: dict[int, Counter[int]] = defaultdict(Counter)
    for phase, size, count in counts:
        histograms[phase][size] += count

    total = sum(histogram.total() for histogram in histograms.values())
    shares = [
        (p, size, n / total)
        for p, sizes in histograms.items()
        for size, n in sizes.items()
    ]
    shares = create_local_df(spark, shares, "phase long, length long, share double")
    ranked = add_cumulative_weight(
        df, _SIZE_CLASS_KEYS, "draw", F.lit(1), Lookup.of(shares, _SIZE_CLASS_KEYS)
    )

    plan_schema = ", ".join(f"{name} long" for name in ["phase", *Placement._fields])
    plan = create_local_df(spark, _plan_placements(histograms, config), plan_schema)
    plan = F.broadcast(
        plan.withColumnsRenamed({name: f"planned_{name}" for name in _SIZE_CLASS_KEYS})
    )
    join_condition = """phase = planned_phase AND length = planned_length
        AND ahead >= first_rank AND ahead < first_rank + n_pieces"""
    return restore_columns(
        ranked.join(plan, F.expr(join_condition), "left"),
        sequence_id=F.expr("first_sequence + (ahead - first_rank) div per_sequence"),
        offset=F.expr("offset + (ahead - first_rank) % per_sequence * length"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and piece start ``offsets``.

    The offsets let a trainer mask cross-document attention. Each group holds at most one sequence.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    grouped = packed.where("sequence_id IS NOT NULL").groupBy("sequence_id")
    return grouped.agg(parts.alias("parts")).select(
        "sequence_id", token_ids.alias("ids"), F.col("parts.offset").alias("offsets")
    )


def _plan_placements(
    histograms: dict[int, Counter[int]], config: LinearGrouping
) -> list[tuple]:
    """Return the placements for every phase, numbering sequences consecutively across phases."""
    placements, n_sequences = [], 0
    for phase, histogram in sorted(histograms.items()):
        plan = PackingPlan(
            {size: count for size, count in histogram.items() if size}, config
        )
        for placement in plan.placements:
            shifted = placement._replace(
                first_sequence=placement.first_sequence + n_sequences
            )
            placements.append((phase, *shifted))
        n_sequences += plan.n_sequences
    return placements
