"""Skew-resistant row numbers, running totals and consecutive runs per group.

A window partitioned by a key sorts each group in one task, which creates a straggler when one
model or topic holds a third of the data. These operators produce the same results by range
partitioning the rows evenly, computing within each partition, and applying an offset derived
from the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.numeric import floor_div
from tidemark.operators.joins import Lookup, repartition_by_row_count, null_safe_join
from tidemark.sources.scratch import materialize

RUN_BLOCK = 4096


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    previous_counts: DataFrame | None = None,
) -> DataFrame:
    """Add a 1-based ``row_no`` per group and ``group_size``, the group's highest row number.

    ``previous_counts`` holds the keys and the ``group_size`` reached before these rows; if given,
    numbering resumes from there. Ties in ``order`` are numbered in arbitrary order.
    """
    sorted_df = _range_partition(df, [*keys, *order]).sortWithinPartitions(
        *keys, *order
    )
    return number_presorted_rows(
        sorted_df, keys, F.spark_partition_id(), previous_counts
    )


def number_presorted_rows(
    df: DataFrame,
    keys: Sequence[str],
    chunk_id: Column,
    previous_counts: DataFrame | None = None,
) -> DataFrame:
    """Number rows that are already sorted, such as file lines. See :func:`number_rows`.

    A chunk is a contiguous, sorted range of one group's rows within a single partition.
    ``chunk_id`` identifies and orders the chunks of a group.
    """
    indexed_df = materialize(
        df.withColumns({"_piece": chunk_id, "_place": F.monotonically_increasing_id()})
    )
    chunk_stats = indexed_df.groupBy(*keys, "_piece").agg(
        F.min("_place").alias("_first"), F.count("*").alias("_rows")
    )
    if previous_counts is not None:
        initial_counts = previous_counts.select(
            *keys, F.col("group_size").alias("_rows")
        )
        chunk_stats = chunk_stats.unionByName(initial_counts, allowMissingColumns=True)
    group_window = Window.partitionBy(*keys).orderBy(F.asc_nulls_first("_piece"))
    full_frame = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = chunk_stats.select(
        *keys,
        "_piece",
        (F.sum("_rows").over(group_window) - F.expr("_rows + _first - 1")).alias(
            "_shift"
        ),
        F.sum("_rows").over(full_frame).alias("group_size"),
    )
    return (
        Lookup.of(offsets, [*keys, "_piece"])
        .onto(indexed_df)
        .withColumn("row_no", F.expr("_place + _shift"))
        .drop("_piece", "_place", "_shift")
    )


def running_totals(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], weights: Sequence[str]
) -> DataFrame:
    """Add ``running_<weight>``, an inclusive cumulative sum, and ``total_<weight>`` per group.

    Also adds ``next_<column>``, the value of the first ``order`` column in the group's next row.
    """
    lead_col = order[0]
    partitioned_df = materialize(
        _range_partition(df, [*keys, *order]).withColumn(
            "_piece", F.spark_partition_id()
        )
    )
    # Sorts compare their first column fastest, so put a hash of the keys first.
    local_window = Window.partitionBy("_hash", "_piece", *keys).orderBy(*order)
    running_frame = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_frame = local_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    local_exprs = {f"next_{lead_col}": F.lead(lead_col).over(local_window)}
    global_exprs = {f"next_{lead_col}": F.coalesce(f"next_{lead_col}", "_next")}
    for name in weights:
        running_col = f"running_{name}"
        total_col = f"total_{name}"
        local_exprs[running_col] = F.sum(name).over(running_frame)
        local_exprs[total_col] = F.sum(name).over(full_frame)
        global_exprs[running_col] = F.expr(
            f"{running_col} + coalesce(_before_{name}, 0)"
        )
        global_exprs[total_col] = F.coalesce(f"_total_{name}", total_col)
    # Give each range partition its own task; hash partitioning would put several in the same one.
    local_df = partitioned_df.repartitionById(
        max(partitioned_df.rdd.getNumPartitions(), 1), "_piece"
    )
    local_df = local_df.withColumn("_hash", F.xxhash64("_piece", *keys))
    offsets = _partition_boundary_offsets(partitioned_df, keys, lead_col, weights)
    return (
        null_safe_join(
            local_df.withColumns(local_exprs),
            F.broadcast(offsets),
            ["_piece", *keys],
            "left",
        )
        .withColumns(global_exprs)
        .select(*df.columns, *local_exprs)
    )


def _range_partition(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range partition the rows by ``order`` into evenly sized partitions.

    The source partition ID breaks ties, so even heavily duplicated values are split up. A retried
    task sees the same partition ID, so the split is stable across retries.
    """
    tagged_df = df.withColumn("_source", F.spark_partition_id())
    return tagged_df.repartitionByRange(*order, "_source").drop("_source")


def _partition_boundary_offsets(
    partitioned_df: DataFrame,
    keys: Sequence[str],
    lead_col: str,
    weights: Sequence[str],
) -> DataFrame:
    """Compute offsets, totals and next values for groups that span multiple partitions.

    Only the first and last group of a partition can cross a boundary, so the result has at most
    two rows per shuffle partition, regardless of data size.
    """
    partition_stats = partitioned_df.groupBy("_piece", *keys).agg(
        F.min(lead_col).alias("_first"), *[F.sum(name).alias(name) for name in weights]
    )
    group_window = Window.partitionBy(*keys).orderBy("_piece")
    preceding_frame = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return partition_stats.select(
        "_piece",
        *keys,
        F.count("*").over(full_frame).alias("_pieces"),
        F.lead("_first").over(group_window).alias("_next"),
        *[
            F.sum(name).over(preceding_frame).alias(f"_before_{name}")
            for name in weights
        ],
        *[F.sum(name).over(full_frame).alias(f"_total_{name}") for name in weights],
    ).where("_pieces > 1")


def consecutive_runs(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    step: int = 1,
    peaks: Sequence[str] = (),
    block_size: int = RUN_BLOCK,
    n_rows: int | None = None,
) -> DataFrame:
    """Find maximal runs of consecutive positions (gaps and islands): ``run_first``, ``run_last``.

    Positions must be multiples of ``step`` and unique per group. Each ``peaks`` column is
    aggregated to its maximum over the run. Runs are found within blocks of ``block_size``
    positions, and only those that touch a block boundary are merged across blocks. If given,
    the row count estimate ``n_rows`` determines how many partitions the blocks are spread over.
    """
    block_span = step * block_size
    max_exprs = [F.max(name).alias(name) for name in peaks]
    block_window = Window.partitionBy(*keys, "_block").orderBy(position_col)
    blocks = df.withColumn("_block", floor_div(F.col(position_col), block_span))
    if n_rows is not None:
        blocks = repartition_by_row_count(blocks, [*keys, "_block"], n_rows)
    run_key = (
        F.col(position_col) - F.row_number().over(block_window).cast("long") * step
    )
    partial_runs = (
        blocks.withColumn("_run", run_key)
        .groupBy(*keys, "_block", "_run")
        .agg(
            F.min(position_col).alias("run_first"),
            F.max(position_col).alias("run_last"),
            *max_exprs,
        )
    )
    is_interior = F.expr(
        f"pmod(run_first, {block_span}) > 0 AND pmod(run_last + {step}, {block_span}) > 0"
    )
    merge_window = Window.partitionBy(*keys, "_lane").orderBy("run_first")
    cumulative_length = F.sum(F.expr(f"run_last - run_first + {step}")).over(
        merge_window
    )
    return (
        partial_runs.withColumn("_lane", F.when(is_interior, F.col("_block")))
        .withColumn("_run", F.col("run_last") - cumulative_length)
        .groupBy(*keys, "_lane", "_run")
        .agg(
            F.min("run_first").alias("run_first"),
            F.max("run_last").alias("run_last"),
            *max_exprs,
        )
        .drop("_lane", "_run")
    )
