"""Track consumer group lag from a stream of messages and offset commits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.clock import floor_time, utc_date
from tidemark.operators.joins import Lookup
from tidemark.operators.messages import (
    PARTITION_KEY,
    OFFSET_KEY,
    lag_at_commits,
    reader_lag,
)
from tidemark.sources.actions import together
from tidemark.sources.scratch import materialize, materialize_with_metrics
from tidemark.sources.stores import MergeOnReadTable, TieredLog
from tidemark.streaming.consumer import Consumer

TRACKER_GROUP_ID = "tidemark-lag-tracker"
BLOCK_SECONDS = 3600

_COMMIT_KEY = ("group_id", *PARTITION_KEY, "committed_at")
_LAG_SCHEMA = """
    group_id string, topic string, partition_id bigint, committed_at timestamp,
    end_offset bigint, next_offset bigint, lag bigint"""
_LATEST_OFFSET_SCHEMA = (
    "topic string, partition_id bigint, msg_offset bigint, ts timestamp"
)
_BLOCK_SCHEMA = (
    "topic string, partition_id bigint, block timestamp, offset_before bigint"
)


class LagTracker(Consumer):
    """Upserts the lag at every commit into the ``history`` table, partitioned by day.

    The ``gauges`` table holds each group's latest lag per partition, with the tracker's own under
    :data:`TRACKER_GROUP_ID`. In-order rows need only each partition's latest offset and timestamp,
    stored in ``newest``.

    A message or commit that is late, or has the same timestamp as a stored one, triggers a replay
    of its partition from the start of its time block. The ``blocks`` index holds the maximum offset
    before each block, so the ``rows`` log is read only from that block onward, and lag is
    recomputed only for those commits.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._history = MergeOnReadTable(
            spark, f"{folder}/history", _COMMIT_KEY, _day("committed_at")
        )
        self._blocks = MergeOnReadTable(
            spark, f"{folder}/blocks", ["block", *PARTITION_KEY], _day("block")
        )
        self._rows = TieredLog(spark, f"{folder}/rows", ["ts"], _day("ts"))

    @staticmethod
    def combined(messages: DataFrame, commits: DataFrame) -> DataFrame:
        """Union messages and commits, batch or streaming, into the tracker's single input."""
        return messages.select(*OFFSET_KEY, "ts").unionByName(
            commits.withColumnRenamed("committed_at", "ts"), allowMissingColumns=True
        )

    def history(self) -> DataFrame:
        """Return the lag at every commit processed so far."""
        return self._history.read(_LAG_SCHEMA)

    def gauges(self, before: int | None = None) -> DataFrame:
        """Return the latest lag for each consumer group and partition."""
        return self.table("gauges").read(_LAG_SCHEMA, before)

    def process(self, batch_df: DataFrame, step: int) -> None:
        incoming_df = materialize(batch_df)
        previous_offsets = self.table("newest").read(_LATEST_OFFSET_SCHEMA, before=step)
        seed_offsets, replay_df = self._resume(incoming_df, previous_offsets, step)
        events = incoming_df.unionByName(replay_df)
        messages = seed_offsets.union(events.select(*seed_offsets.columns))
        lags = materialize(
            lag_at_commits(messages, events.where("group_id IS NOT NULL"))
        )
        latest_offsets = previous_offsets.union(
            incoming_df.select(*previous_offsets.columns)
        ).groupBy(*PARTITION_KEY)
        latest_offsets = latest_offsets.agg(F.max("msg_offset"), F.max("ts")).toDF(
            *previous_offsets.columns
        )
        together(
            self.spark,
            lambda: self._rows.append(incoming_df, step),
            lambda: self._blocks.upsert(
                _compute_running_max_offsets(events, seed_offsets), step
            ),
            lambda: self.table("newest").write(latest_offsets, step),
            lambda: self._history.upsert(lags, step),
            lambda: self._update_gauges(lags, latest_offsets.dropna(), step),
        )

    def _resume(
        self, incoming_df: DataFrame, previous_offsets: DataFrame, step: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return per-partition seed offsets summarizing earlier history, and the rows to replay."""
        min_timestamps = incoming_df.groupBy(*PARTITION_KEY).agg(
            F.min("ts").alias("first")
        )
        late_partitions = min_timestamps.join(
            previous_offsets, list(PARTITION_KEY)
        ).where("first <= ts")
        late_partitions = late_partitions.select(
            *PARTITION_KEY, floor_time("first", BLOCK_SECONDS).alias("since")
        )
        late_partitions, (earliest_seconds,) = materialize_with_metrics(
            late_partitions, F.min(F.unix_seconds("since"))
        )
        if earliest_seconds is None:
            return previous_offsets, incoming_df.limit(0)
        replay_starts = Lookup.of(late_partitions, PARTITION_KEY)
        since = F.timestamp_seconds(F.lit(earliest_seconds))

        def read_replay_range(
            store: TieredLog, schema: str, time_col: str
        ) -> DataFrame:
            predicate = (F.col("period") >= _day(since)) & (F.col(time_col) >= since)
            return replay_starts.onto(
                store.read(schema, step, predicate), "inner"
            ).where(f"{time_col} >= since")

        seed_offsets = read_replay_range(self._blocks, _BLOCK_SCHEMA, "block").groupBy(
            *PARTITION_KEY
        )
        seed_ts = F.timestamp_micros(F.unix_micros(F.min("since")) - 1)
        seed_offsets = seed_offsets.agg(F.min_by("offset_before", "block"), seed_ts)
        replay_df = read_replay_range(
            self._rows, incoming_df.schema.toDDL(), "ts"
        ).drop("since")
        return materialize(
            replay_starts.onto_even(previous_offsets, "left_anti").union(seed_offsets)
        ), materialize(replay_df)

    def _update_gauges(
        self, lags: DataFrame, consumed_offsets: DataFrame, step: int
    ) -> None:
        tracker_lag = reader_lag(consumed_offsets, self.log_ends()).withColumn(
            "group_id", F.lit(TRACKER_GROUP_ID)
        )
        previous_lags = self.gauges(before=step).where("committed_at IS NOT NULL")
        latest = F.max(
            F.struct("committed_at", "end_offset", "next_offset", "lag")
        ).alias("latest")
        group_lags = (
            previous_lags.unionByName(lags)
            .groupBy("group_id", *PARTITION_KEY)
            .agg(latest)
        )
        gauges = group_lags.select("group_id", *PARTITION_KEY, "latest.*")
        self.table("gauges").write(
            gauges.unionByName(tracker_lag, allowMissingColumns=True), step
        )


def _day(time_col: Column | str) -> Column:
    return F.unix_date(utc_date(time_col))


def _compute_running_max_offsets(
    events: DataFrame, seed_offsets: DataFrame
) -> DataFrame:
    """Return the maximum offset before each non-empty time block, per partition.

    The block containing a seed offset is excluded: it is already indexed, and the seed does not
    precede it.
    """
    blocks = events.select(*OFFSET_KEY, floor_time("ts", BLOCK_SECONDS).alias("block"))
    block_window = Window.partitionBy(*PARTITION_KEY).orderBy(
        F.asc_nulls_first("block")
    )
    preceding_blocks = block_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        blocks.unionByName(seed_offsets, allowMissingColumns=True)
        .groupBy(*PARTITION_KEY, "block")
        .agg(
            F.max(F.max("msg_offset")).over(preceding_blocks).alias("offset_before"),
            F.max(F.max("ts")).over(preceding_blocks).alias("lead_in"),
        )
        .where("ifnull(block > lead_in, block IS NOT NULL)")
        .drop("lead_in")
    )
