"""Streaming consumers with count-based sliding windows.

Messages are counted in arrival order, so retries and late messages count as new and no
watermark is used.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.jobs.drift_log import DriftLog, build_log_entries
from tidemark.operators import count_windows
from tidemark.operators.count_windows import MESSAGE_WINDOW, CountWindow
from tidemark.operators.joins import spread
from tidemark.operators.messages import (
    ARRIVAL_ORDER,
    PARTITION_KEY,
    OFFSET_KEY,
    decode_messages,
    prediction_inputs,
    reader_lag,
)
from tidemark.operators.ordering import number_rows
from tidemark.operators.profiles import Profile
from tidemark.sources.actions import together
from tidemark.sources.scratch import materialize
from tidemark.sources.tables import FEATURES
from tidemark.streaming.consumer import Consumer

_COUNTS_SCHEMA = (
    "message_count bigint, rejected_count bigint, last_drift_check timestamp"
)
_CHECK_SCHEMA = """
    message_count bigint, window_size bigint, ts timestamp, psi_score double,
    drift_status string"""


@dataclass(frozen=True)
class StreamSpec:
    """A stream's grouping key, ordering columns and decoder."""

    key: str
    order: tuple[str, ...]
    decode: Callable[[DataFrame, Sequence[str]], DataFrame]


def _decode_feature_messages(batch: DataFrame, features: Sequence[str]) -> DataFrame:
    decoded = decode_messages(spread(batch, *OFFSET_KEY), features).drop(
        "msg_key", "event_time"
    )
    return decoded.withColumn("payload", F.expr("if(accepted, NULL, payload)"))


def _decode_predictions(batch: DataFrame, features: Sequence[str]) -> DataFrame:
    return prediction_inputs(batch, features).withColumn("accepted", F.lit(True))


MESSAGE_STREAM = StreamSpec("topic", ARRIVAL_ORDER, _decode_feature_messages)
PUBLISHED_STREAM = StreamSpec("topic", ("msg_offset",), _decode_feature_messages)
PREDICTION_STREAM = StreamSpec("model_name", ("prediction_id",), _decode_predictions)


class CountingConsumer(Consumer):
    """Assigns per-key sequence numbers to accepted messages across micro-batches.

    The ``counts`` table stores each key's totals and last drift check time. Messages that cannot
    be decoded go to the ``quarantine`` log without failing the stream. For sources with offsets,
    the ``lag`` table tracks consumer lag per partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        window: CountWindow = MESSAGE_WINDOW,
        feed: StreamSpec = MESSAGE_STREAM,
        features: Sequence[str] = FEATURES,
    ) -> None:
        super().__init__(spark, folder)
        self.window = window
        self.feed = feed
        self.features = features
        self.by = [feed.key]

    def counts(self, before: int | None = None) -> DataFrame:
        """Return ``message_count``, ``rejected_count`` and ``last_drift_check`` per key."""
        return self.table("counts").read(
            f"{self.feed.key} string, {_COUNTS_SCHEMA}", before
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        decoded = materialize(self.feed.decode(batch, self.features))
        previous = self.counts(before=batch_id)
        row_offsets = previous.withColumnRenamed("message_count", "group_size")
        accepted = decoded.where("accepted").drop("accepted", "payload")
        rejected = decoded.where("NOT accepted").drop(
            "accepted", *self.features, "target"
        )
        numbered, _ = together(
            self.spark,
            lambda: number_rows(accepted, self.by, self.feed.order, row_offsets),
            lambda: self.log("quarantine").write(rejected, batch_id),
        )
        together(
            self.spark,
            lambda: self.table("counts").write(
                self._counted(previous, numbered, rejected), batch_id
            ),
            lambda: self._record_lag(decoded, batch_id),
        )
        self.handle(numbered, batch_id)

    @abstractmethod
    def handle(self, messages: DataFrame, batch_id: int) -> None:
        """Process a micro-batch's accepted messages, numbered per key in ``row_no``."""

    def _record_lag(self, decoded: DataFrame, batch_id: int) -> None:
        if not set(OFFSET_KEY) <= set(decoded.columns):
            return
        table = self.table("lag")
        offsets = decoded.select(*OFFSET_KEY)
        if batch_id > 0:
            previous_lag = table.read(before=batch_id)
            offsets = offsets.union(
                previous_lag.selectExpr(*PARTITION_KEY, "next_offset - 1")
            )
        table.write(reader_lag(offsets, self.log_ends()), batch_id)

    def _counted(
        self, previous: DataFrame, numbered: DataFrame, rejected: DataFrame
    ) -> DataFrame:
        checked_at = F.when(self.window.is_check("row_no"), F.col("ts"))
        last_check_sql = (
            "max_by(last_drift_check, nvl2(last_drift_check, message_count, NULL))"
        )
        return (
            previous.union(numbered.select(*self.by, "row_no", F.lit(0), checked_at))
            .union(rejected.selectExpr(*self.by, "0", "1", "NULL"))
            .groupBy(*self.by)
            .agg(
                F.expr("max(message_count) AS message_count"),
                F.expr("sum(rejected_count) AS rejected_count"),
                F.expr(f"{last_check_sql} AS last_drift_check"),
            )
        )


class DriftConsumer(CountingConsumer):
    """Checks each key's window for drift against its baseline profile.

    Results are written to the ``checks`` log, the drift log and its outbox, and aggregated in the
    ``metrics`` table. Per-feature PSI goes to the ``feature_scores`` log. Window state between
    batches holds only histograms of the open ``panes``, not individual messages.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        profile: Profile,
        window: CountWindow = MESSAGE_WINDOW,
        feed: StreamSpec = MESSAGE_STREAM,
    ) -> None:
        super().__init__(spark, folder, window, feed, profile.bins.features)
        self.profile = profile

    def checks(self) -> DataFrame:
        """Return all drift checks recorded so far."""
        return self.log("checks").read(f"{self.feed.key} string, {_CHECK_SCHEMA}")

    def metrics(self) -> DataFrame:
        """Return each key's message count, latest PSI and number of checks by status."""
        return self.table("metrics").read()

    def handle(self, messages: DataFrame, batch_id: int) -> None:
        new_panes = count_windows.pane_histograms(messages, self.profile, self.window)
        open_panes = self.table("panes").read(new_panes.schema, before=batch_id)
        panes = materialize(new_panes.unionByName(open_panes))
        scores = materialize(
            count_windows.score_panes(panes, self.profile, self.window)
        )
        checks = materialize(count_windows.window_checks(scores, self.by))
        counts = self.counts(before=batch_id + 1).select(*self.by, "message_count")
        entries = build_log_entries(checks, [*self.by, "message_count"], "ts")
        together(
            self.spark,
            lambda: self.log("checks").write(checks, batch_id),
            lambda: self.log("feature_scores").write(scores, batch_id),
            lambda: DriftLog(self.spark, self.folder).write(entries, batch_id),
            lambda: self._keep_open_panes(panes, counts, batch_id),
            lambda: self._update_metrics(checks, counts, batch_id),
        )

    def _keep_open_panes(
        self, panes: DataFrame, counts: DataFrame, batch_id: int
    ) -> None:
        self.table("panes").write(
            count_windows.open_panes(panes, counts, self.window), batch_id
        )

    def _update_metrics(
        self, checks: DataFrame, counts: DataFrame, batch_id: int
    ) -> None:
        previous_metrics = (
            self.table("metrics").read(before=batch_id) if batch_id > 0 else None
        )
        summary = count_windows.summarise_checks(checks, self.by, previous_metrics)
        count_cols = [name for name in summary.columns if name.startswith("n_")]
        self.table("metrics").write(
            counts.join(summary, self.by, "left").fillna(0, count_cols), batch_id
        )


class StatusConsumer(CountingConsumer):
    """Maintains the ``status`` table, which can be read while the stream runs."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        baseline_sizes: DataFrame,
        window: CountWindow = MESSAGE_WINDOW,
    ) -> None:
        """``baseline_sizes`` contains the ``reference_data_size`` for each ``topic``."""
        super().__init__(spark, folder, window)
        self.baseline_sizes = materialize(baseline_sizes)
        self._status_steps = count(self.table("status").next_step())

    def status(self) -> DataFrame:
        """Return each topic's counts, window size, last check, baseline size and ``running``."""
        return self.table("status").read()

    def handle(self, messages: DataFrame, batch_id: int) -> None:
        self._publish(self.counts(before=batch_id + 1), running=True)

    def stopped(self) -> None:
        self._publish(self.counts(), running=False)

    def _publish(self, counts: DataFrame, running: bool) -> None:
        status = counts.join(self.baseline_sizes, self.by, "left").select(
            *self.by,
            "message_count",
            "rejected_count",
            self.window.fill("message_count").alias("window_size"),
            "last_drift_check",
            F.zeroifnull("reference_data_size").alias("reference_data_size"),
            F.lit(running).alias("running"),
        )
        table = self.table("status")
        table.write(
            status, next(step for step in self._status_steps if not table.has(step))
        )


class MilestoneConsumer(CountingConsumer):
    """Appends to the ``milestones`` log every 100 messages per key."""

    def milestones(self) -> DataFrame:
        """Return all milestones recorded so far."""
        return self.log("milestones").read()

    def handle(self, messages: DataFrame, batch_id: int) -> None:
        self.log("milestones").write(
            count_windows.milestones(messages, self.by, self.window), batch_id
        )


class WindowConsumer(CountingConsumer):
    """Stores the decoded messages of each topic's current window in the ``window`` table."""

    def contents(self) -> DataFrame:
        """Return the messages in the current windows, with their ``message_no``."""
        return self.table("window").read()

    def handle(self, messages: DataFrame, batch_id: int) -> None:
        new_rows = messages.where(
            f"row_no > group_size - {self.window.size}"
        ).selectExpr(
            *self.by,
            "row_no AS message_no",
            "partition_id",
            "msg_offset",
            *self.features,
            "target",
        )
        combined = (
            self.table("window")
            .read(new_rows.schema, before=batch_id)
            .unionByName(new_rows)
        )
        window_rows = combined.join(self.counts(before=batch_id + 1), self.by).where(
            f"message_no > message_count - {self.window.size}"
        )
        self.table("window").write(window_rows.select(*new_rows.columns), batch_id)
