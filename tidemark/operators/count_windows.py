"""Drift checks over count-based sliding windows.

Consecutive windows overlap heavily, so messages are pre-aggregated into panes (Li et al., 2005):
ranges of messages that belong to exactly the same checks. Each check then merges a few pane
histograms. Streaming consumers and batch replays share these operators, so their results match
exactly.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.bands import DRIFT_STATUS, POSSIBLE_DRIFT_THRESHOLD
from tidemark.operators.joins import Lookup
from tidemark.operators.ordering import consecutive_runs, number_rows
from tidemark.operators.profiles import Profile
from tidemark.sources.scratch import materialize

MILESTONE = 100

_STATUS_COUNT_COLUMNS = ("n_no_drift", "n_possible_drift", "n_likely_drift")


@dataclass(frozen=True)
class CountWindow:
    """A sliding window over the last ``size`` messages, checked every ``interval`` messages.

    Checks start once the window holds at least ``minimum`` messages.
    """

    size: int = 1000
    interval: int = 100
    minimum: int = 100

    def __post_init__(self) -> None:
        if self.size < 1 or self.interval < 1:
            raise ValueError("a window needs a positive size and interval")

    def fill(self, count_col: str) -> Column:
        """Return the number of messages in the window, given the total in ``count_col``."""
        return F.expr(f"least({count_col}, {self.size}L)")

    def is_check(self, count_col: str) -> Column:
        """Return whether the message count in ``count_col`` triggers a check."""
        return F.expr(f"{count_col} % {self.interval} = 0") & (
            self.fill(count_col) >= self.minimum
        )


MESSAGE_WINDOW = CountWindow(size=1000, interval=100)
PREDICTION_WINDOW = CountWindow(size=500, interval=50)


def pane_histograms(
    numbered_df: DataFrame, profile: Profile, window: CountWindow
) -> DataFrame:
    """Aggregate messages with ``row_no`` and ``ts`` into one histogram per pane and feature.

    A pane contributes to checks ``first_check`` through ``last_check``, where check ``k`` runs
    after message ``k * interval``. If it contains the message that triggers ``first_check``,
    ``triggers`` is true and ``trigger_ts`` is that message's timestamp.
    """
    is_trigger = window.is_check("row_no")
    assigned_df = numbered_df.withColumns(
        {
            "first_check": F.expr(
                f"(row_no + {window.interval - 1}) DIV {window.interval}"
            ),
            "last_check": F.expr(f"(row_no + {window.size - 1}) DIV {window.interval}"),
            "triggers": is_trigger,
            "trigger_ts": F.when(is_trigger, F.col("ts")),
        }
    ).where("first_check <= last_check")
    return profile.bins.count(
        assigned_df, ["first_check", "last_check"], ["triggers", "trigger_ts"]
    )


def score_panes(panes: DataFrame, profile: Profile, window: CountWindow) -> DataFrame:
    """Score each feature at every check that one of the panes triggers."""
    by = profile.bins.by
    windows = (
        panes.withColumn(
            "check_no", F.expr("explode(sequence(first_check, last_check))")
        )
        .groupBy(*by, "check_no", "feature")
        .agg(
            *profile.bins.merged(),
            F.expr("bool_or(triggers AND check_no = first_check) AS due"),
            F.expr("max(if(check_no = first_check, trigger_ts, NULL)) AS ts"),
        )
        .where("due")
    )
    return profile.score(windows).selectExpr(
        *by,
        f"check_no * {window.interval} AS message_count",
        "feature",
        "n_cur AS window_size",
        "ts",
        "psi_score",
        "drift_status",
    )


def open_panes(panes: DataFrame, counts: DataFrame, window: CountWindow) -> DataFrame:
    """Return the panes needed by future checks, given each group's ``message_count``.

    Their triggers are cleared because the checks they triggered have already run.
    """
    by = [name for name in counts.columns if name != "message_count"]
    return (
        Lookup.of(counts, by)
        .onto(panes)
        .where(f"last_check * {window.interval} > message_count")
        .withColumns(
            {"triggers": F.lit(False), "trigger_ts": F.expr("timestamp(NULL)")}
        )
        .select(*panes.columns)
    )


def window_scores(
    df: DataFrame, order: Sequence[str], profile: Profile, window: CountWindow
) -> DataFrame:
    """Replay all checks in batch, returning one row per group, ``message_count`` and feature."""
    by = profile.bins.by
    required_cols = dict.fromkeys([*by, *order, "ts", *profile.bins.features])
    numbered_df = number_rows(df.select(*required_cols), by, order)
    return score_panes(pane_histograms(numbered_df, profile, window), profile, window)


def window_checks(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one row per check, with the mean feature PSI and the drift status of that mean."""
    return (
        scores.groupBy(*by, "message_count", "window_size", "ts")
        .agg(F.avg("psi_score").alias("psi_score"))
        .withColumn("drift_status", DRIFT_STATUS.label("psi_score"))
    )


def summarise_checks(
    checks: DataFrame, by: Sequence[str], previous_summary: DataFrame | None = None
) -> DataFrame:
    """Return each group's ``last_check``, ``latest_psi`` and check counts by status.

    Pass this function's result for earlier checks as ``previous_summary`` to update it
    incrementally.
    """
    status_code = DRIFT_STATUS.code("psi_score")
    count_conditions = {"n_checks": F.lit(True)} | {
        name: status_code == n for n, name in enumerate(_STATUS_COUNT_COLUMNS)
    }
    partial_summaries = checks.select(
        *by,
        F.col("message_count").alias("last_check"),
        F.col("psi_score").alias("latest_psi"),
        *[
            condition.cast("bigint").alias(name)
            for name, condition in count_conditions.items()
        ],
    )
    if previous_summary is not None:
        partial_summaries = partial_summaries.unionByName(
            previous_summary.select(*partial_summaries.columns)
        )
    return partial_summaries.groupBy(*by).agg(
        F.max("last_check").alias("last_check"),
        F.max_by("latest_psi", "last_check").alias("latest_psi"),
        *[F.sum(name).alias(name) for name in count_conditions],
    )


def drift_episodes(
    checks: DataFrame, by: Sequence[str], window: CountWindow
) -> DataFrame:
    """Group consecutive drifted checks into episodes with start time, clear time and peak PSI."""
    checks = materialize(checks)
    drifted = checks.where(F.col("psi_score") >= POSSIBLE_DRIFT_THRESHOLD)
    runs = consecutive_runs(
        drifted, by, "message_count", window.interval, peaks=["psi_score"]
    )
    starts = drifted.selectExpr(*by, "message_count AS run_first", "ts AS started_at")
    ends = checks.selectExpr(
        *by, f"message_count - {window.interval} AS run_last", "ts AS cleared_at"
    )
    return (
        runs.join(starts, [*by, "run_first"])
        .join(ends, [*by, "run_last"], "left")
        .selectExpr(
            *by,
            "run_first AS first_count",
            "run_last AS last_count",
            f"(run_last - run_first) DIV {window.interval} + 1 AS n_checks",
            "started_at",
            "cleared_at",
            "psi_score AS peak_psi",
        )
    )


def milestones(
    numbered_df: DataFrame,
    by: Sequence[str],
    window: CountWindow,
    interval: int = MILESTONE,
) -> DataFrame:
    """Return a progress record for every ``interval`` messages in each group."""
    return numbered_df.where(f"row_no % {interval} = 0").select(
        *by,
        F.col("row_no").alias("message_count"),
        "ts",
        window.fill("row_no").alias("window_size"),
    )
