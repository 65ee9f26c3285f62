"""Threshold bands that map scores to labels."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.numeric import as_column, is_finite


@dataclass(frozen=True)
class Bands:
    """Labelled ranges separated by the ascending thresholds in ``steps``.

    Requires one more label than thresholds. A value equal to a threshold is in the higher band.
    """

    steps: tuple[float, ...]
    labels: tuple[str, ...]

    def __post_init__(self) -> None:
        if len(self.labels) != len(self.steps) + 1 or list(self.steps) != sorted(
            self.steps
        ):
            raise ValueError("bands need ascending steps and one label more than steps")

    def label(self, value: Column | str) -> Column:
        """Return the label of the value's band, or null if the value is null or non-finite."""
        return self._pick(as_column(value), self.labels, None)

    def code(self, value: Column | str) -> Column:
        """Return the zero-based band index, or -1 if the value is null or non-finite."""
        return self._pick(as_column(value), tuple(range(len(self.labels))), -1)

    def _pick(self, value: Column, choices: tuple, default: int | None) -> Column:
        case_expr = F.when(value.isNull() | ~is_finite(value), default)
        for threshold, choice in zip(self.steps, choices):
            case_expr = case_expr.when(value < threshold, choice)
        return case_expr.otherwise(choices[-1])


# Conventional PSI thresholds, and their labels for logs, the decile check and dashboards.
POSSIBLE_DRIFT_THRESHOLD = 0.1
LIKELY_DRIFT_THRESHOLD = 0.25
PSI_THRESHOLDS = (POSSIBLE_DRIFT_THRESHOLD, LIKELY_DRIFT_THRESHOLD)
DRIFT_STATUS = Bands(PSI_THRESHOLDS, ("No Drift", "Possible Drift", "Likely Drift"))
DRIFT_VERDICT = Bands(
    PSI_THRESHOLDS,
    (
        "No significant drift.",
        "Moderate drift detected.",
        "Significant drift detected!",
    ),
)
PSI_COLOURS = Bands(PSI_THRESHOLDS, ("green", "yellow", "red"))
RUN_COLOURS = Bands((1, 5), ("green", "yellow", "red"))
