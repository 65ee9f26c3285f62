"""A persistent model registry that applies every call exactly once."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import registry
from tidemark.sources.actions import together
from tidemark.sources.files import empty_dataframe
from tidemark.sources.stores import MergeOnReadTable, AppendOnlyLog
from tidemark.sources.tables import SCHEMAS

EVENT_SCHEMA = """
    call_id bigint, event_type string, timestamp timestamp, model_name string, version string,
    model_type string, accuracy double, drift_score double, deployment_status string,
    environment string, promotion_level string, previous_score double, overall_status string,
    feature_results map<string, struct<psi_score: double, drift_status: string>>"""


def _to_events(outcomes: DataFrame) -> DataFrame:
    empty_df = empty_dataframe(outcomes.sparkSession, EVENT_SCHEMA)
    events = (
        outcomes.where("refusal IS NULL")
        .withColumnsRenamed({"ts": "timestamp", "operation": "event_type"})
        .replace(registry.EVENT_TYPES, subset=["event_type"])
    )
    return empty_df.unionByName(events, allowMissingColumns=True).select(
        *empty_df.columns
    )
