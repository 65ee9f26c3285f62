"""Track deployments from a stream of model registry calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.jobs.registry import ModelRegistry
from tidemark.operators.registry import deployments, last_deployments
from tidemark.streaming.consumer import Consumer


class DeploymentTracker(Consumer):
    """Applies calls to a persisted registry and maintains the ``deployments`` table."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        initial_versions: DataFrame | None = None,
    ) -> None:
        """``initial_versions`` is the registry state before the first call."""
        super().__init__(spark, folder)
        self.registry = ModelRegistry(spark, f"{folder}/registry", initial_versions)

    def live(self) -> DataFrame:
        """Return the most recently deployed version for each model and environment."""
        return self.table("deployments").read().drop("call_id")

    def process(self, batch_df: DataFrame, step: int) -> None:
        updates = deployments(self.registry.apply(batch_df, step))
        table = self.table("deployments")
        table.write(
            last_deployments(
                table.read(updates.schema, before=step).unionByName(updates)
            ),
            step,
        )
