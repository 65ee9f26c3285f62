"""Score feature messages as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.numeric import all_finite
from tidemark.ml.classifier import MODEL_VERSION, Classifier, prediction_messages
from tidemark.operators.messages import PARTITION_KEY, OFFSET_KEY, decode_messages
from tidemark.sources.actions import together
from tidemark.sources.id_sets import IdSet
from tidemark.sources.scratch import materialize
from tidemark.streaming.consumer import Consumer

_PREDICTION_SCHEMA = """
    topic string, partition_id bigint, msg_offset bigint, timestamp timestamp, prediction int,
    confidence double, features map<string, double>, model_version string"""


class ScoringConsumer(Consumer):
    """Publishes one JSON record per scored message to the ``predictions`` log.

    Messages that cannot be decoded or have a missing or invalid feature go to ``quarantine``.
    Redelivered messages, such as those from a rewritten file, are deduplicated by offset.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        classifier: Classifier,
        version: str = MODEL_VERSION,
    ) -> None:
        super().__init__(spark, folder)
        self.classifier = classifier
        self.version = version
        self._answered = IdSet(spark, f"{folder}/answered", "msg_offset", PARTITION_KEY)

    def predictions(self) -> DataFrame:
        """Return all predictions, each with its source message's topic, partition and offset."""
        return self.log("predictions", "json").read(_PREDICTION_SCHEMA)

    def process(self, batch_df: DataFrame, step: int) -> None:
        features = self.classifier.features
        rejection_reason = F.when(~F.col("accepted"), "not a JSON object").when(
            ~all_finite(features), "a feature is not a number"
        )
        decoded_df = materialize(
            decode_messages(self._answered.unseen(batch_df, step), features)
            .withColumn("problem", rejection_reason)
            .selectExpr(
                *OFFSET_KEY,
                *features,
                "problem",
                "nvl2(problem, payload, NULL) AS payload",
            )
        )
        invalid_df = decoded_df.where("problem IS NOT NULL").select(
            *OFFSET_KEY, "problem", "payload"
        )
        scored_df = self.classifier.predict(decoded_df.where("problem IS NULL"))
        messages = prediction_messages(scored_df, OFFSET_KEY, features, self.version)
        quarantine, predictions = logs = self.log("quarantine"), self.log(
            "predictions", "json"
        )
        is_retry = any(log.has(step) for log in logs)
        together(
            self.spark,
            lambda: quarantine.write(invalid_df, step),
            lambda: predictions.write(messages, step),
        )
        processed_offsets = decoded_df.select(*OFFSET_KEY)
        if is_retry:
            # A previous attempt at this step may have written different rows, so read the logs back.
            rejected_offsets, scored_offsets = (
                log.read_step(step, processed_offsets.schema) for log in logs
            )
            processed_offsets = rejected_offsets.union(scored_offsets)
        self._answered.add(processed_offsets, step)
