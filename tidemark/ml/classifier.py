"""Distributed training, persistence and scoring of a single MLlib classifier."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    ProbabilisticClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tidemark.ml.flat_forest import FlatForest
from tidemark.ml.split import SEED, split_counts
from tidemark.operators.prepare import feature_columns
from tidemark.sources.files import move_to_backup
from tidemark.sources.scratch import materialize
from tidemark.sources.stores import SnapshotTable

MODEL_VERSION = "v1.0"

_MODEL_CARD_SCHEMA = """
    features array<string>, usable_rows bigint, training_samples bigint, test_samples bigint,
    accuracy double"""
_ROWS_PER_PARTITION = 250_000
_MIN_PARTITIONS = 8
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True)
class ForestConfig:
    """Random forest hyperparameters. ``depth=None`` lets trees grow as deep as MLlib allows."""

    trees: int = 100
    depth: int | None = 6
    bins: int = 32
    seed: int = SEED

    def estimator(self) -> RandomForestClassifier:
        """Build the MLlib estimator for these settings. MLlib limits tree depth to 30."""
        max_depth = 30 if self.depth is None else self.depth
        return RandomForestClassifier(
            numTrees=self.trees, maxDepth=max_depth, maxBins=self.bins, seed=self.seed
        )


DEFAULT_FOREST_CONFIG = ForestConfig()


@dataclass(frozen=True)
class Classifier:
    """A persisted, versioned classifier.

    Each training run saves the MLlib pipeline to ``model-<n>`` under the path, then writes step
    ``n`` of the ``cards`` table. Until then, concurrent readers load the previous version.
    """

    model: PipelineModel
    cards: SnapshotTable
    step: int
    folder: str

    @classmethod
    def train(
        cls,
        usable_df: DataFrame,
        path: str,
        features: Sequence[str] | None = None,
        estimator: ProbabilisticClassifier | None = None,
    ) -> Classifier:
        """Fit a model for ``target`` on the 'train' split, save it, and evaluate the saved model.

        ``features`` defaults to all columns named as features. ``estimator`` can be any
        probabilistic MLlib classifier and defaults to a random forest.
        """
        features = features or feature_columns(usable_df)
        estimator_copy = (estimator or DEFAULT_FOREST_CONFIG.estimator()).copy()
        stages = [
            VectorAssembler(inputCols=list(features), outputCol="_inputs"),
            estimator_copy.setFeaturesCol("_inputs").setLabelCol("target"),
        ]
        counts = usable_df.agg(*split_counts()).first()
        train_df = _build_training_set(usable_df, features, counts.training_samples)
        pipeline_model = Pipeline(stages=stages).fit(train_df)
        cards = _model_cards_table(usable_df.sparkSession, path)
        step = cards.next_step()
        folder = f"{path}/model-{step}"
        move_to_backup(usable_df.sparkSession, folder)
        pipeline_model.save(folder)
        classifier = cls(PipelineModel.load(folder), cards, step, folder)
        cards.write(classifier._measure(usable_df, counts), step)
        return classifier

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Classifier:
        """Load the latest classifier at ``path``; raise ``FileNotFoundError`` if there is none."""
        cards = _model_cards_table(spark, path)
        step = cards.next_step() - 1
        if step < 0:
            raise FileNotFoundError(f"no classifier is stored in {path}")
        folder = f"{path}/model-{step}"
        return cls(PipelineModel.load(folder), cards, step, folder)

    @property
    def features(self) -> list[str]:
        """The input columns, in order."""
        return self.model.stages[0].getInputCols()

    def card(self) -> Row:
        """Read the model card: features, sample counts and test accuracy (null if no test rows)."""
        return self.cards.read_step(self.step, _MODEL_CARD_SCHEMA).first()

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` and its probability, ``confidence``. Features must be finite."""
        if self._flat is not None:
            scored_df = df.withColumn("_answer", self._flat.answer(self.features))
            return scored_df.select(*df.columns, "_answer.*")
        return self.model.transform(df).select(
            *df.columns,
            F.col("prediction").cast("int"),
            F.array_max(vector_to_array(F.col("probability"))).alias("confidence"),
        )

    @cached_property
    def _flat(self) -> FlatForest | None:
        model = self.model.stages[1]
        if not isinstance(model, RandomForestClassificationModel) or model.isSet(
            "thresholds"
        ):
            return None
        return FlatForest.load(self.cards.spark, f"{self.folder}/stages/1_{model.uid}")

    def _measure(self, usable_df: DataFrame, counts: Row) -> DataFrame:
        test_predictions = self.predict(usable_df.where("split = 'test'"))
        return test_predictions.selectExpr(
            "avg(int(prediction = target)) AS accuracy"
        ).select(
            F.lit(self.features).alias("features"),
            *[
                F.lit(count).cast("bigint").alias(name)
                for name, count in counts.asDict().items()
            ],
            "accuracy",
        )


def _model_cards_table(spark: SparkSession, path: str) -> SnapshotTable:
    return SnapshotTable(spark, f"{path}/cards", "json")


def _build_training_set(
    usable_df: DataFrame, features: Sequence[str], n_train: int
) -> DataFrame:
    """Return the ``n_train`` rows of the 'train' split, partitioned and sorted by ``row_id``.

    MLlib draws bootstrap samples per partition, so this layout makes the model reproducible
    regardless of input file splits or task retries. The result is materialized because MLlib would
    otherwise scan and shuffle the rows three more times for its logging and training summary.
    """
    train_df = usable_df.where("split = 'train'")
    if n_train == 0:
        raise ValueError("there is no usable training row")
    n_partitions = max(_MIN_PARTITIONS, math.ceil(n_train / _ROWS_PER_PARTITION))
    return materialize(
        train_df.repartition(n_partitions, "row_id")
        .sortWithinPartitions("row_id")
        .select(
            *features, F.col("target").alias("target", metadata=_BINARY_LABEL_METADATA)
        )
    )


def prediction_messages(
    scored_df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    version: str = MODEL_VERSION,
) -> DataFrame:
    """Select the ``keys`` and the prediction message fields for each scored row."""
    return scored_df.select(
        *keys,
        F.current_timestamp().alias("timestamp"),
        "prediction",
        "confidence",
        F.map_from_arrays(F.lit(list(features)), F.array(*features)).alias("features"),
        F.lit(version).alias("model_version"),
    )
