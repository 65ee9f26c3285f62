"""Train and serve a random forest for every model in a fleet.

MLlib fits one model at a time, which is slow for thousands of models. This module trains all
forests in the same few passes, each on its model's full training set, regardless of size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.numeric import is_finite
from tidemark.ml.classifier import DEFAULT_FOREST_CONFIG, ForestConfig
from tidemark.ml.split import split_counts, with_split
from tidemark.ml.trees import (
    TOP_SUBTREE_ID,
    TREE_GROUP_SCHEMA,
    train_forests,
    predict_with_forests,
)
from tidemark.operators.joins import Lookup
from tidemark.operators.prepare import feature_columns
from tidemark.sources.scratch import materialize
from tidemark.sources.stores import MergeOnReadTable

_MODEL_CARD_SCHEMA = """
    features array<string>, usable_rows bigint, training_samples bigint, test_samples bigint,
    accuracy double, n_trees bigint, depth int"""


def as_examples(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add the feature column names as ``features`` and their values as ``inputs``."""
    inputs = F.array(*features).cast("array<double>")
    return df.withColumns({"features": F.lit(list(features)), "inputs": inputs})


@dataclass(frozen=True)
class ModelFleet:
    """The ``fleet`` table, which stores a model card and one row per tree group for each ``key``."""

    spark: SparkSession
    folder: str
    key: str = "model_name"
    key_type: str = "string"
    forest: ForestConfig = DEFAULT_FOREST_CONFIG

    def models(self) -> DataFrame:
        """Return the model cards: features, row counts and accuracy.

        A model without training rows has no trees.
        """
        fleet_df = self._table.read(f"{self.key} {self.key_type}, {_MODEL_CARD_SCHEMA}")
        return fleet_df.where("features IS NOT NULL")

    def groves(self) -> DataFrame:
        """Return the stored tree groups."""
        return self._table.read(
            f"{self.key} {self.key_type}, {TREE_GROUP_SCHEMA}"
        ).where("grove IS NOT NULL")

    def is_stored(self) -> bool:
        """Return whether a training run has completed."""
        return self._table.next_step() > 0

    def train(self, baseline: DataFrame) -> DataFrame:
        """Run :meth:`train_on` on a wide table, identifying feature columns by name."""
        return self.train_on(
            as_examples(with_split(baseline), feature_columns(baseline))
        )

    def train_on(self, examples: DataFrame) -> DataFrame:
        """Train, evaluate and upsert one model per key, and return the model cards.

        Each example has the key, a ``row_id``, its model's feature names in ``features``, their
        values in ``inputs``, a ``target``, and a ``split`` that is null for unusable rows.
        """
        trees = train_forests(examples.where("split = 'train'"), self.key, self.forest)
        test_df = examples.where("split = 'test'")
        accuracy = (
            test_df.join(
                predict_with_forests(test_df, trees, self.key), [self.key, "row_id"]
            )
            .groupBy(self.key)
            .agg(F.expr("avg(int(prediction = target)) AS accuracy"))
        )
        forest_stats = trees.groupBy(self.key).agg(
            F.expr(f"sum(if(stem = {TOP_SUBTREE_ID}, n_roots, 0)) AS n_trees"),
            F.max("depth").alias("depth"),
        )
        counts = examples.groupBy(self.key, "features").agg(*split_counts())
        model_cards = materialize(
            counts.join(accuracy, self.key, "left").join(forest_stats, self.key, "left")
        )
        self._table.upsert(model_cards.unionByName(trees, allowMissingColumns=True))
        return model_cards

    def predict(self, df: DataFrame) -> DataFrame:
        """Run :meth:`predict_on` on a wide table, resolving each model's features by column name."""
        feature_names = feature_columns(df)
        feature_indices = F.transform(
            "features", lambda name: F.array_position(F.lit(feature_names), name) - 1
        )
        models = self.models().select(
            self.key, feature_indices.cast("array<int>").alias("_places")
        )
        joined_df = Lookup.of(models, [self.key]).onto(df, "inner")
        joined_df = joined_df.withColumn(
            "_values", F.array(*feature_names).cast("array<double>")
        )
        # Use a generator so that Spark does not recompute the inputs array for the filter.
        inputs = F.expr(
            "explode(array(transform(_places, place -> get(_values, place))))"
        )
        examples = joined_df.withColumn("inputs", inputs).drop("_places", "_values")
        valid_df = examples.where(F.forall("inputs", is_finite))
        return self.predict_on(valid_df).select(*df.columns, "prediction", "confidence")

    def predict_on(self, examples: DataFrame) -> DataFrame:
        """Add ``prediction`` and ``confidence``, dropping examples that have no stored forest.

        ``row_id`` must be unique within each model, and ``inputs`` must be finite.
        """
        return examples.join(
            predict_with_forests(examples, self.groves(), self.key),
            [self.key, "row_id"],
        )

    @property
    def _table(self) -> MergeOnReadTable:
        return MergeOnReadTable(self.spark, f"{self.folder}/fleet", [self.key])
