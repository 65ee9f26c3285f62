"""Champion/challenger evaluation of a fleet retrained on production data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.ml.classifier import ForestConfig
from tidemark.ml.fleet import ModelFleet, as_examples
from tidemark.ml.split import usable_rows
from tidemark.operators.joins import Lookup
from tidemark.sources.actions import together
from tidemark.sources.scratch import materialize
from tidemark.sources.stores import AppendOnlyLog
from tidemark.sources.tables import MODEL_KEY

FULL_DEPTH_FOREST = ForestConfig(depth=None)

_ROW_KEYS = ["row_id", *MODEL_KEY]


def evaluate_challengers(
    champions: ModelFleet, current: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return each usable row with its ``split``, both predictions and its model's ``promote`` flag.

    Each model's latest day of usable rows is held out, and a full-depth challenger is trained on
    the earlier days. It is marked for promotion if its holdout accuracy exceeds the champion's.
    Missing champion predictions count as incorrect. Models with only one day produce no rows.

    The new forests are saved in the champions' ``challengers`` subfolder; the champions are not
    modified. Each model's metrics and promotion decision are appended to the ``comparisons`` log.
    """
    spark, folder = champions.spark, champions.folder
    challengers = ModelFleet(spark, f"{folder}/challengers", forest=FULL_DEPTH_FOREST)
    split_df = materialize(_split_by_day(current, features))
    model_cards, champion_predictions = together(
        spark,
        lambda: challengers.train_on(as_examples(split_df, features)),
        lambda: materialize(
            champions.predict(split_df).selectExpr(
                *_ROW_KEYS, "prediction AS old_prediction"
            )
        ),
    )
    challenger_predictions = challengers.predict(split_df).withColumnRenamed(
        "prediction", "new_prediction"
    )
    predictions = challenger_predictions.join(champion_predictions, _ROW_KEYS, "left")
    predictions = materialize(
        predictions.select(
            *_ROW_KEYS, "split", "target", "old_prediction", "new_prediction"
        )
    )
    champion_correct = F.expr("count_if(old_prediction = target)")
    challenger_correct = F.expr("count_if(new_prediction = target)")
    decisions = (
        predictions.where("split = 'test'")
        .groupBy(*MODEL_KEY)
        .agg(
            (champion_correct / F.count("*")).alias("old_accuracy"),
            (challenger_correct / F.count("*")).alias("new_accuracy"),
            (challenger_correct > champion_correct).alias("promote"),
        )
    )
    decisions = Lookup.of(decisions, MODEL_KEY)
    count_cols = ["training_samples", "test_samples"]
    training_stats = model_cards.selectExpr(
        *MODEL_KEY, *count_cols, "depth AS greatest_depth"
    )
    comparisons = decisions.onto_even(training_stats).fillna(False, ["promote"])
    AppendOnlyLog(spark, f"{folder}/comparisons", "json").write(comparisons)
    return decisions.select("promote").onto(predictions)


def _split_by_day(current: DataFrame, features: Sequence[str]) -> DataFrame:
    label_cols = {"target", "segment"}.intersection(current.columns)
    valid_df = usable_rows(
        current.select(*_ROW_KEYS, "batch_date", *features, *label_cols)
    )
    valid_df = valid_df.select(*_ROW_KEYS, "batch_date", *features, "target").distinct()
    last_days = valid_df.groupBy(*MODEL_KEY).agg(F.max("batch_date").alias("last_day"))
    with_last_day = Lookup.of(last_days, MODEL_KEY).onto(valid_df, like=current)
    return with_last_day.withColumn(
        "split", F.expr("if(batch_date = last_day, 'test', 'train')")
    )
