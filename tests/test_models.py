"""Tests for classifier holdout accuracy, model persistence, and training and scoring pipelines."""

import json
import random

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from tests.support import (
    INF,
    NAN,
    assert_rows,
    at,
    make_df,
    collect_sorted_rows,
    run_duckdb_query,
    write_tables,
)
from tidemark.ml.classifier import Classifier, ForestConfig
from tidemark.ml.fleet import ModelFleet
from tidemark.ml.split import usable_rows
from tidemark.ml.trees import train_forests, predict_with_forests
from tidemark.plans import models
from tidemark.sources.stores import AppendOnlyLog
from tidemark.sources.tables import FEATURES, read_table

ALL_FINITE_SQL = " AND ".join(f"isfinite({name})" for name in FEATURES)


def example(rng, row_id, model_name, shift=0.0):
    """Generate a row labeled from its first two features. The "contrary" model inverts labels."""
    values = [rng.gauss(shift, 1) for _ in FEATURES]
    target = int((values[0] + values[1] > 0) != (model_name == "contrary"))
    if rng.random() < 0.03:
        values[rng.randrange(5)] = rng.choice([None, NAN, INF])
    labels = {
        "segment": rng.choice(["x"] * 40 + [None]),
        "target": rng.choice([target] * 60 + [None, 2]),
    }
    return {
        "row_id": row_id,
        "model_name": model_name,
        **dict(zip(FEATURES, values)),
        **labels,
    }


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rng = random.Random(11)
    model_names = ["steady"] * 4 + ["moved"] * 4 + ["new/é"] * 3 + ["contrary"]
    baseline = [example(rng, row_id, rng.choice(model_names)) for row_id in range(6000)]
    baseline.append({"row_id": -1, "model_name": "unusable", "feature1": 0.0})
    shifts = {"steady": 0, "moved": 1, "new/é": 1, "unusable": 1}
    current = [
        example(rng, row_id, name, shifts[name]) | {"batch_date": at(0).date()}
        for row_id, name in enumerate(list(shifts) * 420)
    ]
    psi_scores = [
        ("steady", 0, 0.9),
        ("steady", 1, 0.15),
        ("moved", 0, 0.2),
        ("moved", 1, NAN),
        ("unusable", 0, 9.0),
    ]
    messages = [
        (row["model_name"], 0, offset, at(offset), None, json.dumps(row, default=str))
        for offset, row in enumerate(current)
    ]
    return write_tables(
        tmp_path_factory.mktemp("learnable"),
        baseline_rows=baseline,
        current_rows=current + current[:200],
        feature_messages=[*messages, ("steady", 1, 0, at(0), None, "[]")],
        metric_events=[
            {
                "event_id": n,
                "ts": at(time),
                "kind": "drift",
                "model_name": name,
                "psi_score": psi,
            }
            for n, (name, time, psi) in enumerate(psi_scores)
        ],
        model_versions=[
            ("moved", "1.2.9", "sklearn", 0.5, at(0), [], {}, "old", None, "pending")
        ],
    )


@pytest.fixture(scope="module")
def trained(spark, tables, tmp_path_factory):
    """Train the default classifier and return its output directory and baseline predictions."""
    output_dir = str(tmp_path_factory.mktemp("trained"))
    return output_dir, models.train_classifier(spark, tables, output_dir)


def accuracy(scored_df):
    return (
        scored_df.where("target IN (0, 1)")
        .selectExpr("avg(int(prediction = target))")
        .first()[0]
    )


def test_split_holds_out_20_percent_of_usable_rows_by_row_id(spark, tables):
    split_df = models.train_test_split(spark, tables)
    usable_sql = f"SELECT row_id FROM baseline_rows WHERE {ALL_FINITE_SQL} AND segment NOT NULL AND target < 2"
    assert_rows(
        split_df,
        zip(run_duckdb_query(tables, usable_sql)["row_id"].to_pylist()),
        "row_id",
    )
    counts_df = split_df.rollup("model_name").agg(
        F.count("*"), F.expr("count_if(split = 'test')")
    )
    for _, n_usable, n_test in counts_df.collect():
        assert abs(n_test - 0.2 * n_usable) <= 2 * n_usable**0.5 + 1
    baseline_df = read_table(spark, tables, "baseline_rows")
    modified_df = baseline_df.repartition(3).withColumn("target", 1 - F.col("target"))
    assert_rows(
        usable_rows(modified_df),
        collect_sorted_rows(split_df, "row_id", "split"),
        "row_id",
        "split",
    )


def test_training_is_independent_of_test_labels_and_partitioning(
    spark, tables, trained, out
):
    usable_df = usable_rows(read_table(spark, tables, "baseline_rows"))
    mislabeled_df = usable_df.repartition(3).withColumn(
        "target", F.expr("if(split = 'test', 1 - target, target)")
    )
    predictions_df = Classifier.train(mislabeled_df, out).predict(usable_df)
    assert_rows(
        predictions_df,
        collect_sorted_rows(trained[1], "row_id", "prediction"),
        "row_id",
        "prediction",
    )


def test_classifier_accepts_custom_estimator(spark, tables, out):
    usable_df = usable_rows(read_table(spark, tables, "baseline_rows")).where(
        "model_name = 'steady'"
    )
    classifier = Classifier.train(
        usable_df, out, FEATURES[:2], LogisticRegression(maxIter=5)
    )
    assert classifier.card().accuracy > 0.95


@pytest.mark.parametrize("plan", [models.train_classifier, models.train_per_model])
def test_accuracy_on_sample_tables(spark, sample_tables, plan):
    result_df = plan(spark, sample_tables)
    if plan is models.train_classifier:
        assert accuracy(result_df.where("split = 'test'")) >= 0.8
    else:
        assert (
            result_df.where("test_samples >= 100").agg(F.min("accuracy")).first()[0]
            >= 0.8
        )


def test_score_batch_scores_or_quarantines_each_row_once(spark, tables, trained):
    output_dir, _ = trained
    models.score_batch(spark, tables, output_dir)
    scored_df = models.score_batch(spark, tables, output_dir)
    current_df = read_table(spark, tables, "current_rows").distinct()
    unscorable_df = AppendOnlyLog(spark, f"{output_dir}/unscorable").read()
    assert_rows(
        current_df,
        collect_sorted_rows(scored_df, "row_id")
        + collect_sorted_rows(unscorable_df, "row_id"),
        "row_id",
    )
    assert accuracy(scored_df.join(current_df, "row_id")) >= 0.85
    assert scored_df.where(
        "confidence NOT BETWEEN 0.5 AND 1 OR model_version <> 'v1.0'"
    ).isEmpty()
    published_df = AppendOnlyLog(spark, f"{output_dir}/predictions", "json").read()
    expected = collect_sorted_rows(
        scored_df.join(current_df, "row_id"), "row_id", "confidence", "feature3"
    )
    assert_rows(published_df, expected, "row_id", "confidence", "features.feature3")


def test_retrains_only_models_strictly_above_drift_threshold(spark, tables, out):
    result_df = models.retrain_on_drift(spark, tables, out)
    expected = [("steady", 0.15), ("unusable", 9.0), ("contrary", 0.0), ("new/é", 0.0)]
    assert_rows(
        result_df.where("NOT retrained AND accuracy IS NULL"),
        expected,
        "model_name",
        "latest_psi",
    )
    (decision,) = (
        AppendOnlyLog(spark, f"{out}/decisions", "json")
        .read()
        .where("retrained")
        .collect()
    )
    card = Classifier.load(spark, decision.model_path).card()
    assert (decision.model_name, decision.reason) == ("moved", "score above 0.15")
    assert (card.usable_rows, card.accuracy) == (
        decision.usable_rows,
        decision.accuracy,
    )
    assert card.accuracy >= 0.9
    assert (
        models.retrain_on_drift(spark, tables, threshold=0.2)
        .where("retrained")
        .isEmpty()
    )


def test_forests_learn_feature_interaction_and_handle_single_training_row(spark):
    inputs = np.random.default_rng(12).uniform(-1, 1, (3000, 4)).tolist()
    rows = [
        ("xor", n, x, int((x[0] > 0.3) != (x[1] > -0.3))) for n, x in enumerate(inputs)
    ]
    rows += [("lone", n, [float(n)], 1) for n in range(1999, 2100)]
    examples_df = make_df(
        spark, "model string, row_id int, inputs array<double>, target int", rows
    )
    trees_df = train_forests(
        examples_df.where("row_id < 2000"), "model", ForestConfig(trees=25)
    )
    assert trees_df.agg(F.sum("n_roots")).first()[0] == 50
    holdout_df = examples_df.where("row_id >= 2000")
    scored_df = holdout_df.join(
        predict_with_forests(holdout_df, trees_df, "model"), ["model", "row_id"]
    )
    assert accuracy(scored_df.where("model = 'xor'")) > 0.95
    assert_rows(
        scored_df.where("model = 'lone'"), [(1, 1.0)] * 100, "prediction", "confidence"
    )


def test_per_model_training_is_accurate_and_independent_of_partitioning(
    spark, large_spark, tables, out
):
    def train_fleet(session, num_partitions):
        fleet = ModelFleet(
            session, f"{out}/{num_partitions}", forest=ForestConfig(trees=20)
        )
        fleet.train(
            read_table(session, tables, "baseline_rows").repartition(num_partitions)
        )
        return fleet, {row.model_name: row for row in fleet.models().collect()}

    fleet, model_stats = train_fleet(spark, 1)
    other_fleet, other_model_stats = train_fleet(large_spark, 7)
    assert other_model_stats == model_stats
    assert_rows(other_fleet.groves(), collect_sorted_rows(fleet.groves()))
    unusable = model_stats.pop("unusable")
    assert (unusable.usable_rows, unusable.accuracy, unusable.n_trees) == (
        0,
        None,
        None,
    )
    assert all(
        row.n_trees == 20 and row.accuracy >= 0.85 for row in model_stats.values()
    )
    holdout_df = usable_rows(read_table(spark, tables, "baseline_rows")).where(
        "split = 'test'"
    )
    scored_df = fleet.predict(holdout_df.select(holdout_df.columns[::-1]))
    accuracy_df = scored_df.groupBy("model_name").agg(
        F.expr("avg(int(prediction = target))")
    )
    assert_rows(
        accuracy_df, [(name, row.accuracy) for name, row in model_stats.items()]
    )


def test_trains_and_scores_custom_features_without_segment_column(
    spark, tables, tmp_path
):
    feature_exprs = [
        "feature1 AS feature_a",
        "feature2 AS feature_b",
        "feature3 AS feature_c",
    ]
    for table_name in ("baseline_rows", "current_rows"):
        df = read_table(spark, tables, table_name).selectExpr(
            "row_id", "model_name", *feature_exprs, "target"
        )
        df.write.parquet(f"{tmp_path}/{table_name}.parquet")
    assert accuracy(models.score_batch(spark, str(tmp_path)).join(df, "row_id")) >= 0.85


def test_current_rows_are_scored_by_their_own_model(spark, tables):
    scored_df = models.score_per_model(spark, tables)
    scorable_sql = f"""
        SELECT DISTINCT row_id FROM current_rows WHERE {ALL_FINITE_SQL} AND model_name <> 'unusable'"""
    assert_rows(
        scored_df,
        zip(run_duckdb_query(tables, scorable_sql)["row_id"].to_pylist()),
        "row_id",
    )
    assert (
        accuracy(scored_df.join(read_table(spark, tables, "current_rows"), "row_id"))
        >= 0.9
    )


def test_promotes_retrained_forest_only_if_more_accurate_on_latest_day(
    spark, tmp_path, out
):
    def make_rows(model_name, day, targets):
        feature_rows = [
            dict.fromkeys(FEATURES, float(n % 2)) | {"feature6": NAN} for n in range(40)
        ]
        common = {
            "model_name": model_name,
            "batch_date": at(86_400 * day).date(),
            "segment": "",
        }
        return [
            common | row | {"target": targets[n % 2]}
            for n, row in enumerate(feature_rows)
        ]

    def concat_with_row_ids(*batches):
        return [row | {"row_id": n} for n, row in enumerate(sum(batches, []))]

    baseline = concat_with_row_ids(
        make_rows("same", 0, (0, 1)), make_rows("flipped", 0, (0, 1))
    )
    current = concat_with_row_ids(
        *[
            make_rows(model_name, day, (0, 1))
            for model_name in ("same", "new")
            for day in (0, 1)
        ],
        *[make_rows("flipped", day, (1, 0)) for day in (0, 1, 2)],
        make_rows("flipped", 3, (None, 2)),
        make_rows("one day", 0, (0, 1)),
    )
    data_dir = write_tables(tmp_path, baseline_rows=baseline, current_rows=current * 2)
    result_df = models.retrain_and_compare(spark, data_dir, out)
    correct_counts = [
        F.expr(f"count_if({version}_prediction = target)") for version in ("old", "new")
    ]
    expected = [
        ("same", False, 80, 80),
        ("new", True, 0, 80),
        ("flipped", True, 0, 120),
    ]
    assert_rows(
        result_df.groupBy("model_name", "promote").agg(*correct_counts), expected
    )
    columns = (
        "model_name",
        "training_samples",
        "old_accuracy",
        "new_accuracy",
        "greatest_depth",
    )
    expected = [
        ("same", 40, 1.0, 1.0, 1),
        ("new", 40, 0.0, 1.0, 1),
        ("flipped", 80, 0.0, 1.0, 1),
    ]
    expected.append(("one day", 0, None, None, None))
    assert_rows(
        AppendOnlyLog(spark, f"{out}/comparisons", "json").read(), expected, *columns
    )
    assert_rows(
        ModelFleet(spark, out).models(), [("same",), ("flipped",)], "model_name"
    )


def test_retrained_forests_fit_training_data_and_generalise(spark, sample_tables):
    result_df = models.retrain_and_compare(spark, sample_tables)
    predictions_df = result_df.withColumnRenamed("new_prediction", "prediction")
    assert accuracy(predictions_df.where("split = 'train'")) >= 0.99
    assert accuracy(predictions_df.where("split = 'test'")) >= 0.8
    assert result_df.count() == result_df.select("row_id").distinct().count()
