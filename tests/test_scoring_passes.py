"""Tests for the number of passes that streaming scoring makes over its messages."""

from pyspark.ml.classification import RandomForestClassifier

from tests.support import assert_rows, at, make_df
from tidemark.ml.classifier import Classifier
from tidemark.sources.stores import AppendOnlyLog
from tidemark.streaming.scoring import ScoringConsumer


def test_reads_published_output_only_on_step_retry(spark, monkeypatch, out):
    columns = (
        "id AS row_id",
        "double(id) AS feature1",
        "int(id > 9) AS target",
        "'train' AS split",
    )
    train_df = spark.range(20).selectExpr(*columns)
    classifier = Classifier.train(
        train_df, f"{out}/m", estimator=RandomForestClassifier(numTrees=2)
    )
    consumer = ScoringConsumer(spark, out, classifier)
    payloads = ['{"feature1": 1}', "[]", '{"feature1": 15}']
    rows = [("t", 0, n, at(n), None, payload) for n, payload in enumerate(payloads)]
    messages_df = make_df(spark, "feature_messages", rows)
    read_step = AppendOnlyLog.read_step
    read_calls = []
    monkeypatch.setattr(
        AppendOnlyLog,
        "read_step",
        lambda *args: read_calls.append(args) or read_step(*args),
    )

    consumer.process(messages_df.where("msg_offset < 2"), 0)
    assert not read_calls
    # The retry publishes nothing, so its extra message must not be marked as processed.
    consumer.process(messages_df, 0)
    assert len(read_calls) == 2
    consumer.process(messages_df, 1)
    assert_rows(consumer.predictions(), [(0,), (2,)], "msg_offset")
