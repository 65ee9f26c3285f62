"""Tests for the number of passes training makes over its input, which may be costly to compute."""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import functions as F

from tidemark.ml.classifier import Classifier


def test_scans_input_once_each_to_count_fit_and_evaluate(spark, out):
    rows_read = spark.sparkContext.accumulator(0)
    count_reads_udf = F.udf(
        lambda row_id: rows_read.add(1) or row_id, "long"
    ).asNondeterministic()
    ids_df = spark.range(0, 100, 1, 1).select(count_reads_udf("id").alias("row_id"))
    usable_df = ids_df.selectExpr(
        "row_id",
        "double(row_id % 2) AS feature1",
        "int(row_id % 2) AS target",
        "if(row_id < 80, 'train', 'test') AS split",
    )
    card = Classifier.train(
        usable_df, out, estimator=RandomForestClassifier(numTrees=2)
    ).card()
    assert tuple(card) == (["feature1"], 100, 80, 20, 1.0)
    assert rows_read.value == 300
