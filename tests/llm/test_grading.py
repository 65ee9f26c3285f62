"""Test the ordinal classifier against its likelihood function and held-out ratings."""

import struct
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    with_extra_columns,
    documents,
    random_text,
    records,
)
from tests.support import assert_rows, get_data_dir, make_df
from tidemark.llm import queries
from tidemark.llm.grading import (
    TrainingConfig,
    grade_documents,
    hashed_features,
    loss_and_gradient,
    train_grader,
)

RATED_SCHEMA = "text string, grade int"

# Synthetic grades, each identified by a single marker word in the text.
GRADE_MARKERS = {1: "awful", 2: "poor", 4: "decent", 5: "superb"}


def make_rated_texts(seeds):
    return [
        (f"{random_text(20, 9 * seed + grade)} {marker}", grade)
        for seed in seeds
        for grade, marker in GRADE_MARKERS.items()
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *make_rated_texts(range(150)),
        (None, 1),
        ("unrated", None),
        *[("awful", 5)] * 300,
    ]
    return train_grader(
        make_df(spark, RATED_SCHEMA, rows), TrainingConfig(max_rows=450, max_passes=20)
    )


def test_gradient_matches_finite_differences():
    packed_features = hashed_features(
        pa.array(["a b b", "", "c a", "dd"], pa.binary()), bits=4
    )
    ranks = np.array([0, 1, 2, 3])
    params = np.r_[np.random.default_rng(1).normal(size=16), -1, 0.5, 1]

    def evaluate(x):
        return loss_and_gradient(packed_features, ranks, x[:16], x[16:])

    numerical_gradient = [
        (evaluate(params + h)[0] - evaluate(params - h)[0]) / 2e-6
        for h in np.eye(19) * 1e-6
    ]
    assert evaluate(params)[1:] == pytest.approx(numerical_gradient, abs=1e-6)
    uniform_params = np.r_[np.zeros(16), -np.log(3), 0, np.log(3)]
    assert evaluate(uniform_params)[0] == pytest.approx(4 * np.log(4))


def test_fit_matches_dense_newton_reference(spark):
    rng = np.random.default_rng(2)
    grades = rng.integers(0, 3, 240)
    markers = np.array(["bad", "fair", "splendid"])[
        (grades + (rng.random(240) < 0.3)) % 3
    ]
    texts = [f"{marker} {random_text(3, n)}" for n, marker in enumerate(markers)]
    dense_features = np.zeros((240, 256))
    for row, packed_features in zip(
        dense_features, hashed_features(pa.array(texts, pa.binary()), 8).to_pylist()
    ):
        for index, value in struct.iter_unpack("<If", packed_features):
            row[index] = value
    observed_counts = (
        np.array(
            [(dense_features[grades == grade] > 0).sum(axis=0) for grade in range(3)]
        )
        + 1e-99
    )
    expected_counts = np.outer(np.bincount(grades) / 240, observed_counts.sum(axis=0))
    g_statistic = 2 * (observed_counts * np.log(observed_counts / expected_counts)).sum(
        axis=0
    )
    feature_mask = g_statistic > 12
    scales = np.sqrt(
        g_statistic[feature_mask] / observed_counts.sum(axis=0)[feature_mask]
    )

    def loss(params):
        thresholds = np.r_[-99, params[:2], 99]
        scores = dense_features[:, feature_mask] * scales @ params[2:]
        lower_cdf, upper_cdf = (
            1 / (1 + np.exp(scores - thresholds[grades + n])) for n in (0, 1)
        )
        return 0.05 * params[2:] @ params[2:] - np.log(upper_cdf - lower_cdf).sum()

    def estimate_gradient(func, params):
        steps = np.eye(len(params)) * 1e-4
        return np.array([(func(params + h) - func(params - h)) / 2e-4 for h in steps])

    params = np.r_[-0.5, 0.5, np.zeros(len(scales))]
    for _ in range(8):
        params -= np.linalg.solve(
            estimate_gradient(partial(estimate_gradient, loss), params),
            estimate_gradient(loss, params),
        )
    train_df = make_df(spark, RATED_SCHEMA, zip(texts, grades.tolist()))
    model = train_grader(
        train_df, TrainingConfig(hash_bits=8, max_passes=80, tolerance=1e-10)
    )
    assert (
        model.converged
        and not train_grader(train_df, TrainingConfig(max_passes=2)).converged
    )
    assert model.thresholds == pytest.approx(params[:2], abs=0.01)
    assert model.weights[feature_mask] == pytest.approx(params[2:] * scales, abs=0.01)
    assert not model.weights[~feature_mask].any()


def test_predicts_grades_for_held_out_texts(spark, model):
    assert model.grades == list(GRADE_MARKERS)
    assert model.thresholds == sorted(model.thresholds)
    held_out_df = make_df(spark, RATED_SCHEMA, make_rated_texts(range(200, 220)))
    for row in records(grade_documents(held_out_df, model, min_grade=3)):
        assert row["expected_grade"] == pytest.approx(row["grade"], abs=0.3)
        assert row["kept"] == (row["tail_probability"] >= 0.5) == (row["grade"] >= 3)


def test_handles_edge_case_rows(spark, model):
    texts = [*EDGE_CASE_TEXTS, "awful " + "superb " * 200_000]
    docs_df = with_extra_columns(
        documents(spark, [(None, text) for text in texts] * 2), "kept", "score"
    )
    rows = records(grade_documents(docs_df, model, min_grade=1))
    assert_extra_columns_preserved(rows)
    grades = {(row["text"], row["expected_grade"]) for row in rows}
    assert len(rows) == 2 * len(grades) == 2 * len(texts)
    assert dict(grades)[texts[-1]] > 4.5
    assert all(row["kept"] == bool((row["text"] or "").strip()) for row in rows)


def test_handles_single_class_and_empty_training_sets(spark):
    docs_df = documents(spark, [(1, "word")])
    columns = ("expected_grade", "tail_probability", "kept")
    for rows, expected in [([("a", 2)], (2.0, 0.0, False)), ([], (None, None, True))]:
        graded_df = grade_documents(
            docs_df, train_grader(make_df(spark, RATED_SCHEMA, rows)), min_grade=3
        )
        assert_rows(graded_df, [expected], *columns)


def test_predicts_class_priors_without_informative_features(spark):
    model = train_grader(
        make_df(spark, RATED_SCHEMA, [("a", 0), ("b", 1), ("c", 1), ("d", 1)])
    )
    graded_df = grade_documents(documents(spark, [(1, "a")]), model, min_grade=1)
    assert graded_df.first().tail_probability == pytest.approx(0.75, abs=0.01)


def test_empty_input_returns_no_rows(spark, model):
    assert grade_documents(documents(spark, []), model, min_grade=3).collect() == []


def test_quality_grades_query_rejects_held_out_low_quality_and_toxic_documents(
    spark, tmp_path
):
    data_dir = get_data_dir("sf0.1")
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    labels_df.where("doc_id % 5 > 0").write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    held_out_df = queries.quality_grades(spark, str(tmp_path)).where("doc_id % 5 = 0")
    label_groups = held_out_df.join(labels_df, "doc_id").groupBy("quality", "toxic")
    keep_rates = {
        (quality, toxic): rate
        for quality, toxic, rate in label_groups.agg(
            F.avg(F.col("kept").cast("int"))
        ).collect()
    }
    assert keep_rates[1, 0] > 0.98
    assert keep_rates[0, 0] < 0.05
    # Most toxic terms are rare, so some never appear in a training set this small.
    assert keep_rates[1, 1] < 0.2
