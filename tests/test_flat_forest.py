"""Test batch scoring against MLlib's predictions."""

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier

from tests.support import make_df
from tidemark.ml import flat_forest
from tidemark.ml.classifier import Classifier
from tidemark.ml.groves import LEAF, descend_all


def test_batch_scoring_matches_mllib_exactly(spark, out):
    inputs = np.random.default_rng(5).normal(size=(3000, 3)).round(2).tolist()
    rows = [(n, a, b, int(a + b > c), "train") for n, (a, b, c) in enumerate(inputs)]
    schema = "row_id long, feature1 double, feature2 double, target int, split string"
    train_df = make_df(spark, schema, rows).coalesce(1)
    classifier = Classifier.train(
        train_df, out, estimator=RandomForestClassifier(numTrees=30)
    )
    expected = {
        row.row_id: (row.prediction, max(row.probability))
        for row in classifier.model.transform(train_df).collect()
    }
    scored_df = classifier.predict(train_df)
    assert {
        row.row_id: (row.prediction, row.confidence) for row in scored_df.collect()
    } == expected
    assert (
        "ArrowEvalPython" in scored_df._jdf.queryExecution().executedPlan().toString()
    )


def make_full_trees(n_trees, depth, rng):
    """Build random trees on features 0 to 2, with few thresholds so many branches are unreachable."""
    node_ids = np.arange(n_trees * (2 ** (depth + 1) - 1))
    is_split = node_ids < n_trees * (2**depth - 1)
    return {
        "feature": np.where(is_split, rng.integers(3, size=len(node_ids)), LEAF),
        "threshold": rng.integers(-3, 4, len(node_ids)).astype(float),
        "child": np.where(is_split, n_trees + 2 * node_ids, 0),
    }


@pytest.mark.parametrize("depth", [0, 1, 6])
def test_leaf_masks_match_tree_traversal(depth):
    rng = np.random.default_rng(depth)
    nodes = make_full_trees(20, depth, rng)
    nodes["feature"][:60:7] = LEAF
    inputs = rng.choice(
        [*np.arange(-4, 4.5, 0.5), -0.0, -np.inf, np.inf], size=(2000, 4)
    )
    masks = flat_forest.LeafMasks.of(nodes, 20)
    assert np.array_equal(masks.ends(inputs), descend_all(nodes, 20, inputs))
    assert masks.ends(inputs[:0]).shape == (20, 0)


def test_leaf_masks_are_not_built_when_leaf_count_exceeds_mask_width():
    assert (
        flat_forest.LeafMasks.of(make_full_trees(2, 7, np.random.default_rng(0)), 2)
        is None
    )
