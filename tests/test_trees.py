"""Tests of the forest trainer: brute-force split checks and single- vs multi-block training."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.support import assert_rows, make_df, collect_sorted_rows
from tidemark.ml.classifier import ForestConfig
from tidemark.ml.groves import LEAF, STEM, TreeGroupBuilder, pack
from tidemark.ml.trees import (
    TOP_SUBTREE_ID,
    _route_rows_to_subtrees,
    train_forests,
    predict_with_forests,
)


def make_noisy_examples(n):
    """Generate examples with about 20% label noise; a third are exact or near duplicates."""
    rng = np.random.default_rng(3)
    inputs = np.column_stack(
        [rng.normal(size=(n, 2)), rng.integers(0, 3, n), np.ones(n)]
    )
    inputs[::3] = inputs[0]
    inputs[::9, 1] = np.nextafter(inputs[0, 1], 9)
    inputs[::12, 0] += rng.random(len(inputs[::12])) * 1e-9
    return inputs, ((inputs[:, 0] > inputs[:, 1]) ^ (rng.random(n) < 0.2)).astype(int)


def impurity(weights, targets, left_mask):
    class_counts = [
        np.bincount(targets[mask], weights[mask], 2) for mask in (left_mask, ~left_mask)
    ]
    return sum(
        neg * pos / (neg + pos) if neg + pos else math.inf for neg, pos in class_counts
    )


@pytest.fixture
def grove():
    inputs, targets = make_noisy_examples(900)
    thresholds = np.quantile(inputs, np.arange(1, 9) / 8, axis=0, method="higher").T
    packed = pack(np.arange(900), inputs, targets, thresholds)
    return TreeGroupBuilder.of_trees(range(4), thresholds, math.inf, 42), packed


def test_splits_are_optimal_for_their_feature_and_leaves_are_pure_or_constant(grove):
    builder, packed = grove
    sample = builder.sample(packed)
    assert sample.weights.sum() == pytest.approx(4 * 900, rel=0.05)
    builder.finish(packed)
    queue = [(root, sample.keep(sample.at == root)) for root in range(4)]
    for node_id, subset in queue:
        node = builder.nodes[node_id]
        examples = subset.block[subset.rows]
        targets, values = examples["target"], examples["inputs"][:, node["feature"]]
        assert node["share"] == pytest.approx(
            np.average(targets, weights=subset.weights)
        )
        is_terminal = (
            len(set(targets)) == 1 or len(np.unique(examples["inputs"], axis=0)) == 1
        )
        assert is_terminal == (node["feature"] == LEAF)
        if not is_terminal:
            left = values <= node["threshold"]
            thresholds = builder.cuts[node["feature"]]
            candidate_impurities = [
                impurity(subset.weights, targets, values <= t) for t in thresholds
            ]
            assert (
                impurity(subset.weights, targets, left)
                <= min(candidate_impurities) + 1e-9
            )
            queue += [
                (node["child"], subset.keep(left)),
                (node["child"] + 1, subset.keep(~left)),
            ]
    assert len(queue) == len(builder.nodes)


def test_histograms_below_the_roots_count_only_the_smaller_child(grove):
    builder, packed = grove
    for _ in range(4):
        counts, maxima = builder.tally(builder.sample(packed))
        assert all(
            2 * child.sum() <= parent.sum()
            for child, parent in zip(counts, builder.parents)
        )
        builder.split(counts, maxima)
        assert len(builder.counted) == len(builder.derived) == len(builder.parents) > 0


@pytest.mark.parametrize("depth", [3, None])
def test_single_block_and_multi_block_forests_match(spark, large_spark, depth):
    inputs, targets = make_noisy_examples(900)
    rows = [(n % 30 > 0, n, inputs[n].tolist(), int(targets[n])) for n in range(900)]

    def train_and_predict(session, block_values):
        schema = "large boolean, row_id int, inputs array<double>, target int"
        examples = make_df(session, schema, rows)
        training = examples.where("row_id < 700")
        forests = train_forests(
            training, "large", ForestConfig(12, depth), block_values
        )
        return forests, predict_with_forests(examples, forests, "large", block_values)

    (single_block, expected), (multi_block, actual) = train_and_predict(
        spark, 10**6
    ), train_and_predict(large_spark, 4 * 320)
    assert_rows(actual, collect_sorted_rows(expected))
    assert (
        actual.count() == 900
        and single_block.where(f"stem <> {TOP_SUBTREE_ID}").isEmpty()
    )
    if depth is None:
        assert multi_block.where(f"stem <> {TOP_SUBTREE_ID}").count() >= 24
    else:
        assert_rows(multi_block, collect_sorted_rows(single_block))


def test_rows_routed_to_the_same_subtree_form_one_batch():
    top_subtree = {
        "grove": 0,
        "n_roots": 1,
        "feature": [0, STEM, STEM],
        "child": [1, 0, 0],
    }
    top_subtree |= {"threshold": [399.0, 0.0, 0.0], "share": [0.5] * 3}
    rows = pa.table(
        {"row_id": range(1000), "inputs": [[float(n)] for n in range(1000)]}
    )
    (batches,) = _route_rows_to_subtrees(rows, pa.Table.from_pylist([top_subtree]))
    expected = [list(range(400)), list(range(400, 1000))]
    assert list(batches["stem"]) == [1, 2] and batches["row_id"].to_pylist() == expected
    assert [np.frombuffer(packed).tolist() for packed in batches["inputs"]] == expected
