"""Test vectorized tree traversal against row-by-row traversal."""

import math
import tracemalloc

import numpy as np

from tidemark.ml.groves import TreeGroupBuilder, traverse_trees, pack


def test_traversal_finds_correct_leaves_with_low_memory_overhead():
    rng = np.random.default_rng(8)
    inputs = rng.normal(size=(500, 3))
    thresholds = np.quantile(inputs, np.arange(1, 9) / 8, axis=0, method="higher").T
    builder = TreeGroupBuilder.of_trees(range(4), thresholds, math.inf, 42)
    builder.finish(pack(np.arange(500), inputs, rng.integers(0, 2, 500), thresholds))
    row_ids = rng.integers(0, 500, 400_000)
    root_ids = rng.integers(0, 4, 400_000)

    tracemalloc.start()
    leaf_ids = traverse_trees(builder.nodes, inputs, row_ids, root_ids)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 1.5 * leaf_ids.nbytes
    for row_id, node_id, leaf_id in zip(
        row_ids[::199], root_ids[::199], leaf_ids[::199]
    ):
        while (node := builder.nodes[node_id])["feature"] >= 0:
            node_id = node["child"] + (
                inputs[row_id, node["feature"]] > node["threshold"]
            )
        assert node_id == leaf_id
