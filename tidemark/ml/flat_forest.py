"""Vectorized batch scoring of a saved MLlib random forest, represented as flat arrays.

MLlib traverses linked nodes one row at a time, which is bound by memory latency. This module
computes the same sums in the same order, so the results are identical.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tidemark.ml.groves import LEAF, descend_all

_ROWS_PER_BATCH = 512
_MASK_BITS = 64
# Above these limits, bitmasks are slower than tree traversal or use too much memory per task.
_MAX_MASKED_FEATURES = 64
_MAX_MASKS = 1 << 20


@dataclass(frozen=True)
class LeafMasks:
    """Bitmasks that find the exit leaves of shallow trees without traversal (Lucchese et al. 2015).

    ``cuts`` holds the forest's split thresholds for each feature, which divide it into bins. For
    each bin and tree, a mask has a bit set for every reachable leaf. ANDing a row's masks leaves
    exactly one bit per tree, which ``leaves`` maps to a node index.
    """

    cuts: dict[int, np.ndarray]
    masks: dict[int, np.ndarray]
    leaves: np.ndarray

    @classmethod
    def of(cls, nodes: dict[str, np.ndarray], n_trees: int) -> LeafMasks | None:
        """Build a forest's masks, or return None for too many features, bins or leaves per tree."""
        feature = nodes["feature"]
        threshold = nodes["threshold"]
        child = nodes["child"]
        split_features = np.unique(feature[feature != LEAF]).tolist()
        cuts = {
            feature_id: np.unique(threshold[feature == feature_id])
            for feature_id in split_features
        }
        if (
            len(cuts) > _MAX_MASKED_FEATURES
            or sum(map(len, cuts.values())) * n_trees > _MAX_MASKS
        ):
            return None
        masks = {
            feature_id: ~np.zeros((len(cuts[feature_id]) + 1, n_trees), np.uint64)
            for feature_id in split_features
        }
        leaves = np.zeros((n_trees, _MASK_BITS), np.intp)
        subtree_masks = np.zeros(len(feature), np.uint64)
        for tree in range(n_trees):
            tree_nodes = [tree]
            for node in tree_nodes:
                if feature[node] != LEAF:
                    tree_nodes += [child[node], child[node] + 1]
            leaf_nodes = [node for node in tree_nodes if feature[node] == LEAF]
            if len(leaf_nodes) > _MASK_BITS:
                return None
            leaves[tree, : len(leaf_nodes)] = leaf_nodes
            subtree_masks[leaf_nodes] = 1 << np.arange(len(leaf_nodes), dtype=np.uint64)
            for node in reversed(tree_nodes):
                if (feature_id := feature[node]) != LEAF:
                    left_mask, right_mask = subtree_masks[child[node] : child[node] + 2]
                    first_right_bin = (
                        np.searchsorted(cuts[feature_id], threshold[node]) + 1
                    )
                    masks[feature_id][:first_right_bin, tree] &= ~right_mask
                    masks[feature_id][first_right_bin:, tree] &= ~left_mask
                    subtree_masks[node] = left_mask | right_mask
        return cls(
            cuts,
            {
                feature_id: masks[feature_id] & subtree_masks[:n_trees]
                for feature_id in split_features
            },
            leaves,
        )

    def ends(self, inputs: np.ndarray) -> np.ndarray:
        """Return the node index of the exit leaf for each tree and input row."""
        n_trees = len(self.leaves)
        reachable = np.full(
            (len(inputs), n_trees), ~np.uint64(0) if self.cuts else np.uint64(1)
        )
        for feature_id, cuts in self.cuts.items():
            reachable &= self.masks[feature_id].take(
                np.searchsorted(cuts, inputs[:, feature_id]), axis=0
            )
        bit_positions = np.ascontiguousarray(np.bitwise_count(reachable - 1).T)
        return self.leaves.take(
            bit_positions + np.arange(n_trees)[:, None] * _MASK_BITS
        )


@dataclass(frozen=True)
class FlatForest:
    """The nodes of all trees as flat arrays, with each node's class probabilities in ``shares``."""

    n_trees: int
    nodes: dict[str, np.ndarray]
    shares: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FlatForest | None:
        """Load the forest saved at ``path``, or return None if it has a categorical split."""
        node_rows = (
            spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").collect()
        )
        nodes_by_id = {(node.treeID, node.id): node for node in node_rows}
        bfs_nodes = sorted(
            (node for node in node_rows if node.id == 0), key=lambda node: node.treeID
        )
        n_trees, splits = len(bfs_nodes), []
        for node in bfs_nodes:
            if node.leftChild < 0:
                splits.append((LEAF, 0.0, 0))
                continue
            split = node.split
            if split.numCategories >= 0:
                return None
            splits.append(
                (split.featureIndex, split.leftCategoriesOrThreshold[0], len(bfs_nodes))
            )
            bfs_nodes += [
                nodes_by_id[node.treeID, node.leftChild],
                nodes_by_id[node.treeID, node.rightChild],
            ]
        nodes = dict(
            zip(("feature", "threshold", "child"), map(np.array, zip(*splits)))
        )
        class_counts = np.array([node.impurityStats for node in bfs_nodes])
        totals = class_counts.sum(axis=1, keepdims=True)
        return cls(n_trees, nodes, class_counts / np.where(totals == 0, 1, totals))

    def answer(self, features: list[str]) -> Column:
        """Score the feature columns, returning a struct of ``prediction`` and ``confidence``.

        A null or NaN feature value raises an error.
        """
        class_probs = self.shares
        masks = LeafMasks.of(self.nodes, self.n_trees)
        find_leaves = (
            masks.ends if masks else partial(descend_all, self.nodes, self.n_trees)
        )

        @F.arrow_udf("prediction int, confidence double")
        def score(*columns: pa.Array) -> pa.Array:
            inputs = np.column_stack(
                [column.to_numpy(zero_copy_only=False) for column in columns]
            )
            if np.isnan(inputs).any():
                raise ValueError("a feature is null or not a number")
            batches = np.array_split(inputs, len(inputs) // _ROWS_PER_BATCH + 1)
            votes = np.concatenate(
                [
                    class_probs.take(find_leaves(batch), axis=0).sum(axis=0)
                    for batch in batches
                ]
            )
            outputs = votes.argmax(axis=1).astype(np.int32), votes.max(
                axis=1
            ) / votes.sum(axis=1)
            return pa.StructArray.from_arrays(outputs, ["prediction", "confidence"])

        return score(*[F.col(name).cast("double") for name in features])
