"""Task-local routines for :mod:`tidemark.ml.trees`: build block histograms and find splits.

A *tree group* stores a few trees, or a single subtree, in a flat node array with the roots first.
A node routes an example to ``child`` if its value for ``feature`` is at most ``threshold``, and
to ``child + 1`` otherwise. ``share`` is the fraction of class 1.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np

# Sentinel feature values: a leaf, the root of a separately stored subtree, and an undecided node.
LEAF, STEM, OPEN = -1, -2, -3

_NODE = np.dtype(
    [
        ("threshold", "f8"),
        ("share", "f8"),
        ("draw", "u8"),
        ("feature", "i4"),
        ("child", "i4"),
        ("tree", "i4"),
        ("depth", "i4"),
        ("maybe_one_cell", "?"),
    ],
    align=True,
)
# Probability that an example appears at most 0, 1, 2, ... times in a bootstrap sample.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(8)])
# Number of examples traversed at a time, chosen so that their arrays fit in the CPU cache.
_CHUNK_SIZE = 1 << 13
_STEPS_PER_PASS = 3


def pack(
    row_hashes: np.ndarray,
    inputs: np.ndarray,
    targets: np.ndarray,
    bin_edges: np.ndarray,
) -> bytes:
    """Serialize examples as records with one byte per bin index. Blocks can be concatenated."""
    block = np.empty(len(row_hashes), _example_type(len(bin_edges)))
    block["draw"], block["inputs"], block["target"] = row_hashes, inputs, targets
    for feature, edges in enumerate(bin_edges):
        block["bins"][:, feature] = np.searchsorted(edges, inputs[:, feature])
    return block.tobytes()


def traverse_trees(
    nodes: np.ndarray, inputs: np.ndarray, rows: np.ndarray, start_nodes: np.ndarray
) -> np.ndarray:
    """Return the terminal node index for the given rows of ``inputs``, from ``start_nodes``."""
    # Terminal nodes point to themselves, so there is no need to check for them after every step.
    is_split = nodes["feature"] >= 0
    feature = np.maximum(nodes["feature"], 0, dtype=np.intp)
    threshold = np.where(is_split, nodes["threshold"], np.inf)
    child = np.where(is_split, nodes["child"], np.arange(len(is_split)))
    values = inputs.ravel()
    end_nodes = start_nodes.copy()
    for chunk_start in range(0, len(start_nodes), _CHUNK_SIZE):
        active = chunk_start + np.flatnonzero(
            is_split.take(start_nodes[chunk_start : chunk_start + _CHUNK_SIZE])
        )
        node_ids = start_nodes.take(active)
        offsets = rows.take(active) * inputs.shape[1]
        while len(active):
            for _ in range(_STEPS_PER_PASS):
                go_right = values.take(
                    offsets + feature.take(node_ids)
                ) > threshold.take(node_ids)
                node_ids = child.take(node_ids) + go_right
            end_nodes[active], remaining = node_ids, np.flatnonzero(
                is_split.take(node_ids)
            )
            if len(remaining) < len(active):
                active = active.take(remaining)
                node_ids = node_ids.take(remaining)
                offsets = offsets.take(remaining)
    return end_nodes


def descend_all(nodes: np.ndarray, n_roots: int, inputs: np.ndarray) -> np.ndarray:
    """Return the terminal node index for every combination of root and input row."""
    roots, rows = np.indices((n_roots, len(inputs)))
    return traverse_trees(nodes, inputs, rows.ravel(), roots.ravel()).reshape(
        roots.shape
    )


@dataclass
class BootstrapSample:
    """The ``rows`` of a block sampled for each tree, with their weights and current nodes."""

    block: np.ndarray
    cells: np.ndarray
    """Index into the flattened (class, bin) histogram, for each feature and row of the block."""
    rows: np.ndarray
    weights: np.ndarray
    at: np.ndarray

    def keep(self, selector: np.ndarray) -> BootstrapSample:
        """Return the subset selected by a boolean mask or an index array."""
        selected = self.rows[selector], self.weights[selector], self.at[selector]
        return BootstrapSample(self.block, self.cells, *selected)


@dataclass
class TreeGroupBuilder:
    """Builds a tree group level by level.

    Histograms are computed only for the smaller child of each split (``counted``). The sibling's
    (``derived``) is obtained by subtraction from the parent's. A node's random values depend on
    its tree and path, so a subtree is the same whether its examples are in one block or many.
    """

    cuts: np.ndarray
    """The inclusive upper edge of each bin, per feature."""
    max_depth: float
    seed: int
    nodes: np.ndarray
    n_roots: int
    counted: np.ndarray
    derived: np.ndarray
    parents: np.ndarray

    @classmethod
    def of_trees(
        cls, tree_ids: range, bin_edges: np.ndarray, max_depth: float, seed: int
    ) -> TreeGroupBuilder:
        """Create a builder with one root node per tree ID."""
        roots = np.zeros(len(tree_ids), _NODE)
        roots["tree"], roots["draw"] = tree_ids, _splitmix64(
            _splitmix64(np.array(tree_ids), seed), 0
        )
        return cls._from(roots, bin_edges, max_depth, seed)

    @classmethod
    def _from(
        cls, roots: np.ndarray, bin_edges: np.ndarray, max_depth: float, seed: int
    ) -> TreeGroupBuilder:
        roots["feature"], roots["maybe_one_cell"] = OPEN, True
        empty_histograms = np.zeros(
            (0, len(bin_edges), 2, bin_edges.shape[1]), np.int32
        )
        pending = np.arange(len(roots)), np.arange(0), empty_histograms
        return cls(bin_edges, max_depth, seed, roots, len(roots), *pending)

    @classmethod
    def thaw(cls, serialized: bytes) -> TreeGroupBuilder:
        """Deserialize a builder from the output of :meth:`freeze`."""
        return cls(**pickle.loads(serialized))

    def freeze(self) -> bytes:
        """Serialize the builder state for the next pass."""
        return pickle.dumps(vars(self))

    @property
    def is_done(self) -> bool:
        """Whether no open nodes remain."""
        return len(self.counted) == 0

    def branch(self, root_id: int) -> TreeGroupBuilder:
        """Create a builder for the subtree rooted at ``root_id``."""
        return self._from(self.nodes[[root_id]], self.cuts, self.max_depth, self.seed)

    def sample(self, packed: bytes) -> BootstrapSample:
        """Draw each tree's bootstrap sample from a block and route it to the current nodes."""
        block = np.frombuffer(packed, _example_type(len(self.cuts)))
        row_hashes = block["draw"].copy()
        salts = _splitmix64(self.nodes["tree"][: self.n_roots], self.seed)
        rows, weights = [], []
        for salt in salts:
            counts = (
                _splitmix64(row_hashes, salt) / 2.0**64 > _POISSON_CDF[:, None]
            ).sum(axis=0, dtype=np.uint8)
            rows.append(np.flatnonzero(counts > 0))
            weights.append(counts[rows[-1]])
        roots = np.repeat(
            np.arange(self.n_roots), [len(tree_rows) for tree_rows in rows]
        )
        rows, weights = np.concatenate(rows), np.concatenate(weights, dtype=float)
        cells = (
            block["bins"].T.copy()
            + block["target"].astype(np.intp) * self.cuts.shape[1]
        )
        node_ids = traverse_trees(self.nodes, block["inputs"], rows, roots)
        return BootstrapSample(block, cells, rows, weights, node_ids)

    def tally(self, sample: BootstrapSample) -> tuple[np.ndarray, np.ndarray]:
        """Compute one block's histograms and feature bounds for :meth:`split`.

        Histograms hold the weight of each counted node by feature, class and bin, and are summed
        across blocks. Bounds hold the maximum and negated minimum inputs of nodes whose examples
        may all share the same bins, and are merged across blocks by taking the maximum.
        """
        return self._counts(sample, np.float64), self._peaks(sample, self._narrow())

    def split(
        self, histograms: np.ndarray, bounds: np.ndarray, max_subtree_weight: int = 0
    ) -> None:
        """Split each open node or mark it as a leaf.

        A node containing both classes is split at the bin edge that minimizes Gini impurity. If
        its examples share the same bins but differ in value, it is split at the midpoint of one
        feature's range. A non-leaf child with weight up to ``max_subtree_weight`` is marked
        ``STEM``, to be trained as a separate subtree.
        """
        single_bin_candidates = self._narrow()
        self._split(
            histograms,
            lambda ids: bounds[np.searchsorted(single_bin_candidates, ids)],
            max_subtree_weight,
        )

    def finish(self, packed: bytes) -> None:
        """Train to completion on a single block that contains all examples."""
        sample = self.sample(packed)
        values = sample.block["inputs"].ravel()
        while not self.is_done:
            self._split(self._counts(sample, np.int32), partial(self._peaks, sample), 0)
            if self.is_done:
                break
            sample = sample.keep(np.flatnonzero(self.nodes["feature"][sample.at] >= 0))
            feature_values = values.take(
                sample.rows * len(self.cuts) + self.nodes["feature"][sample.at]
            )
            go_right = feature_values > self.nodes["threshold"][sample.at]
            sample.at = np.add(self.nodes["child"][sample.at], go_right, dtype=np.intp)

    def _counts(self, sample: BootstrapSample, dtype: type) -> np.ndarray:
        n_features, n_bins = self.cuts.shape
        histograms = np.empty((len(self.counted), n_features, 2, n_bins), dtype)
        subset, positions = self._at(sample, self.counted)
        offsets = positions * (2 * n_bins)
        size = len(histograms) * 2 * n_bins
        for feature, cells in enumerate(sample.cells):
            cell_weights = np.bincount(
                offsets + cells.take(subset.rows), subset.weights, size
            )
            histograms[:, feature] = cell_weights.reshape(-1, 2, n_bins)
        return histograms

    def _peaks(self, sample: BootstrapSample, node_ids: np.ndarray) -> np.ndarray:
        bounds = np.full((len(node_ids), 2, len(self.cuts)), -np.inf)
        if len(node_ids):
            subset, positions = self._at(sample, node_ids)
            for feature, inputs in enumerate(sample.block["inputs"].T):
                values = inputs[subset.rows]
                np.maximum.at(bounds[:, 0, feature], positions, values)
                np.maximum.at(bounds[:, 1, feature], positions, -values)
        return bounds

    def _split(
        self, histograms: np.ndarray, get_bounds: Callable, max_subtree_weight: int
    ) -> None:
        open_counted, open_derived = (
            np.flatnonzero(self.nodes["feature"][node_ids] == OPEN)
            for node_ids in (self.counted, self.derived)
        )
        node_ids = np.concatenate(
            [self.counted[open_counted], self.derived[open_derived]]
        )
        histograms = np.concatenate(
            [
                histograms[open_counted],
                self.parents[open_derived] - histograms[open_derived],
            ]
        )
        totals = histograms[:, 0].sum(axis=2)
        node_hashes = self.nodes["draw"][node_ids, None]
        order = _splitmix64(node_hashes, np.arange(len(self.cuts)) + 2)
        feature, threshold, child_weights, is_single_bin = self._between_bins(
            histograms, totals, order
        )

        if len(unsplit := np.flatnonzero((feature == LEAF) & totals.all(axis=1))):
            bounds = get_bounds(node_ids[unsplit])
            high, low = bounds[:, 0], -bounds[:, 1]
            selected = (
                np.arange(len(unsplit)),
                np.lexsort((order[unsplit], low == high))[:, 0],
            )
            low, high = low[selected], high[selected]
            feature[unsplit] = np.where(low < high, selected[1], LEAF)
            threshold[unsplit] = (low / 2 + high / 2).clip(low, np.nextafter(high, low))
            child_weights[unsplit], is_single_bin[unsplit] = totals[unsplit, None], True

        feature[~totals.all(axis=1)] = LEAF
        self.nodes["feature"][node_ids], self.nodes["share"][node_ids] = (
            feature,
            _positive_fraction(totals),
        )
        splits = np.flatnonzero(feature >= 0)
        self.nodes["threshold"][node_ids[splits]] = threshold[splits]
        has_open_child = self._add_children(
            node_ids[splits],
            child_weights[splits],
            is_single_bin[splits],
            max_subtree_weight,
        )
        self.parents = histograms[splits[has_open_child]]

    def _narrow(self) -> np.ndarray:
        return np.flatnonzero(
            self.nodes["maybe_one_cell"] & (self.nodes["feature"] == OPEN)
        )

    def _at(
        self, sample: BootstrapSample, node_ids: np.ndarray
    ) -> tuple[BootstrapSample, np.ndarray]:
        """Return the examples at the given nodes and each one's node position in ``node_ids``."""
        positions = np.full(len(self.nodes), -1)
        positions[node_ids] = np.arange(len(node_ids))
        subset = sample.keep(np.flatnonzero((positions >= 0).take(sample.at)))
        return subset, positions.take(subset.at)

    def _between_bins(
        self, histograms: np.ndarray, totals: np.ndarray, order: np.ndarray
    ) -> tuple:
        """Find each node's best split at a bin edge.

        Returns the feature, the threshold, the children's class weights, and whether each child
        occupies a single bin. Each node evaluates sqrt(n_features) candidate features, preferring
        those with multiple non-empty bins.
        """
        occupied = histograms[:, :, 0] + histograms[:, :, 1] > 0
        n_occupied = occupied.sum(axis=2)
        positions = np.arange(len(histograms))
        candidates = np.lexsort((order, n_occupied < 2))[
            :, : math.isqrt(len(self.cuts))
        ]
        by_class = histograms[
            positions[:, None], candidates, np.arange(2)[:, None, None]
        ]
        left = by_class.cumsum(axis=3, dtype=histograms.dtype).astype(float)
        impurity = _impurity(*left) + _impurity(
            *(totals.T[:, :, None, None].astype(float) - left)
        )
        best_candidate, split_bin = np.divmod(
            impurity.reshape(len(positions), -1).argmin(axis=1), left.shape[3]
        )
        feature = candidates[positions, best_candidate]
        left = left[:, positions, best_candidate, split_bin].T
        n_left_bins = occupied[positions, feature].cumsum(axis=1)[positions, split_bin]
        return (
            np.where(n_occupied[positions, feature] > 1, feature, LEAF),
            self.cuts[feature, split_bin],
            np.stack([left, totals - left], axis=1),
            np.stack(
                [n_left_bins, n_occupied[positions, feature] - n_left_bins], axis=1
            )
            == 1,
        )

    def _add_children(
        self,
        node_ids: np.ndarray,
        child_weights: np.ndarray,
        is_single_bin: np.ndarray,
        max_subtree_weight: int,
    ) -> np.ndarray:
        """Append two children per given node and return a mask of the nodes with an open child."""
        parents = self.nodes.take(node_ids)[:, None]
        children = np.zeros((len(node_ids), 2), _NODE)
        children["draw"], children["tree"] = (
            _splitmix64(parents["draw"], np.arange(2)),
            parents["tree"],
        )
        children["depth"], children["share"] = parents["depth"] + 1, _positive_fraction(
            child_weights
        )
        sizes = child_weights.sum(axis=2)
        can_split = child_weights.all(axis=2) & (children["depth"] < self.max_depth)
        children["feature"] = np.where(
            can_split, np.where(sizes > max_subtree_weight, OPEN, STEM), LEAF
        )
        children["maybe_one_cell"] = is_single_bin
        left_ids = self.nodes["child"][node_ids] = len(self.nodes) + 2 * np.arange(
            len(node_ids)
        )
        has_open_child = (children["feature"] == OPEN).any(axis=1)
        smaller = sizes.argmin(axis=1)
        self.counted, self.derived = (left_ids + smaller)[has_open_child], (
            left_ids + 1 - smaller
        )[has_open_child]
        # Append as bytes: NumPy copies bytes in bulk, but structured records field by field.
        self.nodes = np.append(self.nodes.view(np.uint8), children.view(np.uint8)).view(
            _NODE
        )
        return has_open_child


def _example_type(n_features: int) -> np.dtype:
    vector_fields = [("inputs", "<f8", (n_features,)), ("bins", "u1", (n_features,))]
    return np.dtype([("draw", "<u8"), *vector_fields, ("target", "u1")], align=True)


def _splitmix64(values: np.ndarray, salt: np.ndarray | int) -> np.ndarray:
    """Hash each (value, salt) pair to 64 bits with the SplitMix64 constants (Steele et al. 2014)."""
    mixed = (values.astype(np.uint64) + 1) * 0x9E3779B97F4A7C15 + np.asarray(
        salt
    ).astype(np.uint64)
    mixed = (mixed ^ mixed >> 30) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ mixed >> 27) * 0x94D049BB133111EB
    return mixed ^ mixed >> 31


def _positive_fraction(weights: np.ndarray) -> np.ndarray:
    """Return the fraction of class 1. A tree with an empty sample gets NaN and does not vote."""
    total = weights.sum(axis=-1)
    return np.divide(
        weights[..., 1], total, out=np.full(total.shape, np.nan), where=total > 0
    )


def _impurity(negatives: np.ndarray, positives: np.ndarray) -> np.ndarray:
    """Return a score proportional to weighted Gini impurity, or infinity for an empty child."""
    with np.errstate(invalid="ignore"):
        return np.fmin(negatives * positives / (negatives + positives), np.inf)
