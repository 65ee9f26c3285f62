"""K^2-treap over a sparse grid, with K = 2 (Brisaboa, de Bernardo, Konow and Navarro 2014).

The structure is a quadtree with the max-heap property. Each cell stores its maximum point and passes
the remaining points to its four quadrants, so there is one node per point and none for empty cells.
Nodes are stored in level order. Each has a four-bit mask of non-empty quadrants, a value
delta-encoded against its parent's, and its point's coordinates relative to the cell. There are no
pointers: a node's children are located by counting the set bits in all preceding masks.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

_NODE = np.dtype(
    [("quarters", "u1"), ("drop", "<i4"), ("row", "<i4"), ("column", "<i4")]
)
_INDEX_BITS = 32
# Each iteration expands the best half of a query's pending ranges, and at least this many.
_MIN_EXPANDED_RANGES = 16


@dataclass(frozen=True)
class Treap:
    """K^2-treap over a grid with side length ``2 ** height`` and maximum value ``top``."""

    height: int
    top: int
    quarters: np.ndarray
    drop: np.ndarray
    row: np.ndarray
    column: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray, columns: np.ndarray, values: np.ndarray) -> Treap:
        """Build a treap from one or more distinct points with values in ``[0, 2 ** 31)``."""
        height = int(max(rows.max(), columns.max())).bit_length()
        top = int(values.max())
        morton_codes = _spread_bits(rows, height) << 1 | _spread_bits(columns, height)
        order = np.argsort(morton_codes)
        morton_codes = morton_codes[order]
        priorities = values[order] << _INDEX_BITS | order
        levels = []
        parent_cells = None
        parent_values = None
        for shift in range(height, -1, -1):
            if not len(morton_codes):
                break
            cells = morton_codes >> 2 * shift
            starts = np.append(0, np.flatnonzero(cells[1:] != cells[:-1]) + 1)
            max_priorities = np.maximum.reduceat(priorities, starts)
            cells = cells[starts]
            points = max_priorities & (1 << _INDEX_BITS) - 1
            level = np.zeros(len(cells), _NODE)
            offset_mask = (1 << shift) - 1
            level["row"], level["column"] = (
                rows[points] & offset_mask,
                columns[points] & offset_mask,
            )
            if levels:
                parents = np.searchsorted(parent_cells, cells >> 2)
                level["drop"] = parent_values[parents] - values[points]
                levels[-1]["quarters"] = np.bincount(
                    parents, 1 << (cells & 3), len(parent_cells)
                )
            levels.append(level)
            parent_cells = cells
            parent_values = values[points]
            remaining = priorities != np.repeat(
                max_priorities, np.diff(starts, append=len(morton_codes))
            )
            morton_codes = morton_codes[remaining]
            priorities = priorities[remaining]
        return cls._of_nodes(height, top, np.concatenate(levels))

    @classmethod
    def unpack(cls, height: int, top: int, n_nodes: int, nodes: bytes) -> Treap:
        """Deserialize a treap from the output of :meth:`pack`."""
        byte_planes = np.frombuffer(
            pa.decompress(nodes, n_nodes * _NODE.itemsize, "zstd"), np.uint8
        )
        return cls._of_nodes(
            height, top, byte_planes.reshape(-1, n_nodes).T.ravel().view(_NODE)
        )

    @classmethod
    def _of_nodes(cls, height: int, top: int, nodes: np.ndarray) -> Treap:
        return cls(
            height, top, *(np.ascontiguousarray(nodes[name]) for name in _NODE.names)
        )

    def pack(self) -> dict:
        """Serialize the treap, byte-shuffling the nodes before compression as most bytes are zero."""
        nodes = np.rec.fromarrays([getattr(self, name) for name in _NODE.names], _NODE)
        byte_planes = np.frombuffer(nodes, np.uint8).reshape(len(nodes), -1).T.tobytes()
        compressed = pa.compress(byte_planes, "zstd", asbytes=True)
        return {
            "height": self.height,
            "top": self.top,
            "n_nodes": len(nodes),
            "nodes": compressed,
        }

    @cached_property
    def first_child(self) -> np.ndarray:
        """The index of each node's first child. Only meaningful for non-leaf nodes."""
        n_children = np.bitwise_count(self.quarters)
        return np.cumsum(n_children, dtype=np.int64) - n_children + 1


class TopKSearch:
    """Batched best-first search for the columns with the largest weighted sums over a query's rows.

    Within a *range* of columns, each query row maps to one cell, tracked by a *path*. Expanding a
    range adds each cell's point to the partial sums if it lies in the path's row, then advances all
    paths into the two halves of the range. The cell maxima plus the largest partial sum give an
    upper bound on the sums in each half. The search stops when all bounds are below the k-th sum.
    """

    def __init__(
        self, treap: Treap, queries: np.ndarray, rows: np.ndarray, weights: np.ndarray
    ) -> None:
        """``queries`` and ``weights`` hold the query index and weight of each entry in ``rows``."""
        self.treap = treap
        self.queries = queries
        self.rows = rows
        self.weights = weights
        self.cells_opened = 0

    def sums(self, columns: range, top_sums: np.ndarray) -> np.ndarray:
        """Return the weighted sum for each query and column, or 0 if it cannot be in the top k.

        ``top_sums`` has one row per query, holding its k largest sums so far or zeros.
        """
        sums = np.zeros((len(top_sums), len(columns)), np.int64)
        n_rows = len(self.rows)
        thresholds = np.maximum(top_sums.min(axis=1), 1)
        zeros = np.zeros(len(top_sums), np.int64)
        # Range fields: query index, first column, log2 of the width, upper bound.
        ranges = np.stack(
            [np.arange(len(top_sums)), zeros, zeros + self.treap.height, thresholds]
        )
        # Path fields: range index, index into self.rows, node index, node value.
        roots = np.zeros(n_rows, np.int64)
        paths = np.stack(
            [self.queries, np.arange(n_rows), roots, roots + self.treap.top]
        )
        while ranges.size:
            is_candidate = ranges[3] >= thresholds[ranges[0]]
            selected = is_candidate & _best_half_mask(ranges[0], ranges[3])
            frontier = [_filter_ranges(ranges, paths, is_candidate & ~selected)]
            for child_ranges, child_paths in self._open(
                *_filter_ranges(ranges, paths, selected), sums, columns
            ):
                is_candidate = child_ranges[3] >= thresholds[child_ranges[0]]
                has_paths = np.bincount(child_paths[0], minlength=len(is_candidate)) > 0
                updated = np.unique(child_ranges[0, is_candidate & ~has_paths])
                thresholds[updated] = np.maximum(
                    merge_top_k(top_sums[updated], sums[updated]).min(axis=1), 1
                )
                frontier.append(
                    _filter_ranges(child_ranges, child_paths, is_candidate & has_paths)
                )
            ranges, paths = _concat_parts(frontier)
        return np.where(sums >= thresholds[:, None], sums, 0)

    def _open(
        self, ranges: np.ndarray, paths: np.ndarray, sums: np.ndarray, columns: range
    ) -> list[tuple]:
        """Add matching points to ``sums`` and return the left and right subranges with their paths."""
        (
            treap,
            (query, first_column, log_width, _),
            (range_idx, row_idx, node, value),
        ) = (self.treap, ranges, paths)
        self.cells_opened += len(node)
        row = self.rows[row_idx]
        shift = log_width[range_idx]
        matches = np.flatnonzero(treap.row[node] == row & (1 << shift) - 1)
        column = (
            first_column[range_idx[matches]]
            + treap.column[node[matches]]
            - columns.start
        )
        in_range = (column >= 0) & (column < len(columns))
        matches, flat_idx = (
            matches[in_range],
            query[range_idx[matches[in_range]]] * len(columns) + column[in_range],
        )
        np.add.at(
            sums.ravel(), flat_idx, self.weights[row_idx[matches]] * value[matches]
        )

        row_bit = (row << 1) >> shift & 1
        quadrants = treap.quarters[node]
        child = treap.first_child[node] + row_bit * np.bitwise_count(quadrants & 3)
        child_bits = quadrants >> 2 * row_bit
        child_log_width = np.maximum(log_width - 1, 0)
        halves = []
        for side in (0, 1):
            active = np.flatnonzero(child_bits & 1 << side)
            nodes = child[active] + (child_bits[active] & side)
            child_paths = np.stack(
                [
                    range_idx[active],
                    row_idx[active],
                    nodes,
                    value[active] - treap.drop[nodes],
                ]
            )
            start = first_column + side * (1 << log_width >> 1)
            bound = _max_partial_sums(
                sums, query, start - columns.start, 1 << child_log_width
            )
            np.add.at(
                bound, child_paths[0], self.weights[child_paths[1]] * child_paths[3]
            )
            halves.append(
                (np.stack([query, start, child_log_width, bound]), child_paths)
            )
        return halves


def merge_top_k(top_sums: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Return each row's k largest values from both arrays, unsorted, with k the width of ``top_sums``."""
    return np.partition(np.hstack([top_sums, sums]), sums.shape[1], axis=1)[
        :, sums.shape[1] :
    ]


def _spread_bits(values: np.ndarray, n_bits: int) -> np.ndarray:
    """Insert a zero before each bit of the values, for Morton (Z-order) encoding."""
    domain = np.arange(values.max() + 1)
    lookup_table = sum(
        ((domain >> bit & 1) << 2 * bit for bit in range(n_bits)), domain * 0
    )
    return lookup_table[values]


def _best_half_mask(queries: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    order = np.lexsort((-bounds, queries))
    sizes = np.bincount(queries)
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(order)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return ranks < np.maximum(sizes // 2, _MIN_EXPANDED_RANGES)[queries]


def _max_partial_sums(
    sums: np.ndarray, query: np.ndarray, start: np.ndarray, width: np.ndarray
) -> np.ndarray:
    """Return the largest partial sum in each disjoint range, or the int64 minimum if out of bounds."""
    n_columns = sums.shape[1]
    max_sums = np.full(len(query), np.iinfo(np.int64).min)
    endpoints = (
        np.stack([start, start + width], axis=1).clip(0, n_columns)
        + query[:, None] * n_columns
    )
    non_empty = np.flatnonzero(endpoints[:, 0] < endpoints[:, 1])
    non_empty = non_empty[np.argsort(endpoints[non_empty, 0])]
    offsets = endpoints[non_empty].ravel()
    max_sums[non_empty] = np.maximum.reduceat(
        sums.ravel(), offsets[offsets < sums.size]
    )[::2]
    return max_sums


def _filter_ranges(
    ranges: np.ndarray, paths: np.ndarray, keep_mask: np.ndarray
) -> tuple:
    filtered_paths = paths.compress(keep_mask[paths[0]], axis=1)
    filtered_paths[0] = (np.cumsum(keep_mask) - 1)[filtered_paths[0]]
    return ranges.compress(keep_mask, axis=1), filtered_paths


def _concat_parts(parts: list[tuple]) -> tuple:
    range_offset = 0
    for ranges, paths in parts:
        paths[0] += range_offset
        range_offset += ranges.shape[1]
    return tuple(np.hstack(arrays) for arrays in zip(*parts))
