"""Exact top-k search by inner product, with block-max pruning (Mallia et al. 2024).

Vectors are ordered so that similar ones are adjacent, then split into small blocks. Each block
stores a forward index (its vectors) and the minimum and maximum of each component, which give an
upper bound on its scores for any query. A query scores blocks in descending order of upper bound
and stops at the first block whose bound is below its k-th best score.

The same pruning is applied to shards. Spark partitions the corpus into shards and the queries into
batches, both size-bounded and grouped by similarity. In the first pass, each query searches only
its most promising shard to get a k-th score threshold. In the second pass, it searches only the
shards whose upper bounds reach that threshold. A shard is sent only to the batches that need it.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tidemark.llm.vectors import (
    INT64_INFO,
    clip_to_int64,
    to_matrices,
    select_valid_vectors,
)
from tidemark.operators.joins import Lookup, shuffle_partitions
from tidemark.operators.ordering import number_rows
from tidemark.sources.scratch import materialize

_ASKING = "serial long, id long, vector array<long>, floor long, batch long, shard long"
_CORNER = "shard long, vector array<long>"
_HITS = "serial long, query_id long, vec_id long, score long"
# Vectors are ordered by nearest landmark. These cap the landmark count and the components compared.
_LANDMARKS, _LANDMARK_COMPONENTS = 1024, 256
_SHARDS_AT_ONCE = 256
_QUERIES_AT_ONCE = 1024


@dataclass(frozen=True)
class SearchLayout:
    """Block, shard and batch sizes in vectors. They affect speed and memory, never the result."""

    block: int = 16
    shard: int = 32_768
    batch: int = 16_384
    min_shard: int = 2048


def search(
    corpus: DataFrame,
    queries: DataFrame,
    k: int,
    layout: SearchLayout = SearchLayout(),
    vec_id: str = "vec_id",
    vector: str = "vector",
    skip_own_id: bool = True,
) -> DataFrame:
    """Return each query's top ``k`` integer vectors as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Ranks start at 1, and the smaller id ranks first on ties. If there are fewer than ``k``
    candidates, all are returned. Rows with a null id, vector or component are skipped. Shorter
    vectors, including empty ones, are zero-padded. Neither candidates nor queries are deduplicated.
    Scores are clipped to the int64 range. Other columns are ignored, and empty input gives empty
    output.
    """
    corpus, n_vectors = select_valid_vectors(corpus, vec_id, vector)
    queries, n_queries = select_valid_vectors(queries, vec_id, vector)
    n_batches = n_queries // layout.batch + 1
    cores_per_batch = corpus.sparkSession.sparkContext.defaultParallelism // n_batches
    n_shards = max(
        n_vectors // layout.shard + 1,
        min(cores_per_batch, n_vectors // layout.min_shard),
    )
    landmarks = _sample_landmarks(corpus, n_vectors)
    corpus = materialize(_assign_partitions(corpus, landmarks, "shard", n_shards))
    queries = materialize(_assign_partitions(queries, landmarks, "batch", n_batches))
    boxes_df = materialize(corpus.groupBy("shard").applyInArrow(_extremes, _CORNER))

    def search_cell(batch: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_cell(batch, shard, k, layout.block, skip_own_id)

    def run_pass(pass_queries: DataFrame, is_first: bool) -> DataFrame:
        routed_df = materialize(
            route(pass_queries, boxes_df, n_shards, n_batches, is_first)
        )
        cells_df = routed_df.selectExpr("shard AS shard", "batch AS batch").distinct()
        candidates_df = Lookup.of(cells_df, ["shard"]).onto_even(corpus, "inner")
        return (
            _group_by_cell(routed_df)
            .cogroup(_group_by_cell(candidates_df))
            .applyInArrow(search_cell, _HITS)
        )

    top_k_df = _keep_top_k(
        run_pass(queries.withColumn("floor", F.lit(INT64_INFO.min)), is_first=True), k
    )
    if n_shards > 1:
        top_k_df = materialize(top_k_df)
        thresholds_df = top_k_df.where(F.col("rank") == k).selectExpr(
            "serial", "score AS floor"
        )
        threshold = F.coalesce("floor", F.lit(INT64_INFO.min))
        second_pass_df = run_pass(
            queries.join(thresholds_df, "serial", "left").withColumn(
                "floor", threshold
            ),
            False,
        )
        top_k_df = _keep_top_k(second_pass_df.unionByName(top_k_df.drop("rank")), k)
    return top_k_df.select("query_id", "rank", "vec_id", "score")


def route(
    queries: DataFrame,
    boxes_df: DataFrame,
    n_shards: int,
    n_batches: int,
    is_first: bool,
) -> DataFrame:
    """Pair each query with every ``shard`` it must search in the first or second pass.

    Each batch is compared with the bounding boxes of a size-limited group of shards at a time. The
    first pass selects one shard from each group for every query.
    """

    def select_shards(batch: pa.Table, boxes: pa.Table) -> pa.Table:
        boxes = boxes.sort_by("shard")
        query_vectors, corners = to_matrices(batch, boxes)
        high, low = (
            ufunc(corners[::2], corners[1::2]) for ufunc in (np.maximum, np.minimum)
        )
        selected = (
            _score_upper_bounds(query_vectors, high, low)
            >= batch["floor"].to_numpy()[:, None]
        )
        if selected.size:
            midpoint_scores = (
                clip_to_int64(query_vectors @ high.T) // 2
                + clip_to_int64(query_vectors @ low.T) // 2
            )
            selected &= (
                np.arange(len(high)) == midpoint_scores.argmax(axis=1)[:, None]
            ) == is_first
        query_idx, box_idx = np.nonzero(selected)
        rows = batch.select(["serial", "id", "vector", "floor", "batch"]).take(
            query_idx
        )
        return rows.append_column("shard", boxes["shard"].take(2 * box_idx))

    explode_template = "explode(sequence(0L, {})) AS {}"
    batches_df = queries.selectExpr(
        "*", explode_template.format((n_shards - 1) // _SHARDS_AT_ONCE, "group")
    )
    groups_df = boxes_df.selectExpr(
        "*",
        f"shard DIV {_SHARDS_AT_ONCE} AS group",
        explode_template.format(n_batches - 1, "batch"),
    )
    cogrouped = batches_df.groupBy("batch", "group").cogroup(
        groups_df.groupBy("batch", "group")
    )
    return cogrouped.applyInArrow(select_shards, _ASKING)


class BlockIndex:
    """Block-max index over one shard's vectors, with a bounding box for each block."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, block: int) -> None:
        order = _order_by_kd_tree(vectors, np.arange(len(ids)), block)
        # Pad the last block by repeating its last vector, which does not change its bounding box.
        slots = np.arange(-(-len(ids) // block) * block).reshape(-1, block)
        rows = order[np.minimum(slots, len(ids) - 1)]
        self._filled = slots < len(ids)
        self._ids = ids[rows]
        self._forward = vectors[rows]
        self._extremes = self._forward.max(axis=1), self._forward.min(axis=1)
        self.blocks_scored = 0

    def top(
        self,
        queries: np.ndarray,
        k: int,
        thresholds: np.ndarray,
        excluded_ids: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return each query's top ``k`` hits that score at or above its threshold.

        The result has three rows: query index, vector id and score. In each iteration, every query
        selects its next few blocks. Each block is scored against all the queries that selected it
        in a single matrix multiplication.
        """
        bounds = _score_upper_bounds(queries, *self._extremes).T
        kth_scores = thresholds.copy()
        block_ranks = np.argsort(np.argsort(~bounds, axis=0), axis=0)
        hits = np.empty((3, 0), np.int64)
        offset = 0
        step = k
        # A block whose bound equals the k-th score may still contain a tie with a smaller id.
        while (
            selected := (block_ranks >= offset)
            & (block_ranks < offset + step)
            & (bounds >= kth_scores)
        ).any():
            candidates = [hits]
            for block in np.flatnonzero(selected.any(axis=1)):
                query_idx = np.flatnonzero(selected[block])
                scores = clip_to_int64(queries[query_idx] @ self._forward[block].T)
                row, slot = np.nonzero(
                    (scores >= kth_scores[query_idx, None]) & self._filled[block]
                )
                candidates.append(
                    np.stack(
                        [query_idx[row], self._ids[block, slot], scores[row, slot]]
                    )
                )
            hits = np.hstack(candidates)
            hits = (
                hits
                if excluded_ids is None
                else hits[:, hits[1] != excluded_ids[hits[0]]]
            )
            hits = hits[:, np.lexsort((hits[1], ~hits[2], hits[0]))]
            ranks = np.arange(hits.shape[1]) - np.searchsorted(hits[0], hits[0]) + 1
            kth_scores[hits[0, ranks == k]] = hits[2, ranks == k]
            hits = hits[:, ranks <= k]
            offset = offset + step
            step = 4 * step
            self.blocks_scored += np.count_nonzero(selected)
        return hits


def _score_upper_bounds(
    queries: np.ndarray, high: np.ndarray, low: np.ndarray
) -> np.ndarray:
    """Return the maximum possible score for each query and bounding box."""
    return clip_to_int64(
        np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    )


def _sample_landmarks(corpus: DataFrame, n_vectors: int) -> pa.Table:
    """Return a bounded sample of vectors, ordered by similarity. It only affects partitioning."""
    sample = corpus.sample(min(_LANDMARKS / max(n_vectors, 1), 1.0), seed=0).limit(
        _LANDMARKS
    )
    sample = sample.select(
        F.slice("vector", 1, _LANDMARK_COMPONENTS).alias("vector")
    ).toArrow()
    vectors, _ = to_matrices(sample, sample[:0])
    return sample.take(_order_by_kd_tree(vectors, np.arange(len(sample)), 1))


def _assign_partitions(
    df: DataFrame, landmarks: pa.Table, output_col: str, n_partitions: int
) -> DataFrame:
    """Add a partition id column. Partitions are evenly sized, even with duplicate vectors."""
    if n_partitions == 1 or not len(landmarks):
        return df.withColumn(output_col, F.pmod(F.xxhash64("serial"), n_partitions))

    @F.arrow_udf("long")
    def nearest_landmark_udf(vectors: pa.Array) -> pa.Array:
        matrices = to_matrices(pa.table({"vector": vectors}), landmarks)
        points, landmark_points = (matrix.astype(float) for matrix in matrices)
        return pa.array(
            (
                np.square(landmark_points).sum(axis=1) - 2 * points @ landmark_points.T
            ).argmin(axis=1)
        )

    assigned_df = materialize(
        df.withColumn(
            "near", nearest_landmark_udf(F.slice("vector", 1, _LANDMARK_COMPONENTS))
        )
    )
    partition_expr = f"(row_no - 1) * {n_partitions} DIV group_size AS {output_col}"
    return number_rows(assigned_df, [], ["near", "serial"]).selectExpr(
        *df.columns, partition_expr
    )


def _group_by_cell(df: DataFrame) -> GroupedData:
    """Group by shard and batch, fixing the partition count so AQE cannot coalesce CPU-heavy tasks."""
    partitioned_df = df.repartition(
        shuffle_partitions(df.sparkSession), "shard", "batch"
    )
    return partitioned_df.groupBy("shard", "batch")


def _extremes(shard: pa.Table) -> pa.Table:
    """Return the shard's bounding box as two rows: the component-wise maximum and minimum."""
    vectors = clip_to_int64(to_matrices(shard, shard[:0])[0])
    corners = pa.array([vectors.max(axis=0), vectors.min(axis=0)])
    return pa.table({"shard": pa.repeat(shard["shard"][0], 2), "vector": corners})


def _keep_top_k(hits_df: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("serial").orderBy(F.desc("score"), "vec_id")
    )
    return hits_df.withColumn("rank", rank).where(F.col("rank") <= k)


def _search_cell(
    batch: pa.Table, shard: pa.Table, k: int, block: int, skip_own_id: bool
) -> pa.Table:
    queries, vectors = to_matrices(batch, shard)
    index = BlockIndex(shard["id"].to_numpy(), vectors, block)
    results = []
    serials, query_ids, thresholds = (
        batch[name].to_numpy() for name in ("serial", "id", "floor")
    )
    for start in range(0, len(batch), _QUERIES_AT_ONCE):
        chunk = slice(start, start + _QUERIES_AT_ONCE)
        query_idx, *hits = index.top(
            queries[chunk],
            k,
            thresholds[chunk],
            query_ids[chunk] if skip_own_id else None,
        )
        results.append(
            np.stack([serials[chunk][query_idx], query_ids[chunk][query_idx], *hits])
        )
    return pa.table(list(np.hstack(results)), ["serial", "query_id", "vec_id", "score"])


def _order_by_kd_tree(vectors: np.ndarray, rows: np.ndarray, block: int) -> np.ndarray:
    """Order rows by recursively splitting on the highest-variance component to tighten block bounds."""
    if len(rows) <= block:
        return rows
    split_dim = vectors[rows].astype(float).var(axis=0).argmax()
    middle = math.ceil(len(rows) / block) // 2 * block
    halves = np.split(rows[np.argsort(vectors[rows, split_dim])], [middle])
    return np.concatenate([_order_by_kd_tree(vectors, half, block) for half in halves])
