"""Hard negative mining for contrastive training, using a shuffle with a secondary sort.

A hard negative scores almost as high against the anchor as a positive does. Negatives that score
too close are likely mislabelled, so each positive defines a *window* of scores below its own.

Each scored pair is encoded as a key that sorts by anchor, descending score and id. Spark partitions
the keys by anchor and sorts them, and an iterator scans them in order: each positive opens a
window, and each negative is assigned to every open window containing its score. Only the open
windows are held in memory.

Scores are computed in blocks, each pairing a bounded shard of candidates with a bounded batch of
anchors. Both sides are hash-partitioned, so frequent labels cause no skew. Each block emits only
its local top-k pairs. Pruning negatives this way requires the windows, so the positives are
shuffled first.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.frames import named
from tidemark.llm.vectors import clip_to_int64, to_matrices, select_valid_vectors
from tidemark.operators.joins import shuffle_partitions
from tidemark.sources.scratch import materialize

TRIPLES_SCHEMA = """
    anchor_id long, positive_id long, rank int, negative_id long, positive_score long,
    negative_score long"""

# Positives sort first on ties, because a window's upper bound can equal its positive's score.
POSITIVE, NEGATIVE = 0, 1

# Key layout: anchor serial number, anchor id, inverted score, pair kind, candidate id.
_KEY_FORMAT = ">qqQBQ"
_ANCHOR_BYTES = 16
_SIGN_BIT = 1 << 63
_SCORES_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class MiningConfig:
    """The number of top ``positives`` per anchor, ``negatives`` per positive, and window bounds."""

    positives: int = 5
    negatives: int = 10
    low_percent: int = 30
    high_percent: int = 90

    def __post_init__(self) -> None:
        if not 0 <= self.low_percent < self.high_percent <= 100:
            raise ValueError(
                "a window must lie within 0 to 100 percent of its positive's score"
            )

    def window(self, positive_score: int) -> tuple[int, int]:
        """Return the inclusive score range for negatives; empty if ``positive_score < 0``."""
        low = self.low_percent * positive_score
        high = self.high_percent * positive_score
        return -(-low // 100), high // 100


@dataclass(frozen=True)
class BlockSizes:
    """Candidates per shard and anchors per batch. These affect speed and memory, not the result."""

    shard: int = 65_536
    batch: int = 16_384
    min_shard: int = 2048


def mine_negatives(
    candidates: DataFrame,
    anchors: DataFrame,
    mining: MiningConfig = MiningConfig(),
    sizes: BlockSizes = BlockSizes(),
    vec_id: str = "vec_id",
    vector: str = "vector",
    label: str = "label",
) -> DataFrame:
    """Mine each anchor's triples (:data:`TRIPLES_SCHEMA`) using exact integer inner products.

    Positives share the anchor's label; negatives do not. Both are ranked by descending score, with
    ties broken by ascending id, and ranks start at 1. If fewer exist than requested, all are used.
    Anchors with no positives and windows with no negatives produce no rows.

    Rows with a null id, label, vector or vector component are excluded. Shorter vectors, including
    empty ones, are zero-padded, and scores are clipped to the int64 range. Duplicate rows count as
    separate candidates and anchors, but an anchor is never paired with a candidate of the same id.
    Other columns are ignored, and empty input returns no rows.
    """
    spark = candidates.sparkSession
    label_col = named(label).cast("string")
    candidates, n_candidates = select_valid_vectors(
        candidates, vec_id, vector, label=label_col
    )
    anchors, n_anchors = select_valid_vectors(anchors, vec_id, vector, label=label_col)
    n_batches = n_anchors // sizes.batch + 1
    target_shards = spark.sparkContext.defaultParallelism // n_batches
    n_shards = max(
        n_candidates // sizes.shard + 1,
        min(target_shards, n_candidates // sizes.min_shard),
    )

    def build_keys(anchor_df: DataFrame, select_keys: Callable) -> DataFrame:
        bucket_sql = "pmod(xxhash64(serial), {}) AS {}"
        replicate_sql = "explode(sequence(0L, {} - 1)) AS {}"
        shards = candidates.selectExpr(
            "*",
            bucket_sql.format(n_shards, "shard"),
            replicate_sql.format(n_batches, "batch"),
        )
        batches = anchor_df.selectExpr(
            "*",
            replicate_sql.format(n_shards, "shard"),
            bucket_sql.format(n_batches, "batch"),
        )

        def score_block(shard: pa.Table, batch: pa.Table) -> pa.Table:
            keys = [
                key
                for scored in _score_anchors(shard, batch)
                for key in select_keys(scored, mining)
            ]
            return pa.table({"key": pa.array(keys, pa.binary())})

        blocks = shards.groupBy("shard", "batch").cogroup(
            batches.groupBy("shard", "batch")
        )
        return blocks.applyInArrow(score_block, "key binary")

    top_rdd = _partition_and_sort(build_keys(anchors, _positive_keys)).mapPartitions(
        partial(_top_positives, mining)
    )
    positives = materialize(
        spark.createDataFrame(top_rdd, "key binary, serial long, score long")
    )
    windows = positives.groupBy("serial").agg(
        F.collect_set("score").alias("positive_scores")
    )
    pairs = build_keys(anchors.join(windows, "serial"), _negative_keys).union(
        positives.select("key")
    )
    return spark.createDataFrame(
        _partition_and_sort(pairs).mapPartitions(partial(sweep, mining)), TRIPLES_SCHEMA
    )


def pack_key(
    serial: int, anchor_id: int, score: int, kind: int, candidate_id: int
) -> bytes:
    """Encode a binary key that groups pairs by anchor and sorts by descending score, kind, id."""
    return struct.pack(
        _KEY_FORMAT,
        serial,
        anchor_id,
        ~score + _SIGN_BIT,
        kind,
        candidate_id + _SIGN_BIT,
    )


def unpack_key(key: bytes) -> tuple[int, int, int, int, int]:
    """Decode a key produced by :func:`pack_key`."""
    serial, anchor_id, encoded_score, kind, encoded_id = struct.unpack(_KEY_FORMAT, key)
    return serial, anchor_id, ~(encoded_score - _SIGN_BIT), kind, encoded_id - _SIGN_BIT


@dataclass
class _Window:
    positive_id: int
    score: int
    low: int
    high: int
    taken: int = 0


def sweep(mining: MiningConfig, keys: Iterable[bytes]) -> Iterator[tuple]:
    """Scan a sorted stream of keys and yield each triple as soon as its negative is read."""
    for _, anchor_keys in groupby(keys, _anchor_prefix):
        windows: list[_Window] = []
        for _, anchor_id, score, kind, candidate_id in map(unpack_key, anchor_keys):
            if kind == POSITIVE:
                windows.append(_Window(candidate_id, score, *mining.window(score)))
                continue
            windows = [
                w for w in windows if w.low <= score and w.taken < mining.negatives
            ]
            for window in windows:
                if score <= window.high:
                    window.taken += 1
                    yield anchor_id, window.positive_id, window.taken, candidate_id, window.score, score


def _top_positives(mining: MiningConfig, keys: Iterable[bytes]) -> Iterator[tuple]:
    for _, anchor_keys in groupby(keys, _anchor_prefix):
        for key in islice(anchor_keys, mining.positives):
            serial, _, score, _, _ = unpack_key(key)
            yield key, serial, score


def _anchor_prefix(key: bytes) -> bytes:
    return key[:_ANCHOR_BYTES]


def _partition_and_sort(keys: DataFrame) -> RDD:
    """Partition the keys by anchor and sort within each partition, spilling to disk as needed."""
    pair_rdd = keys.rdd.map(lambda row: (bytes(row.key), None))
    return pair_rdd.repartitionAndSortWithinPartitions(
        shuffle_partitions(keys.sparkSession),
        lambda key: zlib.crc32(_anchor_prefix(key)),
    ).keys()


@dataclass(frozen=True)
class _AnchorScores:
    """One anchor's scores against a shard's candidates, ordered by candidate id."""

    anchor: dict
    ids: np.ndarray
    scores: np.ndarray
    alike: np.ndarray

    def first(self, mask: np.ndarray, n: int) -> np.ndarray:
        """Return the indices of the top ``n`` candidates in ``mask``, excluding the anchor's id."""
        indices = np.flatnonzero(mask)
        indices = indices[self.ids[indices] != self.anchor["id"]]
        if len(indices) > n:
            indices = indices[
                self.scores[indices] >= np.partition(self.scores[indices], -n)[-n]
            ]
        return indices[np.argsort(~self.scores[indices], kind="stable")[:n]]

    def keys(self, indices: np.ndarray, kind: int) -> Iterator[bytes]:
        """Yield a sort key pairing the anchor with each candidate in ``indices``."""
        for score, candidate_id in zip(
            self.scores[indices].tolist(), self.ids[indices].tolist()
        ):
            yield pack_key(
                self.anchor["serial"], self.anchor["id"], score, kind, candidate_id
            )


def _score_anchors(shard: pa.Table, batch: pa.Table) -> Iterator[_AnchorScores]:
    shard = shard.sort_by("id")
    ids, (candidate_vectors, anchor_vectors) = shard["id"].to_numpy(), to_matrices(
        shard, batch
    )
    labels = pa.concat_arrays(
        [table["label"].combine_chunks() for table in (shard, batch)]
    )
    candidate_labels, anchor_labels = np.split(
        labels.dictionary_encode().indices.to_numpy(), [len(shard)]
    )
    anchors = batch.drop_columns("vector").to_pylist()
    chunk_size = max(_SCORES_PER_BATCH // max(len(shard), 1), 1)
    for start in range(0, len(anchors), chunk_size):
        chunk = slice(start, start + chunk_size)
        score_matrix = clip_to_int64(anchor_vectors[chunk] @ candidate_vectors.T)
        for anchor, scores, label in zip(
            anchors[chunk], score_matrix, anchor_labels[chunk]
        ):
            yield _AnchorScores(anchor, ids, scores, candidate_labels == label)


def _positive_keys(scored: _AnchorScores, mining: MiningConfig) -> Iterator[bytes]:
    return scored.keys(scored.first(scored.alike, mining.positives), POSITIVE)


def _negative_keys(scored: _AnchorScores, mining: MiningConfig) -> Iterator[bytes]:
    scores, is_negative = scored.scores, ~scored.alike
    top_indices = [
        scored.first(is_negative & (scores >= low) & (scores <= high), mining.negatives)
        for low, high in map(mining.window, scored.anchor["positive_scores"])
    ]
    return scored.keys(np.unique(np.concatenate(top_indices)), NEGATIVE)
