"""Near-duplicate detection using SimHash fingerprints and pivot distance tables.

Each row of the pivot table holds one fingerprint's Hamming distances to a fixed set of reference
fingerprints. By the triangle inequality, the largest element-wise difference between two rows is a
lower bound on the distance between their fingerprints, so a pair is pruned if that bound exceeds
the threshold. The remaining candidates are verified by exact Hamming distance. The filter has no
false negatives.

Spark buckets candidates using the pigeonhole principle (Manku et al. 2007): two fingerprints that
differ in at most ``k`` bits differ in at most ``k`` bit blocks. Identical fingerprints are
deduplicated first. Skewed buckets are split into tiles of bounded size, and comparisons within a
skewed bucket's largest connected component are skipped.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.frames import (
    restore_columns,
    limit_arrow_batch_size,
    named,
    set_aside,
)
from tidemark.llm.words import Words, reduce_segments, iter_text_slices, encode_utf8
from tidemark.operators.joins import Lookup
from tidemark.sources.scratch import materialize, materialize_with_metrics

FINGERPRINT_BITS = 64
SEED = 42

_MEAN_BUCKET_ROWS = 16
_MAX_KEY_BLOCKS = 4


@dataclass(frozen=True)
class SimHashConfig:
    """Near-duplicate settings. Only ``shingle_words`` and ``max_distance`` affect the result."""

    shingle_words: int = 4
    max_distance: int = 4
    n_pivots: int = 32
    tile_rows: int = 1024
    """Approximate number of fingerprints from one bucket that a task compares at a time."""


def fingerprint(text_col: Column | str, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash of the full text as a long.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles,
    including duplicates. ASCII letters are lowercased first. Text shorter than ``shingle_words``
    forms a single shingle. Null text or text with no words has a fingerprint of zero.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        word_chunks = (
            Words.of(texts[chunk], lower=True) for chunk in iter_text_slices(texts)
        )
        return pa.array(
            np.concatenate(
                [_compute_fingerprints(words, shingle_words) for words in word_chunks]
            )
        )

    return simhash(encode_utf8(text_col))


def find_near_duplicate_groups(
    docs: DataFrame,
    settings: SimHashConfig = SimHashConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's minimum id).

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits. Null and
    empty texts have a fingerprint of zero and are matched like any others. Duplicate rows are
    preserved. The minimum ignores null ids, so ``component_id`` is null only if every id in the
    group is null. Other columns are ignored, and empty input gives empty output.
    """
    limit_arrow_batch_size(docs.sparkSession)
    fingerprint_col = fingerprint(named(text_col), settings.shingle_words).alias(
        "fingerprint"
    )
    members = materialize(docs.select(named(id_col).alias("own"), fingerprint_col))
    return _with_group_leaders(members, settings).toDF(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: SimHashConfig = SimHashConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the minimum id in each group from :func:`find_near_duplicate_groups`.

    Exactly one row per group is kept, even with duplicate rows, duplicate ids or null ids.
    """
    limit_arrow_batch_size(docs.sparkSession)
    row_key = F.struct(
        F.isnull(named(id_col)), named(id_col), F.xxhash64(named(text_col))
    )
    fingerprint_col = fingerprint(named(text_col), settings.shingle_words).alias(
        "fingerprint"
    )
    members = _with_group_leaders(
        materialize(docs.select(row_key.alias("own"), fingerprint_col)), settings
    )
    key_counts = members.groupBy("own", F.expr("own = leader AS leads")).count()
    duplicate_lookup = Lookup.of(key_counts.where("NOT leads OR count > 1"), ["own"])
    flagged = duplicate_lookup.onto_even(set_aside(docs, own=row_key))
    deduplicated = flagged.where("leads IS NULL")
    if not duplicate_lookup.table.where("leads").isEmpty():
        deduplicated = deduplicated.union(
            flagged.where("leads").dropDuplicates(["own"])
        )
    return restore_columns(deduplicated)


def build_hamming_edges(
    fingerprints: DataFrame, n_fingerprints: int, settings: SimHashConfig
) -> DataFrame:
    """Build edges (``a``, ``b``) whose connected components are the near-duplicate groups.

    The input holds ``n_fingerprints`` distinct fingerprints. Skewed buckets are salted and matched
    within each sub-bucket first. :func:`assign_cross_component_tiles` then covers the pairs that
    are still in different components.
    """
    masks = _key_masks(n_fingerprints, settings.max_distance)
    bucket_keys = [
        F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(mask))
        for i, mask in enumerate(masks)
    ]
    bucketed = fingerprints.select(
        F.explode(F.array(*bucket_keys)).alias("bucket"), "fingerprint"
    )
    part_counts = bucketed.groupBy("bucket").agg(
        F.ceil(F.count("*") / settings.tile_rows).alias("parts")
    )
    skewed_buckets = Lookup.of(part_counts.where("parts > 1"), ["bucket"])
    if skewed_buckets.is_empty:
        return _find_verified_edges(
            bucketed.withColumnRenamed("bucket", "tile"), settings
        )
    with_part_counts = skewed_buckets.onto(bucketed)
    tile_expr = "xxhash64(bucket, pmod(xxhash64(bucket, fingerprint), coalesce(parts, 1))) AS tile"
    roots = connected_components(
        _find_verified_edges(
            with_part_counts.selectExpr(tile_expr, "fingerprint"), settings
        )
    )
    members = with_part_counts.where("parts > 1").join(
        roots, F.expr("fingerprint = node"), "left"
    )
    members = members.selectExpr(
        "bucket", "fingerprint", "coalesce(root, fingerprint) AS root"
    )
    tiles = assign_cross_component_tiles(materialize(members), settings.tile_rows)
    return _find_verified_edges(tiles, settings).union(roots)


def assign_cross_component_tiles(members: DataFrame, tile_rows: int) -> DataFrame:
    """Assign a shared ``tile`` to any two fingerprints in a ``bucket`` that differ in ``root``.

    A bucket's largest component (``core``) is already connected, so its members only need comparing
    with the rows outside it. The cost is therefore the bucket size times the number of non-core
    rows, which is small when the bucket consists mostly of near-duplicates.
    """

    def count_parts(n_rows: Column) -> Column:
        return F.ceil(2 * n_rows / tile_rows)

    bucket_stats = (
        members.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "root"))["root"].alias("core"),
            count_parts(F.max("count")).alias("core_parts"),
            count_parts(F.sum("count") - F.max("count")).alias("stray_parts"),
        )
    )
    # Non-core parts are numbered first, and each is paired with every other part to form a tile.
    part_expr = """if(root = core,
        stray_parts + pmod(xxhash64(fingerprint), core_parts),
        pmod(xxhash64(fingerprint), stray_parts))"""
    partners_expr = "sequence(0L, stray_parts + if(root = core, 0, core_parts) - 1)"
    return (
        Lookup.of(bucket_stats.where("stray_parts > 0"), ["bucket"])
        .onto(members, "inner")
        .withColumn("part", F.expr(part_expr))
        .withColumn("partner", F.expr(f"explode(array_remove({partners_expr}, part))"))
        .selectExpr(
            "xxhash64(bucket, least(part, partner), greatest(part, partner)) AS tile",
            "fingerprint",
        )
    )


def pivot_distances(fingerprints: np.ndarray, n_pivots: int) -> np.ndarray:
    """Return the Hamming distance matrix of unsigned fingerprints (rows) to pivots (columns)."""
    pivots = np.array(
        [xxhash.xxh64_intdigest(b"pivot", seed) for seed in range(n_pivots)], np.uint64
    )
    return np.bitwise_count(fingerprints[:, None] ^ pivots).view(np.int8)


def _compute_fingerprints(words: Words, shingle_words: int) -> np.ndarray:
    doc_indices = words.owners()
    starts = np.arange(len(doc_indices))
    ends = words.first[doc_indices + 1]
    is_shingle_start = (starts + shingle_words <= ends) | (
        starts == words.first[doc_indices]
    )
    starts, ends = (
        starts[is_shingle_start],
        np.minimum(starts + shingle_words, ends)[is_shingle_start],
    )
    spans = zip(words.bounds[starts].tolist(), (words.bounds[ends] - 1).tolist())
    text_bytes = words.spaced.tobytes()
    hash_fn = xxhash.xxh64_intdigest
    hashes = np.array(
        [hash_fn(text_bytes[start:end], SEED) for start, end in spans], np.uint64
    )
    offsets = np.searchsorted(starts, words.first)
    majority_threshold = np.diff(offsets) // 2
    fingerprints = np.zeros(len(words.counts), np.uint64)
    for bit in range(FINGERPRINT_BITS):
        fingerprints[
            reduce_segments(np.add, hashes >> bit & 1, offsets) > majority_threshold
        ] |= (1 << bit)
    return fingerprints.view(np.int64)


def _with_group_leaders(members: DataFrame, settings: SimHashConfig) -> DataFrame:
    """Return each row's key (``own``), ``fingerprint`` and its group's minimum key (``leader``)."""
    fingerprints, (n_fingerprints,) = materialize_with_metrics(
        members.select("fingerprint").distinct(), F.count("*")
    )
    roots = connected_components(
        build_hamming_edges(fingerprints, n_fingerprints or 0, settings)
    )
    with_roots = Lookup.of(roots.toDF("fingerprint", "root"), ["fingerprint"]).onto(
        members
    )
    with_roots = materialize(
        with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    groups = with_roots.groupBy("root").agg(
        F.min("own").alias("leader"), F.count("*").alias("n")
    )
    with_leaders = Lookup.of(groups.where("n > 1"), ["root"]).onto(with_roots)
    return with_leaders.selectExpr(
        "own", "fingerprint", "coalesce(leader, own) AS leader"
    )


def _key_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Build bit masks such that fingerprints within ``max_distance`` match under at least one.

    Larger inputs get wider masks.
    """
    target_bits = math.log2(max(n_fingerprints, 1) / _MEAN_BUCKET_ROWS)
    n_key_blocks = 2
    while (
        n_key_blocks < _MAX_KEY_BLOCKS
        and FINGERPRINT_BITS * n_key_blocks / (n_key_blocks + max_distance)
        < target_bits
    ):
        n_key_blocks += 1
    bits = np.uint64(1) << np.arange(FINGERPRINT_BITS, dtype=np.uint64)
    block_masks = [
        block.sum() for block in np.array_split(bits, n_key_blocks + max_distance)
    ]
    return (
        np.array([sum(key) for key in combinations(block_masks, n_key_blocks)])
        .view(np.int64)
        .tolist()
    )


def _find_verified_edges(tiles: DataFrame, settings: SimHashConfig) -> DataFrame:
    """Return a spanning forest of each tile's near-duplicate pairs, so at most one edge per row."""
    sorted_tiles = tiles.repartition("tile").sortWithinPartitions("tile")
    return sorted_tiles.mapInArrow(
        partial(_build_tile_edges, settings=settings), "a long, b long"
    )


def _build_tile_edges(
    batches: Iterator[pa.RecordBatch], settings: SimHashConfig
) -> Iterator[pa.RecordBatch]:
    for tile_ids, fingerprints in _iter_complete_tiles(batches):
        roots = fingerprints[
            _find_component_roots(tile_ids, fingerprints.view(np.uint64), settings)
        ]
        is_non_root = roots != fingerprints
        yield pa.record_batch({"a": fingerprints[is_non_root], "b": roots[is_non_root]})


def _iter_complete_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch the tile and fingerprint columns so that no tile is split across batches."""
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        complete_tiles, buffer = np.hsplit(
            buffer, [np.searchsorted(buffer[0], buffer[0, -1])]
        )
        yield complete_tiles
    yield buffer


def _find_component_roots(
    tile_ids: np.ndarray, fingerprints: np.ndarray, settings: SimHashConfig
) -> np.ndarray:
    """Return the root index of each row's connected component within its tile."""
    pivot_table = pivot_distances(fingerprints, settings.n_pivots)
    # Sort by tile and first pivot distance so each row's candidates lie in a window just after it.
    sort_keys = (
        np.cumsum(np.diff(tile_ids, prepend=tile_ids[:1]) != 0) * 4 * FINGERPRINT_BITS
        + pivot_table[:, 0]
    )
    order = np.argsort(sort_keys)
    sort_keys = np.append(sort_keys[order], np.iinfo(np.int64).max)
    roots = np.arange(len(tile_ids))
    active = np.arange(len(tile_ids))
    offset = 0
    while len(active):
        offset += 1
        active = active[
            sort_keys[active + offset] - sort_keys[active] <= settings.max_distance
        ]
        pairs = order[[active, active + offset]]
        pairs = pairs[:, roots[pairs[0]] != roots[pairs[1]]]
        lower_bound = np.abs(pivot_table[pairs[0]] - pivot_table[pairs[1]]).max(axis=1)
        pairs = pairs[:, lower_bound <= settings.max_distance]
        distance = np.bitwise_count(fingerprints[pairs[0]] ^ fingerprints[pairs[1]])
        roots = _union_pairs(roots, pairs[:, distance <= settings.max_distance])
    return roots


def _union_pairs(roots: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    while (roots[pairs[0]] != roots[pairs[1]]).any():
        pair_roots = roots[pairs]
        np.minimum.at(roots, pair_roots.max(axis=0), pair_roots.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
