"""Tests for SimHash near-duplicate grouping against brute-force pairwise comparison."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    with_extra_columns,
    documents,
    random_text,
    records,
    split_words,
)
from tests.support import assert_rows, make_df, collect_sorted_rows
from tidemark.llm import queries
from tidemark.llm.components import connected_components
from tidemark.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    build_hamming_edges,
    find_near_duplicate_groups,
    pivot_distances,
    assign_cross_component_tiles,
)


def reference_fingerprint(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(members) for node, members in components.items()}


def expected_groups(texts):
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in texts}
    edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    group_ids = reference_components(fingerprints, edges)
    return [(doc_id, fingerprints[doc_id], group_ids[doc_id]) for doc_id, _ in texts]


def test_edge_case_rows_match_brute_force(spark):
    long_text = random_text(200_000, 1)
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE",
        "É",
        "é",
        random_text(4, 2),
        random_text(5, 2),
        long_text,
        f"{long_text} more",
    ]
    rows = [*enumerate(texts), (3, texts[3])]
    expected = [
        (doc_id, to_signed_int64(value), group_id)
        for doc_id, value, group_id in expected_groups(rows)
    ]
    null_id_rows = [
        (None, 0, 0),
        (None, to_signed_int64(reference_fingerprint("alone")), None),
    ]
    docs = with_extra_columns(
        documents(spark, [*rows, (None, ""), (None, "alone")]), "fingerprint"
    )
    assert_rows(find_near_duplicate_groups(docs), expected + null_id_rows)


@pytest.mark.parametrize("count", [400, 10**10])
def test_skewed_buckets_and_wider_keys_preserve_components(large_spark, count):
    rng = random.Random(1)
    centres = [rng.getrandbits(64) for _ in range(2)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), n % 7)) for n in range(400)
    ]
    fingerprints = {
        to_signed_int64(centres[n % 2] ^ mask) for n, mask in enumerate(flip_masks)
    }
    df = make_df(large_spark, "fingerprint long", [(value,) for value in fingerprints])
    edges = collect_sorted_rows(
        build_hamming_edges(df, count, SimHashConfig(tile_rows=16))
    )
    expected_edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= 4
    ]
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, expected_edges
    )


def test_dense_near_duplicate_cluster_matches_brute_force(spark):
    bit_flips = np.random.default_rng(1).random((1500, 64)) < np.tile(
        [0.4, 0.1, 0, 0], 16
    )
    fingerprints = np.unique(np.packbits(bit_flips, axis=1).view(np.int64))
    distances = np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
    expected = reference_components(
        fingerprints.tolist(), fingerprints[np.argwhere(distances <= 4)].tolist()
    )
    sizes = Counter(expected.values())
    assert max(sizes.values()) > 100 and len(sizes) > 100
    df = make_df(spark, "fingerprint long", [(value,) for value in expected])
    edges = collect_sorted_rows(
        build_hamming_edges(df, len(fingerprints), SimHashConfig(tile_rows=8))
    )
    assert reference_components(expected, edges) == expected


def test_tiles_cover_cross_component_pairs_without_replicating_largest_component(spark):
    largest_component = range(2000)
    singletons = range(-10, 0)
    rows = [(bucket, value, 0) for bucket in (1, 2) for value in largest_component]
    rows += [(1, value, value) for value in singletons]
    assignments = collect_sorted_rows(
        assign_cross_component_tiles(
            make_df(spark, "bucket long, fingerprint long, root long", rows), 64
        )
    )
    tile_ids = defaultdict(set)
    for tile, value in assignments:
        tile_ids[value].add(tile)
    assert all(
        tile_ids[singleton] & tile_ids[other]
        for singleton in singletons
        for other in [*largest_component, *singletons]
    )
    assert all(len(tile_ids[value]) == 1 for value in largest_component)
    assert max(Counter(tile for tile, _ in assignments).values()) <= 64


def test_pivots_give_distance_lower_bound_and_prune_distant_pairs():
    a, b = np.random.default_rng(1).integers(0, 2**64, (2, 2000), np.uint64)
    lower_bound = np.abs(pivot_distances(a, 32) - pivot_distances(b, 32)).max(axis=1)
    assert (lower_bound <= np.bitwise_count(a ^ b)).all()
    assert (lower_bound > 4).mean() > 0.99


def test_connected_components_on_long_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(-100, 100), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((900, leaf) for leaf in range(500, 900)),
        (7000, 7000),
    ]
    expected = [(n, -100) for n in range(-99, 100)] + [
        (n, 500) for n in range(501, 901)
    ]
    assert_rows(
        connected_components(make_df(spark, "a long, b long", edges * 2)), expected
    )


def test_deduplication_keeps_exactly_one_row_per_group(large_spark):
    text = random_text(3000, 1)
    other_text = random_text(100, 2)
    rows = [(5, text), (5, text), (9, f"{text} x"), (None, text), (5, other_text)]
    rows += [(None, None), (None, "")]
    deduplicated = records(
        drop_near_duplicates(with_extra_columns(documents(large_spark, rows)))
    )
    assert_extra_columns_preserved(deduplicated)
    assert len(deduplicated) == 3
    assert {(r["doc_id"], r["text"] or "") for r in deduplicated} == {
        (5, text),
        (5, other_text),
        (None, ""),
    }


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, sample_tables):
    texts = collect_sorted_rows(
        spark.read.parquet(f"{sample_tables}/documents.parquet"), "doc_id", "text"
    )
    expected = [
        (doc_id, f"{value:016x}", group_id)
        for doc_id, value, group_id in expected_groups(texts)
    ]
    assert_rows(queries.simhash_groups(spark, sample_tables), expected)
