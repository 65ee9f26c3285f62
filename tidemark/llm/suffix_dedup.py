"""Remove duplicate passages from a corpus using a sparse suffix array.

A *window* is ``min_words`` consecutive words, and a *seed* is ``seed_words`` consecutive words. A
window's *minimiser* is its seed with the smallest hash. Equal windows have their minimiser at the
same offset, so only suffixes that start at a minimiser need to be indexed (about one in twenty).

1. Drop suffixes whose seed occurs only once, since they cannot match anything.
2. Sort the remaining suffixes by their words. Range partitioning avoids skew even for the most
   frequent passage.
3. Compare adjacent suffixes within each task, extending matches to the left and right. When a match
   covers a full window, every occurrence except the earliest is a duplicate.
4. Resolve matches that may cross a block boundary of the suffix array with a group-by.

The result is identical to an all-pairs comparison of the windows in the corpus.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.frames import (
    restore_columns,
    limit_arrow_batch_size,
    named,
    set_aside,
)
from tidemark.llm.words import (
    Words,
    cut,
    flat,
    iter_text_slices,
    encode_utf8,
    find_word_boundaries,
)
from tidemark.operators.joins import Lookup, shuffle_partitions
from tidemark.sources.scratch import materialize, materialize_with_metrics

_KEY = ["id", "digest"]
_ORDER = ["suffix", *_KEY, "position"]
_SUFFIXES = """
    id long, digest long, position int, n_before int, before binary, suffix binary, range int"""
_SAMPLE_PER_RANGE = 500
# Limits each text's contribution to the sample to the suffixes in roughly this many bytes.
_SAMPLE_BYTES_PER_TEXT = 1024
_SPANS = "array<struct<start: int, end: int>>"
_LAST_ID = 2**63 - 1
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class PassageConfig:
    """Minimum duplicate length and seed length. The seed length affects speed, never the result."""

    min_words: int = 50
    seed_words: int = 10

    def __post_init__(self) -> None:
        if not 1 <= self.seed_words <= self.min_words:
            raise ValueError("seed_words must be between 1 and min_words")

    @property
    def seeds_per_window(self) -> int:
        """The number of candidate minimiser positions in a window."""
        return self.min_words - self.seed_words + 1


class Minimisers(NamedTuple):
    """The minimisers of a batch of texts. Positions are word offsets into the whole batch."""

    position: np.ndarray
    seed: np.ndarray
    owner: np.ndarray
    first_window: np.ndarray
    last_window: np.ndarray


def remove_repeated_passages(
    docs: DataFrame,
    passages: PassageConfig = PassageConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove passages that occur earlier in the corpus from each text, without dropping any rows.

    A word is removed if it is part of ``min_words`` consecutive words that also occur in a document
    with a smaller integer id, or earlier in the same text. Words must match exactly, but the
    whitespace between them is ignored. The remaining text is unchanged, and a fully duplicated text
    becomes empty. Adds two columns: ``removed_spans``, the ``start`` and ``end`` word offsets of
    each removed span in the original text (zero-based, end-exclusive), and ``n_removed_words``.

    Null, empty and short texts are unchanged, and long texts are searched in full. Null ids sort
    last, and texts that share an id are ordered by hash. Rows with the same id and text count as
    one document: they get the same result and are not duplicates of each other. Empty input gives
    empty output. Other columns are preserved unless their names collide with an output column.
    """
    limit_arrow_batch_size(docs.sparkSession)
    keyed_df = set_aside(
        docs,
        id=F.coalesce(named(doc_id).cast("long"), F.lit(_LAST_ID)),
        digest=F.xxhash64(named(text)),
        text=named(text),
    )
    suffixes_df = build_suffix_array(
        keyed_df.select(*_KEY, encode_utf8("text").alias("text")), passages
    )
    span_lookup = Lookup.of(
        _merge_spans(_find_repeated_spans(suffixes_df, passages)), _KEY
    )
    spans = F.coalesce("spans", F.array().cast(_SPANS))
    n_removed = F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return restore_columns(
        span_lookup.onto_even(keyed_df),
        **{text: _remove_spans(F.col("text"), F.col("spans"))},
        removed_spans=spans,
        n_removed_words=n_removed,
    )


def find_minimisers(words: Words, passages: PassageConfig) -> Minimisers:
    """Find each window's minimiser (leftmost on ties) and the range of windows that share it."""
    hashes = words.hashes()
    doc_indices = words.owners()
    windows = np.flatnonzero(
        np.arange(len(hashes)) + passages.min_words <= words.first[doc_indices + 1]
    )
    if not len(windows):
        return Minimisers(*[windows] * len(Minimisers._fields))
    seeds = np.zeros(len(hashes) - passages.seed_words + 1, np.uint64)
    for offset in range(passages.seed_words):
        seeds = seeds * _ODD_MULTIPLIER + hashes[offset : offset + len(seeds)]
    min_hash = seeds
    min_pos = np.arange(len(seeds))
    width = 1
    while step := min(width, passages.seeds_per_window - width):
        min_pos = np.where(
            min_hash[step:] < min_hash[:-step], min_pos[step:], min_pos[:-step]
        )
        min_hash = np.minimum(min_hash[step:], min_hash[:-step])
        width = width + step
    run_starts = np.flatnonzero(np.diff(min_pos[windows], prepend=-1))
    first = windows[run_starts]
    last = windows[np.append(run_starts[1:], len(windows)) - 1]
    positions = min_pos[first]
    return Minimisers(
        positions, seeds[positions].view(np.int64), doc_indices[positions], first, last
    )


def build_suffix_array(texts_df: DataFrame, passages: PassageConfig) -> DataFrame:
    """Build the sparse suffix array from rows of ``id``, ``digest`` and binary ``text``.

    Each suffix includes enough context on both sides to cover its windows. The output is range
    partitioned into roughly equal partitions. Bounds are estimated from a sample of the texts and
    only affect partition balance. Spark's built-in range sort would compute every suffix twice,
    once just for sampling.
    """
    n_ranges = shuffle_partitions(texts_df.sparkSession)
    singletons_df, n_shared = _find_singleton_seeds(texts_df, passages)

    def build_suffixes(
        df: DataFrame, suffix_fraction: Column, bounds: Sequence[tuple] = ()
    ) -> DataFrame:
        joined_df = df.join(singletons_df, _KEY, "left").withColumn(
            "share", suffix_fraction
        )
        return joined_df.mapInArrow(
            partial(_emit_suffixes, passages, bounds), _SUFFIXES
        )

    # Sample long texts more often but keep a smaller fraction of their suffixes, so sampling stays
    # uniform. Otherwise the suffixes of a long, repetitive text, which sort together, could all be missed.
    fraction = min(_SAMPLE_PER_RANGE * n_ranges / max(n_shared, 1), 1.0)
    weight = F.greatest(F.length("text") / _SAMPLE_BYTES_PER_TEXT, F.lit(1.0))
    probability = F.least(fraction * weight, F.lit(1.0))
    sample_df = build_suffixes(
        texts_df.where(F.rand(seed=0) < probability), fraction / probability
    )
    suffixes_df = build_suffixes(
        texts_df, F.lit(1.0), _range_bounds(sample_df, n_ranges) if n_shared else ()
    )
    return suffixes_df.repartitionById(n_ranges, "range").sortWithinPartitions(*_ORDER)


def _find_singleton_seeds(
    texts_df: DataFrame, passages: PassageConfig
) -> tuple[DataFrame, int]:
    """Return each document's singleton seed positions and the occurrence count of all other seeds."""
    seeds_df = texts_df.mapInArrow(
        partial(_emit_seeds, passages=passages),
        "seed long, id long, digest long, position int",
    )
    # For a seed that occurs once, min() returns its only location, which avoids a join.
    counts_df = seeds_df.groupBy("seed").agg(
        F.count("*").alias("n"),
        *[F.min(name).alias(name) for name in [*_KEY, "position"]],
    )
    is_singleton = F.col("n") == 1
    # Shared seeds are only counted, under a null join key that matches no document.
    singletons_df = counts_df.groupBy(
        *[F.when(is_singleton, F.col(name)).alias(name) for name in _KEY]
    ).agg(
        F.collect_list(F.when(is_singleton, F.col("position"))).alias("lone"),
        F.sum(F.when(~is_singleton, F.col("n"))).alias("n_shared"),
    )
    singletons_df, (n_shared,) = materialize_with_metrics(
        singletons_df, F.sum("n_shared")
    )
    return singletons_df.drop("n_shared"), n_shared or 0


def _range_bounds(sample_df: DataFrame, n_ranges: int) -> list[tuple]:
    """Return the maximum sort key of each range partition of the sample, except the last."""
    partitioned_df = materialize(sample_df.select(*_ORDER)).repartitionByRange(
        n_ranges, *_ORDER
    )
    max_keys_df = partitioned_df.groupBy(F.spark_partition_id()).agg(
        F.max(F.struct(*_ORDER)).alias("key")
    )
    return sorted(map(tuple, max_keys_df.select("key.*").collect()))[:-1]


def _find_repeated_spans(suffixes_df: DataFrame, passages: PassageConfig) -> DataFrame:
    """Return the ``start`` and ``end`` of spans that also occur earlier. Spans may overlap."""
    contexts_df = suffixes_df.select(
        *_KEY, "position", "n_before", F.concat("before", "suffix")
    )
    matches_df = materialize(
        contexts_df.mapInArrow(
            partial(_match_blocks, passages=passages),
            "id long, digest long, start int, end int, unsettled binary",
        )
    )
    # A block emits each unresolved window once, so a group has at most one row per block.
    occurrence = F.struct(*_KEY, "start")
    unresolved_df = matches_df.where("unsettled IS NOT NULL")
    earliest_df = unresolved_df.groupBy("unsettled").agg(
        F.min(occurrence).alias("earliest")
    )
    duplicates_df = unresolved_df.join(earliest_df, "unsettled").where(
        occurrence > F.col("earliest")
    )
    return (
        matches_df.where("unsettled IS NULL")
        .unionByName(duplicates_df.drop("earliest"))
        .drop("unsettled")
    )


def _merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into one sorted ``spans`` array per document."""
    doc_window = Window.partitionBy(*_KEY).orderBy("start")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans_df.withColumn(
            "opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
        )
        .withColumn("span", F.count_if("opens").over(doc_window))
        .groupBy(*_KEY, "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(*_KEY)
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Return the text with the words in ``spans`` removed."""

    @F.arrow_udf("binary")
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        parts = [
            _remove_spans_arrow(texts[part], span_lists[part])
            for part in iter_text_slices(texts)
        ]
        return pa.concat_arrays(parts).cast(pa.binary())

    # Only send texts that have spans to remove to the Python worker.
    cleaned_text = remove_spans_udf(encode_utf8(F.when(spans.isNotNull(), text)), spans)
    return F.when(spans.isNull(), text).otherwise(cleaned_text.cast("string"))


def _remove_spans_arrow(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove each span and its trailing whitespace, plus its leading whitespace if it ends the text."""
    data, offsets = flat(texts)
    starts, ends = find_word_boundaries(data, offsets)
    first_word = np.searchsorted(starts, offsets)
    n_spans = spans.value_lengths().fill_null(0).to_numpy()
    doc_indices = np.repeat(np.arange(len(texts)), n_spans)
    start_word, end_word = (
        first_word[doc_indices] + field.to_numpy()
        for field in spans.flatten().flatten()
    )

    is_tail = end_word == first_word[doc_indices + 1]
    prev_word_end = np.maximum(np.append(0, ends)[start_word], offsets[doc_indices])
    start_byte = np.where(is_tail, prev_word_end, starts[start_word])
    end_byte = np.where(
        is_tail, offsets[doc_indices + 1], np.append(starts, len(data))[end_word]
    )

    lengths = np.diff(
        np.column_stack([start_byte, end_byte]).ravel(), prepend=0, append=len(data)
    )
    keep_mask = np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)
    removed_before = np.append(0, np.cumsum(end_byte - start_byte))[
        np.append(0, np.cumsum(n_spans))
    ]
    return cut(data[keep_mask], offsets - removed_before)


def _iter_minimisers(
    batches: Iterator[pa.RecordBatch], passages: PassageConfig
) -> Iterator[tuple[pa.RecordBatch, Words, Minimisers]]:
    for batch in batches:
        for part in iter_text_slices(batch["text"]):
            words = Words.of(batch["text"][part])
            yield batch[part], words, find_minimisers(words, passages)


def _places(docs: pa.RecordBatch, words: Words, minimisers: Minimisers) -> dict:
    position = (minimisers.position - words.first[minimisers.owner]).astype(np.int32)
    return {name: docs[name].take(minimisers.owner) for name in _KEY} | {
        "position": position
    }


def _emit_seeds(
    batches: Iterator[pa.RecordBatch], passages: PassageConfig
) -> Iterator[pa.RecordBatch]:
    for docs, words, minimisers in _iter_minimisers(batches, passages):
        yield pa.record_batch(
            {"seed": minimisers.seed} | _places(docs, words, minimisers)
        )


def _emit_suffixes(
    passages: PassageConfig, bounds: Sequence[tuple], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each text's non-singleton suffixes, sampled at the rate in ``share`` (1 keeps all)."""
    rng = np.random.default_rng(0)
    for docs, words, minimisers in _iter_minimisers(batches, passages):
        n_singletons = docs["lone"].value_lengths().fill_null(0).to_numpy()
        singletons = (
            np.repeat(words.first[:-1], n_singletons)
            + docs["lone"].flatten().to_numpy()
        )
        is_sampled = (
            rng.random(len(minimisers.owner))
            < docs["share"].to_numpy()[minimisers.owner]
        )
        keep_mask = is_sampled & ~np.isin(minimisers.position, singletons)
        minimisers = Minimisers(*(column[keep_mask] for column in minimisers))
        columns = _places(docs, words, minimisers) | {
            "n_before": (minimisers.position - minimisers.first_window).astype(
                np.int32
            ),
            "before": _extract_span_bytes(
                words, minimisers.first_window, minimisers.position
            ),
            "suffix": _extract_span_bytes(
                words, minimisers.position, minimisers.last_window + passages.min_words
            ),
        }
        keys = zip(*(columns[name].tolist() for name in _ORDER))
        range_ids = pa.array([bisect_left(bounds, key) for key in keys], pa.int32())
        yield pa.record_batch(columns | {"range": range_ids})


def _extract_span_bytes(words: Words, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    # Use bytes rather than memoryviews, because Arrow never releases a view it has converted.
    text_bytes = words.spaced.tobytes()
    spans = zip(words.bounds[starts].tolist(), words.bounds[ends].tolist())
    return pa.array([text_bytes[start:end] for start, end in spans], pa.binary())


def _match_blocks(
    batches: Iterator[pa.RecordBatch], passages: PassageConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in iter_text_slices(batch.columns[-1]):
            yield from _match_block(batch[part], passages)


def _match_block(
    block: pa.RecordBatch, passages: PassageConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate spans in a suffix array block, then windows that may match other blocks."""
    ids, digests, position, n_before = (
        column.to_numpy() for column in block.columns[:-1]
    )
    words = Words.of(block.columns[-1])
    row, lookback, class_ids, at_boundary = _group_equal_windows(
        words, n_before, passages
    )

    locations = np.column_stack([ids, digests, position])
    rank = np.unique(locations, axis=0, return_inverse=True)[1].ravel()[row]
    min_rank = np.full(len(row), len(block))
    np.minimum.at(min_rank, class_ids, rank)
    is_duplicate = rank > min_rank[class_ids]
    start = (position[row] - lookback).astype(np.int32)

    def build_span_batch(
        first: np.ndarray, last: np.ndarray, window_hashes: list
    ) -> pa.RecordBatch:
        endpoints = {"start": start[first], "end": start[last] + passages.min_words}
        keys = {"id": ids[row[first]], "digest": digests[row[first]]}
        return pa.record_batch(
            keys | endpoints | {"unsettled": pa.array(window_hashes, pa.binary())}
        )

    same_span = is_duplicate[1:] & is_duplicate[:-1] & (row[1:] == row[:-1])
    first = is_duplicate & ~np.append(False, same_span)
    last = is_duplicate & ~np.append(same_span, False)
    yield build_span_batch(first, last, [None] * first.sum())
    is_unresolved = at_boundary & ~is_duplicate
    window_starts = (words.first[row] + n_before[row] - lookback)[is_unresolved]
    windows = _extract_span_bytes(
        words, window_starts, window_starts + passages.min_words
    ).to_pylist()
    yield build_span_batch(
        is_unresolved, is_unresolved, list(map(xxhash.xxh3_128_digest, windows))
    )


def _group_equal_windows(
    words: Words, n_before: np.ndarray, passages: PassageConfig
) -> tuple:
    """Group the windows of a block's suffixes into equivalence classes.

    For each window, returns its suffix's row, its lookback (how many words before the suffix it
    starts), its class id, and whether that class may have members outside the block. Two windows
    with the same lookback are equal if they match both left and right of the suffix start. Windows
    that match on the right are adjacent in the block. Windows that match on the left are adjacent
    after sorting by the reversed left context.
    """
    length = passages.min_words
    width = passages.seeds_per_window
    n_after = words.counts - n_before
    offsets = np.arange(length)
    windows = sliding_window_view(np.pad(words.vocabulary()[1], length), length)
    anchors = words.first[:-1] + n_before
    right = np.where(offsets < n_after[:, None], windows[anchors + length], -1)
    left = np.where(offsets < n_before[:, None], windows[anchors, ::-1], -1)
    left_order = np.lexsort(left.T[width - 1 :: -1])

    lookbacks = np.arange(width)[::-1]
    right_interval = _lcp_interval_ids(right, length - lookbacks)
    left_interval = _lcp_interval_ids(left[left_order], lookbacks)[
        np.argsort(left_order)
    ]
    row, column = np.nonzero(
        (lookbacks <= n_before[:, None]) & (length - lookbacks <= n_after[:, None])
    )
    interval = right_interval[row, column]
    class_key = (interval * len(anchors) + left_interval[row, column]) * width + column
    at_boundary = (interval == 0) | (interval == right_interval[-1, column])
    return (
        row,
        lookbacks[column],
        np.unique(class_key, return_inverse=True)[1],
        at_boundary,
    )


def _lcp_interval_ids(rows: np.ndarray, depths: np.ndarray) -> np.ndarray:
    """For each depth, assign an id to each run of adjacent rows sharing a prefix of that length."""
    lcp = np.logical_and.accumulate(rows[1:] == rows[:-1], axis=1).sum(axis=1)
    return np.cumsum(np.append(rows.shape[1], lcp)[:, None] < depths, axis=0)
