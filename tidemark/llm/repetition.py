"""Quality filters that reject highly repetitive documents.

Repeats are found with a word-level suffix array of each document. Adjacent suffixes that share a
prefix form a longest-common-prefix (LCP) interval, one per right-maximal repeat. The deepest
interval containing a suffix therefore gives the longest repeat starting at that position, and the
union of those spans equals the union of all maximal repeats, regardless of length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.frames import (
    restore_columns,
    limit_arrow_batch_size,
    named,
    set_aside,
)
from tidemark.llm.words import (
    WORD_PATTERN,
    Words,
    reduce_segments,
    iter_text_slices,
    encode_utf8,
)

SYMBOL_PATTERN = r"[#*$%&|<>]"

_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_repeat_words",
    "n_covered_words",
    "longest_repeat",
)


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds for the repetition filter. All lengths are in words."""

    min_words: int = 50
    phrase_words: int = 3
    max_phrase_percent: int = 50
    """Maximum percentage of words covered by repeats of at least ``phrase_words``."""
    passage_words: int = 10
    max_covered_fraction: float = 0.4
    """Maximum fraction of words covered by repeats of at least ``passage_words``."""
    max_longest_repeat: int = 250


def evaluate_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules(), text_col: str = "text"
) -> DataFrame:
    """Add repetition metrics and a ``kept`` flag to each document, without a shuffle.

    - ``n_words``, ``word_chars``: number of words and their total length in code points.
    - ``n_symbols``: number of characters matching :data:`SYMBOL_PATTERN`.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words in phrases that occur more than once.
    - ``base_failed``: whether the document is too short or has too many such words.
    - ``covered_fraction``: fraction of words in passages that occur more than once.
    - ``longest_repeat``: length in words of the longest repeated sequence.
    - ``kept``: true if not ``base_failed`` and the last two metrics are within their thresholds.

    Occurrences may overlap, and the first occurrence also counts. Null or empty text scores zero on
    every metric and is rejected as too short. Each row is evaluated independently and without
    truncation, so duplicate rows get the same result. Thresholds are inclusive. Empty input gives
    empty output. Input columns are preserved unless an output column has the same name.
    """
    limit_arrow_batch_size(docs.sparkSession)
    metrics_udf = F.arrow_udf(
        _make_metrics_udf(rules), ", ".join(f"{name} long" for name in _METRIC_COLUMNS)
    )
    # Stop the optimizer from evaluating the UDF twice when a filter on its result is pushed down.
    metrics_udf = metrics_udf.asNondeterministic()
    metrics_df = set_aside(docs, text=F.coalesce(named(text_col), F.lit("")))
    metrics_df = metrics_df.withColumn(
        "figures", metrics_udf(encode_utf8("text"))
    ).select("*", "figures.*")
    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_phrase_percent * n_words
    )
    covered_fraction = F.col("n_covered_words") / F.greatest(n_words, F.lit(1))
    within_limits = (covered_fraction <= rules.max_covered_fraction) & (
        F.col("longest_repeat") <= rules.max_longest_repeat
    )
    return restore_columns(
        metrics_df,
        "n_words",
        "word_chars",
        n_symbols=F.regexp_count("text", F.lit(SYMBOL_PATTERN)).cast("long"),
        n_dup_lines=_count_repeated_lines("text"),
        n_repeat_words=F.col("n_repeat_words"),
        base_failed=base_failed,
        kept=~base_failed & within_limits,
        covered_fraction=covered_fraction,
        longest_repeat=F.col("longest_repeat"),
    )


def drop_repetitive(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules(), text_col: str = "text"
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_repetition`, with only the input columns."""
    evaluated = evaluate_repetition(set_aside(docs, text=named(text_col)), rules)
    return restore_columns(evaluated.where("kept"))


def longest_repeats(words: Words) -> np.ndarray:
    """Return the length of the longest within-document repeat starting at each word."""
    vocab, word_ids = words.vocabulary()
    # Give each text a disjoint alphabet and a unique sentinel so all can share one suffix array.
    sentinels = -1 - np.arange(len(words.counts))
    symbols = np.insert(
        words.owners() * len(vocab) + word_ids, words.first[1:], sentinels
    )
    suffixes, lcp = suffix_array(symbols)
    repeat_lengths = np.empty(len(symbols), np.int64)
    repeat_lengths[suffixes] = np.maximum(np.append(0, lcp), np.append(lcp, 0))
    return repeat_lengths[symbols >= 0]


def suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and the LCP of each suffix with the next, using prefix doubling.

    The last symbol must be unique. Each round sorts only the suffixes whose ranks are still tied.
    """
    suffixes = np.arange(len(symbols))
    tied = suffixes.copy()
    keys = symbols
    ranks_by_level = []
    rank = np.empty(len(symbols), np.int32)
    while len(tied):
        order = np.argsort(keys)
        suffixes[tied], keys = suffixes[tied][order], keys[order]
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        rank[suffixes[tied]] = np.maximum.accumulate(np.where(is_group_start, tied, 0))
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        starts = suffixes[tied]
        keys = (
            rank[starts].astype(np.int64) * len(symbols)
            + rank[starts + (1 << len(ranks_by_level))]
        )
        ranks_by_level.append(rank.copy())
    lcp = np.zeros(len(symbols) - 1, np.int64)
    for level, rank in reversed(list(enumerate(ranks_by_level[:-1]))):
        lcp[rank[suffixes[:-1] + lcp] == rank[suffixes[1:] + lcp]] += 1 << level
    return suffixes, lcp


def _make_metrics_udf(rules: RepetitionRules):
    def compute_batch_metrics(texts: pa.Array) -> pa.Array:
        chunk_metrics = [
            _compute_metrics(Words.of(texts[chunk]), rules)
            for chunk in iter_text_slices(texts)
        ]
        return pa.StructArray.from_arrays(
            list(np.hstack(chunk_metrics)), _METRIC_COLUMNS
        )

    return compute_batch_metrics


def _compute_metrics(words: Words, rules: RepetitionRules) -> np.ndarray:
    repeat_lengths = longest_repeats(words)
    positions = np.arange(len(repeat_lengths))

    def count_covered_words(min_length: int) -> np.ndarray:
        max_end = np.maximum.accumulate(
            np.where(repeat_lengths >= min_length, positions + repeat_lengths, 0)
        )
        return np.diff(
            np.searchsorted(np.flatnonzero(max_end > positions), words.first)
        )

    text_bounds = words.bounds[words.first]
    continuation_bytes = np.searchsorted(
        np.flatnonzero(words.spaced >> 6 == 0b10), text_bounds
    )
    return np.array(
        [
            words.counts,
            np.diff(text_bounds - continuation_bytes) - words.counts,
            count_covered_words(rules.phrase_words),
            count_covered_words(rules.passage_words),
            reduce_segments(np.maximum, repeat_lengths, words.first),
        ]
    )


def _count_repeated_lines(text_col: str) -> Column:
    lines = F.filter(F.split(text_col, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return (F.size(lines) - F.size(F.array_distinct(lines))).cast("long")
