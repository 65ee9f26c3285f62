"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts with counts of the bytes that followed them. A byte is
encoded in the longest context in which it was observed, after an escape from each longer context
(method C of Moffat 1990, with full exclusion). The counts are static, so a text's code length is an
exact sum over its bytes. The language with the shortest code length is predicted.

An n-gram (``gram``) is a context plus the next byte, packed into an integer with the last byte
least significant. Every text is left-padded with bytes that never occur in UTF-8, so that its first
bytes also have contexts.

The model is stored as a table. If its measured size is small enough, it is broadcast and the texts
are not shuffled. A larger model is never collected: it is partitioned by the last two context
bytes, each partition computes the code lengths of its n-grams, and each block of texts is joined to
the code lengths of the n-grams it contains.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.frames import (
    restore_columns,
    limit_arrow_batch_size,
    named,
    set_aside,
    stage_to_parquet,
)
from tidemark.llm.words import flat, reduce_segments, iter_text_slices, encode_utf8
from tidemark.operators.joins import Lookup, shuffle_partitions
from tidemark.sources.scratch import materialize, materialize_with_metrics

UNDETERMINED = "und"
MAX_ORDER = 6

_ALPHABET_SIZE = 256
_PADDING_BYTE = 0xFF
_SLICE_BYTES = 2 << 20
_BLOCK_BYTES = 16 << 20
_ENTRY_BYTES = 16
_PART_ENTRIES = 1 << 21
# Number of context bytes in the partition key. Shorter contexts are replicated to all partitions.
_PART_DEPTH = 2
_PREDICTION_SCHEMA = "lang string, score double, bits double"


@dataclass(frozen=True)
class _ContextLevel:
    """All contexts of one length in a tree. Both key arrays are sorted and end in a sentinel."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    escapes: np.ndarray
    """Number of distinct bytes observed after each context."""
    totals: np.ndarray
    excluded: np.ndarray
    """For each context, the total count of its observed bytes in the next shorter context."""


class ContextTree:
    """Static PPM context statistics for one language."""

    def __init__(self, entries: pa.Table, order: int) -> None:
        """Build the tree from ``entries``, which has a ``count`` per ``gram`` and context ``depth``."""
        self.n_entries = len(entries)
        self._levels: list[_ContextLevel] = []
        for depth in range(order + 1):
            level_entries = entries.filter(pc.field("depth") == depth).sort_by("gram")
            grams = np.append(level_entries["gram"].to_numpy(), np.iinfo(np.int64).max)
            counts = parent_counts = np.append(level_entries["count"].to_numpy(), 0)
            if depth:
                parent = self._levels[-1]
                parent_counts = parent.counts[
                    np.searchsorted(parent.grams, _ngram_suffix(grams, depth))
                ]
            contexts, starts, escapes = np.unique(
                grams >> 8, return_index=True, return_counts=True
            )
            sums = [
                np.add.reduceat(values, starts) for values in (counts, parent_counts)
            ]
            self._levels.append(_ContextLevel(grams, counts, contexts, escapes, *sums))

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length, in bits, of the last byte of each full-order n-gram."""
        probability = np.ones(len(grams))
        pending = np.arange(len(grams))
        excluded = np.zeros(len(grams), np.int64)
        for depth, level in reversed(list(enumerate(self._levels))):
            gram = _ngram_suffix(grams[pending], depth + 1)
            entry_idx = np.searchsorted(level.grams, gram)
            context_idx = np.searchsorted(level.contexts, gram >> 8)
            has_gram = level.grams[entry_idx] == gram
            has_context = level.contexts[context_idx] == gram >> 8
            weight = np.where(
                has_gram, level.counts[entry_idx], level.escapes[context_idx]
            )
            total_weight = (
                level.totals[context_idx] - excluded + level.escapes[context_idx]
            )
            probability[pending[has_context]] *= (
                weight[has_context] / total_weight[has_context]
            )
            pending = pending[~has_gram]
            excluded = (level.excluded[context_idx] * has_context)[~has_gram]
        probability[pending] /= _ALPHABET_SIZE - self._levels[0].escapes[0]
        return -np.log2(probability)


@dataclass(frozen=True)
class LanguageModel:
    """A PPM model holding the context tree ``entries`` for a sorted list of ``languages``."""

    order: int
    languages: list[str]
    entries: Lookup

    @cached_property
    def trees(self) -> dict[str, ContextTree]:
        """Context trees by language, collected to the driver. The model must fit in memory."""
        return _build_trees(self.entries.table.toArrow(), self.languages, self.order)

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return code lengths in bits, with one row per tree in :attr:`trees` and one column per text."""
        return _text_code_lengths(
            partial(_ngram_code_lengths, self.trees), self.order, texts
        )


def train_language_model(
    docs: DataFrame,
    order: int = 3,
    max_entries: int | None = None,
    text: str = "text",
    lang: str = "lang",
) -> LanguageModel:
    """Train a model by counting contexts of up to ``order`` bytes over each full labelled text.

    All contexts are retained by default. If the n-gram count exceeds ``max_entries``, the largest
    trees are pruned to their most frequent contexts, with a warning. Null and empty texts contribute
    nothing, duplicate rows count separately, and empty input produces a model with no languages.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be between 0 and {MAX_ORDER}")
    limit_arrow_batch_size(docs.sparkSession)
    labelled_df = docs.where(named(lang).isNotNull()).select(
        named(lang).cast("string").alias("lang"), encode_utf8(named(text)).alias("text")
    )
    ngram_counts_df = labelled_df.mapInArrow(
        partial(_count_ngrams, order=order), "lang string, gram long, count long"
    )
    suffixes = [
        F.col("gram").bitwiseAND(_ngram_suffix(-1, depth + 1))
        for depth in range(order + 1)
    ]
    entries_df = (
        ngram_counts_df.groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .select(
            "lang", "count", F.posexplode(F.array(*suffixes)).alias("depth", "gram")
        )
        .groupBy("lang", "depth", "gram")
        .agg(F.sum("count").alias("count"))
    )
    model_df = (
        entries_df if max_entries is None else _prune_entries(entries_df, max_entries)
    )
    model_df, (n_entries, languages) = materialize_with_metrics(
        model_df, F.count("*"), F.collect_set("lang")
    )
    entry_lookup = Lookup(
        model_df, ("lang", "depth", "gram"), _ENTRY_BYTES * (n_entries or 0)
    )
    return LanguageModel(order, sorted(languages or []), entry_lookup)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, its probability ``score`` under uniform priors, and ``bits_per_byte``.

    Each text is scored in full and independently, so duplicates get the same result. Ties resolve
    to the first language by name. The result is :data:`UNDETERMINED`, with score 0 and null
    ``bits_per_byte``, if the text is null, empty or has no letters, or if the model has no languages.
    Other columns are preserved unless an output column has the same name. Empty input produces
    empty output.
    """
    limit_arrow_batch_size(docs.sparkSession)
    df = set_aside(docs, text=named(text))
    has_letter = F.col("text").rlike(r"\p{L}")
    if not model.languages:
        scored_df = df.withColumn(
            "best", F.lit(None).cast(f"struct<{_PREDICTION_SCHEMA}>")
        )
    elif model.entries.fits_broadcast:
        scored_df = df.withColumn(
            "best", F.when(has_letter, _predict_by_broadcast(model))
        )
    else:
        df = stage_to_parquet(
            df.withColumn("serial", F.monotonically_increasing_id()), "languages"
        )
        predictions_df = _predict_by_joins(
            df.where(has_letter).select("serial", encode_utf8("text")), model
        )
        scored_df = Lookup.of(predictions_df, ["serial"]).onto_even(df)
    return restore_columns(
        scored_df,
        lang_pred=F.coalesce("best.lang", F.lit(UNDETERMINED)),
        score=F.coalesce("best.score", F.lit(0.0)),
        bits_per_byte=F.col("best.bits"),
    )


def _predict_by_broadcast(model: LanguageModel) -> Column:
    # Use cloudpickle: a plain broadcast would pickle the tree classes by reference, not by value.
    broadcast_trees = model.entries.table.sparkSession.sparkContext.broadcast(
        cloudpickle.dumps(model.trees)
    )
    predict = partial(_predict_languages, model.languages, model.order)

    @F.arrow_udf(_PREDICTION_SCHEMA)
    def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(
            partial(
                predict,
                partial(_ngram_code_lengths, cloudpickle.loads(broadcast_trees.value)),
            ),
            batches,
        )

    return predict_language(encode_utf8("text"))


def _predict_by_joins(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the ``best`` language per ``serial``, joining on each block's distinct n-grams."""
    languages = model.languages
    order = model.order
    texts = texts.toDF("serial", "text")
    min_partitions = shuffle_partitions(texts.sparkSession)
    n_blocks = max(
        (texts.agg(F.sum(F.length("text"))).first()[0] or 0) // _BLOCK_BYTES,
        min_partitions,
    )
    n_parts = max(
        model.entries.size_in_bytes // _ENTRY_BYTES // _PART_ENTRIES, min_partitions
    )

    def extract_distinct_ngrams(block: pa.Table) -> pa.Table:
        block_texts = block["text"].combine_chunks()
        grams = pa.chunked_array(
            [
                pc.unique(_extract_ngrams(block_texts[text_slice], order)[0])
                for text_slice in iter_text_slices(block_texts)
            ]
        )
        grams = grams.unique()
        return pa.table(
            {"block": pa.repeat(block["block"][0], len(grams)), "gram": grams}
        )

    def compute_code_lengths(ngram_table: pa.Table, entries: pa.Table) -> pa.Table:
        bits = _ngram_code_lengths(
            _build_trees(entries, languages, order), ngram_table["gram"].to_numpy()
        )
        bits_by_gram = pa.FixedSizeListArray.from_arrays(bits.T.ravel(), len(languages))
        return pa.table(
            {
                "gram": ngram_table["gram"],
                "bits": bits_by_gram.cast(pa.list_(pa.float64())),
            }
        )

    def predict_block(block: pa.Table, code_lengths: pa.Table) -> pa.Table:
        code_lengths = code_lengths.sort_by("gram")
        sorted_grams = code_lengths["gram"].to_numpy()
        bits = (
            pc.list_flatten(code_lengths["bits"])
            .to_numpy()
            .reshape(len(sorted_grams), -1)
            .T
        )
        predictions = _predict_languages(
            languages,
            order,
            lambda grams: bits[:, np.searchsorted(sorted_grams, grams)],
            block["text"].combine_chunks(),
        )
        return pa.table({"serial": block["serial"], "best": predictions})

    partition_sql = f"pmod(xxhash64(shiftright(gram, 8) & {_ngram_suffix(-1, _PART_DEPTH)}), {n_parts})"
    entry_partitions_sql = f"explode(if(depth < {_PART_DEPTH}, sequence(0L, {n_parts} - 1), array({partition_sql})))"
    grouped_entries = model.entries.table.withColumn(
        "part", F.expr(entry_partitions_sql)
    ).groupBy("part")
    blocks = texts.withColumn("block", F.pmod(F.xxhash64("serial"), n_blocks)).groupBy(
        "block"
    )
    block_ngrams_df = materialize(
        blocks.applyInArrow(extract_distinct_ngrams, "block long, gram long")
    )
    grouped_ngrams = (
        block_ngrams_df.select("gram")
        .distinct()
        .withColumn("part", F.expr(partition_sql))
        .groupBy("part")
    )
    code_lengths_df = grouped_ngrams.cogroup(grouped_entries).applyInArrow(
        compute_code_lengths, "gram long, bits array<double>"
    )
    block_code_lengths = (
        Lookup.of(code_lengths_df, ["gram"]).onto_even(block_ngrams_df).groupBy("block")
    )
    return blocks.cogroup(block_code_lengths).applyInArrow(
        predict_block, f"serial long, best struct<{_PREDICTION_SCHEMA}>"
    )


def _build_trees(
    entries: pa.Table, languages: Sequence[str], order: int
) -> dict[str, ContextTree]:
    lang_field = pc.field("lang")
    return {
        lang: ContextTree(entries.filter(lang_field == lang), order)
        for lang in languages
    }


def _ngram_code_lengths(trees: dict[str, ContextTree], grams: np.ndarray) -> np.ndarray:
    """Return code lengths in bits, with one row per language and one column per n-gram."""
    return np.array([tree.bits(grams) for tree in trees.values()])


def _text_code_lengths(bits_of: Callable, order: int, texts: pa.Array) -> np.ndarray:
    grams, offsets = _extract_ngrams(texts, order)
    encoded = pa.array(grams).dictionary_encode()
    distinct_grams, inverse_idx = np.unique(
        encoded.dictionary.to_numpy(), return_inverse=True
    )
    inverse_idx = inverse_idx[encoded.indices.to_numpy()]
    return np.array(
        [
            reduce_segments(np.add, lang_bits[inverse_idx], offsets)
            for lang_bits in bits_of(distinct_grams)
        ]
    )


def _predict_languages(
    languages: list[str], order: int, bits_of: Callable, texts: pa.Array
) -> pa.Array:
    text_slices = iter_text_slices(texts, _SLICE_BYTES)
    bits = np.hstack(
        [
            _text_code_lengths(bits_of, order, texts[text_slice])
            for text_slice in text_slices
        ]
    )
    min_bits = bits.min(axis=0)
    predicted_langs = pa.array(languages).take(bits.argmin(axis=0))
    score = 1 / np.exp2(min_bits - bits).sum(axis=0)
    n_bytes = np.diff(flat(texts)[1]).clip(1)
    return pa.StructArray.from_arrays(
        [predicted_langs, score, min_bits / n_bytes], ["lang", "score", "bits"]
    )


def _prune_entries(entries_df: DataFrame, max_entries: int) -> DataFrame:
    """Prune each language's entries to the most frequent contexts that fit within its quota.

    Contexts are retained or dropped by frequency band. No context is more frequent than its parent,
    so the result is still a tree. The root is always retained. Unused quota from small languages is
    redistributed to larger ones, so nothing is dropped unless the total exceeds ``max_entries``.
    """
    context_count = F.sum("count").over(
        Window.partitionBy("lang", "depth", F.shiftright("gram", 8))
    )
    band = F.when(F.col("depth") > 0, F.floor(4 * F.log2(context_count))).otherwise(
        float("inf")
    )
    banded_df = materialize(entries_df.withColumn("band", band))
    sizes = sorted(size for _, size in banded_df.groupBy("lang").count().collect())
    if sum(sizes) <= max_entries:
        return banded_df.drop("band")
    n_languages = len(sizes)
    if n_languages * _ALPHABET_SIZE > max_entries:
        raise ValueError(
            f"{max_entries} entries are too few for {n_languages} languages"
        )
    warnings.warn(
        f"pruning the language model from {sum(sizes)} entries to at most {max_entries}"
    )
    quota = max(
        (max_entries - sum(sizes[:n])) // (n_languages - n) for n in range(n_languages)
    )
    running_count = F.sum(F.count("*")).over(
        Window.partitionBy("lang").orderBy(F.desc("band"))
    )
    band_totals_df = banded_df.groupBy("lang", "band").agg(
        running_count.alias("so_far")
    )
    # Safe to broadcast: each language has at most 256 bands, so max_entries bounds the total.
    retained_bands_df = F.broadcast(band_totals_df.where(F.col("so_far") <= quota))
    return banded_df.join(retained_bands_df, ["lang", "band"], "left_semi").drop("band")


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            slice_counts = [
                pc.value_counts(_extract_ngrams(texts[text_slice], order)[0])
                for text_slice in iter_text_slices(texts, _SLICE_BYTES)
            ]
            counts = pa.Table.from_struct_array(pa.chunked_array(slice_counts))
            totals = counts.group_by("values", use_threads=False).aggregate(
                [("counts", "sum")]
            )
            columns = [
                pa.repeat(lang, len(totals)),
                totals["values"],
                totals["counts_sum"],
            ]
            yield from pa.table(columns, ["lang", "gram", "count"]).to_batches()


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the full-order n-gram ending at each byte, and each text's offset into that array."""
    data, offsets = flat(texts)
    pad_positions = np.repeat(offsets[:-1], order)
    padded = np.insert(
        np.append(np.zeros(8, np.uint8), data), pad_positions + 8, _PADDING_BYTE
    )
    byte_windows = np.ndarray(len(padded) - 8, ">i8", padded, offset=1, strides=1)
    return (
        np.delete(
            _ngram_suffix(byte_windows, order + 1),
            pad_positions + np.arange(len(pad_positions)),
        ),
        offsets,
    )


def _ngram_suffix(grams: np.ndarray | int, n_bytes: int) -> np.ndarray | int:
    return grams & ((1 << 8 * n_bytes) - 1)
