"""A quality classifier for graded ratings: ordinal regression with a cumulative logit link.

Documents are scored with a single weight vector over hashed text features, shared by all grades.
Ordered thresholds map the scores to grades (McCullagh 1980):
``P(grade >= k) = sigmoid(score - threshold[k])``. Spark aggregates the loss and its gradient.

A few rare words, such as insults, can determine a grade, but an unscaled fit loses their signal in
the noise from other words. Each feature is therefore first scaled by how informative its presence
is about the grade.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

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
    cut,
    flat,
    reduce_segments,
    iter_text_slices,
    encode_utf8,
)
from tidemark.sources.scratch import materialize

logger = logging.getLogger(__name__)

MAX_GRADES = 20

_FEATURE_DTYPE = np.dtype([("index", "<u4"), ("value", "<f4")])
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_ROWS_PER_TASK = 4000
_LBFGS_HISTORY_SIZE = 10


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the classifier."""

    max_rows: int = 24_000
    """Limit on the number of training rows. Larger inputs are sampled by hash down to this many
    rows on average."""
    hash_bits: int = 18
    min_evidence: float = 10.0
    """Margin by which a feature's G statistic must exceed chance for the feature to be selected."""
    l2: float = 0.1
    """L2 regularization strength, relative to the loss summed over all rows."""
    max_passes: int = 30
    tolerance: float = 1e-3
    """Training stops once a step reduces the loss by less than this fraction."""


@dataclass(frozen=True)
class GradeModel:
    """A fitted model: ascending ``grades``, the ``thresholds`` between them and feature weights."""

    grades: list[float]
    thresholds: list[float]
    weights: np.ndarray
    converged: bool = True
    """False if training reached ``max_passes`` before meeting ``tolerance``."""


def train_grader(
    rated_df: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    text: str = "text",
    grade: str = "grade",
) -> GradeModel:
    """Fit the model on full texts labelled with at most :data:`MAX_GRADES` distinct numeric grades.

    Rows with a null grade are dropped, and null text is treated as empty. Rows are deduplicated by
    text and grade. With a single grade the model always predicts that grade, and empty input
    produces a model with no grades.
    """
    limit_arrow_batch_size(rated_df.sparkSession)
    df = rated_df.select(
        named(grade).cast("double").alias("grade"),
        encode_utf8(named(text)).alias("text"),
    )
    df = df.dropna()
    uniform_hash = F.pmod(F.xxhash64("text", "grade"), F.lit(1 << 32)) / (1 << 32)
    n_rows = df.count()
    sample_df = df.where(uniform_hash * n_rows < config.max_rows).distinct()
    n_tasks = min(n_rows, config.max_rows - 1) // _ROWS_PER_TASK + 1

    @F.arrow_udf("binary")
    def extract_features(texts: pa.Array) -> pa.Array:
        return hashed_features(texts, config.hash_bits)

    examples = materialize(
        sample_df.repartition(n_tasks).select(
            "grade", extract_features("text").alias("features")
        )
    )
    grades = sorted(
        row.grade for row in examples.select("grade").distinct().take(MAX_GRADES + 1)
    )
    if len(grades) > MAX_GRADES:
        raise ValueError(f"ratings must have at most {MAX_GRADES} different grades")
    if len(grades) < 2:
        return GradeModel(grades, [], np.zeros(1 << config.hash_bits))
    scales = _feature_scales(examples, grades, config)
    scaled_df = materialize(
        examples.mapInArrow(partial(_rescale_features, scales=scales), examples.schema)
    )
    initial_params = np.zeros(np.count_nonzero(scales) + len(grades) - 1)
    objective = partial(_objective, scaled_df, grades, config.l2)
    fitted_params, converged = _minimise_lbfgs(objective, initial_params, config)
    if not converged:
        logger.warning(
            "the loss of the grader still fell after %d passes", config.max_passes
        )
    scales[scales > 0] *= fitted_params[: 1 - len(grades)]
    return GradeModel(
        grades,
        _decode_thresholds(fitted_params[1 - len(grades) :]).tolist(),
        scales,
        converged,
    )


def grade_documents(
    docs: DataFrame,
    model: GradeModel,
    min_grade: float,
    min_probability: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` (of ``min_grade`` or higher) and ``kept``.

    ``kept`` is true if the tail probability is at least ``min_probability``. Each text is scored in
    full and independently, so duplicates get the same result and no shuffle is needed. Null or empty
    text has no features, so it scores zero and is never kept. A model with no grades returns null
    predictions and keeps every text that contains a word. Empty input produces empty output. Other
    columns are preserved unless an output column has the same name.
    """
    limit_arrow_batch_size(docs.sparkSession)
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(model.weights)

    @F.arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        bits = len(broadcast_weights.value).bit_length() - 1
        chunks = (
            _unpack_features(hashed_features(texts[text_slice], bits))
            for text_slice in iter_text_slices(texts)
        )
        return pa.array(
            np.concatenate(
                [_scores(*chunk, broadcast_weights.value) for chunk in chunks]
            )
        )

    def probability_at_least(rank: int) -> Column:
        if not 0 < rank < len(model.grades):
            return F.lit(float(rank == 0) if model.grades else None).cast("double")
        return 1 / (1 + F.exp(model.thresholds[rank - 1] - F.col("score")))

    increments = np.diff(model.grades or [0], prepend=0).tolist()
    tail_probability = probability_at_least(
        int(np.searchsorted(model.grades, min_grade))
    )
    has_word = F.coalesce(named(text).rlike(WORD_PATTERN), F.lit(False))
    return restore_columns(
        set_aside(
            docs,
            score=score_texts.asNondeterministic()(encode_utf8(named(text))),
            has_word=has_word,
        ),
        expected_grade=sum(
            increment * probability_at_least(rank)
            for rank, increment in enumerate(increments)
        ),
        tail_probability=tail_probability,
        kept=F.col("has_word")
        & F.coalesce(tail_probability >= min_probability, F.lit(True)),
    )


def loss_and_gradient(
    packed: pa.Array, ranks: np.ndarray, weights: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Return a batch's negative log-likelihood, followed by its weight and threshold gradients."""
    features, offsets = _unpack_features(packed)
    scores = _scores(features, offsets, weights)
    edges = np.r_[-np.inf, thresholds, np.inf]
    lower = edges[ranks] - scores
    upper = edges[ranks + 1] - scores
    # Factor the likelihood sigmoid(upper) - sigmoid(lower) into a product for numerical stability.
    loss = (
        np.logaddexp(0, lower)
        + np.logaddexp(0, -upper)
        - np.log1p(-np.exp(lower - upper))
    )
    gap_term = -np.exp(lower - upper) / np.expm1(lower - upper)
    grad_lower = _sigmoid(lower) + gap_term
    grad_upper = -_sigmoid(-upper) - gap_term
    grad_terms = (
        np.repeat(-grad_lower - grad_upper, np.diff(offsets)) * features["value"]
    )
    grad_edges = np.bincount(
        np.r_[ranks, ranks + 1], np.r_[grad_lower, grad_upper], len(edges)
    )
    grad_weights = np.bincount(features["index"], grad_terms, len(weights))
    return np.r_[loss.sum(), grad_weights, grad_edges[1:-1]]


def hashed_features(texts: pa.Array, bits: int) -> pa.Array:
    """Return each text's sparse feature vector, packed as bytes.

    Values are the fourth roots of relative feature frequencies. Each word yields three features:
    the word itself, its four-byte prefix, and its shape (length, last byte and whether it repeats
    the previous word). The last two generalize to unseen words.
    """
    chunks = [
        _hash_word_features(Words.of(texts[text_slice], lower=True), bits)
        for text_slice in iter_text_slices(texts)
    ]
    return pa.concat_arrays(chunks).cast(pa.binary())


def _hash_word_features(words: Words, bits: int) -> pa.Array:
    hashes, text_idx = words.hashes(), words.owners()
    starts = words.bounds[:-1]
    ends = words.bounds[1:] - 1
    prefixes = words.spaced[
        np.minimum(starts[:, None] + np.arange(4), ends[:, None])
    ].view("<u4")
    is_repeat = (hashes == np.roll(hashes, 1)) & (
        np.arange(len(text_idx)) > words.first[text_idx]
    )
    shapes = (
        np.minimum(ends - starts, 16) << 9 | is_repeat << 8 | words.spaced[ends - 1]
    )
    feature_idx = np.array(
        [hashes, prefixes.ravel(), shapes], np.uint64
    ) * _HASH_MULTIPLIER >> (64 - bits)
    flat_idx, counts = np.unique(
        text_idx << bits | feature_idx.view(np.int64), return_counts=True
    )
    features = np.empty(len(flat_idx), _FEATURE_DTYPE)
    features["index"] = flat_idx & ((1 << bits) - 1)
    features["value"] = np.sqrt(np.sqrt(counts / words.counts[flat_idx >> bits]))
    offsets = np.searchsorted(flat_idx >> bits, np.arange(len(words.first)))
    return cut(features.view(np.uint8), offsets * _FEATURE_DTYPE.itemsize)


def _unpack_features(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flat(packed)
    return data.view(_FEATURE_DTYPE), offsets // _FEATURE_DTYPE.itemsize


def _scores(
    features: np.ndarray, offsets: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    return reduce_segments(
        np.add, weights[features["index"]] * features["value"], offsets
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _decode_thresholds(unconstrained: np.ndarray) -> np.ndarray:
    """Decode thresholds from the first threshold and the log gaps, which guarantees their order."""
    return np.cumsum(np.r_[unconstrained[:1], np.exp(unconstrained[1:])])


def _total(examples: DataFrame, grades: list[float], batch_fn: Callable) -> np.ndarray:
    """Sum ``batch_fn(features, ranks)`` over all batches, collecting one vector per task."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = (
            batch_fn(batch["features"], np.searchsorted(grades, batch["grade"]))
            for batch in batches
        )
        yield pa.record_batch({"total": [sum(terms, np.zeros(1)).tobytes()]})

    partition_totals = examples.mapInArrow(sum_partition, "total binary").collect()
    return sum(np.frombuffer(row.total) for row in partition_totals)


def _feature_scales(
    examples: DataFrame, grades: list[float], config: TrainingConfig
) -> np.ndarray:
    """Return ``sqrt(G statistic / document frequency)`` per feature, or 0 if G is too low."""
    width = (1 << config.hash_bits) + 1

    def count_by_grade(packed: pa.Array, ranks: np.ndarray) -> np.ndarray:
        features, offsets = _unpack_features(packed)
        flat_idx = np.repeat(ranks, np.diff(offsets)) * width + features["index"] + 1
        return np.bincount(
            np.r_[ranks * width, flat_idx], minlength=len(grades) * width
        )

    grade_counts, observed = np.hsplit(
        _total(examples, grades, count_by_grade).reshape(-1, width), [1]
    )
    doc_freq = np.maximum(observed.sum(axis=0), 1)
    g_stat = 2 * (
        observed
        * np.log(
            np.maximum(observed, 1) / (doc_freq * grade_counts / grade_counts.sum())
        )
    ).sum(axis=0)
    return np.sqrt(
        np.where(g_stat > len(grades) - 1 + config.min_evidence, g_stat, 0) / doc_freq
    )


def _rescale_features(
    batches: Iterator[pa.RecordBatch], scales: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Drop features with a zero scale, then scale and reindex the rest."""
    index_map = np.cumsum(scales > 0) - 1
    for batch in batches:
        features, offsets = _unpack_features(batch["features"])
        selected_idx = np.flatnonzero(scales[features["index"]])
        features = features[selected_idx]
        features["value"] *= scales[features["index"]]
        features["index"] = index_map[features["index"]]
        packed = cut(
            features.view(np.uint8),
            np.searchsorted(selected_idx, offsets) * _FEATURE_DTYPE.itemsize,
        )
        yield pa.record_batch(
            {"grade": batch["grade"], "features": packed.cast(pa.binary())}
        )


def _objective(
    examples: DataFrame, grades: list[float], l2: float, parameters: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the L2-regularized loss and its gradient."""
    weights, unconstrained = np.split(parameters, [1 - len(grades)])
    batch_fn = partial(
        loss_and_gradient, weights=weights, thresholds=_decode_thresholds(unconstrained)
    )
    (loss,), grad_weights, grad_thresholds = np.split(
        _total(examples, grades, batch_fn), [1, -len(unconstrained)]
    )
    grad_unconstrained = (
        np.cumsum(grad_thresholds[::-1])[::-1] * np.r_[1, np.exp(unconstrained[1:])]
    )
    return (
        loss + l2 / 2 * weights @ weights,
        np.r_[grad_weights + l2 * weights, grad_unconstrained],
    )


def _minimise_lbfgs(
    objective: Callable, parameters: np.ndarray, config: TrainingConfig
) -> tuple:
    """Run L-BFGS with backtracking (Nocedal 1980) and return ``(parameters, converged)``."""
    loss, gradient = objective(parameters)
    step = -gradient / max(np.linalg.norm(gradient), 1)
    history = []
    for _ in range(config.max_passes - 1):
        new_loss, new_gradient = objective(parameters + step)
        if not new_loss <= loss + 1e-4 * gradient @ step:
            step /= 4
            continue
        if step @ (new_gradient - gradient) > 0:
            history = [
                *history[1 - _LBFGS_HISTORY_SIZE :],
                (step, new_gradient - gradient),
            ]
        converged = loss - new_loss <= config.tolerance * loss
        parameters = parameters + step
        loss = new_loss
        gradient = new_gradient
        if converged:
            return parameters, True
        step = -_apply_inverse_hessian(history, gradient)
    return parameters, False


def _apply_inverse_hessian(history: list, gradient: np.ndarray) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    for step, grad_delta in history[-1:]:
        direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        direction += (
            alphas.pop() - grad_delta @ direction / (step @ grad_delta)
        ) * step
    return direction
