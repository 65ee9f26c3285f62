"""Tokenization for the corpus operators: words are delimited by ASCII whitespace.

Spark SQL functions match words with :data:`WORD_PATTERN`. Inside tasks, :class:`Words` applies the
same tokenization, vectorized over a batch of texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 1 << 20

_SPACE_BYTE = 0x20


def word_count(text: Column | str) -> Column:
    """Count the words in a text, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def encode_utf8(text: Column | str) -> Column:
    """Encode text as the UTF-8 bytes passed to tasks, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated bytes, and their start offsets plus the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def cut(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split a byte buffer at the offsets into an Arrow binary array; inverse of :func:`flat`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def iter_text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Iterate over slices of whole texts, about ``size`` bytes each, to bound task memory."""
    slice_ids = flat(texts)[1][:-1] // size
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def find_word_boundaries(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of each word in the output of :func:`flat`."""
    is_word_byte = (data != _SPACE_BYTE) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    continues_word[offsets] = False
    return (
        np.flatnonzero(is_word_byte & ~continues_word[:-1]),
        np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1,
    )


def reduce_segments(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce the values between consecutive offsets with ``ufunc``; empty segments yield 0."""
    is_nonempty = np.diff(offsets) > 0
    result = np.zeros(len(is_nonempty), values.dtype)
    result[is_nonempty] = ufunc.reduceat(values, offsets[:-1][is_nonempty])
    return result


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, with words indexed consecutively across the batch."""

    spaced: np.ndarray
    """The concatenated bytes of all words, each followed by one space."""
    bounds: np.ndarray
    """The start offset of each word in ``spaced``, followed by the length of ``spaced``."""
    first: np.ndarray
    """The index of each text's first word, followed by the total word count."""

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = False) -> Words:
        """Tokenize non-null texts, lowercasing ASCII letters if ``lower`` is set."""
        data, offsets = flat(texts)
        data = np.insert(data, offsets[1:], _SPACE_BYTE)
        offsets = offsets + np.arange(len(offsets))
        data[(data >= 0x09) & (data <= 0x0D)] = _SPACE_BYTE
        if lower:
            data[(data >= ord("A")) & (data <= ord("Z"))] += ord("a") - ord("A")
        keep_mask = data != _SPACE_BYTE
        word_ends = np.flatnonzero(keep_mask[:-1] & ~keep_mask[1:]) + 1
        keep_mask[word_ends] = True
        word_bytes = data[keep_mask]
        word_offsets = np.append(0, np.flatnonzero(word_bytes == _SPACE_BYTE) + 1)
        return cls(word_bytes, word_offsets, np.searchsorted(word_ends, offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.first)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        """Return the distinct words, with trailing spaces, and each word's index among them."""
        encoded = cut(self.spaced, self.bounds).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is deterministic across tasks."""
        vocab, word_ids = self.vocabulary()
        hashes = map(xxhash.xxh3_64_intdigest, vocab.to_numpy(zero_copy_only=False))
        return np.fromiter(hashes, np.uint64, len(vocab))[word_ids]
