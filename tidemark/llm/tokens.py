"""Tokenize documents into chunks of token ids that fit in a training sequence."""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.frames import limit_arrow_batch_size, named, release_memory
from tidemark.llm.words import cut, flat, iter_text_slices, encode_utf8

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
TOKEN_ID_DTYPE = np.dtype("<u4")

_SLICE_BYTES = 2 << 20
_CACHE_BYTES = 16 << 20
_WORDS_PER_CALL = 64


def _byte_set(*values: range | bytes) -> np.ndarray:
    return np.isin(np.arange(256), [byte for group in values for byte in group])


_ASCII_LETTER = _byte_set(range(0x41, 0x5B), range(0x61, 0x7B))
_WORD_TERMINATOR = _byte_set(b".,;:!?\n")
# Lead bytes of UTF-8 characters that cannot be whitespace.
_VISIBLE_LEAD_BYTE = _byte_set(range(0x21, 0x7F), range(0xC3, 0xE1), range(0xE4, 0xF5))


def tokenize_into_chunks(
    docs: DataFrame,
    max_tokens: int = 2048,
    tokenizer_file: str | None = None,
    end_id: int = 0,
    id_bytes: int = 4,
    text: str = "text",
) -> DataFrame:
    """Tokenize each document and return one row per chunk, dropping the text column.

    ``end_id`` is appended to each document's token ids. Documents longer than ``max_tokens`` are
    split into full-size chunks, of which only the first may be shorter. Adds the columns ``piece``
    (zero-based chunk index), ``start`` (token offset in the document), ``length`` and ``ids``
    (little-endian unsigned integers of ``id_bytes`` bytes each). Two-byte ids halve the size, but
    raise an error if an id does not fit.

    A null or empty text produces only ``end_id``. Special token strings are encoded as plain text.
    Duplicate rows each produce their own chunks, and empty input gives empty output.
    ``tokenizer_file`` is a ``tokenizers`` JSON file, read from ``$TOKENIZER_DIR`` by default and
    only needed on the driver. Other columns are preserved unless their names collide with an
    output column.
    """
    limit_arrow_batch_size(docs.sparkSession)
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        path.read_text(encoding="utf-8")
    )
    chunk_fields = {
        "piece": "integer",
        "start": "long",
        "length": "long",
        "ids": "binary",
    }
    passthrough_cols = [
        name
        for name in docs.columns
        if name != text and name.lower() not in chunk_fields
    ]
    schema = docs.select(*map(named, passthrough_cols)).schema
    for name, data_type in chunk_fields.items():
        schema = schema.add(name, data_type)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each task has one core, so tokenizer threads would only add contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = Encoder(tokenizer_json.value)
        for batch in batches:
            *passthrough_arrays, texts = batch.columns
            for part in iter_text_slices(texts, _SLICE_BYTES):
                ids, offsets = encoder.encode(texts[part])
                terminated_ids = pa.array(np.insert(ids, offsets[1:], end_id)).cast(
                    f"uint{8 * id_bytes}"
                )
                stored_ids = np.asarray(terminated_ids, f"<u{id_bytes}")
                doc_indices, chunk_arrays = _pieces(
                    stored_ids, np.diff(offsets) + 1, max_tokens
                )
                repeated_arrays = [
                    column[part].take(doc_indices) for column in passthrough_arrays
                ]
                yield pa.record_batch(
                    [*repeated_arrays, *chunk_arrays], names=schema.names
                )
        del encoder
        release_memory()

    input_df = docs.select(
        *map(named, passthrough_cols), encode_utf8(F.make_valid_utf8(named(text)))
    )
    return input_df.toDF(
        *[f"column{n}" for n in range(len(passthrough_cols) + 1)]
    ).mapInArrow(tokenize_batches, schema)


def checksum(ids: Column | str, id_bytes: int) -> Column:
    """Compute the CRC-32 of the token ids as 32-bit integers, regardless of their storage width."""

    @F.arrow_udf("long")
    def crc32_udf(chunks: pa.Array) -> pa.Array:
        widened = (
            np.frombuffer(chunk, f"<u{id_bytes}").astype(TOKEN_ID_DTYPE)
            for chunk in chunks.to_pylist()
        )
        return pa.array(map(zlib.crc32, widened), pa.int64())

    return crc32_udf(ids)


class Encoder:
    """Tokenizer wrapper that caches token ids by word within a task, without changing the output.

    Byte-level BPE splits text at words and punctuation before applying merges, so the segments
    between those boundaries can be cached independently. Other tokenizers are given whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        settings = json.loads(tokenizer_json)
        self._by_word = _splits_at_words(settings)
        if self._by_word:
            # Byte-level tokens use one character per byte, so string length equals byte length.
            vocabulary = settings["model"]["vocab"]
            self._token_bytes = np.bincount(
                list(vocabulary.values()), list(map(len, vocabulary))
            )
            self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the ``len(texts) + 1`` offsets that delimit each text."""
        if not self._by_word:
            return self._tokenize(texts)
        data, offsets = flat(texts)
        split_points = _find_safe_split_points(data, offsets)
        words = cut(data, split_points).dictionary_encode()
        ids, ends = flat(self._look_up(words.dictionary).take(words.indices))
        return (
            ids.view(TOKEN_ID_DTYPE),
            ends[np.searchsorted(split_points, offsets)] // TOKEN_ID_DTYPE.itemsize,
        )

    def _forget(self) -> None:
        self._words = self._ids = pa.array([], pa.large_binary())

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        if self._words.nbytes > _CACHE_BYTES:
            self._forget()
        # Arrow builds the hash table from the second argument, so pass the smaller array there.
        matches = pc.index_in(self._words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[matches.drop_null().to_numpy()] = np.flatnonzero(
            matches.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._learn(distinct_words.take(misses))
        return self._ids.take(cache_indices)

    def _learn(self, words: pa.Array) -> None:
        """Tokenize and cache words, concatenating them only at safe split points to reduce overhead."""
        data, offsets = flat(words)
        can_concat = np.isin(offsets, _find_safe_split_points(data, offsets[:0]))
        can_concat[::_WORDS_PER_CALL] = False
        ids, _ = self._tokenize(cut(data, offsets[~can_concat]))
        ends = np.searchsorted(np.cumsum(self._token_bytes[ids]), offsets, "right")
        self._words = pa.concat_arrays([self._words, words])
        self._ids = pa.concat_arrays(
            [self._ids, cut(ids.view(np.uint8), ends * TOKEN_ID_DTYPE.itemsize)]
        )

    def _tokenize(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        strings = texts.cast(pa.large_string()).to_pylist()
        encodings = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        ids = pa.array(
            [encoding.ids for encoding in encodings], pa.large_list(pa.uint32())
        )
        return ids.values.to_numpy().astype(TOKEN_ID_DTYPE), ids.offsets.to_numpy()


def _splits_at_words(settings: dict) -> bool:
    pre_tokenizer = settings.get("pre_tokenizer") or {}
    return (
        settings.get("normalizer") is None
        and all(token["special"] for token in settings["added_tokens"])
        and settings["model"].get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
    )


def _find_safe_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets where the tokenizer always splits, regardless of the surrounding text."""
    is_split = np.zeros(len(data) + 1, bool)
    is_split[:-2] = (data[:-1] == ord(" ")) & _VISIBLE_LEAD_BYTE[data[1:]]
    is_split[1:-1] |= _ASCII_LETTER[data[:-1]] & _WORD_TERMINATOR[data[1:]]
    is_split[offsets] = True
    return np.flatnonzero(is_split)


def _pieces(
    ids: np.ndarray, doc_lengths: np.ndarray, max_tokens: int
) -> tuple[np.ndarray, list]:
    """Split token ids into chunks and return each chunk's document index and the chunk columns."""
    n_chunks = -(-doc_lengths // max_tokens)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), n_chunks)
    chunk_indices = (
        np.arange(len(doc_indices)) - (np.cumsum(n_chunks) - n_chunks)[doc_indices]
    )
    end = (
        doc_lengths[doc_indices]
        - (n_chunks[doc_indices] - 1 - chunk_indices) * max_tokens
    )
    length = np.minimum(end, max_tokens)
    packed = cut(ids.view(np.uint8), np.append(0, np.cumsum(length)) * ids.itemsize)
    return doc_indices, [
        chunk_indices.astype(np.int32),
        end - length,
        length,
        packed.cast(pa.binary()),
    ]
