"""BM25 ranked text search with integer scores, backed by an index of K^2-treaps.

A *term* is a run of ASCII alphanumeric or non-ASCII characters, with A-Z lowercased. The
term-document matrix stores *impacts*: each term's contribution to a document's score before
inverse document frequency (IDF) weighting.

Each task splits its input documents into size-bounded shards and stores each shard's matrix as one
row, so postings are never shuffled and frequent terms cause no skew. A search sums the query terms'
document frequencies across shards, joins batches of queries to the shards, and merges the hits.
Each task carries every query's top-k scores from one shard to the next, so later shards expand
fewer treap nodes and return fewer hits.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemark.llm.frames import limit_arrow_batch_size, named, release_memory
from tidemark.llm.treap import TopKSearch, Treap, merge_top_k
from tidemark.llm.words import Words, cut, flat, iter_text_slices
from tidemark.operators.joins import Lookup
from tidemark.sources.scratch import (
    resolve_output_dir,
    materialize,
    materialize_with_metrics,
)

TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_SHARD_SCHEMA = """
    doc_ids array<long>, terms array<binary>, doc_counts array<long>,
    height int, top long, n_nodes long, nodes binary"""
_TREAP_FIELDS = ("height", "top", "n_nodes", "nodes")
_HITS_SCHEMA = "serial long, doc_id long, score long"
# Byte lookup table that lowercases A-Z and maps non-term bytes to a space.
_TERM_BYTES = np.frombuffer(
    bytes(
        byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
    ).lower(),
    np.uint8,
)
# Each shard is one large row, so Parquet must check the row group size after every row.
_WRITE_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": str(16 << 20),
}
_MAX_CACHED_BATCHES = 64


@dataclass(frozen=True)
class Bm25Params:
    """BM25 parameters for term frequency saturation (k1) and length normalization (b)."""

    k1_tenths: int = 12
    b_percent: int = 25

    def norms(self, lengths: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
        """Return ``k1 * (1 - b + b * length / avg_length)`` for each length, in thousandths."""
        b = self.b_percent
        percents = [
            100 - b + b * length * n_docs // n_terms for length in lengths.tolist()
        ]
        return self.k1_tenths * np.array(percents)


@dataclass(frozen=True)
class SizeLimits:
    """Size limits that affect speed and memory usage but never the result."""

    shard_docs: int = 4096
    shard_bytes: int = 8 << 20
    batch_terms: int = 65_536
    paths: int = 1 << 21
    """Maximum number of (query term, document) pairs covered by one treap traversal."""


@dataclass(frozen=True)
class LexicalIndex:
    """A sharded BM25 index of a corpus, stored in a Parquet directory."""

    shards: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        path: str | None = None,
        bm25_params: Bm25Params = Bm25Params(),
        sizes: SizeLimits = SizeLimits(),
        doc_id: str = "doc_id",
        text: str = "text",
    ) -> LexicalIndex:
        """Index every term in ``docs`` into a new directory, by default under the shared directory.

        Rows with a null id, null text or no terms are excluded from both the index and the corpus
        statistics. Long texts are not truncated. Duplicate rows are indexed as separate documents.
        Other columns are ignored, and empty input produces an empty index.
        """
        spark = docs.sparkSession
        schema = StructType.fromDDL(_SHARD_SCHEMA)
        limit_arrow_batch_size(spark)
        texts = docs.select(named(doc_id).cast("long"), named(text).cast("binary"))
        texts = texts.toDF("doc_id", "text").dropna()
        counts = texts.select("text").mapInArrow(
            _count_terms, "n_docs long, n_terms long"
        )
        corpus_stats = tuple(counts.groupBy().sum().first())
        arrow_schema = to_arrow_schema(schema)

        def index_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard in _split_into_shards(batches, sizes):
                yield from _indexed(shard, bm25_params, corpus_stats, arrow_schema)
            release_memory()

        path = resolve_output_dir(spark, path, "lexical-index")
        texts.mapInArrow(index_partition, schema).write.options(
            **_WRITE_OPTIONS
        ).parquet(path)
        return cls.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LexicalIndex:
        """Load a previously built index from ``path``."""
        return cls(spark.read.schema(_SHARD_SCHEMA).parquet(path))

    def search(
        self,
        queries: DataFrame,
        k: int,
        sizes: SizeLimits = SizeLimits(),
        query_id: str = "query_id",
        text: str = "text",
    ) -> DataFrame:
        """Return each query's top ``k`` hits as ``query_id``, ``rank``, ``doc_id`` and ``score``.

        Results are exact. Every occurrence of a term in a query counts. Only positive scores are
        returned, ranks start at 1, and ties are broken by ascending document id. Queries with null
        text or no indexed terms return no rows. Every query row is searched, including very long
        texts, duplicates and null ids. Other columns are ignored, and empty input returns no rows.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        limit_arrow_batch_size(queries.sparkSession)
        query_df = queries.select(
            F.monotonically_increasing_id(), named(query_id), named(text)
        )
        query_df = materialize(query_df.toDF("serial", "query_id", "text"))
        weighted_terms, (n_terms,) = materialize_with_metrics(
            self._weighted_terms(query_df), F.count("*")
        )
        n_batches = (n_terms or 0) // sizes.batch_terms + 1
        batches = weighted_terms.groupBy(
            F.pmod(F.xxhash64("serial"), n_batches).alias("batch")
        ).agg(F.expr("sort_array(collect_list(struct(serial, term, weight))) AS asked"))
        cells = self.shards.withColumn(
            "batch", F.expr(f"explode(sequence(0L, {n_batches} - 1))")
        )
        cells = Lookup.of(batches, ["batch"]).onto(cells.drop("doc_counts"), "inner")
        rank = F.row_number().over(
            Window.partitionBy("serial").orderBy(F.desc("score"), "doc_id")
        )
        return (
            cells.mapInArrow(partial(_search_shards, k, sizes), _HITS_SCHEMA)
            .withColumn("rank", rank)
            .where(F.col("rank") <= k)
            .join(query_df.drop("text"), "serial")
            .select("query_id", "rank", "doc_id", "score")
        )

    def _weighted_terms(self, queries: DataFrame) -> DataFrame:
        """Return each query's indexed terms, weighted by query term frequency times global IDF."""
        lowercased = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
        tokens = F.regexp_extract_all(lowercased, F.lit(TERM_PATTERN), 0)
        terms = queries.select(
            "serial", F.explode(tokens.cast("array<binary>")).alias("term")
        )
        terms = terms.groupBy("serial", "term").agg(F.count("*").alias("repeats"))
        term_lookup = Lookup.of(terms.select("term").distinct(), ["term"])
        doc_freqs = self.shards.selectExpr(
            "inline(arrays_zip(terms, doc_counts)) AS (term, df)"
        )
        if term_lookup.fits_broadcast:
            doc_freqs = term_lookup.onto(doc_freqs, "left_semi")
        n_docs = self.shards.agg(F.sum(F.size("doc_ids"))).scalar()
        idf = F.floor(1000 * F.ln((2 * n_docs + 2) / (2 * F.col("df") + 1)))
        doc_freqs = term_lookup.onto_even(
            doc_freqs.groupBy("term").agg(F.sum("df").alias("df")), "inner"
        )
        return (
            Lookup.of(doc_freqs.select("term", idf.alias("rarity")), ["term"])
            .where("rarity > 0")
            .onto(terms, "inner")
            .selectExpr("serial", "term", "repeats * rarity AS weight")
        )


def _tokenise(texts: pa.Array) -> Words:
    data, offsets = flat(texts)
    return Words.of(cut(_TERM_BYTES[data], offsets))


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for texts in (batch["text"] for batch in batches):
        for text_slice in iter_text_slices(texts):
            counts = _tokenise(texts[text_slice]).counts
            yield pa.record_batch(
                {"n_docs": [np.count_nonzero(counts)], "n_terms": [counts.sum()]}
            )


def _split_into_shards(
    batches: Iterable[pa.RecordBatch], sizes: SizeLimits
) -> Iterator[pa.RecordBatch]:
    """Split rows into shards, each ending with the row that reaches the document or byte limit."""
    buffered = []
    docs_left = sizes.shard_docs
    bytes_left = sizes.shard_bytes
    for batch in batches:
        while len(batch):
            end_offsets = flat(batch["text"])[1][1:]
            n = min(docs_left, np.searchsorted(end_offsets, bytes_left) + 1, len(batch))
            buffered = [*buffered, batch[:n]]
            batch = batch[n:]
            docs_left = docs_left - n
            bytes_left = bytes_left - end_offsets[n - 1]
            if min(docs_left, bytes_left) <= 0:
                yield pa.concat_batches(buffered)
                buffered = []
                docs_left = sizes.shard_docs
                bytes_left = sizes.shard_bytes
    if buffered:
        yield pa.concat_batches(buffered)


def _indexed(
    docs: pa.RecordBatch,
    bm25_params: Bm25Params,
    corpus_stats: tuple[int, int],
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Yield the index row for one shard, or nothing if the shard has no terms.

    Terms are sorted by document frequency and documents by length. This clusters similar impacts,
    which keeps each submatrix's maximum a tight upper bound on its other values.
    """
    tokens = _tokenise(docs["text"])
    if not tokens.counts.any():
        return
    vocabulary, token_ids = tokens.vocabulary()
    postings = token_ids.astype(np.int64) * len(docs) + tokens.owners()
    postings, term_freqs = np.unique(postings, return_counts=True)
    term_idx, doc_idx = np.divmod(postings, len(docs))
    impacts = (
        10**9
        * term_freqs
        // (
            1000 * term_freqs + bm25_params.norms(tokens.counts, *corpus_stats)[doc_idx]
        )
    )
    doc_freqs = np.bincount(term_idx)
    term_order = np.argsort(-doc_freqs)
    doc_order = np.argsort(-tokens.counts)
    treap = Treap.of(
        np.argsort(term_order)[term_idx], np.argsort(doc_order)[doc_idx], impacts
    )
    list_columns = {
        "doc_ids": docs["doc_id"].take(doc_order[: np.count_nonzero(tokens.counts)]),
        "terms": pc.binary_slice(vocabulary.take(term_order), 0, -1),
        "doc_counts": pa.array(doc_freqs[term_order]),
    }
    row = {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in list_columns.items()
    }
    row |= {name: [value] for name, value in treap.pack().items()}
    yield pa.record_batch(row).cast(schema)


def _search_shards(
    k: int, sizes: SizeLimits, cells: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Search each (shard, query batch) pair and yield hits that reach this task's running top k."""

    @lru_cache(_MAX_CACHED_BATCHES)
    def get_top_scores(batch_id: int, n_queries: int) -> np.ndarray:
        return np.zeros((n_queries, k), np.int64)

    for cell in (row for rows in cells for row in rows.to_struct_array()):
        query_terms = cell["asked"].values
        doc_ids = cell["doc_ids"].values.to_numpy()
        serials, query_idx = np.unique(query_terms.field("serial"), return_inverse=True)
        top_scores = get_top_scores(cell["batch"].as_py(), len(serials))
        term_idx = (
            pc.index_in(query_terms.field("term"), cell["terms"].values)
            .fill_null(-1)
            .to_numpy()
        )
        matched_terms = np.stack([query_idx, term_idx, query_terms.field("weight")])[
            :, term_idx >= 0
        ]
        treap = Treap.unpack(**{name: cell[name].as_py() for name in _TREAP_FIELDS})
        for (term_queries, *weighted_rows), columns in _batch_query_terms(
            matched_terms, len(doc_ids), sizes.paths
        ):
            active_queries, term_queries = np.unique(term_queries, return_inverse=True)
            scores = TopKSearch(treap, term_queries, *weighted_rows).sums(
                columns, top_scores[active_queries]
            )
            top_scores[active_queries] = merge_top_k(top_scores[active_queries], scores)
            yield _top_k_hits(
                serials[active_queries],
                doc_ids[columns.start : columns.stop],
                scores,
                k,
            )
    release_memory()


def _batch_query_terms(
    terms: np.ndarray, n_docs: int, max_pairs: int
) -> Iterator[tuple[np.ndarray, range]]:
    """Yield (terms, document range) chunks sized by ``max_pairs``, never splitting a query."""
    query_starts = np.searchsorted(terms[0], terms[0])
    chunk_ids = query_starts // max(max_pairs // n_docs // 2, 1)
    for chunk in (
        np.split(terms, np.flatnonzero(np.diff(chunk_ids)) + 1, axis=1)
        if terms.size
        else ()
    ):
        width = max(max_pairs // chunk.shape[1], 1)
        for start in range(0, n_docs, width):
            yield chunk, range(start, min(start + width, n_docs))


def _top_k_hits(
    serials: np.ndarray, doc_ids: np.ndarray, scores: np.ndarray, k: int
) -> pa.RecordBatch:
    """Return at most ``k`` hits per query, even when many duplicate documents tie."""
    query_idx, doc_idx = np.nonzero(scores)
    order = np.lexsort((doc_ids[doc_idx], -scores[query_idx, doc_idx], query_idx))
    top_k = order[np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k]
    query_idx = query_idx[top_k]
    doc_idx = doc_idx[top_k]
    hits = {
        "serial": serials[query_idx],
        "doc_id": doc_ids[doc_idx],
        "score": scores[query_idx, doc_idx],
    }
    return pa.record_batch(hits)
