"""Cross-document line deduplication, for boilerplate such as menus, footers and licences.

Only line hashes are sorted: they are range-partitioned by hash, then ordered by document and
position within each hash. The first row for a hash identifies the document that keeps the line. The
result is a compressed bitmap of the lines each document keeps, so finding duplicates shuffles no
text. Only built-in Spark functions are used.

Lines are split on line feeds and compared after trimming ASCII whitespace and lowercasing A-Z. Two
lines are considered equal if their 128-bit hashes match.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.frames import restore_columns, named, set_aside
from tidemark.operators.joins import Lookup, shuffle_partitions
from tidemark.sources.scratch import materialize_with_metrics

MIN_LENGTH = 10

_DOCUMENT_KEYS = ["doc_id", "text_hash"]
_HASH_COLUMNS = ["high", "low"]
_WHITE_SPACE = " \t\n\x0b\x0c\r"
_WORD_BITS = 64
# Rows sampled per partition. A line is a hot key if it fills an estimated quarter of a partition.
_SAMPLE_PER_PARTITION = 100


def build_keep_bitmaps(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_dropped`` and ``keep`` for documents that lose lines.

    A line of at least ``min_length`` code points is kept only in the lowest-id document containing
    it, which keeps every occurrence. Bit ``i`` of the bitmap is set if line ``i`` is kept. ``keep``
    is run-length encoded: each entry holds a 64-bit word with at least one cleared bit (``bits``)
    and the number of all-ones words omitted before it (``full``).

    Rows with the same id count as one document and are not deduplicated against each other; each
    distinct text gets its own bitmap. Null ids sort last. Null and empty texts lose no lines, long
    texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    lines = _hash_lines(_with_document_keys(docs, doc_id, text), min_length)
    lines, (n_lines,) = materialize_with_metrics(lines, F.count("*"))
    duplicates = _with_first_document(lines, n_lines or 0).where(
        "NOT doc_id <=> first_doc"
    )
    bitmap_words = duplicates.groupBy(
        *_DOCUMENT_KEYS, F.expr(f"int(position DIV {_WORD_BITS}) AS word")
    ).agg(F.expr(f"~bit_or(shiftleft(1L, position % {_WORD_BITS})) AS bits"))
    run_length_sql = """transform(words, (own, i) -> struct(
        own.word - ifnull(get(words, i - 1).word, -1) - 1 AS full, own.bits AS bits)) AS keep"""
    return (
        bitmap_words.groupBy(*_DOCUMENT_KEYS)
        .agg(
            F.expr("sum(bit_count(~bits)) AS n_dropped"),
            F.expr("sort_array(collect_list(struct(word, bits))) AS words"),
        )
        .selectExpr(*_DOCUMENT_KEYS, "n_dropped", run_length_sql)
    )


def apply_bitmaps(
    docs: DataFrame, bitmaps: DataFrame, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Filter each row's lines by its bitmap, adding ``n_dropped`` and the original ``n_lines``.

    Text is left unchanged if it has no bitmap or was modified after the bitmaps were built. Null
    text stays null and counts as one line. Text that loses every line becomes an empty string. All
    other columns are preserved, except that ``n_lines`` and ``n_dropped`` are overwritten.
    """
    joined = Lookup.of(bitmaps, _DOCUMENT_KEYS).onto(
        _with_document_keys(docs, doc_id, text)
    )
    n_newlines = F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n")))
    output_columns = {
        "n_lines": (F.zeroifnull(n_newlines) + 1).cast("long"),
        "n_dropped": F.zeroifnull("n_dropped"),
        text: F.when(F.isnull("keep"), F.col("text")).otherwise(_deduplicated_text()),
    }
    return restore_columns(joined, **output_columns)


def remove_repeated_lines(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate lines in ``docs`` using :func:`build_keep_bitmaps` and :func:`apply_bitmaps`."""
    return apply_bitmaps(
        docs, build_keep_bitmaps(docs, min_length, doc_id, text), doc_id, text
    )


def _with_document_keys(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    text_col = named(text)
    return set_aside(
        docs, doc_id=named(doc_id), text=text_col, text_hash=F.xxhash64(text_col)
    )


def _hash_lines(keyed_docs: DataFrame, min_length: int) -> DataFrame:
    """Return the hash, document keys and ``position`` of each line that meets ``min_length``."""
    lines = keyed_docs.select(
        *_DOCUMENT_KEYS, F.posexplode(F.split("text", "\n")).alias("position", "line")
    )
    trimmed = lines.withColumn("line", F.btrim("line", F.lit(_WHITE_SPACE)))
    # lower() is much faster than translate(), but they are equivalent only for ASCII text.
    lowercased = F.when(
        F.length("line") == F.octet_length("line"), F.lower("line")
    ).otherwise(F.translate("line", string.ascii_uppercase, string.ascii_lowercase))
    return (
        trimmed.where(F.length("line") >= min_length)
        .withColumn("line", lowercased)
        .selectExpr(
            "xxhash64(0, line) AS high",
            "xxhash64(1, line) AS low",
            *_DOCUMENT_KEYS,
            "position",
        )
    )


def _with_first_document(lines: DataFrame, n_lines: int) -> DataFrame:
    """Add ``first_doc`` in a single pass over the lines, sorted by hash, document and position.

    Range partitioning may split a hot key at any document boundary. Its first row is then not
    visible from every partition, so ``first_doc`` is precomputed and joined in for hot keys.
    """
    flagged = _find_hot_keys(lines, n_lines).onto_even(lines)
    salted = flagged.withColumn("part", F.when(F.col("is_common"), F.col("doc_id")))
    partition_cols = [*_HASH_COLUMNS, "part"]
    sort_cols = [F.asc_nulls_last("doc_id"), "position"]
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        salted.repartitionByRange(*partition_cols)
        .sortWithinPartitions(*partition_cols, *sort_cols)
        .withColumn(
            "first_doc", F.coalesce("first_doc", F.first("doc_id").over(window))
        )
    )


def _find_hot_keys(lines: DataFrame, n_lines: int) -> Lookup:
    """Return the skewed hashes, at most about four per partition, with their ``first_doc``.

    Sampling picks the hashes, which only affects load balancing: ``first_doc`` uses all rows.
    """
    sample_size = _SAMPLE_PER_PARTITION * shuffle_partitions(lines.sparkSession)
    sample = lines.sample(min(sample_size / max(n_lines, 1), 1.0), seed=0)
    hot_keys = (
        sample.groupBy(*_HASH_COLUMNS)
        .count()
        .where(F.col("count") >= _SAMPLE_PER_PARTITION / 4)
    )
    hot_lines = Lookup.of(hot_keys, _HASH_COLUMNS).onto_even(lines, "left_semi")
    first_docs = hot_lines.groupBy(*_HASH_COLUMNS).agg(
        F.min("doc_id").alias("first_doc")
    )
    return Lookup.of(first_docs.withColumn("is_common", F.lit(True)), _HASH_COLUMNS)


def _deduplicated_text() -> Column:
    bitmap_sql = "flatten(transform(keep, run -> array_append(array_repeat(-1L, run.full), run.bits)))"
    is_kept_sql = f"getbit(ifnull(get(words, int(i DIV {_WORD_BITS})), -1L), i % {_WORD_BITS}) = 1"
    lines_sql = rf"filter(split(text, '\n'), (line, i) -> {is_kept_sql})"
    # Bind the bitmap to a lambda argument so it is decoded once rather than once per line.
    return F.array_join(
        F.expr(f"transform(array({bitmap_sql}), words -> {lines_sql})[0]"), "\n"
    )
