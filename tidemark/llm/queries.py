"""Queries that run the corpus operators with production settings on a directory of tables.

Each table is a Parquet file or directory named ``<name>.parquet``:

- ``documents``: doc_id, text, lang, source, n_chars
- ``labels``: doc_id, quality (0 or 1), toxic (0 or 1); labelled documents only
- ``pages``: page_id, url, html
- ``embeddings``: vec_id, embedding, label
- ``benchmark``: item_id, text
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.captures import assemble_captures
from tidemark.llm.curriculum import Curriculum, assign_positions
from tidemark.llm.grading import grade_documents, train_grader
from tidemark.llm.language import identify_languages, train_language_model
from tidemark.llm.lexical import LexicalIndex
from tidemark.llm.line_dedup import remove_repeated_lines
from tidemark.llm.negatives import mine_negatives
from tidemark.llm.packing import pack
from tidemark.llm.repetition import evaluate_repetition
from tidemark.llm.simhash import find_near_duplicate_groups
from tidemark.llm.suffix_dedup import remove_repeated_passages
from tidemark.llm.tokens import tokenize_into_chunks
from tidemark.llm.top_k import search
from tidemark.llm.url_filter import (
    ALLOW,
    BLOCK,
    ListedRule,
    evaluate_on_holdout,
    classify_urls,
    mine_rules,
    extract_path,
    url_tokens,
)
from tidemark.llm.vectors import quantise
from tidemark.llm.warc import read_records, build_transaction_records, write_archives
from tidemark.llm.words import word_count
from tidemark.operators.joins import Lookup, spread
from tidemark.sources.scratch import resolve_output_dir
from tidemark.sources.tables import read_with_inferred_schema

# Average weights of 3, 1 and 2: the highest weight decays while the others ramp up.
CURRICULUM = Curriculum([(4.0, 2.0), (0.5, 1.5), (1.5, 2.5)], budget=1.5, max_epochs=2)

URL_RULES = (
    ListedRule(ALLOW, "org", "/"),
    ListedRule(BLOCK, "example.org", "/es/"),
    ListedRule(BLOCK, "example.org", "/en/1"),
    ListedRule(ALLOW, "com", "/fr/"),
    ListedRule(BLOCK, "com", "/de/"),
)

# Hostname keywords that indicate adult, gambling, drug-selling or advertising sites.
UNWANTED_HOST_WORDS = "adult,ads,bets,betting,casino,pills,poker,porn,spam,viagra,xxx"

JUNK, TOXIC, CLEAN = 0, 1, 2

HTML_RESPONSE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that already occur earlier in the corpus."""
    return remove_repeated_passages(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )


def archive_round_trip(pages: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write pages and their HTTP ``request`` to WARC, then read back and summarise each capture."""
    fetches = pages.select(
        F.col("page_id").alias("id"),
        "url",
        F.current_timestamp().alias("fetched_at"),
        "request",
        F.lit(HTML_RESPONSE).alias("response"),
        F.col("html").alias("payload"),
    )
    archive_dir = resolve_output_dir(pages.sparkSession, output_dir, "archives")
    records = read_records(
        write_archives(build_transaction_records(fetches), archive_dir)
    )
    metadata = F.when(
        F.col("record_type") == "metadata", F.col("payload").cast("string")
    )
    summaries = records.select(
        "record_id",
        "record_type",
        "concurrent_to",
        "refers_to",
        F.regexp_extract(metadata, r"^id: (\S+)", 1).try_cast("long").alias("page_id"),
        F.length("payload").cast("long").alias("n_bytes"),
        F.sha1("payload").alias("digest"),
    )
    return assemble_captures(summaries).selectExpr(
        "get(metadata, 0).page_id AS page_id",
        "coalesce(original.response, response).n_bytes AS payload_bytes",
        "coalesce(original.response, response).digest AS payload_digest",
        "response.record_type AS record_type",
        "get(original.metadata, 0).page_id AS refers_to",
        "size(requests) AS n_requests",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 2,048-token sequences and return their positions and checksums."""
    chunks = tokenize_into_chunks(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )
    return pack(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    labelled_urls: str | None = None,
    unwanted_words: str = UNWANTED_HOST_WORDS,
) -> DataFrame:
    """Allow or block each page's URL by the listed rules, falling back to rules mined from labels.

    ``labelled_urls`` is the path to a Parquet table of ``url`` and ``blocked``. If it is omitted, a
    page is labelled as blocked when its host contains one of the comma-separated
    ``unwanted_words``. Other pages inherit the label, if any, of the document whose id ends the
    URL path.
    """
    pages = read_with_inferred_schema(spark, data_dir, "pages").select("page_id", "url")
    mined_rules = mine_rules(
        _load_url_labels(spark, data_dir, labelled_urls, unwanted_words)
    )
    return classify_urls(pages, mined_rules, URL_RULES).drop("url")


def url_rule_quality(
    spark: SparkSession,
    data_dir: str,
    labelled_urls: str | None = None,
    unwanted_words: str = UNWANTED_HOST_WORDS,
) -> DataFrame:
    """Compute the precision and recall of the mined URL rules on a 20% holdout set."""
    return evaluate_on_holdout(
        _load_url_labels(spark, data_dir, labelled_urls, unwanted_words)
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every 20th embedding by inner product, excluding itself.

    Embeddings are quantised with a scale factor of 64.
    """
    embeddings = read_with_inferred_schema(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantise("embedding", 64).alias("vector"))
    return search(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict expected grades (junk < toxic < clean) and mark likely clean documents as kept."""
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    model = train_grader(
        Lookup.of(_load_ratings(spark, data_dir), ["doc_id"]).onto_even(docs, "inner")
    )
    return grade_documents(docs, model, min_grade=CLEAN).drop("text")


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repeat counts, and whether it passes the rules."""
    return evaluate_repetition(
        _read_documents(spark, data_dir).select("doc_id", "text")
    ).drop("text")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 20% ``held_out`` split from training."""
    is_held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True)
    )
    docs = _read_documents(spark, data_dir).select(
        "doc_id", is_held_out.alias("held_out"), "text", "lang"
    )
    model = train_language_model(docs.where("NOT held_out"))
    return identify_languages(docs.drop("lang"), model).drop("text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the curriculum samples from each document, ordered by first use."""
    doc_sizes = _read_documents(spark, data_dir).select(
        "doc_id", word_count("text").alias("size"), "source"
    )
    scheduled = assign_positions(doc_sizes, CURRICULUM, F.col("size"))
    n_sampled = (F.col("size") * F.size("positions")).alias("taken")
    report = scheduled.select(
        "doc_id", "size", "source_size", "target", n_sampled, "source", "positions"
    )
    return report.orderBy(F.get("positions", 0).asc_nulls_last(), "doc_id")


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents by BM25 score for each benchmark item."""
    index = LexicalIndex.build(_read_documents(spark, data_dir))
    hits = index.search(
        read_with_inferred_schema(spark, data_dir, "benchmark"),
        k=20,
        query_id="item_id",
    )
    return hits.withColumnRenamed("query_id", "item_id")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across documents; return line counts and a hash of the remaining text."""
    deduplicated = remove_repeated_lines(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256")
    )


def training_triples(embeddings: DataFrame) -> DataFrame:
    """Mine 5 positives for every 100th embedding, and 10 hard negatives per positive.

    Embeddings are quantised with a scale factor of 256.
    """
    vectors = embeddings.select(
        "vec_id", quantise("embedding", 256).alias("vector"), "label"
    )
    return mine_negatives(vectors, vectors.where("vec_id % 100 = 0"))


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build (anchor, positive, hard negative) triples from the labelled embeddings."""
    return training_triples(read_with_inferred_schema(spark, data_dir, "embeddings"))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_with_inferred_schema(spark, data_dir, "documents"))


def _load_url_labels(
    spark: SparkSession, data_dir: str, labels_path: str | None, unwanted_words: str
) -> DataFrame:
    if labels_path is not None:
        return spark.read.parquet(labels_path)
    pages = read_with_inferred_schema(spark, data_dir, "pages").select("url")
    url_doc_id = F.regexp_extract(
        extract_path("url"), r"/(\d+)(?:/|\.\w+)?$", 1
    ).try_cast("long")
    blocked_tokens = F.lit([f"host:{word}" for word in unwanted_words.split(",")])
    is_blocked_host = F.arrays_overlap(url_tokens("url"), blocked_tokens)
    rated_pages = pages.where(~is_blocked_host).join(
        _load_ratings(spark, data_dir), url_doc_id == F.col("doc_id")
    )
    labels = rated_pages.select("url", (F.col("grade") < CLEAN).alias("blocked"))
    return labels.union(pages.where(is_blocked_host).select("url", F.lit(True)))


def _load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each labelled document's grade, taking the lowest if it has several."""
    grade = (
        F.when(F.col("quality") == 0, JUNK)
        .when(F.col("toxic") == 1, TOXIC)
        .when((F.col("quality") == 1) & (F.col("toxic") == 0), CLEAN)
    )
    labels = read_with_inferred_schema(spark, data_dir, "labels")
    return labels.groupBy("doc_id").agg(F.min(grade).alias("grade")).dropna()
