"""Brute-force DuckDB reference implementations of the corpus queries, where expressible in SQL."""

_WORDS = r"""
    SELECT *, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
"""

REMOVED_WORDS = f"""
WITH split AS ({_WORDS}),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 48)) AS start,
        unnest([md5(array_to_string(words[i:i + 49], ' ')) FOR i IN range(1, len(words) - 48)])
            AS run
    FROM split
),
repeated AS (
    SELECT doc_id, start FROM windows
    QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, start) > 1
),
covered AS (SELECT doc_id, unnest(range(start, start + 50)) AS word FROM repeated)
SELECT doc_id, count(DISTINCT word) AS n_removed_words
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

LISTED_URL_RULES = """
WITH listed(rule_host, rule_path) AS (
    VALUES ('org', '/'), ('example.org', '/es/'), ('example.org', '/en/1'),
        ('com', '/fr/'), ('com', '/de/')
),
parts AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, max_by(rule_host || rule_path, len(rule_host || rule_path)) AS rule
FROM parts LEFT JOIN listed
    ON (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)
GROUP BY ALL
"""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id != v.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score
FROM scored
QUALIFY rank <= 20
"""

REPETITION_COUNTS = rf"""
WITH split AS ({_WORDS}),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS start,
        unnest([array_to_string(words[i:i + 2], ' ') FOR i IN range(1, len(words) - 1)]) AS run
    FROM split
),
repeated AS (
    SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
),
covered AS (
    SELECT doc_id, count(DISTINCT start + step) AS n
    FROM repeated, range(3) steps(step) GROUP BY ALL
),
lined AS (
    SELECT *, [
        line FOR line IN string_split(coalesce(text, ''), chr(10))
        IF regexp_matches(line, '[^\x20\x09-\x0D]')
    ] AS lines
    FROM split
)
SELECT doc_id,
    len(words) AS n_words,
    coalesce(list_sum([length(word) FOR word IN words]), 0)::BIGINT AS word_chars,
    len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM lined LEFT JOIN covered USING (doc_id)
"""

SOURCE_TARGETS = f"""
WITH sized AS (SELECT doc_id, source, len(words) AS size FROM ({_WORDS})),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
        [3, 1, 2][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source
),
levels AS (
    SELECT (1.5 * sum(source_size) OVER () - 2 * coalesce(sum(source_size) OVER fuller, 0))::DOUBLE
        / (sum(weight) OVER () - coalesce(sum(weight) OVER fuller, 0)) AS level
    FROM sources
    WINDOW fuller AS (
        ORDER BY source_size / weight, source ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT doc_id, size, source_size,
    least(2 * source_size, weight * (SELECT max(level) FROM levels)) AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""

_LOWER_TEMPLATE = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_TERMS = rf"""
    unnest(regexp_extract_all({_LOWER_TEMPLATE.format("text")}, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'))
"""

RANKED_DOCUMENTS = f"""
WITH postings AS (
    SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, {_TERMS} AS term FROM documents)
    GROUP BY ALL
),
lengths AS (SELECT doc_id, sum(tf) AS n FROM postings GROUP BY ALL),
totals AS (SELECT count(*) AS n_docs, sum(n) AS n_terms FROM lengths),
weights AS (
    SELECT term, floor(1000 * ln((2 * n_docs + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM postings, totals GROUP BY term, n_docs
),
scored AS (
    SELECT item_id, doc_id,
        sum(w * (1000000000 * tf // (1000 * tf + 12 * (75 + 25 * n * n_docs // n_terms))))::BIGINT
            AS score
    FROM (SELECT item_id, {_TERMS} AS term FROM benchmark)
    JOIN weights USING (term) JOIN postings USING (term) JOIN lengths USING (doc_id), totals
    GROUP BY ALL
)
SELECT item_id,
    (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank,
    doc_id, score
FROM scored
WHERE score > 0
QUALIFY rank <= 20
"""

_LINE_KEY = _LOWER_TEMPLATE.format(
    r"regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g')"
)

DEDUPLICATED_LINES = f"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS position FROM split
),
judged AS (
    SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped
    FROM (SELECT *, {_LINE_KEY} AS key FROM lines)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), ''))
        AS kept_sha256
FROM judged
GROUP BY doc_id
"""

HARD_NEGATIVES = """
WITH vectors AS (
    SELECT vec_id, label, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE label IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scored AS (
    SELECT a.vec_id AS anchor_id, v.vec_id, a.label = v.label AS alike,
        list_dot_product(a.vector, v.vector)::BIGINT AS score
    FROM vectors a JOIN vectors v ON a.vec_id != v.vec_id
    WHERE a.vec_id % 100 = 0
),
positives AS (
    FROM scored WHERE alike
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT anchor_id, p.vec_id AS positive_id,
    (row_number() OVER (PARTITION BY anchor_id, p.vec_id ORDER BY n.score DESC, n.vec_id))::INT
        AS rank,
    n.vec_id AS negative_id, p.score AS positive_score, n.score AS negative_score
FROM positives p JOIN scored n USING (anchor_id)
WHERE NOT n.alike AND 100 * n.score BETWEEN 30 * p.score AND 90 * p.score
QUALIFY rank <= 10
"""
