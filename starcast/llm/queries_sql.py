"""Brute-force DuckDB reference SQL for the corpus queries that have exact results."""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id,
           coalesce(list_sum([p[1] * p[2] FOR p IN list_zip(q.vector, v.vector)]), 0) AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score::BIGINT AS score
FROM scores QUALIFY rank <= 5
"""

# Lowercase ASCII only; lower() would also convert non-ASCII letters.
_LOWER_ASCII = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_LOWER_TEXT = _LOWER_ASCII.format("coalesce(text, '')")
_URL_PART = "regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', {})"

URL_VERDICTS = f"""
WITH rules(host, path, verdict) AS (
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'),
           ('www.example.com', '/en/', 'allow'), ('net', '/es/', 'block'), ('net', '/fr/', 'block')
), urls AS (
    SELECT page_id, {_LOWER_ASCII.format(_URL_PART.format(1))} AS host,
           {_URL_PART.format(2)} AS path
    FROM pages
)
SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM urls u LEFT JOIN rules r
    ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload FROM pages
), records AS (
    SELECT *, CASE WHEN strlen(payload) >= 1000
                   THEN nullif(max(page_id) OVER (PARTITION BY payload), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM records
"""

WORD_PAIR_DUPLICATES = rf"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS word, unnest(words[2:]) AS next, len(words) AS n FROM words
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, next) AS shingle
    FROM places WHERE next IS NOT NULL OR n = 1
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other
    FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 80 * (a.n_shingles + b.n_shingles - common)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, links.other FROM reached JOIN links ON reached.other = links.one
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""

_BENCHMARK_WORDS = (
    rf"regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_CONTAMINATION = f"""
WITH docs AS (
    SELECT doc_id, {_BENCHMARK_WORDS} AS words FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item, {_BENCHMARK_WORDS} AS words, least(len(words), 10) AS size
    FROM benchmark
), windows AS (
    SELECT DISTINCT item, size, array_to_string(words[start:start + size - 1], ' ') AS phrase
    FROM items, unnest(range(1, len(words) - size + 2)) AS starts(start) WHERE size > 0
), places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM docs
), stretches AS (
    SELECT doc_id, start, list(word) OVER (
        PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM places
), phrases AS (
    SELECT doc_id, start, size, array_to_string(words[:size], ' ') AS phrase
    FROM stretches JOIN (SELECT DISTINCT size FROM windows) ON size <= len(words)
), hits AS (
    SELECT doc_id, item, unnest(range(start, start + size)) AS place
    FROM phrases JOIN windows USING (size, phrase)
), found AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, found.doc_id IS NOT NULL AS contaminated
FROM docs LEFT JOIN found USING (doc_id)
"""
