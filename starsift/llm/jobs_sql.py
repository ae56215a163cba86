"""DuckDB SQL reference implementations of the corpus jobs that have exact results."""

NEAR_DUPLICATE_COMPONENTS = r"""
WITH RECURSIVE
lowered AS (
    SELECT doc_id,
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
),
split AS (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS parts FROM lowered),
words AS (
    SELECT doc_id, len(parts) AS n_words, unnest(parts) AS word,
           generate_subscripts(parts, 1) AS place
    FROM split
),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five AS shingle
    FROM words
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(n_words - 4, 1)
),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
),
shared AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle)
    WHERE a.doc_id <> b.doc_id
    GROUP BY ALL
),
links AS (
    SELECT shared.doc_id, other
    FROM shared JOIN sizes a ON a.doc_id = shared.doc_id JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 80 * (a.n_shingles + b.n_shingles - common)
),
reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT other, origin FROM reached JOIN links USING (doc_id) WHERE origin < other
)
SELECT doc_id, n_shingles,
       (SELECT min(origin) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, url, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest
    FROM pages
),
marked AS (
    SELECT *,
           CASE WHEN payload_bytes >= 100
                THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id)
           END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type,
       refers_to, replace(url, ' ', '%20') AS url
FROM marked
"""
