"""DuckDB reference SQL that tests use to verify the results of the exact corpus queries."""

ARCHIVED_PAGES = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages), grouped AS (
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
           max(page_id) OVER (PARTITION BY payload) AS largest
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       if(payload_bytes >= 1000 AND page_id < largest, 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', largest, NULL) AS refers_to
FROM grouped
"""

DEDUPLICATED_WORDS = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS size
    FROM texts
), runs AS (
    SELECT *, md5(string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)) AS run
    FROM words
), judged AS (
    SELECT *, place + 50 <= size AND doc_id > min(doc_id) OVER (PARTITION BY run) AS repeats
    FROM runs
), covered AS (
    SELECT doc_id, place, word, bool_or(repeats) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""
