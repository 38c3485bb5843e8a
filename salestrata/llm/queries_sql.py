"""DuckDB reference queries for testing the corpus jobs that can be expressed in SQL."""

EXACT_DEDUP_SQL = """
SELECT doc_id,
       max(doc_id) OVER same_text AS keep_id,
       count(*) OVER same_text AS group_size,
       row_number() OVER (PARTITION BY content ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(content) AS text_sha256
FROM (SELECT doc_id, coalesce(text, '') AS content FROM documents)
WINDOW same_text AS (PARTITION BY content)
"""

SUBSTRING_DEDUP_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS size, unnest(words) AS word,
           unnest(range(len(words))) AS place
    FROM split
), windows AS (
    SELECT doc_id, place, word,
           CASE WHEN place + 50 <= size THEN md5(string_agg(word, ' ') OVER (
               PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING
           )) END AS passage
    FROM placed
), judged AS (
    SELECT *, passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeats
    FROM windows
), covered AS (
    SELECT doc_id, place, word, bool_or(repeats) OVER (
               PARTITION BY doc_id ORDER BY place ROWS BETWEEN 49 PRECEDING AND CURRENT ROW
           ) AS removed
    FROM judged
)
SELECT doc_id,
       count(place) AS n_words,
       count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM split LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""
