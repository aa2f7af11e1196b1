"""Reference implementations of the deduplication jobs in DuckDB SQL.

These brute-force queries compare every window and every pair of documents, without anchors,
signatures or hashes. They are only suitable for validating the jobs on small tables.
"""

from tallyhouse.llm.columns import WORD_PATTERN

TEXTS_WITHOUT_REPEATED_PASSAGES = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS line, doc_id,
        regexp_extract_all(coalesce(text, ''), '{WORD_PATTERN}') AS words
    FROM documents
), placed AS (
    SELECT line, doc_id, len(words) AS n_words, unnest(words) AS word,
        generate_subscripts(words, 1) AS place
    FROM texts
), passages AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY line ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING) AS passage
    FROM placed
), compared AS (
    SELECT line, place, word, coalesce(
        place + 49 <= n_words AND doc_id > min(doc_id) OVER (PARTITION BY passage), false
    ) AS opens_repeat
    FROM passages
), judged AS (
    SELECT *, bool_or(opens_repeat) OVER (
        PARTITION BY line ORDER BY place ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS removed
    FROM compared
), remainders AS (
    SELECT line, count(*) FILTER (removed) AS n_removed,
        string_agg(word, ' ' ORDER BY place) FILTER (NOT removed) AS kept
    FROM judged GROUP BY line
)
SELECT doc_id, len(words) AS n_words, coalesce(n_removed, 0) AS n_removed,
    sha256(coalesce(kept, '')) AS kept_sha256
FROM texts LEFT JOIN remainders USING (line)
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS line, doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '{WORD_PATTERN}'
    ) AS words
    FROM documents
), placed AS (
    SELECT line, len(words) AS n_words, unnest(words) AS word,
        generate_subscripts(words, 1) AS place
    FROM texts
), shingles AS MATERIALIZED (
    SELECT DISTINCT line,
        concat_ws(' ', word, lead(word) OVER onward, lead(word, 2) OVER onward) AS shingle
    FROM placed
    WINDOW onward AS (PARTITION BY line ORDER BY place)
    QUALIFY place <= greatest(n_words - 2, 1)
), sizes AS MATERIALIZED (
    SELECT line, doc_id, count(shingle) AS n_shingles
    FROM texts LEFT JOIN shingles USING (line) GROUP BY line, doc_id
), intersections AS (
    SELECT a.line AS one, b.line AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM intersections i JOIN sizes a ON a.line = i.one JOIN sizes b ON b.line = i.other
    WHERE 100 * common >= 85 * (a.n_shingles + b.n_shingles - common)
), reached AS (
    SELECT doc_id, doc_id AS fellow FROM texts
    UNION
    SELECT doc_id, other FROM reached JOIN links ON one = fellow
), components AS (
    SELECT doc_id, min(fellow) AS component_id FROM reached GROUP BY doc_id
)
SELECT doc_id, n_shingles, component_id, component_id IS NOT DISTINCT FROM doc_id AS kept
FROM sizes LEFT JOIN components USING (doc_id)
"""
