"""DuckDB SQL reference implementations of three corpus queries, used by the tests."""

from string import ascii_lowercase, ascii_uppercase

_WORD = r"'[^\x20\x09-\x0D]+'"

EXACT_DUPLICATES = f"""
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size, doc_id = keep_id AS kept,
    sha256(normal) AS text_sha256
FROM (SELECT doc_id, translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}') AS normal FROM documents)
WINDOW same AS (PARTITION BY normal)
"""

WARC_ROUND_TRIP = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
        CASE WHEN strlen(payload) >= 100 THEN nullif(min(page_id) OVER (PARTITION BY payload), page_id) END AS refers_to
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
    CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM payloads
"""

QUALITY_VERDICTS = f"""
WITH texts AS (SELECT doc_id, source, coalesce(text, '') AS whole FROM documents),
words AS (
    SELECT doc_id, unnest(found) AS word, generate_subscripts(found, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(whole, {_WORD}) AS found FROM texts)
),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER in_order || ' ' || lead(word, 2) OVER in_order AS three
    FROM words WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
),
repeated AS (FROM windows WHERE three IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1),
covered AS (SELECT DISTINCT doc_id, place + unnest([0, 1, 2]) FROM repeated),
lines AS (
    SELECT *, regexp_extract_all(regexp_replace(lower(line), '[0-9]', '0', 'g'), {_WORD}) AS normal
    FROM (
        SELECT doc_id, source, md5(whole) AS content, count(DISTINCT content) OVER (PARTITION BY source) AS on_host,
            unnest(string_split(whole, chr(10))) AS line
        FROM texts
    )
    WHERE normal <> []
),
judged AS (
    SELECT *,
        count(DISTINCT content) OVER (PARTITION BY source, normal) > least(100, greatest(5, on_host / 100)) AS goes
    FROM lines
),
by_line AS (
    SELECT doc_id, count(line) - count(DISTINCT line) AS n_dup_lines, count(*) FILTER (goes) AS removed_lines,
        coalesce(sum(len(normal)) FILTER (goes), 0)::BIGINT AS removed_words
    FROM texts LEFT JOIN judged USING (doc_id) GROUP BY doc_id
),
by_word AS (
    SELECT doc_id, count(word) AS n_words, coalesce(sum(length(word)), 0)::BIGINT AS word_chars
    FROM texts LEFT JOIN words USING (doc_id) GROUP BY doc_id
)
SELECT doc_id, n_words, word_chars, len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols, n_dup_lines,
    coalesce(places, 0) AS n_repeat_words, n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
    NOT base_failed AND 2 * removed_words <= n_words AS kept, 2 * removed_words > n_words AS depleted,
    removed_lines, removed_words
FROM texts JOIN by_word USING (doc_id) JOIN by_line USING (doc_id)
LEFT JOIN (SELECT doc_id, count(*) AS places FROM covered GROUP BY doc_id) USING (doc_id)
"""
