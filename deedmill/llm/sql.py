"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

import string

_LOWERCASE_TEXT_EXPR = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_WORDS_EXPR = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_EXPR}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
# Number the rows so that duplicate input rows each produce their own output row.
_NUMBERED_CTE = """
numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_no, doc_id, text FROM documents)
"""

EXACT_DEDUP_SQL = f"""
WITH hashed AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '{_WHITESPACE_PATTERN}', ' ', 'g')) AS text_sha256
    FROM documents
), copies AS (
    SELECT text_sha256, min(doc_id) AS keep_id, count(*) AS group_size FROM hashed GROUP BY ALL
)
SELECT doc_id, keep_id, group_size, doc_id IS NOT DISTINCT FROM keep_id AS kept, text_sha256
FROM hashed JOIN copies USING (text_sha256)
"""

LINE_DEDUP_SQL = f"""
WITH {_NUMBERED_CTE}, split AS (
    SELECT row_no, doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM numbered
), lines AS (
    SELECT row_no, doc_id, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS text
    FROM split
), keyed AS (
    SELECT *, regexp_replace({_LOWERCASE_TEXT_EXPR}, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g') AS key FROM lines
), common AS (
    SELECT key, max(doc_id) AS keeper FROM keyed
    WHERE length(key) >= 40 GROUP BY key HAVING count(DISTINCT doc_id) >= 5
), judged AS (
    SELECT *, keeper IS NULL OR doc_id IS NOT DISTINCT FROM keeper AS stays
    FROM keyed LEFT JOIN common USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (NOT stays) AS n_dropped,
    sha256(coalesce(string_agg(text, chr(10) ORDER BY line_no) FILTER (stays), '')) AS kept_sha256
FROM judged GROUP BY row_no, doc_id
"""

BENCHMARK_HITS_SQL = f"""
WITH {_NUMBERED_CTE}, worded AS (
    SELECT row_no, doc_id, {_WORDS_EXPR} AS words FROM numbered
), items AS (
    SELECT coalesce(item_id::VARCHAR, '') AS item_id, {_WORDS_EXPR} AS words,
        least(len(words), 13) AS width
    FROM benchmark
), phrases AS (
    SELECT DISTINCT item_id, width, words[place:place + width - 1] AS phrase
    FROM items, unnest(generate_series(1, len(words) - width + 1)) AS places(place)
    WHERE width > 0
), words AS (
    SELECT row_no, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM worded
), onward AS (
    SELECT row_no, place, list(word) OVER (
        PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS words
    FROM words
), runs AS (
    SELECT row_no, place, words[1:width] AS phrase
    FROM onward JOIN (SELECT DISTINCT width FROM phrases) ON width <= len(words)
), hits AS (
    SELECT row_no, item_id, unnest(range(place, place + width)) AS word_no
    FROM runs JOIN phrases USING (phrase)
), counted AS (
    SELECT doc_id, n_words, count(DISTINCT word_no) AS n_hit, count(DISTINCT item_id) AS n_items,
        sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256
    FROM (SELECT row_no, doc_id, len(words) AS n_words FROM worded) LEFT JOIN hits USING (row_no)
    GROUP BY row_no, doc_id, n_words
)
SELECT *, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated FROM counted
"""
