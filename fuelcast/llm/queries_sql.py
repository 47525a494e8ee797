"""DuckDB reference queries, used by the tests to check the SQL-expressible parts of the corpus queries."""

WORD_METRICS_SQL = r"""
WITH parsed AS (
    SELECT
        row_number() OVER () AS row,
        doc_id,
        coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        list_filter(
            string_split(whole, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')
        ) AS lines
    FROM documents
),
windows AS (
    SELECT row, start, count(*) OVER (PARTITION BY row, array_to_string(eight, ' ')) AS times
    FROM (
        SELECT
            row,
            start,
            list(word) OVER (
                PARTITION BY row ORDER BY start ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING
            ) AS eight
        FROM (SELECT row, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM parsed)
    )
    WHERE len(eight) = 8
),
repeats AS (
    SELECT row, count(DISTINCT place) AS n
    FROM (SELECT row, unnest(range(start, start + 8)) AS place FROM windows WHERE times > 1)
    GROUP BY row
)
SELECT
    doc_id,
    len(words) AS n_words,
    length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM parsed
LEFT JOIN repeats USING (row)
"""

SHINGLE_COMPONENTS_SQL = r"""
WITH RECURSIVE parsed AS (
    SELECT
        doc_id,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT
        doc_id,
        unnest(list_transform(
            range(1, greatest(len(words) - 2, 2)), lambda i: array_to_string(words[i:i + 3], ' ')
        )) AS shingle
    FROM parsed
    WHERE len(words) > 0
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id, b.doc_id AS other_id
    FROM sized a
    JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
),
reached(start, doc_id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT start, other_id FROM reached JOIN links USING (doc_id)
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id, component_size
FROM (
    SELECT start AS doc_id, min(doc_id) AS component_id, count(*) AS component_size
    FROM reached
    GROUP BY start
)
LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id)
"""
