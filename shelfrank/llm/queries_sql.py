"""DuckDB queries for the parts of the corpus queries that can be expressed exactly in SQL."""

TEXT_COUNTS = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row, doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(coalesce(text, ''), chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), numbered AS (
    SELECT row, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM texts
), windows AS (
    SELECT row, start, list(word) OVER following AS five FROM numbered
    WINDOW following AS (PARTITION BY row ORDER BY start ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
), repeated AS (
    SELECT row, start FROM windows WHERE len(five) = 5
    QUALIFY count(*) OVER (PARTITION BY row, five) > 1
), covered AS (
    SELECT row, count(DISTINCT start + step) AS n
    FROM repeated, range(5) AS steps(step) GROUP BY row
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (row)
"""

LICENSE_PHRASES = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), numbered AS (
    SELECT row, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS start FROM texts
), triples AS (
    SELECT *, lead(word) OVER onwards AS second, lead(word, 2) OVER onwards AS third FROM numbered
    WINDOW onwards AS (PARTITION BY row ORDER BY start)
), places AS (
    SELECT row, start, CASE
        WHEN word = 'cc' AND second = 'by' THEN 'cc-by'
        WHEN word = 'general' AND second = 'public' AND third = 'license' THEN 'gpl'
        WHEN word = 'all' AND second = 'rights' AND third = 'reserved' THEN 'reserved' END AS label
    FROM triples WHERE label IS NOT NULL
), found AS (
    SELECT row, count(*) AS n, min(start) AS first_word, max(start) AS last_word,
           string_agg(DISTINCT label, ',' ORDER BY label) AS labels
    FROM places GROUP BY row
)
SELECT doc_id, len(words) AS n_words, coalesce(n, 0) AS n_base, first_word, last_word,
       coalesce(labels, '') AS base_labels
FROM texts LEFT JOIN found USING (row)
"""
