"""DuckDB SQL reference implementations of selected queries, used by tests to verify results."""

WORD_COUNTS_SQL = r"""
WITH docs AS (
    SELECT doc_id, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 6)) AS place,
        unnest([words[i:i + 7] FOR i IN range(1, len(words) - 6)]) AS run
    FROM docs),
repeated AS (
    SELECT doc_id, count(DISTINCT place + step) AS n
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1), range(8) steps(step)
    GROUP BY doc_id),
counted AS (
    SELECT doc_id, words, text, coalesce(n, 0) AS n_repeat_words,
        [l FOR l IN string_split(text, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
    FROM docs LEFT JOIN repeated USING (doc_id))
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, n_repeat_words,
    len(words) < 20 OR 100 * n_repeat_words > 30 * len(words) AS base_failed
FROM counted
"""

NEAR_DUPLICATE_COMPONENTS_SQL = r"""
WITH RECURSIVE docs AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]
    ) AS shingle
    FROM docs WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= 75 * (a.n + b.n - shared.n)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM docs
    UNION
    SELECT doc_id, links.other FROM reached JOIN links ON links.one = reached.other)
SELECT doc_id, coalesce(any_value(n), 0) AS n_shingles, min(other) AS component_id
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id
"""

BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false, doc_id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark) AS both_tables(is_item, id, text)),
widths AS (
    SELECT DISTINCT least(len(words), 13) AS width FROM texts WHERE is_item AND len(words) > 0),
runs AS (
    SELECT is_item, id, width, unnest(range(1, len(words) - width + 2)) AS place,
        unnest([array_to_string(words[i:i + width - 1], ' ')
            FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM texts JOIN widths ON NOT is_item OR width = least(len(words), 13)),
hit_words AS (
    SELECT doc.id, item.id::VARCHAR AS item_id,
        unnest(range(doc.place, doc.place + doc.width)) AS word
    FROM runs doc JOIN runs item USING (run) WHERE item.is_item AND NOT doc.is_item),
hits AS (
    SELECT id, count(DISTINCT word) AS n, list_sort(list(DISTINCT item_id)) AS items
    FROM hit_words GROUP BY id)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * n >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (id) WHERE NOT is_item
"""
