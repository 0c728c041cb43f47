"""Brute-force DuckDB queries for the reports that can be expressed in SQL."""

BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT doc_id AS id, false AS is_item, text FROM documents
    UNION ALL SELECT item_id, true, text FROM benchmark
), split AS (
    SELECT id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), passages AS (
    SELECT id AS item_id, words[start:start + 9] AS passage
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 8, 2))) AS start FROM split WHERE is_item)
    WHERE len(words) > 0
), windows AS (
    SELECT id, size, unnest(range(len(words) - size + 1)) AS start,
        unnest([words[i + 1:i + size] FOR i IN range(len(words) - size + 1)]) AS passage
    FROM split, (SELECT DISTINCT len(passage) AS size FROM passages)
    WHERE NOT is_item
), hits AS (
    SELECT id, count(DISTINCT place) AS n_hit, list_distinct(list(item_id::VARCHAR)) AS items
    FROM (
        SELECT id, item_id, unnest(range(start, start + size)) AS place
        FROM windows JOIN passages USING (passage)
    )
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(list_sort(items), ','), '')) AS items_sha256,
    hits.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (id)
WHERE NOT is_item
"""
