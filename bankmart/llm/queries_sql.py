"""DuckDB reference SQL for the corpus queries, covering the results or columns that SQL can compute exactly."""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), item_starts AS (
    SELECT id, words, least(len(words), 10) AS size, unnest(range(1, greatest(len(words) - 9, 1) + 1)) AS start
    FROM texts WHERE is_item AND len(words) > 0
), windows AS (
    SELECT id AS item_id, size, array_to_string(words[start:start + size - 1], ' ') AS passage FROM item_starts
), document_starts AS (
    SELECT id, words, size, unnest(range(1, len(words) - size + 2)) AS start
    FROM (SELECT id, words, unnest((SELECT list(DISTINCT size) FROM windows)) AS size FROM texts WHERE NOT is_item)
), hits AS (
    SELECT d.id, item_id, unnest(range(start, start + d.size)) AS place
    FROM document_starts d JOIN windows w ON w.passage = array_to_string(words[start:start + d.size - 1], ' ')
), per_document AS (
    SELECT id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, per_document.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN per_document USING (id) WHERE NOT is_item
"""

PAGE_RECORD_TYPES = """
SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
       IF(page_id = max(page_id) OVER same, 'response', 'revisit') AS record_type,
       nullif(max(page_id) OVER same, page_id) AS refers_to
FROM pages WINDOW same AS (PARTITION BY coalesce(html, ''))
"""
