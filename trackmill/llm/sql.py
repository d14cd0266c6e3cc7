"""DuckDB SQL equivalents of selected jobs in ``queries``, run against views named after the input tables."""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT doc_id AS id, text, false AS is_item FROM documents
    UNION ALL SELECT item_id, text, true FROM benchmark
), worded AS (
    SELECT id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), numbered AS (
    SELECT row_number() OVER () AS text_no, * FROM worded
), word_rows AS (
    SELECT text_no, id, is_item, len(words) AS size, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM numbered
), ahead AS (
    SELECT id, is_item, size, place,
        list(word) OVER (PARTITION BY text_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM word_rows
), windows AS (
    SELECT DISTINCT id AS item_id, len(words) AS width, array_to_string(words, ' ') AS phrase
    FROM ahead WHERE is_item AND len(words) = least(size, 10)
), phrases AS (
    SELECT id AS doc_id, place, array_to_string(words[1:width], ' ') AS phrase
    FROM ahead JOIN (SELECT DISTINCT width FROM windows) ON len(words) >= width WHERE NOT is_item
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + width)) AS place FROM phrases JOIN windows USING (phrase)
), totals AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        array_to_string(list_sort(list(DISTINCT item_id::VARCHAR)), ',') AS items
    FROM hits GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN totals ON id = doc_id WHERE NOT is_item
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS bits,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response_id
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string(list_transform(range(32),
        lambda place: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + ('0b' || substr(bits, 5 * place + 1, 5))::INTEGER]), '')
        AS payload_digest,
    CASE WHEN page_id = response_id THEN 'response' ELSE 'revisit' END AS record_type,
    nullif(response_id, page_id) AS refers_to
FROM payloads
"""
