-- Every item of every history that has a readable time.
SELECT
    *,
    unnest(json_extract(entry, '$.items[*]')) AS item,
    (generate_subscripts(json_extract(entry, '$.items[*]'), 1) - 1)::INT AS item_pos
FROM (SELECT *, {instant: entry ->> 'created'} AS changed_at FROM full_lists WHERE resource = 'changelog')
WHERE changed_at IS NOT NULL
