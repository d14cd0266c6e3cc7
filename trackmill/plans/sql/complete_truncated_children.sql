-- Every entry of every full list, and where it came from.
SELECT
    fetch_id, resource, entry_pos, issue_id,
    if(is_cut, 'PAGED', 'EMBEDDED') AS source,
    entry ->> 'id' AS entry_id,
    {instant: entry ->> 'created'} AS created_at
FROM full_lists
