-- Each addition to and removal from a sprint, as each copy tells it.
SELECT * EXCLUDE (old_ids, new_ids), if(list_contains(new_ids, sprint_id), 'ADD', 'REMOVE') AS action
FROM (
    SELECT *, unnest(list_distinct(old_ids || new_ids)) AS sprint_id
    FROM (
        SELECT
            issue_id, copy_no, is_latest, created_at, entry_pos, item_pos, changed_at,
            {sprint_ids: item ->> 'from'} AS old_ids,
            {sprint_ids: item ->> 'to'} AS new_ids
        FROM history_items
        WHERE lower(item ->> 'field') = 'sprint'
    )
)
WHERE list_contains(old_ids, sprint_id) != list_contains(new_ids, sprint_id)
