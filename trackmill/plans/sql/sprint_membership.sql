-- Which issue was in which sprint, from when to when.
WITH neighbours AS (
    SELECT
        *,
        row_number() OVER story AS event_no,
        lag(if(action = 'ADD', changed_at, NULL)) OVER story AS opened_at,
        lead(action) OVER story AS next_action
    FROM sprint_events
    WINDOW story AS (PARTITION BY copy_no, sprint_id ORDER BY changed_at, entry_pos, item_pos)
),
intervals AS (
    SELECT issue_id, sprint_id, coalesce(opened_at, created_at) AS added_at, changed_at AS removed_at, copy_no, event_no
    FROM neighbours WHERE action = 'REMOVE'
    UNION ALL
    SELECT issue_id, sprint_id, changed_at, NULL, copy_no, event_no
    FROM neighbours WHERE action = 'ADD' AND next_action IS NULL
    UNION ALL
    SELECT issue_id, sprint_id, created_at, NULL, copy_no, 0
    FROM current_sprints ANTI JOIN sprint_events USING (copy_no, sprint_id)
)
SELECT issue_id, sprint_id, added_at, removed_at
FROM intervals SEMI JOIN scan_sprints USING (sprint_id)
QUALIFY row_number() OVER (PARTITION BY issue_id, sprint_id, added_at ORDER BY copy_no DESC, event_no DESC) = 1
