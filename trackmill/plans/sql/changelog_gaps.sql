-- The changes whose result is not what the next change starts from, or what the issue now has.
SELECT issue_id, field_name, change_no, changed_at, left_value, found_value, is_last
FROM (
    SELECT
        *,
        (row_number() OVER story)::INT AS change_no,
        lead(changed_at) OVER story IS NULL AS is_last,
        CASE field_name WHEN 'status' THEN status_id WHEN 'assignee' THEN assignee_id ELSE priority_id END AS now,
        nullif(to_id, '') AS left_value,
        nullif(if(is_last, now, lead(from_id) OVER story), '') AS found_value
    FROM load_field_changes JOIN latest_issues USING (issue_id)
    WHERE field_name IN ('status', 'assignee', 'priority')
    WINDOW story AS (PARTITION BY issue_id, field_name ORDER BY changed_at, changelog_id NULLS FIRST)
)
WHERE left_value IS DISTINCT FROM found_value
