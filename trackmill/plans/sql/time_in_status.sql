-- Every spell that each issue spent in a status.
WITH changes AS (
    SELECT *, row_number() OVER (PARTITION BY issue_id ORDER BY changed_at, changelog_id NULLS FIRST) AS change_no
    FROM load_field_changes
    WHERE field_name = 'status'
),
entries AS (
    SELECT i.issue_id, 1 AS spell_no, if(change_no = 1, from_id, status_id) AS status_id, created_at AS entered_at
    FROM latest_issues i LEFT JOIN changes c ON i.issue_id = c.issue_id AND change_no = 1
    UNION ALL
    SELECT issue_id, (change_no + 1)::INT, to_id, greatest(changed_at, created_at)
    FROM latest_issues JOIN changes USING (issue_id)
)
SELECT
    *,
    lead(entered_at) OVER (PARTITION BY issue_id ORDER BY spell_no) AS left_at,
    (epoch_us(left_at) - epoch_us(entered_at)) / 1e6 AS seconds
FROM entries
