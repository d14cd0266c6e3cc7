-- All issues by team and update time, in pages of 100.
SELECT
    issue_id, team_key, updated_at,
    row_number() OVER (ORDER BY team_key, updated_at, issue_id) - 1 AS overall_pos,
    row_number() OVER (PARTITION BY team_key ORDER BY updated_at, issue_id) - 1 AS team_pos,
    team_pos // 100 AS page_no
FROM latest_issues
