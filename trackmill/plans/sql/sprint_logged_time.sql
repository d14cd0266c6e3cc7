-- Logged time per team and the sprint that the issue had last entered and not left.
SELECT
    team_key, sprint_id, count(*) AS worklogs, sum(seconds)::BIGINT AS seconds,
    count(DISTINCT issue_id) AS issues, count(DISTINCT author_id) AS authors
FROM (
    SELECT w.*, sprint_id
    FROM worklog_times w
    LEFT JOIN sprint_membership m
        ON w.issue_id = m.issue_id AND added_at <= started_at AND coalesce(removed_at > started_at, true)
    QUALIFY row_number() OVER (PARTITION BY worklog_id ORDER BY added_at DESC, sprint_id DESC) = 1
) JOIN latest_issues USING (issue_id)
GROUP BY ALL
