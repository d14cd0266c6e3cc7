-- The issues on which the bot logged time, or anyone did from 2 to 15 February 2026.
SELECT
    issue_id, issue_key, team_key,
    bool_or(author_id IS NOT DISTINCT FROM 'bot-0001') AS by_author,
    bool_or(started_at::DATE BETWEEN '2026-02-02' AND '2026-02-15') AS by_date
FROM worklog_times JOIN latest_issues USING (issue_id)
GROUP BY ALL
HAVING by_author OR by_date
