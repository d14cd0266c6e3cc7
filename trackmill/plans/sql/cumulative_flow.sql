-- Each team's issues by status at every midnight up to 2 March 2026.
SELECT team_key, midnight::DATE AS as_of_date, spells.status_id, count(*) AS issues
FROM (
    SELECT *, unnest(
        generate_series(date_trunc('day', entered_at), least(left_at, TIMESTAMP '2026-03-02'), INTERVAL 1 DAY)
    ) AS midnight
    FROM time_in_status
) spells JOIN latest_issues USING (issue_id)
WHERE entered_at <= midnight AND coalesce(left_at > midnight, true)
GROUP BY ALL
