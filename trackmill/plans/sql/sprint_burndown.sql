-- Each sprint's scope and remaining work at every midnight after its start, up to its end.
WITH days AS (
    SELECT sprint_id, unnest(
        generate_series(date_trunc('day', start_at) + INTERVAL 1 DAY, coalesce(complete_at, end_at), INTERVAL 1 DAY)
    ) AS midnight
    FROM scan_sprints
),
in_scope AS (
    SELECT DISTINCT sprint_id, midnight, issue_id, story_points, coalesce(resolved_at > midnight, true) AS remains
    FROM days JOIN sprint_membership USING (sprint_id) JOIN latest_issues USING (issue_id)
    WHERE added_at <= midnight AND coalesce(removed_at > midnight, true)
)
SELECT
    sprint_id,
    midnight::DATE AS as_of_date,
    count(issue_id) AS scope_issues,
    count(issue_id) FILTER (remains) AS remaining_issues,
    coalesce(sum(story_points), 0) AS scope_points,
    coalesce(sum(story_points) FILTER (remains), 0) AS remaining_points
FROM days LEFT JOIN in_scope USING (sprint_id, midnight)
GROUP BY ALL
