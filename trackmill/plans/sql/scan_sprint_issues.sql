-- The tracker's own pairs of sprint and issue, as last listed.
SELECT pairs.*, name AS sprint_name
FROM (
    SELECT
        {digits: sprint_id} AS sprint_id, issue.id AS issue_id, issue.key AS issue_key,
        {instant: issue.updated} AS updated_at, {utc: fetched_at} AS listed_at
    FROM sprint_listings
) pairs LEFT JOIN scan_sprints USING (sprint_id)
WHERE sprint_id IS NOT NULL AND issue_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY sprint_id, issue_id ORDER BY listed_at DESC, updated_at DESC NULLS LAST, issue_key DESC NULLS LAST
) = 1
