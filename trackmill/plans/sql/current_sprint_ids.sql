-- The current sprints of each issue's last copy.
SELECT issue_id, sprint_id, sprint_id IN (SELECT sprint_id FROM scan_sprints) AS is_listed
FROM current_sprints
WHERE is_latest
