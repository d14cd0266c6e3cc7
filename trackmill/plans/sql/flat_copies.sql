-- The typed values of each sound copy.
SELECT
    copy_no, is_latest, team_key, fetched_at, issue_id,
    coalesce(given_key, '') AS issue_key,
    team_id,
    fields ->> '$.issuetype.id' AS type_id,
    fields ->> '$.status.id' AS status_id,
    fields ->> '$.priority.id' AS priority_id,
    left(coalesce(fields ->> 'summary', ''), 500) AS summary,
    CASE json_type(fields, '$.customfield_10038')
        WHEN 'BOOLEAN' THEN ((fields ->> 'customfield_10038') = 'true')::DOUBLE
        ELSE {decimal: fields ->> 'customfield_10038'}
    END AS story_points,
    nullif(fields ->> '$.assignee.accountId', '') AS assignee_id,
    nullif(fields ->> '$.reporter.accountId', '') AS reporter_id,
    nullif(fields ->> '$.creator.accountId', '') AS creator_id,
    fields ->> '$.resolution.name' AS resolution_name,
    {instant: fields ->> 'resolutiondate'} AS resolved_at,
    {date: fields ->> 'duedate'} AS due_date,
    created_at, updated_at
FROM sound_copies LEFT JOIN teams USING (team_key)
