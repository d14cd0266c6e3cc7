-- The sprints that each sound copy names as its own.
SELECT DISTINCT
    issue_id, copy_no, is_latest, created_at,
    CASE json_type(sprint)
        WHEN 'OBJECT' THEN {digits: sprint ->> 'id'}
        WHEN 'VARCHAR' THEN try_cast(regexp_extract(sprint ->> '$', 'id=(\d+)', 1) AS BIGINT)
    END AS sprint_id
FROM (SELECT *, unnest(json_extract(fields, '$.customfield_10020[*]')) AS sprint FROM sound_copies)
WHERE sprint_id IS NOT NULL
