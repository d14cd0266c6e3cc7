-- The first entry per link id between known issues, and of equal links the first.
WITH entries AS (
    SELECT
        copy_no, pos,
        link ->> 'id' AS link_id,
        if((link ->> '$.outwardIssue.id') IS NULL, link ->> '$.inwardIssue.id', issue_id) AS source_issue_id,
        coalesce(link ->> '$.outwardIssue.id', issue_id) AS target_issue_id,
        left(coalesce(link ->> '$.type.name', ''), 128) AS link_type
    FROM (
        SELECT issue_id, copy_no, unnest(links) AS link, generate_subscripts(links, 1) AS pos
        FROM (SELECT *, json_extract(fields, '$.issuelinks[*]') AS links FROM sound_copies)
    )
),
known AS (SELECT issue_id FROM sound_copies UNION SELECT issue_id FROM stored_issues),
by_id AS (
    SELECT * FROM entries
    WHERE link_id IS NOT NULL AND source_issue_id IN (FROM known) AND target_issue_id IN (FROM known)
    QUALIFY row_number() OVER (PARTITION BY link_id ORDER BY copy_no, pos) = 1
)
SELECT * EXCLUDE (copy_no, pos), 'outward' AS direction
FROM by_id
QUALIFY row_number() OVER (PARTITION BY source_issue_id, target_issue_id, link_type ORDER BY copy_no, pos) = 1
