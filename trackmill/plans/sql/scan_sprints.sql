-- Every sprint as last listed.
SELECT
    {digits: sprint ->> 'id'} AS sprint_id,
    board_id,
    coalesce(sprint ->> 'name', '') AS name,
    if(upper(sprint ->> 'state') IN ('ACTIVE', 'CLOSED'), upper(sprint ->> 'state'), 'FUTURE') AS state,
    {instant: sprint ->> 'startDate'} AS start_at,
    {instant: sprint ->> 'endDate'} AS end_at,
    {instant: sprint ->> 'completeDate'} AS complete_at
FROM (
    SELECT *, unnest(entries) AS sprint, generate_subscripts(entries, 1) AS pos
    FROM (SELECT *, {object: body} AS page, json_extract(page, '$.values[*]') AS entries FROM sprint_pages)
    WHERE (page ->> 'errorMessages') IS NULL
)
WHERE sprint_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sprint_id ORDER BY poll_no DESC, page_no DESC, page_id DESC, pos DESC) = 1
