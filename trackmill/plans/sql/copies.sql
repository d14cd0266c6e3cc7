-- Each landed issue document once, with its place in fetch order and its verdict.
SELECT
    fetch_id, poll_no, team_key, {utc: fetched_at} AS fetched_at,
    row_number() OVER (ORDER BY poll_no, team_key, fetch_id) AS copy_no,
    {object: doc} AS issue,
    issue -> 'fields' AS fields,
    issue ->> 'id' AS issue_id,
    issue ->> 'key' AS given_key,
    {instant: fields ->> 'created'} AS created_at,
    {instant: fields ->> 'updated'} AS updated_at,
    CASE
        WHEN issue IS NULL THEN 'UNREADABLE'
        WHEN issue_id IS NULL THEN 'NO_ID'
        WHEN created_at IS NULL THEN 'BAD_CREATED'
        WHEN updated_at IS NULL THEN 'BAD_UPDATED'
        ELSE 'SOUND'
    END AS verdict
FROM (SELECT DISTINCT * FROM issue_docs)
