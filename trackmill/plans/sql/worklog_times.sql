-- Who logged how much and when, from each worklog's last complete entry.
SELECT
    entry ->> 'id' AS worklog_id,
    issue_id,
    nullif(entry ->> '$.author.accountId', '') AS author_id,
    (entry ->> 'timeSpentSeconds')::BIGINT AS seconds,
    {instant: entry ->> 'started'} AS started_at
FROM full_lists
WHERE resource = 'worklog' AND worklog_id IS NOT NULL AND seconds IS NOT NULL AND started_at IS NOT NULL
    AND {instant: entry ->> 'created'} IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY worklog_id ORDER BY copy_no DESC, entry_pos DESC) = 1
