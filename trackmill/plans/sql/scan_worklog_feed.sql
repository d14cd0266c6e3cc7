-- The distinct events of the worklog feeds, and how often each was delivered.
SELECT
    feed,
    entry ->> 'worklogId' AS worklog_id,
    (entry ->> 'updatedTime')::BIGINT AS epoch_millis,
    epoch_ms(epoch_millis) AS changed_at,
    count(*) AS deliveries
FROM (
    SELECT feed, unnest(json_extract(page, '$.values[*]')) AS entry
    FROM (SELECT DISTINCT page_id, feed, {object: body} AS page FROM worklog_feed)
    WHERE feed IN ('updated', 'deleted') AND (page ->> 'errorMessages') IS NULL
)
WHERE worklog_id IS NOT NULL
GROUP BY feed, worklog_id, epoch_millis
