-- Each worklog's first and last event; a deletion wins a tie.
SELECT
    worklog_id, min(changed_at) AS first_event_at, max(changed_at) AS last_event_at,
    first(feed ORDER BY changed_at DESC, feed) = 'deleted' AS is_deleted
FROM scan_worklog_feed
WHERE changed_at IS NOT NULL
GROUP BY ALL
