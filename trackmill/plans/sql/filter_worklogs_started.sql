-- The worklogs started in January 2026.
SELECT *, epoch_us(started_at) // 1000 AS started_millis
FROM worklog_times
WHERE started_at >= '2026-01-01' AND started_at < '2026-02-01'
