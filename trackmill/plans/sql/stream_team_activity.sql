-- Each team's distinct updates per day, and the longest that one took to land.
SELECT
    team_key, updated_at::DATE AS updated_date, count(*) AS updates, count(DISTINCT issue_id) AS issues,
    max(epoch_us(first_fetched_at) - epoch_us(updated_at)) / 1e6 AS max_lag_seconds
FROM (SELECT team_key, issue_id, updated_at, min(fetched_at) AS first_fetched_at FROM sound_copies GROUP BY ALL)
GROUP BY ALL
