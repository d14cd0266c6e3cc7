-- Each launch with its scopes, volume, duration and exit code.
SELECT
    *,
    (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS duration_seconds,
    CASE WHEN finished_at IS NULL THEN 1 WHEN scopes_failed > 0 THEN 2 ELSE 0 END AS exit_code
FROM (
    SELECT
        launch_id, count(DISTINCT team_id) AS teams_total, count(*) AS scopes,
        count(*) FILTER (status = 'FAILED') AS scopes_failed,
        count(*) FILTER (status = 'PARTIAL') AS scopes_partial,
        sum(records_fetched)::BIGINT AS records_fetched,
        sum(records_created + records_updated + records_deleted)::BIGINT AS records_written,
        {utc: min(started_at)} AS started_at,
        {utc: if(bool_or(status = 'RUNNING' OR finished_at IS NULL), NULL, max(finished_at))} AS finished_at
    FROM sync_runs
    GROUP BY launch_id
)
