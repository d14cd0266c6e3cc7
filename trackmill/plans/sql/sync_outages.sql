-- The stretches of failed runs of each scope.
WITH runs AS (
    SELECT
        *,
        row_number() OVER history AS run_no,
        count(*) FILTER (status != 'FAILED') OVER history AS stretch,
        lead(started_at) OVER history AS next_start
    FROM sync_runs
    WHERE status != 'RUNNING'
    WINDOW history AS (PARTITION BY team_id, entity_type ORDER BY started_at, run_id)
)
SELECT
    first(run_id ORDER BY run_no) AS first_run_id, team_id, entity_type,
    {utc: min(started_at)} AS first_failed_at,
    {utc: max(started_at)} AS last_failed_at,
    count(*) AS failed_runs,
    last(error_message ORDER BY run_no) AS last_error,
    {utc: last(next_start ORDER BY run_no)} AS recovered_at
FROM runs
WHERE status = 'FAILED'
GROUP BY team_id, entity_type, stretch
