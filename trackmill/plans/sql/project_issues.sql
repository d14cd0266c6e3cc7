-- One flat row per issue.
SELECT * EXCLUDE (team_key) FROM latest_issues
