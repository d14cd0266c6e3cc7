-- The copies that can be loaded, and whether each is its issue's last.
SELECT *, copy_no = max(copy_no) OVER (PARTITION BY issue_id) AS is_latest
FROM copies
WHERE verdict = 'SOUND'
