-- The typed values of each issue's last copy.
SELECT * EXCLUDE (copy_no, is_latest, fetched_at) FROM flat_copies WHERE is_latest
