-- The sprint events of each issue's last copy.
SELECT issue_id, entry_pos AS history_pos, item_pos, sprint_id, action, changed_at
FROM sprint_events
WHERE is_latest
