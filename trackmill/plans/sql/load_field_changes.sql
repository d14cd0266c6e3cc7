-- Each change once: the last such item of the first copy that has it.
SELECT
    issue_id,
    entry ->> 'id' AS changelog_id,
    coalesce(item ->> 'field', '') AS field_name,
    item ->> 'fieldId' AS field_id,
    item ->> 'fieldtype' AS field_type,
    item ->> 'from' AS from_id,
    item ->> 'fromString' AS from_value,
    item ->> 'to' AS to_id,
    item ->> 'toString' AS to_value,
    changed_at,
    nullif(entry ->> '$.author.accountId', '') AS author_id,
    poll_no AS source_poll
FROM history_items
QUALIFY row_number() OVER (
    PARTITION BY issue_id, changelog_id, field_name ORDER BY copy_no, entry_pos DESC, item_pos DESC
) = 1
