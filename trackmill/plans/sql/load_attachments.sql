-- Each attachment's last complete entry.
SELECT
    file ->> 'id' AS attachment_id,
    issue_id,
    nullif(file ->> '$.author.accountId', '') AS author_id,
    left(coalesce(file ->> 'filename', ''), 500) AS filename,
    (file ->> 'size')::BIGINT AS size_bytes,
    file ->> 'mimeType' AS mime_type,
    {instant: file ->> 'created'} AS created_at
FROM (
    SELECT issue_id, copy_no, unnest(files) AS file, generate_subscripts(files, 1) AS pos
    FROM (SELECT *, json_extract(fields, '$.attachment[*]') AS files FROM sound_copies)
)
WHERE attachment_id IS NOT NULL AND created_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY attachment_id ORDER BY copy_no DESC, pos DESC) = 1
