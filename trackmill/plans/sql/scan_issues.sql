-- Every copy with its verdict and the lengths of its embedded lists.
SELECT
    fetch_id, poll_no, team_key, verdict, issue_id, given_key AS issue_key, created_at, updated_at,
    len(json_extract(issue, '$.changelog.histories[*]'))::INT AS histories,
    len(json_extract(issue, '$.fields.comment.comments[*]'))::INT AS comments,
    len(json_extract(issue, '$.fields.worklog.worklogs[*]'))::INT AS worklogs,
    len(json_extract(issue, '$.fields.attachment[*]'))::INT AS attachments
FROM copies
