-- Every history, comment and worklog of every sound copy, from its pages if the copy cut the list short.
WITH lists AS (
    SELECT
        c.* EXCLUDE (issue, fields), resource, on_page,
        json_extract(issue -> (holder || embedded), '$[*]') AS entries,
        coalesce((issue ->> (holder || 'total'))::BIGINT > coalesce(len(entries), 0), false) AS is_cut
    FROM sound_copies c,
        LATERAL (VALUES
            ('changelog', '$.changelog.', 'histories', 'values'),
            ('comment', '$.fields.comment.', 'comments', 'comments'),
            ('worklog', '$.fields.worklog.', 'worklogs', 'worklogs')
        ) AS kinds(resource, holder, embedded, on_page)
),
pages AS (
    SELECT DISTINCT * EXCLUDE (body), {object: body} AS page FROM detail_pages
),
paged AS (
    SELECT fetch_id, resource, flatten(list(json_extract(page -> on_page, '$[*]') ORDER BY page_no, page_id)) AS entries
    FROM lists JOIN pages USING (issue_id, poll_no, resource)
    WHERE is_cut AND page IS NOT NULL AND (page ->> 'errorMessages') IS NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (entries), unnest(entries) AS entry, (generate_subscripts(entries, 1) - 1)::INT AS entry_pos
FROM (
    SELECT lists.* REPLACE (if(is_cut, paged.entries, lists.entries) AS entries)
    FROM lists LEFT JOIN paged USING (fetch_id, resource)
)
