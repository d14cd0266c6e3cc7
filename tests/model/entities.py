"""Build warehouse tables as dictionaries of key to values, from issue snapshots in fetch order."""

import re
from collections import namedtuple

from tests.model.site import (
    get_account_id,
    get_nested,
    parse_timestamp,
    parse_bigint,
    text_id,
)

Issue = namedtuple(
    "Issue",
    "issue_key team_id type_id status_id priority_id summary story_points assignee_id reporter_id creator_id "
    "resolution_name resolved_at due_date created_at updated_at",
)
Change = namedtuple(
    "Change",
    "field_id field_type from_id from_value to_id to_value changed_at author_id source_poll",
)
Comment = namedtuple("Comment", "issue_id author_id body created_at updated_at")
Worklog = namedtuple(
    "Worklog",
    "issue_id author_id seconds comment started_at created_at updated_at raw_payload",
)
Attachment = namedtuple(
    "Attachment", "issue_id author_id filename size_bytes mime_type created_at"
)


def parse_story_points(value):
    if isinstance(value, str):
        return (
            float(value)
            if re.fullmatch(
                r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", value.strip(), re.ASCII
            )
            else None
        )
    return float(value) if isinstance(value, int | float) else None


def parse_issue(snapshot, team_ids=None):
    fields = snapshot.fields
    due_at = parse_timestamp((fields.get("duedate") or "").strip()[:10])
    return Issue(
        snapshot.key,
        (team_ids or {}).get(snapshot.team_key),
        *(text_id(fields, name) for name in ("issuetype", "status", "priority")),
        (fields.get("summary") or "")[:500],
        parse_story_points(fields.get("customfield_10038")),
        *(
            get_account_id(fields.get(role))
            for role in ("assignee", "reporter", "creator")
        ),
        get_nested(fields, "resolution", "name"),
        parse_timestamp(fields.get("resolutiondate")),
        due_at and due_at.date(),
        snapshot.created,
        snapshot.updated,
    )


def stored_issue(row):
    return Issue(*(row[column] for column in Issue._fields))


def get_epic_key(snapshot):
    value = snapshot.fields.get("epic_link")
    key = value.get("key") if isinstance(value, dict) else value
    return key if isinstance(key, str) and key else None


def _words(node):
    if isinstance(node, list):
        return [text for child in node for text in _words(child)]
    if isinstance(node, dict):
        node_text = (
            [node["text"]] if node.get("type") == "text" and node.get("text") else []
        )
        return node_text + _words(node.get("content"))
    return []


def flatten_rich_text(value):
    return (
        value if isinstance(value, str) else " ".join(_words(value)).strip()
    ) or None


def get_linked_issue_id(link):
    outward_id = text_id(link, "outwardIssue")
    return text_id(link, "inwardIssue") if outward_id is None else outward_id


def classify_child_entry(kind, entry):
    if kind == "label":
        return "KEPT" if entry else "EMPTY"
    required = {"NO_ID": text_id(entry)}
    if kind in ("comment", "attachment", "worklog"):
        required["BAD_CREATED"] = parse_timestamp(get_nested(entry, "created"))
    if kind == "worklog":
        required |= {
            "BAD_STARTED": parse_timestamp(get_nested(entry, "started")),
            "NO_SECONDS": get_nested(entry, "timeSpentSeconds"),
        }
    if kind == "link":
        required["NO_END"] = get_linked_issue_id(entry)
    return next((reason for reason, value in required.items() if value is None), "KEPT")


def get_child_entries(snapshot, kind):
    fields = {
        "attachment": "attachment",
        "component": "components",
        "label": "labels",
        "link": "issuelinks",
    }
    return snapshot.listed(fields[kind]) if kind in fields else snapshot.full(kind)


def kept(copies, kind):
    return [
        (snapshot, entry)
        for snapshot in copies
        for entry in get_child_entries(snapshot, kind)
        if classify_child_entry(kind, entry) == "KEPT"
    ]


def _parse_timestamps(entry):
    return parse_timestamp(entry["created"]), parse_timestamp(
        entry.get("updated")
    ) or parse_timestamp(entry["created"])


def comments(copies):
    return {
        text_id(entry): Comment(
            snapshot.id,
            get_account_id(entry.get("author")),
            flatten_rich_text(entry.get("body")),
            *_parse_timestamps(entry),
        )
        for snapshot, entry in kept(copies, "comment")
    }


def worklogs(copies):
    return {
        text_id(entry): Worklog(
            snapshot.id,
            get_account_id(entry.get("author")),
            int(entry["timeSpentSeconds"]),
            flatten_rich_text(entry.get("comment")),
            parse_timestamp(entry["started"]),
            *_parse_timestamps(entry),
            entry,
        )
        for snapshot, entry in kept(copies, "worklog")
    }


def attachments(copies):
    return {
        text_id(entry): Attachment(
            snapshot.id,
            get_account_id(entry.get("author")),
            (entry.get("filename") or "")[:500],
            entry.get("size"),
            entry.get("mimeType"),
            parse_timestamp(entry["created"]),
        )
        for snapshot, entry in kept(copies, "attachment")
    }


def issue_labels(copies):
    return {
        (snapshot.id, label[:128]): snapshot.poll_no
        for snapshot, label in reversed(kept(copies, "label"))
    }


def issue_components(copies):
    return {
        (snapshot.id, text_id(entry)): ()
        for snapshot, entry in kept(copies, "component")
    }


def get_first_in_latest_poll(occurrences):
    """Deduplicate ordered (id, snapshot, payload) tuples, keeping each id's first occurrence in its latest poll."""
    latest_by_id = {}
    for key, snapshot, payload in occurrences:
        if key is not None and (
            key not in latest_by_id or latest_by_id[key][0].poll_no < snapshot.poll_no
        ):
            latest_by_id[key] = (snapshot, payload)
    return latest_by_id


def extract_users(copies):
    def iter_users(snapshot):
        yield from (
            snapshot.fields.get(role) for role in ("assignee", "reporter", "creator")
        )
        yield from (
            get_nested(history, "author") for history in snapshot.full("changelog")
        )
        for kind in ("attachment", "comment", "worklog"):
            yield from (entry.get("author") for _, entry in kept([snapshot], kind))

    latest_by_id = get_first_in_latest_poll(
        (get_account_id(user), snapshot, user)
        for snapshot in copies
        for user in iter_users(snapshot)
    )
    return {key: user for key, (_, user) in latest_by_id.items()}


def _iter_changelog_items(snapshot):
    for history_pos, history in enumerate(snapshot.full("changelog")):
        if changed_at := parse_timestamp(get_nested(history, "created")):
            for item_pos, item in enumerate(history.get("items") or []):
                yield history_pos, history, changed_at, item_pos, item or {}


def field_changes(copies):
    changes = {}
    for snapshot in reversed(copies):
        for _, history, changed_at, _, item in _iter_changelog_items(snapshot):
            item_values = (
                item.get(key)
                for key in (
                    "fieldId",
                    "fieldtype",
                    "from",
                    "fromString",
                    "to",
                    "toString",
                )
            )
            key = (snapshot.id, text_id(history), item.get("field") or "")
            changes[key] = Change(
                *item_values,
                changed_at,
                get_account_id(history.get("author")),
                snapshot.poll_no,
            )
    return changes


def extract_sprint_events(snapshot):
    """Yield (history_pos, item_pos, sprint_id, action, changed_at) tuples in changelog order."""
    for history_pos, _, changed_at, item_pos, item in _iter_changelog_items(snapshot):
        if (item.get("field") or "").lower() == "sprint":
            old_ids, new_ids = (
                {
                    parse_bigint(token.strip())
                    for token in (item.get(side) or "").split(",")
                }
                - {None}
                for side in ("from", "to")
            )
            for sprint_id in sorted(old_ids ^ new_ids):
                yield history_pos, item_pos, sprint_id, (
                    "ADD" if sprint_id in new_ids else "REMOVE"
                ), changed_at


def get_current_sprint_ids(snapshot):
    value = snapshot.fields.get("customfield_10020")
    sprint_ids = set()
    for element in value if isinstance(value, list) else []:
        legacy_ids = (
            re.findall(r"id=([0-9]+)", element) if isinstance(element, str) else []
        )
        sprint_ids.add(
            parse_bigint(legacy_ids[0] if legacy_ids else get_nested(element, "id"))
        )
    return sprint_ids - {None}


def sprint_intervals(copies, sprints):
    intervals = {}
    for snapshot in copies:
        events = sorted(extract_sprint_events(snapshot), key=lambda event: event[4])
        for sprint_id in (
            {event[2] for event in events} | get_current_sprint_ids(snapshot)
        ) & set(sprints):
            sprint_events = [event[3:] for event in events if event[2] == sprint_id]
            added_at = None if sprint_events else snapshot.created
            for action, changed_at in sprint_events:
                if action == "REMOVE":
                    intervals[snapshot.id, sprint_id, added_at or snapshot.created] = (
                        changed_at
                    )
                added_at = changed_at if action == "ADD" else None
            if added_at:
                intervals[snapshot.id, sprint_id, added_at] = None
    return intervals


def links(copies, is_known):
    """Map link ids to (source, target, type, originating snapshot); ``is_known`` takes an issue id and a snapshot."""
    by_id, by_edge = {}, {}
    for snapshot, entry in kept(copies, "link"):
        if is_known(get_linked_issue_id(entry), snapshot):
            endpoints = (snapshot.id, get_linked_issue_id(entry))
            endpoints = (
                endpoints[::-1] if text_id(entry, "outwardIssue") is None else endpoints
            )
            by_id.setdefault(
                text_id(entry),
                (*endpoints, (get_nested(entry, "type", "name") or "")[:128], snapshot),
            )
    for link_id, edge in by_id.items():
        by_edge.setdefault(edge[:3], link_id)
    return {link_id: by_id[link_id] for link_id in by_edge.values()}


def parse_dimension_values(entity_type, entry):
    is_status = entity_type == "STATUSES"
    return (
        entry.get("name") or "",
        bool(entry.get("subtask")) if entity_type == "ISSUE_TYPES" else None,
        None if is_status else entry.get("iconUrl"),
        (get_nested(entry, "statusCategory", "key") or "") if is_status else None,
        get_nested(entry, "statusCategory", "name") if is_status else None,
    )


def parse_user_profile(user):
    avatars = user.get("avatarUrls") or {}
    avatar = avatars.get("48x48") or next(iter(avatars.values()), None)
    active = bool(user.get("active", True))
    return (
        user.get("displayName"),
        user.get("emailAddress"),
        active,
        user.get("timeZone"),
        avatar,
    )


def _normalize_enum(value, allowed_values, default):
    return (value or "").upper() if (value or "").upper() in allowed_values else default


def board_type(row):
    return _normalize_enum(row["board_type"], ("SCRUM", "KANBAN"), "SIMPLE")


def parse_sprint_values(entry):
    timestamps = (
        parse_timestamp(entry.get(name))
        for name in ("startDate", "endDate", "completeDate")
    )
    return (
        entry.get("name") or "",
        _normalize_enum(entry.get("state"), ("ACTIVE", "CLOSED"), "FUTURE"),
        entry.get("goal"),
        *timestamps,
    )
