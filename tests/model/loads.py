"""Reference implementations of the scan, single-table load and search jobs."""

from collections import Counter
from datetime import UTC, date, datetime, timedelta

from tests.model import entities
from tests.model.site import (
    EPOCH,
    get_nested,
    from_millis,
    group_by_key,
    parse_timestamp,
    nulls_first,
    parse_bigint,
    parse_page_body,
    get_page_values,
    text_id,
)

EMBEDDED_DIMENSION_FIELDS = {
    "ISSUE_TYPES": "issuetype",
    "STATUSES": "status",
    "PRIORITIES": "priority",
}


def scan_issues(site):
    for s in site.copies:
        child_lists = [
            *(s.embedded(resource) for resource in ("changelog", "comment", "worklog")),
            s.listed("attachment"),
        ]
        child_counts = [
            None if s.doc is None else len(entries) for entries in child_lists
        ]
        yield s.fetch_id, s.poll_no, s.team_key, s.verdict, s.id, s.given_key, s.created, s.updated, *child_counts


def complete_truncated_children(site):
    for snapshot in site.sound:
        for resource in ("changelog", "comment", "worklog"):
            source = "PAGED" if snapshot.truncated(resource) else "EMBEDDED"
            for pos, entry in enumerate(snapshot.full(resource)):
                yield snapshot.fetch_id, resource, pos, snapshot.id, source, text_id(
                    entry
                ), parse_timestamp(get_nested(entry, "created"))


def sprint_transitions(site):
    return [
        (issue_id, *event)
        for issue_id, snapshot in site.latest.items()
        for event in entities.extract_sprint_events(snapshot)
    ]


def current_sprint_ids(site):
    return [
        (issue_id, s, s in site.sprints)
        for issue_id, snapshot in site.latest.items()
        for s in entities.get_current_sprint_ids(snapshot)
    ]


def scan_sprint_issues(site):
    grouped_listings = group_by_key(
        site.sprint_listings,
        lambda row: (parse_bigint(row["sprint_id"]), get_nested(row, "issue", "id")),
    )
    for (sprint_id, issue_id), rows in grouped_listings.items():
        if sprint_id is not None and issue_id is not None:
            versions = [
                (
                    row["fetched_at"],
                    parse_timestamp(row["issue"]["updated"]),
                    row["issue"]["key"],
                )
                for row in rows
            ]
            listed_at, updated_at, issue_key = max(
                versions, key=lambda version: nulls_first(*version)
            )
            sprint_name = (
                (site.sprints[sprint_id].get("name") or "")
                if sprint_id in site.sprints
                else None
            )
            yield sprint_id, issue_id, issue_key, updated_at, listed_at, sprint_name


def scan_worklog_feed(site):
    return [
        (*event, from_millis(event[2]), count)
        for event, count in Counter(site.feed()).items()
    ]


def sprint_membership(site):
    return [
        (*key, removed_at)
        for key, removed_at in entities.sprint_intervals(
            site.sound, site.sprints
        ).items()
    ]


def project_issues(site):
    return [
        (issue_id, *entities.parse_issue(snapshot, site.team_ids))
        for issue_id, snapshot in site.latest.items()
    ]


def merge_issues(site):
    """Yield the issue rows after the upsert, omitting ``row_id`` because it is unspecified for inserted rows."""
    incoming = {
        issue_id: entities.parse_issue(s, site.team_ids)
        for issue_id, s in site.latest.items()
        if s.team_key in site.team_ids
    }
    for issue_id in incoming.keys() - site.stored.keys():
        yield issue_id, *incoming[issue_id], None, None, None, False, "created"
    for issue_id, row in site.stored.items():
        existing = entities.stored_issue(row)
        action = (
            "kept"
            if issue_id not in incoming
            else "unchanged" if incoming[issue_id] == existing else "updated"
        )
        preserved_values = (
            row[column]
            for column in ("parent_id", "epic_id", "description", "is_deleted")
        )
        yield issue_id, *incoming.get(issue_id, existing), *preserved_values, action


def load_field_changes(site):
    return [
        (*key, *change) for key, change in entities.field_changes(site.sound).items()
    ]


def load_comments(site):
    return [
        (comment_id, *row) for comment_id, row in entities.comments(site.sound).items()
    ]


def load_worklogs(site):
    return [
        (worklog_id, *row) for worklog_id, row in entities.worklogs(site.sound).items()
    ]


def load_attachments(site):
    return [
        (attachment_id, *row)
        for attachment_id, row in entities.attachments(site.sound).items()
    ]


def load_labels(site):
    """Return the issue label rows, omitting the surrogate key."""
    return [
        (*key, poll_no) for key, poll_no in entities.issue_labels(site.sound).items()
    ]


def load_components(site):
    occurrences = (
        (text_id(entry), snapshot, entry)
        for snapshot, entry in entities.kept(site.sound, "component")
    )
    latest_components = entities.get_first_in_latest_poll(occurrences)
    for issue_id, component_id in entities.issue_components(site.sound):
        snapshot, entry = latest_components[component_id]
        yield issue_id, component_id, snapshot.team_key, (entry.get("name") or "")[
            :255
        ], entry.get("description"), entry


def load_issue_links(site):
    links = entities.links(site.sound, lambda issue_id, _: issue_id in site.known)
    return [(link_id, *link[:3], "outward") for link_id, link in links.items()]


def user_dimension(site):
    return [
        (account_id, *entities.parse_user_profile(user), user)
        for account_id, user in entities.extract_users(site.sound).items()
    ]


def overlay_embedded_dimensions(site):
    for entity_type, field in EMBEDDED_DIMENSION_FIELDS.items():
        pages = site.pages_of(entity_type.lower())
        entries = [
            (page["poll_no"], "LIST", entry)
            for page in pages
            for entry in parse_page_body(page, list) or []
        ]
        entries += [
            (snapshot.poll_no, "EMBEDDED", snapshot.fields.get(field))
            for snapshot in reversed(site.sound)
        ]
        latest_by_id = {
            text_id(version[2]): version
            for version in sorted(entries, key=lambda version: version[0])
        }
        for entity_id, (poll_no, source, entry) in latest_by_id.items():
            if entity_id is not None:
                yield entity_type, entity_id, *entities.parse_dimension_values(
                    entity_type, entry
                ), source, poll_no


def resolve_dimension_keys(site):
    """Yield each issue's dimension attributes, omitting the surrogate keys."""
    dimensions = {row[:2]: row for row in overlay_embedded_dimensions(site)}
    users = entities.extract_users(site.sound)

    def get_dimension_value(entity_type, entity_id, column_index):
        return (
            None
            if entity_id is None
            else dimensions[entity_type, entity_id][column_index]
        )

    for issue_id, snapshot in site.latest.items():
        issue = entities.parse_issue(snapshot)
        account_ids = (issue.assignee_id, issue.reporter_id, issue.creator_id)
        yield (
            issue_id,
            get_dimension_value("ISSUE_TYPES", issue.type_id, 2),
            get_dimension_value("STATUSES", issue.status_id, 2),
            get_dimension_value("STATUSES", issue.status_id, 5),
            get_dimension_value("PRIORITIES", issue.priority_id, 2),
            *(
                get_nested(users, account_id, "displayName")
                for account_id in account_ids
            ),
        )


def get_current_issue_keys(site):
    return {issue_id: row["issue_key"] for issue_id, row in site.stored.items()} | {
        issue_id: s.key for issue_id, s in site.latest.items()
    }


def resolve_parent_and_epic(site):
    issue_keys = get_current_issue_keys(site)
    ids_by_key = group_by_key(
        sorted(
            issue_keys, key=lambda issue_id: (issue_id not in site.stored, issue_id)
        ),
        issue_keys.get,
    )
    hierarchy = {
        issue_id: [
            get_nested(site.stored, issue_id, "parent_id"),
            get_nested(site.stored, issue_id, "epic_id"),
        ]
        for issue_id in issue_keys
    }
    for snapshot in site.sound:
        if text_id(snapshot.fields, "parent") in issue_keys:
            hierarchy[snapshot.id][0] = text_id(snapshot.fields, "parent")
        if entities.get_epic_key(snapshot) in ids_by_key:
            hierarchy[snapshot.id][1] = ids_by_key[entities.get_epic_key(snapshot)][0]
    return [
        (issue_id, issue_keys[issue_id], *hierarchy[issue_id])
        for issue_id in issue_keys
    ]


def apply_worklog_deletions(site):
    deletions = group_by_key(
        (e for e in site.feed() if e[0] == "deleted" and e[2] is not None),
        lambda event: event[1],
    )
    for worklog_id, worklog in entities.worklogs(site.sound).items():
        deletion_times = [
            from_millis(event[2])
            for event in deletions[worklog_id]
            if from_millis(event[2]) >= worklog.updated_at
        ]
        yield worklog_id, worklog.issue_id, worklog.seconds, worklog.updated_at, bool(
            deletion_times
        ), min(deletion_times, default=None)


def hydrate_updated_worklogs(site):
    recent_events = (
        event
        for event in site.feed()
        if event[0] == "updated" and (event[2] or 0) >= 1764547200000
    )
    updates = group_by_key(recent_events, lambda event: event[1])
    for worklog_id, worklog in entities.worklogs(site.sound).items():
        if worklog_id in updates:
            yield worklog_id, *worklog[:5], worklog.updated_at, from_millis(
                max(event[2] for event in updates[worklog_id])
            )


def filter_worklogs_started(site):
    for worklog_id, worklog in entities.worklogs(site.sound).items():
        if (worklog.started_at.year, worklog.started_at.month) == (2026, 1):
            yield worklog_id, *worklog[:3], worklog.started_at, (
                worklog.started_at - EPOCH
            ) // timedelta(milliseconds=1)


def issues_by_worklog(site):
    for issue_id, worklogs in group_by_key(
        entities.worklogs(site.sound).values(), lambda worklog: worklog.issue_id
    ).items():
        matches_author = any(worklog.author_id == "bot-0001" for worklog in worklogs)
        matches_date = any(
            date(2026, 2, 2) <= worklog.started_at.date() <= date(2026, 2, 15)
            for worklog in worklogs
        )
        if matches_author or matches_date:
            yield issue_id, site.latest[issue_id].key, site.latest[
                issue_id
            ].team_key, matches_author, matches_date


def search_issues(site):
    for issue_id, snapshot in site.latest.items():
        issue = entities.parse_issue(snapshot)
        conditions = (
            snapshot.team_key in ("ORVA", "FELUQ", "KITO2", "MOKAX")
            and issue.status_id in ("103", "104", "105"),
            issue.priority_id == "1",
            {"security", "backend"} & set(snapshot.listed("labels")),
        )
        if snapshot.updated >= datetime(2026, 1, 15, 9, 30, tzinfo=UTC) and any(
            conditions
        ):
            yield issue_id, snapshot.key, snapshot.team_key, issue.status_id, issue.priority_id, snapshot.updated


def filter_boards_sprints(site):
    boards = {
        row["board_id"]: row
        for row in site.board_listings
        if row["board_id"] is not None
    }
    for board_id, board in boards.items():
        board_name = board["board_name"] or ""
        if (
            board["board_type"] or ""
        ).lower() == "scrum" and "planning" in board_name.lower():
            pages = [page for page in site.sprint_pages if page["board_id"] == board_id]
            sprints = {
                parse_bigint(get_nested(entry, "id")): entry
                for page in pages
                for entry in get_page_values(page)
            }
            yield from [
                (
                    board_id,
                    sprint_id,
                    board_name,
                    sprint.get("name") or "",
                    sprint["state"].upper(),
                )
                for sprint_id, sprint in sprints.items()
                if sprint_id is not None
                and (sprint.get("state") or "").lower() in ("active", "future")
            ] or [(board_id, None, board_name, None, None)]


def search_projects(site):
    projects = {
        text_id(entry): entry
        for page in site.pages_of("projects")
        for entry in get_page_values(page)
    }
    matches = [
        (project_id, project.get("key"), project.get("name"))
        for project_id, project in projects.items()
        if project_id is not None
        and any(
            "platform" in (project.get(column) or "").lower()
            for column in ("key", "name")
        )
        and (project.get("type_key"), project.get("status")) == ("software", "live")
    ]
    return [
        (*row, pos)
        for pos, row in enumerate(
            sorted(matches, key=lambda row: nulls_first(row[2], row[0])), 1
        )
    ]


def browse_project_sprints(site):
    projects = sorted(
        sorted(row[:2] for row in scan_projects(site)),
        key=lambda row: nulls_first(row[1]),
        reverse=True,
    )
    matched_issues = {row[0]: row for row in search_issues(site)}
    issues_by_sprint = group_by_key(scan_sprint_issues(site), lambda row: row[0])
    for pos, (project_id, project_key) in enumerate(projects, 1):
        rows = [
            row
            for row in site.board_listings
            if row["project_key"] == project_key
            and None not in (project_key, row["board_id"])
        ]
        for board_id in {
            row["board_id"] for row in rows if row["poll_no"] == rows[-1]["poll_no"]
        }:
            pages = [page for page in site.sprint_pages if page["board_id"] == board_id]
            for sprint_id in {
                parse_bigint(get_nested(entry, "id"))
                for page in pages
                for entry in get_page_values(page)
            }:
                for _, issue_id, *_, sprint_name in issues_by_sprint[sprint_id]:
                    if issue := matched_issues.get(issue_id):
                        yield project_id, board_id, sprint_id, issue_id, project_key, pos, sprint_name, issue[
                            1
                        ], issue[
                            3
                        ]


def search_users(site):
    for account_id, user in site.directory().items():
        name, email = user.get("displayName"), user.get("emailAddress")
        if account_id == "bot-0001" or any(
            b"lo" in (text or "").encode().lower() for text in (name, email)
        ):
            yield account_id, name, email, user.get("timeZone"), bool(
                user.get("active", True)
            )


def lookup_by_key(site):
    by_key = {
        snapshot.given_key: snapshot
        for snapshot in site.sound
        if site.latest[snapshot.id] is snapshot
    }
    for identifier in {
        get_nested(row, "issue", column)
        for row in site.sprint_listings
        for column in ("id", "key")
    } - {None}:
        if snapshot := site.latest.get(identifier) or by_key.get(identifier):
            matched_by = "ID" if identifier in site.latest else "KEY"
            yield identifier, matched_by, snapshot.id, snapshot.given_key, snapshot.team_key, text_id(
                snapshot.fields, "status"
            )
        else:
            yield identifier, "NONE", None, None, None, None


def issues_oldest_first(site):
    team_counts = Counter()
    for pos, (team, updated_at, issue_id) in enumerate(
        sorted((s.team_key, s.updated, s.id) for s in site.latest.values())
    ):
        yield issue_id, team, updated_at, pos, team_counts[team], team_counts[
            team
        ] // 100
        team_counts[team] += 1


def publish_issues_to_database(site):
    return [(*row[:16], *row[18:20]) for row in merge_issues(site)]


stream_field_changes = load_field_changes
stream_sprint_membership = sprint_membership


def stream_worklog_feed(site):
    for worklog_id, events in group_by_key(
        (event for event in site.feed() if event[2] is not None), lambda e: e[1]
    ).items():
        event_times = [event[2] for event in events]
        yield worklog_id, from_millis(min(event_times)), from_millis(
            max(event_times)
        ), ("deleted", worklog_id, max(event_times)) in events


def stream_team_activity(site):
    for (team, day), snapshots in group_by_key(
        site.sound, lambda snapshot: (snapshot.team_key, snapshot.updated.date())
    ).items():
        updates = group_by_key(
            snapshots, lambda snapshot: (snapshot.id, snapshot.updated)
        )
        lags = [
            min(
                snapshot.fetched_at - snapshot.updated for snapshot in group
            ).total_seconds()
            for group in updates.values()
        ]
        yield team, day, len(updates), len(
            {snapshot.id for snapshot in snapshots}
        ), max(lags)


def scan_boards(site):
    boards = {
        row["board_id"]: row
        for row in site.board_listings
        if row["board_id"] is not None
    }
    return [
        (board_id, row["board_name"], entities.board_type(row))
        for board_id, row in boards.items()
    ]


def scan_sprints(site):
    for sprint_id, sprint in site.sprints.items():
        name, state, _, *timestamps = entities.parse_sprint_values(sprint)
        yield sprint_id, sprint["board_id"], name, state, *timestamps


def scan_projects(site):
    entries = [
        entry
        for page in site.pages_of("projects")
        for entry in get_page_values(page)
        if text_id(entry)
    ]
    latest_by_id = {text_id(entry): entry for entry in entries}
    deduplicated = [entry for entry in entries if latest_by_id[text_id(entry)] is entry]
    return [
        (
            text_id(entry),
            *(entry.get(key) for key in ("key", "name", "type_key", "status")),
        )
        for entry in deduplicated
    ]


def scan_users(site):
    return [
        (account_id, *entities.parse_user_profile(user))
        for account_id, user in site.directory().items()
    ]


def scan_reference_lists(site):
    entries = {
        (page["poll_no"], entity_type, text_id(entry)): entry
        for entity_type in EMBEDDED_DIMENSION_FIELDS
        for page in site.pages_of(entity_type.lower())
        for entry in parse_page_body(page, list) or []
    }
    return [
        (*key, *entities.parse_dimension_values(key[1], entry))
        for key, entry in entries.items()
        if key[2] is not None
    ]


def lookup_named_records(site):
    projects_by_key = {
        key: ("KEY", project_id, name)
        for project_id, key, name, _, _ in scan_projects(site)
    }
    records = {
        "project": projects_by_key
        | {row[0]: ("ID", row[0], row[2]) for row in scan_projects(site)},
        "user": {row[0]: ("ID", *row[:2]) for row in scan_users(site)},
        "sprint": {
            str(row[0]): ("ID", str(row[0]), row[2]) for row in scan_sprints(site)
        },
        "worklog": {
            worklog_id: ("ID", worklog_id, worklog.comment)
            for worklog_id, worklog in entities.worklogs(site.sound).items()
        },
    }
    references = {
        "project": set(site.team_ids),
        "user": {
            row[f"{role}_id"]
            for row in site.stored.values()
            for role in ("assignee", "reporter", "creator")
        },
        "sprint": {row["sprint_id"] for row in site.sprint_listings},
        "worklog": {event[1] for event in site.feed()},
    }
    for kind, identifiers in references.items():
        for identifier in identifiers - {None}:
            lookup_key = (
                str(parse_bigint(identifier)) if kind == "sprint" else identifier
            )
            yield kind, identifier, *records[kind].get(lookup_key, ("NONE", None, None))
