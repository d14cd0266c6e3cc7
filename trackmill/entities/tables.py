"""Warehouse table definitions. Foreign keys use the tracker's own ids."""

from trackmill.functions.keys import surrogate_key
from trackmill.storage.table import Table

_SOFT_DELETE = {
    "kept": "is_deleted boolean, deleted_at timestamp",
    "defaults": {"is_deleted": "false"},
}


def _make_dimension_table(name: str, value_schema: str) -> Table:
    return Table(
        name,
        key="id string",
        values=value_schema,
        stamps="source string, source_poll int",
        kept="ref bigint",
        defaults={"ref": surrogate_key("id")},
    )


ISSUE_TYPES = _make_dimension_table(
    "issue_types", "name string, is_subtask boolean, icon_url string"
)
STATUSES = _make_dimension_table(
    "statuses", "name string, category_key string, category_name string"
)
PRIORITIES = _make_dimension_table("priorities", "name string, icon_url string")

USERS = Table(
    "users",
    key="account_id string",
    values="""display_name string, email string, is_active boolean, time_zone string, avatar_url string,
        raw_payload string""",
    kept="ref bigint, first_seen_at timestamp, last_seen_at timestamp",
    defaults={"ref": surrogate_key("account_id")},
)

LABELS = Table(
    "labels",
    key="label string",
    kept="ref bigint",
    defaults={"ref": surrogate_key("label")},
    insert_only=True,
)

COMPONENTS = Table(
    "components",
    key="component_id string",
    values="owner_team_key string, name string, description string, raw_payload string",
    kept="ref bigint",
    defaults={"ref": surrogate_key("component_id")},
)

BOARDS = Table(
    "boards",
    key="board_id bigint",
    values="team_id bigint, board_name string, board_type string",
    **_SOFT_DELETE,
)

SPRINTS = Table(
    "sprints",
    key="sprint_id bigint",
    values="""board_id bigint, team_id bigint, name string, state string, goal string, start_at timestamp,
        end_at timestamp, complete_at timestamp""",
    **_SOFT_DELETE,
)

# parent_id and epic_id are set only when they resolve. Another application owns description and is_deleted.
ISSUES = Table(
    "issues",
    key="issue_id string",
    values="""issue_key string, team_id bigint, type_id string, status_id string, priority_id string,
        summary string, story_points double, assignee_id string, reporter_id string, creator_id string,
        resolution_name string, resolved_at timestamp, due_date date, created_at timestamp,
        updated_at timestamp""",
    stamps="last_poll int",
    kept="parent_id string, epic_id string, description string, is_deleted boolean, row_id bigint",
    defaults={"is_deleted": "false"},
    serial="row_id",
)

FIELD_CHANGES = Table(
    "field_changes",
    key="issue_id string, changelog_id string, field_name string",
    values="""field_id string, field_type string, from_id string, from_value string, to_id string,
        to_value string, changed_at timestamp, author_id string""",
    kept="source_poll int, source_run_id bigint",
    insert_only=True,
    nullable_key=True,
)

SPRINT_INTERVALS = Table(
    "sprint_intervals",
    key="issue_id string, sprint_id bigint, added_at timestamp",
    values="removed_at timestamp",
    kept="""committed boolean, added_during_sprint boolean, completed_in_sprint boolean,
        points_at_addition double, points_at_removal double""",
    defaults={
        "committed": "false",
        "added_during_sprint": "false",
        "completed_in_sprint": "false",
    },
)

COMMENTS = Table(
    "comments",
    key="comment_id string",
    values="issue_id string, author_id string, body string, created_at timestamp, updated_at timestamp",
    **_SOFT_DELETE,
)

WORKLOGS = Table(
    "worklogs",
    key="worklog_id string",
    values="""issue_id string, author_id string, seconds bigint, comment string, started_at timestamp,
        created_at timestamp, updated_at timestamp, raw_payload string""",
    **_SOFT_DELETE,
)

ATTACHMENTS = Table(
    "attachments",
    key="attachment_id string",
    values="""issue_id string, author_id string, filename string, size_bytes bigint, mime_type string,
        created_at timestamp""",
    **_SOFT_DELETE,
)

ISSUE_LABELS = Table(
    "issue_labels",
    key="issue_id string, label string",
    kept="first_poll int, label_id bigint",
    defaults={"label_id": surrogate_key("label")},
    insert_only=True,
)

ISSUE_COMPONENTS = Table(
    "issue_components", key="issue_id string, component_id string", insert_only=True
)

# Links are unique by (source, target, type) and also by id. LINK_IDS records every processed id, including
# those dropped as duplicates, so that results do not depend on which batch an entry arrives in.
LINKS = Table(
    "links",
    key="source_issue_id string, target_issue_id string, link_type string",
    values="link_id string, direction string",
    insert_only=True,
    **_SOFT_DELETE,
)
LINK_IDS = Table("link_ids", key="link_id string", insert_only=True)

QUARANTINE = Table(
    "quarantine",
    key="fetch_id bigint",
    values="""poll_no int, team_key string, issue_id string, issue_key string, reason string, holder_id string,
        doc string""",
    insert_only=True,
)

SYNC_STATE = Table(
    "sync_state",
    key="team_id bigint, entity_type string",
    values="""last_entity_updated_at timestamp, last_synced_at timestamp, last_run_status string,
        last_run_id bigint, last_cursor string, error_message string""",
    kept="state_id bigint",
    defaults={"state_id": surrogate_key("team_id", "entity_type")},
)

SYNC_RUNS = Table(
    "sync_runs",
    key="run_id bigint",
    values="""launch_id bigint, poll_no int, team_id bigint, team_key string, entity_type string,
        status string, triggered_by string, started_at timestamp, finished_at timestamp,
        records_fetched bigint, records_created bigint, records_updated bigint, records_deleted bigint,
        records_failed bigint, error_message string""",
)

# Tables with a hashed surrogate key, ``ref``.
DIMENSION_TABLES = (ISSUE_TYPES, STATUSES, PRIORITIES, USERS, LABELS, COMPONENTS)

# Tables included in an issue sync's created and updated row counts.
FACT_TABLES = (
    ISSUES,
    FIELD_CHANGES,
    SPRINT_INTERVALS,
    COMMENTS,
    WORKLOGS,
    ATTACHMENTS,
    ISSUE_LABELS,
    ISSUE_COMPONENTS,
    LINKS,
)

ALL_TABLES = (
    *DIMENSION_TABLES,
    BOARDS,
    SPRINTS,
    *FACT_TABLES,
    LINK_IDS,
    QUARANTINE,
    SYNC_STATE,
    SYNC_RUNS,
)
