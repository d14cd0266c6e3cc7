"""Reference model of the synced tables and their foreign keys, as stored in a relational database after each poll."""

from collections import Counter

from tests.model import entities
from tests.model.site import text_id
from tests.model.syncs import Warehouse

_DIMENSION_ROLES = ("type", "status", "priority", "assignee", "reporter", "creator")


def _snapshot_warehouse(warehouse):
    """Map each table name to {key: (values, {foreign key name: referenced id})}, excluding placeholder rows."""
    site, tables = warehouse.site, warehouse.tables
    get_team_key = {team_id: key for key, team_id in site.team_ids.items()}.get
    occurrences = (
        (text_id(entry), snapshot, entry)
        for snapshot, entry in entities.kept(warehouse.accepted, "component")
    )
    components = {
        key: (snapshot.team_key, entry)
        for key, (snapshot, entry) in entities.get_first_in_latest_poll(
            occurrences
        ).items()
    }
    users = {
        key: (user, entities.parse_user_profile(user))
        for key, user in entities.extract_users(warehouse.accepted).items()
    }
    issues = {
        key: (issue, *warehouse.pointers[key])
        for key, issue in tables["issues"].items()
    }
    sync_state = {(row["team_id"], row["entity_type"]): None for row in site.sync_state}
    for run in warehouse.audit:
        if run.entity_type == "ISSUES" and run.status != "FAILED":
            sync_state[site.team_ids[run.team_key], "ISSUES"] = run.poll_no

    def with_foreign_keys(rows, get_foreign_keys=lambda key, values: {}):
        return {
            key: (values, get_foreign_keys(key, values)) for key, values in rows.items()
        }

    def get_issue_foreign_keys(_, values):
        issue, *hierarchy_ids = values
        targets = {
            name: target if target in issues else None
            for name, target in zip(("parent", "epic"), hierarchy_ids)
        }
        return {
            "team": get_team_key(issue.team_id),
            **{role: getattr(issue, f"{role}_id") for role in _DIMENSION_ROLES},
            **targets,
        }

    foreign_key_getters = {
        **dict.fromkeys(("issue_types", "statuses", "priorities"), lambda *_: {}),
        "boards": lambda _, board: {"team": get_team_key(board[0])},
        "sprints": lambda _, sprint: {
            "board": sprint[0],
            "team": get_team_key(sprint[1]),
        },
        "field_changes": lambda key, change: {
            "issue": key[0],
            "author": change.author_id,
        },
        **dict.fromkeys(
            ("comments", "worklogs", "attachments"),
            lambda _, row: {"issue": row[0], "author": row[1]},
        ),
        "sprint_intervals": lambda key, _: {"issue": key[0], "sprint": key[1]},
        "issue_labels": lambda key, _: {"issue": key[0], "label": key[1]},
        "issue_components": lambda key, _: {"issue": key[0], "component": key[1]},
        "links": lambda _, link: {"source": link[0], "target": link[1]},
    }
    return {
        **{
            table_name: with_foreign_keys(tables[table_name], getter)
            for table_name, getter in foreign_key_getters.items()
        },
        "users": with_foreign_keys(users),
        "labels": with_foreign_keys(
            dict.fromkeys(label for _, label in tables["issue_labels"])
        ),
        "components": with_foreign_keys(
            components, lambda _, component: {"team": component[0]}
        ),
        "issues": with_foreign_keys(issues, get_issue_foreign_keys),
        "sync_runs": with_foreign_keys(
            dict.fromkeys(range(len(site.sync_runs) + len(warehouse.audit)))
        ),
        "sync_state": with_foreign_keys(sync_state),
    }


def sync_foreign_keys(site):
    """Count rows by table, foreign key and referenced id, omitting surrogate keys because their values are unspecified."""
    counts = Counter(
        (table_name, foreign_key, None if target is None else str(target))
        for table_name, rows in _snapshot_warehouse(
            Warehouse(site).everything()
        ).items()
        for _, foreign_keys in rows.values()
        for foreign_key, target in foreign_keys.items()
    )
    return [(*key, count) for key, count in counts.items()]


def publish_warehouse_to_database(site):
    warehouse = Warehouse(site)
    before = _snapshot_warehouse(warehouse)
    for poll_no in site.polls:
        after = _snapshot_warehouse(warehouse.everything([poll_no]))
        for table_name, rows in after.items():
            updated_count = sum(
                rows[key] != old_row for key, old_row in before[table_name].items()
            )
            yield poll_no, table_name, len(rows) - len(
                before[table_name]
            ), updated_count, len(rows)
        before = after
