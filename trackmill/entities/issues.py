"""Flattened issue records and their parent and epic references."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from trackmill.entities.tables import ISSUES
from trackmill.operators.grouping import (
    first_per_key,
    last_per_key,
    summarize,
    union_all,
)
from trackmill.operators.joins import join_skewed
from trackmill.operators.periods import (
    ARRIVED_BY_POLL,
    VALID_AFTER_POLL,
    as_unbounded_periods,
)
from trackmill.sources.batch import IssueBatch
from trackmill.sources.documents import FETCH_ORDER

# Batch columns required by ``issue_rows``.
ISSUE_COLUMNS = (
    "type_id",
    "status_id",
    "priority_id",
    "summary",
    "story_points",
    "assignee_id",
    "reporter_id",
    "creator_id",
    "resolution_name",
    "resolved_at",
    "due_date",
)
PARENT_REF_COLUMNS = ("named_parent", "named_epic")


def issue_rows(
    batch: IssueBatch, teams: DataFrame, step_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the latest snapshot per issue and ``step_columns``. ``team_id`` is null for untracked teams."""
    columns = [
        "issue_key",
        *ISSUE_COLUMNS,
        "created_at",
        "updated_at",
        "poll_no",
        "team_key",
    ]
    latest = last_per_key(
        batch.copies, ["issue_id", *step_columns], FETCH_ORDER, columns
    )
    return join_skewed(
        latest, teams.select("team_key", "team_id"), ["team_key"], "left"
    ).selectExpr(
        *ISSUES.key, *ISSUES.values, "poll_no AS last_poll", "poll_no", "team_key"
    )


def get_known_issues(
    batch: IssueBatch, stored_issues: DataFrame, *columns: str
) -> DataFrame:
    """Return all stored and incoming issues as unbounded validity periods, with an ``is_stored`` flag.

    ``columns`` come from the issue's latest snapshot, or from its stored row if it is not in the batch.
    """
    combined = union_all(
        [
            stored_issues.selectExpr("issue_id", *columns, "true AS is_stored"),
            batch.copies.selectExpr(
                "issue_id", *columns, *FETCH_ORDER, "false AS is_stored"
            ),
        ]
    )
    latest_exprs = [
        f"max_by({column}, struct({', '.join(FETCH_ORDER)})) AS {column}"
        for column in columns
    ]
    return as_unbounded_periods(
        summarize(
            combined, ["issue_id"], "bool_or(is_stored) AS is_stored", *latest_exprs
        )
    )


def resolve_parent_refs(
    batch: IssueBatch, known_issues: DataFrame, key_periods: DataFrame
) -> DataFrame:
    """Return each issue's latest resolvable parent and epic references; either is null if none resolves.

    Parents are looked up by id in ``known_issues``. Epics are looked up by key in ``key_periods``, which
    contains validity periods with ``issue_id``, ``issue_key`` and ``is_stored``. If several issues share
    a key, stored issues take precedence, and ties are broken by the smallest id.
    """
    snapshots = batch.copies.selectExpr("issue_id", *FETCH_ORDER, *PARENT_REF_COLUMNS)
    parents = join_skewed(
        snapshots.selectExpr("issue_id", *FETCH_ORDER, "named_parent AS parent_id"),
        known_issues.selectExpr("issue_id AS parent_id", "since_poll"),
        ["parent_id"],
    ).where(ARRIVED_BY_POLL)

    epic_lookup = summarize(
        key_periods,
        ["issue_key AS named_epic", "since_poll", "until_poll"],
        "min(struct(NOT is_stored, issue_id)) AS holder",
    )
    candidates = join_skewed(snapshots, epic_lookup, ["named_epic"]).where(
        VALID_AFTER_POLL
    )
    epics = first_per_key(
        candidates, ["issue_id", *FETCH_ORDER], ["holder"], ["holder"]
    ).selectExpr("issue_id", *FETCH_ORDER, "holder.issue_id AS epic_id")

    sort_key = f"struct({', '.join(FETCH_ORDER)})"
    return summarize(
        union_all([parents, epics]),
        ["issue_id"],
        f"max_by(parent_id, {sort_key}) FILTER (WHERE parent_id IS NOT NULL) AS parent_id",
        f"max_by(epic_id, {sort_key}) FILTER (WHERE epic_id IS NOT NULL) AS epic_id",
    )


def merge_parent_refs(
    batch: IssueBatch, known_issues: DataFrame, stored_issues: DataFrame
) -> DataFrame:
    """Add ``parent_id`` and ``epic_id`` to each issue, preferring resolved references over stored ones.

    ``known_issues`` is the output of ``get_known_issues`` and must include ``issue_key``.
    """
    resolved_refs = resolve_parent_refs(batch, known_issues, known_issues)
    stored_refs = stored_issues.selectExpr(
        "issue_id", "parent_id AS stored_parent", "epic_id AS stored_epic"
    )
    return (
        known_issues.join(resolved_refs, "issue_id", "left")
        .join(stored_refs, "issue_id", "left")
        .selectExpr(
            *known_issues.columns,
            "coalesce(parent_id, stored_parent) AS parent_id",
            "coalesce(epic_id, stored_epic) AS epic_id",
        )
    )
