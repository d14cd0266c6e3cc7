"""Merge tasks that load a batch of issue copies into the warehouse tables.

The ``build_*`` functions return *merge tasks*: callables that write and return {table: rows written}. The tasks
write to different tables, so ``run_merges`` runs them concurrently.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from trackmill.entities import children, tables
from trackmill.entities.changes import field_changes
from trackmill.entities.issues import (
    ISSUE_COLUMNS,
    PARENT_REF_COLUMNS,
    issue_rows,
    resolve_parent_refs,
)
from trackmill.entities.links import deduplicate_links, links_by_id
from trackmill.entities.membership import MEMBERSHIP_COLUMNS, sprint_intervals
from trackmill.entities.users import extract_referenced_users
from trackmill.operators.joins import join_skewed
from trackmill.operators.merge import fill_preserved_columns, upsert
from trackmill.operators.periods import get_first_seen_polls, build_validity_periods
from trackmill.session import run_concurrently
from trackmill.sources.batch import IssueBatch
from trackmill.storage.scratch import CountedRows, checkpoint, checkpoint_and_count
from trackmill.storage.table import Table
from trackmill.storage.warehouse import Warehouse

WrittenRows = dict[Table, DataFrame]
MergeTask = Callable[[], WrittenRows]

BY_POLL = ("poll_no",)

# Batch columns required to build the fact tables.
FACT_COLUMNS = (
    *ISSUE_COLUMNS,
    *PARENT_REF_COLUMNS,
    *MEMBERSHIP_COLUMNS,
    *(kind.column for kind in children.CHILD_KINDS),
)


def run_merges(warehouse: Warehouse, merges: Sequence[MergeTask]) -> WrittenRows:
    """Run the merge tasks concurrently and return the rows written to each table."""
    results = run_concurrently(warehouse.spark, dict(enumerate(merges)))
    return {
        table: rows for written in results.values() for table, rows in written.items()
    }


def build_table_merge(
    warehouse: Warehouse,
    table: Table,
    build_rows: Callable[[], DataFrame],
    steps: Sequence[str] = (),
) -> MergeTask:
    """Build a task that merges the result of ``build_rows()`` into ``table``."""
    return lambda: {table: warehouse.merge(table, build_rows(), steps=steps)}


def build_link_merge(
    warehouse: Warehouse, batch: IssueBatch, known_issues: DataFrame
) -> MergeTask:
    """Build a task that inserts new links to ``known_issues``, deduplicated on each of their two unique keys."""

    def merge_links() -> WrittenRows:
        new_ids = warehouse.merge(tables.LINK_IDS, links_by_id(batch, known_issues))
        return {tables.LINKS: warehouse.merge(tables.LINKS, deduplicate_links(new_ids))}

    return merge_links


def build_child_merges(
    warehouse: Warehouse,
    batch: IssueBatch,
    sprints: DataFrame,
    steps: Sequence[str] = (),
    runs: DataFrame | None = None,
) -> list[MergeTask]:
    """Build merge tasks for the fact and bridge tables that do not depend on other issues.

    If ``runs`` (the batch's audit rows) is given, each new field change is tagged with its ``source_run_id``.
    """

    def build_field_changes() -> DataFrame:
        if runs is None:
            return field_changes(batch)
        source_runs = runs.where("entity_type = 'ISSUES'").selectExpr(
            "poll_no", "team_key", "run_id AS source_run_id"
        )
        return join_skewed(
            field_changes(batch), source_runs, ["poll_no", "team_key"], "left"
        )

    return [
        build_table_merge(
            warehouse,
            tables.SPRINT_INTERVALS,
            lambda: sprint_intervals(batch, sprints, steps),
            steps,
        ),
        build_table_merge(warehouse, tables.FIELD_CHANGES, build_field_changes),
        build_table_merge(
            warehouse,
            tables.COMMENTS,
            lambda: children.extract_comments(batch, steps),
            steps,
        ),
        build_table_merge(
            warehouse,
            tables.WORKLOGS,
            lambda: children.extract_worklogs(batch, steps),
            steps,
        ),
        build_table_merge(
            warehouse,
            tables.ATTACHMENTS,
            lambda: children.extract_attachments(batch, steps),
            steps,
        ),
        build_table_merge(
            warehouse, tables.ISSUE_LABELS, lambda: children.issue_labels(batch)
        ),
        build_table_merge(
            warehouse, tables.ISSUE_COMPONENTS, lambda: children.issue_components(batch)
        ),
    ]


def build_derived_dimension_merges(
    warehouse: Warehouse, batch: IssueBatch
) -> list[MergeTask]:
    """Build merge tasks for the dimensions derived solely from issues: users, labels and components."""
    return [
        build_table_merge(
            warehouse, tables.USERS, lambda: extract_referenced_users(batch)
        ),
        build_table_merge(
            warehouse, tables.LABELS, lambda: children.extract_labels(batch)
        ),
        build_table_merge(
            warehouse, tables.COMPONENTS, lambda: children.extract_components(batch)
        ),
    ]


def read_referenced_issues(warehouse: Warehouse, copies: DataFrame) -> CountedRows:
    """Read the stored issues that a pass needs: those whose ID or key the copies have or reference.

    The table is scanned twice; the first scan reads two columns to resolve keys to IDs. It is shuffled only if
    the lookup keys are too large to broadcast.
    """

    def read_matching_issues(
        read: Callable[[Table, DataFrame], DataFrame], lookup_keys: CountedRows
    ) -> DataFrame:
        stored_issues = read(tables.ISSUES, lookup_keys.rows)
        return join_skewed(
            stored_issues,
            lookup_keys.rows,
            lookup_keys.rows.columns,
            "left_semi",
            at_most=lookup_keys.size,
        )

    linked_ids_sql = (
        "coalesce(concat(links.outwardIssue.id, links.inwardIssue.id), array())"
    )
    ids = copies.selectExpr(
        f"explode(array_compact(concat({linked_ids_sql}, array(issue_id, named_parent)))) AS issue_id"
    )
    keys = copies.selectExpr(
        "explode(array_compact(array(issue_key, named_epic))) AS issue_key"
    )
    resolved_ids = read_matching_issues(
        warehouse.versions, checkpoint_and_count(keys.distinct())
    ).select("issue_id")
    return checkpoint_and_count(
        read_matching_issues(
            warehouse.read, checkpoint_and_count(ids.union(resolved_ids).distinct())
        )
    )


def build_issue_merge(
    warehouse: Warehouse, batch: IssueBatch, teams: DataFrame, stored_issues: DataFrame
) -> MergeTask:
    """Build a task that upserts issues in poll order, resolves their parents and epics, and inserts their links.

    ``stored_issues`` comes from ``read_referenced_issues``. A copy's reference resolves if its target is stored by
    the end of the copy's poll.
    """

    def merge_issues() -> WrittenRows:
        upserted = checkpoint(
            upsert(
                stored_issues,
                issue_rows(batch, teams, BY_POLL),
                tables.ISSUES,
                steps=BY_POLL,
            )
        )
        known_issues = get_first_seen_polls(stored_issues, upserted, "issue_id")

        def write_issues() -> WrittenRows:
            key_periods = build_validity_periods(
                stored_issues, upserted, "issue_id", ["issue_key"]
            ).selectExpr("*", "true AS is_stored")
            resolved_issues = fill_preserved_columns(
                upserted,
                resolve_parent_refs(batch, known_issues, key_periods),
                tables.ISSUES,
            )
            return {
                tables.ISSUES: warehouse.apply(tables.ISSUES, resolved_issues, BY_POLL)
            }

        return run_merges(
            warehouse, [write_issues, build_link_merge(warehouse, batch, known_issues)]
        )

    return merge_issues
