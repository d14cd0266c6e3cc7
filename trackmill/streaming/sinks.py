"""Micro-batch handlers for each stream. Bind the leading arguments and pass the result to an ``Inbox``."""

from dataclasses import replace

from pyspark.sql import DataFrame

from trackmill.entities.changes import field_changes
from trackmill.entities.directory import get_listed_sprint_ids
from trackmill.entities.membership import (
    MEMBERSHIP_COLUMNS,
    SPRINT_FIELD,
    sprint_intervals,
)
from trackmill.entities.tables import FIELD_CHANGES, SPRINT_INTERVALS
from trackmill.entities.worklog_feed import summarize_worklog_events
from trackmill.functions.times import seconds_between, utc_date, utc_month
from trackmill.operators.grouping import summarize
from trackmill.operators.joins import join_skewed
from trackmill.operators.merge import upsert
from trackmill.sources.batch import IssueBatch
from trackmill.sources.documents import FETCH_ORDER
from trackmill.sources.landing import Landing, poll_numbers
from trackmill.sources.pages import feed_entries
from trackmill.storage.scratch import checkpoint, checkpoint_and_count
from trackmill.storage.table import Table
from trackmill.storage.warehouse import Warehouse
from trackmill.sync.jobs import Sync
from trackmill.sync.options import Mode, SyncOptions

# Each interval stores the fetch order of the document that set its end, so late-arriving data cannot overwrite it.
# Changes are propagated to SPRINT_INTERVALS, which reports and publications read.
STREAMED_INTERVALS = Table(
    "streamed_sprint_intervals",
    key="issue_id string, sprint_id bigint, added_at timestamp",
    values="removed_at timestamp",
    stamps="poll_no int, team_key string, fetch_id bigint",
)

WORKLOG_STATES = Table(
    "worklog_standings",
    key="worklog_id string",
    values="first_event_at timestamp, last_event_at timestamp, is_deleted boolean",
)

# Distinct counts are not additive, so individual updates are stored and daily aggregates are recomputed from them.
TEAM_UPDATES = Table(
    "team_updates",
    key="updated_month date, updated_date date, team_key string, issue_id string, updated_at timestamp",
    values="first_fetched_at timestamp",
    partitioned_by="updated_month",
)
TEAM_ACTIVITY = Table(
    "team_activity",
    key="team_key string, updated_date date",
    values="updates bigint, issues bigint, max_lag_seconds double",
)

STREAM_TABLES = (STREAMED_INTERVALS, WORKLOG_STATES, TEAM_UPDATES, TEAM_ACTIVITY)


def _with_docs(landing: Landing, docs: DataFrame) -> Landing:
    """Return ``landing`` with ``docs`` as its issue documents and the detail pages filtered to their polls."""
    polls_sql = ", ".join(map(str, poll_numbers(docs))) or "NULL"
    pages = landing.table("detail_pages").where(f"poll_no IN ({polls_sql})")
    return landing.replacing("issue_docs", docs).replacing("detail_pages", pages)


def sync_issues(
    landing: Landing, warehouse: Warehouse, options: SyncOptions, docs: DataFrame
) -> None:
    """Run the issue sync, skipping already audited polls. Polls must arrive complete and in order."""
    Sync(
        landing.replacing("issue_docs", docs),
        warehouse,
        replace(options, mode=Mode.STREAM),
    ).issues()


def append_field_changes(
    landing: Landing, warehouse: Warehouse, docs: DataFrame
) -> None:
    """Insert field changes that are not stored yet. Documents must arrive in fetch order."""
    with IssueBatch.staged(
        _with_docs(landing, docs), "histories"
    ) as batch, warehouse.new_pass():
        warehouse.merge(FIELD_CHANGES, field_changes(batch))


def upsert_sprint_intervals(
    landing: Landing, warehouse: Warehouse, docs: DataFrame
) -> None:
    """Upsert sprint intervals from documents in any order; the latest in fetch order determines ``removed_at``."""
    incoming_order = ", ".join(FETCH_ORDER)
    stored_order = ", ".join(f"stored.{column}" for column in FETCH_ORDER)
    update_exprs = {
        column: f"IF(struct({incoming_order}) >= struct({stored_order}), {column}, stored.{column})"
        for column in ("removed_at", *FETCH_ORDER)
    }
    staged = IssueBatch.staged(
        _with_docs(landing, docs), *MEMBERSHIP_COLUMNS, changes_of=[SPRINT_FIELD]
    )
    with staged as batch, warehouse.new_pass():
        intervals = sprint_intervals(
            batch, get_listed_sprint_ids(landing.table("sprint_pages"))
        )
        upserted = warehouse.merge(STREAMED_INTERVALS, intervals, on_match=update_exprs)
        warehouse.merge(
            SPRINT_INTERVALS,
            upserted.select(*SPRINT_INTERVALS.key, *SPRINT_INTERVALS.values),
        )


def track_worklogs(warehouse: Warehouse, feed_pages: DataFrame) -> None:
    """Merge feed pages into each worklog's state. Pages may arrive out of order."""
    update_exprs = {
        "first_event_at": "least(first_event_at, stored.first_event_at)",
        "last_event_at": "greatest(last_event_at, stored.last_event_at)",
        "is_deleted": """is_deleted AND last_event_at >= stored.last_event_at
            OR stored.is_deleted AND stored.last_event_at >= last_event_at""",
    }
    with warehouse.new_pass():
        warehouse.merge(
            WORKLOG_STATES,
            summarize_worklog_events(feed_entries(feed_pages)),
            on_match=update_exprs,
        )


def date_partition_filter(updates: DataFrame) -> str:
    """Return a SQL predicate for the dates in ``updates``, including their months for partition pruning."""
    days = [
        day
        for (day,) in updates.selectExpr("string(updated_date)").distinct().collect()
    ]
    months = sorted({f"{day[:-2]}01" for day in days})
    date_literals = (
        ", ".join(f"DATE'{day}'" for day in dates) for dates in (months, days)
    )
    return (
        "updated_month IN ({}) AND updated_date IN ({})".format(*date_literals)
        if days
        else "false"
    )


def track_team_activity(
    landing: Landing, warehouse: Warehouse, docs: DataFrame
) -> None:
    """Upsert updates from documents in any order and recompute daily activity, reading only the affected dates."""
    issue_versions = IssueBatch.scan(
        landing.replacing("issue_docs", docs)
    ).copies.selectExpr(
        "*",
        f"{utc_month('updated_at')} AS updated_month",
        f"{utc_date('updated_at')} AS updated_date",
    )
    updates = checkpoint(
        summarize(
            issue_versions, TEAM_UPDATES.key, "min(fetched_at) AS first_fetched_at"
        )
    )
    date_filter = date_partition_filter(updates)
    update_exprs = {
        "first_fetched_at": "least(first_fetched_at, stored.first_fetched_at)"
    }
    with warehouse.new_pass():
        merge_result = upsert(
            warehouse.read(TEAM_UPDATES).where(date_filter),
            updates,
            TEAM_UPDATES,
            on_match=update_exprs,
        )
        changed_days = checkpoint_and_count(
            warehouse.apply(TEAM_UPDATES, merge_result)
            .select(TEAM_ACTIVITY.key)
            .distinct()
        )
        stored = warehouse.read(TEAM_UPDATES).where(date_filter)
        daily_metrics = summarize(
            join_skewed(
                stored,
                changed_days.rows,
                TEAM_ACTIVITY.key,
                "left_semi",
                at_most=changed_days.size,
            ),
            TEAM_ACTIVITY.key,
            "count(*) AS updates",
            "count(DISTINCT issue_id) AS issues",
            f"max({seconds_between('updated_at', 'first_fetched_at')}) AS max_lag_seconds",
        )
        warehouse.merge(TEAM_ACTIVITY, daily_metrics)
