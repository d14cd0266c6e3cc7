"""Sync jobs that return their results for operator review, plus crash recovery and idempotency checks."""

import logging
from collections.abc import Sequence
from contextlib import suppress
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from trackmill.entities import dimensions, tables
from trackmill.entities.directory import get_listed_sprint_ids
from trackmill.entities.issues import issue_rows, get_known_issues
from trackmill.operators.grouping import summarize, union_all
from trackmill.operators.joins import join_skewed
from trackmill.plans import DEFAULT_OPTIONS
from trackmill.sources.batch import IssueBatch
from trackmill.sources.landing import DEFAULT_FIELDS, CustomFields, Landing
from trackmill.storage.table import Table
from trackmill.storage.warehouse import Warehouse
from trackmill.sync import loading
from trackmill.sync.bookkeeping import change_counts
from trackmill.sync.jobs import SEED_SOURCES, Sync, open_warehouse
from trackmill.sync.options import Mode, SyncOptions, Trigger
from trackmill.sync.relational import KeyedTables
from trackmill.sync.teams import UnknownTeamError, get_team_by_key, with_watermarks

log = logging.getLogger(__name__)

_ISSUES_AND_STATE = (tables.ISSUES, tables.SYNC_STATE)


def _build_sync(
    landing: Landing,
    warehouse_dir: str | None,
    options: SyncOptions,
    inherit: Sequence[Table] = tuple(SEED_SOURCES),
) -> Sync:
    # A persistent warehouse is seeded with all tables up front; a temporary one only needs those the job reads.
    warehouse = open_warehouse(
        landing, warehouse_dir, tuple(SEED_SOURCES) if warehouse_dir else inherit
    )
    return Sync(landing, warehouse, options)


def stored_issue_values(warehouse: Warehouse) -> DataFrame:
    """Return the synced values of each stored issue, with the last poll that accepted it."""
    return warehouse.read(tables.ISSUES).selectExpr(
        *tables.ISSUES.key, *tables.ISSUES.values, "last_poll"
    )


def sync_all(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    options: SyncOptions = DEFAULT_OPTIONS,
    fields: CustomFields = DEFAULT_FIELDS,
) -> DataFrame:
    """Run the scheduled sync of dimensions, boards, sprints and issues for all eligible teams. Returns audit rows."""
    result = _build_sync(
        Landing(spark, data_dir, fields), warehouse_dir, options
    ).everything()
    return result.audit.selectExpr(
        "poll_no",
        "team_key",
        "entity_type",
        "status",
        "triggered_by",
        "records_fetched",
        "records_failed",
        "error_message",
    )


def sync_audit_counters(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    options: SyncOptions = DEFAULT_OPTIONS,
    fields: CustomFields = DEFAULT_FIELDS,
) -> DataFrame:
    """Run the scheduled sync. Returns record counts per scope; no-op writes do not count as created or updated."""
    result = _build_sync(
        Landing(spark, data_dir, fields), warehouse_dir, options
    ).everything()
    counters = (
        f"records_{metric}"
        for metric in ("fetched", "created", "updated", "deleted", "failed")
    )
    return result.audit.select(
        "poll_no", "team_key", "entity_type", "status", *counters
    )


def sync_foreign_keys(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    options: SyncOptions = DEFAULT_OPTIONS,
    fields: CustomFields = DEFAULT_FIELDS,
) -> DataFrame:
    """Run the scheduled sync, then update the tables with integer surrogate keys. Returns reference counts per key."""
    sync = _build_sync(Landing(spark, data_dir, fields), warehouse_dir, options)
    sync.everything()
    keyed_tables = KeyedTables(sync.warehouse, sync.landing.table("teams"))
    keyed_tables.update()
    return keyed_tables.reference_counts()


def sync_run_provenance(
    spark: SparkSession,
    data_dir: str,
    *,
    trigger: Trigger = Trigger.MANUAL,
    warehouse_dir: str | None = None,
    options: SyncOptions = DEFAULT_OPTIONS,
    fields: CustomFields = DEFAULT_FIELDS,
) -> DataFrame:
    """Run a sync, then a backfill. Returns each field change with its source run, showing what the sync missed."""
    options = replace(options, trigger=trigger)
    with _build_sync(
        Landing(spark, data_dir, fields), warehouse_dir, options
    ).parsing_once() as sync:
        sync.everything()
        replace(sync, options=replace(options, mode=Mode.BACKFILL)).everything()
    run_columns = ["poll_no", "team_key", "triggered_by", "status"]
    runs = sync.warehouse.read(tables.SYNC_RUNS).selectExpr(
        "run_id AS source_run_id", *run_columns
    )
    changes_with_run = join_skewed(
        sync.warehouse.read(tables.FIELD_CHANGES), runs, ["source_run_id"], "left"
    )
    return changes_with_run.select(
        *tables.FIELD_CHANGES.key,
        "changed_at",
        "to_value",
        "source_run_id",
        *run_columns,
    )


def sync_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    options: SyncOptions = DEFAULT_OPTIONS,
    fields: CustomFields = DEFAULT_FIELDS,
) -> DataFrame:
    """Backfill all entities from each team's start date to pick up late updates. Returns the stored issues."""
    sync = _build_sync(
        Landing(spark, data_dir, fields),
        warehouse_dir,
        replace(options, mode=Mode.BACKFILL),
    )
    sync.everything()
    return stored_issue_values(sync.warehouse)


def sync_selected_teams(
    spark: SparkSession,
    data_dir: str,
    *,
    team_keys: Sequence[str] = (
        "ORVA",
        "DIBIQ",
        "PAKIQ",
        "LUVAX",
        "ORVA",
        "neviq",
        "NOSUCH",
    ),
    warehouse_dir: str | None = None,
    options: SyncOptions = DEFAULT_OPTIONS,
    fields: CustomFields = DEFAULT_FIELDS,
) -> DataFrame:
    """Sync all entities for the given teams, ignoring unknown and ineligible keys. Returns a summary per poll."""
    options = replace(options, team_keys=tuple(team_keys))
    return (
        _build_sync(Landing(spark, data_dir, fields), warehouse_dir, options)
        .everything()
        .summaries()
    )


def sync_dimensions(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Refresh the issue type, status and priority dimensions from the site's lists. Returns their union."""
    sync = _build_sync(
        Landing(spark, data_dir), warehouse_dir, DEFAULT_OPTIONS, inherit=()
    )
    sync.dimensions()
    stored = dimensions.union_dimensions(
        sync.warehouse.read(dimension.table) for dimension in dimensions.DIMENSIONS
    )
    return stored.selectExpr(*dimensions.LISTING_COLUMNS)


def sync_boards(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    options: SyncOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Sync the eligible teams' boards. Returns the stored boards."""
    sync = _build_sync(Landing(spark, data_dir), warehouse_dir, options, inherit=())
    sync.boards()
    return sync.warehouse.read(tables.BOARDS).drop(*tables.BOARDS.kept)


def sync_sprints(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    options: SyncOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Sync the eligible teams' boards and the sprints of their Scrum boards. Returns the stored sprints."""
    sync = _build_sync(Landing(spark, data_dir), warehouse_dir, options, inherit=())
    sync.sprints()
    return sync.warehouse.read(tables.SPRINTS).drop(*tables.SPRINTS.kept)


def sync_issues_incremental(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    options: SyncOptions = DEFAULT_OPTIONS,
    fields: CustomFields = DEFAULT_FIELDS,
) -> DataFrame:
    """Load each team's issues and child records since its watermark, then advance it. Returns the stored issues."""
    sync = _build_sync(
        Landing(spark, data_dir, fields), warehouse_dir, options, _ISSUES_AND_STATE
    )
    sync.issues()
    return stored_issue_values(sync.warehouse)


def sync_pointers(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    options: SyncOptions = DEFAULT_OPTIONS,
    fields: CustomFields = DEFAULT_FIELDS,
) -> DataFrame:
    """Sync issues. Returns each issue's parent and epic, resolved against the issues stored as of each poll."""
    sync = _build_sync(
        Landing(spark, data_dir, fields), warehouse_dir, options, _ISSUES_AND_STATE
    )
    sync.issues()
    return sync.warehouse.read(tables.ISSUES).select(
        "issue_id", "issue_key", "parent_id", "epic_id"
    )


def sync_quarantine(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    options: SyncOptions = DEFAULT_OPTIONS,
    fields: CustomFields = DEFAULT_FIELDS,
) -> DataFrame:
    """Sync issues. Returns the quarantined (invalid, conflicting or rejected) records with reason and raw text."""
    sync = _build_sync(
        Landing(spark, data_dir, fields), warehouse_dir, options, _ISSUES_AND_STATE
    )
    sync.issues()
    return sync.warehouse.read(tables.QUARANTINE)


def _row_counts(warehouse: Warehouse, target_tables: Sequence[Table]) -> DataFrame:
    return union_all(
        warehouse.read(table).selectExpr(
            f"'{table.name}' AS table_name", "count(*) AS row_count"
        )
        for table in target_tables
    )


def sync_team_issues(
    spark: SparkSession,
    data_dir: str,
    *,
    team_key: str = "ORVA",
    backfill: bool = False,
    warehouse_dir: str | None = None,
    fields: CustomFields = DEFAULT_FIELDS,
) -> DataFrame:
    """Load one team's issues, even if the team is ineligible. Returns the row count of each target table.

    If the key is unknown, logs an error and returns an empty result without writing anything.
    """
    landing = Landing(spark, data_dir, fields)
    target_tables = (
        *tables.FACT_TABLES,
        tables.LABELS,
        tables.COMPONENTS,
        tables.USERS,
    )
    try:
        get_team_by_key(landing.table("teams"), team_key)
    except UnknownTeamError as error:
        log.error("%s", error)
        return _row_counts(Warehouse(spark), target_tables).limit(0)
    options = replace(
        DEFAULT_OPTIONS, mode=Mode.BACKFILL if backfill else Mode.INCREMENTAL
    )
    sync = _build_sync(landing, warehouse_dir, options, _ISSUES_AND_STATE)
    sync.team_issues(team_key)
    return _row_counts(sync.warehouse, target_tables)


class _SimulatedCrash(Exception):
    """Raised to abort a run at a chosen point when testing crash recovery."""


def sync_resume_after_stop(
    spark: SparkSession, data_dir: str, *, options: SyncOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Check crash recovery: abort the last poll's issue sync between its entity and state writes, then restart.

    Returns each team's watermark, row counts and finished run counts, which must match an uninterrupted sync.
    """
    landing = Landing(spark, data_dir)
    polls = landing.polls("issue_docs")
    sync = _build_sync(landing, None, options, _ISSUES_AND_STATE)
    sync.issues(polls[:-1])
    for last_pass in sync.passes(["ISSUES"], polls[-1:]):
        last_pass.begin()
        with suppress(_SimulatedCrash), sync.warehouse.new_pass():
            last_pass.load_entities()
            raise _SimulatedCrash

    reopened_warehouse = Warehouse(spark, sync.warehouse.root.path)
    Sync(landing, reopened_warehouse, options).issues()
    return _team_totals(landing.table("teams"), reopened_warehouse)


def _team_totals(teams: DataFrame, warehouse: Warehouse) -> DataFrame:
    changes_per_issue = summarize(
        warehouse.read(tables.FIELD_CHANGES), ["issue_id"], "count(*) AS changes"
    )
    issue_counts = summarize(
        warehouse.read(tables.ISSUES).join(changes_per_issue, "issue_id", "left"),
        ["team_id"],
        "count(*) AS issue_count",
        "sum(changes) AS field_change_count",
    )
    run_counts = summarize(
        warehouse.read(tables.SYNC_RUNS).where(
            "entity_type = 'ISSUES' AND status != 'RUNNING'"
        ),
        ["team_id"],
        "count(*) AS finished_runs",
        "count_if(status = 'FAILED') AS failed_runs",
    )
    count_columns = (
        "issue_count",
        "field_change_count",
        "finished_runs",
        "failed_runs",
    )
    return (
        with_watermarks(teams, warehouse.read(tables.SYNC_STATE))
        .join(issue_counts, "team_id", "left")
        .join(run_counts, "team_id", "left")
        .selectExpr(
            "team_id",
            "team_key",
            "mark",
            *(f"coalesce({column}, 0) AS {column}" for column in count_columns),
        )
    )


def sync_replay_unchanged(
    spark: SparkSession, data_dir: str, *, fields: CustomFields = DEFAULT_FIELDS
) -> DataFrame:
    """Check idempotency by merging all documents into the fact tables twice.

    Returns created and updated counts per pass and table. Both must be zero for the second pass.
    """
    landing = Landing(spark, data_dir, fields)
    warehouse = open_warehouse(landing, None, [tables.ISSUES])
    batch = IssueBatch.read(landing, *loading.FACT_COLUMNS)
    issues = issue_rows(batch, landing.table("teams")).where("team_id IS NOT NULL")
    merges = [
        loading.build_table_merge(warehouse, tables.ISSUES, lambda: issues),
        loading.build_link_merge(
            warehouse, batch, get_known_issues(batch, warehouse.read(tables.ISSUES))
        ),
        *loading.build_child_merges(
            warehouse, batch, get_listed_sprint_ids(landing.table("sprint_pages"))
        ),
    ]
    merge_metrics = []
    for pass_no in (1, 2):
        with warehouse.new_pass():
            merge_results = loading.run_merges(warehouse, merges)
        for table in tables.FACT_TABLES:
            actions = union_all(
                [
                    merge_results[table].select("action"),
                    warehouse.read(table).selectExpr("'stored' AS action"),
                ]
            )
            merge_metrics.append(
                actions.selectExpr(
                    f"{pass_no} AS pass_no",
                    f"'{table.name}' AS table_name",
                    "count_if(action = 'created') AS created",
                    "count_if(action = 'updated') AS updated",
                    "count_if(action = 'stored') AS row_count",
                )
            )
    return union_all(merge_metrics)


def run_counters(
    spark: SparkSession, data_dir: str, *, fields: CustomFields = DEFAULT_FIELDS
) -> DataFrame:
    """Count fetched issues and the rows their merge created or updated (excluding no-ops) per poll and tracked team."""
    landing = Landing(spark, data_dir, fields)
    teams = landing.table("teams")
    docs = join_skewed(landing.table("issue_docs"), teams, ["team_key"], "left_semi")
    batch = IssueBatch.read(
        landing.replacing("issue_docs", docs), *loading.FACT_COLUMNS
    )
    warehouse = open_warehouse(landing, None, [tables.ISSUES])
    merges = [
        loading.build_issue_merge(
            warehouse,
            batch,
            teams,
            loading.read_referenced_issues(warehouse, batch.copies).rows,
        ),
        *loading.build_child_merges(
            warehouse,
            batch,
            get_listed_sprint_ids(landing.table("sprint_pages")),
            loading.BY_POLL,
        ),
    ]
    with warehouse.new_pass():
        merge_results = loading.run_merges(warehouse, merges)
    group_keys = ["poll_no", "team_key"]
    fetch_counts = summarize(
        batch.copies, group_keys, "count(DISTINCT fetch_id) AS fetched"
    )
    counters = fetch_counts.join(
        change_counts(merge_results), group_keys, "left"
    ).fillna(0)
    return counters.selectExpr(
        *group_keys,
        "fetched",
        "created",
        "updated",
        "0L AS deleted",
        "created + updated AS total",
    )
