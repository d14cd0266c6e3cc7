"""Operational plans for before and after a sync: team eligibility, watermarks, dry runs and failure reports."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from trackmill.entities.tables import SYNC_STATE
from trackmill.functions.times import moment
from trackmill.operators.grouping import summarize, union_all
from trackmill.plans import DEFAULT_AS_OF, DEFAULT_OPTIONS
from trackmill.reports import runs
from trackmill.sources.batch import IssueBatch
from trackmill.sources.documents import read_copies
from trackmill.sources.landing import Landing
from trackmill.sources.pages import PAGED_LISTS, read_detail_pages
from trackmill.storage.scratch import checkpoint, checkpoint_and_count
from trackmill.sync import teams
from trackmill.sync.bookkeeping import build_scopes, build_state_updates
from trackmill.sync.conflicts import key_conflicts
from trackmill.sync.faults import FAULT_COLUMNS, validate_copies, summarize_scope_faults
from trackmill.sync.jobs import open_warehouse
from trackmill.sync.options import Mode, SyncOptions
from trackmill.sync.screening import screen


def team_listing(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = DEFAULT_AS_OF,
    include_inactive: bool = True,
) -> DataFrame:
    """List the tracked teams with their eligibility and processing order for a run on ``as_of``."""
    return teams.team_preview(
        Landing(spark, data_dir).table("teams"),
        as_of,
        include_inactive=include_inactive,
    )


def resolve_since(
    spark: SparkSession, data_dir: str, *, default_start: date | None = None
) -> DataFrame:
    """Return each team's next incremental and backfill lower bounds, in UTC and the search account's time zone."""
    landing = Landing(spark, data_dir)
    team_watermarks = teams.with_watermarks(
        landing.table("teams"), landing.table("sync_state")
    )
    bounds = union_all(
        teams.with_bounds(team_watermarks, mode, default_start).selectExpr(
            "team_id", f"'{mode.value}' AS mode", "team_key", "source", "since", "bound"
        )
        for mode in (Mode.INCREMENTAL, Mode.BACKFILL)
    )
    return teams.with_local_bound(bounds, landing.table("site_pages"))


def advance_watermark(
    spark: SparkSession,
    data_dir: str,
    *,
    synced_at: datetime = datetime(2026, 3, 2, 6, tzinfo=UTC),
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Update and return the sync state for one successful run over all landed documents at ``synced_at``.

    ``fetched`` counts an updated team's copies within its bound, and is null for rows that were not updated.
    """
    landing = Landing(spark, data_dir)
    warehouse = open_warehouse(landing, warehouse_dir, [SYNC_STATE])
    eligible = teams.eligible_teams(landing.table("teams"), synced_at.date())
    bounds = teams.with_bounds(
        teams.with_watermarks(eligible, warehouse.read(SYNC_STATE)), Mode.INCREMENTAL
    )
    fetch_stats = summarize(
        teams.filter_within_bounds(IssueBatch.scan(landing).copies, bounds),
        ["team_key"],
        "count(DISTINCT fetch_id) AS fetched",
        "max(updated_at) AS new_mark",
    )
    run_results = checkpoint(
        eligible.join(fetch_stats, "team_key", "left").selectExpr(
            "team_id",
            "'ISSUES' AS entity_type",
            "1L AS launch_id",
            "bigint(NULL) AS run_id",
            "'SUCCESS' AS status",
            f"{moment(synced_at)} AS finished_at",
            "new_mark",
            "coalesce(fetched, 0) AS fetched",
        )
    )
    with warehouse.new_pass():
        warehouse.patch(
            SYNC_STATE,
            build_state_updates(run_results).drop("last_run_id"),
            create=True,
        )
    state = warehouse.read(SYNC_STATE).drop("state_id", "last_run_id")
    return state.join(
        run_results.selectExpr(*SYNC_STATE.key, "fetched"), SYNC_STATE.key, "left"
    )


def _validate_copies(landing: Landing) -> DataFrame:
    copies = read_copies(landing.table("issue_docs"), FAULT_COLUMNS, landing.fields)
    return validate_copies(
        copies, read_detail_pages(landing.table("detail_pages"), PAGED_LISTS)
    )


def isolate_failed_scopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each (team, poll) scope, including whether it fails because of an invalid document."""
    return summarize_scope_faults(_validate_copies(Landing(spark, data_dir)))


def sync_dry_run(
    spark: SparkSession, data_dir: str, *, options: SyncOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Simulate an issue sync from the landed state and return the decision for each copy; no table is written.

    ``decision`` is ACCEPTED, BEFORE_BOUND, KEY_TAKEN, TEAM_FAILED, TEAM_NOT_RUN or the copy's validation error.
    """
    landing = Landing(spark, data_dir)
    polls = landing.polls("issue_docs") or [0]
    eligible = teams.eligible_teams(
        landing.table("teams"), options.as_of, options.team_keys
    )
    scopes = teams.with_watermarks(
        build_scopes(eligible, ["ISSUES"], polls), landing.table("sync_state")
    )
    validated = checkpoint_and_count(_validate_copies(landing))
    decisions = screen(
        validated, scopes, landing.table("stored_issues"), polls, options
    ).decisions(validated.rows)
    return decisions.selectExpr(
        "fetch_id", "poll_no", "team_key", "issue_id", "bound", "decision"
    )


def reject_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return landed issues that would violate issue key uniqueness, each with the issue that owns the key."""
    landing = Landing(spark, data_dir)
    return key_conflicts(
        IssueBatch.scan(landing).copies, landing.table("stored_issues")
    )


def late_updates(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return late-arriving updates older than their team's watermark, which only a backfill will load."""
    landing = Landing(spark, data_dir)
    team_watermarks = teams.with_watermarks(
        teams.eligible_teams(landing.table("teams"), as_of), landing.table("sync_state")
    )
    return runs.find_late_arriving_copies(
        IssueBatch.read(landing).copies, team_watermarks, landing.table("stored_issues")
    )


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each past launch: teams, failed scopes, volume, duration and exit code."""
    return runs.launch_summaries(Landing(spark, data_dir).table("sync_runs"))


def sync_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scope's periods of consecutive failures and their end times."""
    return runs.outages(Landing(spark, data_dir).table("sync_runs"))
