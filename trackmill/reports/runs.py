"""Operational health reports for sync runs."""

from pyspark.sql import DataFrame

from trackmill.functions.times import floor_minute, seconds_between
from trackmill.operators.grouping import summarize
from trackmill.operators.joins import join_skewed
from trackmill.operators.ordering import (
    lead_row,
    preceding_max,
    with_window_measures,
    running_sum,
)
from trackmill.sources.documents import FETCH_ORDER
from trackmill.sync.bookkeeping import EXIT_CLEAN, EXIT_CRASHED, EXIT_SCOPES_FAILED


def launch_summaries(sync_runs: DataFrame) -> DataFrame:
    """Return one summary row per launch.

    A launch with a running or unfinished scope is treated as crashed and has a null ``finished_at``.
    """
    launches = summarize(
        sync_runs,
        ["launch_id"],
        "count(DISTINCT team_id) AS teams_total",
        "count(*) AS scopes",
        "count_if(status = 'FAILED') AS scopes_failed",
        "count_if(status = 'PARTIAL') AS scopes_partial",
        "sum(records_fetched) AS records_fetched",
        "sum(records_created + records_updated + records_deleted) AS records_written",
        "min(started_at) AS started_at",
        "IF(bool_or(status = 'RUNNING' OR finished_at IS NULL), NULL, max(finished_at)) AS finished_at",
    )
    return launches.selectExpr(
        "*",
        f"{seconds_between('started_at', 'finished_at')} AS duration_seconds",
        f"""CASE WHEN finished_at IS NULL THEN {EXIT_CRASHED} WHEN scopes_failed > 0 THEN {EXIT_SCOPES_FAILED}
                 ELSE {EXIT_CLEAN} END AS exit_code""",
    )


def outages(sync_runs: DataFrame) -> DataFrame:
    """Return one row per streak of consecutive FAILED runs of a scope; ``recovered_at`` is null if ongoing."""
    scope_keys = ["team_id", "entity_type"]
    finished_runs = sync_runs.where("status != 'RUNNING'")
    ordered = with_window_measures(
        finished_runs.selectExpr(
            *scope_keys, "run_id", "status", "started_at", "error_message"
        ),
        scope_keys,
        ["started_at", "run_id"],
        good_runs=running_sum("int(status != 'FAILED')"),
        next_run=lead_row("started_at"),
    )
    order_sql = "struct(started_at, run_id)"
    return summarize(
        ordered.where("status = 'FAILED'"),
        [*scope_keys, "good_runs"],
        f"min_by(run_id, {order_sql}) AS first_run_id",
        "min(started_at) AS first_failed_at",
        "max(started_at) AS last_failed_at",
        "count(*) AS failed_runs",
        f"max_by(error_message, {order_sql}) AS last_error",
        f"max_by(next_run.started_at, {order_sql}) AS recovered_at",
    ).selectExpr("first_run_id", "* EXCEPT (first_run_id, good_runs)")


def find_late_arriving_copies(
    snapshots: DataFrame, team_watermarks: DataFrame, stored_issues: DataFrame
) -> DataFrame:
    """Return issue snapshots with a previously unseen update that is older than the team's watermark.

    The watermark (``horizon``) is the team's latest update time before the snapshot's poll, floored to the minute.
    """
    snapshots = snapshots.selectExpr(*FETCH_ORDER, "issue_id", "updated_at")
    prior_polls_window = "PARTITION BY team_key ORDER BY poll_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    poll_watermarks = (
        summarize(snapshots, ["team_key", "poll_no"], "max(updated_at) AS highest")
        .join(team_watermarks, "team_key")
        .selectExpr(
            "team_key",
            "poll_no",
            f"greatest(mark, max(highest) OVER ({prior_polls_window})) AS seen",
        )
        .selectExpr("team_key", "poll_no", f"{floor_minute('seen')} AS horizon")
    )
    # A duplicate row sorts after its first occurrence, so it never counts as a new update.
    new_updates = with_window_measures(
        snapshots, ["issue_id"], FETCH_ORDER, known=preceding_max("updated_at")
    ).where("known IS NULL OR updated_at > known")
    late_updates = join_skewed(
        new_updates, poll_watermarks, ["team_key", "poll_no"]
    ).where("updated_at < horizon")
    stored = stored_issues.selectExpr("issue_id", "updated_at AS stored_at")
    return (
        join_skewed(late_updates, stored, ["issue_id"], "left")
        .where("stored_at IS NULL OR updated_at > stored_at")
        .selectExpr(
            "fetch_id", "poll_no", "team_key", "issue_id", "updated_at", "horizon"
        )
    )
