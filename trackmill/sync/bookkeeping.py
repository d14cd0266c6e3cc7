"""Sync progress tracking: pending scopes, counters, audit rows and per-team state."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from trackmill.entities import tables
from trackmill.entities.dimensions import DIMENSIONS
from trackmill.functions.times import moment
from trackmill.operators.grouping import summarize, union_all
from trackmill.operators.joins import join_null_safe
from trackmill.sync.lists import LIST_ENTITIES
from trackmill.sync.loading import WrittenRows
from trackmill.sync.options import Mode, SyncOptions, Trigger

TEAM_ENTITIES = ("BOARDS", "SPRINTS", "ISSUES")
ALL_ENTITIES = (*LIST_ENTITIES, *TEAM_ENTITIES)

EXIT_CLEAN = 0
EXIT_CRASHED = 1
EXIT_SCOPES_FAILED = 2

_SCOPE_KEYS = ["poll_no", "team_key", "entity_type"]
_RUN_ORDER = ["team_key", f"array_position(array{ALL_ENTITIES}, entity_type)"]

# Maps each audit counter to the source column that it sums.
_COUNTERS = {name: name for name in ("fetched", "created", "updated", "deleted")} | {
    "failed": "rejected"
}


def build_scopes(
    teams: DataFrame, entity_types: Sequence[str], polls: Sequence[int]
) -> DataFrame:
    """Return one row per poll, team and entity type, with the team's columns (null for site-wide lists)."""

    def explode_sql(values: Sequence, dtype: str) -> str:
        return f"explode(CAST(array({', '.join(map(repr, values))}) AS ARRAY<{dtype}>))"

    def entity_type_sql(group: Sequence[str]) -> str:
        return f"{explode_sql([entity for entity in entity_types if entity in group], 'STRING')} AS entity_type"

    site_scopes = teams.sparkSession.sql(f"SELECT {entity_type_sql(LIST_ENTITIES)}")
    scopes = union_all(
        [teams.selectExpr("*", entity_type_sql(TEAM_ENTITIES)), site_scopes]
    )
    return scopes.selectExpr("*", f"{explode_sql(polls, 'INT')} AS poll_no")


def filter_unfinished_scopes(scopes: DataFrame, sync_runs: DataFrame) -> DataFrame:
    """Return the scopes that have no finished audit row for their poll or a later one."""
    join_keys = ["team_id", "entity_type"]
    progress = summarize(
        sync_runs.where("status != 'RUNNING'"),
        join_keys,
        "max(poll_no) AS finished_poll",
    )
    pending = join_null_safe(scopes, progress, join_keys, "left").where(
        "finished_poll IS NULL OR finished_poll < poll_no"
    )
    return pending.drop("finished_poll")


def change_counts(written: WrittenRows) -> DataFrame:
    """Count the ``created`` and ``updated`` rows per scope.

    An ISSUES scope includes rows from all fact tables, but excludes dimensions embedded in its issues.
    """
    team_tables = {
        tables.BOARDS: "BOARDS",
        tables.SPRINTS: "SPRINTS",
        **dict.fromkeys(tables.FACT_TABLES, "ISSUES"),
    }
    changes = [
        written[table].selectExpr(
            "poll_no", "team_key", f"'{entity_type}' AS entity_type", "action"
        )
        for table, entity_type in team_tables.items()
        if table in written
    ] + [
        written[dimension.table]
        .where("NOT is_embedded")
        .selectExpr(
            "poll_no",
            "string(NULL) AS team_key",
            f"'{dimension.entity_type}' AS entity_type",
            "action",
        )
        for dimension in DIMENSIONS
        if dimension.table in written
    ]
    return summarize(
        union_all(changes),
        _SCOPE_KEYS,
        "count_if(action = 'created') AS created",
        "count_if(action = 'updated') AS updated",
    )


def started_runs(
    scopes: DataFrame,
    polls: Sequence[int],
    options: SyncOptions,
    started_at: datetime,
    previous_runs: DataFrame,
) -> DataFrame:
    """Build a RUNNING audit row for each scope in a pass, numbered in run order, with one ``launch_id`` per poll."""
    last_run_id, last_launch_id = (
        max_id or 0
        for max_id in previous_runs.selectExpr("max(run_id)", "max(launch_id)").first()
    )
    backfill_condition = f"entity_type = 'ISSUES' AND {options.mode is Mode.BACKFILL}"
    # An unpartitioned window is safe: a pass has three scopes per team and poll, regardless of data volume.
    return scopes.selectExpr(
        f"{last_run_id}L + row_number() OVER (ORDER BY poll_no, {', '.join(_RUN_ORDER)}) AS run_id",
        f"{last_launch_id}L + array_position(array({', '.join(map(str, polls))}), poll_no) AS launch_id",
        *_SCOPE_KEYS,
        "team_id",
        f"IF({backfill_condition}, 'BACKFILL', '{Trigger(options.trigger)}') AS triggered_by",
        f"{moment(started_at)} AS started_at",
        "'RUNNING' AS status",
        *(f"0L AS records_{counter}" for counter in _COUNTERS),
    )


def finished_runs(
    runs: DataFrame,
    outcomes: Sequence[DataFrame],
    counts: DataFrame,
    finished_at: datetime,
) -> DataFrame:
    """Build the final audit rows, including the high-water mark ``new_mark``. Failed scopes report zero counts.

    Each outcome has the scope keys, ``fetched`` and ``error_message``, and optionally ``rejected`` and ``new_mark``.
    """
    run_columns = ["run_id", "launch_id", "team_id", "triggered_by", "started_at"]
    base_rows = runs.selectExpr(
        *_SCOPE_KEYS,
        *run_columns,
        "0L AS rejected",
        "0L AS deleted",
        "timestamp(NULL) AS new_mark",
    )
    has_error = "count(error_message) > 0"
    return summarize(
        union_all([base_rows, *outcomes, counts]),
        _SCOPE_KEYS,
        *(
            f"max({column}) AS {column}"
            for column in (*run_columns, "error_message", "new_mark")
        ),
        f"CASE WHEN {has_error} THEN 'FAILED' WHEN sum(rejected) > 0 THEN 'PARTIAL' ELSE 'SUCCESS' END AS status",
        f"{moment(finished_at)} AS finished_at",
        *(
            f"IF({has_error}, 0L, coalesce(sum({source}), 0L)) AS records_{name}"
            for name, source in _COUNTERS.items()
        ),
    )


def build_state_updates(runs: DataFrame) -> DataFrame:
    """Build a patch for each team's ISSUES sync state, ignoring failed runs.

    The high-water mark is set to the latest run's maximum accepted update time, even if that moves it backwards.
    If no run accepted any records, it is omitted from the patch so that the stored value is preserved.
    """
    successful_runs = runs.where("entity_type = 'ISSUES' AND status != 'FAILED'")
    return summarize(
        successful_runs,
        tables.SYNC_STATE.key,
        "max_by(new_mark, launch_id) FILTER (WHERE new_mark IS NOT NULL) AS last_entity_updated_at",
        "max(finished_at) AS last_synced_at",
        "max_by(status, launch_id) AS last_run_status",
        "max_by(run_id, launch_id) AS last_run_id",
    ).selectExpr(
        "*",
        "string(NULL) AS error_message",
        "IF(last_entity_updated_at IS NULL, array('last_entity_updated_at'), array()) AS omitted",
    )


def poll_summaries(audit_rows: DataFrame) -> DataFrame:
    """Summarize each poll's run for the scheduler; ``failures`` lists the failed scopes in run order."""
    scope_name_expr = (
        "concat(coalesce(team_key, '(global)'), '/', lower(entity_type)) AS name"
    )
    failures_expr = f"sort_array(collect_list(struct({', '.join(_RUN_ORDER)}, {scope_name_expr})) FILTER (WHERE status = 'FAILED'))"
    return summarize(
        audit_rows,
        ["poll_no"],
        "count(DISTINCT team_id) AS teams_total",
        "count_if(status = 'FAILED') AS scopes_failed",
        "count_if(status = 'PARTIAL') AS scopes_partial",
        f"array_join({failures_expr}.name, ', ') AS failures",
        "sum(IF(entity_type = 'ISSUES', records_fetched, 0)) AS issues_fetched",
        f"IF(bool_or(status = 'FAILED'), {EXIT_SCOPES_FAILED}, {EXIT_CLEAN}) AS exit_code",
    )
