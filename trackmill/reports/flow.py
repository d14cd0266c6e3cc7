"""Issue status flow metrics and point-in-time history."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackmill.entities.changes import CHANGE_ORDER
from trackmill.functions.times import (
    days_between,
    ceil_to_utc_date,
    moment,
    seconds_between,
    utc_month,
)
from trackmill.operators.grouping import summarize, union_all
from trackmill.operators.joins import join_skewed
from trackmill.operators.ordering import (
    lead_row,
    group_sum,
    preceding_max,
    with_window_measures,
    row_number,
    lag_row,
    running_sum,
)
from trackmill.operators.percentiles import nearest_rank_percentiles
from trackmill.sources.documents import FETCH_ORDER
from trackmill.storage.scratch import checkpoint

# Status category key for in-progress work.
IN_PROGRESS = "indeterminate"

# Tracked issue columns: a change in any of them starts a new version.
VERSIONED_COLUMNS = (
    "team_key",
    "issue_key",
    "status_id",
    "priority_id",
    "assignee_id",
    "story_points",
    "summary",
)

# Issue columns that can be rebuilt from the changelog, mapped to (field name, from_/to_ column suffix).
REPLAYED_FIELDS = {
    "issue_key": ("Key", "value"),
    "status_id": ("status", "id"),
    "assignee_id": ("assignee", "id"),
    "priority_id": ("priority", "id"),
}

# Accuracy for percentile_approx; the relative rank error is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000


def status_spells(issues: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each interval (spell) an issue spent in a status, with its ``team_key``; the last is open-ended.

    The first interval starts when the issue was created. Earlier change timestamps are clamped to that time.
    """
    timeline = union_all(
        [
            issues.selectExpr(
                "issue_id", "struct(created_at, team_key, status_id) AS creation"
            ),
            changes.where("field_name = 'status'").selectExpr(
                "issue_id", *CHANGE_ORDER, "from_id", "to_id"
            ),
        ]
    )
    # The creation row has a null ``changed_at``, so it sorts first and is forward-filled onto the change rows.
    ordered = with_window_measures(
        timeline,
        ["issue_id"],
        CHANGE_ORDER,
        spell_no=row_number(),
        carried=preceding_max("creation"),
        next_change=lead_row("changed_at", "from_id"),
    ).selectExpr("*", "coalesce(creation, carried) AS issue")
    status_intervals = ordered.where("issue IS NOT NULL").selectExpr(
        "issue_id",
        "issue.team_key",
        "int(spell_no) AS spell_no",
        """CASE WHEN creation IS NULL THEN to_id WHEN next_change IS NULL THEN issue.status_id
                ELSE next_change.from_id END AS status_id""",
        "greatest(changed_at, issue.created_at) AS entered_at",
        "IF(next_change IS NULL, NULL, greatest(next_change.changed_at, issue.created_at)) AS left_at",
    )
    return status_intervals.selectExpr(
        "*", f"{seconds_between('entered_at', 'left_at')} AS seconds"
    )


def daily_status_counts(status_intervals: DataFrame, last_date: date) -> DataFrame:
    """Count issues per team and status at each UTC midnight through ``last_date``, omitting zero counts.

    Intervals are converted to +1/-1 deltas and pre-aggregated by day, so the running total scales with
    the number of calendar days rather than the number of issues.
    """
    end_date_sql = f"DATE'{last_date:%Y-%m-%d}'"
    deltas = status_intervals.selectExpr(
        "team_key",
        "status_id",
        f"stack(2, {ceil_to_utc_date('entered_at')}, 1, {ceil_to_utc_date('left_at')}, -1) AS (day, change)",
    )
    daily = summarize(
        deltas.where(f"day <= {end_date_sql}"),
        ["team_key", "status_id", "day"],
        "sum(change) AS change",
    )
    window_sql = "OVER (PARTITION BY team_key, status_id ORDER BY day)"
    running_counts = daily.selectExpr(
        "*",
        f"sum(change) {window_sql} AS issues",
        f"coalesce(date_sub(lead(day) {window_sql}, 1), {end_date_sql}) AS last_day",
    )
    return running_counts.where("issues > 0").selectExpr(
        "team_key",
        "explode(sequence(day, last_day)) AS as_of_date",
        "status_id",
        "issues",
    )


def _filter_in_progress(df: DataFrame, statuses: DataFrame) -> DataFrame:
    in_progress_statuses = statuses.where(f"category_key = '{IN_PROGRESS}'").selectExpr(
        "id AS status_id"
    )
    return join_skewed(df, in_progress_statuses, ["status_id"], "left_semi")


def _work_start_times(status_intervals: DataFrame, statuses: DataFrame) -> DataFrame:
    return summarize(
        _filter_in_progress(status_intervals, statuses),
        ["issue_id"],
        "min(entered_at) AS started_at",
    )


def aging_work(
    issues: DataFrame, status_intervals: DataFrame, statuses: DataFrame, now: datetime
) -> DataFrame:
    """Return each unresolved in-progress issue's age and the fraction of its team's cycle times that are shorter.

    Ages and cycle times are ranked in one window to avoid a self-join on team.
    """
    with_start = checkpoint(
        issues.join(_work_start_times(status_intervals, statuses), "issue_id", "left")
    )
    cycle_times = with_start.where(
        "resolved_at >= created_at AND started_at <= resolved_at"
    ).selectExpr(
        "team_key",
        "unix_micros(resolved_at) - unix_micros(started_at) AS micros",
        "1 AS is_peer",
    )
    in_progress = _filter_in_progress(
        with_start.where("resolved_at IS NULL"), statuses
    ).selectExpr(
        "issue_id",
        "team_key",
        "status_id",
        "coalesce(started_at, created_at) AS started_at",
    )
    ages = in_progress.selectExpr(
        "*",
        f"unix_micros({moment(now)}) - unix_micros(started_at) AS micros",
        "0 AS is_peer",
    )
    ranked = with_window_measures(
        union_all([ages, cycle_times]),
        ["team_key"],
        ["micros", "is_peer"],
        faster=running_sum("is_peer"),
        peers=group_sum("is_peer"),
    )
    age_sql = f"{days_between('started_at', moment(now))} AS age_days"
    return ranked.where("is_peer = 0").selectExpr(
        *in_progress.columns,
        age_sql,
        "peers",
        "try_divide(faster, peers) AS faster_share",
    )


def monthly_cycle_times(
    issues: DataFrame, status_intervals: DataFrame, statuses: DataFrame
) -> DataFrame:
    """Return throughput and p50/p85 lead and cycle times in days, per team and resolution month.

    Lead time starts at creation and cycle time at the first in-progress status; both end at resolution.
    """
    lead_time_sql = days_between("created_at", "resolved_at")
    cycle_time_sql = f"IF(started_at <= resolved_at, {days_between('started_at', 'resolved_at')}, NULL)"
    group_keys = ["team_key", "resolved_month"]
    durations = (
        issues.where("resolved_at >= created_at")
        .join(_work_start_times(status_intervals, statuses), "issue_id", "left")
        .selectExpr(
            "team_key",
            f"{utc_month('resolved_at')} AS resolved_month",
            f"stack(2, 'lead', {lead_time_sql}, 'cycle', {cycle_time_sql}) AS (measure, days)",
        )
    )
    return summarize(
        nearest_rank_percentiles(durations, [*group_keys, "measure"], "days", (50, 85)),
        group_keys,
        "sum(IF(measure = 'lead', size, 0)) AS resolved_issues",
        "sum(IF(measure = 'cycle', size, 0)) AS started_issues",
        *(
            f"max(p{percentile}) FILTER (WHERE measure = '{measure}') AS {measure}_p{percentile}"
            for measure in ("lead", "cycle")
            for percentile in (50, 85)
        ),
    )


def status_time_percentiles(status_intervals: DataFrame) -> DataFrame:
    """Approximate time-in-status percentiles over completed intervals, per team and overall (null ``team_key``)."""
    completed = status_intervals.where("status_id IS NOT NULL AND left_at IS NOT NULL")
    percentiles = completed.groupingSets(
        [["team_key", "status_id"], ["status_id"]], "team_key", "status_id"
    ).agg(
        F.expr("count(*) AS spells"),
        F.expr(
            f"percentile_approx(seconds, array(0.5, 0.85, 0.95), {_PERCENTILE_ACCURACY}) AS found"
        ),
    )
    return percentiles.selectExpr(
        "* EXCEPT (found)",
        "found[0] AS p50_seconds",
        "found[1] AS p85_seconds",
        "found[2] AS p95_seconds",
    )


def state_at(issues: DataFrame, changes: DataFrame, as_of: datetime) -> DataFrame:
    """Return the point-in-time key, status, assignee and priority of each issue that existed at ``as_of``.

    Each field takes the new value of the latest change at or before ``as_of``, falling back to the old
    value of the first later change, then to the current value.
    """
    as_of_sql = moment(as_of)
    order_sql = ", ".join(CHANGE_ORDER)
    agg_exprs, select_exprs = [], []
    for column, (field, suffix) in REPLAYED_FIELDS.items():
        agg_exprs.append(
            f"""coalesce(
                max(struct({order_sql}, to_{suffix} AS value)) FILTER (WHERE field_name = '{field}' AND changed_at <= {as_of_sql}),
                min(struct({order_sql}, from_{suffix} AS value)) FILTER (WHERE field_name = '{field}')) AS past_{column}"""
        )
        select_exprs.append(
            f"IF(past_{column} IS NULL, {column}, past_{column}.value) AS {column}"
        )
    relevant_changes = changes.where(
        f"field_name IN {tuple(field for field, _ in REPLAYED_FIELDS.values())}"
    )
    existing_issues = issues.where(f"created_at <= {as_of_sql}")
    return existing_issues.join(
        summarize(relevant_changes, ["issue_id"], *agg_exprs), "issue_id", "left"
    ).selectExpr("issue_id", *select_exprs)


def issue_versions(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of polled issues; each version is valid from its first fetch to the next's."""
    ordered = with_window_measures(
        snapshots.selectExpr(
            "issue_id", "poll_no", "fetch_id", "fetched_at", *VERSIONED_COLUMNS
        ).distinct(),
        ["issue_id"],
        FETCH_ORDER,
        copy_no=row_number(),
        total=group_sum("1"),
        before=lag_row(*VERSIONED_COLUMNS),
    )
    version_starts = ordered.where(
        f"NOT (before <=> struct({', '.join(VERSIONED_COLUMNS)}))"
    ).drop("before")
    versions = with_window_measures(
        version_starts,
        ["issue_id"],
        ["copy_no"],
        version_no=row_number(),
        next_version=lead_row("copy_no", "fetched_at"),
    )
    return versions.selectExpr(
        "issue_id",
        "int(version_no) AS version_no",
        *VERSIONED_COLUMNS,
        "coalesce(next_version.copy_no, total + 1) - copy_no AS copies",
        "fetched_at AS valid_from",
        "next_version.fetched_at AS valid_to",
    )
