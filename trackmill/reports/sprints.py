"""Sprint reports: commitment, velocity, burndown and logged time."""

from pyspark.sql import DataFrame

from trackmill.entities.changes import CHANGE_ORDER
from trackmill.entities.tables import SPRINT_INTERVALS
from trackmill.functions.text import parse_double
from trackmill.functions.times import ceil_to_utc_date, utc_date
from trackmill.operators.grouping import first_per_key, summarize, union_all
from trackmill.operators.joins import join_skewed
from trackmill.operators.ordering import (
    lead_row,
    preceding_max,
    with_window_measures,
    row_number,
)
from trackmill.operators.temporal import as_of, join_best_interval
from trackmill.storage.scratch import checkpoint

POINTS_FIELD = "Story Points"

# Number of sprints in a board's rolling velocity window, including the current one.
ROLLING_SPRINTS = 3

_INTERVAL_COLUMNS = [*SPRINT_INTERVALS.key, "removed_at"]
_FLAG_COLUMNS = ["committed", "added_during_sprint", "completed_in_sprint"]

# Sprint days are encoded as bitmasks, one bit per day.
_DAYS_PER_BITMASK = 32


def sprint_windows(sprints: DataFrame) -> DataFrame:
    """Return sprints with a start and an end, adding ``closed_at`` (the actual end, or the planned end if null)."""
    windows = sprints.selectExpr("*", "coalesce(complete_at, end_at) AS closed_at")
    return windows.where("start_at IS NOT NULL AND closed_at IS NOT NULL")


def flagged_intervals(
    intervals: DataFrame, windows: DataFrame, issues: DataFrame
) -> DataFrame:
    """Join intervals to their issues and add three flags, all false if the sprint has no window.

    committed: the issue was in the sprint when it started.
    added_during_sprint: the issue was added after the start and no later than the end.
    completed_in_sprint: the issue was resolved within both the sprint window and the interval.
    """
    joined = join_skewed(
        join_skewed(intervals.selectExpr(*_INTERVAL_COLUMNS), issues, ["issue_id"]),
        windows.selectExpr("sprint_id", "start_at", "closed_at"),
        ["sprint_id"],
        "left",
    )
    conditions = (
        "added_at <= start_at AND (removed_at IS NULL OR removed_at > start_at)",
        "added_at > start_at AND added_at <= closed_at",
        """resolved_at BETWEEN start_at AND closed_at
           AND resolved_at BETWEEN added_at AND coalesce(removed_at, resolved_at)""",
    )
    return joined.selectExpr(
        "*",
        *(
            f"coalesce({condition}, false) AS {flag}"
            for flag, condition in zip(_FLAG_COLUMNS, conditions, strict=True)
        ),
    )


def with_point_snapshots(intervals: DataFrame, changes: DataFrame) -> DataFrame:
    """Add the issue's story points as of its addition and removal to the output of ``flagged_intervals``.

    Before an issue's first story point change, use that change's old value. If there are no changes, use the
    current value.
    """
    estimates = checkpoint(
        changes.where(f"field_name = '{POINTS_FIELD}'").selectExpr(
            "issue_id",
            *CHANGE_ORDER,
            f"{parse_double('from_value')} AS points_before",
            f"{parse_double('to_value')} AS points_after",
        )
    )
    first_estimates = first_per_key(
        estimates, ["issue_id"], CHANGE_ORDER, ["changed_at", "points_before"]
    )
    events = join_skewed(intervals, first_estimates, ["issue_id"], "left").selectExpr(
        *_INTERVAL_COLUMNS,
        *_FLAG_COLUMNS,
        "IF(changed_at IS NULL, story_points, points_before) AS initial_points",
        "stack(2, true, added_at, false, removed_at) AS (is_addition, at)",
    )
    snapshots = as_of(
        events.where("at IS NOT NULL"),
        estimates,
        ["issue_id"],
        at="at",
        order=CHANGE_ORDER,
        name="estimate",
    )
    points_expr = "IF(estimate IS NULL, initial_points, estimate.points_after)"
    return summarize(
        snapshots,
        [*_INTERVAL_COLUMNS, *_FLAG_COLUMNS],
        f"max({points_expr}) FILTER (WHERE is_addition) AS points_at_addition",
        f"max({points_expr}) FILTER (WHERE NOT is_addition) AS points_at_removal",
    )


def velocity(intervals: DataFrame, windows: DataFrame) -> DataFrame:
    """Aggregate flagged intervals into committed, added and completed work for each sprint in ``windows``.

    Each issue counts once per measure.
    """
    sprint_issues = summarize(
        intervals,
        ["sprint_id", "issue_id"],
        "coalesce(max(story_points), 0) AS points",
        *(f"bool_or({flag}) AS {flag}" for flag in _FLAG_COLUMNS),
    )
    measures = {
        "committed_issues": "count_if(committed)",
        "added_issues": "count_if(added_during_sprint AND NOT committed)",
        "completed_issues": "count_if(completed_in_sprint)",
        "committed_points": "sum(points) FILTER (WHERE committed)",
        "completed_points": "sum(points) FILTER (WHERE completed_in_sprint)",
    }
    totals = summarize(
        sprint_issues,
        ["sprint_id"],
        *(f"{expr} AS {name}" for name, expr in measures.items()),
    )
    sprints = windows.join(totals, "sprint_id", "left").selectExpr(
        "sprint_id",
        "board_id",
        "start_at",
        *(f"coalesce({name}, 0) AS {name}" for name in measures),
    )
    rolling_window = f"PARTITION BY board_id ORDER BY start_at, sprint_id ROWS {ROLLING_SPRINTS - 1} PRECEDING"
    return sprints.selectExpr(
        "*", f"avg(completed_points) OVER ({rolling_window}) AS rolling_velocity"
    )


def carryover(intervals: DataFrame, windows: DataFrame, issues: DataFrame) -> DataFrame:
    """Return the issues unresolved at each sprint's close, with the next different sprint they were added to.

    Each issue's events are scanned in reverse chronological order, so a close event finds the next addition without
    a join to every addition. Consecutive re-additions to the closed sprint are skipped.
    """
    active_at_close = join_skewed(
        intervals, windows.select("sprint_id", "closed_at"), ["sprint_id"]
    ).where("added_at < closed_at AND (removed_at IS NULL OR removed_at >= closed_at)")
    unresolved = join_skewed(active_at_close, issues, ["issue_id"]).where(
        "resolved_at IS NULL OR resolved_at > closed_at"
    )
    carryover_issues = unresolved.select(
        "sprint_id", "issue_id", "closed_at", "story_points"
    ).distinct()

    addition_order = ["added_at", "sprint_id"]
    reverse_order = ["earliness", "is_closing", "lowness"]
    add_events = with_window_measures(
        intervals.select("issue_id", *addition_order),
        ["issue_id"],
        addition_order,
        next=lead_row(*addition_order),
    ).selectExpr(
        "issue_id",
        "~unix_micros(added_at) AS earliness",
        "~sprint_id AS lowness",
        "struct(earliness, lowness, struct(added_at, sprint_id) AS entry) AS own",
        "IF(next.sprint_id = sprint_id, NULL, struct(earliness, lowness, next AS entry)) AS after_run",
    )
    close_events = carryover_issues.selectExpr(
        "*", "~unix_micros(closed_at) AS earliness", "true AS is_closing"
    )
    timeline = with_window_measures(
        union_all([add_events, close_events]),
        ["issue_id"],
        reverse_order,
        nearest=preceding_max("own"),
        beyond=preceding_max("after_run"),
    )
    with_next_sprint = timeline.where("is_closing").selectExpr(
        *carryover_issues.columns,
        "IF(nearest.entry.sprint_id = sprint_id, beyond.entry, nearest.entry) AS taker",
    )
    return with_window_measures(
        with_next_sprint,
        ["issue_id"],
        ["closed_at", "sprint_id"],
        carry_no=row_number(),
    ).selectExpr(
        *carryover_issues.columns,
        "taker.sprint_id AS next_sprint_id",
        "taker.added_at AS taken_over_at",
        "int(carry_no) AS carry_no",
    )


def _to_day_bitmasks(day_ranges: DataFrame) -> DataFrame:
    """Explode each day range into ``days`` bitmasks, where bit 0 represents ``word_date``.

    ``first_day`` and ``last_day`` are inclusive offsets from ``first_date``.
    """
    buckets = day_ranges.where("first_day <= last_day").selectExpr(
        "*",
        f"explode(sequence(first_day - first_day % {_DAYS_PER_BITMASK}, last_day, {_DAYS_PER_BITMASK})) AS word_day",
    )
    start_bit = "greatest(first_day - word_day, 0)"
    end_bit = f"least(last_day - word_day + 1, {_DAYS_PER_BITMASK})"
    bitmask_expr = f"shiftleft(1L, {end_bit}) - shiftleft(1L, {start_bit})"
    return buckets.selectExpr(
        "*", "date_add(first_date, word_day) AS word_date", f"{bitmask_expr} AS days"
    )


def burndown(intervals: DataFrame, windows: DataFrame, issues: DataFrame) -> DataFrame:
    """Compute each sprint's scope and remaining work at every UTC midnight after its start, up to its end.

    An issue's days in a sprint are merged with a bitwise OR, so overlapping intervals do not double-count it. Issues
    with the same membership days and open days are pre-aggregated, and days are exploded only after the last shuffle.
    Points are never subtracted, so removing an issue introduces no floating-point error.
    """
    bucket_keys = ["sprint_id", "word_date"]
    sprint_dates = windows.selectExpr(
        "sprint_id",
        f"date_add({utc_date('start_at')}, 1) AS first_date",
        f"{utc_date('closed_at')} AS last_date",
    ).where("first_date <= last_date")
    issue_ranges = join_skewed(intervals, sprint_dates, ["sprint_id"]).selectExpr(
        "issue_id",
        "sprint_id",
        "first_date",
        f"greatest(datediff({ceil_to_utc_date('added_at')}, first_date), 0) AS first_day",
        f"datediff(least(date_sub({ceil_to_utc_date('removed_at')}, 1), last_date), first_date) AS last_day",
    )
    issue_bitmasks = summarize(
        _to_day_bitmasks(issue_ranges),
        ["issue_id", *bucket_keys],
        "bit_or(days) AS days",
    )
    open_days_expr = f"greatest(least(datediff({ceil_to_utc_date('resolved_at')}, word_date), {_DAYS_PER_BITMASK}), 0)"
    cohorts = summarize(
        join_skewed(issue_bitmasks, issues, ["issue_id"]),
        [*bucket_keys, "days", f"{open_days_expr} AS open_days"],
        "count(*) AS issues",
        "sum(story_points) AS points",
    )
    sprint_ranges = sprint_dates.selectExpr(
        "*", "0 AS first_day", "datediff(last_date, first_date) AS last_day"
    )
    cohort_days = (
        union_all(
            [cohorts, _to_day_bitmasks(sprint_ranges).select(*bucket_keys, "days")]
        )
        .repartition(*bucket_keys)
        .selectExpr("*", "explode(sequence(0, length(bin(days)) - 1)) AS day")
        .where("getbit(days, day) = 1")
    )
    measures = ("issues", "points")
    totals = summarize(
        cohort_days,
        [*bucket_keys, "day"],
        *(f"coalesce(sum({measure}), 0) AS scope_{measure}" for measure in measures),
        *(
            f"coalesce(sum({measure}) FILTER (WHERE day < open_days), 0) AS remaining_{measure}"
            for measure in measures
        ),
    )
    return totals.selectExpr(
        "sprint_id",
        "date_add(word_date, day) AS as_of_date",
        *(
            f"{prefix}_{measure}"
            for measure in measures
            for prefix in ("scope", "remaining")
        ),
    )


def logged_time(
    worklogs: DataFrame, intervals: DataFrame, issues: DataFrame
) -> DataFrame:
    """Aggregate logged time per team and sprint.

    A worklog is attributed to the most recent of its issue's sprint intervals that is active at ``started_at``.
    """
    attributed_worklogs = join_best_interval(
        worklogs.selectExpr(
            "worklog_id", "issue_id", "author_id", "seconds", "started_at"
        ),
        intervals,
        ["issue_id"],
        at="started_at",
        start="added_at",
        end="removed_at",
        rank=["added_at", "sprint_id"],
        name="stay",
    )
    return summarize(
        join_skewed(
            attributed_worklogs, issues.select("issue_id", "team_key"), ["issue_id"]
        ),
        ["team_key", "stay.sprint_id AS sprint_id"],
        "count(*) AS worklogs",
        "sum(seconds) AS seconds",
        "count(DISTINCT issue_id) AS issues",
        "count(DISTINCT author_id) AS authors",
    )
