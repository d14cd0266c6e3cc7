"""Activity reports per user, issue and team."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackmill.functions.payloads import account_id
from trackmill.functions.times import (
    instant,
    resolve_time_zone,
    utc_date,
    utc_month,
    to_local_time,
)
from trackmill.operators.grouping import last_per_key, summarize, union_all
from trackmill.operators.joins import join_skewed
from trackmill.sources.batch import PAGE_JOIN_KEYS, IssueBatch
from trackmill.sources.pages import HISTORY_LIST

# A sketch has 2**14 registers: at most 16 KiB, for a standard error of about 0.8 percent.
_HLL_LG_CONFIG_K = 14


def timesheet(worklogs: DataFrame, issues: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate logged time by author, team and week. Dates use the author's time zone, falling back to UTC."""
    time_zones = users.selectExpr(
        "account_id AS author_id",
        f"{resolve_time_zone(users.sparkSession, 'time_zone')} AS zone",
    )
    with_zone = join_skewed(
        worklogs.select("issue_id", "author_id", "seconds", "started_at"),
        time_zones,
        ["author_id"],
        "left",
    )
    with_team = join_skewed(
        with_zone, issues.select("issue_id", "team_key"), ["issue_id"]
    )
    with_local_date = with_team.selectExpr(
        "*", f"date({to_local_time('started_at', 'zone')}) AS local_date"
    )
    return summarize(
        with_local_date,
        ["author_id", "team_key", "trunc(local_date, 'WEEK') AS week_start"],
        "count(*) AS worklogs",
        "sum(seconds) AS seconds",
        "count(DISTINCT issue_id) AS issues",
        "count(DISTINCT local_date) AS days_worked",
    )


def activity_spans(
    issues: DataFrame,
    changes: DataFrame,
    comments: DataFrame,
    worklogs: DataFrame,
    attachments: DataFrame,
) -> DataFrame:
    """Return each user's first and last activity across issue creation, changes, comments, worklogs and attachments."""
    action_columns = ["author_id", "issue_id", "created_at AS acted_at"]
    actions = union_all(
        [
            issues.selectExpr("creator_id AS author_id", *action_columns[1:]),
            changes.selectExpr(
                "author_id", "issue_id", "changed_at AS acted_at", "changelog_id"
            ).distinct(),
            *(
                child_df.selectExpr(*action_columns)
                for child_df in (comments, worklogs, attachments)
            ),
        ]
    )
    return summarize(
        actions.where("author_id IS NOT NULL"),
        ["author_id AS account_id"],
        "min(acted_at) AS first_seen_at",
        "max(acted_at) AS last_seen_at",
        "count(*) AS actions",
        "count(DISTINCT issue_id) AS issues",
        f"count(DISTINCT {utc_date('acted_at')}) AS active_days",
    )


def issue_summaries(
    issues: DataFrame,
    *,
    changes: DataFrame,
    comments: DataFrame,
    labels: DataFrame,
    worklogs: DataFrame,
    attachments: DataFrame,
    intervals: DataFrame,
    links: DataFrame,
) -> DataFrame:
    """Aggregate the child tables to one row per issue, using a union to avoid join fan-out.

    ``first_response_at`` is the time of the first comment by anyone other than the reporter.
    """
    comments_with_reporter = join_skewed(
        comments, issues.select("issue_id", "reporter_id"), ["issue_id"]
    )
    child_rows = union_all(
        [
            changes.selectExpr("issue_id", "1 AS field_changes"),
            comments_with_reporter.selectExpr(
                "issue_id",
                "1 AS comments",
                "IF(author_id IS NULL OR author_id <=> reporter_id, NULL, created_at) AS response_at",
            ),
            labels.selectExpr("issue_id", "1 AS label_count"),
            worklogs.selectExpr("issue_id", "seconds AS logged_seconds"),
            attachments.selectExpr("issue_id", "size_bytes AS attachment_bytes"),
            intervals.select("issue_id", "sprint_id")
            .distinct()
            .selectExpr("issue_id", "1 AS sprints"),
            links.selectExpr(
                "stack(2, source_issue_id, 1, 0, target_issue_id, 0, 1) AS (issue_id, links_out, links_in)"
            ),
        ]
    )
    measures = [
        column
        for column in child_rows.columns
        if column not in ("issue_id", "response_at")
    ]
    totals = summarize(
        child_rows,
        ["issue_id"],
        *(f"sum({name}) AS {name}" for name in measures),
        "min(response_at) AS first_response_at",
    )
    return issues.join(totals, "issue_id", "left").selectExpr(
        "issue_id",
        "team_key",
        *(f"coalesce({name}, 0) AS {name}" for name in measures),
        "first_response_at",
    )


def contributor_sketches(batch: IssueBatch) -> DataFrame:
    """Build HyperLogLog sketches of contributors and the issues they changed, per team and month."""

    def deduplicate_per_team(truncated_copies: DataFrame) -> DataFrame:
        return last_per_key(
            truncated_copies, [*PAGE_JOIN_KEYS, "team_key"], ["fetch_id"]
        )

    histories = batch.full_list(HISTORY_LIST, deduplicate_per_team).selectExpr(
        "team_key",
        "issue_id",
        f"{instant('entry.created')} AS changed_at",
        f"{account_id('entry.author')} AS author_id",
    )
    return summarize(
        histories.where("changed_at IS NOT NULL"),
        ["team_key", f"{utc_month('changed_at')} AS activity_month"],
        f"hll_sketch_agg(author_id, {_HLL_LG_CONFIG_K}) AS contributors",
        # Hash the id first because sketches ignore empty strings, and an id can be empty.
        f"hll_sketch_agg(xxhash64(issue_id), {_HLL_LG_CONFIG_K}) AS issues",
    )


def contributor_rollups(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per team and month, per team, per month and overall from ``contributor_sketches``."""
    return sketches.cube("team_key", "activity_month").agg(
        *(
            F.expr(f"hll_sketch_estimate(hll_union_agg({name})) AS {name}")
            for name in ("contributors", "issues")
        )
    )
