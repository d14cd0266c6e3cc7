"""Searches and lookups over the landing data. Filter arguments that are None or empty are ignored."""

from collections.abc import Callable, Collection
from datetime import UTC, date, datetime
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackmill.entities import directory
from trackmill.entities.children import extract_worklogs
from trackmill.entities.users import get_user_directory
from trackmill.entities.worklog_feed import filter_updated_since
from trackmill.functions.text import ascii_upper
from trackmill.operators.grouping import summarize, union_all
from trackmill.operators.joins import join_skewed, can_broadcast
from trackmill.operators.lookup import resolve_references
from trackmill.operators.ordering import number_rows
from trackmill.operators.predicates import (
    Clause,
    all_of,
    any_of,
    contains_text,
    contains_any,
    in_period,
    apply_filters,
    in_date_range,
    is_in,
    is_in_ignore_case,
)
from trackmill.sources.batch import IssueBatch
from trackmill.sources.documents import FETCH_ORDER
from trackmill.sources.landing import Landing
from trackmill.sources.pages import PAGE_ORDER, feed_entries
from trackmill.storage.scratch import checkpoint_and_count, materialize_as_parquet

# Columns that a ``find_issues`` clause may reference, in addition to the issue's id, key, team and timestamps.
SEARCHABLE_COLUMNS = (
    "type_id",
    "status_id",
    "priority_id",
    "summary",
    "assignee_id",
    "reporter_id",
    "resolved_at",
    "labels",
)


def find_issues(
    landing: Landing,
    clause: Clause,
    filter_columns: Collection[str] = SEARCHABLE_COLUMNS,
) -> DataFrame:
    """Return issues whose latest copy matches ``clause`` on ``filter_columns``. Matches in older copies are ignored."""
    batch = IssueBatch.scan(landing, "status_id", "priority_id", *filter_columns)
    # Evaluate the predicate before deduplicating so the filter columns are pruned from the shuffle.
    flagged_batch = batch.with_copies(
        batch.copies.withColumn("matches", F.lit(True) if clause is None else clause)
    )
    latest = flagged_batch.latest(
        "issue_key", "team_key", "status_id", "priority_id", "updated_at", "matches"
    )
    return latest.where("matches").drop("matches")


def search_issues(
    spark: SparkSession,
    data_dir: str,
    *,
    since: datetime | None = datetime(2026, 1, 15, 9, 30, tzinfo=UTC),
    team_keys: Collection[str] = ("ORVA", "FELUQ", "KITO2", "MOKAX"),
    status_ids: Collection[str] = ("103", "104", "105"),
    priority_ids: Collection[str] = ("1",),
    labels: Collection[str] = ("security", "backend"),
) -> DataFrame:
    """Return a watchlist of recently updated issues that match on both team and status, on priority, or on label."""
    watchlist_filter = any_of(
        all_of(is_in("team_key", team_keys), is_in("status_id", status_ids)),
        is_in("priority_id", priority_ids),
        contains_any("labels", labels),
    )
    return find_issues(
        Landing(spark, data_dir),
        all_of(in_period("updated_at", since), watchlist_filter),
        ["labels"],
    )


def _read_worklogs(landing: Landing) -> DataFrame:
    return extract_worklogs(IssueBatch.read(landing, "worklogs"))


def filter_worklogs_started(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime | int | None = datetime(2026, 1, 1, tzinfo=UTC),
    end: datetime | int | None = datetime(2026, 2, 1, tzinfo=UTC),
) -> DataFrame:
    """Return worklogs started at or after ``start`` and before ``end``."""
    return apply_filters(
        _read_worklogs(Landing(spark, data_dir)), in_period("started_at", start, end)
    ).selectExpr(
        "worklog_id",
        "issue_id",
        "author_id",
        "seconds",
        "started_at",
        "unix_millis(started_at) AS started_millis",
    )


def hydrate_updated_worklogs(
    spark: SparkSession,
    data_dir: str,
    *,
    cursor: datetime | int = datetime(2025, 12, 1, tzinfo=UTC),
) -> DataFrame:
    """Return worklogs listed in the update feed since ``cursor``, given as a timestamp or epoch milliseconds."""
    landing = Landing(spark, data_dir)
    return filter_updated_since(
        _read_worklogs(landing), feed_entries(landing.table("worklog_feed")), cursor
    ).selectExpr(
        "worklog_id",
        "issue_id",
        "author_id",
        "seconds",
        "comment",
        "started_at",
        "updated_at",
        "feed_at",
    )


def issues_by_worklog(
    spark: SparkSession,
    data_dir: str,
    *,
    author_ids: Collection[str] = ("bot-0001",),
    first_date: date | None = date(2026, 2, 2),
    last_date: date | None = date(2026, 2, 15),
) -> DataFrame:
    """Return issues with time logged by one of the given authors, or by anyone within the UTC date range."""
    batch = IssueBatch.read(Landing(spark, data_dir), "worklogs")
    clauses = {
        "by_author": is_in("author_id", author_ids),
        "by_date": in_date_range("started_at", first_date, last_date),
    }
    flags = [
        (F.count_if(any_of(clause, F.lit(False))) > 0).alias(name)
        for name, clause in clauses.items()
    ]
    matched_issues = (
        extract_worklogs(batch)
        .groupBy("issue_id")
        .agg(*flags)
        .where("by_author OR by_date")
    )
    return batch.latest("issue_key", "team_key").join(matched_issues, "issue_id")


def filter_boards_sprints(
    spark: SparkSession,
    data_dir: str,
    *,
    board_type: str | None = "scrum",
    name: str | None = "planning",
    states: str | None = "active,future",
) -> DataFrame:
    """Filter boards by type and name substring, then left join their sprints in the comma-separated ``states``."""
    landing = Landing(spark, data_dir)
    boards = apply_filters(
        directory.get_latest_boards(landing.table("board_listings")),
        is_in_ignore_case("board_type", board_type and [board_type]),
        contains_text(["board_name"], name),
    )
    sprints = apply_filters(
        directory.get_board_sprints(landing.table("sprint_pages")),
        is_in_ignore_case(
            "given_state", states and [state.strip() for state in states.split(",")]
        ),
    )
    return boards.join(sprints, "board_id", "left").selectExpr(
        "board_id",
        "sprint_id",
        "board_name",
        "name AS sprint_name",
        f"{ascii_upper('given_state')} AS state",
    )


def search_projects(
    spark: SparkSession,
    data_dir: str,
    *,
    text: str | None = "platform",
    type_keys: Collection[str] = ("software",),
    statuses: Collection[str] = ("live",),
) -> DataFrame:
    """Return projects of the given types and statuses whose key or name contains ``text``, numbered in name order."""
    matched_projects = apply_filters(
        directory.get_latest_projects(Landing(spark, data_dir).table("site_pages")),
        contains_text(["project_key", "name"], text),
        is_in("type_key", type_keys),
        is_in("status", statuses),
    )
    return number_rows(
        matched_projects, "list_pos", ["name", "project_id"], start=1
    ).selectExpr("project_id", "project_key", "name", "int(list_pos) AS list_pos")


def browse_project_sprints(
    spark: SparkSession,
    data_dir: str,
    *,
    order_by: Literal["key", "name"] = "key",
    descending: bool = True,
    projects: Collection[str] = (),
    search: Callable[[SparkSession, str], DataFrame] | None = search_issues,
) -> DataFrame:
    """Join projects through their boards and sprints to the issues returned by the ``search`` job.

    ``projects`` filters by key or id; ``project_pos`` is still the position among all projects, in the requested
    order with nulls last. If ``search`` is None, all fetched issues match. A shared board or sprint appears once
    for each project or board it belongs to.
    """
    landing = Landing(spark, data_dir)
    sort_column = {"key": "project_key", "name": "name"}[order_by]
    sort_order = [
        (F.desc_nulls_last if descending else F.asc_nulls_last)(sort_column),
        "project_id",
    ]
    numbered = number_rows(
        directory.get_latest_projects(landing.table("site_pages")),
        "project_pos",
        sort_order,
        start=1,
    )
    selected_projects = apply_filters(
        numbered, any_of(is_in("project_key", projects), is_in("project_id", projects))
    )
    pages = landing.table("sprint_pages")
    project_sprints = (
        selected_projects.selectExpr(
            "project_id", "project_key", "int(project_pos) AS project_pos"
        )
        .join(
            directory.get_project_boards(landing.table("board_listings")), "project_key"
        )
        .join(
            directory.get_board_sprints(pages).select("board_id", "sprint_id"),
            "board_id",
        )
        .join(
            directory.get_latest_sprints(pages).selectExpr(
                "sprint_id", "name AS sprint_name"
            ),
            "sprint_id",
        )
    )
    matched_issues = (
        search(spark, data_dir) if search else find_issues(landing, None, ())
    )
    sprint_issues = directory.get_sprint_issues(
        landing.table("sprint_listings")
    ).select("sprint_id", "issue_id")
    joined = join_skewed(
        join_skewed(sprint_issues, matched_issues, ["issue_id"]),
        project_sprints,
        ["sprint_id"],
    )
    detail_columns = (
        "project_key",
        "project_pos",
        "sprint_name",
        "issue_key",
        "status_id",
    )
    return joined.select(
        "project_id", "board_id", "sprint_id", "issue_id", *detail_columns
    )


def search_users(
    spark: SparkSession,
    data_dir: str,
    *,
    text: str | None = "lo",
    account_ids: Collection[str] = ("bot-0001",),
) -> DataFrame:
    """Return users, active or not, whose name or email contains ``text`` or whose id is in ``account_ids``."""
    users = get_user_directory(Landing(spark, data_dir).table("site_pages"))
    user_filter = any_of(
        contains_text(["display_name", "email"], text, ascii_only=True),
        is_in("account_id", account_ids),
    )
    return apply_filters(users, user_filter).selectExpr(
        "account_id", "display_name", "email", "time_zone", "is_active"
    )


def find_records(landing: Landing, kind: str, references: DataFrame) -> DataFrame:
    """Look up each ``reference``: issues and projects by id or key; users, sprints and worklogs by id."""
    match kind:
        case "issue":
            issues = IssueBatch.scan(landing, "status_id").latest(
                "given_key", "status_id", *FETCH_ORDER
            )
            return resolve_references(
                references, issues, "issue_id", "given_key", FETCH_ORDER
            )
        case "project":
            projects = directory.get_latest_projects(landing.table("site_pages"))
            return resolve_references(
                references, projects, "project_id", "project_key", PAGE_ORDER
            )
        case "user":
            return resolve_references(
                references,
                get_user_directory(landing.table("site_pages")),
                "account_id",
            )
        case "sprint":
            sprints = directory.get_latest_sprints(landing.table("sprint_pages"))
            return resolve_references(references, sprints, "sprint_id", numeric=True)
        case "worklog":
            return resolve_references(references, _read_worklogs(landing), "worklog_id")
    raise ValueError(f"there are no records of the kind {kind!r}")


def lookup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every issue id and key in the tracker's sprint listings against the current issues."""
    landing = Landing(spark, data_dir)
    references = landing.table("sprint_listings").selectExpr(
        "explode(array(issue.id, issue.key)) AS reference"
    )
    return find_records(landing, "issue", references).selectExpr(
        "reference",
        "matched_by",
        "issue_id",
        "given_key AS issue_key",
        "team_key",
        "status_id",
    )


def lookup_named_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up team projects, users on stored issues, listed sprints and feed worklogs, keeping unmatched references.

    ``record_id`` is the tracker's id. ``title`` is the record's name or, for a worklog, its comment.
    """
    landing = Landing(spark, data_dir)
    user_ids_expr = "explode(array(assignee_id, reporter_id, creator_id))"
    lookups = [
        ("project", landing.table("teams").select("team_key"), "project_id", "name"),
        (
            "user",
            landing.table("stored_issues").selectExpr(user_ids_expr),
            "account_id",
            "display_name",
        ),
        (
            "sprint",
            landing.table("sprint_listings").select("sprint_id"),
            "sprint_id",
            "name",
        ),
        (
            "worklog",
            feed_entries(landing.table("worklog_feed")).select("worklog_id"),
            "worklog_id",
            "comment",
        ),
    ]
    return union_all(
        find_records(landing, kind, references.toDF("reference")).selectExpr(
            f"'{kind}' AS kind",
            "reference",
            "matched_by",
            f"string({id_column}) AS record_id",
            f"{title_column} AS title",
        )
        for kind, references, id_column, title_column in lookups
    )


def issues_oldest_first(
    spark: SparkSession,
    data_dir: str,
    *,
    page_size: int = 100,
    offset: int = 0,
    limit: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Export all issues with page numbers, in sync order: by team key, then oldest update first.

    Returns the full export, or up to ``limit`` rows starting at ``offset``. Only the row groups needed are read.
    """
    issues = IssueBatch.scan(Landing(spark, data_dir)).latest("team_key", "updated_at")
    numbered = number_rows(
        issues, "overall_pos", ["team_key", "updated_at", "issue_id"]
    )
    team_offsets = checkpoint_and_count(
        summarize(numbered, ["team_key"], "min(overall_pos) AS team_start")
    )
    paginated = join_skewed(
        numbered, team_offsets.rows, ["team_key"], at_most=team_offsets.size
    ).selectExpr(
        *numbered.columns,
        "overall_pos - team_start AS team_pos",
        f"(overall_pos - team_start) DIV {page_size:d} AS page_no",
    )
    # A broadcast join preserves the row order from numbering, so it needs no extra sort.
    ordered = (
        paginated
        if can_broadcast(spark, team_offsets.size)
        else paginated.orderBy("overall_pos")
    )
    export = materialize_as_parquet(ordered, output_dir).where(
        f"overall_pos >= {offset:d}"
    )
    return (
        export if limit is None else export.where(f"overall_pos < {offset + limit:d}")
    )
