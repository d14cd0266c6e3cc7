"""Extract the latest projects, boards, sprints and sprint issues from the tracker's listings."""

from pyspark.sql import DataFrame

from trackmill.functions.text import parse_digits, normalize_enum
from trackmill.functions.times import instant
from trackmill.operators.grouping import last_per_key, summarize
from trackmill.operators.periods import as_unbounded_periods
from trackmill.sources import shapes
from trackmill.sources.pages import (
    PAGE_ORDER,
    explode_page_entries,
    read_value_pages,
    filter_site_pages,
    sprint_entries,
)

# SQL expressions that normalize board types and sprint states to the allowed values, with a default for all others.
BOARD_TYPE_EXPR = normalize_enum("board_type", ("SCRUM", "KANBAN"), otherwise="SIMPLE")
SPRINT_STATE_EXPR = normalize_enum(
    "given_state", ("ACTIVE", "CLOSED"), otherwise="FUTURE"
)


def get_latest_projects(site_pages_df: DataFrame) -> DataFrame:
    """Return the latest record for each project in the site's directory."""
    entries_df = explode_page_entries(
        read_value_pages(filter_site_pages(site_pages_df, "projects"), shapes.PROJECT)
    )
    valid_df = entries_df.selectExpr("*", "entry.id AS project_id").where(
        "project_id IS NOT NULL"
    )
    return last_per_key(valid_df, ["project_id"], PAGE_ORDER).selectExpr(
        "project_id",
        "entry.key AS project_key",
        "entry.name",
        "entry.type_key",
        "entry.status",
        *PAGE_ORDER,
    )


def get_latest_boards(board_listings_df: DataFrame) -> DataFrame:
    """Return the latest record for each board across all teams."""
    boards_df = board_listings_df.where("board_id IS NOT NULL")
    return last_per_key(
        boards_df, ["board_id"], ["poll_no", "fetch_id"], ["board_name", "board_type"]
    )


def get_project_boards(board_listings_df: DataFrame) -> DataFrame:
    """Return the boards for each ``project_key`` from the latest poll that listed any for that project."""
    listings_df = board_listings_df.select(
        "project_key", "poll_no", "board_id"
    ).dropna()
    latest_polls_df = summarize(listings_df, ["project_key"], "max(poll_no) AS poll_no")
    return (
        listings_df.join(latest_polls_df, ["project_key", "poll_no"])
        .drop("poll_no")
        .distinct()
    )


def _read_sprint_entries(sprint_pages_df: DataFrame) -> DataFrame:
    return sprint_entries(read_value_pages(sprint_pages_df, shapes.SPRINT)).where(
        "sprint_id IS NOT NULL"
    )


def get_latest_sprints(sprint_pages_df: DataFrame) -> DataFrame:
    """Return the latest record for each sprint, including that record's board."""
    return last_per_key(
        _read_sprint_entries(sprint_pages_df), ["sprint_id"], PAGE_ORDER
    )


def get_listed_sprint_ids(sprint_pages_df: DataFrame) -> DataFrame:
    """Return the distinct sprint IDs, each with an unbounded validity period."""
    return as_unbounded_periods(
        _read_sprint_entries(sprint_pages_df).select("sprint_id").distinct()
    )


def get_board_sprints(sprint_pages_df: DataFrame) -> DataFrame:
    """Return the latest record for each board-sprint pair."""
    return last_per_key(
        _read_sprint_entries(sprint_pages_df), ["board_id", "sprint_id"], PAGE_ORDER
    )


def get_sprint_issues(sprint_listings_df: DataFrame) -> DataFrame:
    """Return the latest record for each sprint-issue pair in the tracker's own sprint listings."""
    pairs_df = sprint_listings_df.selectExpr(
        f"{parse_digits('sprint_id')} AS sprint_id",
        "issue.id AS issue_id",
        "issue.key AS issue_key",
        f"{instant('issue.updated')} AS updated_at",
        "fetched_at AS listed_at",
    ).where("sprint_id IS NOT NULL AND issue_id IS NOT NULL")
    return last_per_key(
        pairs_df, ["sprint_id", "issue_id"], ["listed_at", "updated_at", "issue_key"]
    )
