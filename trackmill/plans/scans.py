"""Parse landed responses into flat rows, before any merge."""

from pyspark.sql import DataFrame, SparkSession

from trackmill.entities import dimensions, directory
from trackmill.entities.membership import extract_sprint_events
from trackmill.entities.tables import QUARANTINE
from trackmill.entities.users import get_user_directory
from trackmill.entities.worklog_feed import deduplicate_feed_events
from trackmill.functions.times import instant
from trackmill.operators.grouping import union_all
from trackmill.operators.joins import join_skewed
from trackmill.sources.batch import IssueBatch, every_copy, last_copy
from trackmill.sources.documents import ALL_COLUMNS, read_copies
from trackmill.sources.landing import (
    DEFAULT_FIELDS,
    CustomFields,
    Landing,
    write_landing_json,
)
from trackmill.sources.pages import HISTORY_LIST, PAGE_ORDER, PAGED_LISTS, feed_entries
from trackmill.storage.scratch import checkpoint, new_scratch_folder
from trackmill.storage.warehouse import Warehouse


def scan_issues(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    fields: CustomFields = DEFAULT_FIELDS,
) -> DataFrame:
    """Write the issue documents as JSON Lines, read them back and quarantine the invalid ones.

    Returns every copy with its validation result and the lengths of its embedded lists.
    """
    landing_dir = new_scratch_folder(spark, "landing").path
    write_landing_json(
        Landing(spark, data_dir).table("issue_docs"), landing_dir, "issue_docs"
    )
    copies = read_copies(
        Landing(spark, landing_dir).table("issue_docs"), ALL_COLUMNS, fields
    )
    validation_results = copies.selectExpr(
        "fetch_id",
        "poll_no",
        "team_key",
        "verdict",
        "issue_id",
        "given_key AS issue_key",
        "created_at",
        "updated_at",
        *(
            f"IF(verdict = 'UNREADABLE', NULL, coalesce(array_size({column}), 0)) AS {column}"
            for column in ("histories", "comments", "worklogs", "attachments")
        ),
        "IF(verdict = 'SOUND', NULL, doc) AS doc",
    )
    validation_results = checkpoint(validation_results.distinct())
    with Warehouse(spark, warehouse_dir).new_pass() as warehouse:
        invalid_copies = validation_results.where(
            "verdict != 'SOUND'"
        ).withColumnRenamed("verdict", "reason")
        warehouse.merge(
            QUARANTINE,
            invalid_copies.selectExpr("*", "NULL AS holder_id").select(
                QUARANTINE.columns
            ),
        )
    return validation_results.drop("doc")


def complete_truncated_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all history, comment and worklog entries for each copy, using detail pages for truncated lists."""
    batch = IssueBatch.read(
        Landing(spark, data_dir), *(paged_list.column for paged_list in PAGED_LISTS)
    )
    entries = union_all(
        indexed_entries.selectExpr(
            "fetch_id",
            f"'{paged_list.resource}' AS resource",
            "entry_pos",
            "issue_id",
            "IF(is_paged, 'PAGED', 'EMBEDDED') AS source",
            f"{paged_list.member('entry', 'id')} AS entry_id",
            f"{paged_list.member('entry', 'created')} AS created",
        )
        for paged_list, indexed_entries in batch.numbered_lists(
            PAGED_LISTS, every_copy
        ).items()
    )
    return entries.selectExpr(
        "* EXCEPT (created)", f"{instant('created')} AS created_at"
    ).distinct()


def sprint_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sprint add and remove events from the changelog of each issue's latest copy."""
    batch = IssueBatch.read(Landing(spark, data_dir), "histories")
    histories = batch.numbered_lists([HISTORY_LIST], last_copy)[HISTORY_LIST]
    events = join_skewed(
        extract_sprint_events(histories),
        batch.latest("fetch_id"),
        ["issue_id", "fetch_id"],
        "left_semi",
    )
    return events.selectExpr(
        "issue_id",
        "entry_pos AS history_pos",
        "item_pos",
        "sprint_id",
        "action",
        "changed_at",
    ).distinct()


def current_sprint_ids(
    spark: SparkSession, data_dir: str, *, fields: CustomFields = DEFAULT_FIELDS
) -> DataFrame:
    """Return the sprint IDs on each issue's latest copy, and whether any board lists them."""
    landing = Landing(spark, data_dir, fields)
    latest_issues = IssueBatch.scan(landing, "current_sprints").latest(
        "current_sprints"
    )
    issue_sprints = latest_issues.selectExpr(
        "issue_id", "explode(current_sprints) AS sprint_id"
    )
    listed_sprints = directory.get_listed_sprint_ids(
        landing.table("sprint_pages")
    ).selectExpr("sprint_id", "true AS is_listed")
    return join_skewed(issue_sprints, listed_sprints, ["sprint_id"], "left").selectExpr(
        "issue_id", "sprint_id", "is_listed IS NOT NULL AS is_listed"
    )


def scan_sprint_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the issues the tracker lists for each sprint; ``sprint_name`` is null if no board lists the sprint."""
    landing = Landing(spark, data_dir)
    sprint_names = directory.get_latest_sprints(
        landing.table("sprint_pages")
    ).selectExpr("sprint_id", "name AS sprint_name")
    return join_skewed(
        directory.get_sprint_issues(landing.table("sprint_listings")),
        sprint_names,
        ["sprint_id"],
        "left",
    )


def scan_worklog_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated events from the worklog update and deletion feeds."""
    return deduplicate_feed_events(
        feed_entries(Landing(spark, data_dir).table("worklog_feed"))
    )


def scan_boards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each board across all teams, with its type normalized as in the warehouse."""
    boards = directory.get_latest_boards(
        Landing(spark, data_dir).table("board_listings")
    )
    return boards.selectExpr(
        "board_id", "board_name", f"{directory.BOARD_TYPE_EXPR} AS board_type"
    )


def scan_sprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each sprint across all boards, with its state normalized as in the warehouse."""
    return directory.get_latest_sprints(
        Landing(spark, data_dir).table("sprint_pages")
    ).selectExpr(
        "sprint_id",
        "board_id",
        "name",
        f"{directory.SPRINT_STATE_EXPR} AS state",
        "start_at",
        "end_at",
        "complete_at",
    )


def scan_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each project in the site's project directory."""
    return directory.get_latest_projects(
        Landing(spark, data_dir).table("site_pages")
    ).drop(*PAGE_ORDER)


def scan_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each user in the site's user directory."""
    return get_user_directory(Landing(spark, data_dir).table("site_pages")).drop(
        "raw_payload"
    )


def scan_reference_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the issue types, statuses and priorities listed in each poll, so renames can be tracked."""
    site_pages = Landing(spark, data_dir).table("site_pages")
    dimension_rows = dimensions.union_dimensions(
        dim.listed(dim.pages(site_pages)) for dim in dimensions.DIMENSIONS
    )
    return dimension_rows.selectExpr("poll_no", *dimensions.LISTING_COLUMNS)
