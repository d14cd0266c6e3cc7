"""User and issue activity reports, built directly from documents in the landing zone."""

from pyspark.sql import DataFrame, SparkSession

from trackmill.entities import children
from trackmill.entities.changes import field_changes
from trackmill.entities.directory import get_listed_sprint_ids
from trackmill.entities.issues import get_known_issues
from trackmill.entities.links import deduplicate_links, links_by_id
from trackmill.entities.membership import MEMBERSHIP_COLUMNS, sprint_intervals
from trackmill.entities.users import get_user_directory
from trackmill.reports import activity
from trackmill.sources.batch import IssueBatch
from trackmill.sources.landing import DEFAULT_FIELDS, CustomFields, Landing
from trackmill.storage.scratch import materialize_as_parquet

_CHILD_ACTIVITY_TYPES = ("comments", "worklogs", "attachments")


def worklog_timesheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate logged time by user, team and week, in each user's time zone."""
    landing = Landing(spark, data_dir)
    batch = IssueBatch.read(landing, "worklogs")
    users = get_user_directory(landing.table("site_pages"))
    return activity.timesheet(
        children.extract_worklogs(batch), batch.latest("team_key"), users
    )


def user_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's first and last activity times and activity counts."""
    batch = IssueBatch.read(
        Landing(spark, data_dir), "creator_id", "histories", *_CHILD_ACTIVITY_TYPES
    )
    return activity.activity_spans(
        batch.latest("creator_id", "created_at"),
        field_changes(batch),
        children.extract_comments(batch),
        children.extract_worklogs(batch),
        children.extract_attachments(batch),
    )


def issue_activity_mart(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    fields: CustomFields = DEFAULT_FIELDS
) -> DataFrame:
    """Write a wide reporting table with one row per issue, aggregating all of its child tables."""
    landing = Landing(spark, data_dir, fields)
    batch = IssueBatch.read(
        landing,
        "reporter_id",
        "labels",
        "links",
        *MEMBERSHIP_COLUMNS,
        *_CHILD_ACTIVITY_TYPES
    )
    summaries = activity.issue_summaries(
        batch.latest("team_key", "reporter_id"),
        changes=field_changes(batch),
        comments=children.extract_comments(batch),
        labels=children.issue_labels(batch),
        worklogs=children.extract_worklogs(batch),
        attachments=children.extract_attachments(batch),
        intervals=sprint_intervals(
            batch, get_listed_sprint_ids(landing.table("sprint_pages"))
        ),
        links=deduplicate_links(
            links_by_id(batch, get_known_issues(batch, landing.table("stored_issues")))
        ),
    )
    return materialize_as_parquet(summaries, output_dir)


def approx_active_contributors(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct counts of contributors and changed issues by team and month, including all rollups.

    Sketches are persisted per team and month, and the rollups are computed from the sketches alone.
    """
    sketches = activity.contributor_sketches(
        IssueBatch.read(Landing(spark, data_dir), "histories")
    )
    return activity.contributor_rollups(materialize_as_parquet(sketches, output_dir))
