"""Data quality checks for dropped records, unresolved references and mismatches between sources."""

from pyspark.sql import DataFrame, SparkSession

from trackmill.entities.changes import field_changes
from trackmill.entities.children import CHILD_KINDS
from trackmill.entities.directory import get_listed_sprint_ids, get_sprint_issues
from trackmill.entities.issues import PARENT_REF_COLUMNS, get_known_issues
from trackmill.entities.membership import (
    MEMBERSHIP_COLUMNS,
    SPRINT_FIELD,
    sprint_intervals,
)
from trackmill.reports import quality
from trackmill.sources.batch import IssueBatch
from trackmill.sources.documents import read_valid_copies_untyped
from trackmill.sources.landing import DEFAULT_FIELDS, CustomFields, Landing
from trackmill.sources.pages import PAGED_LISTS


def dropped_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize loaded and dropped child records by team, kind and reason."""
    return quality.child_outcomes(
        IssueBatch.read(
            Landing(spark, data_dir), *(kind.column for kind in CHILD_KINDS)
        )
    )


def incomplete_child_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paginated history, comment and worklog lists with fewer entries than reported, for refetching."""
    batch = IssueBatch.read(
        Landing(spark, data_dir), *(paged_list.column for paged_list in PAGED_LISTS)
    )
    return quality.find_incomplete_lists(batch)


def dangling_references(
    spark: SparkSession, data_dir: str, *, fields: CustomFields = DEFAULT_FIELDS
) -> DataFrame:
    """Return references to parents, epics, linked issues and sprints that have not landed yet."""
    landing = Landing(spark, data_dir, fields)
    batch = IssueBatch.read(landing, *PARENT_REF_COLUMNS, "links", "current_sprints")
    known_issues = get_known_issues(batch, landing.table("stored_issues"), "issue_key")
    return quality.unresolved_references(
        batch, known_issues, get_listed_sprint_ids(landing.table("sprint_pages"))
    )


def vanished_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored comments, worklogs, attachments, labels and components that were removed from their issue."""
    columns = ("comments", "worklogs", "attachments", "components", "labels")
    return quality.find_removed_children(
        IssueBatch.read(Landing(spark, data_dir), *columns)
    )


def reconcile_sprint_membership(
    spark: SparkSession, data_dir: str, *, fields: CustomFields = DEFAULT_FIELDS
) -> DataFrame:
    """Reconcile sprint membership derived from changelogs against the tracker's sprint listings."""
    landing = Landing(spark, data_dir, fields)
    batch = IssueBatch.read(landing, *MEMBERSHIP_COLUMNS, changes_of=[SPRINT_FIELD])
    intervals = sprint_intervals(
        batch, get_listed_sprint_ids(landing.table("sprint_pages"))
    )
    return quality.membership_verdicts(
        intervals, get_sprint_issues(landing.table("sprint_listings")), batch.copies
    )


def changelog_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changelog gaps: status, assignee or priority changes inconsistent with the next observed value."""
    fields = list(quality.CHAINED_FIELDS)
    columns = quality.CHAINED_FIELDS.values()
    batch = IssueBatch.read(
        Landing(spark, data_dir), "histories", *columns, changes_of=fields
    )
    return quality.history_gaps(field_changes(batch), batch.latest(*columns))


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile document fields and their JSON types per poll, to identify custom fields and schema drift."""
    return quality.profile_fields(
        read_valid_copies_untyped(Landing(spark, data_dir).table("issue_docs"))
    )
