"""Graph reports that traverse parent, epic and link references to any depth."""

from pyspark.sql import DataFrame, SparkSession

from trackmill.entities.children import extract_worklogs
from trackmill.entities.issues import (
    PARENT_REF_COLUMNS,
    merge_parent_refs,
    get_known_issues,
)
from trackmill.entities.links import deduplicate_links, links_by_id
from trackmill.reports import graphs
from trackmill.sources.batch import IssueBatch
from trackmill.sources.landing import DEFAULT_FIELDS, CustomFields, Landing
from trackmill.storage.scratch import checkpoint


def _issues_with_parent_refs(
    landing: Landing, batch: IssueBatch, *columns: str
) -> DataFrame:
    stored_issues = landing.table("stored_issues")
    known_issues = checkpoint(
        get_known_issues(batch, stored_issues, "issue_key", *columns)
    )
    return checkpoint(merge_parent_refs(batch, known_issues, stored_issues))


def _links(landing: Landing) -> DataFrame:
    batch = IssueBatch.read(landing, "links")
    return deduplicate_links(
        links_by_id(batch, get_known_issues(batch, landing.table("stored_issues")))
    )


def hierarchy_roots(
    spark: SparkSession, data_dir: str, *, fields: CustomFields = DEFAULT_FIELDS
) -> DataFrame:
    """Find each known issue's root ancestor via its parent, falling back to its epic, and flag cycles."""
    landing = Landing(spark, data_dir, fields)
    return graphs.find_root_ancestors(
        _issues_with_parent_refs(landing, IssueBatch.read(landing, *PARENT_REF_COLUMNS))
    )


def hierarchy_rollup(
    spark: SparkSession, data_dir: str, *, fields: CustomFields = DEFAULT_FIELDS
) -> DataFrame:
    """Roll up issue counts, story points and logged time to every parent, epic and initiative."""
    landing = Landing(spark, data_dir, fields)
    batch = IssueBatch.read(
        landing, *PARENT_REF_COLUMNS, "story_points", "resolved_at", "worklogs"
    )
    issues = _issues_with_parent_refs(landing, batch, "story_points", "resolved_at")
    return graphs.descendant_totals(issues, extract_worklogs(batch))


def link_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of the issue link graph."""
    return graphs.find_connected_components(_links(Landing(spark, data_dir)))


def blocker_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each issue's depth in the blocking graph, and identify issues in or downstream of a cycle."""
    return graphs.blocking_levels(_links(Landing(spark, data_dir)))
