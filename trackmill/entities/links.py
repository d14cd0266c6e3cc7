"""The directed graph of links between issues."""

from pyspark.sql import DataFrame

from trackmill.entities.children import LINK
from trackmill.entities.tables import LINKS
from trackmill.functions.text import cut
from trackmill.operators.grouping import first_per_key
from trackmill.operators.joins import join_skewed
from trackmill.operators.periods import ARRIVED_BY_POLL
from trackmill.sources.batch import IssueBatch
from trackmill.sources.documents import FETCH_ORDER

MAX_LINK_TYPE_LENGTH = 128

_LINK_ORDER = [*FETCH_ORDER, "pos"]


def links_by_id(batch: IssueBatch, known_issues: DataFrame) -> DataFrame:
    """Return the first entry per link id whose linked issue is in ``known_issues`` as of the entry's poll.

    Both issues report a link, one as outward and one as inward. Both entries normalize to the same edge.
    """
    edges = LINK.complete_entries(batch).selectExpr(
        "child.id AS link_id",
        "IF(child.outwardIssue.id IS NULL, child.inwardIssue.id, issue_id) AS source_issue_id",
        "coalesce(child.outwardIssue.id, issue_id) AS target_issue_id",
        f"{cut('child.type.name', MAX_LINK_TYPE_LENGTH)} AS link_type",
        "coalesce(child.outwardIssue.id, child.inwardIssue.id) AS other_end",
        *_LINK_ORDER,
    )
    issue_lookup = known_issues.selectExpr("issue_id AS other_end", "since_poll")
    resolved = join_skewed(edges, issue_lookup, ["other_end"]).where(ARRIVED_BY_POLL)
    return first_per_key(resolved, ["link_id"], _LINK_ORDER, [*LINKS.key, *_LINK_ORDER])


def deduplicate_links(links: DataFrame) -> DataFrame:
    """Deduplicate the output of ``links_by_id`` by source, target and type, keeping the earliest link."""
    return first_per_key(
        links, LINKS.key, _LINK_ORDER, ["link_id", "poll_no", "team_key"]
    ).selectExpr("*", "'outward' AS direction")
