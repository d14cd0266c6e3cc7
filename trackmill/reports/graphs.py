"""Reports on the issue hierarchy and the issue link graph."""

from pyspark.sql import DataFrame

from trackmill.functions.text import is_in_ignore_case
from trackmill.operators.components import connected_components
from trackmill.operators.forest import find_roots, aggregate_subtrees
from trackmill.operators.grouping import summarize
from trackmill.operators.joins import join_skewed
from trackmill.operators.longest_paths import longest_paths
from trackmill.storage.scratch import checkpoint


def _with_parent(issues: DataFrame) -> DataFrame:
    """Add a ``parent`` column: the first of ``parent_id`` and ``epic_id`` that exists in ``issues``, or null."""
    parents = issues.selectExpr("issue_id AS parent_id", "issue_id AS known_parent")
    epics = issues.selectExpr("issue_id AS epic_id", "issue_id AS known_epic")
    joined = join_skewed(
        join_skewed(issues, parents, ["parent_id"], "left"), epics, ["epic_id"], "left"
    )
    return joined.selectExpr(
        "*", "issue_id AS node", "coalesce(known_parent, known_epic) AS parent"
    )


def find_root_ancestors(issues: DataFrame) -> DataFrame:
    """Return each issue's root ancestor and depth; both are null if its ancestors form a cycle."""
    return find_roots(_with_parent(issues)).selectExpr(
        "node AS issue_id",
        "root AS root_id",
        "int(depth) AS depth",
        "root IS NULL AS reaches_loop",
    )


def descendant_totals(issues: DataFrame, worklogs: DataFrame) -> DataFrame:
    """Roll up counts, points and logged time over each issue's descendants, excluding issues in or below a cycle."""
    logged_time = summarize(worklogs, ["issue_id"], "sum(seconds) AS seconds")
    node_measures = {
        "descendants": "1L",
        "resolved_descendants": "bigint(resolved_at IS NOT NULL)",
        "total_points": "coalesce(story_points, 0)",
        "open_points": "IF(resolved_at IS NULL, coalesce(story_points, 0), 0)",
        "logged_seconds": "coalesce(seconds, 0)",
    }
    nodes = checkpoint(
        _with_parent(issues)
        .join(logged_time, "issue_id", "left")
        .selectExpr(
            "node",
            "parent",
            *(f"{expr} AS {measure}" for measure, expr in node_measures.items()),
        )
    )
    child_counts = summarize(
        nodes.where("parent IS NOT NULL"), ["parent AS node"], "count(*) AS children"
    )
    return (
        aggregate_subtrees(nodes, list(node_measures))
        .join(child_counts, "node")
        .selectExpr(
            "node AS issue_id",
            "children",
            "descendants",
            "int(height) AS height",
            *list(node_measures)[1:],
        )
    )


def _edges(links: DataFrame) -> DataFrame:
    return links.selectExpr("source_issue_id AS source", "target_issue_id AS target")


def find_connected_components(links: DataFrame) -> DataFrame:
    """Assign each linked issue to its connected component (cluster), treating links as undirected."""
    edges = checkpoint(_edges(links))
    out_degrees = summarize(edges, ["source AS node"], "count(*) AS links")
    members = checkpoint(connected_components(edges).join(out_degrees, "node", "left"))
    component_sizes = summarize(
        members,
        ["component"],
        "count(*) AS cluster_size",
        "sum(links) AS cluster_links",
    )
    return join_skewed(members, component_sizes, ["component"]).selectExpr(
        "node AS issue_id", "component AS cluster_id", "cluster_size", "cluster_links"
    )


def blocking_levels(links: DataFrame) -> DataFrame:
    """Return each issue's longest blocker chain, flagging issues in or downstream of a cycle as ``deadlocked``."""
    edges = checkpoint(
        _edges(links.where(is_in_ignore_case("link_type", "blocks"))).distinct()
    )
    endpoints = edges.selectExpr("stack(2, source, 0, target, 1) AS (node, blockers)")
    in_degrees = summarize(endpoints, ["node"], "sum(blockers) AS direct_blockers")
    return in_degrees.join(longest_paths(edges), "node", "left").selectExpr(
        "node AS issue_id",
        "direct_blockers",
        "length IS NULL AS deadlocked",
        "int(length) AS chain_depth",
        "start AS chain_start",
    )
