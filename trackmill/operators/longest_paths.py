"""Find the longest path to each node of a directed graph that may contain cycles.

Resolving one level at a time would take one iteration per edge of the longest path. Two algorithms avoid
that, and neither holds more rows than the graph has edges and source nodes:

* Chain contraction bypasses all nodes with a fan-in of 1 at once, halving chain lengths in each iteration.
* Policy iteration handles the deep, densely connected graph that remains after the contraction limit. Each node
  selects one incoming arc, pointer doubling computes path lengths in the resulting forest, and nodes switch
  to a better arc if they have one.

An *arc* records that ``node`` is reachable from ``via`` in ``length`` edges. If ``via`` is null, it represents
a complete path from ``start``.
"""

from pyspark.sql import DataFrame

from trackmill.operators.forest import find_roots
from trackmill.operators.grouping import first_per_key, summarize
from trackmill.operators.joins import join_skewed
from trackmill.storage.scratch import CountedRows, checkpoint, checkpoint_and_count

# Enough contraction iterations for a linear chain of 2**12 edges, or for 12 levels of nodes with fan-in above 1.
SHORTCUT_STEPS = 12

_IS_RESOLVED = "via IS NULL AND fan_in = 1"


def _with_fan_in(arcs: DataFrame, at_most: int | None = None) -> DataFrame:
    return join_skewed(
        arcs, summarize(arcs, ["node"], "count(*) AS fan_in"), ["node"], at_most=at_most
    )


def _contract_chains(arcs: CountedRows) -> DataFrame:
    """Bypass nodes with a single incoming arc, then deduplicate parallel arcs by keeping the longest."""
    chain_arcs = arcs.rows.where("fan_in = 1").selectExpr(
        "node AS via", "struct(via, length, start) AS way"
    )
    contracted = join_skewed(
        arcs.rows.where("via IS NOT NULL"),
        chain_arcs,
        ["via"],
        "left",
        at_most=arcs.size,
    ).selectExpr(
        "node",
        "IF(way IS NULL, via, way.via) AS via",
        "length + coalesce(way.length, 0) AS length",
        "way.start",
    )
    candidates = arcs.rows.where("via IS NULL").drop("fan_in").unionByName(contracted)
    return _with_fan_in(
        first_per_key(candidates, ["node", "via"], ["-length", "start"]), arcs.size
    )


def _compute_path_lengths(selected_arcs: DataFrame) -> DataFrame:
    """Compute the path to each node along the selected arcs; ``length`` is null if they trace back to a cycle."""
    node_roots = find_roots(selected_arcs.withColumnRenamed("via", "parent"), "length")
    root_paths = selected_arcs.where("via IS NULL").selectExpr(
        "node AS root", "length", "start"
    )
    return join_skewed(node_roots, root_paths, ["root"], "left").selectExpr(
        "node", "depth + length AS length", "start"
    )


def _run_policy_iteration(arcs: DataFrame) -> DataFrame:
    selected_arcs = checkpoint(
        first_per_key(arcs, ["node"], ["via IS NULL", "-length", "via"])
    )
    while True:
        paths = checkpoint(_compute_path_lengths(selected_arcs))
        predecessor_paths = paths.selectExpr(
            "node AS via", "length AS length_behind", "start AS start_behind"
        )
        candidates = join_skewed(arcs, predecessor_paths, ["via"], "left").selectExpr(
            *arcs.columns,
            "length + IF(via IS NULL, 0, length_behind) AS offered",
            "coalesce(start, start_behind) AS offered_start",
        )
        # A null length means infinite and sorts first, so it propagates to every node downstream of a cycle.
        best = first_per_key(candidates, ["node"], ["-offered", "offered_start", "via"])
        current = paths.selectExpr(
            "node", "struct(-length AS shortfall, start) AS current"
        ).join(
            selected_arcs.selectExpr("node", "struct(via, length, start) AS arc"),
            "node",
        )
        compared = best.join(current, "node").selectExpr(
            "*",
            "struct(-offered AS shortfall, offered_start AS start) < current AS switches",
        )
        next_policy = checkpoint_and_count(
            compared.selectExpr(
                "node",
                "IF(switches, struct(via, length, start), arc) AS arc",
                "switches",
            ),
            "switches",
        )
        if not next_policy.matches:
            return paths.where("length IS NOT NULL")
        selected_arcs = next_policy.rows.selectExpr("node", "arc.*")


def longest_paths(edges: DataFrame, shortcut_steps: int = SHORTCUT_STEPS) -> DataFrame:
    """Return the ``length`` and ``start`` of the longest path to each ``node`` not reachable from a cycle.

    ``edges`` must be distinct (``source``, ``target``) pairs. Ties are broken by the smallest start node.
    ``shortcut_steps`` only controls when to switch to policy iteration; the result is exact for any value.
    """
    endpoints = edges.selectExpr(
        "stack(2, source, false, target, true) AS (node, is_target)"
    )
    sources = summarize(endpoints, ["node"], "bool_or(is_target) AS is_target").where(
        "NOT is_target"
    )
    initial_arcs = edges.selectExpr(
        "target AS node", "source AS via", "1L AS length", "NULL AS start"
    ).unionByName(
        sources.selectExpr("node", "NULL AS via", "0L AS length", "node AS start")
    )
    arcs = checkpoint_and_count(_with_fan_in(initial_arcs), _IS_RESOLVED)
    prev_resolved_count = 0
    # Each iteration resolves a node with only resolved predecessors, until all the rest are reachable from cycles.
    while prev_resolved_count < arcs.matches < arcs.size:
        if not shortcut_steps:
            return _run_policy_iteration(arcs.rows.drop("fan_in"))
        shortcut_steps = shortcut_steps - 1
        prev_resolved_count = arcs.matches
        arcs = checkpoint_and_count(_contract_chains(arcs), _IS_RESOLVED)
    return arcs.rows.where(_IS_RESOLVED).select("node", "length", "start")
