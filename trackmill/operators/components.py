"""Connected components using alternating large-star and small-star iterations.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations is
logarithmic in the length of the longest chain, the edge count never grows, and a node's neighbours are only
aggregated, never collected.
"""

from pyspark.sql import DataFrame

from trackmill.operators.grouping import summarize
from trackmill.operators.joins import join_skewed
from trackmill.storage.scratch import checkpoint_and_count


def _build_neighbourhoods(edges: DataFrame, at_most: int | None = None) -> DataFrame:
    """Return each edge in both directions, with the minimum and maximum neighbour of its ``node``."""
    symmetric_edges = edges.selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
    ).distinct()
    neighbour_bounds = summarize(
        symmetric_edges,
        ["node"],
        "min(neighbour) AS lowest",
        "max(neighbour) AS highest",
    )
    return join_skewed(symmetric_edges, neighbour_bounds, ["node"], at_most=at_most)


def _large_star(neighbourhoods: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours = neighbourhoods.where("neighbour > node")
    return larger_neighbours.selectExpr(
        "neighbour AS node", "least(node, lowest) AS neighbour"
    )


def _small_star(edges: DataFrame, at_most: int) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = join_skewed(
        edges,
        summarize(edges, ["node"], "min(neighbour) AS lowest"),
        ["node"],
        at_most=at_most,
    )
    return joined.selectExpr(
        "IF(neighbour = lowest, node, neighbour) AS node", "lowest AS neighbour"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in ``edges`` (``source``, ``target``) with the minimum node id of its ``component``."""
    current_edges = edges.where("source != target").selectExpr(
        "source AS node", "target AS neighbour"
    )
    # At convergence, a node with a smaller neighbour has no other neighbours.
    not_converged = "lowest < node AND lowest != highest"
    stars = checkpoint_and_count(_build_neighbourhoods(current_edges), not_converged)
    while stars.matches:
        current_edges = _small_star(_large_star(stars.rows), stars.size)
        stars = checkpoint_and_count(
            _build_neighbourhoods(current_edges, stars.size), not_converged
        )
    self_loops = edges.where("source = target").selectExpr(
        "source AS node", "source AS lowest"
    )
    members = stars.rows.select("node", "lowest").unionByName(self_loops)
    return summarize(members, ["node"], "min(least(node, lowest)) AS component")
