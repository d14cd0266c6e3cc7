"""Operators for parent-pointer graphs, such as hierarchies, of any depth and possibly with cycles.

Both operators use pointer doubling, so a depth of d takes about log2(d) self-joins, and each iteration keeps
at most one row per node. The input has the columns ``node`` and ``parent``, which is null or references a node.

Every iteration resolves the shortest unresolved path that leads to a root. Once an iteration resolves none,
all remaining nodes are therefore on a cycle or lead into one.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from trackmill.operators.grouping import summarize, union_all
from trackmill.operators.joins import join_skewed
from trackmill.storage.scratch import CountedRows, checkpoint_and_count


def _run_pointer_doubling(
    initial: DataFrame,
    unresolved_sql: str,
    step: Callable[[CountedRows, int], DataFrame],
) -> DataFrame:
    """Apply ``step`` to the state with strides of 1, 2, 4, ... until no more paths are resolved."""
    state = checkpoint_and_count(initial, unresolved_sql)
    stride = 1
    while state.matches:
        previous = state
        state = checkpoint_and_count(step(state, stride), unresolved_sql)
        if state.matches == previous.matches:
            break
        stride *= 2
    return state.rows


def find_roots(pointers: DataFrame, length: str = "1") -> DataFrame:
    """Return each ``node`` with its ``root`` and ``depth``, the sum of ``length`` along the path to the root.

    Both are null for a node that is on a cycle or leads into one.
    """

    def advance_pointers(paths: CountedRows, _: int) -> DataFrame:
        next_hops = paths.rows.selectExpr(
            "node AS reached", "reached AS further", "depth AS more", "at_root AS ends"
        )
        advanced = join_skewed(
            paths.rows.where("NOT at_root"), next_hops, ["reached"], at_most=paths.size
        ).selectExpr(
            "node", "further AS reached", "depth + more AS depth", "ends AS at_root"
        )
        # Resolved paths bypass the join to avoid skew on their root. Coalesce, or the partition count would double.
        num_partitions = int(
            pointers.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return advanced.unionByName(paths.rows.where("at_root")).coalesce(
            2 * num_partitions
        )

    initial = pointers.selectExpr(
        "node",
        "coalesce(parent, node) AS reached",
        f"bigint(IF(parent IS NULL, 0, {length})) AS depth",
        "parent IS NULL AS at_root",
    )
    return _run_pointer_doubling(initial, "NOT at_root", advance_pointers).selectExpr(
        "node",
        "IF(at_root, reached, NULL) AS root",
        "IF(at_root, depth, NULL) AS depth",
    )


def aggregate_subtrees(pointers: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum the non-null ``measures`` over the descendants of each non-leaf ``node`` that does not reach a cycle.

    ``height`` is the distance to the deepest descendant.

    Each node starts with its children's sums. Every iteration adds the sums of the nodes whose jump pointer
    targets it, doubling the levels covered, and then doubles the jump distance. Ancestor-descendant pairs
    are never materialized.
    """
    aggregates = [
        *(f"sum({measure}) AS {measure}" for measure in measures),
        "max(height) AS height",
    ]

    def propagate_sums(nodes: CountedRows, stride: int) -> DataFrame:
        active = nodes.rows.where("jump IS NOT NULL")
        next_hops = active.selectExpr("node AS jump", "jump AS further")
        parts = [
            nodes.rows.drop("jump"),
            active.where("height IS NOT NULL").selectExpr(
                "jump AS node", *measures, f"height + {stride} AS height"
            ),
            join_skewed(active, next_hops, ["jump"], at_most=nodes.matches).selectExpr(
                "node", "further AS jump"
            ),
        ]
        return summarize(union_all(parts), ["node"], "max(jump) AS jump", *aggregates)

    children = pointers.where("parent IS NOT NULL").selectExpr(
        "parent AS node", *measures, "1L AS height"
    )
    jumps = pointers.selectExpr("node", "parent AS jump")
    initial = summarize(
        union_all([children, jumps]), ["node"], "max(jump) AS jump", *aggregates
    )
    return (
        _run_pointer_doubling(initial, "jump IS NOT NULL", propagate_sums)
        .where("jump IS NULL AND height > 0")
        .drop("jump")
    )
