"""As-of and interval joins that avoid a per-key cross join.

Both union the two sides into one timeline per key and scan it in order, so their cost is near-linear
regardless of the number of rows per key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from trackmill.operators.grouping import summarize, union_all
from trackmill.operators.joins import join_skewed
from trackmill.operators.ordering import (
    preceding_max,
    with_window_measures,
    running_sum,
)


def as_of(
    probes: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    *,
    at: str,
    order: Sequence[str],
    name: str,
) -> DataFrame:
    """Join each probe row to the latest version of its key at or before ``at``, as the struct column ``name``.

    ``order`` lists the version timestamp followed by any tiebreakers. The struct is null if no version matches.
    """
    payload = [column for column in versions.columns if column not in (*keys, *order)]
    timeline = union_all(
        [
            versions.selectExpr(
                *keys,
                f"{order[0]} AS _at",
                "false AS _is_probe",
                f"struct({', '.join([*order, *payload])}) AS _version",
            ),
            probes.selectExpr("*", f"{at} AS _at", "true AS _is_probe"),
        ]
    )
    with_versions = with_window_measures(
        timeline, keys, ["_at", "_is_probe"], **{name: preceding_max("_version")}
    )
    return with_versions.where("_is_probe").selectExpr(*probes.columns, name)


def join_best_interval(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    *,
    at: str,
    start: str,
    end: str,
    rank: Sequence[str],
    name: str,
) -> DataFrame:
    """Add the struct column ``name`` to each point: the highest ``rank`` among its key's intervals that contain it.

    Intervals include ``start`` and exclude ``end``; a null end is unbounded. Points must be distinct, and
    ranks must be unique within a key.

    This works like a segment tree. Interval endpoints split each key's timeline into numbered slots. Each
    interval is decomposed into a few aligned segments of 1, 2, 4, ... slots, and each point is joined to the
    segments that contain its slot.
    """
    non_empty = intervals.where(f"{end} IS NULL OR {end} > {start}")
    timeline = union_all(
        [
            non_empty.selectExpr(
                *keys,
                f"struct({', '.join(rank)}) AS _rank",
                f"explode(array({start}, {end})) AS _at",
            ),
            points.selectExpr("*", f"{at} AS _at"),
        ]
    ).selectExpr("*", "_at IS NULL AS _never", "_rank IS NULL AS _is_point")
    slots = with_window_measures(
        timeline,
        keys,
        ["_never", "_at", "_is_point", "_rank"],
        _slot=running_sum("int(NOT _is_point)"),
    )

    ranges = summarize(
        slots.where("NOT _is_point"),
        [*keys, "_rank"],
        "min(_slot) AS _low",
        "max(_slot) AS _high",
    )
    levels = ranges.selectExpr(
        "*", "explode(sequence(0, length(bin(_high - _low)) - 1)) AS _level"
    ).selectExpr(
        *keys,
        "_rank",
        "_level",
        "shiftright(_low - 1, _level) + 1 AS _first",
        "shiftright(_high, _level) AS _after",
    )
    boundary_sql = "array_compact(array(IF(_first % 2 = 1, _first, NULL), IF(_after % 2 = 1, _after - 1, NULL)))"
    segments = levels.where("_first < _after").selectExpr(
        *keys, "_rank", "_level", f"explode({boundary_sql}) AS _run"
    )
    segment_ranks = summarize(
        segments, [*keys, "_level", "_run"], "max(_rank) AS _rank"
    )

    point_segments = (
        slots.where("_is_point")
        .selectExpr(
            *points.columns,
            "_slot",
            "explode(sequence(0, length(bin(_slot)) - 1)) AS _level",
        )
        .selectExpr(*points.columns, "_level", "shiftright(_slot, _level) AS _run")
    )
    joined = join_skewed(
        point_segments, segment_ranks, [*keys, "_level", "_run"], "left"
    )
    return summarize(joined, points.columns, f"max(_rank) AS {name}")
