"""Exact percentiles for groups of any size. Spark's exact built-ins buffer all of a group's values in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from trackmill.operators.grouping import summarize
from trackmill.operators.ordering import group_sum, with_window_measures, running_sum


def nearest_rank_percentiles(
    df: DataFrame, keys: Sequence[str], column: str, percents: Sequence[int]
) -> DataFrame:
    """Return each group's non-null count ``size`` and ``p<percent>``, the value at rank ceil(percent * size / 100)."""
    counts = summarize(
        df.where(f"{column} IS NOT NULL"), [*keys, column], "count(*) AS _count"
    )
    ranked = with_window_measures(
        counts, keys, [column], _rank=running_sum("_count"), _size=group_sum("_count")
    )
    return summarize(
        ranked,
        keys,
        "max(_size) AS size",
        *(
            f"min({column}) FILTER (WHERE _rank * 100 >= {percent} * _size) AS p{percent}"
            for percent in percents
        ),
    )
