"""Row numbers, lag/lead and running totals for groups of any size.

A window function sends all rows of a key to one task. ``with_window_measures`` checks group sizes first, splits
oversized groups into sorted blocks, evaluates the window within each block and propagates a one-row summary
across blocks. The result is the same as with a regular window.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame

from trackmill.operators.grouping import summarize
from trackmill.operators.joins import broadcast_if_small, join_null_safe
from trackmill.storage.scratch import (
    CountedRows,
    checkpoint,
    checkpoint_and_count,
    materialize_as_parquet,
)

# Config key and default for the maximum number of rows per key that a single task may sort.
MAX_GROUP_ROWS_CONF = "spark.trackmill.maxGroupRows"
_DEFAULT_MAX_GROUP_ROWS = 200_000

_PRECEDING_FRAME = "{window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_RUNNING_FRAME = "{window} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_UNBOUNDED_FRAME = "{window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"

_SPLIT_JOIN_TYPES = ("left_semi", "left_anti")

# monotonically_increasing_id() stores the row's position within its partition in this many low bits.
_POSITION_BITS = 33


@dataclass(frozen=True)
class WindowMeasure:
    """A window function over ``value``, decomposed for blockwise evaluation. All fields are SQL fragments."""

    value: str
    within_block: str
    block_summary: str
    across_blocks: str
    combined: str


def running_sum(value: str) -> WindowMeasure:
    """Return a measure for the cumulative sum of a non-null value, including the current row."""
    return WindowMeasure(
        value,
        within_block=f"sum({{value}}) OVER ({_RUNNING_FRAME})",
        block_summary="sum({value})",
        across_blocks=f"sum({{summary}}) OVER ({_PRECEDING_FRAME})",
        combined="{within} + coalesce({across}, 0)",
    )


def row_number() -> WindowMeasure:
    """Return a measure for the 1-based row number within the group."""
    return running_sum("1")


def group_sum(value: str) -> WindowMeasure:
    """Return a measure for the sum of a non-null value over the whole group."""
    return WindowMeasure(
        value,
        within_block=f"sum({{value}}) OVER ({_UNBOUNDED_FRAME})",
        block_summary="sum({value})",
        across_blocks=f"sum({{summary}}) OVER ({_UNBOUNDED_FRAME})",
        combined="coalesce({across}, {within})",
    )


def preceding_max(value: str) -> WindowMeasure:
    """Return a measure for the maximum non-null value over the preceding rows."""
    return WindowMeasure(
        value,
        within_block=f"max({{value}}) OVER ({_PRECEDING_FRAME})",
        block_summary="max({value})",
        across_blocks=f"max({{summary}}) OVER ({_PRECEDING_FRAME})",
        combined="greatest({within}, {across})",
    )


def _offset_measure(
    columns: Sequence[str], offset_function: str, boundary_aggregate: str
) -> WindowMeasure:
    return WindowMeasure(
        f"struct({', '.join(columns)})",
        within_block=f"{offset_function}({{value}}) OVER ({{window}})",
        block_summary=f"{boundary_aggregate}({{value}}, struct({{order}}))",
        across_blocks=f"{offset_function}({{summary}}) OVER ({{window}})",
        combined="coalesce({within}, {across})",
    )


def lag_row(*columns: str) -> WindowMeasure:
    """Return a measure for the previous row's columns as a struct, which is null for the first row."""
    return _offset_measure(columns, "lag", "max_by")


def lead_row(*columns: str) -> WindowMeasure:
    """Return a measure for the next row's columns as a struct, which is null for the last row."""
    return _offset_measure(columns, "lead", "min_by")


def with_window_measures(
    df: DataFrame | CountedRows,
    keys: Sequence[str],
    order: Sequence[str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add a column per measure, partitioning by ``keys`` and sorting by ``order`` (ascending, nulls first).

    Null keys form their own group. The order of tied rows is nondeterministic.
    """
    df, row_count, _ = df if isinstance(df, CountedRows) else checkpoint_and_count(df)
    limit = int(
        df.sparkSession.conf.get(MAX_GROUP_ROWS_CONF, str(_DEFAULT_MAX_GROUP_ROWS))
    )
    if row_count > limit:
        hot_keys, key_count, _ = checkpoint_and_count(
            summarize(df, keys, "count(*) AS _rows").where(f"_rows > {limit}")
        )
        if key_count:
            skewed, regular = (
                join_null_safe(df, broadcast_if_small(hot_keys, key_count), keys, how)
                for how in _SPLIT_JOIN_TYPES
            )
            return _compute_blockwise(skewed, keys, order, measures).unionByName(
                _compute_with_windows(regular, keys, order, measures)
            )
    return _compute_with_windows(df, keys, order, measures)


def _compute_with_windows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: dict[str, WindowMeasure],
) -> DataFrame:
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)}"
    return df.selectExpr(
        "*",
        *(
            f"{m.within_block.format(value=m.value, window=window)} AS {name}"
            for name, m in measures.items()
        ),
    )


def _compute_blockwise(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: dict[str, WindowMeasure],
) -> DataFrame:
    window = f"PARTITION BY {', '.join(keys)} ORDER BY _block"
    summary_exprs = []
    carry_exprs = []
    result_exprs = []
    for name, measure in measures.items():
        summary_exprs.append(
            f"{measure.block_summary.format(value=measure.value, order=', '.join(order))} AS _{name}"
        )
        carry_exprs.append(
            f"{measure.across_blocks.format(summary=f'_{name}', window=window)} AS _across_{name}"
        )
        result_exprs.append(
            f"{measure.combined.format(within=name, across=f'_across_{name}')} AS {name}"
        )

    # Range boundaries are sampled, so checkpoint to keep block assignments consistent across both reads.
    blocks = checkpoint(
        df.repartitionByRange(*keys, *order).selectExpr(
            "*", "spark_partition_id() AS _block"
        )
    )
    # Only a block's first and last keys can span multiple blocks, so at most two rows per block remain.
    across_blocks = materialize_as_parquet(
        summarize(blocks, [*keys, "_block"], *summary_exprs)
        .selectExpr(
            *keys,
            "_block",
            *carry_exprs,
            f"count(*) OVER ({_UNBOUNDED_FRAME.format(window=window)}) AS _blocks",
        )
        .where("_blocks > 1")
    )
    within_blocks = _compute_with_windows(blocks, [*keys, "_block"], order, measures)
    return join_null_safe(
        within_blocks, across_blocks, [*keys, "_block"], "left"
    ).selectExpr(*df.columns, *result_exprs)


def number_rows(
    df: DataFrame,
    output_column: str,
    order: Sequence[str | Column] = (),
    *,
    start: int = 0,
) -> DataFrame:
    """Assign consecutive row numbers from ``start``, sorted by ``order`` if given, otherwise in existing order.

    Rows are numbered within each partition; only the partition sizes are collected, to compute the offsets.
    """
    if order:
        df = checkpoint(df).repartitionByRange(*order).sortWithinPartitions(*order)
    with_ids = checkpoint(df.selectExpr("*", "monotonically_increasing_id() AS _tag"))
    partition_id = f"int(shiftright(_tag, {_POSITION_BITS}))"
    sizes = dict(summarize(with_ids, [partition_id], "count(*)").collect())
    offsets = list(
        accumulate(
            (sizes.get(index, 0) for index in range(max(sizes, default=0))),
            initial=start,
        )
    )
    offset = f"from_json('{json.dumps(offsets)}', 'array<bigint>')[{partition_id}]"
    return with_ids.selectExpr(
        "* EXCEPT (_tag)",
        f"{offset} + (_tag & {2**_POSITION_BITS - 1}L) AS {output_column}",
    )
