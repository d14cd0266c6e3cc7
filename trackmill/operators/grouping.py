"""Helpers for aggregating and deduplicating by key.

Deduplication uses ``row_number() = 1``, which Spark runs as a window group limit on both sides of the shuffle:
each task keeps only its top row per key, so even a hot key shuffles just one row per task. Unlike ``max_by``
over a struct, this also lets Catalyst prune columns that are unused downstream.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def summarize(df: DataFrame, keys: Sequence[str], *aggregates: str) -> DataFrame:
    """Group by the ``keys`` and compute the ``aggregates``; both are SQL expressions."""
    return df.groupBy(*map(F.expr, keys)).agg(*map(F.expr, aggregates))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _top_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str] | None,
    direction: str,
) -> DataFrame:
    value_columns = [
        column
        for column in (df.columns if columns is None else columns)
        if column not in keys
    ]
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(f'{expr} {direction}' for expr in order)}"
    ranked = df.selectExpr(
        *keys, *value_columns, f"row_number() OVER ({window}) AS _rank"
    )
    return ranked.where("_rank = 1").drop("_rank")


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return the first row per key by ``order`` (nulls first), with the keys and ``columns`` (default: all)."""
    return _top_row_per_key(df, keys, order, columns, "ASC")


def last_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return the last row per key by ``order`` (nulls first), with the keys and ``columns`` (default: all)."""
    return _top_row_per_key(df, keys, order, columns, "DESC")


def descending(*integer_columns: str) -> list[str]:
    """Build descending sort expressions for integer columns using bitwise NOT, since negation can overflow."""
    return [f"~{column}" for column in integer_columns]
