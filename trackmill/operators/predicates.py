"""Composable filter predicates for searches.

A clause is a ``Column``, or None if no filter value was provided. None clauses are skipped, so a search can
pass its optional arguments straight through. Null column values never match.
"""

import operator
import re
from collections.abc import Collection
from datetime import date, datetime, time, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackmill.functions.times import moment

Clause = Column | None


def _combine_clauses(clauses: Collection[Clause], combine) -> Clause:
    active_clauses = [clause for clause in clauses if clause is not None]
    return reduce(combine, active_clauses) if active_clauses else None


def all_of(*clauses: Clause) -> Clause:
    return _combine_clauses(clauses, operator.and_)


def any_of(*clauses: Clause) -> Clause:
    return _combine_clauses(clauses, operator.or_)


def apply_filters(df: DataFrame, *clauses: Clause) -> DataFrame:
    """Return the rows that satisfy all clauses."""
    condition = all_of(*clauses)
    return df if condition is None else df.where(condition)


def is_in(column: str, values: Collection | None) -> Clause:
    """Match rows where the column equals any of the values."""
    return F.col(column).isin(list(values)) if values else None


def is_in_ignore_case(column: str, values: Collection[str] | None) -> Clause:
    """Match rows where the column equals any of the keywords. As for all keywords, case folding is ASCII-only."""
    return (
        F.col(column).rlike(rf"(?i)^(?:{'|'.join(map(re.escape, values))})\z")
        if values
        else None
    )


def contains_any(column: str, values: Collection | None) -> Clause:
    """Match rows where the array column contains any of the values."""
    return F.arrays_overlap(column, F.lit(list(values))) if values else None


def contains_text(
    columns: Collection[str], text: str | None, *, ascii_only: bool = False
) -> Clause:
    """Match rows where any column contains the text, ignoring case. ``ascii_only`` limits case folding to ASCII."""
    if not text:
        return None
    if ascii_only:
        return any_of(
            *(F.col(column).rlike(f"(?i){re.escape(text)}") for column in columns)
        )
    return any_of(*(F.lower(column).contains(text.lower()) for column in columns))


def in_period(
    column: str, start: datetime | int | None = None, end: datetime | int | None = None
) -> Clause:
    """Match timestamps from ``start`` (inclusive) to ``end`` (exclusive), each a datetime or epoch milliseconds."""
    return all_of(
        None if start is None else F.expr(f"{column} >= {moment(start)}"),
        None if end is None else F.expr(f"{column} < {moment(end)}"),
    )


def in_date_range(
    column: str, start_date: date | None = None, end_date: date | None = None
) -> Clause:
    """Match timestamps whose UTC date is between ``start_date`` and ``end_date``, inclusive."""
    start = start_date and datetime.combine(start_date, time.min)
    end = end_date and datetime.combine(end_date + timedelta(days=1), time.min)
    return in_period(column, start, end)
