"""Point-in-time table state at the end of each poll, when several polls are merged in one pass.

A *period* is a row version valid from ``since_poll`` to ``until_poll``. A null bound means that the period
starts before the pass or extends beyond it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

# SQL predicates for a row with ``poll_no`` that is joined to a validity period.
ARRIVED_BY_POLL = "(since_poll IS NULL OR since_poll <= poll_no)"
VALID_AFTER_POLL = f"{ARRIVED_BY_POLL} AND (until_poll IS NULL OR until_poll > poll_no)"
VALID_BEFORE_POLL = "(since_poll IS NULL OR since_poll < poll_no) AND (until_poll IS NULL OR until_poll >= poll_no)"


def as_unbounded_periods(df: DataFrame) -> DataFrame:
    """Add null period bounds so that the rows are valid in every poll."""
    return df.selectExpr("*", "int(NULL) AS since_poll", "int(NULL) AS until_poll")


def _union_versions(
    stored: DataFrame, changes: DataFrame, columns: Sequence[str]
) -> DataFrame:
    return stored.selectExpr(*columns, "int(NULL) AS since_poll").unionByName(
        changes.selectExpr(*columns, "poll_no AS since_poll")
    )


def get_first_seen_polls(stored: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Return each key with ``since_poll``: the poll that created it, or null if it was stored before the merge."""
    return _union_versions(stored, changes.where("action = 'created'"), [key])


def build_validity_periods(
    stored: DataFrame, changes: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return each row version with its validity period. Assumes at most one version per key and poll."""
    return _union_versions(stored, changes, [key, *columns]).selectExpr(
        "*",
        f"lead(since_poll) OVER (PARTITION BY {key} ORDER BY since_poll) AS until_poll",
    )
