"""Validation of the site-wide dimension lists: issue types, statuses and priorities."""

from pyspark.sql import DataFrame

from trackmill.entities.dimensions import DIMENSIONS, Dimension
from trackmill.operators.grouping import summarize, union_all

LIST_ENTITIES = tuple(dimension.entity_type for dimension in DIMENSIONS)


def page_error_sql(entry_id_sql: str) -> str:
    """Build SQL for a requested page's error message (null if valid). ``entry_id_sql`` gives the ID of an ``entry``."""
    return f"""CASE WHEN readable IS NULL THEN 'no page landed'
                    WHEN NOT readable THEN concat('page ', page_id, ' is unreadable')
                    WHEN exists(entries, entry -> {entry_id_sql} IS NULL)
                        THEN concat('page ', page_id, ' has an entry without id') END"""


def list_outcomes(
    site_pages: DataFrame, scopes: DataFrame, *, stop_at_failure: bool
) -> DataFrame:
    """Return each list scope's ``fetched`` count, with an ``error_message`` if its pages are missing or invalid.

    With ``stop_at_failure``, lists after the first failure in a poll are skipped and produce no row.
    """
    distinct_pages = site_pages.dropDuplicates(["page_id"])
    pages = union_all(
        dimension.pages(distinct_pages).selectExpr(
            "poll_no",
            f"'{dimension.entity_type}' AS entity_type",
            "page_id",
            "readable",
            "entries.id AS entries",
        )
        for dimension in DIMENSIONS
    )
    outcomes = summarize(
        scopes.where("team_id IS NULL").join(pages, ["poll_no", "entity_type"], "left"),
        ["poll_no", "entity_type"],
        "sum(array_size(entries)) AS fetched",
        f"min({page_error_sql('entry')}) AS error_message",
    )
    if not stop_at_failure:
        return outcomes
    preceding_window = f"""PARTITION BY poll_no ORDER BY array_position(array{LIST_ENTITIES}, entity_type)
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"""
    flagged_outcomes = outcomes.selectExpr(
        "*", f"count(error_message) OVER ({preceding_window}) > 0 AS stopped"
    )
    return flagged_outcomes.where("NOT stopped").drop("stopped")


def accepted_entries(
    dimension: Dimension, site_pages: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Return the dimension's entries from the polls in which its list passed validation."""
    successful_scopes = outcomes.where(
        f"entity_type = '{dimension.entity_type}' AND error_message IS NULL"
    )
    return dimension.listed(
        dimension.pages(site_pages.join(successful_scopes, "poll_no", "left_semi"))
    )
