"""Validation of issue documents. An invalid document fails its team's sync for that poll."""

from pyspark.sql import DataFrame

from trackmill.functions.times import instant
from trackmill.operators.grouping import summarize
from trackmill.operators.joins import join_skewed
from trackmill.sources.batch import PAGE_JOIN_KEYS
from trackmill.sources.documents import FETCH_ORDER
from trackmill.sources.pages import HISTORY_LIST, PAGED_LISTS

# Columns that ``validate_copies`` requires on the issue copies.
FAULT_COLUMNS = tuple(
    column
    for paged_list in PAGED_LISTS
    for column in (paged_list.column, paged_list.total)
)

_HAS_UNDATED_CHANGE_SQL = f"exists(histories, past -> array_size(past.items) > 0 AND {instant('past.created')} IS NULL)"


def with_undated_flag(df: DataFrame) -> DataFrame:
    """Add ``undated`` to issue copies or pages: true if any change has a missing or unparseable timestamp."""
    return (
        df
        if "undated" in df.columns
        else df.selectExpr("*", f"{_HAS_UNDATED_CHANGE_SQL} AS undated")
    )


def with_list_flags(copies: DataFrame) -> DataFrame:
    """Add the truncation and ``undated`` flags used in validation. Persisting them avoids rescanning the arrays."""
    flags = (
        f"{paged_list.truncated} AS {paged_list.cut}"
        for paged_list in PAGED_LISTS
        if paged_list.cut not in copies.columns
    )
    return with_undated_flag(copies).selectExpr("*", *flags)


def validate_copies(copies: DataFrame, pages: DataFrame) -> DataFrame:
    """Return one narrow row per issue copy, with its first validation error in ``fault`` (null if valid).

    A valid copy has a SOUND verdict, readable pages for every truncated list, and a timestamp on every
    change. Incomplete child records, such as comments and worklogs, are not errors; they are dropped individually.
    """
    headers = (
        with_list_flags(copies)
        .selectExpr(
            *FETCH_ORDER,
            "issue_id",
            "issue_key",
            "given_key",
            "updated_at",
            "verdict",
            "undated AS embeds_undated",
            *(paged_list.cut for paged_list in PAGED_LISTS),
        )
        .distinct()
    )
    page_checks = summarize(
        with_undated_flag(pages),
        PAGE_JOIN_KEYS,
        f"bool_or(undated) FILTER (WHERE resource = '{HISTORY_LIST.resource}') AS pages_undated",
        *(
            f"bool_and(readable) FILTER (WHERE resource = '{paged_list.resource}') AS {paged_list.column}_readable"
            for paged_list in PAGED_LISTS
        ),
    )
    missing_sql = " OR ".join(
        f"({paged_list.cut} AND {paged_list.column}_readable IS NULL)"
        for paged_list in PAGED_LISTS
    )
    unreadable_sql = " OR ".join(
        f"({paged_list.cut} AND NOT {paged_list.column}_readable)"
        for paged_list in PAGED_LISTS
    )
    return join_skewed(headers, page_checks, PAGE_JOIN_KEYS, "left").selectExpr(
        *FETCH_ORDER,
        "issue_id",
        "issue_key",
        "given_key",
        "updated_at",
        "verdict = 'SOUND' AS is_sound",
        f"""CASE WHEN verdict != 'SOUND' THEN verdict
                 WHEN {missing_sql} THEN 'MISSING_PAGES'
                 WHEN {unreadable_sql} THEN 'BAD_PAGE'
                 WHEN IF(histories_cut, pages_undated, embeds_undated) THEN 'BAD_HISTORY_TIME' END AS fault""",
    )


def summarize_scope_faults(validation_results: DataFrame) -> DataFrame:
    """Aggregate ``validate_copies`` output by poll and team into a status, counts and the first error."""
    return summarize(
        validation_results,
        ["poll_no", "team_key"],
        "IF(count(fault) > 0, 'FAILED', 'OK') AS status",
        "count(*) AS copies",
        "count(fault) AS faulty_copies",
        "min(fetch_id) FILTER (WHERE fault IS NOT NULL) AS first_fetch_id",
        "min_by(fault, fetch_id) FILTER (WHERE fault IS NOT NULL) AS first_fault",
    )
