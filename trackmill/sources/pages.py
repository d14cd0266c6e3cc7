"""Parse paginated responses: searches, issue child lists, board sprints, site-wide lists and worklog feeds.

A page is *readable* if its body is valid JSON of the expected type and is not an error response. An
unreadable page has no entries. Pagination flags are ignored: every landed page is processed.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from trackmill.functions.text import parse_digits
from trackmill.functions.times import from_epoch_millis, instant
from trackmill.sources import shapes

PAGE_ORDER = ["poll_no", "page_no", "page_id", "pos"]

# Well above the tracker's page size for search results.
_FETCH_IDS_PER_PAGE = 1_000_000
_MAX_SEARCH_PAGE_ID = 2**63 // _FETCH_IDS_PER_PAGE - 1


@dataclass(frozen=True)
class PagedList:
    """A child list that may be truncated in an issue document, in which case it is refetched in pages."""

    column: str
    resource: str
    page_key: str
    entry_shape: str

    @property
    def total(self) -> str:
        """Name of the column holding the list length reported by the tracker."""
        return f"{self.column}_total"

    @property
    def truncated(self) -> str:
        """SQL predicate that is true when a copy embeds fewer entries than its reported total."""
        return f"coalesce({self.total} > coalesce(array_size({self.column}), 0), false)"

    @property
    def cut(self) -> str:
        """Name of the optional precomputed ``truncated`` column, which avoids reading the whole list."""
        return f"{self.column}_cut"

    def truncated_in(self, copies: DataFrame) -> str:
        """Return the SQL truncation predicate, using the precomputed column if ``copies`` has it."""
        return self.cut if self.cut in copies.columns else self.truncated

    def member(self, entry: str, key: str) -> str:
        """Return SQL that extracts a string field from an entry, whether it is a struct or a JSON string."""
        return (
            f"get_json_object({entry}, '$.{key}')"
            if self.entry_shape == shapes.RAW_JSON
            else f"{entry}.{key}"
        )


HISTORY_LIST = PagedList("histories", "changelog", "values", shapes.HISTORY)
COMMENT_LIST = PagedList("comments", "comment", "comments", shapes.COMMENT)
WORKLOG_LIST = PagedList("worklogs", "worklog", "worklogs", shapes.RAW_JSON)
PAGED_LISTS = (HISTORY_LIST, COMMENT_LIST, WORKLOG_LIST)

_READABLE_SQL = "(parsed IS NOT NULL AND parsed.errorMessages IS NULL)"


def read_object_pages(
    pages: DataFrame, column_specs: dict[str, tuple[str, str]]
) -> DataFrame:
    """Replace ``body`` with ``readable`` and the columns in ``column_specs``, each given as (JSON key, schema)."""
    fields_ddl = ", ".join(
        f"`{key}`: {schema}" for key, schema in column_specs.values()
    )
    return shapes.with_parsed_json(
        pages, "body", f"struct<errorMessages: string, {fields_ddl}>"
    ).selectExpr(
        "* EXCEPT (body, parsed)",
        f"{_READABLE_SQL} AS readable",
        *(
            f"IF({_READABLE_SQL}, parsed.`{key}`, NULL) AS {column}"
            for column, (key, _) in column_specs.items()
        ),
    )


def read_value_pages(pages: DataFrame, entry_schema: str) -> DataFrame:
    """Parse pages of the form {values: [...]} into ``readable`` and ``entries``."""
    return read_object_pages(pages, {"entries": ("values", f"array<{entry_schema}>")})


def read_list_pages(pages: DataFrame, entry_schema: str) -> DataFrame:
    """Parse pages whose body is a top-level JSON array into ``readable`` and ``entries``."""
    return shapes.with_parsed_json(pages, "body", f"array<{entry_schema}>").selectExpr(
        "* EXCEPT (body, parsed)", "parsed IS NOT NULL AS readable", "parsed AS entries"
    )


def explode_page_entries(pages: DataFrame) -> DataFrame:
    """Explode pages into one row per ``entry``, with its ``pos`` on the page."""
    return pages.selectExpr(
        "* EXCEPT (readable, entries)", "posexplode(entries) AS (pos, entry)"
    )


def filter_site_pages(site_pages: DataFrame, resource: str) -> DataFrame:
    """Return the landed pages for one site-wide resource."""
    return site_pages.where(f"resource = '{resource}'").drop("resource")


def read_detail_pages(
    detail_pages: DataFrame,
    paged_lists: Iterable[PagedList],
    *,
    with_content: bool = True,
) -> DataFrame:
    """Parse the detail pages for the given child lists. Each page's entries go in its resource's list column."""
    column_specs = {
        paged_list.column: (
            paged_list.page_key,
            shapes.prune_schema(
                f"array<{paged_list.entry_shape}>", with_content=with_content
            ),
        )
        for paged_list in paged_lists
    }
    resources = ", ".join(f"'{paged_list.resource}'" for paged_list in paged_lists)
    return read_object_pages(
        detail_pages.where(f"resource IN ({resources})"), column_specs
    )


def split_search_pages(search_pages: DataFrame) -> DataFrame:
    """Explode search responses, {issues: [...]}, into one row per issue document, with fetch ids in ``page_id`` order.

    An unreadable page yields one row with a null document, so its team's poll fails instead of silently losing issues.
    A page whose id or length would make fetch ids overflow or collide raises an error, regardless of ANSI mode.
    """
    pages = read_object_pages(
        search_pages, {"docs": ("issues", f"array<{shapes.RAW_JSON}>")}
    )
    fetch_id_expr = f"""IF(page_id BETWEEN -{_MAX_SEARCH_PAGE_ID} AND {_MAX_SEARCH_PAGE_ID} AND pos < {_FETCH_IDS_PER_PAGE},
        page_id * {_FETCH_IDS_PER_PAGE} + pos,
        raise_error(concat('the issues of search page ', page_id, ' cannot be numbered within a bigint')))"""
    return pages.selectExpr(
        "*", "posexplode(IF(readable, docs, array(NULL))) AS (pos, doc)"
    ).selectExpr(
        f"{fetch_id_expr} AS fetch_id", "poll_no", "team_key", "fetched_at", "doc"
    )


def sprint_entries(pages: DataFrame) -> DataFrame:
    """Extract sprints from pages parsed by ``read_value_pages``. ``sprint_id`` is null if an entry has no id."""
    return explode_page_entries(pages).selectExpr(
        "* EXCEPT (entry)",
        f"{parse_digits('entry.id')} AS sprint_id",
        "coalesce(entry.name, '') AS name",
        "entry.state AS given_state",
        "entry.goal",
        f"{instant('entry.startDate')} AS start_at",
        f"{instant('entry.endDate')} AS end_at",
        f"{instant('entry.completeDate')} AS complete_at",
    )


def feed_entries(worklog_feed: DataFrame) -> DataFrame:
    """Extract entries with a non-null worklog id from the updated and deleted worklog feeds."""
    pages = read_value_pages(
        worklog_feed.where("feed IN ('updated', 'deleted')"), shapes.FEED_ENTRY
    )
    return (
        explode_page_entries(pages)
        .where("entry.worklogId IS NOT NULL")
        .selectExpr(
            "feed",
            "entry.worklogId AS worklog_id",
            "entry.updatedTime AS epoch_millis",
            f"{from_epoch_millis('entry.updatedTime')} AS changed_at",
            "page_id",
            "pos",
        )
    )
