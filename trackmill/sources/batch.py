"""A batch of valid issue copies, parsed once, with the detail pages for their truncated child lists."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackmill.functions.text import is_in_ignore_case
from trackmill.operators.grouping import first_per_key, last_per_key, union_all
from trackmill.operators.joins import join_skewed
from trackmill.operators.ordering import with_window_measures, running_sum
from trackmill.session import run_concurrently
from trackmill.sources.documents import FETCH_ORDER, read_valid_copies
from trackmill.sources.landing import Landing
from trackmill.sources.pages import (
    HISTORY_LIST,
    PAGED_LISTS,
    PagedList,
    read_detail_pages,
)
from trackmill.storage.scratch import Staging, checkpoint_and_count

# Sort keys for entries within one copy's full list, and across all copies. Embedded entries use page 0.
LIST_ORDER = ["page_no", "page_id", "pos"]
ENTRY_ORDER = [*FETCH_ORDER, *LIST_ORDER]
_EMBEDDED_PAGE_EXPRS = ["false AS is_paged", "0 AS page_no", "0L AS page_id"]

# Truncated copies with the same join key share the same detail pages.
PAGE_JOIN_KEYS = ["issue_id", "poll_no"]


def every_copy(truncated: DataFrame) -> DataFrame:
    """Select all truncated copies for the join to detail pages."""
    return truncated


def first_copy(truncated: DataFrame) -> DataFrame:
    """Select the first truncated copy per issue and poll; sufficient when deduplication keeps the first entry."""
    return first_per_key(truncated, PAGE_JOIN_KEYS, FETCH_ORDER)


def last_copy(truncated: DataFrame) -> DataFrame:
    """Select the last truncated copy per issue and poll; sufficient when deduplication keeps the last entry."""
    return last_per_key(truncated, PAGE_JOIN_KEYS, FETCH_ORDER)


def pages_for_truncated_lists(detail_pages: DataFrame, copies: DataFrame) -> DataFrame:
    """Filter the unparsed detail pages to those for lists that are truncated in ``copies``."""
    resource_exprs = (
        f"IF({paged_list.truncated_in(copies)}, '{paged_list.resource}', NULL)"
        for paged_list in PAGED_LISTS
        if paged_list.column in copies.columns
    )
    explode_expr = (
        f"explode(array_compact(array({', '.join(resource_exprs)}))) AS resource"
    )
    list_keys = checkpoint_and_count(
        copies.selectExpr(*PAGE_JOIN_KEYS, explode_expr).distinct()
    )
    return join_skewed(
        detail_pages,
        list_keys.rows,
        [*PAGE_JOIN_KEYS, "resource"],
        "left_semi",
        at_most=list_keys.size,
    )


@dataclass(frozen=True)
class IssueBatch:
    """Valid issue copies, plus parsed detail pages if the copies include histories, comments or worklogs."""

    copies: DataFrame
    pages: DataFrame | None = None

    @classmethod
    def scan(
        cls,
        landing: Landing,
        *columns: str,
        changes_of: Sequence[str] = (),
        with_content: bool = True,
    ) -> "IssueBatch":
        """Lazily read the given columns from the landed documents. Each action parses them again.

        Histories make up most of a document. ``changes_of`` filters them to changes of the given fields
        (case-insensitive) and nulls their authors. ``with_content=False`` omits history items and comment bodies.
        """
        paged_lists = [
            paged_list for paged_list in PAGED_LISTS if paged_list.column in columns
        ]
        total_columns = [paged_list.total for paged_list in paged_lists]
        copies = read_valid_copies(
            landing.table("issue_docs"),
            [*columns, *total_columns],
            landing.fields,
            with_content=with_content,
        )
        pages = (
            read_detail_pages(
                landing.table("detail_pages"), paged_lists, with_content=with_content
            )
            if paged_lists
            else None
        )
        batch = cls(copies, pages)
        return batch._only_changes_of(changes_of) if changes_of else batch

    @classmethod
    def read(cls, landing: Landing, *columns: str, **scan_options) -> "IssueBatch":
        """Like ``scan``, but materialize the batch so it is parsed only once."""
        return cls.scan(landing, *columns, **scan_options).kept(Staging(landing.spark))

    @classmethod
    @contextmanager
    def staged(
        cls, landing: Landing, *columns: str, changes_of: Sequence[str] = ()
    ) -> Iterator["IssueBatch"]:
        """Like ``read``, but for a subset of the documents in a long-running job.

        Only the detail pages these copies need are parsed, lazily as each list is read. Staged data is deleted when
        the context exits.
        """
        with Staging(landing.spark) as staging:
            copies = staging.keep(
                cls.scan(landing, *columns, changes_of=changes_of).copies
            )
            filtered_landing = landing.replacing(
                "detail_pages",
                pages_for_truncated_lists(landing.table("detail_pages"), copies),
            )
            yield cls(
                copies,
                cls.scan(filtered_landing, *columns, changes_of=changes_of).pages,
            )

    def _only_changes_of(self, fields: Sequence[str]) -> "IssueBatch":
        items_expr = f"filter(past.items, item -> {is_in_ignore_case('item.field', *fields)}) AS items"
        pruned_expr = f"transform(histories, past -> struct(past.id, past.created, string(NULL) AS author, {items_expr}))"
        histories = F.expr(f"filter({pruned_expr}, past -> array_size(past.items) > 0)")
        # Null the total for complete lists so that filtering does not make them appear truncated.
        total = F.expr(f"IF({HISTORY_LIST.truncated}, {HISTORY_LIST.total}, NULL)")
        return IssueBatch(
            self.copies.withColumns(
                {"histories": histories, HISTORY_LIST.total: total}
            ),
            self.pages.withColumn("histories", histories),
        )

    def kept(self, staging: Staging) -> "IssueBatch":
        """Return this batch eagerly materialized through ``staging``."""
        if self.pages is None:
            return IssueBatch(staging.keep(self.copies))
        jobs = {
            "copies": lambda: staging.keep(self.copies),
            "pages": lambda: staging.keep(self.pages),
        }
        return IssueBatch(**run_concurrently(self.copies.sparkSession, jobs))

    def with_copies(self, copies: DataFrame) -> "IssueBatch":
        """Return a batch with the given copies, usually a subset, and the same detail pages."""
        return replace(self, copies=copies)

    def only_members(self, paged_list: PagedList, *fields: str) -> "IssueBatch":
        """Prune a child list's structs to the given fields so that no others are read."""
        pruned_columns = {
            paged_list.column: F.arrays_zip(
                *(F.col(f"{paged_list.column}.{name}").alias(name) for name in fields)
            )
        }
        return IssueBatch(
            self.copies.withColumns(pruned_columns),
            self.pages.withColumns(pruned_columns),
        )

    def latest(self, *columns: str) -> DataFrame:
        """Return one row per issue, with the given columns from its last copy in fetch order."""
        return last_per_key(self.copies, ["issue_id"], FETCH_ORDER, columns)

    def entries(self, column: str) -> DataFrame:
        """Explode a list that is never truncated into one row per ``entry``, with its ``pos``."""
        return self.copies.selectExpr(
            "issue_id",
            *FETCH_ORDER,
            *_EMBEDDED_PAGE_EXPRS,
            f"posexplode({column}) AS (pos, entry)",
        )

    def pages_of(self, paged_list: PagedList) -> DataFrame:
        """Return the detail pages for one child list, with its column renamed to ``entries``."""
        pages = self.pages.where(
            f"resource = '{paged_list.resource}'"
        ).withColumnRenamed(paged_list.column, "entries")
        return pages.drop(
            "resource", "readable", *(other.column for other in PAGED_LISTS)
        )

    def full_list(
        self,
        paged_list: PagedList,
        select_copies: Callable[[DataFrame], DataFrame],
        carry: Sequence[str] = (),
    ) -> DataFrame:
        """Explode each copy's full list into one row per ``entry``, using detail pages if it is truncated.

        Pages replace a truncated list; they do not extend it. ``select_copies`` chooses which truncated copies
        are joined to their shared pages, which limits join fan-out on long lists.
        """
        copy_columns = ["issue_id", *FETCH_ORDER, *carry]
        is_truncated = paged_list.truncated_in(self.copies)
        embedded = self.copies.where(f"NOT {is_truncated}").selectExpr(
            *copy_columns, *_EMBEDDED_PAGE_EXPRS, f"{paged_list.column} AS entries"
        )
        truncated = select_copies(
            self.copies.where(is_truncated).selectExpr(*copy_columns)
        )
        # The left side of a left join is never broadcast, so the pages and their many entries stay distributed
        # across tasks. With every_copy, either side may be the large one, which requires an inner join.
        join_type = "inner" if select_copies is every_copy else "left"
        joined_pages = join_skewed(
            self.pages_of(paged_list), truncated, PAGE_JOIN_KEYS, join_type
        ).selectExpr(
            "* EXCEPT (entries)",
            "true AS is_paged",
            "IF(fetch_id IS NULL, NULL, entries) AS entries",
        )
        return union_all([embedded, joined_pages]).selectExpr(
            "* EXCEPT (entries)", "posexplode(entries) AS (pos, entry)"
        )

    def numbered_lists(
        self,
        paged_lists: Sequence[PagedList],
        select_copies: Callable[[DataFrame], DataFrame],
    ) -> dict[PagedList, DataFrame]:
        """Return ``full_list`` for each of ``paged_lists``, with a zero-based ``entry_pos`` across its pages."""
        size_cases = " ".join(
            f"WHEN '{paged_list.resource}' THEN array_size({paged_list.column})"
            for paged_list in paged_lists
        )
        page_lengths = self.pages.selectExpr(
            *PAGE_JOIN_KEYS,
            "resource",
            "page_no",
            "page_id",
            f"coalesce(CASE resource {size_cases} END, 0) AS length",
        )
        end_offsets = with_window_measures(
            page_lengths.distinct(),
            [*PAGE_JOIN_KEYS, "resource"],
            ["page_no", "page_id"],
            end=running_sum("length"),
        )
        batch_with_offsets = replace(
            self,
            pages=self.pages.join(
                end_offsets.selectExpr("page_id", "end - length AS start"), "page_id"
            ),
        )
        return {
            paged_list: batch_with_offsets.full_list(
                paged_list, select_copies
            ).selectExpr(
                "* EXCEPT (start)", "int(coalesce(start, 0) + pos) AS entry_pos"
            )
            for paged_list in paged_lists
        }
