"""A sync pass processes one batch of polls, from reading the landed responses to writing the audit rows."""

from collections.abc import Sequence
from contextlib import nullcontext
from datetime import UTC, datetime
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from trackmill.entities import tables
from trackmill.entities.dimensions import (
    DIMENSION_STEPS,
    DIMENSIONS,
    Dimension,
    validate_unique_keys,
)
from trackmill.entities.directory import get_listed_sprint_ids
from trackmill.operators.grouping import union_all
from trackmill.operators.joins import join_skewed
from trackmill.operators.periods import get_first_seen_polls, build_validity_periods
from trackmill.session import run_concurrently
from trackmill.sources.batch import IssueBatch, pages_for_truncated_lists
from trackmill.sources.documents import ALL_COLUMNS, read_copies
from trackmill.sources.landing import Landing
from trackmill.sources.pages import PAGED_LISTS, read_detail_pages
from trackmill.storage.scratch import (
    CountedRows,
    Staging,
    checkpoint,
    checkpoint_and_count,
)
from trackmill.storage.table import Table
from trackmill.storage.warehouse import Warehouse
from trackmill.sync import boards, bookkeeping, lists, loading
from trackmill.sync.faults import validate_copies, with_list_flags, with_undated_flag
from trackmill.sync.loading import BY_POLL, MergeTask, WrittenRows
from trackmill.sync.options import SyncOptions
from trackmill.sync.screening import screen
from trackmill.sync.teams import with_watermarks

_SCOPE_KEYS = ["poll_no", "team_key"]


class _ScreenedIssues(NamedTuple):
    accepted: IssueBatch
    refused: DataFrame
    stored: DataFrame


class _ParseResult(NamedTuple):
    scopes: CountedRows
    copies: DataFrame
    pages: DataFrame
    checked: CountedRows


class ParsedDocumentCache(Staging):
    """Staging area that caches parsed documents for reuse by passes over the same scopes and landing zone."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark)
        self._by_polls: dict[tuple[int, ...], _ParseResult] = {}

    def remember(self, polls: Sequence[int], parsed: _ParseResult) -> None:
        self._by_polls[tuple(polls)] = parsed

    def find(self, polls: Sequence[int], scopes: CountedRows) -> _ParseResult | None:
        """Return the cached result for exactly these polls and scopes, or ``None`` on a cache miss."""
        parsed = self._by_polls.get(tuple(polls))
        if parsed is None or parsed.scopes.size != scopes.size:
            return None
        return (
            parsed
            if scopes.rows.join(parsed.scopes.rows, _SCOPE_KEYS, "left_anti").isEmpty()
            else None
        )


class SyncPass:
    """Syncs the ``scopes`` for the given entity types and polls.

    Call ``begin`` first, then ``load_entities`` and ``finish`` within a single warehouse pass.
    """

    def __init__(
        self,
        landing: Landing,
        warehouse: Warehouse,
        options: SyncOptions,
        scopes: DataFrame,
        entity_types: Sequence[str],
        polls: Sequence[int],
    ):
        self._landing = landing
        self._warehouse = warehouse
        self._options = options
        self._entity_types = entity_types
        self._polls = polls
        self._in_pass = f"poll_no IN ({', '.join(map(str, polls))})"
        self._scopes = scopes.where(self._in_pass)
        self._runs: DataFrame | None = None
        self._outcomes: list[DataFrame] = []
        self._written: WrittenRows = {}

    def _landed(self, name: str) -> DataFrame:
        return self._landing.table(name).where(self._in_pass)

    @property
    def _only_lists(self) -> bool:
        return set(self._entity_types) == set(lists.LIST_ENTITIES)

    @cached_property
    def _list_outcomes(self) -> DataFrame:
        # A lists-only sync stops at a poll's first failure; in a full run, scopes fail independently.
        pages = self._landed("site_pages")
        return checkpoint(
            lists.list_outcomes(pages, self._scopes, stop_at_failure=self._only_lists)
        )

    def begin(self) -> None:
        """Publish a RUNNING audit row for each scope. If the pass crashes, only these rows are persisted."""
        warehouse, scopes = self._warehouse, self._scopes
        if self._only_lists:
            scopes = scopes.join(
                self._list_outcomes, ["poll_no", "entity_type"], "left_semi"
            )
        previous_runs = warehouse.versions(tables.SYNC_RUNS)
        runs = bookkeeping.started_runs(
            scopes, self._polls, self._options, datetime.now(UTC), previous_runs
        )
        with warehouse.new_pass():
            self._runs = warehouse.append(tables.SYNC_RUNS, runs)

    def load_entities(self, documents: ParsedDocumentCache | None = None) -> None:
        """Validate all scopes and merge data from the successful ones. Passes may share a ``documents`` cache."""
        spark = self._landing.spark
        with (
            nullcontext(documents) if documents else ParsedDocumentCache(spark)
        ) as cache:
            tasks = {
                "ISSUE_TYPES": lambda: self._outcomes.append(self._list_outcomes),
                "BOARDS": self._load_boards_and_sprints,
                "ISSUES": lambda: self._screen_issues(cache),
            }
            results = run_concurrently(
                spark,
                {
                    name: task
                    for name, task in tasks.items()
                    if name in self._entity_types
                },
            )
            issues = results.get("ISSUES")
            has_lists = "ISSUE_TYPES" in results
            merges = (
                self._issue_merges(issues, sprints=results.get("BOARDS"))
                if issues
                else []
            )
            if issues or has_lists:
                merges += [
                    self._dimension_merge(dimension, issues, has_lists)
                    for dimension in DIMENSIONS
                ]
            self._written |= loading.run_merges(self._warehouse, merges)

    def _load_boards_and_sprints(self) -> DataFrame | None:
        """Merge boards. If the pass includes sprints, merge them and return all stored ones with their first poll."""
        warehouse = self._warehouse
        existing_boards = warehouse.read(tables.BOARDS)
        existing_sprints = warehouse.read(tables.SPRINTS)
        board_fetch = boards.fetch_boards(self._landed("board_listings"), self._scopes)
        self._outcomes.append(board_fetch.outcomes)
        merged_boards = warehouse.merge(
            tables.BOARDS, boards.board_rows(board_fetch), steps=BY_POLL
        )
        self._written[tables.BOARDS] = merged_boards
        if "SPRINTS" not in self._entity_types:
            return None

        board_periods = build_validity_periods(
            existing_boards,
            merged_boards,
            "board_id",
            ["team_id", "board_type", "is_deleted"],
        )
        sprint_fetch = boards.fetch_sprints(
            self._landed("sprint_pages"), self._scopes, board_fetch, board_periods
        )
        self._outcomes.append(sprint_fetch.outcomes)
        merged_sprints = warehouse.merge(
            tables.SPRINTS, boards.sprint_rows(sprint_fetch), steps=BY_POLL
        )
        self._written[tables.SPRINTS] = merged_sprints
        return get_first_seen_polls(existing_sprints, merged_sprints, "sprint_id")

    def _parse(
        self, scopes: CountedRows, cache: ParsedDocumentCache
    ) -> tuple[_ParseResult, DataFrame]:
        """Parse only the documents in ``scopes``, unless cached. Return them with the stored issues they reference."""
        warehouse = self._warehouse
        if parsed := cache.find(self._polls, scopes):
            return parsed, loading.read_referenced_issues(warehouse, parsed.copies).rows
        docs = join_skewed(
            self._landed("issue_docs"),
            scopes.rows,
            _SCOPE_KEYS,
            "left_semi",
            at_most=scopes.size,
        )
        copies = cache.keep(
            with_list_flags(
                read_copies(docs, ALL_COLUMNS, self._landing.fields).drop("doc")
            )
        )

        def validate_documents() -> _ParseResult:
            detail_pages = cache.keep(
                with_undated_flag(
                    read_detail_pages(
                        pages_for_truncated_lists(self._landed("detail_pages"), copies),
                        PAGED_LISTS,
                    )
                )
            )
            return _ParseResult(
                scopes,
                copies,
                detail_pages,
                checkpoint_and_count(validate_copies(copies, detail_pages)),
            )

        tasks = {
            "checks": validate_documents,
            "stored": lambda: loading.read_referenced_issues(warehouse, copies).rows,
        }
        parsed, stored_issues = run_concurrently(warehouse.spark, tasks).values()
        cache.remember(self._polls, parsed)
        return parsed, stored_issues

    def _screen_issues(self, cache: ParsedDocumentCache) -> _ScreenedIssues:
        """Determine which of the scopes' documents to load and which to quarantine."""
        scopes = self._scopes.where("entity_type = 'ISSUES'")
        watermarked_scopes = checkpoint_and_count(
            with_watermarks(scopes, self._warehouse.read(tables.SYNC_STATE))
        )
        (_, copies, pages, validation_results), stored_issues = self._parse(
            watermarked_scopes, cache
        )
        screening = screen(
            validation_results,
            watermarked_scopes.rows,
            stored_issues,
            self._polls,
            self._options,
        )
        self._outcomes.append(screening.outcomes.rows)
        accepted = IssueBatch(
            screening.accepted(copies.where("verdict = 'SOUND'")), pages
        )
        return _ScreenedIssues(
            accepted, screening.refused(validation_results.rows), stored_issues
        )

    def _issue_merges(
        self, issues: _ScreenedIssues, sprints: DataFrame | None
    ) -> list[MergeTask]:
        """Build the issue merge tasks. Intervals cover the stored ``sprints``, or all listed sprints if ``None``."""
        warehouse = self._warehouse
        batch = issues.accepted
        if sprints is None:
            sprints = get_listed_sprint_ids(self._landing.table("sprint_pages"))
        return [
            loading.build_issue_merge(
                warehouse, batch, self._landing.table("teams"), issues.stored
            ),
            *loading.build_child_merges(warehouse, batch, sprints, BY_POLL, self._runs),
            *loading.build_derived_dimension_merges(warehouse, batch),
            loading.build_table_merge(
                warehouse, tables.QUARANTINE, lambda: self._with_text(issues.refused)
            ),
        ]

    def _with_text(self, quarantined: DataFrame) -> DataFrame:
        checkpointed = checkpoint_and_count(quarantined)
        return join_skewed(
            self._landed("issue_docs"),
            checkpointed.rows,
            ["fetch_id"],
            at_most=checkpointed.size,
        ).distinct()

    def _dimension_merge(
        self, dimension: Dimension, issues: _ScreenedIssues | None, has_lists: bool
    ) -> MergeTask:
        def build_entries() -> DataFrame:
            sources = [dimension.embedded(issues.accepted)] if issues else []
            if has_lists:
                sources.append(
                    lists.accepted_entries(
                        dimension, self._landed("site_pages"), self._list_outcomes
                    )
                )
            return union_all(sources)

        return loading.build_table_merge(
            self._warehouse, dimension.table, build_entries, DIMENSION_STEPS
        )

    def _near_new_keys(self, table: Table) -> DataFrame:
        """Return the dimension rows whose surrogate keys could collide with those created in this pass."""
        new_keys = self._written[table].where("action = 'created'").select("ref")
        return self._warehouse.versions(table, near=new_keys)

    def finish(self) -> DataFrame:
        """Validate surrogate keys, write the final audit rows and the teams' sync state, and return the audit rows."""
        warehouse = self._warehouse
        counts = bookkeeping.change_counts(self._written)
        runs = bookkeeping.finished_runs(
            self._runs, self._outcomes, counts, datetime.now(UTC)
        )
        tasks = {"audit": lambda: warehouse.append(tables.SYNC_RUNS, runs)}
        if dimensions := [
            table for table in tables.DIMENSION_TABLES if table in self._written
        ]:
            tasks["keys"] = lambda: validate_unique_keys(
                {table: self._near_new_keys(table) for table in dimensions}
            )
        audit = run_concurrently(warehouse.spark, tasks)["audit"]
        if "ISSUES" in self._entity_types:
            warehouse.patch(
                tables.SYNC_STATE, bookkeeping.build_state_updates(audit), create=True
            )
        return audit.selectExpr(*tables.SYNC_RUNS.columns)
