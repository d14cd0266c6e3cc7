"""Sync jobs. Each job resumes from the warehouse's audit rows, so it can be launched at any time."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from trackmill.entities.tables import ISSUES, SYNC_RUNS, SYNC_STATE
from trackmill.operators.grouping import union_all
from trackmill.session import run_concurrently
from trackmill.sources.landing import Landing, poll_numbers
from trackmill.storage.scratch import checkpoint
from trackmill.storage.table import Table
from trackmill.storage.warehouse import Warehouse
from trackmill.sync import bookkeeping
from trackmill.sync.lists import LIST_ENTITIES
from trackmill.sync.options import Mode, SyncOptions
from trackmill.sync.passes import ParsedDocumentCache, SyncPass
from trackmill.sync.teams import eligible_teams, get_team_by_key

log = logging.getLogger(__name__)

# Tables that can be seeded from a previous warehouse, mapped to their landing table names.
SEED_SOURCES = {
    ISSUES: "stored_issues",
    SYNC_STATE: "sync_state",
    SYNC_RUNS: "sync_runs",
}


def open_warehouse(
    landing: Landing,
    root: str | None,
    seed_tables: Sequence[Table] = tuple(SEED_SOURCES),
) -> Warehouse:
    """Open the warehouse at ``root``, seeding any missing ``seed_tables`` that exist in the landing zone."""
    warehouse = Warehouse(landing.spark, root)

    def seed_table(table: Table) -> None:
        warehouse.append(table, landing.table(SEED_SOURCES[table]))

    missing_tables = [
        table
        for table in seed_tables
        if not warehouse.holds(table) and landing.has(SEED_SOURCES[table])
    ]
    if missing_tables:
        with warehouse.new_pass():
            run_concurrently(
                landing.spark,
                {
                    table: lambda table=table: seed_table(table)
                    for table in missing_tables
                },
            )
    return warehouse


@dataclass(frozen=True)
class SyncResult:
    """The audit rows written by a job."""

    audit: DataFrame

    def summaries(self) -> DataFrame:
        """Return one row per poll, with its failed scopes and exit code."""
        return bookkeeping.poll_summaries(self.audit)

    def exit_code(self) -> int:
        """Return 0 if no scope failed, otherwise 2. Rejected issues alone do not fail a scope."""
        no_failures = self.audit.where("status = 'FAILED'").isEmpty()
        return bookkeeping.EXIT_CLEAN if no_failures else bookkeeping.EXIT_SCOPES_FAILED


@dataclass(frozen=True)
class Sync:
    """Jobs that sync data from the landing zone into a warehouse."""

    landing: Landing
    warehouse: Warehouse
    options: SyncOptions
    documents: ParsedDocumentCache | None = None

    @contextmanager
    def parsing_once(self) -> Iterator["Sync"]:
        """Yield a ``Sync`` that caches parsed documents across jobs on the same polls, such as a run and its backfill.

        The cache lasts until the context exits, so data that lands for a cached poll in the meantime is not read.
        """
        with ParsedDocumentCache(self.landing.spark) as cache:
            yield replace(self, documents=cache)

    def everything(self, polls: Sequence[int] | None = None) -> SyncResult:
        """Run the scheduled sync: site-wide lists, then the boards, sprints and issues of every eligible team."""
        polls = self.landing.polls("issue_docs") if polls is None else polls
        return self._run(self.passes(bookkeeping.ALL_ENTITIES, polls))

    def dimensions(self) -> SyncResult:
        """Sync only the site-wide dimension lists. Within a poll, lists after the first failure are skipped."""
        return self._run(self.passes(LIST_ENTITIES, self.landing.polls("site_pages")))

    def boards(self) -> SyncResult:
        """Sync only the teams' boards."""
        return self._run(self.passes(["BOARDS"], self.landing.polls("board_listings")))

    def sprints(self) -> SyncResult:
        """Sync the teams' boards and the sprints of their Scrum boards."""
        return self._run(
            self.passes(["BOARDS", "SPRINTS"], self.landing.polls("board_listings"))
        )

    def issues(self, polls: Sequence[int] | None = None) -> SyncResult:
        """Sync the teams' issues and related entities for the given polls (default: all landed polls)."""
        return self._run(
            self.passes(
                ["ISSUES"], self.landing.polls("issue_docs") if polls is None else polls
            )
        )

    def team_issues(self, team_key: str) -> SyncResult:
        """Sync one team's issues regardless of eligibility. Raise ``UnknownTeamError`` for an unknown key."""
        team = get_team_by_key(self.landing.table("teams"), team_key)
        return self._run(
            self.passes(["ISSUES"], self.landing.polls("issue_docs"), team)
        )

    def passes(
        self,
        entity_types: Sequence[str],
        polls: Sequence[int],
        teams: DataFrame | None = None,
    ) -> Iterator[SyncPass]:
        """Yield the pending passes for ``polls`` and ``teams`` (default: eligible teams). They must run in order."""
        landing, options = self.landing, self.options
        if teams is None:
            teams = eligible_teams(
                landing.table("teams"), options.as_of, options.team_keys
            )
        scopes = bookkeeping.build_scopes(teams, entity_types, polls)
        if options.mode is not Mode.BACKFILL:
            scopes = bookkeeping.filter_unfinished_scopes(
                scopes, self.warehouse.read(SYNC_RUNS)
            )
        scopes = checkpoint(scopes)
        pending_polls = poll_numbers(scopes)
        for start in range(0, len(pending_polls), options.polls_per_pass):
            poll_batch = pending_polls[start : start + options.polls_per_pass]
            log.info("syncing %s for polls %s", ", ".join(entity_types), poll_batch)
            yield SyncPass(
                landing, self.warehouse, options, scopes, entity_types, poll_batch
            )

    def _run(self, passes: Iterator[SyncPass]) -> SyncResult:
        audit_dfs = [self.warehouse.read(SYNC_RUNS).limit(0)]
        for sync_pass in passes:
            sync_pass.begin()
            with self.warehouse.new_pass():
                sync_pass.load_entities(self.documents)
                audit_dfs.append(sync_pass.finish())
        return SyncResult(union_all(audit_dfs))
