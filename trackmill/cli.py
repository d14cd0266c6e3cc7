"""The command line. The exit code is 0 after a clean run, 2 if some scopes failed and 1 after a crash."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import partial
from inspect import signature
from pathlib import Path

from pyspark.sql import DataFrame

from trackmill.entities.tables import ALL_TABLES
from trackmill.plans.catalog import JOBS
from trackmill.plans.publish import PUBLISHED_TABLES, publish_keyed, publish_warehouse
from trackmill.reports.marts import REPORTS, Marts
from trackmill.session import build_session
from trackmill.sources.landing import DEFAULT_FIELDS, CustomFields, Landing
from trackmill.storage.database import Database
from trackmill.storage.files import Location
from trackmill.storage.warehouse import Warehouse, copy_current_rows
from trackmill.streaming import sinks
from trackmill.streaming.inbox import Inbox
from trackmill.sync.bookkeeping import EXIT_CLEAN, EXIT_CRASHED
from trackmill.sync.jobs import Sync, SyncResult, open_warehouse
from trackmill.sync.options import Mode, SyncOptions, Trigger
from trackmill.sync.relational import KEYED, KeyedTables
from trackmill.sync.teams import UnknownTeamError, get_team_by_key, team_preview

log = logging.getLogger("trackmill")

_PREVIEW_ROWS = 200
_ORDERED_STREAMS = ("issues", "field-changes")
_STREAMS = (*_ORDERED_STREAMS, "sprint-membership", "team-activity", "worklog-feed")


def _landing(args: argparse.Namespace) -> Landing:
    fields = CustomFields(args.points_field, args.sprint_field, args.epic_field or None)
    return Landing(args.spark, args.data, fields)


def _options(args: argparse.Namespace) -> SyncOptions:
    return SyncOptions(
        mode=Mode.BACKFILL if args.backfill else Mode.INCREMENTAL,
        as_of=args.as_of,
        team_keys=args.teams and tuple(args.teams),
        default_start=args.default_start,
        polls_per_pass=args.polls_per_pass,
        trigger=Trigger.MANUAL if args.manual else Trigger.SCHEDULED,
    )


def _create_sync(args: argparse.Namespace) -> Sync:
    landing = _landing(args)
    return Sync(landing, open_warehouse(landing, args.warehouse), _options(args))


def _report_result(result: SyncResult) -> int:
    for run in result.summaries().orderBy("poll_no").collect():
        counts = f"{run.teams_total} teams, {run.issues_fetched} issues fetched, {run.scopes_partial} scopes partial"
        print(f"poll {run.poll_no}: {counts}, failed: {run.failures or 'none'}")
    return result.exit_code()


def _write_or_show(rows: DataFrame, output: str | None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        rows.show(_PREVIEW_ROWS, truncate=False)


def sync(args: argparse.Namespace) -> int:
    """Load all pending polls: the site's lists, then each eligible team's boards, sprints and issues."""
    return _report_result(_create_sync(args).everything())


def sync_dimensions(args: argparse.Namespace) -> int:
    """Load only the site's issue types, statuses and priorities."""
    return _report_result(_create_sync(args).dimensions())


def sync_issues(args: argparse.Namespace) -> int:
    """Load one team's issues, whether the team is eligible or not."""
    get_team_by_key(_landing(args).table("teams"), args.team)
    return _report_result(_create_sync(args).team_issues(args.team))


def list_teams(args: argparse.Namespace) -> None:
    """Show which teams a sync would take, and in which order."""
    teams = team_preview(
        _landing(args).table("teams"), args.as_of, include_inactive=args.all
    )
    teams.orderBy("team_key").show(teams.count(), truncate=False)


def stream(args: argparse.Namespace) -> None:
    """Load deliveries from an inbox folder as a stream, resuming from its saved progress."""
    if args.max_batch_bytes and args.name in _ORDERED_STREAMS:
        raise ValueError(
            f"the stream {args.name} needs whole polls in order, so its batches cannot be cut"
        )
    landing = _landing(args)
    warehouse = open_warehouse(landing, args.warehouse)
    sink = {
        "issues": partial(sinks.sync_issues, landing, warehouse, _options(args)),
        "field-changes": partial(sinks.append_field_changes, landing, warehouse),
        "sprint-membership": partial(sinks.upsert_sprint_intervals, landing, warehouse),
        "team-activity": partial(sinks.track_team_activity, landing, warehouse),
        "worklog-feed": partial(sinks.track_worklogs, warehouse),
    }[args.name]
    table = "worklog_feed" if args.name == "worklog-feed" else "issue_docs"
    progress = warehouse.root / "_streams" / args.name
    inbox = Inbox(
        table,
        Location(args.spark, args.inbox),
        progress,
        args.format,
        args.max_batch_bytes,
    )
    inbox.follow(sink, args.every).awaitTermination()


def _create_marts(args: argparse.Namespace) -> Marts:
    return Marts(
        Warehouse(args.spark, args.warehouse), _landing(args).table("teams"), args.as_of
    )


def report(args: argparse.Namespace) -> None:
    """Compute a report from the warehouse's tables."""
    _write_or_show(getattr(_create_marts(args), args.name)(), args.output)


def enrich(args: argparse.Namespace) -> None:
    """Fill the sprint intervals' flags and points, and when each user was first and last seen."""
    _create_marts(args).fill_derived_columns()


def _create_database(args: argparse.Namespace) -> Database:
    settings = json.loads(Path(args.connection).read_text())
    return Database(args.spark, settings.pop("url"), settings)


def assign_keys(args: argparse.Namespace) -> None:
    """Update the tables with integer keys and, given a connection, send their changes to a SQL database."""
    keyed = KeyedTables(
        Warehouse(args.spark, args.warehouse), _landing(args).table("teams")
    )
    keyed.update()
    if args.connection:
        for name, sent in publish_keyed(
            keyed, _create_database(args), args.prefix
        ).items():
            print(
                f"{name}: {sent.inserted} inserted, {sent.updated} updated, {sent.row_count} in all"
            )


def publish(args: argparse.Namespace) -> None:
    """Send the warehouse's new and changed rows to the tables of a SQL database."""
    database = _create_database(args)
    chosen = [
        table
        for table in PUBLISHED_TABLES
        if not args.tables or table.name in args.tables
    ]
    for name, sent in publish_warehouse(
        Warehouse(args.spark, args.warehouse), database, chosen, args.prefix
    ).items():
        print(f"{name}: {sent} rows sent")


def compact(args: argparse.Namespace) -> None:
    """Copy the current rows of all tables into a new warehouse, which can then take the old one's place."""
    known = (*ALL_TABLES, *KEYED.values(), *sinks.STREAM_TABLES)
    copy_current_rows(Warehouse(args.spark, args.warehouse), known, args.output)


def run(args: argparse.Namespace) -> None:
    """Run any job straight on the landed data, with its default search values and scratch tables."""
    job = JOBS[args.name]
    settings = {
        "fields": _landing(args).fields,
        "options": _options(args),
        "as_of": args.as_of,
    }
    accepted = {
        name: value
        for name, value in settings.items()
        if name in signature(job).parameters
    }
    _write_or_show(job(args.spark, args.data, **accepted), args.output)


class _Parser(argparse.ArgumentParser):
    def error(self, message: str):
        # The usual code for bad arguments is 2, which a scheduler would take for a run with failed scopes.
        self.exit(EXIT_CRASHED, f"{self.format_usage()}{self.prog}: error: {message}\n")


def _build_parser() -> argparse.ArgumentParser:
    data = _Parser(add_help=False)
    data.add_argument("--data", required=True, help="folder of the landed tables")
    data.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=datetime.now(UTC).date(),
        help="default: today",
    )
    data.add_argument("--points-field", default=DEFAULT_FIELDS.story_points)
    data.add_argument("--sprint-field", default=DEFAULT_FIELDS.sprints)
    data.add_argument(
        "--epic-field", default=DEFAULT_FIELDS.epic, help="empty if the site has none"
    )
    warehouse = _Parser(add_help=False)
    warehouse.add_argument("--warehouse", required=True, help="folder of the warehouse")
    syncing = _Parser(add_help=False, parents=[data, warehouse])
    syncing.add_argument(
        "--default-start",
        type=date.fromisoformat,
        help="for teams without a start date",
    )
    syncing.add_argument(
        "--polls-per-pass", type=int, default=SyncOptions.polls_per_pass
    )
    syncing.add_argument(
        "--manual",
        action="store_true",
        help="audit the run as MANUAL, not as SCHEDULED",
    )
    backfill = _Parser(add_help=False)
    backfill.add_argument(
        "--backfill", action="store_true", help="ignore the marks and reload all polls"
    )
    output = _Parser(add_help=False)
    output.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it, a preview is shown",
    )

    parser = _Parser(prog="trackmill", description=__doc__)
    parser.set_defaults(
        backfill=False,
        manual=False,
        teams=None,
        default_start=None,
        polls_per_pass=SyncOptions.polls_per_pass,
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        action: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = action.__name__.replace("_", "-")
        added = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__, parents=parents
        )
        added.set_defaults(action=action)
        return added

    command(sync, syncing, backfill).add_argument(
        "--team", dest="teams", action="append", help="may be repeated"
    )
    command(sync_issues, syncing, backfill).add_argument("--team", required=True)
    command(sync_dimensions, syncing)
    command(list_teams, data).add_argument(
        "--all", action="store_true", help="also show inactive teams"
    )
    streaming = command(stream, syncing)
    streaming.add_argument("name", choices=_STREAMS)
    streaming.add_argument(
        "--inbox", required=True, help="folder that receives the deliveries"
    )
    streaming.add_argument("--format", choices=("parquet", "json"), default="parquet")
    streaming.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    streaming.add_argument(
        "--max-batch-bytes", type=int, help="take a backlog in parts of about this size"
    )
    command(report, data, warehouse, output).add_argument("name", choices=REPORTS)
    command(enrich, data, warehouse)
    publishing = command(publish, warehouse)
    publishing.add_argument(
        "--connection", required=True, help="JSON file with the JDBC url and properties"
    )
    names = [table.name for table in PUBLISHED_TABLES]
    publishing.add_argument(
        "--table", dest="tables", action="append", choices=names, help="default: all"
    )
    publishing.add_argument(
        "--prefix", default="", help="schema or prefix of the database's table names"
    )
    keying = command(assign_keys, data, warehouse)
    keying.add_argument(
        "--connection", help="JSON file with the JDBC url and properties"
    )
    keying.add_argument(
        "--prefix", default="", help="schema or prefix of the database's table names"
    )
    command(compact, warehouse).add_argument(
        "--output", required=True, help="new folder for the copy"
    )
    command(run, data, output).add_argument("name", choices=sorted(JOBS), metavar="job")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.spark = build_session()
        return args.action(args) or EXIT_CLEAN
    except UnknownTeamError as error:
        log.error("%s", error)
    except Exception:
        log.exception("the job crashed; what it had not finished was not published")
    return EXIT_CRASHED
