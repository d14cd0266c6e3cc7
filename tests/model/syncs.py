"""Reference model of the sync, run sequentially by poll and team, and of the sync reports."""

from collections import Counter, defaultdict, namedtuple
from datetime import UTC, datetime
from itertools import groupby

from tests.model import entities
from tests.model.loads import EMBEDDED_DIMENSION_FIELDS, merge_issues
from tests.model.site import (
    PAGE_KEYS,
    get_nested,
    group_by_key,
    parse_timestamp,
    to_utc_midnight,
    truncate_to_minute,
    parse_bigint,
    parse_page_body,
    get_page_values,
    text_id,
    resolve_time_zone,
)

Audit = namedtuple("Audit", "poll_no team_key entity_type status fetched failed")

_UPSERT_LOADERS = {
    "comments": entities.comments,
    "worklogs": entities.worklogs,
    "attachments": entities.attachments,
}
_INSERT_ONLY_LOADERS = {
    "field_changes": entities.field_changes,
    "issue_labels": entities.issue_labels,
    "issue_components": entities.issue_components,
}
FACT_TABLES = (
    "issues",
    "sprint_intervals",
    "links",
    *_UPSERT_LOADERS,
    *_INSERT_ONLY_LOADERS,
)


def get_validation_error(snapshot):
    if snapshot.verdict != "SOUND":
        return snapshot.verdict
    page_groups = [
        snapshot.pages(resource)
        for resource in PAGE_KEYS
        if snapshot.truncated(resource)
    ]
    if not all(page_groups):
        return "MISSING_PAGES"
    if any(parse_page_body(page) is None for pages in page_groups for page in pages):
        return "BAD_PAGE"
    if any(
        get_nested(history, "items") and not parse_timestamp(history.get("created"))
        for history in snapshot.full("changelog")
    ):
        return "BAD_HISTORY_TIME"
    return None


def conflicts(copies, stored_keys, moved_keys=None):
    """Map the id of each issue with a key conflict to (claimed key, verdict, owning issue id).

    ``moved_keys`` is updated in place with the first stored issue to claim each unused key.
    """
    claims, key_conflicts, moved_keys = (
        {s.id: s.key for s in copies},
        {},
        {} if moved_keys is None else moved_keys,
    )
    stored_owners = group_by_key(sorted(stored_keys), stored_keys.get)
    current_keys = dict(stored_keys)
    for issue_id, key in claims.items():
        if issue_id not in stored_keys:
            continue
        if others := [
            owner
            for owner in stored_owners[key] or [moved_keys.setdefault(key, issue_id)]
            if owner != issue_id
        ]:
            key_conflicts[issue_id] = (key, "CLASH", others[0])
        else:
            current_keys[issue_id] = key
    owner_by_key = {
        current_keys[issue_id]: issue_id
        for issue_id in sorted(current_keys, reverse=True)
    }
    for issue_id, key in claims.items():
        if (
            issue_id not in stored_keys
            and owner_by_key.setdefault(key, issue_id) != issue_id
        ):
            key_conflicts[issue_id] = (key, "REJECTED", owner_by_key[key])
    return key_conflicts


class Warehouse:
    """In-memory tables, watermarks, audit rows and counters that sync runs update in place."""

    def __init__(self, site, teams=None, use_marks=True):
        self.site = site
        self.teams = site.eligible if teams is None else teams
        self.use_marks = use_marks
        self.tables = defaultdict(
            dict,
            issues={
                key: entities.stored_issue(row) for key, row in site.stored.items()
            },
        )
        self.pointers = defaultdict(lambda: [None, None])
        self.pointers.update(
            {
                key: [row["parent_id"], row["epic_id"]]
                for key, row in site.stored.items()
            }
        )
        self.marks = dict(site.marks)
        self.audit = []
        self.counts = Counter()
        self.accepted = []
        self.stored_after = {}
        self.bounds = {}
        self.quarantine = {}

    def put(self, table, key, values, scope, insert_only=False):
        rows = self.tables[table]
        if key not in rows or (rows[key] != values and not insert_only):
            self.counts[*scope, "updated" if key in rows else "created"] += 1
            rows[key] = values

    def record(self, poll_no, team_key, entity_type, fetched_records, rejected_count=0):
        """Append an audit row. ``fetched_records`` is None for a failed scope."""
        status = (
            "FAILED"
            if fetched_records is None
            else "PARTIAL" if rejected_count else "SUCCESS"
        )
        self.audit.append(
            Audit(
                poll_no,
                team_key,
                entity_type,
                status,
                len(fetched_records or []),
                rejected_count,
            )
        )

    def run_lists(self, poll_no, stop_at_failure=False):
        for entity_type in EMBEDDED_DIMENSION_FIELDS:
            table = entity_type.lower()
            bodies = [
                parse_page_body(page, list)
                for page in self.site.pages_of(table)
                if page["poll_no"] == poll_no
            ]
            entries = [entry for body in bodies for entry in body or []]
            if (
                not bodies
                or None in bodies
                or any(text_id(entry) is None for entry in entries)
            ):
                entries = None
            self.record(poll_no, None, entity_type, entries)
            if entries is None and stop_at_failure:
                return
            for key, entry in {
                text_id(entry): entry for entry in entries or []
            }.items():
                self.put(
                    table,
                    key,
                    entities.parse_dimension_values(entity_type, entry),
                    (poll_no, None, entity_type),
                )

    def run_boards(self, poll_no):
        """Upsert the poll's boards and return each team's board ids for the sprint step."""
        existing_boards = dict(self.tables["boards"])
        seen_ids = set()
        boards_by_team = {}
        listings = [
            row for row in self.site.board_listings if row["poll_no"] == poll_no
        ]
        for team in self.teams:
            key, pinned_id = team["team_key"], team["board_id"]
            if pinned_id is None:
                rows = [row for row in listings if row["project_key"] == key]
                rows = None if any(row["board_id"] is None for row in rows) else rows
            else:
                rows = [
                    row
                    for row in listings
                    if row["project_key"] is None and row["board_id"] == pinned_id
                ] or None
            self.record(poll_no, key, "BOARDS", rows)
            owned_ids = sorted(
                board
                for board, values in existing_boards.items()
                if values[0] == team["team_id"]
            )
            boards_by_team[key] = (
                owned_ids
                if rows is None
                else list(dict.fromkeys(row["board_id"] for row in rows))
            )
            for row in rows or []:
                if row["board_id"] not in seen_ids:
                    seen_ids.add(row["board_id"])
                    values = (
                        team["team_id"],
                        row["board_name"] or "",
                        entities.board_type(row),
                    )
                    self.put(
                        "boards", row["board_id"], values, (poll_no, key, "BOARDS")
                    )
        return boards_by_team

    def run_sprints(self, poll_no, boards_by_team):
        pages = group_by_key(
            self.site.sprint_pages, lambda page: (page["poll_no"], page["board_id"])
        )
        seen_ids = set()
        for team in self.teams:
            key = team["team_key"]
            page_groups = [
                pages[poll_no, board]
                for board in boards_by_team[key]
                if self.tables["boards"][board][2] == "SCRUM"
            ]
            team_pages = [page for board_pages in page_groups for page in board_pages]
            entries = [
                (parse_bigint(get_nested(entry, "id")), page, entry)
                for page in team_pages
                for entry in get_page_values(page)
            ]
            if (
                not all(page_groups)
                or any(parse_page_body(p) is None for p in team_pages)
                or any(e[0] is None for e in entries)
            ):
                entries = None
            self.record(poll_no, key, "SPRINTS", entries)
            for sprint_id, page, entry in entries or []:
                if sprint_id not in seen_ids:
                    seen_ids.add(sprint_id)
                    values = (
                        page["board_id"],
                        team["team_id"],
                        *entities.parse_sprint_values(entry),
                    )
                    self.put("sprints", sprint_id, values, (poll_no, key, "SPRINTS"))

    def run_issues(self, poll_no, sprints):
        stored_keys = {
            key: issue.issue_key for key, issue in self.tables["issues"].items()
        }
        snapshots_by_team = group_by_key(
            (s for s in self.site.copies if s.poll_no == poll_no), lambda s: s.team_key
        )
        fetched_by_team, moved_keys = {}, {}
        for team in self.teams:
            team_snapshots = snapshots_by_team[team["team_key"]]
            watermark = (
                truncate_to_minute(self.marks.get(team["team_id"]))
                if self.use_marks
                else None
            )
            since = self.bounds[poll_no, team["team_key"]] = (
                watermark or to_utc_midnight(team["tracking_start_date"])
            )
            snapshots = [
                s
                for s in team_snapshots
                if s.verdict == "SOUND" and (since is None or s.updated >= since)
            ]
            key_conflicts = conflicts(
                snapshots, stored_keys, pending_moves := dict(moved_keys)
            )
            errors = {
                s: key_conflicts[s.id][1:]
                for s in snapshots
                if "CLASH" in key_conflicts.get(s.id, ())[1:2]
            }
            errors |= {
                s: (get_validation_error(s), None)
                for s in team_snapshots
                if get_validation_error(s)
            }
            self.quarantine |= errors
            if not errors:
                fetched_by_team[team["team_key"]], moved_keys = snapshots, pending_moves
        batch = [s for snapshots in fetched_by_team.values() for s in snapshots]
        rejected = conflicts(batch, stored_keys)
        self.quarantine |= {s: rejected[s.id][1:] for s in batch if s.id in rejected}
        for team in self.teams:
            snapshots = fetched_by_team.get(team["team_key"])
            self.record(
                poll_no,
                team["team_key"],
                "ISSUES",
                snapshots,
                sum(s.id in rejected for s in snapshots or []),
            )
            if update_times := [
                s.updated for s in snapshots or [] if s.id not in rejected
            ]:
                self.marks[team["team_id"]] = max(update_times)
        self.load(poll_no, [s for s in batch if s.id not in rejected], sprints)

    def load(self, poll_no, copies, sprints):
        upsert_loaders = {
            "issues": lambda snapshots: {
                snapshots[0].id: entities.parse_issue(snapshots[0], self.site.team_ids)
            },
            "sprint_intervals": lambda snapshots: entities.sprint_intervals(
                snapshots, sprints
            ),
            **_UPSERT_LOADERS,
        }
        for table, loader in upsert_loaders.items():
            latest_rows = {
                key: (snapshot, values)
                for snapshot in copies
                for key, values in loader([snapshot]).items()
            }
            for key, (snapshot, values) in latest_rows.items():
                self.put(table, key, values, (poll_no, snapshot.team_key, "ISSUES"))
        for table, loader in _INSERT_ONLY_LOADERS.items():
            for snapshot in copies:
                for key, values in loader([snapshot]).items():
                    self.put(
                        table,
                        key,
                        values,
                        (poll_no, snapshot.team_key, "ISSUES"),
                        insert_only=True,
                    )

        issues = self.tables["issues"]
        self.accepted += copies
        self.stored_after[poll_no] = set(issues)
        for key, link in entities.links(
            self.accepted, lambda issue_id, s: issue_id in self.stored_after[s.poll_no]
        ).items():
            self.put(
                "links",
                key,
                link[:3],
                (poll_no, link[3].team_key, "ISSUES"),
                insert_only=True,
            )
        ids_by_key = group_by_key(
            sorted(issues), lambda issue_id: issues[issue_id].issue_key
        )
        for snapshot in copies:
            if text_id(snapshot.fields, "parent") in issues:
                self.pointers[snapshot.id][0] = text_id(snapshot.fields, "parent")
            if entities.get_epic_key(snapshot) in ids_by_key:
                self.pointers[snapshot.id][1] = ids_by_key[
                    entities.get_epic_key(snapshot)
                ][0]
        for entity_type, field in EMBEDDED_DIMENSION_FIELDS.items():
            for snapshot in reversed(copies):
                if (key := text_id(snapshot.fields, field)) is not None:
                    self.tables[entity_type.lower()][key] = (
                        entities.parse_dimension_values(
                            entity_type, snapshot.fields[field]
                        )
                    )

    def everything(self, polls=None):
        for poll_no in polls or self.site.polls:
            self.run_lists(poll_no)
            self.run_sprints(poll_no, self.run_boards(poll_no))
            self.run_issues(poll_no, self.tables["sprints"])
        return self

    def issues(self):
        for poll_no in self.site.polls:
            self.run_issues(poll_no, self.site.sprints)
        return self

    def boards_and_sprints(self):
        for poll_no in sorted({row["poll_no"] for row in self.site.board_listings}):
            self.run_sprints(poll_no, self.run_boards(poll_no))
        return self

    def decisions(self):
        statuses = {
            run[:2]: run.status for run in self.audit if run.entity_type == "ISSUES"
        }
        accepted_fetch_ids = {snapshot.fetch_id for snapshot in self.accepted}
        for snapshot in self.site.copies:
            scope = (snapshot.poll_no, snapshot.team_key)
            since = self.bounds.get(scope)
            if scope not in statuses:
                decision = "TEAM_NOT_RUN"
            elif statuses[scope] == "FAILED":
                decision = get_validation_error(snapshot) or "TEAM_FAILED"
            elif snapshot.fetch_id in accepted_fetch_ids:
                decision = "ACCEPTED"
            else:
                decision = (
                    "BEFORE_BOUND"
                    if since and snapshot.updated < since
                    else "KEY_TAKEN"
                )
            yield snapshot.fetch_id, *scope, snapshot.id, since, decision

    def quarantine_rows(self):
        for snapshot, verdict in self.quarantine.items():
            yield snapshot.fetch_id, snapshot.poll_no, snapshot.team_key, snapshot.id, snapshot.given_key, *verdict, snapshot.text

    def rows(self, table):
        return [(key, *values) for key, values in self.tables[table].items()]

    def issue_rows(self):
        last_polls = {snapshot.id: snapshot.poll_no for snapshot in self.accepted}
        return [(*row, last_polls.get(row[0])) for row in self.rows("issues")]


def sync_all(site):
    """Return the audit rows of a full sync, with ``error_message`` reduced to a not-null flag."""
    audit = Warehouse(site).everything().audit
    return [
        (*run[:4], "SCHEDULED", run.fetched, run.failed, run.status == "FAILED")
        for run in audit
    ]


def sync_audit_counters(site):
    warehouse = Warehouse(site).everything()
    for run in warehouse.audit:
        yield *run[:5], *(
            warehouse.counts[*run[:3], action] for action in ("created", "updated")
        ), 0, run.failed


def sync_run_provenance(site):
    """Yield each field change with the run that first stored it.

    ``source_run_id`` is replaced by its rank among the runs that stored a change.
    """
    warehouse, source_runs = Warehouse(site), {}
    for launch, trigger in enumerate(("MANUAL", "BACKFILL")):
        warehouse.use_marks, accepted_offset = not launch, len(warehouse.accepted)
        statuses = {
            run[:2]: run.status
            for run in warehouse.everything().audit
            if run.entity_type == "ISSUES"
        }
        for snapshot in warehouse.accepted[accepted_offset:]:
            scope = (snapshot.poll_no, snapshot.team_key)
            for key in entities.field_changes([snapshot]):
                source_runs.setdefault(key, (launch, *scope, trigger, statuses[scope]))
    runs = sorted(set(source_runs.values()))
    for key, change in warehouse.tables["field_changes"].items():
        yield *key, change.changed_at, change.to_value, *source_runs[key][
            1:
        ], runs.index(source_runs[key]) + 1


def sync_pointers(site):
    warehouse = Warehouse(site).issues()
    return [
        (key, issue.issue_key, *warehouse.pointers[key])
        for key, issue in warehouse.tables["issues"].items()
    ]


def sync_quarantine(site):
    return Warehouse(site).issues().quarantine_rows()


def sync_backfill(site):
    return Warehouse(site, use_marks=False).everything().issue_rows()


sync_stream = sync_backfill


def sync_selected_teams(site):
    teams = [
        team
        for team in site.eligible
        if team["team_key"] in ("ORVA", "DIBIQ", "PAKIQ", "LUVAX", "neviq", "NOSUCH")
    ]
    for poll_no, runs in group_by_key(
        Warehouse(site, teams).everything().audit, lambda run: run.poll_no
    ).items():
        failed_runs = sorted(
            (run for run in runs if run.status == "FAILED"),
            key=lambda run: run.team_key or "",
        )
        scope_names = ", ".join(
            f"{run.team_key or '(global)'}/{run.entity_type.lower()}"
            for run in failed_runs
        )
        partial_count = sum(run.status == "PARTIAL" for run in runs)
        fetched_count = sum(run.fetched for run in runs if run.entity_type == "ISSUES")
        yield poll_no, len(teams), len(
            failed_runs
        ), partial_count, scope_names, fetched_count, (2 if failed_runs else 0)


def sync_dimensions(site):
    warehouse = Warehouse(site)
    for poll_no in sorted({page["poll_no"] for page in site.site_pages}):
        warehouse.run_lists(poll_no, stop_at_failure=True)
    return [
        (entity_type, *row)
        for entity_type in EMBEDDED_DIMENSION_FIELDS
        for row in warehouse.rows(entity_type.lower())
    ]


def sync_boards(site):
    return Warehouse(site).boards_and_sprints().rows("boards")


def sync_sprints(site):
    return Warehouse(site).boards_and_sprints().rows("sprints")


def sync_issues_incremental(site):
    return Warehouse(site).issues().issue_rows()


def sync_dry_run(site):
    return Warehouse(site).issues().decisions()


def sync_team_issues(site):
    warehouse = Warehouse(
        site, [team for team in site.teams if team["team_key"] == "ORVA"]
    ).issues()
    row_counts = {table: len(warehouse.tables[table]) for table in FACT_TABLES}
    row_counts["users"] = len(entities.extract_users(warehouse.accepted))
    for table in ("labels", "components"):
        row_counts[table] = len(
            {child for _, child in warehouse.tables[f"issue_{table}"]}
        )
    return row_counts.items() if warehouse.teams else []


def sync_resume_after_stop(site):
    warehouse = Warehouse(site).issues()
    issues = warehouse.tables["issues"]
    issue_counts = Counter(issue.team_id for issue in issues.values())
    change_counts = Counter(
        issues[key[0]].team_id for key in warehouse.tables["field_changes"]
    )
    for key, team_id in site.team_ids.items():
        statuses = [run.status for run in warehouse.audit if run.team_key == key]
        counts = (
            issue_counts[team_id],
            change_counts[team_id],
            len(statuses),
            statuses.count("FAILED"),
        )
        yield team_id, key, warehouse.marks.get(team_id), *counts


def sync_replay_unchanged(site):
    row_counts = {
        table: len(loader(site.sound))
        for table, loader in (_UPSERT_LOADERS | _INSERT_ONLY_LOADERS).items()
    }
    row_counts["sprint_intervals"] = len(
        entities.sprint_intervals(site.sound, site.sprints)
    )
    row_counts["links"] = len(
        entities.links(site.sound, lambda issue_id, _: issue_id in site.known)
    )
    action_counts = Counter(row[-1] for row in merge_issues(site))
    first_pass = [
        (1, table, row_count, 0, row_count) for table, row_count in row_counts.items()
    ]
    first_pass.append(
        (
            1,
            "issues",
            action_counts["created"],
            action_counts["updated"],
            action_counts.total(),
        )
    )
    return first_pass + [(2, row[1], 0, 0, row[4]) for row in first_pass]


def run_counters(site):
    warehouse = Warehouse(site)
    tracked_snapshots = [s for s in site.sound if s.team_key in site.team_ids]
    for poll_no, snapshots in group_by_key(
        tracked_snapshots, lambda s: s.poll_no
    ).items():
        warehouse.load(poll_no, snapshots, site.sprints)
    for scope, fetched in Counter(
        (s.poll_no, s.team_key) for s in tracked_snapshots
    ).items():
        created, updated = (
            warehouse.counts[*scope, "ISSUES", action]
            for action in ("created", "updated")
        )
        yield *scope, fetched, created, updated, 0, created + updated


def team_listing(site):
    for team in site.teams:
        values = (
            team[c]
            for c in (
                "team_id",
                "team_key",
                "team_name",
                "board_id",
                "is_active",
                "tracking_start_date",
            )
        )
        yield *values, team in site.eligible, (
            site.eligible.index(team) + 1 if team in site.eligible else None
        )


def resolve_since(site):
    accounts = [
        body
        for page in site.pages_of("myself")
        if (body := parse_page_body(page)) is not None
    ]
    time_zone = resolve_time_zone(accounts[-1].get("timeZone") if accounts else None)
    for team in site.teams:
        start = to_utc_midnight(team["tracking_start_date"])
        for mode, watermark in (
            ("incremental", site.marks.get(team["team_id"])),
            ("backfill", None),
        ):
            since = watermark or start
            source = "MARK" if watermark else "START_DATE" if start else "NONE"
            local_since = since and f"{since.astimezone(time_zone):%Y-%m-%d %H:%M}"
            yield team["team_id"], mode, team[
                "team_key"
            ], source, since, truncate_to_minute(since), local_since


def advance_watermark(site):
    columns = (
        "last_entity_updated_at",
        "last_synced_at",
        "last_run_status",
        "last_cursor",
        "error_message",
    )
    state = {
        (row["team_id"], row["entity_type"]): (*(row[c] for c in columns), None)
        for row in site.sync_state
    }
    for team in site.eligible:
        key = (team["team_id"], "ISSUES")
        watermark, _, _, cursor, _, _ = state.get(key, [None] * 6)
        since = truncate_to_minute(watermark) or to_utc_midnight(
            team["tracking_start_date"]
        )
        update_times = [
            s.updated
            for s in site.sound
            if s.team_key == team["team_key"] and s.updated >= (since or s.updated)
        ]
        state[key] = (
            max(update_times, default=watermark),
            datetime(2026, 3, 2, 6, tzinfo=UTC),
            "SUCCESS",
            cursor,
            None,
            len(update_times),
        )
    return [(*key, *values) for key, values in state.items()]


def isolate_failed_scopes(site):
    for scope, snapshots in group_by_key(
        site.copies, lambda s: (s.poll_no, s.team_key)
    ).items():
        errors = [
            (s.fetch_id, get_validation_error(s))
            for s in snapshots
            if get_validation_error(s)
        ]
        yield *scope, "FAILED" if errors else "OK", len(snapshots), len(errors), *min(
            errors, default=(None, None)
        )


def reject_key_conflicts(site):
    stored_keys = {key: row["issue_key"] for key, row in site.stored.items()}
    return [
        (key, *conflict) for key, conflict in conflicts(site.sound, stored_keys).items()
    ]


def late_updates(site):
    latest_updated_at = {key: row["updated_at"] for key, row in site.stored.items()}
    snapshots_by_team = group_by_key(site.sound, lambda s: s.team_key)
    watermarks = {
        team["team_key"]: site.marks.get(team["team_id"]) for team in site.eligible
    }
    for snapshot in site.sound:
        if (
            snapshot.id in latest_updated_at
            and snapshot.updated <= latest_updated_at[snapshot.id]
        ):
            continue
        latest_updated_at[snapshot.id] = snapshot.updated
        if snapshot.team_key in watermarks:
            prior_times = [
                watermarks[snapshot.team_key],
                *(
                    s.updated
                    for s in snapshots_by_team[snapshot.team_key]
                    if s.poll_no < snapshot.poll_no
                ),
            ]
            watermark = truncate_to_minute(max(filter(None, prior_times), default=None))
            if watermark and snapshot.updated < watermark:
                yield snapshot.fetch_id, snapshot.poll_no, snapshot.team_key, snapshot.id, snapshot.updated, watermark


def run_summary(site):
    for launch_id, runs in group_by_key(
        site.sync_runs, lambda run: run["launch_id"]
    ).items():
        status_counts = Counter(run["status"] for run in runs)
        crashed = status_counts["RUNNING"] or any(
            run["finished_at"] is None for run in runs
        )
        start = min(run["started_at"] for run in runs)
        end = None if crashed else max(run["finished_at"] for run in runs)
        yield (
            launch_id,
            len({run["team_id"] for run in runs} - {None}),
            len(runs),
            status_counts["FAILED"],
            status_counts["PARTIAL"],
            sum(run["records_fetched"] for run in runs),
            sum(
                run[f"records_{action}"]
                for run in runs
                for action in ("created", "updated", "deleted")
            ),
            start,
            end,
            end and (end - start).total_seconds(),
            1 if crashed else 2 if status_counts["FAILED"] else 0,
        )


def sync_outages(site):
    finished_runs = sorted(
        (r for r in site.sync_runs if r["status"] != "RUNNING"),
        key=lambda r: (r["started_at"], r["run_id"]),
    )
    for scope, runs in group_by_key(
        finished_runs, lambda run: (run["team_id"], run["entity_type"])
    ).items():
        streaks = [
            list(streak)
            for _, streak in groupby(runs, lambda run: run["status"] == "FAILED")
        ]
        for streak, next_streak in zip(streaks, [*streaks[1:], None], strict=True):
            first_run, last_run = streak[0], streak[-1]
            if first_run["status"] == "FAILED":
                start_times = (first_run["started_at"], last_run["started_at"])
                recovered_at = next_streak and next_streak[0]["started_at"]
                yield first_run["run_id"], *scope, *start_times, len(streak), last_run[
                    "error_message"
                ], recovered_at
