"""Generate a small site of edge-case test data. All names, addresses and malformed payloads are synthetic.

Ids, keys and timestamps have low cardinality, so ties, duplicates and conflicts are common. The data is skewed:
one issue accounts for about a third of all snapshots and pages.
"""

import json
from datetime import UTC, date, datetime, timedelta, timezone
from itertools import count
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from trackmill.sources.landing import SCHEMAS

TEAMS = ["ORVA", "DIBIQ", "PAKIQ", "FELUQ", "neviq", "ÉTÉ", "LUVAX", "LATER"]
POLLS = [1, 2, 4, 7]
ISSUE_IDS = [*range(24), 100, "007", "x y"]
SKEWED_ISSUE_ID = 7
ZONE_NAMES = [
    "Asia/Kolkata",
    "America/St_Johns",
    "Pacific/Apia",
    "EST",
    "PST",
    "+02:00",
    "utc",
    "Mars/Base",
    "",
    None,
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "2026",
    "2026-1-1",
    "10:00:00",
    "2026-02-30T00:00:00Z",
    "2026-01-01T24:00",
    "2026-01-01Z",
]
INVALID_BODIES = [
    None,
    "<html>503</html>",
    '{"errorMessages": ["busy"]}',
    '{"total": 1, "val',
    '"text"',
    "{} x",
]
STORY_POINT_VALUES = [
    3,
    0.5,
    8,
    "\t-2.",
    "1e1",
    ".5",
    "1d",
    "NaN",
    "0x1",
    True,
    False,
    {},
    [1],
    "",
]
SPRINT_REFERENCES = [
    {"id": 1},
    {"id": "02"},
    "S[viewId=9,id=,id=3]",
    "S[ID=4]",
    {"id": 99},
    {"id": 2**63},
    {},
    7,
    None,
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "struct": pa.struct([(name, pa.string()) for name in ("id", "key", "updated")]),
}


def write_site(folder, **tables) -> str:
    """Write the given lists of dictionaries as Parquet landing tables. Omitted tables are written empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, ddl in SCHEMAS.items():
        columns = (column.split() for column in ddl.partition("<")[0].split(","))
        schema = pa.schema(
            [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
        )
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            f"{folder}/{name}.parquet",
        )
    return str(folder)


class EdgeCaseSiteGenerator(Random):
    def write(self, folder) -> str:
        self.serials = count(-5)
        self.detail_pages = {}
        docs = [
            self.issue_doc(poll, team)
            for poll in POLLS
            for team in [*TEAMS, "STRAY"]
            for _ in self.some(9)
        ]
        landing_tables = {
            "issue_docs": docs,
            "detail_pages": [
                page for pages in self.detail_pages.values() for page in pages
            ],
            "worklog_feed": [self.feed_page() for _ in range(25)],
            "sprint_listings": [self.sprint_listing() for _ in range(70)],
            "board_listings": [
                row for poll in [*POLLS[1:], 9] for row in self.board_listings(poll)
            ],
            "sprint_pages": [
                page
                for poll in POLLS
                for board in range(6)
                for page in self.sprint_pages(poll, board)
            ],
            "site_pages": [
                page for poll in [*POLLS, 9] for page in self.site_pages(poll)
            ],
        }
        for rows in landing_tables.values():
            rows += self.sample(rows, len(rows) // 6)
            self.shuffle(rows)
        return write_site(
            folder,
            **landing_tables,
            teams=[self.team(team_id, key) for team_id, key in enumerate(TEAMS)],
            stored_issues=[
                self.stored_issue(issue_id) for issue_id in [*range(0, 24, 3), 50, 51]
            ],
            sync_state=[
                self.state(team_id, entity_type)
                for team_id in range(1, 9)
                for entity_type in self.sample(["ISSUES", "ISSUES", "BOARDS"], 1)
            ],
            sync_runs=[self.past_run(run_id) for run_id in self.sample(range(500), 90)],
        )

    def chance(self, probability):
        return self.random() < probability

    def one(self, *options):
        return self.choice(options)

    def some(self, max_count):
        return range(self.randint(0, max_count))

    def shuffled(self, fields, keep=()):
        """Return ``fields`` in random key order, randomly dropping or nulling those not listed in ``keep``."""
        keys = self.sample(list(fields), len(fields))
        retained_keys = [key for key in keys if key in keep or self.chance(0.96)]
        return {
            key: fields[key] if key in keep or self.chance(0.96) else None
            for key in retained_keys
        }

    def any_id(self, max_id):
        return self.one(int, str)(self.randint(0, max_id))

    def moment(self, start_day=-20, end_day=55):
        offset_micros = self.one(
            0, 0, 0, 1, 34_200_000_000, 34_230_500_000, 86_399_999_999
        )
        day = self.randrange(start_day, end_day, 2)
        return datetime(2026, 1, 1, tzinfo=UTC) + timedelta(
            days=day, microseconds=offset_micros
        )

    def time_text(self, invalid_rate=0.08, moment=None):
        if self.chance(invalid_rate):
            return self.choice(INVALID_TIMESTAMPS)
        moment = moment or self.moment()
        local_time = moment.astimezone(timezone(timedelta(minutes=self.one(330, -480))))
        return self.one(
            f"{local_time:%Y-%m-%dT%H:%M:%S.%f%z}",
            local_time.isoformat(),
            local_time.isoformat(" ", "minutes"),
            f"\u00a0{moment:%Y-%m-%dT%H:%M:%S.%f}Z\n",
            f"{moment:%Y-%m-%d %H:%M:%S}",
            f"{moment:%Y-%m-%dT%H:%M}",
            f"{moment:%Y-%m-%d}",
        )

    def text(self, limit=20):
        return self.one(
            "",
            " padded ",
            "Ünï😀",
            'it\'s \\ "quoted"',
            "😀" * (limit + 1),
            "plain",
            "Plain",
        )

    def user(self):
        avatars = self.one(
            {},
            {"48x48": "", "16x16": "s"},
            {"32x32": "m", "16x16": "s"},
            {"16x16": "s", "48x48": "l"},
        )
        fields = {
            "accountId": self.one(
                "bot-0001",
                "bot-0001",
                "",
                *(f"user-{self.randint(0, 40)}" for _ in range(3)),
            ),
            "displayName": self.one("Lola", "PAOLO", "Łó", "Ben"),
            "emailAddress": self.one("a@example.test", "hello@example.test"),
            "active": self.one(True, False, None),
            "timeZone": self.choice(ZONE_NAMES),
            "avatarUrls": avatars,
            "extra": self.one([1, {"deep": 1.5}], "x"),
        }
        return self.shuffled(fields)

    def rich_text(self, depth=4):
        if depth == 0 or self.chance(0.25):
            mention = {
                "type": "mention",
                "text": "no",
                "attrs": {"type": "text", "text": "no"},
            }
            leaf = {"type": "text", "text": self.text(3)}
            return self.one(
                leaf,
                leaf,
                leaf,
                mention,
                " plain ",
                json.dumps(leaf),
                "",
                5,
                None,
                {},
                [],
            )
        children = [self.rich_text(depth - 1) for _ in self.some(3)]
        return self.one(
            children,
            {"type": "doc", "content": children},
            {"type": "text", "text": "\tup", "content": self.rich_text(depth - 1)},
        )

    def change(self):
        field = self.one(
            "Sprint",
            "Sprint",
            "SPRINT",
            "status",
            "status",
            "Status",
            "assignee",
            "priority",
            "Key",
            "Story Points",
        )

        def generate_value():
            if field.lower() == "sprint":
                return self.one(
                    "",
                    "1",
                    "1",
                    "2",
                    "1, 2",
                    "3,\t04,x,-3,,3",
                    "99",
                    "0,99999999999999999999",
                )
            return self.one("103", "104", "1", "", None)

        display_values = {
            key: self.one("3", " 2.5 ", "1d", "", None, "K-1")
            for key in ("fromString", "toString")
        }
        return self.shuffled(
            {
                "field": field,
                "fieldId": self.text(),
                "fieldtype": "x",
                "from": generate_value(),
                "to": generate_value(),
                **display_values,
            }
        )

    def entry(self, resource):
        if self.chance(0.02):
            return None
        common = {
            "id": self.any_id(150),
            "created": self.time_text(),
            "updated": self.time_text(0.3),
            "author": self.user(),
        }
        if resource == "changelog":
            items = [self.change() for _ in self.some(3)]
            history = {
                **common,
                "id": self.any_id(11),
                "created": self.time_text(0.004 if items else 0.3),
                "items": items,
            }
            return self.shuffled(history, keep=["created"])
        if resource == "comment":
            return self.shuffled({**common, "body": self.rich_text()})
        if resource == "worklog":
            seconds = self.one(0, 60, "900", 2**33)
            return self.shuffled(
                {
                    **common,
                    "started": self.time_text(),
                    "timeSpentSeconds": seconds,
                    "comment": self.rich_text(2),
                }
            )
        return self.shuffled(
            {
                **common,
                "filename": self.text(500),
                "size": self.one(0, 2**40),
                "mimeType": "a/b",
            }
        )

    def page(self, body, invalid_rate, **columns):
        text = (
            self.choice(INVALID_BODIES)
            if self.chance(invalid_rate)
            else json.dumps(body, ensure_ascii=self.chance(0.5))
        )
        return {
            "page_id": -next(self.serials),
            "page_no": self.randint(0, 1),
            "body": text,
            **columns,
        }

    def child_list(self, poll, issue_id, resource, key):
        entries = [self.entry(resource) for _ in self.some(3)]
        total = self.one(
            len(entries), len(entries), len(entries), None, 0, len(entries) + 1
        )
        if (poll, issue_id, resource) not in self.detail_pages:
            page_key = "values" if resource == "changelog" else key
            bodies = [
                {page_key: [self.entry(resource) for _ in self.some(3)]}
                for _ in range(6 if issue_id == SKEWED_ISSUE_ID else 2)
            ]
            self.detail_pages[poll, issue_id, resource] = [
                self.page(
                    body, 0.008, poll_no=poll, resource=resource, issue_id=str(issue_id)
                )
                for body in ([] if self.chance(0.02) else bodies)
            ]
        return self.shuffled({"total": total, key: entries})

    def issue_key(self):
        return f"K-{self.choice(ISSUE_IDS)}"

    def link(self):
        linked_issues = {
            side: {"id": self.any_id(28)}
            for side in self.sample(
                ["outwardIssue", "inwardIssue"], self.one(1, 1, 1, 2)
            )
        }
        link_type = (
            self.one("Blocks", "BLOCKS")
            if self.chance(0.3)
            else self.one("relates", "x" * 130)
        )
        return self.shuffled(
            {"id": self.any_id(70), "type": {"name": link_type}, **linked_issues}
        )

    def dimension(self, resource, keep=()):
        fields = {
            "id": self.one("1", 1, "103", 104, 9),
            "name": self.text(),
            "iconUrl": self.text(),
        }
        if resource == "statuses":
            fields["statusCategory"] = self.shuffled(
                {"key": self.one("indeterminate", "done"), "name": self.text()}
            )
        return self.shuffled({**fields, "subtask": self.chance(0.5)}, keep)

    def issue_doc(self, poll, team):
        issue_id = (
            SKEWED_ISSUE_ID
            if self.chance(0.4)
            else self.choice(ISSUE_IDS[: 10 + 3 * poll])
        )
        key = f"K-{issue_id}"
        if self.chance(0.25):
            issue_id = self.one(issue_id, self.randint(24, 40))
            key = self.one(
                self.issue_key(), self.issue_key(), "MOVED-1", "MOVED-2", "3", None
            )
        sprints = (
            self.sample(SPRINT_REFERENCES, 3)
            if self.chance(0.8)
            else self.one("id=1", {"id": 1}, '[{"id":1}]')
        )
        epic = self.issue_key() if self.chance(0.1) else self.one("", 5)
        fields = {
            "summary": self.text(500),
            "created": self.time_text(0.004, self.moment(-20, 8)),
            "updated": self.time_text(0.004, self.moment(4 * poll - 6, 4 * poll + 8)),
            "resolutiondate": self.time_text(0.3),
            "duedate": self.time_text(0.4),
            "resolution": self.shuffled({"name": self.text()}),
            "issuetype": self.dimension("issue_types"),
            "status": self.dimension("statuses"),
            "priority": self.dimension("priorities"),
            **{role: self.user() for role in ("assignee", "reporter", "creator")},
            "parent": (
                {"id": self.any_id(28)} if self.chance(0.1) else self.one({}, None)
            ),
            "labels": [
                self.one("backend", "Backend", "", None, "é" * 129, "é" * 130, " a")
                for _ in self.some(3)
            ],
            "components": [
                self.shuffled(
                    {
                        "id": self.any_id(12),
                        "name": self.text(255),
                        "description": self.text(),
                    }
                )
                for _ in self.some(2)
            ],
            "attachment": [self.entry("attachment") for _ in self.some(2)],
            "issuelinks": [self.link() for _ in self.some(1)],
            "comment": self.child_list(poll, issue_id, "comment", "comments"),
            "worklog": self.child_list(poll, issue_id, "worklog", "worklogs"),
            "customfield_10038": self.choice(STORY_POINT_VALUES),
            "customfield_10020": sprints,
            "epic_link": self.one(epic, {"key": epic}),
            "Odd.`name": self.one(1, "1", None),
        }
        changelog = self.child_list(poll, issue_id, "changelog", "histories")
        doc = {
            "id": self.one(issue_id, str(issue_id)),
            "key": key,
            "fields": self.shuffled(fields, ["created", "updated"]),
        }
        text = json.dumps(
            self.shuffled({**doc, "changelog": changelog}, ["id", "key", "fields"])
        )
        return {
            "fetch_id": next(self.serials) - self.one(0, 100_000),
            "poll_no": poll,
            "team_key": team,
            "fetched_at": self.moment(4 * poll, 4 * poll + 3),
            "doc": (
                self.one(*INVALID_BODIES, text[:-1], f"[{text}]")
                if self.chance(0.015)
                else text
            ),
        }

    def feed_page(self):
        def generate_entry():
            return self.shuffled(
                {
                    "worklogId": self.any_id(160),
                    "updatedTime": int(self.moment(-40).timestamp() * 1000),
                }
            )

        return self.page(
            {"values": [generate_entry() for _ in self.some(25)]},
            0.1,
            feed=self.one("updated", "deleted", "other"),
        )

    def sprint_listing(self):
        issue = {
            "id": self.one(None, *map(str, range(28))),
            "key": self.one(self.issue_key(), "MOVED-1", "", None),
            "updated": self.time_text(0.3),
        }
        sprint_id = self.one("1", "01", "2", "55", "x", " 3", "9" * 20)
        return {
            "sprint_id": sprint_id,
            "fetched_at": self.moment(0, 1),
            "issue": issue if self.chance(0.95) else None,
        }

    def board_listings(self, poll):
        for project in [*TEAMS, None, None, None]:
            for _ in self.some(3):
                yield {
                    "fetch_id": -next(self.serials),
                    "poll_no": poll,
                    "project_key": project,
                    "board_id": None if self.chance(0.12) else self.randint(0, 6),
                    "board_name": self.one("PLANNING", "Replanning ", "Ops", None),
                    "board_type": self.one(
                        "scrum", "scrum", "Scrum", "SCRUM", " scrum", "kanban", None
                    ),
                }

    def sprint(self):
        start = self.moment(-20, 30)
        fields = {
            "id": None if self.chance(0.015) else self.one(0, 1, "1", 2, "03", 4, 5),
            "name": self.text(),
            "state": self.one("closed", "Closed", "CLOSED", "active", "Future", "odd"),
            "goal": self.text(),
            "startDate": self.time_text(moment=start),
            "endDate": self.time_text(moment=start + timedelta(days=self.one(14, 70))),
            "completeDate": self.time_text(
                0.4, start + timedelta(days=self.one(-2, 10, 40, 40))
            ),
        }
        return self.shuffled(fields, ["id"])

    def sprint_pages(self, poll, board):
        for _ in range(self.one(0, *[1, 2] * 8)):
            yield self.page(
                {"values": [self.sprint() for _ in self.some(2)]},
                0.03,
                poll_no=poll,
                board_id=board,
            )

    def site_pages(self, poll):
        def generate_project():
            attributes = {
                "type_key": self.one("software", "software", "Software"),
                "status": self.one("live", "live", "gone"),
            }
            names = {
                "key": self.one("PLATFORM1", "A"),
                "name": self.one("My Platform", "platform", "Other", None),
            }
            return self.shuffled({"id": self.any_id(14), **attributes, **names})

        body_factories = {
            "myself": lambda: {"timeZone": self.choice(ZONE_NAMES)},
            "users": lambda: [self.user() for _ in self.some(12)],
            "projects": lambda: {"values": [generate_project() for _ in self.some(5)]},
        }
        for name in ("issue_types", "statuses", "priorities"):
            body_factories[name] = lambda name=name: [
                self.dimension(name, self.one((), ["id"], ["id"])) for _ in self.some(4)
            ]
        for resource, generate_body in body_factories.items():
            for _ in range(self.one(0, *[1, 2] * 5)):
                yield self.page(generate_body(), 0.08, poll_no=poll, resource=resource)

    def team(self, team_id, key):
        start = (
            date(2026, 3, 3)
            if key == "LATER"
            else self.one(None, date(2025, 6, 1), date(2026, 1, 9))
        )
        pinned_id = self.randint(0, 6) if key in ("PAKIQ", "ÉTÉ") else None
        return {
            "team_id": team_id,
            "team_key": key,
            "team_name": key.title(),
            "board_id": pinned_id,
            "is_active": key != "LUVAX",
            "tracking_start_date": start,
        }

    def stored_issue(self, issue_id):
        return {
            "issue_id": str(issue_id),
            "row_id": 1000 - issue_id,
            "issue_key": f"K-{issue_id}",
            "team_id": self.randint(0, 9),
            "summary": self.text(499),
            "story_points": self.one(None, 2.0),
            "resolved_at": self.one(None, self.moment()),
            "due_date": self.one(None, date(2026, 2, 28)),
            "created_at": self.moment(-20, 0),
            "updated_at": self.moment(-4, 10),
            "parent_id": self.one(None, None, "0", "gone"),
            "epic_id": self.one(None, None, "50"),
            "description": self.one(None, self.text()),
            "is_deleted": self.chance(0.3),
        }

    def state(self, team_id, entity_type):
        return {
            "state_id": next(self.serials),
            "team_id": team_id,
            "entity_type": entity_type,
            "last_entity_updated_at": self.one(
                None, self.moment(-4, 8), self.moment(-4, 8)
            ),
            "last_cursor": self.one(None, "cursor"),
            "last_run_status": "FAILED",
            "error_message": "earlier trouble",
        }

    def past_run(self, run_id):
        started_at = self.moment(-20, -10)
        return {
            "run_id": run_id,
            "launch_id": self.randint(0, 30),
            "team_id": self.one(None, 1, 2),
            "entity_type": self.one("ISSUES", "BOARDS"),
            "status": self.one(
                "FAILED", "FAILED", "FAILED", "SUCCESS", "SUCCESS", "PARTIAL", "RUNNING"
            ),
            "triggered_by": "SCHEDULED",
            "started_at": started_at,
            "finished_at": (
                started_at + timedelta(seconds=1.25) if self.chance(0.95) else None
            ),
            **{
                f"records_{metric}": self.randint(0, 9)
                for metric in ("fetched", "created", "updated", "deleted", "failed")
            },
            "error_message": self.one(None, "timeout", "refused"),
        }
