"""In-memory model of a site's landing tables, with shared parsing helpers."""

import json
import re
from collections import defaultdict
from datetime import UTC, date, datetime, time, timedelta
from pathlib import Path
from zoneinfo import ZoneInfo, available_timezones

import pyarrow.parquet as pq

AS_OF = date(2026, 3, 2)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
TIME_ZONES = available_timezones()
PAGE_KEYS = {"changelog": "values", "comment": "comments", "worklog": "worklogs"}

_TIMESTAMP_PATTERN = re.compile(
    r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d{1,6})?)?(Z|[+-]\d\d:?\d\d)?)?", re.ASCII
)


def get_nested(value, *path):
    """Return the value at a nested key path, or None if any key is missing."""
    for key in path:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def text_id(value, *path):
    raw_id = get_nested(value, *path, "id")
    return None if raw_id is None else str(raw_id)


def get_account_id(user):
    return get_nested(user, "accountId") or None


def parse_timestamp(text):
    if not isinstance(text, str) or not _TIMESTAMP_PATTERN.fullmatch(text.strip()):
        return None
    try:
        parsed = datetime.fromisoformat(text.strip())
    except ValueError:
        return None
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def to_utc_midnight(day):
    return day and datetime.combine(day, time.min, UTC)


def truncate_to_minute(timestamp):
    return timestamp and timestamp.replace(second=0, microsecond=0)


def from_millis(millis):
    return None if millis is None else EPOCH + timedelta(milliseconds=millis)


def resolve_time_zone(name):
    return ZoneInfo(name) if name in TIME_ZONES else UTC


def parse_bigint(value):
    """Parse a non-negative integer or digit string; return None if it is invalid or overflows a bigint."""
    return (
        int(value)
        if re.fullmatch(r"[0-9]+", str(value)) and int(value) < 2**63
        else None
    )


def nulls_first(*values):
    return [(value is not None, value) for value in values]


def group_by_key(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def _parse_json(text, kind):
    try:
        value = json.loads(text)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, kind) else None


def parse_page_body(page, kind=dict):
    """Parse a page's JSON body; return None for malformed JSON, an unexpected type or an error response."""
    body = _parse_json(page["body"], kind)
    return None if get_nested(body, "errorMessages") is not None else body


def get_page_values(page, key="values"):
    return get_nested(parse_page_body(page), key) or []


class IssueSnapshot:
    """An issue document captured by a single fetch."""

    def __init__(self, row, detail_pages):
        self.fetch_id = row["fetch_id"]
        self.poll_no = row["poll_no"]
        self.team_key = row["team_key"]
        self.fetched_at = row["fetched_at"]
        self.text = row["doc"]
        self.doc = _parse_json(row["doc"], dict)
        self.id, self.given_key = text_id(self.doc), get_nested(self.doc, "key")
        self.key = self.given_key or ""
        self.fields = get_nested(self.doc, "fields") or {}
        self.created, self.updated = parse_timestamp(
            self.fields.get("created")
        ), parse_timestamp(self.fields.get("updated"))
        required = {
            "UNREADABLE": self.doc,
            "NO_ID": self.id,
            "BAD_CREATED": self.created,
            "BAD_UPDATED": self.updated,
        }
        self.verdict = next(
            (error_code for error_code, value in required.items() if value is None),
            "SOUND",
        )
        self._detail_pages = detail_pages

    def listed(self, field):
        return self.fields.get(field) or []

    def _holder(self, resource):
        return (
            get_nested(self.doc, "changelog")
            if resource == "changelog"
            else self.fields.get(resource)
        )

    def total(self, resource):
        return get_nested(self._holder(resource), "total")

    def embedded(self, resource):
        return (
            get_nested(
                self._holder(resource),
                "histories" if resource == "changelog" else f"{resource}s",
            )
            or []
        )

    def truncated(self, resource):
        return (self.total(resource) or 0) > len(self.embedded(resource))

    def pages(self, resource):
        return self._detail_pages.get((resource, self.id, self.poll_no), [])

    def full(self, resource):
        if not self.truncated(resource):
            return self.embedded(resource)
        return [
            entry
            for page in self.pages(resource)
            for entry in get_page_values(page, PAGE_KEYS[resource])
        ]


class Site:
    """All landing tables in a directory, deduplicated and sorted in fetch or page order."""

    def __init__(self, folder):
        self.folder = str(folder)

        def read_rows(table_name):
            return pq.read_table(Path(folder) / f"{table_name}.parquet").to_pylist()

        def read_deduplicated(table_name, *sort_columns):
            rows_by_key = {row[sort_columns[-1]]: row for row in read_rows(table_name)}
            return sorted(
                rows_by_key.values(),
                key=lambda row: [row[column] for column in sort_columns],
            )

        page_order = ("poll_no", "page_no", "page_id")
        details = group_by_key(
            read_deduplicated("detail_pages", *page_order),
            lambda p: (p["resource"], p["issue_id"], p["poll_no"]),
        )
        self.copies = [
            IssueSnapshot(row, details)
            for row in read_deduplicated(
                "issue_docs", "poll_no", "team_key", "fetch_id"
            )
        ]
        self.sound = [
            snapshot for snapshot in self.copies if snapshot.verdict == "SOUND"
        ]
        self.latest = {snapshot.id: snapshot for snapshot in self.sound}
        self.polls = sorted({snapshot.poll_no for snapshot in self.copies})
        self.sprint_pages = read_deduplicated("sprint_pages", *page_order)
        self.site_pages = read_deduplicated("site_pages", *page_order)
        self.board_listings = read_deduplicated("board_listings", "poll_no", "fetch_id")
        self.worklog_feed = read_deduplicated("worklog_feed", "page_id")
        self.sprint_listings = read_rows("sprint_listings")
        self.sync_runs = read_rows("sync_runs")
        self.sync_state = read_rows("sync_state")
        self.stored = {row["issue_id"]: row for row in read_rows("stored_issues")}
        self.known = self.stored.keys() | self.latest.keys()
        self.teams = read_deduplicated("teams", "team_key")
        self.team_ids = {team["team_key"]: team["team_id"] for team in self.teams}
        self.eligible = [
            t
            for t in self.teams
            if t["is_active"] and (t["tracking_start_date"] or AS_OF) <= AS_OF
        ]
        self.marks = {
            row["team_id"]: row["last_entity_updated_at"]
            for row in self.sync_state
            if row["entity_type"] == "ISSUES"
        }
        self.sprints = {
            parse_bigint(entry["id"]): {**entry, "board_id": page["board_id"]}
            for page in self.sprint_pages
            for entry in get_page_values(page)
            if parse_bigint(get_nested(entry, "id")) is not None
        }

    def pages_of(self, resource):
        return [page for page in self.site_pages if page["resource"] == resource]

    def directory(self):
        users = (
            user
            for page in self.pages_of("users")
            for user in parse_page_body(page, list) or []
        )
        return {get_account_id(user): user for user in users if get_account_id(user)}

    def feed(self):
        """Return (feed, worklog ID, epoch milliseconds) for each updated or deleted entry with a worklog ID."""
        return [
            (page["feed"], str(entry["worklogId"]), entry.get("updatedTime"))
            for page in self.worklog_feed
            for entry in get_page_values(page)
            if page["feed"] in ("updated", "deleted")
            and get_nested(entry, "worklogId") is not None
        ]
