"""Table-driven tests for the sprint membership rules. Times are days since the issue was created."""

import json
from datetime import UTC, datetime, timedelta

import pytest

from tests.odd_site import write_site
from tests.rows import collect_rows
from trackmill.plans.loads import sprint_membership

CREATED = datetime(2026, 1, 1, tzinfo=UTC)

# Each case: issue snapshots as (events, current sprints), and expected intervals as (sprint, added, removed).
# "+1@10" adds the issue to sprint 1 on day 10, and "-1@20" removes it on day 20.
CASES = {
    "added and removed": ([("+1@10 -1@20", [])], [(1, 10, 20)]),
    "only removed": ([("-1@20", [])], [(1, 0, 20)]),
    "added twice": ([("+1@10 +1@15 -1@20", [])], [(1, 15, 20)]),
    "removed twice": ([("+1@10 -1@20 -1@30", [])], [(1, 0, 30), (1, 10, 20)]),
    "added again": ([("+1@10 -1@20 +1@30", [1])], [(1, 10, 20), (1, 30, None)]),
    "same start twice": ([("-1@20 -1@30", [])], [(1, 0, 30)]),
    "tied times": ([("+1@10 -1@10 +1@10", [1])], [(1, 10, None)]),
    "listed out of order": ([("-1@20 +1@10", [])], [(1, 10, 20)]),
    "created in the sprint": ([("", [1, 1])], [(1, 0, None)]),
    "current but closed": ([("+1@10 -1@20", [1])], [(1, 10, 20)]),
    "carried over": ([("+2@10", [1, 2])], [(1, 0, None), (2, 10, None)]),
    "unknown sprint": ([("+99@10", [99])], []),
    "closed by a later copy": ([("+1@10", [1]), ("+1@10 -1@20", [])], [(1, 10, 20)]),
    "reopened by a later copy": (
        [("+1@10 -1@20", []), ("+1@10", [1])],
        [(1, 10, None)],
    ),
    "forgotten by a later copy": (
        [("+1@10", [1]), ("+1@12", [1])],
        [(1, 10, None), (1, 12, None)],
    ),
}


def make_changelog_entry(event):
    sprint, day = event[1:].split("@")
    item = {"field": "Sprint", "to" if event[0] == "+" else "from": sprint}
    return {
        "created": (CREATED + timedelta(days=int(day))).isoformat(),
        "items": [item],
    }


@pytest.fixture(scope="module", params=["embedded", "paged"])
def intervals(request, spark, tmp_path_factory):
    docs, pages = [], []
    for name, (snapshots, _) in CASES.items():
        for poll_no, (events, current_sprint_ids) in enumerate(snapshots):
            histories = [make_changelog_entry(event) for event in events.split()]
            changelog = {
                "total": len(histories),
                "histories": histories if request.param == "embedded" else [],
            }
            fields = {
                "created": "2026-01-01",
                "updated": "2026-03-01",
                "customfield_10020": [
                    {"id": sprint_id} for sprint_id in current_sprint_ids
                ],
            }
            doc = json.dumps({"id": name, "fields": fields, "changelog": changelog})
            docs.append(
                {
                    "fetch_id": len(docs),
                    "poll_no": poll_no,
                    "team_key": "A",
                    "fetched_at": CREATED,
                    "doc": doc,
                }
            )
            for page_no, entry in enumerate(histories):
                page_metadata = {
                    "poll_no": poll_no,
                    "resource": "changelog",
                    "issue_id": name,
                }
                pages.append(
                    {
                        **page_metadata,
                        "page_id": -len(pages),
                        "page_no": page_no,
                        "body": json.dumps({"values": [entry]}),
                    }
                )
    sprint_page = {
        "page_id": 0,
        "poll_no": 0,
        "board_id": 1,
        "page_no": 0,
        "body": '{"values": [{"id": 1}, {"id": "2"}]}',
    }
    site = write_site(
        tmp_path_factory.mktemp("site"),
        issue_docs=docs * 2,
        detail_pages=pages * 2,
        sprint_pages=[sprint_page],
    )
    return collect_rows(sprint_membership(spark, site))


@pytest.mark.parametrize("name", CASES)
def test_sprint_membership_intervals(intervals, name):
    case_rows = [row[1:] for row in intervals if row[0] == name]
    actual = [
        (sprint, (added - CREATED).days, removed and (removed - CREATED).days)
        for sprint, added, removed in case_rows
    ]
    assert sorted(actual) == CASES[name][1]
