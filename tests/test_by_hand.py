"""Tests on small synthetic sites, with expected results computed by hand rather than by the reference model."""

import json
from dataclasses import replace
from datetime import UTC, date, datetime, timedelta

import pytest

from tests.odd_site import write_site
from tests.rows import assert_rows, collect_rows
from trackmill.entities import tables
from trackmill.entities.dimensions import KeyIntegrityError
from trackmill.plans import DEFAULT_OPTIONS, flow, operations, quality, search, syncs
from trackmill.reports.sprints import burndown, carryover
from trackmill.sources.landing import Landing
from trackmill.storage.scratch import Staging
from trackmill.storage.warehouse import Warehouse
from trackmill.sync.jobs import Sync, open_warehouse


def day(day_number):
    return datetime(2026, 1, 1, tzinfo=UTC) + timedelta(days=day_number - 1)


def teams(keys):
    return [
        {"team_id": n, "team_key": key, "team_name": key, "is_active": True}
        for n, key in enumerate(keys)
    ]


def stored(issue_id, key, **overrides):
    defaults = {
        "team_id": 0,
        "summary": "",
        "created_at": day(1),
        "updated_at": day(1),
        "is_deleted": False,
    }
    return {
        "issue_id": str(issue_id),
        "row_id": 100 + issue_id,
        "issue_key": key,
        **defaults,
        **overrides,
    }


def doc(fetch_id, issue_id, key=None, team="A", poll_no=1, changelog=None, **fields):
    fields = {"created": "2026-01-01", "updated": "2026-01-02", **fields}
    body = {
        "id": issue_id,
        "key": key or f"K-{issue_id}",
        "fields": fields,
        "changelog": changelog,
    }
    return {
        "fetch_id": fetch_id,
        "poll_no": poll_no,
        "team_key": team,
        "doc": json.dumps(body),
    }


def page(page_id, body, **columns):
    return {
        "page_id": page_id,
        "poll_no": 1,
        "page_no": page_id,
        "body": json.dumps(body),
        **columns,
    }


def test_child_list_is_incomplete_only_if_entries_are_missing(spark, tmp_path):
    page_specs = [
        (1, 1, [None, None]),
        (2, 1, [None]),
        (3, 2, [None, 7]),
        (3, 2, [None, 7]),
        (4, 3, [7, 8]),
        (5, 3, [8]),
    ]
    pages = [
        page(
            n,
            {"values": [{"id": i} for i in ids]},
            resource="changelog",
            issue_id=str(k),
        )
        for n, k, ids in page_specs
    ]
    site = write_site(
        tmp_path,
        issue_docs=[doc(n, n, changelog={"total": 3}) for n in range(1, 5)],
        detail_pages=pages,
    )
    incomplete_df = quality.incomplete_child_lists(spark, site).select(
        "issue_id", "pages", "entries"
    )
    assert_rows(incomplete_df, [("2", 1, 2), ("3", 2, 2), ("4", 0, 0)])


def test_sprint_lookup_is_numeric_and_enum_case_folding_is_ascii_only(spark, tmp_path):
    sprints = {"values": [{"id": 7, "state": "AcTiVe"}, {"id": 8, "state": "actıve"}]}
    boards = [
        {
            "fetch_id": n,
            "poll_no": 1,
            "board_id": n,
            "board_name": "PLANNING",
            "board_type": board_type,
        }
        for n, board_type in enumerate(["Scrum", "ſcrum"])
    ]
    site = write_site(
        tmp_path, sprint_pages=[page(1, sprints, board_id=0)], board_listings=boards
    )
    references_df = spark.createDataFrame(
        [("007",), ("7",), ("7.0",)], "reference string"
    )
    result_df = search.find_records(Landing(spark, site), "sprint", references_df)
    assert_rows(
        result_df.select("reference", "sprint_id"),
        [("007", 7), ("7", 7), ("7.0", None)],
    )
    assert_rows(
        search.filter_boards_sprints(spark, site), [(0, 7, "PLANNING", "", "ACTIVE")]
    )


def test_unused_key_is_assigned_to_first_stored_issue_of_a_successful_team(
    spark, tmp_path
):
    # B fails on a conflict with A over X, so Y is assigned to C and D conflicts on it. E fails, so F gets Z.
    key_changes = [
        ("A", "X"),
        ("B", "X"),
        ("B", "Y"),
        ("C", "Y"),
        ("D", "Y"),
        ("E", "Z"),
        ("E", "Z"),
        ("F", "Z"),
    ]
    docs = [
        *(doc(n, n, key, team) for n, (team, key) in enumerate(key_changes)),
        doc(8, None, "N", "E"),
        doc(9, 9, "X", "F"),
    ]
    issues = [stored(n, f"OLD-{n}") for n in range(8)]
    site = write_site(
        tmp_path, teams=teams("ABCDEF"), stored_issues=issues, issue_docs=docs
    )
    expected_quarantine = [
        (1, "CLASH", "0"),
        (4, "CLASH", "3"),
        (6, "CLASH", "5"),
        (8, "NO_ID", None),
        (9, "REJECTED", "0"),
    ]
    assert_rows(
        syncs.sync_quarantine(spark, site).select("fetch_id", "reason", "holder_id"),
        expected_quarantine,
    )
    expected_batch_rejects = [
        ("1", "0"),
        ("3", "2"),
        ("4", "2"),
        ("6", "5"),
        ("7", "5"),
        ("9", "0"),
    ]
    assert_rows(
        operations.reject_key_conflicts(spark, site).select("issue_id", "holder_id"),
        expected_batch_rejects,
    )


def test_sync_pass_scans_issues_twice_and_stages_only_in_scope_documents_once(
    spark, tmp_path, monkeypatch
):
    docs = [
        doc(n, n, team=team, changelog={"total": 1}) for n, team in enumerate("ABZ")
    ]
    pages = [
        page(n, {"values": [{}]}, resource="changelog", issue_id=str(n))
        for n in range(4)
    ]
    site = write_site(
        tmp_path,
        teams=teams("AB"),
        stored_issues=[stored(0, "K-0")],
        issue_docs=docs,
        detail_pages=pages,
    )
    landing = Landing(spark, site)
    scan_counters = []
    staged = []
    warehouse = open_warehouse(landing, None)
    original_scan = Warehouse._scan
    original_keep = Staging.keep

    def counting_scan(self, table, passes):
        df = original_scan(self, table, passes)
        rows_read = spark.sparkContext.accumulator(0)
        if table is not tables.ISSUES:
            return df
        scan_counters.append(rows_read)
        return df.mapInArrow(
            lambda batches: (rows_read.add(len(batch)) or batch for batch in batches),
            df.schema,
        )

    def recording_keep(self, df):
        staged_df = original_keep(self, df)
        staged.append(
            (
                collect_rows(staged_df.select("issue_id")),
                staged_df.inputFiles()[0].removeprefix("file:"),
            )
        )
        return staged_df

    monkeypatch.setattr(Warehouse, "_scan", counting_scan)
    monkeypatch.setattr(Staging, "keep", recording_keep)
    Sync(landing, warehouse, replace(DEFAULT_OPTIONS, team_keys=("A",))).issues()
    assert [rows_read.value for rows_read in scan_counters] == [1, 1]
    assert [ids for ids, _ in staged] == [[("0",)], [("0",)]]
    assert not any((tmp_path / file).exists() for _, file in staged)


def test_default_start_is_the_backfill_lower_bound(spark, tmp_path):
    site = write_site(
        tmp_path,
        teams=teams("A"),
        issue_docs=[doc(n, n, updated=f"2026-01-0{n}") for n in (1, 2, 3)],
    )
    loaded_df = syncs.sync_backfill(
        spark, site, options=replace(DEFAULT_OPTIONS, default_start=date(2026, 1, 2))
    )
    assert_rows(loaded_df.select("issue_id"), [("2",), ("3",)])


def test_unresolved_issue_carries_over_to_the_next_distinct_sprint(spark):
    memberships = [
        (1, 1, 5),
        (1, 2, 6),
        (1, 5, 6),
        (1, 6, None),
        (4, 7, None),
        (2, 7, None),
        (3, 4, 5),
    ]
    intervals_df = spark.createDataFrame(
        [
            (issue, sprint, day(added), removed and day(removed))
            for issue in "ab"
            for sprint, added, removed in memberships
        ],
        "issue_id string, sprint_id long, added_at timestamp, removed_at timestamp",
    )
    sprints_df = spark.createDataFrame(
        [(1, day(5)), (2, day(9)), (3, day(6))], "sprint_id long, closed_at timestamp"
    )
    issues_df = spark.createDataFrame(
        [("a", None, None), ("b", 2.0, day(9))],
        "issue_id string, story_points double, resolved_at timestamp",
    )
    expected = [
        (1, "a", day(5), None, 2, day(7), 1),
        (2, "a", day(9), None, None, None, 2),
    ]
    assert_rows(
        carryover(intervals_df, sprints_df, issues_df),
        [*expected, (1, "b", day(5), 2.0, 2, day(7), 1)],
    )


def test_long_burndown_counts_each_issue_once_and_excludes_removed_issues(spark):
    memberships = [
        ("huge", 1, 3),
        *(
            (issue, added, removed)
            for issue in "ab"
            for added, removed in [(2, 35), (30, 38)]
        ),
    ]
    intervals_df = spark.createDataFrame(
        [(issue, 1, day(added), day(removed)) for issue, added, removed in memberships],
        "issue_id string, sprint_id long, added_at timestamp, removed_at timestamp",
    )
    sprints_df = spark.createDataFrame(
        [(1, day(1), day(40))],
        "sprint_id long, start_at timestamp, closed_at timestamp",
    )
    issues_df = spark.createDataFrame(
        [("huge", 1e300, None), ("a", 0.25, day(36)), ("b", 0.5, day(36))],
        "issue_id string, story_points double, resolved_at timestamp",
    )
    totals = {
        range(2, 3): (3, 3, 1e300, 1e300),
        range(3, 36): (2, 2, 0.75, 0.75),
        range(36, 38): (2, 0, 0.75, 0.0),
        range(38, 41): (0, 0, 0.0, 0.0),
    }
    expected = [
        (1, day(day_number).date(), *values)
        for days, values in totals.items()
        for day_number in days
    ]
    assert_rows(burndown(intervals_df, sprints_df, issues_df), expected)


def test_search_parameters(spark, tmp_path):
    def make_worklog_field(worklog_id, author):
        timestamps = dict.fromkeys(("created", "started"), f"2026-01-0{worklog_id}")
        return {
            "worklogs": [
                {
                    "id": worklog_id,
                    "timeSpentSeconds": 1,
                    "author": {"accountId": author},
                    **timestamps,
                }
            ]
        }

    changelog = {
        "histories": [
            {
                "id": 1,
                "created": "2026-01-05",
                "items": [{"field": "status", "from": "1", "to": "2"}],
            }
        ]
    }
    docs = [
        doc(1, 1, worklog=make_worklog_field(1, "ann"), changelog=changelog),
        doc(2, 2, worklog=make_worklog_field(2, "bob")),
    ]
    feed_body = {"values": [{"worklogId": n, "updatedTime": 1000 * n} for n in (1, 2)]}
    site = write_site(
        tmp_path, issue_docs=docs, worklog_feed=[page(1, feed_body, feed="updated")]
    )
    assert_rows(
        search.hydrate_updated_worklogs(spark, site, cursor=2000).select("worklog_id"),
        [("2",)],
    )
    matched_df = search.issues_by_worklog(
        spark, site, author_ids=["ann"], first_date=date(2026, 1, 2), last_date=None
    )
    assert_rows(
        matched_df.select("issue_id", "by_author", "by_date"),
        [("1", True, False), ("2", False, True)],
    )
    for instant, status in [(day(4), "1"), (day(5), "2")]:
        state_df = flow.issue_state_as_of(spark, site, instant=instant)
        assert_rows(
            state_df.select("issue_id", "status_id"), [("1", status), ("2", None)]
        )


def test_browse_selected_projects_ordered_by_name_without_search_text(spark, tmp_path):
    projects = [
        {"id": 1, "key": "A"},
        {"id": 2, "key": "B", "name": "z"},
        {"id": 3, "key": "C", "name": "y"},
    ]
    site = write_site(
        tmp_path,
        site_pages=[page(1, {"values": projects}, resource="projects")],
        board_listings=[
            {"fetch_id": n, "poll_no": 1, "project_key": key, "board_id": 5}
            for n, key in enumerate("ABC")
        ],
        sprint_pages=[page(1, {"values": [{"id": 6, "name": "Six"}]}, board_id=5)],
        sprint_listings=[
            {"sprint_id": "6", "fetched_at": day(1), "issue": {"id": "7"}}
        ],
        issue_docs=[doc(1, 7)],
    )
    result_df = search.browse_project_sprints(
        spark, site, order_by="name", descending=False, projects=["A", "2"], search=None
    )
    assert_rows(
        result_df,
        [
            ("1", 5, 6, "7", "A", 3, "Six", "K-7", None),
            ("2", 5, 6, "7", "B", 2, "Six", "K-7", None),
        ],
    )
