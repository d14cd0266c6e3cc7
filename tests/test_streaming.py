"""Tests for stream recovery after a crash between write and checkpoint, and for late redelivery of rows."""

from dataclasses import replace
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tests.model import loads, syncs
from tests.rows import assert_rows
from trackmill.entities.tables import FIELD_CHANGES, SPRINT_INTERVALS, SYNC_RUNS
from trackmill.plans import DEFAULT_OPTIONS
from trackmill.plans.syncs import stored_issue_values
from trackmill.sources.landing import JSON_OPTIONS, Landing
from trackmill.storage.files import Location
from trackmill.storage.warehouse import Warehouse
from trackmill.streaming import sinks
from trackmill.streaming.inbox import Inbox
from trackmill.sync.jobs import open_warehouse


@pytest.fixture
def landing(spark, odd_site):
    return Landing(spark, odd_site.folder)


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(
        "issue_docs",
        Location(spark, tmp_path / "inbox"),
        Location(spark, tmp_path / "progress"),
        "json",
    )


def write_to_inbox(landing, inbox, name, condition):
    landing.table(inbox.table).where(condition).write.options(**JSON_OPTIONS).json(
        (inbox.folder / name).path
    )


def crash_before_checkpoint(sink, inbox):
    def write_then_fail(batch_df):
        sink(batch_df)
        raise RuntimeError("stopped before the progress was saved")

    with pytest.raises(StreamingQueryException, match="before the progress was saved"):
        inbox.drain(write_then_fail)


def test_retried_poll_is_audited_once(spark, landing, inbox, odd_site):
    warehouse = open_warehouse(landing, None)
    write_to_inbox(landing, inbox, "all", "true")
    crash_before_checkpoint(
        partial(sinks.sync_issues, landing, warehouse, DEFAULT_OPTIONS), inbox
    )
    reopened_warehouse = Warehouse(spark, warehouse.root.path)
    inbox.drain(
        partial(sinks.sync_issues, landing, reopened_warehouse, DEFAULT_OPTIONS)
    )

    assert_rows(stored_issue_values(reopened_warehouse), syncs.sync_stream(odd_site))
    runs_df = (
        reopened_warehouse.read(SYNC_RUNS)
        .where("poll_no IS NOT NULL")
        .select("poll_no", "team_id")
    )
    assert_rows(
        runs_df,
        [
            (poll_no, team["team_id"])
            for poll_no in odd_site.polls
            for team in odd_site.eligible
        ],
    )


def test_field_changes_are_stored_exactly_once_after_crash_and_redelivery(
    spark, landing, inbox, odd_site
):
    warehouse = Warehouse(spark)
    sink = partial(sinks.append_field_changes, landing, warehouse)
    write_to_inbox(
        landing, inbox, "first", "poll_no < 2 OR poll_no = 2 AND team_key < 'P'"
    )
    crash_before_checkpoint(sink, inbox)
    write_to_inbox(landing, inbox, "second", "true")
    inbox.drain(sink)
    assert_rows(
        warehouse.read(FIELD_CHANGES).drop("source_run_id"),
        loads.load_field_changes(odd_site),
    )


def test_late_arriving_stale_snapshots_do_not_overwrite_intervals(
    spark, landing, inbox, odd_site
):
    warehouse = Warehouse(spark)
    for name, condition in [("new", "poll_no > 2"), ("old", "poll_no <= 4")]:
        write_to_inbox(landing, inbox, name, condition)
        if name == "new":
            crash_before_checkpoint(
                partial(sinks.upsert_sprint_intervals, landing, warehouse), inbox
            )
        inbox.drain(partial(sinks.upsert_sprint_intervals, landing, warehouse))
    stored_df = warehouse.read(sinks.STREAMED_INTERVALS).drop(
        *sinks.STREAMED_INTERVALS.stamps
    )
    assert_rows(stored_df, loads.sprint_membership(odd_site))
    assert_rows(
        warehouse.read(SPRINT_INTERVALS).select(stored_df.columns),
        loads.sprint_membership(odd_site),
    )


@pytest.mark.parametrize("table", ["worklog_feed", "issue_docs"])
def test_aggregates_are_correct_after_crash_redelivery_and_multi_batch_backlog(
    spark, landing, inbox, odd_site, table
):
    warehouse = Warehouse(spark)
    inbox = replace(inbox, table=table, max_batch_bytes=1)
    sink, target_table, reference_model = {
        "worklog_feed": (
            sinks.track_worklogs,
            sinks.WORKLOG_STATES,
            loads.stream_worklog_feed,
        ),
        "issue_docs": (
            partial(sinks.track_team_activity, landing),
            sinks.TEAM_ACTIVITY,
            loads.stream_team_activity,
        ),
    }[table]
    write_to_inbox(landing, inbox, "some", "hash(*) > 0")
    crash_before_checkpoint(partial(sink, warehouse), inbox)
    write_to_inbox(landing, inbox, "all", "true")
    reopened_warehouse = Warehouse(spark, warehouse.root.path)
    inbox.drain(partial(sink, reopened_warehouse))
    assert_rows(reopened_warehouse.read(target_table), reference_model(odd_site))


def test_team_activity_date_filter_is_pushed_down_and_prunes_partitions(
    spark, landing, capsys
):
    warehouse = Warehouse(spark)
    sinks.track_team_activity(landing, warehouse, landing.table("issue_docs"))
    date_filter = sinks.date_partition_filter(
        spark.sql("SELECT DATE'2026-01-11' AS updated_date")
    )
    warehouse.read(sinks.TEAM_UPDATES).where(date_filter).explain("formatted")
    filters = dict(
        line.split(": ", 1)
        for line in capsys.readouterr().out.splitlines()
        if "Filters: " in line
    )
    assert (
        "2026-01-01" in filters["PartitionFilters"]
        and "2026-01-11" in filters["PushedFilters"]
    )
