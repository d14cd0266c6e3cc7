"""Tests for job parameters and for results whose exact values are unspecified."""

import json
from datetime import UTC, datetime

import pytest

from tests.model import loads as model
from tests.odd_site import write_site
from tests.rows import assert_rows, collect_rows
from trackmill.entities import dimensions, tables
from trackmill.plans import loads, search, syncs
from trackmill.sources.landing import CustomFields


def test_custom_field_names(spark, tmp_path):
    def make_doc(issue_id, **fields):
        body = {
            "id": issue_id,
            "key": f"A-{issue_id}",
            "fields": {"created": "2026-01-01", "updated": "2026-01-01", **fields},
        }
        return {
            "fetch_id": issue_id,
            "poll_no": 1,
            "team_key": "A",
            "doc": json.dumps(body),
        }

    custom_values = {
        "size.in `points`": "3",
        "Epic Link": "A-1",
        "customfield_10038": 9,
        "epic_link": "A-2",
    }
    site = write_site(tmp_path, issue_docs=[make_doc(1), make_doc(2, **custom_values)])
    fields = CustomFields(story_points="size.in `points`", epic="Epic Link")
    assert_rows(
        loads.project_issues(spark, site, fields=fields).select("story_points"),
        [(None,), (3.0,)],
    )
    assert_rows(
        loads.resolve_parent_and_epic(spark, site, fields=fields).select("epic_id"),
        [(None,), ("1",)],
    )
    without_epics_df = loads.resolve_parent_and_epic(
        spark, site, fields=CustomFields(epic=None)
    )
    assert_rows(without_epics_df.select("epic_id"), [(None,), (None,)])


def test_merge_is_idempotent_and_row_ids_are_unique(spark, odd_site, tmp_path):
    first_df, second_df = (
        loads.merge_issues(spark, odd_site.folder, warehouse_dir=str(tmp_path))
        for _ in range(2)
    )
    assert_rows(second_df.drop("action"), collect_rows(first_df.drop("action")))
    assert {row.action for row in second_df.collect()} == {"unchanged", "kept"}
    assert first_df.select("row_id").dropna().distinct().count() == first_df.count()


def test_apply_worklog_deletions_is_idempotent(spark, odd_site, tmp_path):
    for _ in range(2):
        result_df = loads.apply_worklog_deletions(
            spark, odd_site.folder, warehouse_dir=str(tmp_path)
        )
    assert_rows(result_df, model.apply_worklog_deletions(odd_site))


def test_dimension_keys_are_one_to_one_with_ids(spark, odd_site):
    keys_df = loads.resolve_dimension_keys(spark, odd_site.folder)
    rows = keys_df.join(
        loads.project_issues(spark, odd_site.folder), "issue_id"
    ).collect()
    for roles in (
        ["type"],
        ["status"],
        ["priority"],
        ["assignee", "reporter", "creator"],
    ):
        pairs = {
            (row[f"{role}_id"], row[f"{role}_ref"]) for row in rows for role in roles
        }
        assert (
            len(pairs)
            == len({key for key, _ in pairs})
            == len({ref for _, ref in pairs})
        )
        assert all((key is None) == (ref is None) for key, ref in pairs)


def test_key_collisions_and_dangling_foreign_keys_raise(spark):
    with pytest.raises(dimensions.KeyIntegrityError, match="2 rows of labels"):
        dimensions.validate_unique_keys(
            {
                tables.LABELS: spark.createDataFrame(
                    [("a", 1), ("b", 1)], tables.LABELS.schema
                )
            }
        )
    key_exprs = (
        f"'x' AS {role}_id, IF('{role}' = 'status', NULL, 1) AS {role}_ref"
        for role in dimensions.DIMENSION_ROLES
    )
    with pytest.raises(dimensions.KeyIntegrityError, match="issue 7"):
        dimensions.validate_foreign_keys(
            spark.sql(f"SELECT '7' AS issue_id, {', '.join(key_exprs)}")
        )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_export_is_sorted_and_supports_pagination(
    spark, settings, odd_site, tmp_path, broadcast_limit
):
    multi_file_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with settings(
        {**multi_file_conf, "spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        page_df = search.issues_oldest_first(
            spark, odd_site.folder, offset=5, limit=10, output_dir=f"{tmp_path}/export"
        )
    expected = list(model.issues_oldest_first(odd_site))
    assert_rows(page_df, expected[5:15])
    files = sorted((tmp_path / "export").glob("*.parquet"))
    assert [
        row for file in files for row in collect_rows(spark.read.parquet(str(file)))
    ] == expected


def test_worklog_bounds_are_optional_and_accept_epoch_millis(spark, odd_site):
    cutoff = datetime(2026, 1, 11, tzinfo=UTC)
    before_df = search.filter_worklogs_started(
        spark, odd_site.folder, start=None, end=cutoff
    )
    after_df = search.filter_worklogs_started(
        spark, odd_site.folder, start=int(cutoff.timestamp() * 1000), end=None
    )
    assert_rows(
        before_df.union(after_df).select("worklog_id"),
        [row[:1] for row in model.load_worklogs(odd_site)],
    )


def test_unknown_team_logs_an_error_and_writes_nothing(
    spark, odd_site, tmp_path, caplog
):
    result_df = syncs.sync_team_issues(
        spark, odd_site.folder, team_key="NOSUCH", warehouse_dir=str(tmp_path)
    )
    assert result_df.isEmpty() and result_df.columns == ["table_name", "row_count"]
    assert "NOSUCH" in caplog.text and not list(tmp_path.iterdir())
