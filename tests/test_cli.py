import json
from datetime import UTC, datetime

import pytest

from tests.odd_site import write_site
from tests.rows import assert_rows
from trackmill.cli import main
from trackmill.entities import tables
from trackmill.storage.warehouse import Warehouse

pytestmark = pytest.mark.usefixtures("spark")


def doc(issue_id, updated):
    body = {
        "id": issue_id,
        "key": f"A-{issue_id}",
        "fields": {"created": "2026-01-01", "updated": updated},
    }
    return {
        "fetch_id": issue_id,
        "poll_no": 1,
        "team_key": "A",
        "doc": json.dumps(body),
    }


@pytest.fixture
def site(tmp_path):
    """A site where team A's watermark excludes one of its two issues, B is inactive and no site-wide list exists."""
    watermark = datetime(2026, 2, 1, 10, 0, 45, tzinfo=UTC)
    return write_site(
        tmp_path / "site",
        teams=[
            {
                "team_id": n,
                "team_key": key,
                "team_name": f"Team {key}",
                "is_active": not n,
            }
            for n, key in enumerate("AB")
        ],
        sync_state=[
            {
                "state_id": 1,
                "team_id": 0,
                "entity_type": "ISSUES",
                "last_entity_updated_at": watermark,
            }
        ],
        issue_docs=[doc(1, "2026-02-01T09:59:59Z"), doc(2, "2026-02-01T10:00:10Z")],
    )


def test_incremental_sync_then_backfill_report_and_compact(
    spark, site, tmp_path, capsys
):
    root = str(tmp_path / "warehouse")
    path_args = ["--data", site, "--warehouse", root]
    assert main(["sync-issues", *path_args, "--team", "A"]) == 0
    assert_rows(Warehouse(spark, root).read(tables.ISSUES).select("issue_id"), [("2",)])

    assert main(["sync", *path_args, "--backfill", "--team", "A", "--team", "B"]) == 2
    assert (
        "1 teams, 2 issues fetched, 0 scopes partial, failed: (global)/issue_types, "
        in capsys.readouterr().out
    )
    backfill_runs_df = (
        Warehouse(spark, root).read(tables.SYNC_RUNS).where("triggered_by = 'BACKFILL'")
    )
    assert_rows(
        backfill_runs_df.select("entity_type", "records_created", "records_updated"),
        [("ISSUES", 1, 0)],
    )

    assert main(["compact", "--warehouse", root, "--output", f"{root}2"]) == 0
    path_args[-1] = f"{root}2"
    assert (
        main(["report", "hierarchy_roots", *path_args, "--output", f"{tmp_path}/roots"])
        == 0
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/roots"),
        [("1", "1", 0, False), ("2", "2", 0, False)],
    )


def test_dimension_sync_stops_at_first_failure(site, tmp_path, capsys):
    write_site(
        site,
        site_pages=[
            {
                "page_id": 1,
                "poll_no": 1,
                "resource": "issue_types",
                "page_no": 0,
                "body": "[]",
            }
        ],
    )
    assert (
        main(
            ["sync-dimensions", "--data", site, "--warehouse", f"{tmp_path}/warehouse"]
        )
        == 2
    )
    assert capsys.readouterr().out.endswith("failed: (global)/statuses\n")


def test_runtime_and_usage_errors_exit_with_code_1(site, tmp_path):
    warehouse_dir = tmp_path / "warehouse"
    assert (
        main(
            [
                "sync-issues",
                "--data",
                site,
                "--warehouse",
                str(warehouse_dir),
                "--team",
                "NOSUCH",
            ]
        )
        == 1
    )
    assert (
        main(
            ["sync", "--data", f"{tmp_path}/nowhere", "--warehouse", str(warehouse_dir)]
        )
        == 1
    )
    assert not warehouse_dir.exists()
    with pytest.raises(SystemExit, match="1"):
        main(["sync"])


def test_list_teams_and_run_commands(site, capsys):
    for args, shows_inactive in [
        (["list-teams"], False),
        (["list-teams", "--all"], True),
        (["run", "team_listing"], True),
    ]:
        assert main([*args, "--data", site]) == 0
        output = capsys.readouterr().out
        assert "Team A" in output and ("Team B" in output) == shows_inactive
