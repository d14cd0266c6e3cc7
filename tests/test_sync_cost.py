"""Tests that a sync avoids redundant work per poll and per table. All issue data is synthetic."""

import json
import re

from tests.rows import assert_rows
from trackmill.entities.users import extract_referenced_users
from trackmill.functions.rich_text import extract_plain_text
from trackmill.plans import DEFAULT_OPTIONS
from trackmill.sources.batch import IssueBatch
from trackmill.sources.documents import ALL_COLUMNS, read_copies
from trackmill.sources.landing import DEFAULT_FIELDS, Landing
from trackmill.sources.pages import PAGED_LISTS, read_detail_pages
from trackmill.storage.scratch import Staging, checkpoint_and_count
from trackmill.sync import faults, screening


def test_key_conflict_resolution_processes_only_issues_with_duplicate_keys(
    spark, monkeypatch
):
    snapshots_df = spark.range(200).selectExpr(
        "int(id DIV 100) AS poll_no",
        "'A' AS team_key",
        "id AS fetch_id",
        "string(id) AS issue_id",
        "concat('A-', IF(id = 150, 70, id)) AS issue_key",
        "timestamp_seconds(60 * id) AS updated_at",
        "true AS is_sound",
        "string(NULL) AS fault",
    )
    no_watermark_exprs = [
        "'ISSUES' AS entity_type",
        "timestamp(NULL) AS mark",
        "date(NULL) AS tracking_start_date",
    ]
    scopes_df = snapshots_df.selectExpr(
        "poll_no", "team_key", *no_watermark_exprs
    ).distinct()
    original_settle_keys = screening.settle_keys
    input_row_counts = []

    def settle_keys_spy(claims, stored, **kwargs):
        input_row_counts.append(claims.count() + stored.count())
        return original_settle_keys(claims, stored, **kwargs)

    monkeypatch.setattr(screening, "settle_keys", settle_keys_spy)
    stored_df = snapshots_df.where("fetch_id < 50")
    result = screening.screen(
        checkpoint_and_count(snapshots_df),
        scopes_df,
        stored_df,
        [0, 1],
        DEFAULT_OPTIONS,
    )
    assert_rows(result.conflicts.rows, [(1, "A", "150", "REJECTED", "70")])
    outcomes_df = result.outcomes.rows.selectExpr(
        "poll_no", "fetched", "rejected", "unix_seconds(new_mark) DIV 60"
    )
    assert_rows(outcomes_df, [(0, 100, None, 99), (1, 100, 1, 199)])
    assert input_row_counts == [1, 2]


def test_staged_batch_reads_prune_unused_columns(spark, odd_site, settings, capsys):
    def get_scanned_columns(df):
        df.explain()
        return set(
            re.findall(
                r"(\w+):",
                " ".join(re.findall(r"ReadSchema: (.*)", capsys.readouterr().out)),
            )
        )

    landing = Landing(spark, odd_site.folder)
    snapshots_df = faults.with_list_flags(
        read_copies(landing.table("issue_docs"), ALL_COLUMNS, DEFAULT_FIELDS)
    )
    pages_df = faults.with_undated_flag(
        read_detail_pages(landing.table("detail_pages"), PAGED_LISTS)
    )
    with Staging(spark) as staging, settings(
        {"spark.sql.maxMetadataStringLength": "10000"}
    ):
        batch = IssueBatch(snapshots_df, pages_df).kept(staging)
        validation_columns = get_scanned_columns(
            faults.validate_copies(batch.copies, batch.pages)
        )
        user_columns = get_scanned_columns(extract_referenced_users(batch))
    assert "undated" in validation_columns and not validation_columns & {
        "histories",
        "comments",
        "worklogs",
    }
    assert "author" in user_columns and not user_columns & {"items", "body"}


def test_plain_text_preserves_order_across_lists_scalars_and_malformed_nodes(spark):
    a, b, c = ({"type": "text", "text": letter} for letter in "abc")
    malformed_nodes = [
        {"Type": "text", "text": "no"},
        {"type": "text", "text": 7, "content": None},
        {"content": "no"},
    ]
    tree = {"content": [None, a, 1, [[], [b, "no"]], *malformed_nodes, {"content": c}]}
    trees_df = spark.createDataFrame([(json.dumps(tree),)], "tree string")
    assert_rows(
        trees_df.selectExpr(f"{extract_plain_text('parse_json(tree)')} AS text"),
        [("a b 7 c",)],
    )
