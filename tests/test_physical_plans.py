"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from trackmill.entities.children import extract_worklogs
from trackmill.operators.grouping import last_per_key, summarize
from trackmill.operators.joins import MAX_BROADCAST_ROWS, join_skewed
from trackmill.operators.ordering import (
    MAX_GROUP_ROWS_CONF,
    with_window_measures,
    row_number,
)
from trackmill.plans import loads
from trackmill.sources.batch import IssueBatch
from trackmill.sources.landing import Landing
from trackmill.storage.scratch import Staging


@pytest.fixture
def plan(capsys):
    """Get a DataFrame's physical plan as text. This is the final AQE plan if the DataFrame has been collected."""

    def get_plan_text(df):
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_plan_text


@pytest.fixture
def skewed(spark):
    return spark.range(0, 90_000, numPartitions=12).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS key", "sha1(string(id)) AS load"
    )


def test_last_per_key_applies_partial_group_limit_before_shuffle(plan, skewed):
    plan_text = plan(last_per_key(skewed, ["key"], ["id"]))
    assert re.search(
        r"Exchange hashpartitioning\(key.*\n.*WindowGroupLimit .* 1, Partial", plan_text
    )


def test_skewed_partition_is_split_even_when_joined_to_its_own_aggregate(
    plan, skewed, settings
):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(skew_join_conf):
        joined_df = join_skewed(
            skewed, summarize(skewed, ["key"], "count(*) AS size"), ["key"]
        )
        totals_df = summarize(
            joined_df, ["key"], "max(load) AS load", "max(size) AS size"
        ).where("size > 1")
        assert len(totals_df.collect()) == 1
        assert "skew=true" in plan(totals_df)


def test_join_broadcasts_only_if_enabled_and_within_row_limit(spark, plan, settings):
    df = spark.range(10**9)
    assert "Broadcast" in plan(join_skewed(df, df, ["id"], at_most=MAX_BROADCAST_ROWS))
    assert "Broadcast" not in plan(
        join_skewed(df, df, ["id"], at_most=MAX_BROADCAST_ROWS + 1)
    )
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" not in plan(join_skewed(df, df, ["id"], at_most=1))


def test_large_window_partition_is_split_across_tasks(skewed, settings):
    many_tasks_conf = {
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings({MAX_GROUP_ROWS_CONF: "10000", **many_tasks_conf}):
        numbered_df = with_window_measures(
            skewed, ["key"], ["id"], place=row_number()
        ).selectExpr("*", "spark_partition_id() AS task")
        task_stats = summarize(
            numbered_df, ["task"], "count(*) AS size", "max(place) AS place"
        ).collect()
    assert max(task.place for task in task_stats) == 30_000
    assert max(task.size for task in task_stats) < 12_000


def test_documents_are_parsed_once_with_a_pruned_schema(spark, plan, sample_site):
    plan_text = plan(loads.project_issues(spark, sample_site.folder))
    fallback_syntax_check_count = plan_text.count("maxNestingDepth")
    assert (
        plan_text.count("from_json") - fallback_syntax_check_count
        == fallback_syntax_check_count
        == 1
    )
    assert "changelog" not in plan_text and "Python" not in plan_text


def test_rich_text_is_neither_read_nor_flattened_for_a_time_report(
    spark, plan, sample_site
):
    with Staging(spark) as staging:
        batch = IssueBatch.scan(
            Landing(spark, sample_site.folder), "worklogs", "comments"
        ).kept(staging)
        plan_text = plan(extract_worklogs(batch).select("issue_id", "seconds"))
    assert (
        "aggregate(" not in plan_text
        and "to_json" not in plan_text
        and "comments#" not in plan_text
    )


def test_poll_filters_are_pushed_down_to_the_scan(spark, plan, sample_site):
    copies_df = IssueBatch.scan(Landing(spark, sample_site.folder)).copies
    assert "EqualTo(poll_no,2)" in plan(copies_df.where("poll_no = 2"))
