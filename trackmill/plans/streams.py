"""Streaming jobs that replay all landing data in several ``deliveries``, stopping and resuming between them."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from trackmill.entities.tables import FIELD_CHANGES
from trackmill.plans import DEFAULT_OPTIONS
from trackmill.plans.syncs import stored_issue_values
from trackmill.sources.landing import DEFAULT_FIELDS, CustomFields, Landing
from trackmill.storage.warehouse import Warehouse
from trackmill.streaming import sinks
from trackmill.streaming.replay import (
    delivery_by_poll_sql,
    replay,
    delivery_by_hash_sql,
)
from trackmill.sync.jobs import open_warehouse
from trackmill.sync.options import SyncOptions


def sync_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    deliveries: int = 2,
    warehouse_dir: str | None = None,
    options: SyncOptions = DEFAULT_OPTIONS,
    fields: CustomFields = DEFAULT_FIELDS,
) -> DataFrame:
    """Run the issue sync on a stream of polls without dropping late-arriving records. Returns the stored issues."""
    landing = Landing(spark, data_dir, fields)
    warehouse = open_warehouse(landing, warehouse_dir)
    delivery_expr = delivery_by_poll_sql(landing.polls("issue_docs"), deliveries)
    replay(
        landing,
        "issue_docs",
        delivery_expr,
        partial(sinks.sync_issues, landing, warehouse, options),
    )
    return stored_issue_values(warehouse)


def stream_field_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    deliveries: int = 3,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Load the field changes table from a stream, deduplicating changes repeated across copies of an issue."""
    landing = Landing(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    delivery_expr = delivery_by_poll_sql(landing.polls("issue_docs"), deliveries)
    replay(
        landing,
        "issue_docs",
        delivery_expr,
        partial(sinks.append_field_changes, landing, warehouse),
    )
    return warehouse.read(FIELD_CHANGES).drop("source_run_id")


def stream_sprint_membership(
    spark: SparkSession,
    data_dir: str,
    *,
    deliveries: int = 3,
    warehouse_dir: str | None = None,
    fields: CustomFields = DEFAULT_FIELDS,
) -> DataFrame:
    """Upsert sprint membership intervals from a stream of out-of-order documents."""
    landing = Landing(spark, data_dir, fields)
    warehouse = Warehouse(spark, warehouse_dir)
    sink = partial(sinks.upsert_sprint_intervals, landing, warehouse)
    replay(landing, "issue_docs", delivery_by_hash_sql("fetch_id", deliveries), sink)
    return warehouse.read(sinks.STREAMED_INTERVALS).drop(
        *sinks.STREAMED_INTERVALS.stamps
    )


def stream_worklog_feed(
    spark: SparkSession,
    data_dir: str,
    *,
    deliveries: int = 3,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Track each worklog's first and last event and its deletion status from a stream of feed pages."""
    landing = Landing(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    replay(
        landing,
        "worklog_feed",
        delivery_by_hash_sql("page_id", deliveries),
        partial(sinks.track_worklogs, warehouse),
    )
    return warehouse.read(sinks.WORKLOG_STATES)


def stream_team_activity(
    spark: SparkSession,
    data_dir: str,
    *,
    deliveries: int = 3,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Track each team's daily update count and maximum ingestion lag from a stream of documents."""
    landing = Landing(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    sink = partial(sinks.track_team_activity, landing, warehouse)
    replay(landing, "issue_docs", delivery_by_hash_sql("fetch_id", deliveries), sink)
    return warehouse.read(sinks.TEAM_ACTIVITY)
