"""Issue flow and change history reports, computed directly from the landed documents."""

from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from trackmill.entities.changes import field_changes
from trackmill.entities.dimensions import STATUS, merge_dimension_sources
from trackmill.plans import DEFAULT_AS_OF
from trackmill.reports import flow
from trackmill.sources.batch import IssueBatch
from trackmill.sources.landing import DEFAULT_FIELDS, CustomFields, Landing
from trackmill.storage.scratch import checkpoint, materialize_as_parquet


def _read_status_batch(landing: Landing, *columns: str) -> IssueBatch:
    return IssueBatch.read(
        landing, "histories", "status_id", *columns, changes_of=["status"]
    )


def _build_status_intervals(batch: IssueBatch) -> DataFrame:
    return flow.status_spells(
        batch.latest("team_key", "status_id", "created_at"), field_changes(batch)
    )


def time_in_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each interval an issue spent in a status."""
    return _build_status_intervals(_read_status_batch(Landing(spark, data_dir))).drop(
        "team_key"
    )


def cumulative_flow(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None
) -> DataFrame:
    """Write daily snapshots of issue counts by team and status, up to ``as_of``."""
    intervals = _build_status_intervals(_read_status_batch(Landing(spark, data_dir)))
    return materialize_as_parquet(
        flow.daily_status_counts(intervals, as_of), output_dir
    )


def cycle_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly throughput per team, with median and 85th percentile lead and cycle times in days."""
    landing = Landing(spark, data_dir)
    batch = _read_status_batch(landing, "resolved_at", STATUS.embedded_as)
    statuses = merge_dimension_sources(STATUS, landing.table("site_pages"), batch)
    return flow.monthly_cycle_times(
        batch.latest("team_key", "created_at", "resolved_at"),
        _build_status_intervals(batch),
        statuses,
    )


def aging_work_in_progress(
    spark: SparkSession, data_dir: str, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each in-progress issue's age at the start of ``as_of``, ranked against its team's cycle times."""
    landing = Landing(spark, data_dir)
    batch = _read_status_batch(landing, "resolved_at", STATUS.embedded_as)
    statuses = checkpoint(
        merge_dimension_sources(STATUS, landing.table("site_pages"), batch)
    )
    issues = batch.latest("team_key", "status_id", "created_at", "resolved_at")
    return flow.aging_work(
        issues,
        _build_status_intervals(batch),
        statuses,
        datetime.combine(as_of, time.min),
    )


def approx_status_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of time spent in each status, per team and site-wide."""
    return flow.status_time_percentiles(
        _build_status_intervals(_read_status_batch(Landing(spark, data_dir)))
    )


def issue_state_as_of(
    spark: SparkSession,
    data_dir: str,
    *,
    instant: datetime = datetime(2026, 1, 1, tzinfo=UTC)
) -> DataFrame:
    """Reconstruct each issue's key, status, assignee and priority as of ``instant``."""
    columns = ("status_id", "assignee_id", "priority_id")
    fields = [field for field, _ in flow.REPLAYED_FIELDS.values()]
    batch = IssueBatch.read(
        Landing(spark, data_dir), "histories", *columns, changes_of=fields
    )
    return flow.state_at(
        batch.latest("created_at", *flow.REPLAYED_FIELDS), field_changes(batch), instant
    )


def issue_version_history(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    fields: CustomFields = DEFAULT_FIELDS
) -> DataFrame:
    """Write every polled version of each issue with its validity interval (SCD Type 2)."""
    columns = ("status_id", "priority_id", "assignee_id", "story_points", "summary")
    copies = IssueBatch.scan(Landing(spark, data_dir, fields), *columns).copies
    return materialize_as_parquet(flow.issue_versions(copies), output_dir)
