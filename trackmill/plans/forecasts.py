"""Forecasts trained on historical data and evaluated on later data (a time-based split)."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from trackmill.entities.changes import field_changes
from trackmill.plans.sprints import SprintHistory
from trackmill.reports import forecasts
from trackmill.reports.sprints import flagged_intervals
from trackmill.sources.batch import IssueBatch
from trackmill.sources.landing import DEFAULT_FIELDS, CustomFields, Landing
from trackmill.storage.scratch import checkpoint

DEFAULT_TRAIN_BEFORE = datetime(2026, 1, 1, tzinfo=UTC)


def predict_story_points(
    spark: SparkSession,
    data_dir: str,
    *,
    train_before: datetime = DEFAULT_TRAIN_BEFORE,
    fields: CustomFields = DEFAULT_FIELDS,
) -> DataFrame:
    """Predict story points for newer and unestimated issues, including actual points where available."""
    columns = ("story_points", *forecasts.POINTS_FEATURES)
    issues = IssueBatch.scan(Landing(spark, data_dir, fields), *columns).latest(
        "team_key", "created_at", *columns
    )
    return forecasts.suggest_points(issues, train_before)


def predict_sprint_spillover(
    spark: SparkSession,
    data_dir: str,
    *,
    train_before: datetime = DEFAULT_TRAIN_BEFORE,
    fields: CustomFields = DEFAULT_FIELDS,
) -> DataFrame:
    """Predict spillover risk for each issue in a recently closed sprint, as of when it entered the sprint."""
    landing = Landing(spark, data_dir, fields)
    history = SprintHistory(
        landing, "resolved_at", *forecasts.SPILLOVER_FEATURES, changes_of=()
    )
    batch = history.batch
    windows = history.closed_windows
    intervals = checkpoint(history.intervals)
    entries = forecasts.sprint_entries(
        flagged_intervals(intervals, windows, batch.latest("resolved_at"))
    )
    issues = batch.latest("team_key", "created_at", *forecasts.SPILLOVER_FEATURES)
    examples = forecasts.with_history_features(entries, intervals, field_changes(batch))
    return forecasts.spillover_risk(examples, issues, windows, train_before)
