"""Sprint reports computed directly from the landing documents."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from trackmill.entities.changes import field_changes
from trackmill.entities.children import extract_worklogs
from trackmill.entities.directory import get_latest_sprints
from trackmill.entities.membership import (
    MEMBERSHIP_COLUMNS,
    SPRINT_FIELD,
    sprint_intervals,
)
from trackmill.functions.text import is_in_ignore_case
from trackmill.operators.periods import as_unbounded_periods
from trackmill.reports import sprints
from trackmill.session import run_concurrently
from trackmill.sources.batch import IssueBatch
from trackmill.sources.landing import DEFAULT_FIELDS, CustomFields, Landing
from trackmill.storage.scratch import checkpoint

_PROGRESS_COLUMNS = ("story_points", "resolved_at")


class SprintHistory:
    """Shared inputs for all sprint reports: the parsed issue batch, sprint windows and membership intervals."""

    def __init__(
        self,
        landing: Landing,
        *columns: str,
        changes_of: Sequence[str] = (SPRINT_FIELD,)
    ):
        read_tasks = {
            "batch": lambda: IssueBatch.read(
                landing, *MEMBERSHIP_COLUMNS, *columns, changes_of=changes_of
            ),
            "sprints": lambda: checkpoint(
                get_latest_sprints(landing.table("sprint_pages"))
            ),
        }
        results = run_concurrently(landing.spark, read_tasks)
        self.batch: IssueBatch = results["batch"]
        self.windows = sprints.sprint_windows(results["sprints"])
        self.closed_windows = self.windows.where(
            is_in_ignore_case("given_state", "closed")
        )
        self.intervals = sprint_intervals(
            self.batch, as_unbounded_periods(results["sprints"])
        )


def sprint_commitment(
    spark: SparkSession, data_dir: str, *, fields: CustomFields = DEFAULT_FIELDS
) -> DataFrame:
    """Return sprint membership intervals with committed, added-late and completed flags, plus start and end points."""
    landing = Landing(spark, data_dir, fields)
    history = SprintHistory(
        landing, *_PROGRESS_COLUMNS, changes_of=[SPRINT_FIELD, sprints.POINTS_FIELD]
    )
    flagged = sprints.flagged_intervals(
        history.intervals, history.windows, history.batch.latest(*_PROGRESS_COLUMNS)
    )
    return sprints.with_point_snapshots(flagged, field_changes(history.batch))


def sprint_velocity(
    spark: SparkSession, data_dir: str, *, fields: CustomFields = DEFAULT_FIELDS
) -> DataFrame:
    """Compute committed, added and completed work per closed sprint, with a rolling velocity per board."""
    history = SprintHistory(Landing(spark, data_dir, fields), *_PROGRESS_COLUMNS)
    flagged = sprints.flagged_intervals(
        history.intervals,
        history.closed_windows,
        history.batch.latest(*_PROGRESS_COLUMNS),
    )
    return sprints.velocity(flagged, history.closed_windows)


def sprint_carryover(
    spark: SparkSession, data_dir: str, *, fields: CustomFields = DEFAULT_FIELDS
) -> DataFrame:
    """Return each closed sprint's unfinished issues, with the sprint they moved to and their carryover count."""
    history = SprintHistory(Landing(spark, data_dir, fields), *_PROGRESS_COLUMNS)
    return sprints.carryover(
        checkpoint(history.intervals),
        history.closed_windows,
        history.batch.latest(*_PROGRESS_COLUMNS),
    )


def sprint_burndown(
    spark: SparkSession, data_dir: str, *, fields: CustomFields = DEFAULT_FIELDS
) -> DataFrame:
    """Compute each sprint's daily scope and remaining work, in issues and story points."""
    history = SprintHistory(Landing(spark, data_dir, fields), *_PROGRESS_COLUMNS)
    return sprints.burndown(
        history.intervals, history.windows, history.batch.latest(*_PROGRESS_COLUMNS)
    )


def sprint_logged_time(
    spark: SparkSession, data_dir: str, *, fields: CustomFields = DEFAULT_FIELDS
) -> DataFrame:
    """Aggregate logged time by team and by the sprint the issue was in when the work started (null if none)."""
    history = SprintHistory(Landing(spark, data_dir, fields), "worklogs")
    return sprints.logged_time(
        extract_worklogs(history.batch),
        history.intervals,
        history.batch.latest("team_key"),
    )
