"""Transforms for the site's worklog update and deletion feeds. All functions take ``feed_entries`` output."""

from datetime import datetime

from pyspark.sql import DataFrame

from trackmill.functions.times import moment
from trackmill.operators.grouping import summarize
from trackmill.operators.joins import join_skewed


def deduplicate_feed_events(entries: DataFrame) -> DataFrame:
    """Deduplicate events and count their ``deliveries``. Overlapping pages count; re-ingested pages do not."""
    event_key = ["feed", "worklog_id", "epoch_millis", "changed_at"]
    return summarize(entries.distinct(), event_key, "count(*) AS deliveries")


def filter_updated_since(
    worklogs: DataFrame, entries: DataFrame, cursor: datetime | int
) -> DataFrame:
    """Return worklogs with an update event at or after ``cursor``, adding the latest event time as ``feed_at``."""
    updates = entries.where(f"feed = 'updated' AND changed_at >= {moment(cursor)}")
    return worklogs.join(
        summarize(updates, ["worklog_id"], "max(changed_at) AS feed_at"), "worklog_id"
    )


def build_soft_delete_updates(worklogs: DataFrame, entries: DataFrame) -> DataFrame:
    """Compute ``is_deleted`` and ``deleted_at`` for each stored worklog in the deletion feed.

    Deletions before the worklog's last update are ignored, so a worklog edited afterwards stays active.
    """
    deletions = entries.where("feed = 'deleted' AND changed_at IS NOT NULL")
    stored = worklogs.selectExpr(
        "worklog_id", "updated_at", "deleted_at AS stored_deletion"
    )
    # Preserve a stored deletion even if its page is no longer in the feed.
    valid_times = ", ".join(
        f"IF({col} >= updated_at, {col}, NULL)"
        for col in ("changed_at", "stored_deletion")
    )
    matched = join_skewed(deletions, stored, ["worklog_id"])
    earliest = summarize(
        matched, ["worklog_id"], f"min(least({valid_times})) AS deleted_at"
    )
    return earliest.selectExpr("*", "deleted_at IS NOT NULL AS is_deleted")


def summarize_worklog_events(entries: DataFrame) -> DataFrame:
    """Return each worklog's first and last event times, and whether the last event was a deletion.

    Deletions take precedence when timestamps tie.
    """
    return summarize(
        entries.where("changed_at IS NOT NULL"),
        ["worklog_id"],
        "min(changed_at) AS first_event_at",
        "max(changed_at) AS last_event_at",
        "max(changed_at) FILTER (WHERE feed = 'deleted') <=> max(changed_at) AS is_deleted",
    )
