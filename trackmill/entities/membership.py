"""Sprint membership intervals for each issue.

The tracker reports only an issue's current sprints. Past membership is rebuilt from the changelog, where each
change to the sprint field records the sprint ids before and after. Membership depends only on the previous
event for that sprint, so lag and lead replace a sequential replay.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from trackmill.entities.tables import SPRINT_INTERVALS
from trackmill.functions.payloads import parse_sprint_ids
from trackmill.functions.text import is_in_ignore_case
from trackmill.functions.times import instant
from trackmill.operators.grouping import last_per_key, summarize, union_all
from trackmill.operators.joins import join_skewed
from trackmill.operators.ordering import (
    lead_row,
    group_sum,
    with_window_measures,
    lag_row,
)
from trackmill.operators.periods import ARRIVED_BY_POLL
from trackmill.sources.batch import LIST_ORDER, PAGE_JOIN_KEYS, IssueBatch
from trackmill.sources.documents import FETCH_ORDER
from trackmill.sources.pages import HISTORY_LIST
from trackmill.storage.scratch import CountedRows, checkpoint_and_count

# Batch columns and changelog field required by ``build_sprint_intervals``.
MEMBERSHIP_COLUMNS = ("histories", "current_sprints")
SPRINT_FIELD = "sprint"

_EVENT_ORDER = ["changed_at", *LIST_ORDER, "item_pos"]


def extract_sprint_events(histories: DataFrame) -> DataFrame:
    """Explode each changelog item into one ADD or REMOVE event per sprint the issue entered or left.

    ``histories`` holds a changelog entry in ``entry``; its other columns pass through.
    """
    items = histories.selectExpr(
        "* EXCEPT (entry)",
        "entry.created AS _created",
        "posexplode(entry.items) AS (item_pos, _item)",
    ).where(is_in_ignore_case("_item.field", SPRINT_FIELD))
    changes = items.selectExpr(
        "* EXCEPT (_created, _item)",
        f"{instant('_created')} AS changed_at",
        f"{parse_sprint_ids('_item.`from`')} AS _before",
        f"{parse_sprint_ids('_item.`to`')} AS _after",
    )
    events = """concat(
        transform(array_except(_after, _before), id -> struct(id AS sprint_id, 'ADD' AS action)),
        transform(array_except(_before, _after), id -> struct(id AS sprint_id, 'REMOVE' AS action)))"""
    return changes.selectExpr(
        "* EXCEPT (_before, _after)", f"inline(IF(changed_at IS NULL, NULL, {events}))"
    )


def _get_latest_snapshot_per_paged_list(truncated: DataFrame) -> DataFrame:
    """Return the latest snapshot per paged list, flagging lists whose snapshots differ in ``created_at``."""
    latest_expr = "max(struct(team_key, fetch_id, created_at)) AS last"
    latest = summarize(
        truncated,
        PAGE_JOIN_KEYS,
        latest_expr,
        "min(created_at) != max(created_at) AS creation_varies",
    )
    return latest.selectExpr(*PAGE_JOIN_KEYS, "last.*", "creation_varies")


def _extract_sprint_references(batch: IssueBatch) -> DataFrame:
    """Union each changelog's sprint events with its snapshots' current sprints, which have a null ``action``.

    A paged list is read once, even if several snapshots share it. Embedded lists are identified by ``embedded_in``.
    """
    pruned = batch.only_members(HISTORY_LIST, "created", "items")
    events = extract_sprint_events(
        pruned.full_list(
            HISTORY_LIST, _get_latest_snapshot_per_paged_list, carry=["created_at"]
        )
    )
    current_sprints = batch.copies.selectExpr(
        "issue_id",
        *FETCH_ORDER,
        "created_at",
        f"{HISTORY_LIST.truncated_in(batch.copies)} AS is_paged",
        "explode(current_sprints) AS sprint_id",
    )
    return union_all([events, current_sprints]).selectExpr(
        "*", "IF(is_paged, NULL, fetch_id) AS embedded_in"
    )


def _derive_intervals(sprint_refs: CountedRows) -> DataFrame:
    """Derive membership intervals from sprint references. ``opened_at`` is null if there is no opening ADD.

    A REMOVE closes an interval. An ADD leaves one open if it is the last event, and is ignored if the next event
    is another ADD. A current sprint with no events also yields an open interval: the issue was created in it.
    """
    windowed = with_window_measures(
        sprint_refs,
        [*PAGE_JOIN_KEYS, "embedded_in", "sprint_id"],
        _EVENT_ORDER,
        events=group_sum("int(action IS NOT NULL)"),
        earlier=lag_row("action", *_EVENT_ORDER),
        later=lead_row("action"),
    )
    is_duplicate = f"earlier <=> struct(action, {', '.join(_EVENT_ORDER)})"
    return windowed.where(
        f"CASE action WHEN 'REMOVE' THEN NOT ({is_duplicate}) WHEN 'ADD' THEN later IS NULL ELSE events = 0 END"
    ).selectExpr(
        "* EXCEPT (action, events, earlier, later)",
        "CASE 'ADD' WHEN action THEN changed_at WHEN earlier.action THEN earlier.changed_at END AS opened_at",
        "IF(action = 'REMOVE', changed_at, NULL) AS removed_at",
    )


def _expand_by_creation_time(batch: IssueBatch, intervals: DataFrame) -> DataFrame:
    """Replicate a paged list's intervals that start at issue creation for each ``created_at`` in its snapshots."""
    without_add = intervals.where("creation_varies AND opened_at IS NULL")
    latest = last_per_key(
        without_add,
        [*PAGE_JOIN_KEYS, "sprint_id"],
        _EVENT_ORDER,
        ["removed_at", *_EVENT_ORDER],
    )
    truncated = batch.copies.where(HISTORY_LIST.truncated)
    creation_times = last_per_key(
        truncated, [*PAGE_JOIN_KEYS, "created_at"], FETCH_ORDER, FETCH_ORDER
    )
    return join_skewed(creation_times, latest, PAGE_JOIN_KEYS)


def sprint_intervals(
    batch: IssueBatch, sprints: DataFrame, step_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row per issue, sprint, start time and ``step_columns``, with the most recently reported end time.

    Each snapshot covers the issue's full history. An interval with no opening ADD starts at issue creation.
    Only sprints in ``sprints`` are included, each from its ``since_poll`` onward.
    """
    sprint_refs = checkpoint_and_count(
        _extract_sprint_references(batch), "creation_varies"
    )
    raw_intervals = _derive_intervals(sprint_refs)
    if sprint_refs.matches:
        raw_intervals = union_all(
            [raw_intervals, _expand_by_creation_time(batch, raw_intervals)]
        )
    intervals = raw_intervals.selectExpr(
        "*", "coalesce(opened_at, created_at) AS added_at"
    )
    matched = join_skewed(
        intervals, sprints.select("sprint_id", "since_poll"), ["sprint_id"]
    ).where(ARRIVED_BY_POLL)
    key_columns = [*SPRINT_INTERVALS.key, *step_columns]
    return last_per_key(
        matched,
        key_columns,
        [*FETCH_ORDER, *_EVENT_ORDER],
        ["removed_at", *FETCH_ORDER],
    )
