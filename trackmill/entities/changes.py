"""The immutable log of field changes."""

from pyspark.sql import DataFrame

from trackmill.entities.tables import FIELD_CHANGES
from trackmill.functions.payloads import account_id
from trackmill.functions.times import instant
from trackmill.operators.grouping import descending, first_per_key
from trackmill.sources.batch import ENTRY_ORDER, LIST_ORDER, IssueBatch, first_copy
from trackmill.sources.documents import FETCH_ORDER
from trackmill.sources.pages import HISTORY_LIST

# Sort columns that order a field's changes chronologically.
CHANGE_ORDER = ["changed_at", "changelog_id"]


def field_changes(batch: IssueBatch) -> DataFrame:
    """Return one row per issue, changelog ID and field, skipping entries without a valid timestamp.

    If a changelog entry changes the same field several times, its last item is kept. Duplicates of the entry
    in later issue snapshots are ignored, even if their values differ.
    """
    items_df = (
        batch.full_list(HISTORY_LIST, first_copy)
        .selectExpr(
            "issue_id",
            *ENTRY_ORDER,
            "entry.id AS changelog_id",
            f"{instant('entry.created')} AS changed_at",
            f"{account_id('entry.author')} AS author_id",
            "entry.items",
        )
        # Avoid a filter here: predicate pushdown would parse each timestamp twice.
        .selectExpr(
            "* EXCEPT (items)",
            "posexplode(IF(changed_at IS NULL, NULL, items)) AS (item_pos, item)",
        )
        .selectExpr(
            "* EXCEPT (item)",
            "coalesce(item.field, '') AS field_name",
            "item.fieldId AS field_id",
            "item.fieldtype AS field_type",
            "item.`from` AS from_id",
            "item.fromString AS from_value",
            "item.`to` AS to_id",
            "item.toString AS to_value",
        )
    )
    order_by = [*FETCH_ORDER, *descending(*LIST_ORDER, "item_pos")]
    changes_df = first_per_key(
        items_df,
        FIELD_CHANGES.key,
        order_by,
        [*FIELD_CHANGES.values, "poll_no", "team_key"],
    )
    return changes_df.selectExpr("*", "poll_no AS source_poll")
