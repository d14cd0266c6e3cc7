"""Extract an issue's child records: comments, worklogs, attachments, labels and components.

Invalid entries are dropped without rejecting the parent issue. Entries missing from a later snapshot are retained.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from trackmill.entities.tables import (
    ATTACHMENTS,
    COMMENTS,
    COMPONENTS,
    ISSUE_COMPONENTS,
    ISSUE_LABELS,
    WORKLOGS,
)
from trackmill.functions.json_text import parse_json_fragment
from trackmill.functions.payloads import account_id, canonical_json
from trackmill.functions.rich_text import extract_plain_text
from trackmill.functions.text import cut
from trackmill.functions.times import instant
from trackmill.operators.grouping import descending, first_per_key, last_per_key
from trackmill.sources import shapes
from trackmill.sources.batch import ENTRY_ORDER, IssueBatch, last_copy
from trackmill.sources.pages import COMMENT_LIST, WORKLOG_LIST, PagedList
from trackmill.storage.table import Table

# Maximum column lengths, in characters.
MAX_FILENAME_LENGTH = 500
MAX_COMPONENT_NAME_LENGTH = 255
MAX_LABEL_LENGTH = 128

# User and component attributes come from their first occurrence within a poll; later polls overwrite them.
LATEST_POLL_FIRST_ORDER = [*descending("poll_no"), "team_key", "fetch_id"]


@dataclass(frozen=True)
class ChildKind:
    """A child record type, with its source column in the issue snapshot and its validation rules.

    ``defects`` maps each rejection reason to a SQL predicate on ``child``; the first match applies.
    ``raw_shape`` is the schema for entries that snapshots store as JSON strings.
    """

    name: str
    column: str
    defects: dict[str, str]
    paged: PagedList | None = None
    raw_shape: str | None = None

    def typed(self, entry_expr: str) -> str:
        """Return a SQL expression for the typed entry, parsing it from JSON if needed."""
        return (
            parse_json_fragment(entry_expr, self.raw_shape)
            if self.raw_shape
            else entry_expr
        )

    @property
    def defect(self) -> str:
        """SQL expression for the rejection reason of ``child``, or null if it is valid."""
        cases = " ".join(
            f"WHEN {condition} THEN '{reason}'"
            for reason, condition in self.defects.items()
        )
        return f"CASE {cases} END"

    def entries(
        self,
        batch: IssueBatch,
        snapshot_selector: Callable[[DataFrame], DataFrame] = last_copy,
    ) -> DataFrame:
        """Return all entries of this type in both raw (``entry``) and typed (``child``) form."""
        entries_df = (
            batch.full_list(self.paged, snapshot_selector)
            if self.paged
            else batch.entries(self.column)
        )
        # Wrap the parse in a generator so that downstream filters do not re-evaluate it.
        child_expr = (
            f"explode(array({self.typed('entry')}))" if self.raw_shape else "entry"
        )
        return entries_df.selectExpr("*", f"{child_expr} AS child")

    def complete_entries(
        self,
        batch: IssueBatch,
        snapshot_selector: Callable[[DataFrame], DataFrame] = last_copy,
    ) -> DataFrame:
        """Return the entries that pass validation."""
        return self.entries(batch, snapshot_selector).where(f"{self.defect} IS NULL")


_MISSING_ID_RULE = {"NO_ID": "child.id IS NULL"}
_INVALID_CREATED_RULE = {"BAD_CREATED": f"{instant('child.created')} IS NULL"}
_TIME_SPENT_EXPR = "try_cast(child.timeSpentSeconds AS BIGINT)"

COMMENT = ChildKind(
    "comment", "comments", _MISSING_ID_RULE | _INVALID_CREATED_RULE, paged=COMMENT_LIST
)
WORKLOG = ChildKind(
    "worklog",
    "worklogs",
    _MISSING_ID_RULE
    | _INVALID_CREATED_RULE
    | {
        "BAD_STARTED": f"{instant('child.started')} IS NULL",
        "NO_SECONDS": f"{_TIME_SPENT_EXPR} IS NULL",
    },
    paged=WORKLOG_LIST,
    raw_shape=shapes.WORKLOG,
)
ATTACHMENT = ChildKind(
    "attachment", "attachments", _MISSING_ID_RULE | _INVALID_CREATED_RULE
)
COMPONENT = ChildKind(
    "component", "components", _MISSING_ID_RULE, raw_shape=shapes.COMPONENT
)
LABEL = ChildKind("label", "labels", {"EMPTY": "child IS NULL OR child = ''"})
LINK = ChildKind(
    "link",
    "links",
    _MISSING_ID_RULE
    | {"NO_END": "coalesce(child.outwardIssue.id, child.inwardIssue.id) IS NULL"},
)
CHILD_KINDS = (COMMENT, WORKLOG, ATTACHMENT, COMPONENT, LABEL, LINK)


def _get_latest_entries(
    entries_df: DataFrame, table: Table, steps: Sequence[str], *value_exprs: str
) -> DataFrame:
    records_df = entries_df.selectExpr(
        f"child.id AS {table.key[0]}",
        "issue_id",
        f"{account_id('child.author')} AS author_id",
        f"{instant('child.created')} AS created_at",
        *value_exprs,
        *ENTRY_ORDER,
    )
    return last_per_key(
        records_df,
        [*table.key, *steps],
        ENTRY_ORDER,
        [*table.values, "poll_no", "team_key"],
    )


_UPDATED_AT_EXPR = (
    f"coalesce({instant('child.updated')}, {instant('child.created')}) AS updated_at"
)


def extract_comments(batch: IssueBatch, steps: Sequence[str] = ()) -> DataFrame:
    """Return the latest valid record per comment and optional ``steps`` columns, with the body as plain text."""
    body_expr = f"{extract_plain_text('child.body')} AS body"
    return _get_latest_entries(
        COMMENT.complete_entries(batch), COMMENTS, steps, body_expr, _UPDATED_AT_EXPR
    )


def extract_worklogs(batch: IssueBatch, steps: Sequence[str] = ()) -> DataFrame:
    """Return the latest valid record per worklog and optional ``steps`` columns, with its full payload."""
    return _get_latest_entries(
        WORKLOG.complete_entries(batch),
        WORKLOGS,
        steps,
        f"{_TIME_SPENT_EXPR} AS seconds",
        f"{extract_plain_text('child.comment')} AS comment",
        f"{instant('child.started')} AS started_at",
        _UPDATED_AT_EXPR,
        f"{canonical_json('entry')} AS raw_payload",
    )


def extract_attachments(batch: IssueBatch, steps: Sequence[str] = ()) -> DataFrame:
    """Return the latest valid record per attachment and optional ``steps`` columns."""
    return _get_latest_entries(
        ATTACHMENT.complete_entries(batch),
        ATTACHMENTS,
        steps,
        f"{cut('child.filename', MAX_FILENAME_LENGTH)} AS filename",
        "child.size AS size_bytes",
        "child.mimeType AS mime_type",
    )


def _get_first_occurrences(
    entries_df: DataFrame, table: Table, child_key_expr: str
) -> DataFrame:
    pairs_df = entries_df.selectExpr(
        "issue_id", f"{child_key_expr} AS {table.key[1]}", "poll_no", "team_key"
    )
    return first_per_key(pairs_df, table.key, ["poll_no", "team_key"])


def extract_labels(batch: IssueBatch) -> DataFrame:
    """Return the labels, deduplicated after truncation to ``MAX_LABEL_LENGTH``."""
    return (
        LABEL.complete_entries(batch)
        .selectExpr(f"{cut('child', MAX_LABEL_LENGTH)} AS label")
        .distinct()
    )


def issue_labels(batch: IssueBatch) -> DataFrame:
    """Return each distinct issue-label pair with the first poll in which it appeared."""
    pairs_df = _get_first_occurrences(
        LABEL.complete_entries(batch), ISSUE_LABELS, cut("child", MAX_LABEL_LENGTH)
    )
    return pairs_df.selectExpr("*", "poll_no AS first_poll")


def extract_components(batch: IssueBatch) -> DataFrame:
    """Return each component with the attributes and owning team of its first occurrence in its latest poll."""
    entries_df = COMPONENT.complete_entries(batch).selectExpr(
        "*", "child.id AS component_id"
    )
    deduped_df = first_per_key(
        entries_df,
        COMPONENTS.key,
        [*LATEST_POLL_FIRST_ORDER, "pos"],
        ["team_key", "child", "entry"],
    )
    return deduped_df.selectExpr(
        "component_id",
        "team_key AS owner_team_key",
        f"{cut('child.name', MAX_COMPONENT_NAME_LENGTH)} AS name",
        "child.description",
        f"{canonical_json('entry')} AS raw_payload",
    )


def issue_components(batch: IssueBatch) -> DataFrame:
    """Return the distinct issue-component pairs."""
    return _get_first_occurrences(
        COMPONENT.complete_entries(batch), ISSUE_COMPONENTS, "child.id"
    )
