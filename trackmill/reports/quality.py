"""Data quality reports on dropped records, missing data and unresolved references."""

from pyspark.sql import DataFrame

from trackmill.entities.changes import CHANGE_ORDER
from trackmill.entities.children import (
    ATTACHMENT,
    CHILD_KINDS,
    COMMENT,
    COMPONENT,
    LABEL,
    MAX_LABEL_LENGTH,
    WORKLOG,
    ChildKind,
)
from trackmill.functions.payloads import json_type
from trackmill.functions.text import cut
from trackmill.operators.grouping import last_per_key, summarize, union_all
from trackmill.operators.joins import join_skewed
from trackmill.operators.ordering import lead_row, with_window_measures, row_number
from trackmill.sources.batch import PAGE_JOIN_KEYS, IssueBatch
from trackmill.sources.documents import FETCH_ORDER
from trackmill.sources.pages import PAGED_LISTS
from trackmill.storage.scratch import checkpoint

_PAGED_KINDS = (COMMENT, WORKLOG)

# Changelog fields that can be checked for gaps, mapped to the issue column holding their current value.
CHAINED_FIELDS = {
    "status": "status_id",
    "assignee": "assignee_id",
    "priority": "priority_id",
}


def _entry_outcomes_sql(kind: ChildKind, entries_sql: str) -> str:
    """Build a SQL expression that maps each list entry to a (kind, outcome) struct."""
    children_sql = f"transform({entries_sql}, entry -> {kind.typed('entry')})"
    outcome_sql = (
        f"struct('{kind.name}' AS kind, coalesce({kind.defect}, 'KEPT') AS outcome)"
    )
    return f"coalesce(transform({children_sql}, child -> {outcome_sql}), array())"


def child_outcomes(batch: IssueBatch) -> DataFrame:
    """Count kept and dropped entries per team, child kind and drop reason.

    Every occurrence of an entry is counted. A paginated list is read once and weighted by the number of
    issue snapshots that share it.
    """
    key_cols = ["team_key", "issue_id", "kind", "outcome"]
    embedded_exprs = (
        _entry_outcomes_sql(
            kind,
            (
                f"IF({kind.paged.truncated}, NULL, {kind.column})"
                if kind.paged
                else kind.column
            ),
        )
        for kind in CHILD_KINDS
    )
    embedded_outcomes = (
        batch.copies.selectExpr(
            "fetch_id",
            "team_key",
            "issue_id",
            f"concat({', '.join(embedded_exprs)}) AS outcomes",
        )
        .distinct()
        .selectExpr("team_key", "issue_id", "inline(outcomes)", "1L AS entries")
    )

    pages = union_all(
        batch.pages_of(kind.paged).selectExpr(
            *PAGE_JOIN_KEYS,
            "page_id",
            f"{_entry_outcomes_sql(kind, 'entries')} AS outcomes",
        )
        for kind in _PAGED_KINDS
    )
    paged_entries = pages.distinct().selectExpr(*PAGE_JOIN_KEYS, "inline(outcomes)")
    entry_counts = summarize(
        paged_entries, [*PAGE_JOIN_KEYS, "kind", "outcome"], "count(*) AS found"
    )
    truncated = union_all(
        batch.copies.where(kind.paged.truncated).selectExpr(
            "issue_id", *FETCH_ORDER, f"'{kind.name}' AS kind"
        )
        for kind in _PAGED_KINDS
    )
    snapshot_counts = summarize(
        truncated,
        [*PAGE_JOIN_KEYS, "kind", "team_key"],
        "count(DISTINCT fetch_id) AS copies",
    )
    paged_outcomes = snapshot_counts.join(
        entry_counts, [*PAGE_JOIN_KEYS, "kind"]
    ).selectExpr(*key_cols, "copies * found AS entries")

    return summarize(
        embedded_outcomes.unionByName(paged_outcomes),
        ["team_key", "kind", "outcome"],
        "sum(entries) AS entries",
        "count(DISTINCT issue_id) AS issues",
    )


def find_incomplete_lists(batch: IssueBatch) -> DataFrame:
    """Return truncated lists whose pages contain fewer distinct entries than the issue's reported total.

    These lists load without error if the ingested pages are readable, so the missing entries are silently lost.
    Entries are deduplicated by id, falling back to page and position when there is no id.
    """
    list_keys = [*PAGE_JOIN_KEYS, "resource"]
    reported_dfs, ingested_dfs = [], []
    for paged in PAGED_LISTS:
        key_exprs = [*PAGE_JOIN_KEYS, f"'{paged.resource}' AS resource"]
        reported_dfs.append(
            batch.copies.where(paged.truncated).selectExpr(
                *key_exprs, f"{paged.total} AS total"
            )
        )
        entries = batch.pages_of(paged).selectExpr(
            *key_exprs, "page_id", "posexplode_outer(entries) AS (pos, entry)"
        )
        entry_id_sql = f"coalesce(concat('id ', {paged.member('entry', 'id')}), concat(page_id, ' at ', pos))"
        ingested_dfs.append(
            entries.selectExpr(*list_keys, "page_id", f"{entry_id_sql} AS entry_id")
        )
    list_counts = summarize(
        union_all([*reported_dfs, *ingested_dfs]),
        list_keys,
        "max(total) AS reported",
        "count(DISTINCT page_id) AS pages",
        "count(DISTINCT entry_id) AS entries",
    )
    return list_counts.where("entries < reported")


def unresolved_references(
    batch: IssueBatch, known_issues: DataFrame, sprints: DataFrame
) -> DataFrame:
    """Return parent, epic, link and sprint references in each issue's latest snapshot whose ``target`` is missing."""
    linked_issue_sql = "coalesce(link.outwardIssue.id, link.inwardIssue.id)"
    target_exprs = {
        "parent": "array(named_parent)",
        "epic": "array(named_epic)",
        "link": f"transform(coalesce(links, array()), link -> IF(link.id IS NULL, NULL, {linked_issue_sql}))",
        "sprint": "CAST(current_sprints AS ARRAY<STRING>)",
    }
    references_sql = ", ".join(
        f"transform(array_compact({ids}), id -> struct('{kind}' AS kind, id AS target))"
        for kind, ids in target_exprs.items()
    )
    snapshots = batch.copies.selectExpr(
        "issue_id", *FETCH_ORDER, f"array_distinct(concat({references_sql})) AS named"
    )
    references = (
        batch.with_copies(snapshots)
        .latest("named")
        .selectExpr("issue_id", "inline(named)")
    )
    known_targets = known_issues.selectExpr(
        "stack(3, 'parent', issue_id, 'link', issue_id, 'epic', issue_key) AS (kind, target)"
    ).unionByName(sprints.selectExpr("'sprint' AS kind", "string(sprint_id) AS target"))
    return join_skewed(
        references, known_targets, ["kind", "target"], "left_anti"
    ).selectExpr("issue_id", "kind", "target")


def _fully_paged_copies(batch: IssueBatch, kind: ChildKind) -> DataFrame:
    """Return truncated snapshots whose pages contain at least the reported number of entries for ``kind``."""
    pages = batch.pages_of(kind.paged).selectExpr(
        *PAGE_JOIN_KEYS, "page_id", "array_size(entries) AS length"
    )
    entry_counts = summarize(pages.distinct(), PAGE_JOIN_KEYS, "sum(length) AS length")
    truncated = batch.copies.where(kind.paged.truncated)
    return (
        join_skewed(truncated, entry_counts, PAGE_JOIN_KEYS)
        .where(f"length >= {kind.paged.total}")
        .drop("length")
    )


def find_removed_children(batch: IssueBatch) -> DataFrame:
    """Return previously seen child records that are absent from their issue's latest snapshot.

    ``missed_at`` is when the removal was first observed. A snapshot with an incomplete list cannot confirm
    a removal, so it is skipped for that list.
    """
    child_dfs, snapshot_dfs = [], []
    for kind in (COMMENT, WORKLOG, ATTACHMENT, COMPONENT, LABEL):
        snapshots = batch.copies
        sequence_sql = "'all' AS sequence"
        if kind.paged:
            snapshots = snapshots.where(f"NOT {kind.paged.truncated}").unionByName(
                _fully_paged_copies(batch, kind)
            )
            sequence_sql = f"'{kind.name}' AS sequence"
        child_key_sql = (
            f"nullif({cut('child', MAX_LABEL_LENGTH)}, '')"
            if kind is LABEL
            else "child.id"
        )
        child_dfs.append(
            kind.entries(batch.with_copies(snapshots)).selectExpr(
                "issue_id",
                f"'{kind.name}' AS kind",
                f"{child_key_sql} AS child",
                sequence_sql,
                *FETCH_ORDER,
            )
        )
        if kind.paged or kind is LABEL:
            snapshot_dfs.append(
                snapshots.selectExpr(
                    "issue_id", sequence_sql, *FETCH_ORDER, "fetched_at"
                )
            )

    last_seen = last_per_key(
        union_all(child_dfs).where("child IS NOT NULL"),
        ["issue_id", "kind", "child"],
        FETCH_ORDER,
    )
    next_fetches = with_window_measures(
        union_all(snapshot_dfs).distinct(),
        ["issue_id", "sequence"],
        FETCH_ORDER,
        next_copy=lead_row("fetched_at"),
    ).selectExpr("fetch_id", "sequence", "next_copy.fetched_at AS missed_at")
    return join_skewed(
        last_seen, next_fetches.where("missed_at IS NOT NULL"), ["fetch_id", "sequence"]
    ).selectExpr("issue_id", "kind", "child", "poll_no AS last_seen_poll", "missed_at")


def membership_verdicts(
    intervals: DataFrame, tracker_memberships: DataFrame, fetched_issues: DataFrame
) -> DataFrame:
    """Reconcile open sprint intervals against the tracker's (sprint, issue) pairs, for the sprints it lists."""
    membership_keys = ["sprint_id", "issue_id"]
    relevant_intervals = join_skewed(
        intervals,
        tracker_memberships.select("sprint_id").distinct(),
        ["sprint_id"],
        "left_semi",
    )
    memberships = summarize(
        union_all(
            [
                relevant_intervals,
                tracker_memberships.selectExpr(*membership_keys, "true AS is_listed"),
            ]
        ),
        membership_keys,
        "count(is_listed) > 0 AS is_listed",
        "count(added_at) > 0 AS is_rebuilt",
        "min(added_at) FILTER (WHERE removed_at IS NULL) AS open_since",
    ).where("is_listed OR open_since IS NOT NULL")
    fetched = fetched_issues.selectExpr("issue_id", "true AS is_fetched").distinct()
    return join_skewed(memberships, fetched, ["issue_id"], "left").selectExpr(
        *membership_keys,
        """CASE WHEN open_since IS NOT NULL THEN IF(is_listed, 'AGREE', 'ONLY_REBUILT')
                WHEN is_fetched IS NULL THEN 'NOT_FETCHED'
                WHEN is_rebuilt THEN 'CLOSED' ELSE 'ONLY_TRACKER' END AS verdict""",
        "open_since",
    )


def history_gaps(changes: DataFrame, issues: DataFrame) -> DataFrame:
    """Return changes whose new value differs from the next change's old value, or the current value if last."""
    tracked_changes = changes.where(
        f"field_name IN {tuple(CHAINED_FIELDS)}"
    ).selectExpr("issue_id", "field_name", *CHANGE_ORDER, "from_id", "to_id")
    ordered = with_window_measures(
        tracked_changes,
        ["issue_id", "field_name"],
        CHANGE_ORDER,
        change_no=row_number(),
        next_change=lead_row("from_id"),
    )
    current_value_cases = " ".join(
        f"WHEN '{field}' THEN {column}" for field, column in CHAINED_FIELDS.items()
    )
    return (
        join_skewed(
            ordered,
            issues.selectExpr("issue_id", *CHAINED_FIELDS.values()),
            ["issue_id"],
        )
        .selectExpr(
            "issue_id",
            "field_name",
            "int(change_no) AS change_no",
            "changed_at",
            "nullif(to_id, '') AS left_value",
            f"nullif(IF(next_change IS NULL, CASE field_name {current_value_cases} END, next_change.from_id), '') AS found_value",
            "next_change IS NULL AS is_last",
        )
        .where("NOT (left_value <=> found_value)")
    )


def profile_fields(untyped_snapshots: DataFrame) -> DataFrame:
    """Count snapshots and teams per poll, field and JSON type, with the fraction of the poll's snapshots covered.

    Snapshots have few distinct schemas, so they are pre-aggregated by schema before the fields are exploded.
    """
    field_type_sql = (
        f"struct(field.key AS field_name, {json_type('field.value')} AS json_type)"
    )
    schema_sql = f"transform(map_entries(fields), field -> {field_type_sql})"
    schema_counts = checkpoint(
        summarize(
            untyped_snapshots.selectExpr(*FETCH_ORDER, f"{schema_sql} AS shape"),
            ["poll_no", "team_key", "shape"],
            "count(DISTINCT fetch_id) AS copies",
        )
    )
    field_counts = summarize(
        schema_counts.selectExpr("*", "inline(shape)"),
        ["poll_no", "field_name", "json_type"],
        "sum(copies) AS copies",
        "count(DISTINCT team_key) AS team_count",
    )
    poll_totals = summarize(schema_counts, ["poll_no"], "sum(copies) AS total")
    return join_skewed(field_counts, poll_totals, ["poll_no"]).selectExpr(
        "* EXCEPT (total)", "copies / total AS share"
    )
