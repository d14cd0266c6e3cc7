"""Load individual tables from all landed issue documents, without a sync's bounds and key checks.

Loads are idempotent: reloading the same documents into the same warehouse changes nothing.
"""

from pyspark.sql import DataFrame, SparkSession

from trackmill.entities import children, dimensions, tables
from trackmill.entities.changes import field_changes
from trackmill.entities.directory import get_listed_sprint_ids
from trackmill.entities.issues import (
    ISSUE_COLUMNS,
    PARENT_REF_COLUMNS,
    merge_parent_refs,
    issue_rows,
    get_known_issues,
)
from trackmill.entities.membership import (
    MEMBERSHIP_COLUMNS,
    SPRINT_FIELD,
    sprint_intervals,
)
from trackmill.entities.users import USER_COLUMNS, extract_referenced_users
from trackmill.entities.worklog_feed import build_soft_delete_updates
from trackmill.operators.grouping import union_all
from trackmill.operators.joins import join_skewed
from trackmill.operators.merge import filter_new_keys, rows_to_write, upsert
from trackmill.session import run_concurrently
from trackmill.sources.batch import IssueBatch
from trackmill.sources.landing import DEFAULT_FIELDS, CustomFields, Landing
from trackmill.sources.pages import feed_entries
from trackmill.storage.scratch import checkpoint, materialize_as_parquet
from trackmill.storage.table import Table
from trackmill.storage.warehouse import Warehouse
from trackmill.sync.jobs import open_warehouse
from trackmill.sync.loading import (
    MergeTask,
    build_link_merge,
    build_table_merge,
    run_merges,
)


def _merge_and_read(
    warehouse: Warehouse, table: Table, source_df: DataFrame
) -> DataFrame:
    """Merge ``source_df`` into the table and return its key and value columns after the merge."""
    with warehouse.new_pass():
        warehouse.merge(table, source_df)
    return warehouse.read(table).selectExpr(*table.key, *table.values)


def sprint_membership(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    fields: CustomFields = DEFAULT_FIELDS,
) -> DataFrame:
    """Load sprint membership intervals; ``removed_at`` is null while the issue is still in the sprint."""
    landing = Landing(spark, data_dir, fields)
    batch = IssueBatch.read(landing, *MEMBERSHIP_COLUMNS, changes_of=[SPRINT_FIELD])
    intervals = sprint_intervals(
        batch, get_listed_sprint_ids(landing.table("sprint_pages"))
    )
    return _merge_and_read(
        Warehouse(spark, warehouse_dir), tables.SPRINT_INTERVALS, intervals
    )


def project_issues(
    spark: SparkSession, data_dir: str, *, fields: CustomFields = DEFAULT_FIELDS
) -> DataFrame:
    """Return one flattened, typed row per issue, from its latest valid copy."""
    landing = Landing(spark, data_dir, fields)
    issues = issue_rows(
        IssueBatch.scan(landing, *ISSUE_COLUMNS), landing.table("teams")
    )
    return issues.selectExpr(*tables.ISSUES.key, *tables.ISSUES.values)


def merge_issues(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    fields: CustomFields = DEFAULT_FIELDS,
) -> DataFrame:
    """Upsert the tracked teams' issues and return the issue table with each row's merge action.

    ``action`` is ``created``, ``updated``, ``unchanged``, or ``kept`` for a stored issue that was not fetched.
    """
    landing = Landing(spark, data_dir, fields)
    warehouse = open_warehouse(landing, warehouse_dir, [tables.ISSUES])
    source = issue_rows(
        IssueBatch.scan(landing, *ISSUE_COLUMNS), landing.table("teams")
    )
    target = warehouse.read(tables.ISSUES)
    upserted = warehouse.with_serials(
        tables.ISSUES,
        upsert(target, source.where("team_id IS NOT NULL"), tables.ISSUES),
    )
    with warehouse.new_pass():
        warehouse.append(tables.ISSUES, rows_to_write(upserted, tables.ISSUES))
    target_only = filter_new_keys(upserted, target, tables.ISSUES).selectExpr(
        "*", "'kept' AS action"
    )
    return (
        union_all([upserted, target_only])
        .select(*tables.ISSUES.columns, "action")
        .drop("last_poll")
    )


def load_field_changes(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Load deduplicated issue field changes, each with the poll in which it was first seen."""
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.new_pass():
        warehouse.merge(
            tables.FIELD_CHANGES,
            field_changes(IssueBatch.read(Landing(spark, data_dir), "histories")),
        )
    return warehouse.read(tables.FIELD_CHANGES).drop("source_run_id")


def load_comments(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the latest fetched version of each comment, with its rich text flattened."""
    batch = IssueBatch.read(Landing(spark, data_dir), "comments")
    return _merge_and_read(
        Warehouse(spark, warehouse_dir),
        tables.COMMENTS,
        children.extract_comments(batch),
    )


def load_worklogs(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the latest fetched version of each worklog, with its full payload."""
    batch = IssueBatch.read(Landing(spark, data_dir), "worklogs")
    return _merge_and_read(
        Warehouse(spark, warehouse_dir),
        tables.WORKLOGS,
        children.extract_worklogs(batch),
    )


def apply_worklog_deletions(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Load worklogs and soft-delete those with a deletion feed event after their last update."""
    landing = Landing(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.new_pass():
        warehouse.merge(
            tables.WORKLOGS,
            children.extract_worklogs(IssueBatch.read(landing, "worklogs")),
        )
    with warehouse.new_pass():
        updates = build_soft_delete_updates(
            warehouse.read(tables.WORKLOGS), feed_entries(landing.table("worklog_feed"))
        )
        warehouse.patch(tables.WORKLOGS, updates)
    return warehouse.read(tables.WORKLOGS).selectExpr(
        "worklog_id", "issue_id", "seconds", "updated_at", "is_deleted", "deleted_at"
    )


def load_attachments(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the latest fetched metadata for each attachment."""
    batch = IssueBatch.scan(Landing(spark, data_dir), "attachments")
    return _merge_and_read(
        Warehouse(spark, warehouse_dir),
        tables.ATTACHMENTS,
        children.extract_attachments(batch),
    )


def load_labels(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the label dimension and its issue bridge table; return the bridge with each label's key."""
    batch = IssueBatch.read(Landing(spark, data_dir), "labels")
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.new_pass():
        dimension_merge = build_table_merge(
            warehouse, tables.LABELS, lambda: children.extract_labels(batch)
        )
        bridge_merge = build_table_merge(
            warehouse, tables.ISSUE_LABELS, lambda: children.issue_labels(batch)
        )
        run_merges(warehouse, [dimension_merge, bridge_merge])
        dimensions.validate_unique_keys({tables.LABELS: warehouse.read(tables.LABELS)})
    return warehouse.read(tables.ISSUE_LABELS)


def load_components(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the component dimension and its issue bridge table; return the bridge joined to the dimension."""
    batch = IssueBatch.read(Landing(spark, data_dir), "components")
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.new_pass():
        dimension_merge = build_table_merge(
            warehouse, tables.COMPONENTS, lambda: children.extract_components(batch)
        )
        bridge_merge = build_table_merge(
            warehouse, tables.ISSUE_COMPONENTS, lambda: children.issue_components(batch)
        )
        run_merges(warehouse, [dimension_merge, bridge_merge])
    joined = join_skewed(
        warehouse.read(tables.ISSUE_COMPONENTS),
        warehouse.read(tables.COMPONENTS),
        ["component_id"],
    )
    return joined.selectExpr(*tables.ISSUE_COMPONENTS.key, *tables.COMPONENTS.values)


def load_issue_links(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Load one directed edge per link between known issues, regardless of which issue reported it."""
    landing = Landing(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    batch = IssueBatch.read(landing, "links")
    with warehouse.new_pass():
        build_link_merge(
            warehouse, batch, get_known_issues(batch, landing.table("stored_issues"))
        )()
    return warehouse.read(tables.LINKS).selectExpr(
        "link_id", *tables.LINKS.key, "direction"
    )


def user_dimension(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Load all issue assignees, reporters and creators, and authors of changes, attachments, comments or worklogs."""
    batch = IssueBatch.read(Landing(spark, data_dir), *USER_COLUMNS, with_content=False)
    return _merge_and_read(
        Warehouse(spark, warehouse_dir), tables.USERS, extract_referenced_users(batch)
    )


def _overlay_merges(
    warehouse: Warehouse, landing: Landing, batch: IssueBatch
) -> list[MergeTask]:
    site_pages = landing.table("site_pages")
    return [
        build_table_merge(
            warehouse,
            dim.table,
            lambda dim=dim: dimensions.merge_dimension_sources(dim, site_pages, batch),
        )
        for dim in dimensions.DIMENSIONS
    ]


def overlay_embedded_dimensions(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Load issue types, statuses and priorities from both site lists and issues, so every foreign key resolves."""
    landing = Landing(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    batch = IssueBatch.read(landing, *dimensions.DIMENSION_COLUMNS)
    with warehouse.new_pass():
        run_merges(warehouse, _overlay_merges(warehouse, landing, batch))
    dimension_rows = dimensions.union_dimensions(
        warehouse.read(dim.table) for dim in dimensions.DIMENSIONS
    )
    return dimension_rows.selectExpr(
        *dimensions.LISTING_COLUMNS, "source", "source_poll AS poll_no"
    )


def resolve_dimension_keys(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    output_dir: str | None = None,
    fields: CustomFields = DEFAULT_FIELDS,
) -> DataFrame:
    """Write a star schema: four dimensions and an issue fact table that references them by surrogate key.

    Returns each issue's surrogate keys and the corresponding names from the dimensions.
    """
    landing = Landing(spark, data_dir, fields)
    warehouse = Warehouse(spark, warehouse_dir)
    batch = IssueBatch.read(
        landing,
        *ISSUE_COLUMNS,
        *dimensions.DIMENSION_COLUMNS,
        *USER_COLUMNS,
        with_content=False,
    )
    with warehouse.new_pass():
        user_merge = build_table_merge(
            warehouse, tables.USERS, lambda: extract_referenced_users(batch)
        )
        run_merges(warehouse, [user_merge, *_overlay_merges(warehouse, landing, batch)])
        dimension_dfs = {
            table: warehouse.read(table)
            for table in set(dimensions.DIMENSION_ROLES.values())
        }
        issues_with_keys = dimensions.add_surrogate_keys(
            issue_rows(batch, landing.table("teams")), dimension_dfs
        )
        jobs = {
            "fact": lambda: materialize_as_parquet(issues_with_keys, output_dir),
            "keys": lambda: dimensions.validate_unique_keys(dimension_dfs),
        }
        fact = run_concurrently(spark, jobs)["fact"]
        dimensions.validate_foreign_keys(fact)
    return dimensions.join_dimension_names(fact, dimension_dfs)


def resolve_parent_and_epic(
    spark: SparkSession, data_dir: str, *, fields: CustomFields = DEFAULT_FIELDS
) -> DataFrame:
    """Resolve each known issue's parent and epic. An unresolved reference never clears an existing value."""
    landing = Landing(spark, data_dir, fields)
    batch = IssueBatch.read(landing, *PARENT_REF_COLUMNS)
    stored_issues = landing.table("stored_issues")
    parent_refs = merge_parent_refs(
        batch,
        checkpoint(get_known_issues(batch, stored_issues, "issue_key")),
        stored_issues,
    )
    return parent_refs.selectExpr("issue_id", "issue_key", "parent_id", "epic_id")
