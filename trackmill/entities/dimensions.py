"""Issue type, status and priority dimensions, built from site-wide listings and entries embedded in issues."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from trackmill.entities.tables import ISSUE_TYPES, PRIORITIES, STATUSES, USERS
from trackmill.operators.grouping import (
    first_per_key,
    last_per_key,
    summarize,
    union_all,
)
from trackmill.operators.joins import join_skewed
from trackmill.sources import shapes
from trackmill.sources.batch import IssueBatch
from trackmill.sources.documents import FETCH_ORDER
from trackmill.sources.pages import (
    PAGE_ORDER,
    explode_page_entries,
    read_list_pages,
    filter_site_pages,
)
from trackmill.storage.table import Table

# Within a poll, the site-wide listing is loaded first and entries embedded in issues overwrite it.
DIMENSION_STEPS = ["poll_no", "is_embedded"]


class KeyIntegrityError(RuntimeError):
    """Raised when a dimension has duplicate surrogate keys or a fact references a missing dimension row."""


@dataclass(frozen=True)
class Dimension:
    """A site-wide dimension: its table, source column in issue snapshots, schema and SQL value expressions."""

    table: Table
    embedded_as: str
    shape: str
    values: tuple[str, ...]

    @property
    def entity_type(self) -> str:
        return self.table.name.upper()

    def pages(self, site_pages_df: DataFrame) -> DataFrame:
        """Parse this dimension's raw listing pages, adding ``readable`` and ``entries``."""
        return read_list_pages(
            filter_site_pages(site_pages_df, self.table.name), self.shape
        )

    def listed(self, pages_df: DataFrame) -> DataFrame:
        """Return the last entry per ID and poll from the listing pages."""
        entries_df = (
            explode_page_entries(pages_df)
            .selectExpr("*", "entry.id")
            .where("id IS NOT NULL")
        )
        return self._rows(
            last_per_key(entries_df, ["id", "poll_no"], PAGE_ORDER, ["entry"]),
            embedded=False,
        )

    def embedded(self, batch: IssueBatch) -> DataFrame:
        """Return the first entry per ID and poll embedded in the issue snapshots."""
        column = self.embedded_as
        entries_df = batch.copies.selectExpr(
            *FETCH_ORDER, f"{column} AS entry", f"{column}.id"
        )
        deduped_df = first_per_key(
            entries_df.where("id IS NOT NULL"),
            ["id", "poll_no"],
            FETCH_ORDER,
            ["entry"],
        )
        return self._rows(deduped_df, embedded=True)

    def _rows(self, entries_df: DataFrame, *, embedded: bool) -> DataFrame:
        return entries_df.selectExpr(
            "id",
            "coalesce(entry.name, '') AS name",
            *self.values,
            f"'{'EMBEDDED' if embedded else 'LIST'}' AS source",
            "poll_no AS source_poll",
            "poll_no",
            f"{embedded} AS is_embedded",
        )


ISSUE_TYPE = Dimension(
    ISSUE_TYPES,
    "issue_type",
    shapes.ISSUE_TYPE,
    ("coalesce(entry.subtask, false) AS is_subtask", "entry.iconUrl AS icon_url"),
)
STATUS = Dimension(
    STATUSES,
    "status",
    shapes.STATUS,
    (
        "coalesce(entry.statusCategory.key, '') AS category_key",
        "entry.statusCategory.name AS category_name",
    ),
)
PRIORITY = Dimension(
    PRIORITIES, "priority", shapes.PRIORITY, ("entry.iconUrl AS icon_url",)
)
DIMENSIONS = (ISSUE_TYPE, STATUS, PRIORITY)

# Batch columns required by ``Dimension.embedded``.
DIMENSION_COLUMNS = tuple(dimension.embedded_as for dimension in DIMENSIONS)

# Columns that describe an entry in the output of ``union_dimensions``.
LISTING_COLUMNS = (
    "entity_type",
    "id",
    "name",
    "is_subtask",
    "icon_url",
    "category_key",
    "category_name",
)

# Dimension table for each foreign key role on an issue: ``<role>_id`` maps to the surrogate key ``<role>_ref``.
DIMENSION_ROLES = {
    "type": ISSUE_TYPES,
    "status": STATUSES,
    "priority": PRIORITIES,
    "assignee": USERS,
    "reporter": USERS,
    "creator": USERS,
}


def merge_dimension_sources(
    dimension: Dimension, site_pages_df: DataFrame, batch: IssueBatch
) -> DataFrame:
    """Return one row per ID from its latest poll, preferring embedded over listed entries even if less complete."""
    entries_df = dimension.listed(dimension.pages(site_pages_df)).unionByName(
        dimension.embedded(batch)
    )
    return last_per_key(entries_df, ["id"], DIMENSION_STEPS)


def union_dimensions(dimension_dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the three ``DIMENSIONS`` and add ``entity_type``. Columns that do not apply are null."""
    return union_all(
        df.selectExpr(f"'{dimension.entity_type}' AS entity_type", "*")
        for dimension, df in zip(DIMENSIONS, dimension_dfs, strict=True)
    )


def add_surrogate_keys(
    issues_df: DataFrame, dimensions: Mapping[Table, DataFrame]
) -> DataFrame:
    """Add a surrogate key for each of the ``DIMENSION_ROLES``, or null if the ID is not in the dimension."""
    for role, table in DIMENSION_ROLES.items():
        keys_df = dimensions[table].selectExpr(
            f"{table.key[0]} AS {role}_id", f"ref AS {role}_ref"
        )
        issues_df = join_skewed(issues_df, keys_df, [f"{role}_id"], "left")
    return issues_df


def join_dimension_names(
    fact_df: DataFrame, dimensions: Mapping[Table, DataFrame]
) -> DataFrame:
    """Return each issue from ``add_surrogate_keys`` with its surrogate keys and their dimension names."""
    key_columns = [f"{role}_ref" for role in DIMENSION_ROLES]
    enriched_df = fact_df.selectExpr("issue_id", *key_columns)
    name_columns = []
    for role, table in DIMENSION_ROLES.items():
        columns_by_alias = {
            f"{role}_name": "display_name" if table is USERS else "name"
        }
        if table is STATUSES:
            columns_by_alias["status_category"] = "category_key"
        select_exprs = (
            f"{column} AS {alias}" for alias, column in columns_by_alias.items()
        )
        lookup_df = dimensions[table].selectExpr(f"ref AS {role}_ref", *select_exprs)
        enriched_df = join_skewed(enriched_df, lookup_df, [f"{role}_ref"], "left")
        name_columns += columns_by_alias
    return enriched_df.selectExpr("issue_id", *key_columns, *name_columns)


def validate_unique_keys(dimensions: Mapping[Table, DataFrame]) -> None:
    """Raise if distinct IDs in a dimension share a surrogate key. Multiple versions of a row are allowed."""
    keys_df = union_all(
        df.selectExpr(f"'{table.name}' AS name", "ref", f"{table.key[0]} AS id")
        for table, df in dimensions.items()
    )
    duplicate = (
        summarize(keys_df, ["name", "ref"], "count(DISTINCT id) AS holders")
        .where("holders > 1")
        .first()
    )
    if duplicate:
        raise KeyIntegrityError(
            f"{duplicate.holders} rows of {duplicate.name} have the surrogate key {duplicate.ref}"
        )


def validate_foreign_keys(fact_df: DataFrame) -> None:
    """Raise if an issue from ``add_surrogate_keys`` has a dimension ID with no matching surrogate key."""
    orphan_row = fact_df.where(
        " OR ".join(
            f"({role}_id IS NOT NULL AND {role}_ref IS NULL)"
            for role in DIMENSION_ROLES
        )
    ).first()
    if orphan_row:
        raise KeyIntegrityError(
            f"issue {orphan_row.issue_id} refers to a dimension row that is missing"
        )
