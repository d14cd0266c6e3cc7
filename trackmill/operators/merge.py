"""Idempotent merges on natural keys: upsert, insert-only and partial patch.

Each compares incoming rows with stored rows and returns a *merge result*: complete table rows with ``action``
set to created, updated or unchanged. Unmatched stored rows are excluded, so write cost scales with the size
of the change. Extra incoming columns are passed through for use in counts.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackmill.operators.joins import join_null_safe
from trackmill.storage.table import Table

SUPERSEDED = "superseded"
_CHANGED_COLUMN = "_differs"


def _join_on_key(
    left: DataFrame, right: DataFrame, table: Table, how: str
) -> DataFrame:
    if table.nullable_key:
        return join_null_safe(left, right, table.key, how)
    return left.join(right, table.key, how)


def _with_stored(stored: DataFrame, incoming: DataFrame, table: Table) -> DataFrame:
    """Add the existing values to each incoming row as the struct ``stored``, which is null for a new key."""
    non_key_sql = ", ".join(
        column for column in table.columns if column not in table.key
    )
    return _join_on_key(
        incoming,
        stored.selectExpr(*table.key, f"struct({non_key_sql}) AS stored"),
        table,
        "left",
    )


def _struct_sql(columns: Sequence[str], prefix: str = "") -> str:
    return f"struct({', '.join(f'{prefix}{column} AS {column}' for column in columns)})"


def _step_window_sql(table: Table, steps: Sequence[str]) -> str:
    return f"OVER (PARTITION BY {', '.join(table.key)} ORDER BY {', '.join(steps)})"


def filter_new_keys(stored: DataFrame, incoming: DataFrame, table: Table) -> DataFrame:
    """Return the incoming rows whose key is not in ``stored``."""
    return _join_on_key(incoming, stored.selectExpr(*table.key), table, "left_anti")


def insert_new(stored: DataFrame, incoming: DataFrame, table: Table) -> DataFrame:
    """Insert rows with new keys and ignore existing keys. ``incoming`` must have one row per key."""
    input_columns = incoming.columns
    defaults = [
        f"{table.default(column)} AS {column}"
        for column in table.columns
        if column not in input_columns
    ]
    return filter_new_keys(stored, incoming, table).selectExpr(
        "*", *defaults, "'created' AS action", f"true AS {_CHANGED_COLUMN}"
    )


def upsert(
    stored: DataFrame,
    incoming: DataFrame,
    table: Table,
    *,
    steps: Sequence[str] = (),
    on_match: Mapping[str, str] | None = None,
) -> DataFrame:
    """Insert new keys and update existing ones. Nulls overwrite stored values, and comparisons are null-safe.

    ``incoming`` must be unique by key, or by key and the ``steps`` columns. Each step is compared with the
    previous one, as if the steps were merged sequentially, but the table is read only once.

    ``on_match`` maps columns to SQL that combines both sides, such as ``least(seen_at, stored.seen_at)``.
    """
    input_columns = incoming.columns
    df = _with_stored(stored, incoming, table)
    if on_match:
        df = df.withColumns(
            {
                column: F.expr(f"IF(stored IS NULL, {column}, {expr})")
                for column, expr in on_match.items()
            }
        )

    update_columns = table.values + table.stamps
    previous_sql = f"IF(stored IS NULL, NULL, {_struct_sql(update_columns, 'stored.')})"
    if steps:
        previous_sql = f"coalesce(lag({_struct_sql(update_columns)}) {_step_window_sql(table, steps)}, {previous_sql})"
    insert_exprs = {
        column: column if column in input_columns else table.default(column)
        for column in table.kept
    }
    return df.selectExpr("*", f"{previous_sql} AS _before").selectExpr(
        *(column for column in input_columns if column not in table.kept),
        *(
            f"IF(stored IS NULL, {expr}, stored.{column}) AS {column}"
            for column, expr in insert_exprs.items()
        ),
        f"""CASE WHEN _before IS NULL THEN 'created'
                 WHEN {_struct_sql(table.values, "_before.")} <=> {_struct_sql(table.values)} THEN 'unchanged'
                 ELSE 'updated' END AS action""",
        f"NOT (_before <=> {_struct_sql(update_columns)}) AS {_CHANGED_COLUMN}",
    )


def patch(stored: DataFrame, patches: DataFrame, table: Table) -> DataFrame:
    """Update only the columns present in ``patches``; an explicit null clears the stored value.

    A patch may list columns to leave unchanged in the array ``omitted``. New keys start from the table defaults.
    """
    input_columns = patches.columns
    non_key_columns = [column for column in table.columns if column not in table.key]

    def build_patch_sql(column: str) -> str:
        fallback_sql = f"IF(stored IS NULL, {table.default(column)}, stored.{column})"
        if column not in input_columns:
            return fallback_sql
        if "omitted" in input_columns:
            return f"IF(array_contains(omitted, '{column}'), {fallback_sql}, {column})"
        return column

    patched = _with_stored(stored, patches, table).selectExpr(
        *table.key,
        *(f"{build_patch_sql(column)} AS {column}" for column in non_key_columns),
        "stored",
    )
    # Compare only the input columns: Catalyst derives 2**n constraints from a filter on n computed columns.
    compare_columns = [column for column in non_key_columns if column in input_columns]
    is_unchanged = f"stored IS NOT NULL AND {_struct_sql(compare_columns, 'stored.')} <=> {_struct_sql(compare_columns)}"
    return patched.selectExpr(
        *table.columns,
        f"CASE WHEN stored IS NULL THEN 'created' WHEN {is_unchanged} THEN 'unchanged' ELSE 'updated' END AS action",
        f"NOT ({is_unchanged}) AS {_CHANGED_COLUMN}",
    )


def fill_preserved_columns(
    merge_result: DataFrame, updates: DataFrame, table: Table
) -> DataFrame:
    """Set preserved columns from ``updates`` (one row per key), ignoring nulls and leaving ``action`` unchanged."""
    columns = [column for column in updates.columns if column not in table.key]
    joined = _join_on_key(
        merge_result,
        updates.selectExpr(*table.key, f"{_struct_sql(columns)} AS _new"),
        table,
        "left",
    )
    fill_exprs = {column: f"coalesce(_new.{column}, {column})" for column in columns}
    is_changed = " OR ".join(
        f"NOT ({expr} <=> {column})" for column, expr in fill_exprs.items()
    )
    overrides = fill_exprs | {_CHANGED_COLUMN: f"{_CHANGED_COLUMN} OR {is_changed}"}
    return joined.selectExpr(
        *(
            f"{overrides.get(column, column)} AS {column}"
            for column in merge_result.columns
        )
    )


def rows_to_write(
    merge_result: DataFrame, table: Table, steps: Sequence[str] = ()
) -> DataFrame:
    """Return the changed rows of a merge result. With ``steps``, flag all but the last per key as superseded."""
    changed = merge_result.where(_CHANGED_COLUMN).drop(_CHANGED_COLUMN)
    if not steps:
        return changed
    return changed.selectExpr(
        "*", f"lead(true, 1, false) {_step_window_sql(table, steps)} AS {SUPERSEDED}"
    )
