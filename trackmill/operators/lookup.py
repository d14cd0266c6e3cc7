"""Bulk lookup of references by id or key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from trackmill.functions.text import parse_digits
from trackmill.operators.grouping import last_per_key


def resolve_references(
    references: DataFrame,
    records: DataFrame,
    id_column: str,
    key_column: str | None = None,
    order: Sequence[str] = (),
    *,
    numeric: bool = False,
) -> DataFrame:
    """Return each distinct, non-null ``reference`` with its matching record and ``matched_by``: ID, KEY or NONE.

    Id matches take precedence over key matches. If records share a key, the last by ``order`` is used. With
    ``numeric``, ids are compared as numbers, so '007' matches 7.
    """
    unpivot_sql = f"""stack(2, 'ID', string({id_column}), 'KEY', string({key_column or "NULL"}))
        AS (matched_by, _name)"""
    candidates = records.selectExpr(unpivot_sql, "*").where("_name IS NOT NULL")
    lookup = last_per_key(candidates, ["_name"], ["matched_by = 'ID'", *order])
    distinct_references = (
        references.select("reference").where("reference IS NOT NULL").distinct()
    )
    join_key = (
        f"coalesce(string({parse_digits('reference')}), reference)"
        if numeric
        else "reference"
    )
    joined = distinct_references.selectExpr("*", f"{join_key} AS _name").join(
        lookup, "_name", "left"
    )
    return joined.drop("_name").fillna({"matched_by": "NONE"})
