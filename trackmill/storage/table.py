"""Warehouse table definitions."""

from collections.abc import Mapping, Sequence


def _parse_column_types(ddl: str) -> dict[str, str]:
    return dict(column.split() for column in ddl.split(",") if column.strip())


class Table:
    """A flat table's schema and the merge behavior of each column. Columns are given as Spark DDL.

    key:
        The natural key. With ``nullable_key``, keys are matched using null-safe equality.
    values:
        Columns that are compared with the stored row and overwritten, including with nulls.
    stamps:
        Metadata columns that are also overwritten, but a change to them alone does not count as an update.
    kept:
        Columns set on insert, from the incoming row or else from ``defaults``, and preserved by
        later upserts: provenance, surrogate keys and columns owned by other jobs.
    serial:
        Optional auto-increment column from ``kept``. Inserted rows get a value greater than any stored one.
    sparse_serial:
        Allow large gaps in the serial, so that each task can assign IDs independently as it writes.
    insert_only:
        Existing rows are never updated.
    partitioned_by:
        Optional key column used to subpartition the rows of each pass.
    """

    def __init__(
        self,
        name: str,
        *,
        key: str,
        values: str = "",
        stamps: str = "",
        kept: str = "",
        defaults: Mapping[str, str] | None = None,
        serial: str | None = None,
        sparse_serial: bool = False,
        insert_only: bool = False,
        nullable_key: bool = False,
        partitioned_by: str | None = None,
    ):
        self.name = name
        self.types = _parse_column_types(",".join((key, values, stamps, kept)))
        self.columns = list(self.types)
        self.key = list(_parse_column_types(key))
        self.values = list(_parse_column_types(values))
        self.stamps = list(_parse_column_types(stamps))
        self.kept = list(_parse_column_types(kept))
        self.serial = serial
        self.sparse_serial = sparse_serial
        self.insert_only = insert_only
        self.nullable_key = nullable_key
        self.partitioned_by = partitioned_by
        self._defaults = dict(defaults or {})

    def __repr__(self) -> str:
        return f"Table({self.name!r})"

    def ddl(self, columns: Sequence[str]) -> str:
        return ", ".join(f"{column} {self.types[column]}" for column in columns)

    @property
    def schema(self) -> str:
        return self.ddl(self.columns)

    def exported(self, name: str, extra_value_columns: Sequence[str] = ()) -> "Table":
        """Return a definition for export, without ``stamps`` and with the given ``kept`` columns moved to ``values``."""
        return Table(
            name,
            key=self.ddl(self.key),
            values=self.ddl([*self.values, *extra_value_columns]),
            kept=self.ddl(
                [column for column in self.kept if column not in extra_value_columns]
            ),
            defaults=self._defaults,
            serial=self.serial,
            insert_only=self.insert_only,
            nullable_key=self.nullable_key,
        )

    def default(self, column: str) -> str:
        """Return the SQL expression for a column's default, used when an inserted row supplies no value."""
        return f"CAST({self._defaults.get(column, 'NULL')} AS {self.types[column]})"
