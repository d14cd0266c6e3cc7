"""Warehouse tables stored as plain Parquet, partitioned by the pass that wrote the rows.

A pass appends only inserted or updated rows, then commits by appending an audit row to ``passes``. A failed pass
has no audit row, so readers ignore its data. A table's current rows can be queried with plain SQL::

    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY issue_id ORDER BY pass_no DESC) AS version
        FROM parquet.`/warehouse/issues` SEMI JOIN parquet.`/warehouse/passes` USING (pass_no)
        WHERE NOT superseded
    ) WHERE version = 1

Concurrent writers are not supported.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from trackmill.functions.times import moment
from trackmill.operators import merge
from trackmill.operators.grouping import last_per_key
from trackmill.operators.joins import prefilter_by_keys
from trackmill.operators.ordering import number_rows
from trackmill.storage.files import Location
from trackmill.storage.scratch import checkpoint, new_scratch_folder
from trackmill.storage.table import Table

# Session config key and default for the table size above which scans are prefiltered.
PREFILTER_BYTES = "spark.trackmill.prefilterBytes"
_DEFAULT_PREFILTER_BYTES = 2**30

_PASSES_SCHEMA = "pass_no bigint, started_at timestamp, finished_at timestamp, last_serials map<string, bigint>"


class Warehouse:
    """Reads and writes the tables under ``root``, which defaults to a new shared scratch directory.

    Writes must run inside ``new_pass()``, at most once per table. Different tables may be written from different threads.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            Location(spark, root) if root else new_scratch_folder(spark, "warehouse")
        )
        self._log = self.root / "passes"
        commits = (
            sorted(spark.read.schema(_PASSES_SCHEMA).parquet(self._log.path).collect())
            if self._log.exists()
            else []
        )
        self._finished = {row.pass_no for row in commits}
        self._last_serials = dict(commits[-1].last_serials) if commits else {}
        self._running: int | None = None

    @contextmanager
    def new_pass(self) -> Iterator["Warehouse"]:
        """Start a pass whose writes become visible to other readers once the block exits without an error."""
        started_at = datetime.now(UTC)
        previous_serials = dict(self._last_serials)
        # Timestamp-based pass numbers avoid collisions with partitions left by a failed pass.
        self._running = max(
            int(started_at.timestamp() * 1e6), max(self._finished, default=0) + 1
        )
        try:
            yield self
            serial_entries = ", ".join(
                f"'{name}', {last_serial}L"
                for name, last_serial in self._last_serials.items()
            )
            self.spark.sql(
                f"""SELECT {self._running}L AS pass_no, {moment(started_at)} AS started_at,
                    current_timestamp() AS finished_at, CAST(map({serial_entries}) AS MAP<STRING, BIGINT>) AS last_serials"""
            ).write.parquet(self._log.path, mode="append")
            self._finished.add(self._running)
        except BaseException:
            self._last_serials = previous_serials
            raise
        finally:
            self._running = None

    def passes_of(self, table: Table) -> list[int]:
        """Return the committed or currently running passes that wrote to the table, in ascending order."""
        names = (
            name.removeprefix("pass_no=") for name in (self.root / table.name).names()
        )
        return sorted(
            {int(name) for name in names if name.isdigit()}
            & {*self._finished, self._running}
        )

    def holds(self, table: Table) -> bool:
        """Return whether the table has been written, even if it is empty."""
        return bool(self.passes_of(table))

    def _scan(self, table: Table, passes: Sequence[int]) -> DataFrame:
        if not passes:
            null_columns = ", ".join(
                f"CAST(NULL AS {dtype}) AS {column}"
                for column, dtype in table.types.items()
            )
            return self.spark.sql(f"SELECT {null_columns}, 0L AS pass_no WHERE false")
        reader = self.spark.read.schema(
            f"{table.schema}, {merge.SUPERSEDED} boolean, pass_no bigint"
        )
        df = reader.parquet((self.root / table.name).path)
        visible_rows = df.where(
            f"pass_no IN ({', '.join(map(str, passes))}) AND NOT {merge.SUPERSEDED}"
        )
        return visible_rows.drop(merge.SUPERSEDED)

    def _is_large(self, table: Table) -> bool:
        folder = self.root / table.name
        threshold = int(
            self.spark.conf.get(PREFILTER_BYTES, str(_DEFAULT_PREFILTER_BYTES))
        )
        return folder.exists() and folder.size() > threshold

    def _near(self, table: Table, df: DataFrame, near: DataFrame | None) -> DataFrame:
        if near is None or not self._is_large(table):
            return df
        filter_keys = near.selectExpr(
            *(f"CAST({column} AS {table.types[column]})" for column in near.columns)
        )
        return prefilter_by_keys(df, filter_keys, near.columns)

    def versions(self, table: Table, near: DataFrame | None = None) -> DataFrame:
        """Return every version of the table's rows, with its ``pass_no``.

        ``near`` is an approximate prefilter on a subset of the table's columns. Matching rows are always
        returned. For large tables, most other rows are dropped during the scan, before any shuffle.
        """
        return self._near(table, self._scan(table, self.passes_of(table)), near)

    def read(
        self, table: Table, near: DataFrame | None = None, *, since_pass: int = 0
    ) -> DataFrame:
        """Return a snapshot of the current rows, optionally only those written in or after ``since_pass``.

        Later writes do not affect the result. ``near`` works as in ``versions``, but may contain only key columns.
        """
        passes = [pass_no for pass_no in self.passes_of(table) if pass_no >= since_pass]
        df = self._near(table, self._scan(table, passes), near)
        current = (
            df
            if table.insert_only or len(passes) < 2
            else last_per_key(df, table.key, ["pass_no"])
        )
        return current.selectExpr(*table.columns)

    def _merge_sides(
        self, table: Table, incoming: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the stored and incoming sides of a merge, prefiltering a large table by the incoming keys."""
        if not self._is_large(table):
            return self.read(table), incoming
        incoming = checkpoint(incoming)
        return self.read(table, near=incoming.selectExpr(*table.key)), incoming

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows without change detection; each supersedes the stored row with the same key.

        Missing columns are filled with nulls. Files are sorted by key so that point lookups can skip data using
        Parquet statistics. Returns the written rows, including any extra columns.
        """
        if self._running is None:
            raise RuntimeError("writes belong inside new_pass()")
        input_columns = df.columns
        observation = Observation()
        df = df.selectExpr(
            *(
                f"CAST({name if name in input_columns else 'NULL'} AS {dtype}) AS {name}"
                for name, dtype in table.types.items()
            ),
            *(name for name in input_columns if name not in table.types),
            *(
                []
                if merge.SUPERSEDED in input_columns
                else [f"false AS {merge.SUPERSEDED}"]
            ),
        )
        if table.partitioned_by:
            df = df.hint("rebalance", table.partitioned_by)
        df = df.sortWithinPartitions(*table.key)
        if table.serial:
            df = df.observe(observation, F.expr(f"max({table.serial}) AS last"))
        folder = (self.root / table.name / f"pass_no={self._running}").path
        df.write.parquet(folder, partitionBy=table.partitioned_by)
        if table.serial:
            self._last_serials[table.name] = max(
                observation.get.get("last") or 0, self._last_serials.get(table.name, 0)
            )
        return self.spark.read.schema(df.schema).parquet(folder).drop(merge.SUPERSEDED)

    def with_serials(self, table: Table, df: DataFrame) -> DataFrame:
        """Fill null serials with new, unused IDs. Sparse serials are nondeterministic until written."""
        start = self._last_serials.get(table.name, 0) + 1
        if table.sparse_serial:
            numbered = df.selectExpr(
                "*", f"{start}L + monotonically_increasing_id() AS _number"
            )
        else:
            numbered = number_rows(df, "_number", start=start)
        serial_expr = f"coalesce({table.serial}, _number) AS {table.serial}"
        return numbered.selectExpr(f"* EXCEPT ({table.serial}, _number)", serial_expr)

    def apply(
        self, table: Table, merge_result: DataFrame, steps: Sequence[str] = ()
    ) -> DataFrame:
        """Write and return the new or changed rows of a merge result."""
        changed_rows = merge.rows_to_write(merge_result, table, steps)
        return self.append(
            table,
            self.with_serials(table, changed_rows) if table.serial else changed_rows,
        )

    def merge(
        self,
        table: Table,
        incoming: DataFrame,
        *,
        steps: Sequence[str] = (),
        on_match: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Upsert ``incoming``, or insert new keys if the table is insert-only. Returns the written rows with ``action``."""
        stored, incoming = self._merge_sides(table, incoming)
        if table.insert_only:
            return self.apply(table, merge.insert_new(stored, incoming, table))
        return self.apply(
            table,
            merge.upsert(stored, incoming, table, steps=steps, on_match=on_match),
            steps,
        )

    def patch(
        self, table: Table, patches: DataFrame, *, create: bool = False
    ) -> DataFrame:
        """Update only the columns supplied in ``patches``. Unmatched keys are ignored unless ``create`` is set.

        Returns the written rows with ``action``.
        """
        merge_result = merge.patch(*self._merge_sides(table, patches), table)
        if create:
            return self.apply(table, merge_result)
        return self.append(
            table, merge.rows_to_write(merge_result.where("action != 'created'"), table)
        )


def copy_current_rows(warehouse: Warehouse, tables: Sequence[Table], root: str) -> None:
    """Copy the tables' current rows to a new warehouse, clustered by key. The source is not modified."""
    if Location(warehouse.spark, root).exists():
        raise FileExistsError(f"{root} already exists")
    with Warehouse(warehouse.spark, root).new_pass() as target:
        for table in filter(warehouse.holds, tables):
            target.append(table, warehouse.read(table).repartitionByRange(*table.key))
