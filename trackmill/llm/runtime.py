"""Helpers for running Arrow UDFs with bounded memory and joining their results back to the input rows."""

import io
import zipfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cache
from importlib import resources
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trackmill.llm.arrays import list_lengths, chunk_by_weight
from trackmill.operators.joins import join_skewed
from trackmill.storage.scratch import new_scratch_folder, materialize_as_parquet

Columns = Mapping[str, Sequence | np.ndarray | pa.Array]

SLICE_BYTES = 2 << 20
_ROW_BYTES = 64
_NUM_SALTS = 256
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitize_text(column: str) -> Column:
    """Cast the column to valid UTF-8, replacing nulls with an empty string."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def row_identity_hash(id_column: str, text_column: str) -> Column:
    """Return a 128-bit hash shared by rows with both the same ID and the same text. IDs may be null or duplicated."""
    doc_id = F.col(id_column).cast("string")
    text = sanitize_text(text_column)
    return F.struct(
        F.xxhash64(doc_id, text).alias("high"),
        F.xxhash64(F.lit(1), text, doc_id).alias("low"),
    )


def unique_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid4().hex}"


@cache
def _ship_package(spark: SparkSession) -> None:
    """Make the library importable on executors that do not have it installed."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        folders = [("trackmill", resources.files("trackmill"))]
        for name, folder in folders:
            for entry in folder.iterdir():
                if entry.is_dir():
                    folders.append((f"{name}/{entry.name}", entry))
                elif entry.name.endswith(".py"):
                    archive.writestr(f"{name}/{entry.name}", entry.read_bytes())
    zip_path = new_scratch_folder(spark, "code") / f"trackmill-{uuid4().hex}.zip"
    zip_path.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path.uri())


def _slice_batch(batch: pa.RecordBatch, slice_bytes: int) -> Iterator[pa.RecordBatch]:
    row_sizes = np.full(len(batch), _ROW_BYTES)
    for column in batch.columns:
        if pa.types.is_list(column.type):
            row_sizes += 4 * list_lengths(column)
        elif column.type in (
            pa.string(),
            pa.binary(),
            pa.large_string(),
            pa.large_binary(),
        ):
            row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
    return (batch[chunk] for chunk in chunk_by_weight(row_sizes, slice_bytes))


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in schema], schema=schema
    )


def with_arrow_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    compute: Callable[..., Columns],
    output_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the ``output_ddl`` columns by calling ``compute`` with one Arrow array per input, a few megabytes at a time.

    All other columns stay in the JVM.
    """
    _ship_package(df.sparkSession)
    schema = StructType.fromDDL(output_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in _slice_batch(
                pa.RecordBatch.from_struct_array(batch), slice_bytes
            ):
                yield _to_record_batch(
                    compute(*chunk.columns), arrow_schema
                ).to_struct_array()
        pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so Catalyst does not inline it into downstream filters and evaluate it twice.
    udf = F.arrow_udf(process_batches, schema).asNondeterministic()
    result_col = unique_column_name()
    input_struct = F.struct(
        *(column.alias(f"input_{i}") for i, column in enumerate(inputs))
    )
    computed = df.withColumn(result_col, udf(input_struct))
    return computed.withColumns(
        {name: F.col(result_col)[name] for name in schema.names}
    ).drop(result_col)


def map_slices(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    output_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``transform`` to each partition in slices of a few megabytes, returning rows with schema ``output_ddl``."""
    _ship_package(df.sparkSession)
    schema = StructType.fromDDL(output_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in transform(
            chunk for batch in batches for chunk in _slice_batch(batch, slice_bytes)
        ):
            yield _to_record_batch(columns, arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_batches, schema)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared scratch folder and clean up its shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize_as_parquet(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def with_lookup_column(
    df: DataFrame,
    key: Column,
    lookup: DataFrame,
    output_col: str,
    *,
    at_most: int | None = None,
) -> DataFrame:
    """Left join ``lookup`` on ``key`` and add its ``value`` as ``output_col``, which is null for unmatched rows.

    ``df`` may have any column names. ``at_most`` is a known bound on the lookup's row count, as in ``join_skewed``.
    """
    wrapped = df.select(F.struct("*").alias("row"), key.alias("key"))
    return join_skewed(wrapped, lookup, ["key"], "left", at_most=at_most).select(
        "row.*", F.col("value").alias(output_col)
    )


def join_salted(
    skewed: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Perform a salted inner or left join that distributes each key of ``skewed`` across many tasks.

    Each ``lookup`` row is replicated only for the salts that occur with its key, so rare keys add no overhead.
    ``skewed`` is scanned twice; the first scan reads only the join key and ``salt_cols``.
    """
    salted = skewed.withColumn(
        "_salt", F.pmod(F.xxhash64(*salt_cols), F.lit(_NUM_SALTS))
    )
    replicated = salted.select(key, "_salt").distinct().join(lookup, key)
    return join_skewed(salted, replicated, [key, "_salt"], how).drop("_salt")
