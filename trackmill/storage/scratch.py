"""Durable storage for intermediate results, resilient to executor loss.

All data is written to the shared directory configured in ``spark.checkpoint.dir``.
"""

from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from trackmill.session import is_local
from trackmill.storage.files import Location

_MAX_ESTIMATE_BITS = 2_000

# Dictionary encoding of long, high-cardinality strings costs more than it saves in files read only once or twice.
_STAGING_OPTIONS = {"parquet.dictionary.page.size": str(2**16)}


def _fallback_folder(spark: SparkSession) -> str:
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir", None) or "file:"
    if warehouse_dir.startswith("file:") and not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"{warehouse_dir}/trackmill-scratch"


def get_scratch_root(spark: SparkSession) -> Location:
    """Return the checkpoint directory, defaulting to one under Spark's warehouse if all executors can access it."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        folder = configured_dir or _fallback_folder(spark)
        sc.setCheckpointDir(folder)
    return Location(spark, configured_dir or sc.getCheckpointDir())


def new_scratch_folder(spark: SparkSession, label: str) -> Location:
    """Return a unique, unused location under the scratch root."""
    return get_scratch_root(spark) / f"trackmill-{label}-{uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly materialize ``df`` for consumers that read all of its columns.

    A checkpoint inherits Spark's size estimate, and every join multiplies estimates. In iterative jobs the
    estimate soon grows so large that query planning takes minutes. Past a threshold, the data is written
    to Parquet instead, which resets the estimate to the actual size.
    """
    get_scratch_root(df.sparkSession)
    size_estimate = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return (
        df.checkpoint()
        if size_estimate.bit_length() < _MAX_ESTIMATE_BITS
        else materialize_as_parquet(df)
    )


def materialize_as_parquet(
    df: DataFrame, folder: str | None = None, **options: str
) -> DataFrame:
    """Write ``df`` as Parquet and read it back. ``folder`` must not already exist."""
    spark = df.sparkSession
    folder = folder or new_scratch_folder(spark, "table").path
    df.write.options(**options).parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


class CountedRows(NamedTuple):
    """A materialized DataFrame, its row count, and the number of rows matching a condition."""

    rows: DataFrame
    size: int
    matches: int


def checkpoint_and_count(df: DataFrame, condition: str = "true") -> CountedRows:
    """Checkpoint ``df`` and count its total and matching rows in the same job."""
    observation = Observation()
    checkpointed = checkpoint(
        df.observe(
            observation,
            F.expr("count(*) AS size"),
            F.expr(f"count_if({condition}) AS matches"),
        )
    )
    return CountedRows(checkpointed, **observation.get)


class Staging:
    """Staging area for wide intermediate results of which several jobs each read a few columns.

    Data is written as Parquet to allow column pruning. When used as a context manager, the staging
    directory is deleted on exit.
    """

    def __init__(self, spark: SparkSession):
        self._folder = new_scratch_folder(spark, "staging")

    def keep(self, df: DataFrame) -> DataFrame:
        return materialize_as_parquet(
            df, (self._folder / uuid4().hex).path, **_STAGING_OPTIONS
        )

    def __enter__(self) -> "Staging":
        return self

    def __exit__(self, *exc_info) -> None:
        fs, staging_path = self._folder.hadoop()
        fs.delete(staging_path, True)
