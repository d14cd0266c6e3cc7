"""Helpers for writing whole flat files from tasks and reading them in byte ranges.

Spark lists the files. Tasks open them through Arrow filesystems: a shared mount, HDFS, S3, GCS or Azure.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from trackmill.storage.files import Location

_TASK_BYTES = 128 << 20
_URI_PATTERN = re.compile(r"([^:/]+):(?://([^/]*))?(.*)", re.DOTALL)


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, authority, path = _URI_PATTERN.fullmatch(uri).groups("")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}{quote(path)}"
    )


def open_file(uri: str) -> pa.NativeFile:
    """Open a file listed by Spark for random-access reads."""
    filesystem, path = _resolve_uri(uri)
    return filesystem.open_input_file(path)


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder and return its fully qualified URI. Raises ``FileExistsError`` if it already exists."""
    location = Location(spark, folder)
    if location.exists():
        raise FileExistsError(f"{folder} already exists")
    location.make_folder()
    return location.uri()


@contextmanager
def task_file(folder: str, suffix: str) -> Iterator[tuple[str, pa.NativeFile]]:
    """Yield the URI and output stream of the current task's part file in ``folder``.

    The file is written under a hidden name and renamed when complete. A retried task overwrites it, so readers never
    see duplicate rows or a partial file.
    """
    task_context = TaskContext.get()
    filesystem, path = _resolve_uri(folder)
    filename = f"part-{task_context.partitionId():06d}{suffix}"
    temp_path = f"{path}/.{filename}.{task_context.taskAttemptId()}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield f"{folder}/{filename}", stream
    filesystem.move(temp_path, f"{path}/{filename}")


class Blocks(NamedTuple):
    """Byte ranges (``path``, ``size``, ``start``, ``stop``), with their task count and the maximum blocks per file."""

    rows: DataFrame
    tasks: int
    most_per_file: int


def list_blocks(spark: SparkSession, path: str, block_bytes: int) -> Blocks:
    """Split every file under ``path`` (a file, folder or glob) into byte ranges, skipping empty and hidden files."""
    if block_bytes < 1:
        raise ValueError("block_bytes must be positive")
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    files = files.where("length > 0").selectExpr(
        "path", "length AS size", f"(length - 1) div {block_bytes} + 1 AS blocks"
    )
    total_bytes, num_blocks, max_blocks = (
        value or 0
        for value in files.selectExpr("sum(size)", "sum(blocks)", "max(blocks)").first()
    )
    num_tasks = max(
        1,
        min(
            num_blocks,
            max(spark.sparkContext.defaultParallelism, total_bytes // _TASK_BYTES),
        ),
    )
    starts = files.selectExpr(
        "path", "size", f"explode(sequence(0L, size - 1, {block_bytes}L)) AS start"
    )
    ranges = starts.selectExpr("*", f"least(start + {block_bytes}, size) AS stop")
    return Blocks(ranges.repartition(num_tasks), num_tasks, max_blocks)
