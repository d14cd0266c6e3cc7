"""Helpers for reading corpus tables and locating the default tokenizer for the built-in jobs."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from trackmill.storage.files import Location

_SMALL_FILE_BYTES = range(1 << 20, 64 << 20)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``folder``. A single small file is repartitioned to avoid running as one task."""
    df = spark.read.parquet(f"{folder}/{name}.parquet")
    files = df.inputFiles()
    if (
        len(files) == 1
        and Location(spark, f"{folder}/{name}.parquet").size() in _SMALL_FILE_BYTES
    ):
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def default_tokenizer_path() -> str:
    """Return the path of the BPE vocabulary with end-of-word markers under ``TOKENIZER_DIR``."""
    return str(Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json")
