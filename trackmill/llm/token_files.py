"""Flat token files: fixed-width token ids, with a separator after each document and no index.

To count tokens, byte ranges are scanned independently for separators. A prefix scan over small per-range summaries
then gives each range the number of preceding documents and the start offset of its first document, which may be
any number of ranges earlier.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackmill.llm.arrays import list_lengths, to_list_array
from trackmill.llm.files import list_blocks, create_output_folder, open_file, task_file
from trackmill.llm.runtime import Columns, map_slices, materialize

Encoder = Callable[[pa.Array], pa.ListArray]

_SLICE_BYTES = 6 << 20


def _resolve_token_dtype(dtype: str, separator: int) -> np.dtype:
    token_dtype = np.dtype(dtype)
    if not np.iinfo(token_dtype).min <= separator <= np.iinfo(token_dtype).max:
        raise ValueError(f"the separator {separator} does not fit {dtype}")
    return token_dtype


def _write_partition(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    separator: int,
    kind: np.dtype,
    encoder: Encoder | None,
) -> Iterator[Columns]:
    if (first_batch := next(batches, None)) is None:
        return
    num_written = 0
    with task_file(folder, ".tokens") as (path, stream):
        for batch in chain([first_batch], batches):
            documents = encoder(batch["content"]) if encoder else batch["content"]
            token_ids = documents.flatten().fill_null(separator).to_numpy()
            cast_ids = token_ids.astype(kind)
            if (cast_ids != token_ids).any() or (token_ids == separator).any():
                raise ValueError(
                    f"a token id is null, is the separator or does not fit {kind}"
                )
            stream.write(
                np.insert(
                    cast_ids, np.cumsum(list_lengths(documents)), separator
                ).tobytes()
            )
            yield {
                "id": batch["id"],
                "path": [path] * len(batch),
                "position": num_written + np.arange(len(batch)),
            }
            num_written += len(batch)


def write_token_files(
    docs: DataFrame,
    folder: str,
    separator: int,
    dtype: str = "<u2",
    *,
    id_column: str = "doc_id",
    content_column: str = "token_ids",
    encoder: Encoder | None = None,
) -> DataFrame:
    """Write one file per partition into a new ``folder``, and return each row's id, ``path`` and ``position``.

    ``content_column`` holds arrays of token ids, or text if an ``encoder`` is given (see ``bpe.make_encoder``), in
    which case the token ids never pass through the JVM. Null content is written as an empty document. The job fails
    if a token id is null, equals the separator or overflows ``dtype``, since the file would not round-trip.
    """
    token_dtype = _resolve_token_dtype(dtype, separator)
    id_type = docs.select(id_column).dtypes[0][1]
    df = docs.select(
        F.col(id_column).alias("id"), F.col(content_column).alias("content")
    )
    folder = create_output_folder(df.sparkSession, folder)
    write = partial(
        _write_partition,
        folder=folder,
        separator=separator,
        kind=token_dtype,
        encoder=encoder,
    )
    manifest = materialize(
        map_slices(df, write, f"id {id_type}, path string, position long", _SLICE_BYTES)
    )
    return manifest.withColumnRenamed("id", id_column)


def _find_separators(
    batches: Iterator[pa.RecordBatch], separator: int, kind: np.dtype
) -> Iterator[Columns]:
    for block in (block for batch in batches for block in batch.to_pylist()):
        if block["size"] % kind.itemsize:
            raise ValueError(f"{block['path']} ends in the middle of a token")
        with open_file(block["path"]) as file:
            tokens = np.frombuffer(
                file.read_at(block["stop"] - block["start"], block["start"]), kind
            )
        end_offsets = np.flatnonzero(tokens == separator)
        if block["stop"] == block["size"] and tokens[-1] != separator:
            end_offsets = np.append(end_offsets, len(tokens))
        if len(end_offsets):
            end_offsets += block["start"] // kind.itemsize
            yield {
                "path": [block["path"]],
                "file_tokens": [block["size"] // kind.itemsize],
                "documents": [len(end_offsets)],
                "last_end": end_offsets[-1:],
                "ends": to_list_array(end_offsets, [len(end_offsets)]),
            }


def count_tokens(
    spark: SparkSession,
    path: str,
    separator: int,
    dtype: str = "<u2",
    *,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Count the tokens in the token files under ``path``, returning one row per document.

    The columns are ``path``, ``position`` (zero-based within each file), ``first_token`` (offset in tokens),
    ``n_tokens`` (excluding the separator) and ``terminated``. Consecutive separators delimit an empty document.
    Tokens after a file's last separator form an unterminated document; documents never span files. An empty file
    produces no rows, and a file truncated mid-token fails the job. ``dtype`` is a NumPy integer type.
    """
    token_dtype = _resolve_token_dtype(dtype, separator)
    blocks = list_blocks(
        spark, path, max(1, block_bytes // token_dtype.itemsize) * token_dtype.itemsize
    )
    scan = partial(_find_separators, separator=separator, kind=token_dtype)
    schema = (
        "path string, file_tokens long, documents long, last_end long, ends array<long>"
    )
    block_summaries = materialize(map_slices(blocks.rows, scan, schema))
    file_window = "OVER (PARTITION BY path ORDER BY last_end)"
    block_offsets = block_summaries.selectExpr(
        "path",
        "last_end",
        f"sum(documents) {file_window} - documents AS earlier",
        f"lag(last_end, 1, -1L) {file_window} AS earlier_end",
    )
    documents = block_summaries.join(block_offsets, ["path", "last_end"]).selectExpr(
        "path",
        "file_tokens",
        "earlier",
        "posexplode(transform(ends, (stop, i) -> struct(coalesce(get(ends, i - 1), earlier_end) + 1 AS start, stop)))",
    )
    return documents.selectExpr(
        "path",
        "earlier + pos AS position",
        "col.start AS first_token",
        "col.stop - col.start AS n_tokens",
        "col.stop < file_tokens AS terminated",
    )
