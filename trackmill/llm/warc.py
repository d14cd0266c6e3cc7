"""Write WARC files deduplicated with revisit records, and read them in parallel by verifying record boundaries.

A task starting mid-file cannot distinguish a record from a payload that looks like one, such as a nested archive.
Tasks therefore only report *candidates*: offsets where a well-formed record starts, each with the offset of its
successor. The actual records are the candidates reachable from offset zero. Pointer jumping finds them, first
within each byte range and then across ranges in Spark, in a logarithmic number of steps.
"""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackmill.llm import warc_records
from trackmill.llm.files import list_blocks, create_output_folder, open_file, task_file
from trackmill.llm.runtime import (
    SLICE_BYTES,
    Columns,
    join_salted,
    with_lookup_column,
    map_slices,
    materialize,
    sanitize_text,
)
from trackmill.operators.grouping import summarize
from trackmill.storage.scratch import checkpoint, checkpoint_and_count

_CANDIDATE_SCHEMA = "path string, size long, start long, stop long, offsets array<long>, successors array<long>, exits array<long>"
_RECORD_SCHEMA = (
    "path string, offset long, record_type string, record_id string, refers_to string, url string, page_id long, "
    "headers map<string, string>, payload binary, payload_digest string"
)
_INTEGER_PATTERN = re.compile(r"-?[0-9]{1,19}")


def _write_partition(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, level: int | None
) -> Iterator[Columns]:
    if (first_batch := next(batches, None)) is None:
        return
    num_written = 0
    with task_file(folder, ".warc" if level is None else ".warc.gz") as (path, stream):
        for batch in chain([first_batch], batches):
            for page in batch.to_pylist():
                record = warc_records.format_record(**page, date=date)
                stream.write(
                    record
                    if level is None
                    else warc_records.compress_record(record, level)
                )
            num_written += len(batch)
    yield {"path": [path], "records": [num_written]}


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 0,
    gzip_level: int | None = 1,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write a record for each page (``page_id``, ``url``, ``html``) into a new ``folder``, one file per partition.

    The payload is the UTF-8 encoded HTML, or empty if null. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the largest id is written as the response and the others as revisit records. Null ids
    sort lowest, and rows tied for the largest id are all responses. The header field for a null id or URL is
    omitted; spaces and control characters in URLs are percent-encoded. Other columns are ignored. Files are
    uncompressed if ``gzip_level`` is None.

    Returns each file's ``path`` and its number of ``records``.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = sanitize_text("html").cast("binary").alias("payload")
    df = pages.select(
        F.col("page_id").cast("long"), sanitize_text("url").alias("url"), payload
    )
    df = df.withColumn("url", F.nullif("url", F.lit("")))
    # Deduplicate on SHA-256 because SHA-1 has known collisions.
    digest = F.unhex(F.sha2("payload", 256)).alias("digest")
    digests = materialize(
        df.where(f"length(payload) >= {min_revisit_bytes}").select(
            "page_id", "url", digest
        )
    )
    groups = summarize(
        digests, ["digest"], "max(struct(page_id, url)) AS value", "count(*) AS copies"
    )
    duplicates = join_salted(
        digests.drop("url"), groups.where("copies > 1"), "digest", ["page_id"]
    )
    revisits = duplicates.where("NOT page_id <=> value.page_id").selectExpr(
        "struct(page_id, digest) AS key", "value"
    )
    revisits = checkpoint_and_count(revisits.distinct(), "length(value.url) > 500")
    max_rows = None if revisits.matches else revisits.size
    records = with_lookup_column(
        df, F.struct("page_id", digest), revisits.rows, "original", at_most=max_rows
    )
    write = partial(
        _write_partition,
        folder=create_output_folder(pages.sparkSession, folder),
        date=date,
        level=gzip_level,
    )
    return materialize(map_slices(records, write, "path string, records long"))


@contextmanager
def _open_block(block: dict) -> Iterator[tuple[bytes, warc_records.Reader]]:
    """Yield a range's bytes, with lookahead for magic bytes that span its end, and a reader for the whole file."""
    start, size = block["start"], block["size"]
    with open_file(block["path"]) as file:
        buffer = file.read_at(
            min(block["stop"] + len(warc_records.PLAIN_MAGIC), size) - start, start
        )

        def read(offset: int, length: int) -> bytes:
            length = max(0, min(length, size - offset))
            if offset + length <= start + len(buffer) or not length:
                return buffer[offset - start : offset - start + length]
            return file.read_at(length, offset)

        yield buffer, read


def _find_exit_offsets(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Use pointer jumping to find where each candidate's chain leaves the range or reaches a non-candidate offset."""
    next_indices = np.minimum(np.searchsorted(offsets, successors), len(offsets) - 1)
    pointers = np.where(
        offsets[next_indices] == successors, next_indices, np.arange(len(offsets))
    )
    while not np.array_equal(next_pointers := pointers[pointers], pointers):
        pointers = next_pointers
    return successors[pointers]


def _find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for block in (block for batch in batches for block in batch.to_pylist()):
        with _open_block(block) as (buffer, read):
            edges = [
                (offset, next_offset)
                for magic in (warc_records.PLAIN_MAGIC, warc_records.GZIP_MAGIC)
                for match in re.finditer(re.escape(magic), buffer)
                if (offset := block["start"] + match.start()) < block["stop"]
                and (
                    next_offset := warc_records.next_record_offset(read, offset, magic)
                )
            ]
        offsets, successors = np.array(sorted(edges), np.int64).reshape(-1, 2).T.copy()
        row = {
            **block,
            "offsets": offsets,
            "successors": successors,
            "exits": _find_exit_offsets(offsets, successors),
        }
        yield {name: [value] for name, value in row.items()}


def _find_entry_offsets(candidates: DataFrame, max_blocks_per_file: int) -> DataFrame:
    """Return the ``path`` and ``offset`` where the record chain from each file's start enters each range it reaches."""
    edges = candidates.selectExpr(
        "path", "inline(arrays_zip(offsets, exits)) AS (offset, target)"
    )
    entries_expr = "filter(array_union(exits, array(0L)), exit -> exit < size)"
    candidate_entries = candidates.selectExpr(
        "path", f"explode({entries_expr}) AS offset"
    ).distinct()
    nodes = candidate_entries.join(edges, ["path", "offset"], "left").selectExpr(
        "*", "offset = 0 AS reached"
    )
    # After step k, the first 2**k nodes of the chain are reached and every pointer spans 2**k hops.
    for _ in range(max(max_blocks_per_file - 1, 0).bit_length()):
        nodes = checkpoint(nodes)
        targets = nodes.selectExpr("path", "offset AS target", "target AS beyond")
        reachable = nodes.where("reached").selectExpr(
            "path", "target AS offset", "true AS pointed_at"
        )
        joined = nodes.join(targets, ["path", "target"], "left").join(
            reachable, ["path", "offset"], "left"
        )
        nodes = joined.selectExpr(
            "path",
            "offset",
            "beyond AS target",
            "reached OR pointed_at IS NOT NULL AS reached",
        )
    return nodes.where("reached").select("path", "offset")


def _record_to_row(path: str, offset: int, raw_record: bytes) -> dict:
    headers, payload = warc_records.parse_record(raw_record)
    page_id = (
        int(match[0])
        if (match := _INTEGER_PATTERN.fullmatch(headers.get("page-id", "")))
        else None
    )
    return {
        "path": path,
        "offset": offset,
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "refers_to": headers.get("warc-refers-to"),
        "url": headers.get("warc-target-uri"),
        "page_id": page_id if match and -(2**63) <= page_id < 2**63 else None,
        "headers": headers,
        "payload": payload,
        "payload_digest": warc_records.payload_digest(payload),
    }


def _iter_block_records(block: dict, strict: bool) -> Iterator[dict]:
    next_offsets = dict(zip(block["offsets"], block["successors"]))
    offset = block["offset"]
    with _open_block(block) as (_, read):
        while offset in next_offsets:
            yield _record_to_row(
                block["path"], offset, read(offset, next_offsets[offset] - offset)
            )
            offset = next_offsets[offset]
    if strict and offset < block["stop"]:
        raise ValueError(f"{block['path']} has no well-formed record at byte {offset}")


def _read_records(batches: Iterator[pa.RecordBatch], strict: bool) -> Iterator[Columns]:
    records = (
        record
        for batch in batches
        for block in batch.to_pylist()
        for record in _iter_block_records(block, strict)
    )
    for first_record in records:
        buffer, buffered_bytes = [first_record], len(first_record["payload"])
        while (
            buffered_bytes < SLICE_BYTES
            and len(buffer) < 2_000
            and (record := next(records, None))
        ):
            buffer.append(record)
            buffered_bytes += len(record["payload"])
        yield {name: [record[name] for record in buffer] for name in first_record}


def read_warc(
    spark: SparkSession, path: str, *, block_bytes: int = 8 << 20, strict: bool = True
) -> DataFrame:
    """Read the WARC files under ``path`` (uncompressed or gzipped per record), returning one row per record.

    The columns are ``path``, ``offset``, ``record_type``, ``record_id``, ``refers_to``, ``url``, ``page_id``,
    ``headers``, ``payload`` and ``payload_digest``. Missing fields are null. The last two columns reflect the bytes
    stored in the record itself; use ``resolve_revisits`` to get a revisit's original payload.

    If a file is corrupt or truncated, later record boundaries cannot be verified. This fails the job, or skips the
    rest of that file if ``strict`` is False.
    """
    blocks = list_blocks(spark, path, block_bytes)
    candidates = materialize(
        map_slices(blocks.rows, _find_candidates, _CANDIDATE_SCHEMA)
    )
    entries = _find_entry_offsets(candidates, blocks.most_per_file)
    entries = entries.selectExpr("*", f"offset - offset % {block_bytes} AS start")
    reachable_blocks = (
        candidates.drop("exits")
        .join(entries, ["path", "start"])
        .repartition(blocks.tasks)
    )
    return map_slices(
        reachable_blocks, partial(_read_records, strict=strict), _RECORD_SCHEMA
    )


def resolve_revisits(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add an ``original`` struct with the given ``columns`` of the response each revisit record refers to.

    It is null for other record types, or if the response is missing from ``records``. The input is materialized,
    so drop unneeded columns first.
    """
    join_key = F.when(F.col("record_type") == "revisit", F.col("refers_to"))
    keyed = materialize(
        records.select(F.struct("*").alias("row"), join_key.alias("key"))
    )
    projection = ", ".join(f"row.`{column}`" for column in columns)
    responses = summarize(
        keyed.where("row.record_type = 'response'"),
        ["row.record_id AS key"],
        f"min(struct({projection})) AS original",
    )
    resolved = join_salted(
        keyed.where("key IS NOT NULL"), responses, "key", ["row.record_id"], "left"
    )
    all_records = resolved.unionByName(
        keyed.where("key IS NULL"), allowMissingColumns=True
    )
    return all_records.select(
        F.col("row").withField("original", F.col("original")).alias("row")
    ).select("row.*")
