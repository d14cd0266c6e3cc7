"""Exact substring deduplication using a distributed suffix array.

A *window* is a suffix truncated to the minimum repeat length. Sorting all windows would shuffle hundreds of times
the corpus size, so they are bucketed by anchor (see ``suffix_sort.group_windows_by_anchor``), which equal windows share:

1. Shuffle only the anchor hashes, about one per quarter window. A window with a unique anchor cannot be a
   duplicate, which rules out most of the corpus.
2. Shuffle the remaining windows as *fragments*: the bytes of a run of consecutive windows with the same anchor.
3. Deduplicate and split skewed buckets until each fits in a task.
4. Sort each bucket with a mergesort that compares hashes. Adjacent equal windows are the duplicates.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackmill.llm.arrays import (
    expand_ranges,
    list_lengths,
    lengths_to_offsets,
    chunk_by_weight,
    mark_run_starts,
)
from trackmill.llm.runtime import (
    Columns,
    unique_column_name,
    row_identity_hash,
    with_lookup_column,
    map_slices,
    materialize,
    sanitize_text,
    with_arrow_columns,
)
from trackmill.llm.suffix_sort import (
    DEFAULT_HASH_BASE,
    HashedText,
    WindowRuns,
    group_windows_by_anchor,
    sort_suffixes,
)
from trackmill.operators.grouping import summarize, union_all
from trackmill.operators.joins import join_skewed
from trackmill.storage.scratch import checkpoint_and_count

_ANCHOR_SCHEMA = "owner long, start int, count int, key long"
# A row with null content is a match: the ``count`` windows beginning at ``start`` are duplicates.
_FRAGMENT_SCHEMA = "owner struct<high: long, low: long>, start int, count int, key long, lead int, content binary"
_SPANS_TYPE = "array<struct<start: int, stop: int>>"

_SCAN_BYTES = 1 << 16
_SORT_BYTES = 1 << 19
_COMBINE_BYTES = 32 << 20
_SORT_BATCH_WINDOWS = 1 << 16
_FAN_OUT = 4


def _merge_adjacent_runs(
    owner: np.ndarray, start: np.ndarray, count: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge contiguous runs of windows from the same document."""
    is_run_start = mark_run_starts(owner)
    is_run_start[1:] |= start[1:] != (start + count)[:-1]
    first_idx = np.flatnonzero(is_run_start)
    return owner[first_idx], start[first_idx], np.add.reduceat(count, first_idx)


def _byte_spans(runs: pa.ListArray, window: int) -> Iterator[list[list[int]]]:
    """Yield the merged byte ranges covered by each document's sorted window runs."""
    flat_runs = runs.flatten()
    starts = flat_runs.field("start").to_numpy().tolist()
    counts = flat_runs.field("count").to_numpy().tolist()
    offsets = lengths_to_offsets(list_lengths(runs)).tolist()
    for begin, end in zip(offsets, offsets[1:]):
        spans = []
        for start, count in zip(starts[begin:end], counts[begin:end]):
            stop = start + count + window - 1
            if spans and start <= spans[-1][1]:
                spans[-1][1] = max(spans[-1][1], stop)
            else:
                spans.append([start, stop])
        yield spans


def _build_match_columns(
    owners: pa.Array, row: np.ndarray, start: np.ndarray, count: np.ndarray
) -> Columns:
    row, start, count = _merge_adjacent_runs(row, start, count)
    null_columns = dict.fromkeys(("key", "lead", "content"), pa.nulls(len(row)))
    return {"owner": owners.take(row), "start": start, "count": count, **null_columns}


@dataclass(frozen=True)
class _RepeatFinder:
    """Executor-side steps of substring deduplication."""

    window: int
    base: int

    @property
    def anchor(self) -> int:
        return (self.window + 1) // 2

    @property
    def leads(self) -> int:
        """Number of possible anchor offsets within a window."""
        return self.window - self.anchor + 1

    def _scan(
        self, texts: list[bytes], spans: Iterable[Iterable], chunk_bytes: int
    ) -> Iterator[tuple[HashedText, WindowRuns, np.ndarray, np.ndarray]]:
        """Yield the runs in each text's spans, ``chunk_bytes`` at a time, with each run's row index and text offset."""
        segments = [
            (
                row,
                start,
                text[start : min(start + chunk_bytes + self.window - 1, span_stop)],
            )
            for row, (text, text_spans) in enumerate(zip(texts, spans))
            for span_start, span_stop in text_spans
            for start in range(
                span_start, min(span_stop, len(text)) - self.window + 1, chunk_bytes
            )
        ]
        lengths = np.array([len(segment[2]) for segment in segments], np.int64)
        for chunk in chunk_by_weight(lengths, chunk_bytes):
            rows, starts, contents = zip(*segments[chunk])
            text, offsets = HashedText(
                b"".join(contents), self.base
            ), lengths_to_offsets(lengths[chunk])
            runs = group_windows_by_anchor(text, offsets, self.window, self.anchor)
            yield text, runs, np.array(rows)[runs.segment], runs.start + (
                starts - offsets[:-1]
            )[runs.segment]

    def list_anchors(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """For each batch, yield one run per distinct anchor, then all runs with a duplicate anchor under a null key."""
        for batch in batches:
            texts = batch["content"].to_pylist()
            scans = self._scan(texts, ([(0, len(text))] for text in texts), _SCAN_BYTES)
            if run_chunks := [
                (row, start, runs.count, runs.key) for _, runs, row, start in scans
            ]:
                row, start, count, key = map(np.concatenate, zip(*run_chunks))
                owner = batch["owner"].to_numpy()[row]
                codes = pd.factorize(key)[0]
                is_first = mark_run_starts(np.maximum.accumulate(codes))
                yield {
                    "owner": owner[is_first],
                    "start": start[is_first],
                    "count": count[is_first],
                    "key": key[is_first],
                }
                is_duplicate = np.bincount(codes)[codes] > 1
                owner, start, count = _merge_adjacent_runs(
                    owner[is_duplicate], start[is_duplicate], count[is_duplicate]
                )
                yield {
                    "owner": owner,
                    "start": start,
                    "count": count,
                    "key": pa.nulls(len(owner)),
                }

    def cut_pieces(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Extract fragments from each document's candidate ``runs``, sorting and deduplicating before the shuffle."""
        for batch in batches:
            spans = _byte_spans(batch["runs"], self.window)
            for text, runs, row, start in self._scan(
                batch["content"].to_pylist(), spans, _SORT_BYTES
            ):
                lengths = runs.count + self.window - 1
                fragments = sort_suffixes(text, runs.start, lengths, runs.key)
                duplicates = fragments.repeated()
                distinct = fragments.distinct()
                yield _build_match_columns(
                    batch["owner"],
                    row[duplicates],
                    start[duplicates],
                    runs.count[duplicates],
                )
                content, extents = text.data.tobytes(), zip(
                    runs.start[distinct].tolist(), lengths[distinct].tolist()
                )
                yield {
                    "owner": batch["owner"].take(row[distinct]),
                    "start": start[distinct],
                    "count": runs.count[distinct],
                    "key": runs.key[distinct],
                    "lead": runs.lead[distinct],
                    "content": [
                        content[offset : offset + length] for offset, length in extents
                    ],
                }

    def _sort_pieces(
        self, batch: pa.RecordBatch
    ) -> tuple[HashedText, np.ndarray, np.ndarray, Columns]:
        """Sort fragments and return their bytes, their offsets, the distinct indices and the matches for duplicates."""
        start = batch["start"].to_numpy()
        count = batch["count"].to_numpy().astype(np.int64)
        text = HashedText(b"".join(batch["content"].to_pylist()), self.base)
        lengths = count + self.window - 1
        offsets = lengths_to_offsets(lengths)[:-1]
        fragments = sort_suffixes(text, offsets, lengths, batch["key"].to_numpy())
        dup_idx = fragments.repeated()
        return (
            text,
            offsets,
            fragments.distinct(),
            _build_match_columns(
                batch["owner"], dup_idx, start[dup_idx], count[dup_idx]
            ),
        )

    def thin_buckets(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Deduplicate the fragments within each batch, emitting matches for the duplicates."""
        for batch in batches:
            _, _, distinct, matches = self._sort_pieces(batch)
            yield matches
            yield batch.take(distinct)

    def sort_buckets(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Find duplicate windows across fragments. The input must be sorted by key."""
        for batch in _rebatch_by_key(batches):
            text, offsets, distinct, matches = self._sort_pieces(batch)
            yield matches
            start, count, key, lead = (
                batch[name].to_numpy() for name in ("start", "count", "key", "lead")
            )
            bucket = np.cumsum(mark_run_starts(key))
            candidates = distinct[np.bincount(bucket[distinct])[bucket[distinct]] > 1]
            fragment = np.repeat(candidates, count[candidates])
            shift = expand_ranges(np.zeros_like(candidates), count[candidates])
            # Only windows with the same anchor offset can be equal.
            groups = bucket[fragment] * self.leads + lead[fragment] - shift
            is_duplicate = np.zeros(len(fragment), bool)
            num_chunks = len(fragment) // _SORT_BATCH_WINDOWS + 1
            chunk_ids = groups % num_chunks
            for chunk_id in range(num_chunks):
                indices = np.flatnonzero(chunk_ids == chunk_id)
                starts = offsets[fragment[indices]] + shift[indices]
                lengths = np.full(len(indices), self.window)
                is_duplicate[
                    indices[
                        sort_suffixes(text, starts, lengths, groups[indices]).repeated()
                    ]
                ] = True
            fragment = fragment[is_duplicate]
            shift = shift[is_duplicate]
            yield _build_match_columns(
                batch["owner"],
                fragment,
                start[fragment] + shift,
                np.ones_like(fragment),
            )

    def cut_out(self, contents: pa.Array, runs: pa.ListArray) -> Columns:
        """Remove duplicate spans. ``kept_bytes`` and ``kept_text`` are null for documents with nothing to remove."""
        removed_spans, kept_bytes, kept_text = [], [], []
        for content, spans in zip(contents.to_pylist(), _byte_spans(runs, self.window)):
            bounds = [0, *(bound for span in spans for bound in span), None]
            parts = (
                [content[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])]
                if spans
                else None
            )
            removed_spans.append(list(map(tuple, spans)))
            kept_bytes.append(parts and b"".join(parts))
            kept_text.append(
                parts and "".join(part.decode(errors="ignore") for part in parts)
            )
        return {
            "removed_spans": removed_spans,
            "kept_bytes": kept_bytes,
            "kept_text": kept_text,
        }


def _rebatch_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch key-sorted input so that no key spans multiple batches."""
    remainder = None
    for batch in batches:
        batch = batch if remainder is None else pa.concat_batches([remainder, batch])
        keys = batch["key"].to_numpy()
        last_key_start = int(np.searchsorted(keys, keys[-1]))
        if last_key_start:
            yield batch[:last_key_start]
        remainder = batch[last_key_start:]
    if remainder is not None:
        yield remainder


def _collect_runs_by_document(runs: DataFrame) -> DataFrame:
    """Collect each document's runs into a sorted array, whose size is bounded by the document's byte length."""
    return summarize(
        runs, ["owner AS key"], "sort_array(collect_set(struct(start, count))) AS value"
    )


def _find_candidate_fragments(texts: DataFrame, finder: _RepeatFinder) -> DataFrame:
    """Return fragments for all windows whose anchor occurs more than once."""
    projected = texts.selectExpr("owner.high AS owner", "content")
    anchors = map_slices(projected, finder.list_anchors, _ANCHOR_SCHEMA, _COMBINE_BYTES)
    anchor_counts = anchors.selectExpr(
        "*",
        "count(*) OVER (PARTITION BY coalesce(key, xxhash64(owner, start))) AS copies",
    )
    # Half of the row hash is enough for this join key: a collision only adds extra candidates.
    runs = _collect_runs_by_document(anchor_counts.where("key IS NULL OR copies > 1"))
    candidates = join_skewed(texts.selectExpr("*", "owner.high AS key"), runs, ["key"])
    return map_slices(
        candidates.selectExpr("owner", "content", "value AS runs"),
        finder.cut_pieces,
        _FRAGMENT_SCHEMA,
        8 << 20,
    )


def _split_into_bands(
    fragments: DataFrame, finder: _RepeatFinder, width: int
) -> DataFrame:
    """Split fragments into bands of ``width`` anchor offsets, each keyed by the bytes common to all its windows.

    The common bytes extend beyond the anchor, and cover the whole window when ``width`` is 1.
    """
    bands = fragments.selectExpr(
        "*",
        f"explode(sequence((lead - count + 1) div {width}, lead div {width})) AS band",
    )
    bands = bands.selectExpr(
        "*",
        f"int(band * {width}) AS nearest",
        f"least(nearest + {width}, {finder.leads}) - 1 AS farthest",
        "least(lead, farthest) AS new_lead",
        "new_lead - greatest(lead - count + 1, nearest) + 1 AS new_count",
    )
    return bands.selectExpr(
        "owner",
        "start + lead - new_lead AS start",
        "new_count AS count",
        f"xxhash64({width}, band, substring(content, lead - nearest + 1, {finder.window} - farthest + nearest)) AS key",
        "new_lead AS lead",
        f"substring(content, lead - new_lead + 1, new_count + {finder.window - 1}) AS content",
    )


def _split_skewed_buckets(
    fragments: DataFrame, finder: _RepeatFinder, max_bucket: int
) -> Iterator[DataFrame]:
    """Split buckets until each has at most ``max_bucket`` fragments, preserving their windows and matches.

    Splitting redistributes a skewed bucket's distinct windows, while per-batch deduplication reduces the identical
    ones, so the number of iterations is logarithmic.
    """
    width = finder.leads
    while True:
        fragments = materialize(fragments)
        matches = fragments.where("content IS NULL")
        pending = fragments.where("key IS NOT NULL")
        bucket_sizes = summarize(pending, ["key"], "count(*) AS size")
        skewed_keys = checkpoint_and_count(bucket_sizes.where(f"size > {max_bucket}"))
        if not skewed_keys.size:
            yield fragments
            return
        yield matches
        yield join_skewed(
            pending, skewed_keys.rows, ["key"], "left_anti", at_most=skewed_keys.size
        )
        skewed = join_skewed(
            pending, skewed_keys.rows, ["key"], at_most=skewed_keys.size
        )
        salted = skewed.repartition(
            "key", F.expr(f"pmod(xxhash64(owner, start), size div {max_bucket})")
        )
        ordered = salted.sortWithinPartitions("key", "lead", "count")
        deduped = materialize(
            map_slices(
                ordered,
                finder.thin_buckets,
                _FRAGMENT_SCHEMA,
                _SORT_BYTES + 8 * finder.window,
            )
        )
        yield deduped.where("content IS NULL")
        width = -(-width // _FAN_OUT)
        fragments = _split_into_bands(deduped.where("key IS NOT NULL"), finder, width)


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 200,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_bucket: int = 5_000,
    hash_base: int = DEFAULT_HASH_BASE,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` UTF-8 bytes that occurs more than once in the corpus.

    Occurrences may be in the same document and may overlap. All of them are removed, including the first, so
    duplicate rows all end up empty. Matches never cross document boundaries, and nothing is removed from texts
    that are null or shorter than ``min_bytes``. IDs may be null or duplicated. Adds these columns:

    - ``removed_spans``: the removed byte ranges (``start``, exclusive ``stop``), merged and sorted;
    - ``kept_bytes``: the remaining bytes;
    - ``kept_text``: the remaining text, without the partial characters left at span boundaries.

    ``max_bucket`` limits the number of fragments a task sorts together, and ``hash_base`` can be any odd number.
    Neither affects the result.
    """
    if not 1 <= min_bytes <= 1 << 16 or max_bucket < 2:
        raise ValueError("min_bytes must be from 1 to 65536, and max_bucket at least 2")
    finder = _RepeatFinder(min_bytes, hash_base)
    row_hash = row_identity_hash(id_column, text_column)
    content = sanitize_text(text_column).cast("binary")
    texts = docs.select(row_hash.alias("owner"), content.alias("content")).where(
        f"length(content) >= {min_bytes}"
    )
    fragments = union_all(
        _split_skewed_buckets(
            _find_candidate_fragments(texts, finder), finder, max_bucket
        )
    )
    buckets = (
        fragments.where("key IS NOT NULL")
        .repartition("key")
        .sortWithinPartitions("key")
    )
    matches = map_slices(buckets, finder.sort_buckets, _FRAGMENT_SCHEMA, _SORT_BYTES)
    duplicate_runs = materialize(
        _collect_runs_by_document(
            matches.unionByName(fragments.where("content IS NULL"))
        )
    )

    runs_col = unique_column_name()
    inputs = [F.when(F.col(runs_col).isNotNull(), content), F.col(runs_col)]
    output_ddl = f"removed_spans {_SPANS_TYPE}, kept_bytes binary, kept_text string"
    deduped = with_arrow_columns(
        with_lookup_column(docs, row_hash, duplicate_runs, runs_col),
        inputs,
        finder.cut_out,
        output_ddl,
    ).drop(runs_col)
    return deduped.withColumns(
        {
            "kept_bytes": F.coalesce("kept_bytes", content),
            "kept_text": F.coalesce("kept_text", sanitize_text(text_column)),
        }
    )
