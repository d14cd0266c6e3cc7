"""Near-duplicate detection using SimHash fingerprints and multi-index hashing.

See Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing" (2012). If two fingerprints
are within a small Hamming distance, at least one of their segments is within a much smaller one. Each segment is
indexed in its own table, each fingerprint probes a small Hamming ball around its value, and candidates are verified.

Each table is partitioned into *cells* by the segment's leading bits, and oversized cells are split into blocks.
Spark enumerates the bit flips that reach other cells, one block at a time; tasks enumerate the remaining flips.
Each task returns a spanning forest of its matches rather than all matching pairs.
"""

from collections.abc import Iterator
from functools import cache, partial
from itertools import batched, combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from trackmill.llm.arrays import expand_ranges, chunk_by_weight
from trackmill.llm.runtime import (
    Columns,
    row_identity_hash,
    join_salted,
    map_slices,
    materialize,
    sanitize_text,
    with_arrow_columns,
)
from trackmill.operators.components import connected_components
from trackmill.operators.grouping import first_per_key, summarize
from trackmill.operators.joins import join_skewed
from trackmill.storage.scratch import checkpoint_and_count

SEED = 42

_SHINGLE_BATCH_SIZE = 50_000
_PAIR_BATCH_SIZE = 1 << 18


def _compute_simhash(content: bytes, shingle_words: int) -> int:
    words = content.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for hashes in batched(
        map(xxh64_digest, map(b" ".join, shingles), repeat(SEED)), _SHINGLE_BATCH_SIZE
    ):
        bits = np.unpackbits(np.frombuffer(b"".join(hashes), np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        num_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def with_fingerprints(
    docs: DataFrame, shingle_words: int = 4, *, text_column: str = "text"
) -> DataFrame:
    """Add ``fingerprint``, a 64-bit SimHash (long) of the bits set in over half of the text's XXH64 shingle hashes.

    Words are split on ASCII whitespace and only A-Z is lowercased. Every occurrence of a shingle counts. A text with
    fewer than ``shingle_words`` words forms one shingle. The fingerprint is zero if the text is null or has no words.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    def compute_fingerprints(contents: pa.Array) -> Columns:
        return {
            "fingerprint": [
                _compute_simhash(content, shingle_words)
                for content in contents.to_pylist()
            ]
        }

    return with_arrow_columns(
        docs,
        [sanitize_text(text_column).cast("binary")],
        compute_fingerprints,
        "fingerprint long",
    )


@cache
def _hamming_ball_masks(bits: int, radius: int) -> tuple[int, ...]:
    """Return all masks of width ``bits`` with at most ``radius`` bits set."""
    flips = (
        positions
        for num_flips in range(radius + 1)
        for positions in combinations(range(bits), num_flips)
    )
    return tuple(sum(1 << bit for bit in positions) for positions in flips)


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each pair in place. ``roots`` maps each node to the smallest member of its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _spanning_forest(
    probes: np.ndarray,
    table: np.ndarray,
    shift: int,
    bits: int,
    radius: int,
    max_distance: int,
) -> Columns:
    """Return a spanning forest of near-duplicate fingerprints, probing ``table`` on ``bits`` bits at offset ``shift``."""
    nodes, codes = np.unique(np.concatenate((probes, table)), return_inverse=True)
    unsigned = nodes.view(np.uint64)
    keys = (nodes >> shift) & ((1 << bits) - 1)
    probe_ids, entry_ids = (
        ids[np.argsort(keys[ids])] for ids in np.split(codes, [len(probes)])
    )
    probe_keys = keys[probe_ids]
    entry_keys = keys[entry_ids]
    roots = np.arange(len(nodes))
    for mask in _hamming_ball_masks(bits, radius):
        starts = np.searchsorted(entry_keys, probe_keys ^ mask)
        counts = np.searchsorted(entry_keys, probe_keys ^ mask, "right") - starts
        for chunk in chunk_by_weight(counts, _PAIR_BATCH_SIZE):
            left = np.repeat(probe_ids[chunk], counts[chunk])
            right = entry_ids[expand_ranges(starts[chunk], counts[chunk])]
            is_match = (
                np.bitwise_count(unsigned[left] ^ unsigned[right]) <= max_distance
            )
            _union_sets(roots, left[is_match], right[is_match])
    has_parent = roots != np.arange(len(nodes))
    return {"source": nodes[has_parent], "target": nodes[roots[has_parent]]}


def _probe_blocks(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[Columns]:
    for batch in batches:
        for probes, table, lookup in zip(
            batch["probes"], batch["entries"], batch["lookup"].to_pylist()
        ):
            yield _spanning_forest(
                probes.values.to_numpy(),
                table.values.to_numpy(),
                **lookup,
                max_distance=max_distance,
            )


def _build_table_entries(
    fingerprints: DataFrame, max_distance: int, segments: int, cell_bits: int
) -> DataFrame:
    """Return each fingerprint's ``cell`` in each table, along with that table's search parameters.

    Uses the smallest per-segment radii that guarantee every pair within ``max_distance`` is found.
    """
    radius, remainder = divmod(max_distance, segments)
    table_exprs = []
    for i in range(min(segments, max_distance + 1)):
        shift = 64 * i // segments
        cell_shift = 64 * (i + 1) // segments - cell_bits
        table_exprs.append(
            f"struct(struct({shift} AS shift, {cell_shift - shift} AS bits, {radius - (i > remainder)} AS radius)"
            f" AS segment, shiftright(fingerprint, {cell_shift}) & {(1 << cell_bits) - 1}L AS cell)"
        )
    return fingerprints.selectExpr(
        "fingerprint", f"inline(array({', '.join(table_exprs)}))"
    )


def _links(
    fingerprints: DataFrame,
    num_fingerprints: int,
    max_distance: int,
    segments: int,
    block_size: int,
) -> DataFrame:
    """Return edges between distinct fingerprints with the same connectivity as all pairs within ``max_distance``."""
    cell_bits = min((2 * num_fingerprints // block_size).bit_length(), 64 // segments)
    entries = _build_table_entries(fingerprints, max_distance, segments, cell_bits)
    cells = summarize(
        entries, ["segment", "cell"], f"(count(*) - 1) div {block_size} + 1 AS parts"
    )
    blocks = summarize(
        join_skewed(entries, cells, ["segment", "cell"], at_most=segments << cell_bits),
        ["segment", "cell", "pmod(xxhash64(fingerprint), parts) AS part"],
        "collect_list(fingerprint) AS entries",
    )
    masks = ", ".join(
        f"{mask}L" for mask in _hamming_ball_masks(cell_bits, max_distance // segments)
    )
    probes = blocks.selectExpr("*", f"explode(array({masks})) AS mask")
    probes = probes.where(
        "bit_count(mask) <= segment.radius AND cell ^ mask >= cell"
    ).selectExpr(
        "segment",
        "cell ^ mask AS cell",
        "mask",
        "IF(mask = 0, part, 0) AS first_part",
        "entries AS probes",
    )
    probes = join_skewed(
        probes, cells, ["segment", "cell"], at_most=segments << cell_bits
    )
    probes = probes.selectExpr(
        "segment",
        "cell",
        "mask",
        "probes",
        "explode(sequence(first_part, parts - 1)) AS part",
    )
    block_pairs = probes.join(
        blocks.hint("merge"), ["segment", "cell", "part"]
    ).selectExpr(
        "probes",
        "entries",
        "struct(segment.shift, segment.bits, segment.radius - bit_count(mask) AS radius) AS lookup",
    )
    return map_slices(
        block_pairs,
        partial(_probe_blocks, max_distance=max_distance),
        "source long, target long",
    )


def _find_components(
    fingerprints: DataFrame, max_distance: int, segments: int | None, block_size: int
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its connected ``component`` and the minimum ``rank`` of its rows."""
    if (
        not 0 <= max_distance < 64
        or block_size < 1
        or not (segments is None or 2 <= segments <= 64)
    ):
        raise ValueError(
            "max_distance must be from 0 to 63, segments from 2 to 64, and block_size positive"
        )
    distinct = checkpoint_and_count(
        summarize(fingerprints, ["fingerprint"], "min(rank) AS rank")
    )
    # Tables perform best with about one entry per key, so use about log2(distinct.size) bits per segment.
    segments = segments or max(
        2, 64 // max(distinct.size.bit_length(), 20), max_distance // 3 + 1
    )
    edges = materialize(
        _links(distinct.rows, distinct.size, max_distance, segments, block_size)
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    labelled = distinct.rows.join(components, "fingerprint", "left")
    return labelled.selectExpr(
        "fingerprint", "rank", "coalesce(component, fingerprint) AS component"
    )


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = 4,
    *,
    id_column: str = "doc_id",
    segments: int | None = None,
    block_size: int = 32_768,
) -> DataFrame:
    """Return each row's ID, ``fingerprint`` (a long; null is treated as zero) and ``component_id``.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. ``component_id`` is the
    smallest non-null ID in the connected component, or null if all its IDs are null. Duplicate rows are
    preserved. ``segments`` and ``block_size`` affect performance only, not the result.
    """
    doc_id = F.col(id_column).alias("rank")
    fingerprint = F.coalesce("fingerprint", F.lit(0)).cast("long")
    fingerprints = materialize(
        fingerprints.select(doc_id, fingerprint.alias("fingerprint"))
    )
    members = materialize(
        _find_components(fingerprints, max_distance, segments, block_size)
    )
    component_ids = summarize(members, ["component"], "min(rank) AS component_id")
    component_lookup = join_salted(
        members.drop("rank"), component_ids, "component", ["fingerprint"]
    )
    labelled = join_salted(fingerprints, component_lookup, "fingerprint", ["rank"])
    return labelled.select(
        F.col("rank").alias(id_column), "fingerprint", "component_id"
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Apply ``with_fingerprints``, then ``group_fingerprints``. All texts with no words fall into the same group."""
    fingerprints = with_fingerprints(
        docs.select(id_column, text_column), shingle_words, text_column=text_column
    )
    return group_fingerprints(fingerprints, max_distance, id_column=id_column)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_size: int = 32_768,
) -> DataFrame:
    """Keep exactly one unmodified row from each group found by ``near_duplicate_groups``.

    The row with the smallest ID is kept, with nulls last and ties broken by a hash of the text. Among rows with
    the same ID and text, the choice is arbitrary.
    """
    doc_id = F.col(id_column)
    row_hash = row_identity_hash(id_column, text_column).alias("identity")
    rank = F.struct(doc_id.isNull().alias("unnamed"), doc_id.alias("id"), row_hash)
    ranked = docs.select(rank.alias("rank"), F.col(text_column).alias("text"))
    fingerprints = materialize(with_fingerprints(ranked, shingle_words).drop("text"))
    members = _find_components(fingerprints, max_distance, None, block_size)
    canonical_keys = summarize(members, ["component"], "min(rank) AS first").select(
        "first.identity.*"
    )
    canonical_docs = (
        docs.select(F.struct("*").alias("row"), row_hash)
        .select("row", "identity.*")
        .join(canonical_keys, canonical_keys.columns)
    )
    # Deduplicate on the join keys to reuse the join's shuffle.
    return first_per_key(
        canonical_docs, canonical_keys.columns, canonical_keys.columns
    ).select("row.*")
