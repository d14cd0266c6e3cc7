"""Detect benchmark contamination in documents using word-level Wu-Manber search.

See Wu and Manber, "A Fast Algorithm for Multi-Pattern Searching" (1994). Each symbol is a word and the block size is
two, so the search inspects two of every nine words in uncontaminated text. The corpus is scanned, not shuffled.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackmill.llm.files import open_file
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
from trackmill.operators.grouping import summarize, union_all
from trackmill.storage.scratch import new_scratch_folder

Window = tuple[bytes, ...]
ShardFiles = tuple[str, ...]

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()
# Memory overhead per window in the search tables, excluding its words.
_WINDOW_BYTES = 400
_SPANS_TYPE = "array<struct<start: int, stop: int>>"


def _words(content: bytes) -> list[bytes]:
    return content.translate(_NORMALIZATION_TABLE).split()


class WuManber:
    """Wu-Manber matcher holding the shift table and suffix buckets for patterns of a fixed ``length``."""

    def __init__(self, patterns: Iterable[Window], length: int):
        self._length = length
        self._reach = min(2, length) - 1
        self._shifts: dict[Window, int] = {}
        self._buckets: dict[Window, set[Window]] = {}
        for pattern in patterns:
            for end in range(self._reach, length):
                block = (pattern[end - self._reach], pattern[end])
                shift = length - 1 - end
                self._shifts[block] = min(shift, self._shifts.get(block, shift))
            self._buckets.setdefault(block, set()).add(pattern)

    def find(self, words: list[bytes]) -> Iterator[tuple[int, Window]]:
        """Yield the starting word index and pattern of every match, including overlapping matches."""
        length = self._length
        lookback = self._reach
        get_shift = self._shifts.get
        num_words = len(words)
        end, max_shift = length - 1, length - lookback
        while end < num_words:
            block = (words[end - lookback], words[end])
            shift = get_shift(block, max_shift)
            if (
                not shift
                and (window := tuple(words[end + 1 - length : end + 1]))
                in self._buckets[block]
            ):
                yield end + 1 - length, window
            end += shift or 1


class _Shard:
    """A shard of benchmark windows. Each window length has its own tables so short items do not reduce every shift."""

    def __init__(self, rows: Iterable[tuple]):
        self._items: dict[Window, list] = defaultdict(list)
        windows_by_length = defaultdict(set)
        interned_words = {}
        for item_id, content in rows:
            window = tuple(
                interned_words.setdefault(word, word) for word in bytes(content).split()
            )
            windows_by_length[len(window)].add(window)
            self._items[window] += [] if item_id is None else [item_id]
        self._searches = [
            WuManber(windows, length) for length, windows in windows_by_length.items()
        ]

    def scan(
        self, words: list[bytes], spans: list[tuple[int, int]], items: set
    ) -> None:
        """Search ``words``, appending matches to ``spans`` and adding their benchmark item ids to ``items``."""
        matched_windows = set()
        for matcher in self._searches:
            for start, window in matcher.find(words):
                spans.append((start, start + len(window)))
                matched_windows.add(window)
        items.update(*(self._items[window] for window in matched_windows))


def _to_hashable(item_id):
    return (
        tuple(map(_to_hashable, item_id.values()))
        if isinstance(item_id, dict)
        else item_id
    )


def _read_windows(files: ShardFiles) -> Iterator[tuple]:
    for uri in files:
        with open_file(uri) as stream:
            for batch in pq.ParquetFile(stream).iter_batches(use_threads=False):
                yield from zip(
                    map(_to_hashable, batch["item_id"].to_pylist()),
                    batch["content"].to_pylist(),
                )


@lru_cache(maxsize=1)
def _load_shard(files: ShardFiles) -> _Shard:
    """Build a shard's search tables. Each worker caches them until a different shard is requested."""
    return _Shard(_read_windows(files))


def _merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(stop, merged[-1][1]))
        else:
            merged.append((start, stop))
    return merged


def _search_shard(
    files: ShardFiles, contents: pa.Array, earlier: pa.Array | None = None
) -> Columns:
    shard = _load_shard(files)
    result = {"n_words": [], "hit_spans": [], "item_ids": []}
    for content, prior_hits in zip(
        contents.to_pylist(),
        [None] * len(contents) if earlier is None else earlier.to_pylist(),
    ):
        spans = (
            [(span["start"], span["stop"]) for span in prior_hits["spans"]]
            if prior_hits
            else []
        )
        words = _words(content)
        item_ids = set(prior_hits["items"] if prior_hits else ())
        shard.scan(words, spans, item_ids)
        result["n_words"].append(len(words))
        result["hit_spans"].append(_merge_spans(spans))
        result["item_ids"].append(sorted(item_ids))
    return result


def _extract_windows(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[Columns]:
    for batch in batches:
        row_indices, windows = [], []
        for row_index, words in enumerate(map(_words, batch["content"].to_pylist())):
            item_windows = {
                b" ".join(words[start : start + length])
                for start in range(max(len(words) - length, 0) + 1)
            } - {b""}
            row_indices += [row_index] * len(item_windows)
            windows += item_windows
        yield {
            "item_id": batch["item_id"].take(pa.array(row_indices, pa.int64())),
            "content": windows,
        }


def _write_shards(
    benchmark: DataFrame, window_words: int, shard_bytes: int, id_type: str
) -> list[ShardFiles]:
    """Write benchmark windows to shared storage in shards of about ``shard_bytes``. Returns at least one shard."""
    items = benchmark.select(
        "item_id", sanitize_text("text").cast("binary").alias("content")
    )
    extract = partial(_extract_windows, length=window_words)
    windows = materialize(
        map_slices(
            items, extract, f"item_id {id_type}, content binary", 1 << 18
        ).distinct()
    )
    total_bytes = (
        windows.selectExpr(f"sum(length(content) + {_WINDOW_BYTES})").first()[0] or 0
    )
    sharded = windows.selectExpr(
        "*",
        f"pmod(xxhash64(item_id, content), {total_bytes // shard_bytes + 1}) AS shard",
    )
    folder = new_scratch_folder(benchmark.sparkSession, "windows")
    sharded.repartition("shard").write.partitionBy("shard").parquet(folder.path)
    shards = [folder / name for name in folder.names() if name.startswith("shard=")]
    files = [
        tuple(
            (shard / name).uri() for name in shard.names() if name.endswith(".parquet")
        )
        for shard in shards
    ]
    return files or [()]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_bytes: int = 128 << 20,
) -> DataFrame:
    """Find every n-gram of ``window_words`` words that a document shares with ``benchmark`` (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An item shorter than
    ``window_words`` forms a single window; text that is null or has no words forms none. Adds these columns:

    - ``n_words``: the document's word count.
    - ``hit_spans``: sorted, merged ranges of matched words (``start``, exclusive ``stop``).
    - ``item_ids``: sorted distinct ids of the matched items. An item with a null id adds spans but is not listed.

    Tasks read the windows from shared storage and build the search tables in shards of about ``shard_bytes``. A
    multi-shard benchmark costs one corpus scan per shard plus one join; the result is the same.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive")
    id_type = benchmark.select("item_id").dtypes[0][1]
    schema = f"n_words long, hit_spans {_SPANS_TYPE}, item_ids array<{id_type}>"
    content = sanitize_text(text_column).cast("binary")
    *prior_shards, last_shard = _write_shards(
        benchmark, window_words, shard_bytes, id_type
    )
    if not prior_shards:
        return with_arrow_columns(
            docs, [content], partial(_search_shard, last_shard), schema
        )

    join_key = row_identity_hash(id_column, text_column)
    hits_column = unique_column_name()
    texts = docs.select(join_key.alias("key"), content.alias("content"))
    hits = union_all(
        with_arrow_columns(
            texts, [F.col("content")], partial(_search_shard, shard), schema
        )
        for shard in prior_shards
    )
    hits_by_doc = summarize(
        hits.where("size(hit_spans) > 0"),
        ["key"],
        "struct(flatten(collect_set(hit_spans)) AS spans, flatten(collect_set(item_ids)) AS items) AS value",
    )
    joined = with_lookup_column(docs, join_key, materialize(hits_by_doc), hits_column)
    return with_arrow_columns(
        joined,
        [content, F.col(hits_column)],
        partial(_search_shard, last_shard),
        schema,
    ).drop(hits_column)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination`` and return the rest unchanged."""
    wrapped = docs.select(F.struct("*").alias("row"))
    annotated = find_contamination(
        wrapped,
        benchmark,
        window_words,
        id_column=f"row.{id_column}",
        text_column=f"row.{text_column}",
    )
    return annotated.where("size(hit_spans) = 0").select("row.*")
