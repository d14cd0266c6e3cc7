"""Brute-force reference implementations of the operators, kept as simple as possible."""

import re
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import groupby

from xxhash import xxh64_intdigest


def digest(content: str | bytes) -> str:
    return sha256(content.encode() if isinstance(content, str) else content).hexdigest()


def _ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def _flags_to_spans(flags) -> list[dict]:
    runs = [
        list(run) for flag, run in groupby(range(len(flags)), flags.__getitem__) if flag
    ]
    return [{"start": run[0], "stop": run[-1] + 1} for run in runs]


def repeats(texts, min_bytes: int) -> list[tuple[list[dict], bytes]]:
    """Remove duplicate substrings and return the removed spans and remaining bytes for each text."""
    encoded_texts = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(data[i : i + min_bytes])
        for data in encoded_texts
        for i in range(len(data) - min_bytes + 1)
    )
    results = []
    for data in encoded_texts:
        dup_mask = bytearray(len(data))
        for i in range(len(data) - min_bytes + 1):
            if counts[hash(data[i : i + min_bytes])] > 1:
                dup_mask[i : i + min_bytes] = b"\1" * min_bytes
        results.append(
            (
                _flags_to_spans(dup_mask),
                bytes(byte for byte, is_dup in zip(data, dup_mask) if not is_dup),
            )
        )
    return results


def contamination(
    texts, benchmark_items, length: int
) -> list[tuple[int, list[dict], list]]:
    """Return the word count, contaminated spans and matching benchmark item IDs for each text."""

    def split_words(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _ascii_lower(text)))

    ngram_index, results = defaultdict(set), []
    for item_id, text in benchmark_items:
        words = split_words(text)
        for i in range(max(len(words) - length, 0) + 1 if words else 0):
            ngram_index[words[i : i + length]].add(item_id)
    for words in map(split_words, texts):
        hit_mask = [False] * len(words)
        matched_ids = set()
        for size in {len(ngram) for ngram in ngram_index}:
            for i in range(len(words) - size + 1):
                if words[i : i + size] in ngram_index:
                    hit_mask[i : i + size] = [True] * size
                    matched_ids |= ngram_index[words[i : i + size]]
        results.append(
            (len(words), _flags_to_spans(hit_mask), sorted(matched_ids - {None}))
        )
    return results


def compute_simhash(text: str | None, shingle_size: int = 4) -> int:
    """Return the text's SimHash fingerprint as an unsigned 64-bit integer."""
    words = re.findall(r"[^\x20\x09-\x0D]+", _ascii_lower(text))
    shingles = (
        [
            words[i : i + shingle_size]
            for i in range(max(len(words) - shingle_size, 0) + 1)
        ]
        if words
        else []
    )
    hashes = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return sum(
        1 << 63 - bit
        for bit, column in enumerate(zip(*hashes))
        if 2 * column.count("1") > len(hashes)
    )


def find_connected_components(rows, max_distance: int) -> list:
    """For each (id, unsigned fingerprint) row, return the smallest ID in its connected component."""
    roots, unvisited = {}, {fingerprint for _, fingerprint in rows}
    while unvisited:
        component = [unvisited.pop()]
        for fingerprint in component:
            neighbors = {
                other
                for other in unvisited
                if (fingerprint ^ other).bit_count() <= max_distance
            }
            unvisited -= neighbors
            component += neighbors
            roots[fingerprint] = component[0]
    ids_by_root = defaultdict(list)
    for doc_id, fingerprint in rows:
        ids_by_root[roots[fingerprint]] += [] if doc_id is None else [doc_id]
    return [
        min(ids_by_root[roots[fingerprint]], default=None) for _, fingerprint in rows
    ]


def compute_quality_counts(text: str | None) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(r"[^\x20\x09-\x0D]", line)
    ]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    dup_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(dup_positions),
    )
