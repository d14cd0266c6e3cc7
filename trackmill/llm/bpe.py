"""Encode text to token ids and decode it back, matching the output of the ``tokenizers`` library.

Supports that library's byte-level BPE files, with or without an end-of-word suffix. ``bpe_model`` computes the ids
once per distinct word in a batch. Runs as a single scan with no shuffle.
"""

import json
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trackmill.llm.arrays import (
    list_lengths,
    to_list_array,
    lengths_to_offsets,
    chunk_by_weight,
)
from trackmill.llm.bpe_model import END_OF_WORD_OFFSET, PrefixEncoder
from trackmill.llm.runtime import Columns, sanitize_text, with_arrow_columns

MAX_FILE_BYTES = 64 << 20

# Built-in split pattern of the byte-level pre-tokenizer.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Split pattern for vocabularies with an end-of-word suffix. Drops whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_COLLAPSE_SPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}

# In the vocabulary, printable bytes map to themselves and the rest map to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
]
_CODEPOINT_TO_BYTE = {
    256 + index: byte for index, byte in enumerate(_NON_PRINTABLE_BYTES)
}
_BYTE_TO_CHAR = [
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
]

# The Latin blocks are classified identically in every Unicode version and are unchanged by NFC.
_NON_LATIN_PATTERN = r"[^\x{0}-\x{24F}]"
# This byte never occurs in valid UTF-8, so it can safely mark a word as an added token.
_ADDED_TOKEN_MARKER = b"\xff"
_CHUNK_PATTERN = regex.compile(r"\s*+\S+|\s+")

_SLICE_BYTES = 6 << 20
_ENCODE_BATCH_SYMBOLS = 1 << 17


def _get_pipeline_steps(section: dict | None, steps_key: str) -> list[dict]:
    return [] if section is None else section.get(steps_key, [section])


def _flat_map_distinct(
    lists: pa.ListArray, func: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Flat-map ``func`` over each list, evaluating each distinct element only once."""
    dict_encoded = lists.flatten().dictionary_encode()
    mapped = func(dict_encoded.dictionary).take(dict_encoded.indices)
    offsets = lengths_to_offsets(list_lengths(mapped))[
        lengths_to_offsets(list_lengths(lists))
    ]
    return to_list_array(mapped.flatten(), np.diff(offsets))


def _get_split_pattern(config: dict) -> str:
    """Return the word split pattern. Raises ``ValueError`` if the tokenizer's ids cannot be reproduced."""
    model = config["model"]
    normalizers = _get_pipeline_steps(config["normalizer"], "normalizers")
    *splits, byte_level = _get_pipeline_steps(
        config["pre_tokenizer"], "pretokenizers"
    ) or [{}]
    word_split = {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    supported_normalizers = [{"type": "NFC"}, {"type": "Lowercase"}] + [
        _COLLAPSE_SPACE
    ] * bool(splits)
    is_supported = (
        model.get("type") == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        and byte_level.get("type") == "ByteLevel"
        and not byte_level["add_prefix_space"]
        and splits == ([] if byte_level.get("use_regex", True) else [word_split])
        and all(step in supported_normalizers for step in normalizers)
        and (config["decoder"] or byte_level)["type"] == "ByteLevel"
        and not any(
            token["single_word"]
            or token["lstrip"]
            or token["rstrip"]
            or token["normalized"]
            or not token["special"]
            for token in config["added_tokens"]
        )
        and not any(
            regex.search(r"\s", token["content"]) for token in config["added_tokens"]
        )
    )
    if not is_supported:
        raise ValueError("only plain byte-level BPE tokenizers are supported")
    return _WORD_PATTERN if splits else _BYTE_LEVEL_PATTERN


class Codec:
    """Encodes and decodes Arrow arrays using the JSON content of a tokenizer file."""

    def __init__(self, content: str):
        config = json.loads(content)
        model = config["model"]
        pattern = _get_split_pattern(config)
        self._find_words = regex.compile(pattern).findall
        self._drops_space = pattern == _WORD_PATTERN
        self._lowers = {"type": "Lowercase"} in _get_pipeline_steps(
            config["normalizer"], "normalizers"
        )
        # Use the library's Unicode tables for word boundaries in non-Latin text. This needs no vocabulary.
        splitter = Tokenizer.from_str(
            json.dumps(config | {"model": model | {"vocab": {}, "merges": []}})
        )
        self._normalize = (
            splitter.normalizer.normalize_str if splitter.normalizer else str
        )
        self._pre_tokenize = splitter.pre_tokenizer.pre_tokenize_str

        added = {token["content"]: token["id"] for token in config["added_tokens"]}
        self._added = list(added)
        self._added_ids = to_list_array(
            np.int32(list(added.values())), np.ones(len(added), int)
        )
        self._split_added = regex.compile(
            r"(\L<added>)" if added else "(?!)", added=added, ignore_unused=True
        ).split

        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        id_to_token = [None] * (max((vocab | added).values()) + 1)
        for token, token_id in (vocab | added).items():
            id_to_token[token_id] = token
        self._word_end = END_OF_WORD_OFFSET if suffix else 0
        alphabet = {byte: vocab[char] for byte, char in enumerate(_BYTE_TO_CHAR)}
        alphabet |= {
            byte + self._word_end: vocab[char + suffix]
            for byte, char in enumerate(_BYTE_TO_CHAR)
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        self._encoder = PrefixEncoder(alphabet, merges, len(id_to_token))

        self._decodes_bytes = config["decoder"] is not None
        if self._decodes_bytes:
            id_to_token = [
                token if token in added or token is None else self._bytes_of(token)
                for token in id_to_token
            ]
        self._names = pa.array([*id_to_token, None], pa.binary())

    @staticmethod
    def _bytes_of(token: str) -> bytes:
        return token.translate(_CODEPOINT_TO_BYTE).encode("latin-1")

    def _careful_words(self, chunk: str, special: bool) -> list[bytes]:
        words = []
        for index, part in enumerate(self._split_added(chunk) if special else [chunk]):
            if index % 2:
                words.append(_ADDED_TOKEN_MARKER + part.encode())
            else:
                words += [
                    self._bytes_of(word)
                    for word, _ in self._pre_tokenize(self._normalize(part))
                ]
        return words

    def _words(self, chunks: pa.Array, special: bool) -> pa.ListArray:
        slow_path = pc.match_substring_regex(chunks, _NON_LATIN_PATTERN)
        for token in self._added:
            slow_path = pc.or_(slow_path, pc.match_substring(chunks, token))
        fast_path_chunks = pc.if_else(slow_path, "", chunks).to_numpy(
            zero_copy_only=False
        )
        words = list(
            map(
                self._find_words,
                map(str.lower, fast_path_chunks) if self._lowers else fast_path_chunks,
            )
        )
        for index, chunk in zip(
            pc.indices_nonzero(slow_path).to_pylist(),
            chunks.filter(slow_path).to_pylist(),
        ):
            words[index] = self._careful_words(chunk, special)
        return pa.array(words, pa.list_(pa.binary()))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        lengths = pc.binary_length(words).to_numpy()
        encoded = [self._added_ids]
        for batch in chunk_by_weight(lengths, _ENCODE_BATCH_SYMBOLS):
            buffer = pc.binary_join(
                to_list_array(words[batch], [batch.stop - batch.start]), b""
            )[0].as_buffer()
            symbols = np.frombuffer(buffer, np.uint8).astype(np.int16)
            symbols[np.cumsum(lengths[batch]) - 1] += self._word_end
            encoded.append(
                to_list_array(*self._encoder.encode(symbols, lengths[batch]))
            )
        added_indices = pc.index_in(
            words,
            pa.array(
                [_ADDED_TOKEN_MARKER + token.encode() for token in self._added],
                pa.binary(),
            ),
        )
        word_indices = np.arange(len(words), dtype=np.int32) + len(self._added)
        return pa.concat_arrays(encoded).take(pc.coalesce(added_indices, word_indices))

    def encode(self, texts: pa.Array, special: bool = True) -> pa.ListArray:
        """Encode texts, first splitting where whitespace starts: no word, added token or normalizer spans that boundary."""
        if self._drops_space:
            chunks = pc.ascii_split_whitespace(texts)
        else:
            chunks = pa.array(
                list(map(_CHUNK_PATTERN.findall, texts.to_pylist())),
                pa.list_(pa.string()),
            )
        return _flat_map_distinct(
            chunks,
            lambda distinct: _flat_map_distinct(
                self._words(distinct, special), self._encode_words
            ),
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        unknown_index = len(self._names) - 1
        tokens = self._names.take(
            np.minimum(
                ids.flatten().fill_null(-1).to_numpy().view(np.uint32), unknown_index
            )
        )
        lengths = list_lengths(ids)
        if tokens.null_count:
            valid_offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )
            tokens = tokens.drop_null()
            lengths = np.diff(valid_offsets[lengths_to_offsets(lengths)])
        joined = pc.binary_join(
            to_list_array(tokens, lengths), b"" if self._decodes_bytes else b" "
        )
        if self._decodes_bytes:
            return pa.array(
                [text.decode(errors="replace") for text in joined.to_pylist()],
                pa.string(),
            )
        return joined.view(pa.string())


@lru_cache(maxsize=2)
def _get_codec(content: str) -> Codec:
    return Codec(content)


def _read(tokenizer_file: str) -> str:
    """Read and validate a tokenizer file. Its content is serialized with tasks, so executors do not need the file."""
    path = Path(tokenizer_file)
    if path.stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{tokenizer_file} is larger than {MAX_FILE_BYTES} bytes")
    content = path.read_text(encoding="utf-8")
    _get_split_pattern(json.loads(content))
    return content


def special_token_id(tokenizer_file: str, token: str) -> int:
    """Return the id of a special token, such as the end-of-document token."""
    return {
        added["content"]: added["id"]
        for added in json.loads(_read(tokenizer_file))["added_tokens"]
    }[token]


def make_encoder(
    tokenizer_file: str, *, special: bool = True
) -> Callable[[pa.Array], pa.ListArray]:
    """Return an executor-side function that encodes texts to lists of token ids.

    No tokens are inserted, and there is no truncation or padding. Null text yields an empty list. Special tokens in
    the text are encoded to their ids, or treated as ordinary text if ``special`` is false.
    """
    content = _read(tokenizer_file)
    return lambda texts: _get_codec(content).encode(texts.fill_null(""), special)


def encode(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    text_column: str = "text",
    special: bool = True,
) -> DataFrame:
    """Add a ``token_ids`` column using ``make_encoder``. Null or empty text yields an empty array."""
    encoder = make_encoder(tokenizer_file, special=special)

    def encode_batch(texts: pa.Array) -> Columns:
        return {"token_ids": encoder(texts)}

    return with_arrow_columns(
        docs,
        [sanitize_text(text_column)],
        encode_batch,
        "token_ids array<int>",
        _SLICE_BYTES,
    )


def decode(
    df: DataFrame, tokenizer_file: str, *, ids_column: str = "token_ids"
) -> DataFrame:
    """Add a ``decoded`` column, keeping special tokens. Null arrays count as empty; null or unknown ids are skipped.

    If the tokenizer file has no decoder, token strings are joined with spaces. Otherwise their bytes are
    concatenated, and invalid UTF-8 is replaced with U+FFFD.
    """
    content = _read(tokenizer_file)

    def decode_batch(ids: pa.Array) -> Columns:
        return {"decoded": _get_codec(content).decode(ids)}

    return with_arrow_columns(
        df, [F.col(ids_column).try_cast("array<int>")], decode_batch, "decoded string"
    )


def round_trip(
    docs: DataFrame, tokenizer_file: str, *, text_column: str = "text"
) -> DataFrame:
    """Run ``encode`` and ``decode`` in one pass to show how much of each text tokenization preserves."""
    content = _read(tokenizer_file)

    def round_trip_batch(texts: pa.Array) -> Columns:
        ids = _get_codec(content).encode(texts)
        return {"token_ids": ids, "decoded": _get_codec(content).decode(ids)}

    return with_arrow_columns(
        docs,
        [sanitize_text(text_column)],
        round_trip_batch,
        "token_ids array<int>, decoded string",
        _SLICE_BYTES,
    )
