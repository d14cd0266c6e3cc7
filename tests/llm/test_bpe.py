import json
import os
from functools import cache
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm import brute
from tests.llm.samples import (
    assert_conflicting_columns_preserved,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.rows import assert_rows
from trackmill.llm import bpe, queries
from trackmill.llm.tables import default_tokenizer_path

PARAMETRIZE_TOKENIZERS = pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json"]
)
TEXT_FRAGMENTS = [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "</w>",
    "'s",
    "'LL",
    " ",
    "  ",
    "\n",
    "\x1c",
    "\x85",
    "Σ",
    "İ",
]
TEXT_FRAGMENTS += [
    "\N{NO-BREAK SPACE}",
    "\N{EM QUAD}",
    "\N{COMBINING ACUTE ACCENT}",
    "\N{COMBINING LONG SOLIDUS OVERLAY}",
    "e",
    "12",
]


@cache
def loaded(name):
    tokenizer_json = (Path(os.environ["TOKENIZER_DIR"]) / name).read_text(
        encoding="utf-8"
    )
    return bpe.Codec(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def run_reference_round_trips(texts, name="word_bpe_49k.json"):
    ref_tokenizer = loaded(name)[1]
    encoded = [
        ref_tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    return [
        (ids, ref_tokenizer.decode(ids, skip_special_tokens=False)) for ids in encoded
    ]


def assert_matches_reference_tokenizer(name, texts):
    codec = loaded(name)[0]
    ids = codec.encode(pa.array(texts, pa.string()))
    results = zip(ids.to_pylist(), codec.decode(ids).to_pylist())
    assert not [
        text[:80]
        for text, actual, expected in zip(
            texts, results, run_reference_round_trips(texts, name)
        )
        if actual != expected
    ]


@PARAMETRIZE_TOKENIZERS
@settings(deadline=None, max_examples=60, database=None)
@given(
    texts=st.lists(
        st.lists(
            st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=6), max_size=12
        ).map("".join),
        max_size=30,
    )
)
def test_matches_reference_on_arbitrary_text(name, texts):
    assert_matches_reference_tokenizer(name, texts)


@PARAMETRIZE_TOKENIZERS
def test_matches_reference_on_latin_characters_in_varied_contexts(name):
    assert_matches_reference_tokenizer(
        name, [f"a{c}b 1{c}2 !{c}? {c}{c} '{c}" for c in map(chr, range(0x400))]
    )


@PARAMETRIZE_TOKENIZERS
def test_matches_reference_on_concatenated_tokens_and_long_runs(name):
    rng, ref_tokenizer = Random(0), loaded(name)[1]
    subwords = [
        ref_tokenizer.decode([token]).replace("</w>", "").strip()
        for token in rng.sample(range(49_000), 6_000)
    ]
    texts = ["".join(rng.choices(subwords, k=3)) for _ in range(6_000)]
    texts += [
        pattern * n_repeats
        for pattern in ("a", "ab", "=", "!.")
        for n_repeats in range(1, 70)
    ]
    assert_matches_reference_tokenizer(
        name, [*texts, "a" * 30_001, "".join(rng.choices("abcdefg", k=30_000))]
    )


def test_special_tokens_can_be_encoded_as_plain_text():
    codec = loaded("word_bpe_49k.json")[0]
    ref_tokenizer = Tokenizer.from_file(default_tokenizer_path())
    ref_tokenizer.encode_special_tokens = True
    text = "before<|endoftext|>after"
    assert codec.encode(pa.array([text]), special=False).to_pylist() == [
        ref_tokenizer.encode(text).ids
    ]


def test_handles_edge_case_rows_and_conflicting_columns(documents):
    docs = with_conflicting_columns(
        documents(make_edge_case_rows()), "token_ids", "decoded"
    )
    result_df = bpe.decode(
        bpe.encode(docs, default_tokenizer_path()), default_tokenizer_path()
    )
    doc_ids, texts = zip(*make_edge_case_rows())
    assert_rows(
        result_df.select("doc_id", "token_ids", "decoded"),
        [
            (doc_id, *expected)
            for doc_id, expected in zip(doc_ids, run_reference_round_trips(texts))
        ],
    )
    assert_conflicting_columns_preserved(result_df)


def test_decode_skips_invalid_token_ids(spark):
    tokens_df = spark.createDataFrame(
        [(None,), ([],), ([320, None, -1, 60_000, 2**40, 49_407],)],
        "token_ids array<long>",
    )
    assert_rows(
        bpe.decode(tokens_df, default_tokenizer_path()).select("decoded"),
        [("",), ("",), ("a</w> <|endoftext|>",)],
    )


def test_handles_empty_input(documents):
    assert_rows(bpe.round_trip(documents([]), default_tokenizer_path()), [])


def test_rejects_unsupported_tokenizer(documents, tmp_path):
    tokenizer_config = json.loads(
        Path(default_tokenizer_path()).read_text(encoding="utf-8")
    )
    (tmp_path / "other.json").write_text(
        json.dumps(tokenizer_config | {"normalizer": {"type": "NFKD"}})
    )
    with pytest.raises(ValueError, match="supported"):
        bpe.encode(documents([]), str(tmp_path / "other.json"))


def test_token_round_trips_job_matches_reference(spark, corpus_dir, corpus):
    expected = [
        (doc_id, len(ids), brute.digest(" ".join(map(str, ids))), brute.digest(decoded))
        for (doc_id, _), (ids, decoded) in zip(
            corpus, run_reference_round_trips(text for _, text in corpus)
        )
    ]
    assert_rows(queries.token_round_trips(spark, corpus_dir), expected)
