"""End-to-end tests for the corpus pipeline, using synthetic documents."""

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.samples import (
    assert_conflicting_columns_preserved,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)
from tests.rows import assert_rows, collect_rows
from trackmill.llm.runtime import materialize
from trackmill.llm.tables import default_tokenizer_path

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
QUESTION = generate_prose(50, 14)


@pytest.fixture
def folder(spark, tmp_path):
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def table(spark, rows):
    return spark.createDataFrame(
        [
            (doc_id, text, None, "web", len(text) if text else None)
            for doc_id, text in rows
        ],
        DOCUMENT_SCHEMA,
    )


def test_each_stage_removes_expected_content(spark, folder):
    original_text = generate_prose(1, 2000)
    shared_passage = generate_prose(2, 60)
    texts_by_id = {
        1: generate_prose(3, 200),
        2: " ".join(f"{word}$$$" for word in generate_prose(4, 200).split()),
        3: original_text,
        4: f"{original_text} Thanks.",
        5: f"{generate_prose(5, 200)}[{shared_passage}]",
        6: f"{generate_prose(6, 200)}({shared_passage})",
        7: f"{generate_prose(7, 200)} {QUESTION}",
    }
    docs, ids_per_stage = table(spark, texts_by_id.items()), []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == table(spark, []).dtypes
        docs = materialize(stage(spark, docs, folder))
        ids_per_stage.append(
            sorted(doc_id for (doc_id,) in collect_rows(docs.select("doc_id")))
        )
    assert ids_per_stage == [
        [1, 3, 4, 5, 6, 7],
        [1, 3, 5, 6, 7],
        [1, 3, 5, 6, 7],
        [1, 3, 5, 6],
        [1, 3, 5, 6],
    ]

    ref_tokenizer = Tokenizer.from_file(default_tokenizer_path())
    expected_texts = [
        texts_by_id[doc_id].replace(shared_passage, "") for doc_id in ids_per_stage[-1]
    ]
    assert_rows(
        docs.select("text", "n_chars", "token_ids"),
        [(text, len(text), ref_tokenizer.encode(text).ids) for text in expected_texts],
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark, folder):
    docs = with_conflicting_columns(
        table(spark, make_edge_case_rows()),
        "kept",
        "kept_text",
        "fingerprint",
        "doc",
        "n_tokens",
    )
    docs.write.parquet(f"{folder}/documents.parquet")
    result_df = corpus_pipeline.run(spark, folder)
    assert_rows(
        result_df.select("doc_id", "kept_text"),
        [(doc_id, "kept_text") for doc_id in (5, 7, 8, 8, None, 2**63 - 1)],
    )
    assert_conflicting_columns_preserved(result_df)


def test_handles_empty_input(spark, folder):
    table(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert_rows(
        corpus_pipeline.run(spark, folder).select("doc_id", "token_ids", "n_tokens"), []
    )
