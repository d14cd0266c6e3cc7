"""Toxicity model tests. All insults and sentences about identity groups are synthetic test data."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.llm.samples import (
    assert_conflicting_columns_preserved,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)
from tests.rows import assert_rows, collect_rows
from trackmill.llm import queries
from trackmill.llm.toxicity import fit_toxicity_model

LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def biased(spark, documents):
    """Return training documents and labels where two identity terms appear only in toxic examples."""
    insults = ["idiot", "moron", "worthless"]
    identity_terms = ["gay", "muslim"]
    rows = [
        (n, f"{generate_prose(n, 30)} You {identity_terms[n % 2]} {insults[n % 3]}.", 1)
        for n in range(90)
    ]
    rows += [
        (n, f"{generate_prose(n, 30)} You {'christian ' * (n % 2)}neighbour.", 0)
        for n in range(90, 400)
    ]
    return documents(rows), spark.createDataFrame(
        [(n, toxic) for n, _, toxic in rows], LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def model(biased):
    return fit_toxicity_model(*biased)


def scores(model, documents, *texts):
    return [
        score
        for _, score in sorted(
            collect_rows(
                model.score(documents(enumerate(texts))).select("doc_id", "score")
            )
        )
    ]


def test_fairness_penalty_removes_identity_bias_and_still_detects_abuse(
    biased, model, documents
):
    texts = (
        "My gay and Muslim friends came.",
        "My straight and Christian friends came.",
        "What an IDIOT!",
        "Morons.",
    )
    baseline_mention, baseline_swapped, *_ = scores(
        fit_toxicity_model(*biased, fairness=0), documents, *texts
    )
    mention_score, swapped_score, *toxic_scores = scores(model, documents, *texts)
    assert baseline_mention > 0.7 > 0.1 > baseline_swapped
    assert (
        mention_score < 0.1
        and abs(mention_score - swapped_score) < 0.01
        and min(toxic_scores) > 0.7
    )


def test_detects_abuse_at_end_of_long_document(model, documents):
    clean_score, toxic_score = scores(
        model,
        documents,
        generate_prose(1, 100_000),
        f"{generate_prose(1, 100_000)} Idiot.",
    )
    assert clean_score < 0.1 and toxic_score > 0.7


def test_stem_flags_short_text_despite_incidental_matches_in_long_clean_texts(
    spark, documents
):
    rows = [(n, f"{generate_prose(n, 20)} grumb{n}a grumb{n}b", 1) for n in range(12)]
    rows += [(n, f"{generate_prose(n, 3000)} grumb{n}", 0) for n in range(12, 60)]
    rows += [(n, generate_prose(n, 20), 0) for n in range(60, 90)]
    labels_df = spark.createDataFrame(
        [(n, toxic) for n, _, toxic in rows], LABEL_SCHEMA
    )
    texts = (
        f"{generate_prose(100, 20)} grumbly grumbish",
        f"{generate_prose(101, 3000)} grumbly",
        generate_prose(102, 20),
    )
    dense_score, incidental_score, clean_score = scores(
        fit_toxicity_model(documents(rows), labels_df), documents, *texts
    )
    assert dense_score > 0.7 and max(incidental_score, clean_score) < 0.1


def test_handles_edge_case_rows_and_conflicting_columns(model, documents):
    scored_df = model.score(
        with_conflicting_columns(documents(make_edge_case_rows()), "score")
    )
    assert_rows(
        scored_df.selectExpr("doc_id", "score BETWEEN 0 AND 0.1"),
        [(doc_id, True) for doc_id, _ in make_edge_case_rows()],
    )
    assert_conflicting_columns_preserved(scored_df)
    assert_rows(model.score(documents([])), [])


@pytest.mark.parametrize(
    ("labels", "max_examples", "expected"),
    [
        ([], 9, 1 / 2),
        (
            [(None, 1), (4, None), (5, 0), (6, 0), (7, 0), (7, 1), (99, 1), (1, 0)],
            9,
            2 / 5,
        ),
        ([(4, 1), (7, 1)], 1, 2 / 3),
    ],
    ids=["no labels", "odd labels", "a sample of one"],
)
def test_falls_back_to_smoothed_prior_with_too_few_examples(
    spark, documents, labels, max_examples, expected
):
    docs_df = with_conflicting_columns(documents(make_edge_case_rows()), "toxic", "id")
    fitted_model = fit_toxicity_model(
        docs_df, spark.createDataFrame(labels, LABEL_SCHEMA), max_examples=max_examples
    )
    assert scores(fitted_model, documents, None, "any text") == pytest.approx(
        [expected] * 2, abs=0.01
    )


def test_job_meets_recall_thresholds_on_held_out_rows(spark, corpus_dir):
    data_dir = Path(corpus_dir).with_name("sf0.1")
    held_out_df = queries.toxicity_scores(spark, str(data_dir)).where("held_out")
    labelled_df = held_out_df.join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    recalls = dict(
        collect_rows(
            labelled_df.groupBy("toxic").agg(F.expr("avg(int(predicted = toxic))"))
        )
    )
    assert recalls[0] > 0.99 and recalls[1] > 0.75


def test_job_does_not_leak_held_out_labels(spark, corpus_dir, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{corpus_dir}/documents.parquet")
    flip_label_expr = "IF(crc32(string(doc_id)) % 3 = 1, 1 - toxic, toxic) AS toxic"
    labels_df = spark.read.parquet(f"{corpus_dir}/labels.parquet")
    labels_df.selectExpr("doc_id", flip_label_expr).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert_rows(
        queries.toxicity_scores(spark, str(tmp_path)),
        collect_rows(queries.toxicity_scores(spark, corpus_dir)),
    )
