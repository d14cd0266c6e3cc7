"""Tests for the quality rules and the quality classifier, using synthetic low-quality text."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm import brute
from tests.llm.samples import (
    assert_conflicting_columns_preserved,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)
from tests.rows import assert_rows, collect_rows
from trackmill.llm import queries
from trackmill.llm.quality_classifier import fit_quality_model
from trackmill.llm.quality_rules import (
    RULES,
    drop_low_quality,
    estimate_accuracies,
    fit_label_model,
)
from trackmill.llm.signals import SIGNALS, with_signals

TEXT_CORRUPTORS = [
    lambda words: " ".join(f"{word}###" for word in words),
    lambda words: " | ".join(word for word in words if len(word) > 4),
    lambda words: " ".join(f"{word.upper()}!!" for word in words),
    lambda words: " ".join(word for word in words[:8] for _ in range(20)),
]


def make_low_quality_text(seed):
    return TEXT_CORRUPTORS[seed % len(TEXT_CORRUPTORS)](
        generate_prose(seed, 150).split()
    )


def test_signals_match_hand_computed_values(documents):
    text = "a b c a b c\n\nNO NO $$ é|\na b c a b c\n \n \na b c a b c\r"
    assert_rows(
        with_signals(documents([(1, text)])).select(*SIGNALS),
        [(22, 26, 3, 1, 18, 4, 6, 1, 21, 2, 20, 1)],
    )


def test_signals_match_reference_on_edge_case_rows(documents):
    rows = [
        *make_edge_case_rows(),
        (20, "x y"),
        (21, "z x y"),
        (22, "z"),
        (23, "a a a a"),
        *((30 + n, make_low_quality_text(n)) for n in range(4)),
    ]
    signals_df = with_signals(with_conflicting_columns(documents(rows), "n_words"))
    assert_rows(
        signals_df.select("doc_id", *SIGNALS[:5]),
        [(doc_id, *brute.compute_quality_counts(text)) for doc_id, text in rows],
    )
    assert_conflicting_columns_preserved(signals_df)


def test_estimates_rule_accuracies_without_labels():
    rng, n_samples = np.random.default_rng(0), 40_000
    accuracy_on_good = np.array([0.97, 0.9, 0.8, 0.95, 0.6])
    accuracy_on_bad = np.array([0.9, 0.8, 0.7, 0.5, 0.45])
    is_good = rng.random((n_samples, 1)) < 0.7
    is_correct = rng.random((n_samples, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, 1, -1) * (rng.random((n_samples, 5)) < 0.8)
    model = estimate_accuracies(
        RULES[:5], *np.unique(votes, axis=0, return_counts=True)
    )
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.03)


@pytest.mark.parametrize("junk_rows", [0, 1, 40])
def test_drops_low_quality_rows_but_tolerates_single_rule_failure(documents, junk_rows):
    repeated_line_text = "".join(
        f"{generate_prose(900 + n, 40).replace(chr(10), ' ')}\nAmen.\n"
        for n in range(8)
    )
    clean_rows = [
        *((n, generate_prose(n, 150)) for n in range(100)),
        (None, repeated_line_text),
        (5, generate_prose(5, 150)),
        (100, generate_prose(100, 50)),
    ]
    low_quality_rows = [
        *((200 + n, make_low_quality_text(n)) for n in range(junk_rows)),
        (300, None),
        (301, ""),
        (302, generate_prose(302, 49)),
    ]
    docs = with_conflicting_columns(
        documents(clean_rows + low_quality_rows), "kept", "n_words"
    )
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert_rows(filtered_df.select("doc_id", "text"), clean_rows)


def test_handles_empty_input(documents):
    signals_df = with_signals(documents([]))
    assert_rows(fit_label_model(signals_df).judge(signals_df).select("kept"), [])
    assert_rows(
        fit_quality_model(signals_df, F.lit(True)).score(signals_df).select("score"), []
    )


def test_quality_verdicts_job_matches_reference_and_labels(spark, corpus_dir, corpus):
    verdicts_df = queries.quality_verdicts(spark, corpus_dir)
    counts = [(doc_id, *brute.compute_quality_counts(text)) for doc_id, text in corpus]
    expected = [(*row, row[1] < 50 or 2 * row[5] > row[1]) for row in counts]
    assert_rows(verdicts_df.drop("kept", "quality_probability"), expected)
    labelled_df = verdicts_df.join(
        spark.read.parquet(f"{corpus_dir}/labels.parquet"), "doc_id"
    )
    assert (
        labelled_df.selectExpr(
            "avg(int(kept = (quality = 1 AND NOT base_failed)))"
        ).first()[0]
        > 0.99
    )


@pytest.mark.parametrize("good_share", [0.4, 0.8])
def test_classifier_learns_prior_and_negative_class_from_positive_labels_only(
    documents, good_share
):
    n_good = int(600 * good_share)
    train_df = with_signals(
        documents(
            (n, generate_prose(n, 150) if n < n_good else make_low_quality_text(n))
            for n in range(600)
        )
    )
    model = fit_quality_model(
        train_df, F.expr(f"IF(doc_id < {n_good} AND doc_id % 3 = 0, true, NULL)")
    )
    assert model.prior == pytest.approx(good_share, abs=0.06)
    test_df = with_signals(
        documents(
            (n, generate_prose(n, 200) if n < 1050 else make_low_quality_text(n))
            for n in range(1000, 1100)
        )
    )
    assert_rows(
        model.score(test_df).selectExpr("doc_id", "score >= 0.7"),
        [(n, n < 1050) for n in range(1000, 1100)],
    )


def test_classifier_handles_edge_case_rows_with_and_without_positive_labels(documents):
    signals_df = with_signals(
        with_conflicting_columns(documents(make_edge_case_rows()), "score")
    )
    untrained_scores_df = fit_quality_model(signals_df, F.lit(False)).score(signals_df)
    assert_rows(
        untrained_scores_df.select("doc_id", "score"),
        [
            (doc_id, 0.5 if (text or "").strip() else 0.0)
            for doc_id, text in make_edge_case_rows()
        ],
    )
    trained_scores_df = fit_quality_model(signals_df, F.col("doc_id") == 5).score(
        signals_df
    )
    assert all(
        0 <= score <= 1 for (score,) in collect_rows(trained_scores_df.select("score"))
    )
    assert_conflicting_columns_preserved(trained_scores_df)


def test_quality_scores_job_has_high_holdout_recall_without_label_leakage(
    spark, corpus_dir, tmp_path
):
    labels_df = spark.read.parquet(f"{corpus_dir}/labels.parquet")
    scores_df = queries.quality_scores(spark, corpus_dir)
    recall_df = (
        scores_df.where("held_out")
        .join(labels_df, "doc_id")
        .groupBy("quality")
        .agg(F.expr("avg(int(predicted = quality))"))
    )
    assert [recall > 0.9 for _, recall in collect_rows(recall_df)] == [True, True]

    (tmp_path / "documents.parquet").symlink_to(f"{corpus_dir}/documents.parquet")
    flipped_label_expr = (
        "IF(crc32(string(doc_id)) % 4 = 2, 1 - quality, quality) AS quality"
    )
    labels_df.selectExpr("doc_id", flipped_label_expr).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert_rows(queries.quality_scores(spark, str(tmp_path)), collect_rows(scores_df))
