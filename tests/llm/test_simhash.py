import re
from random import Random

import pytest

from tests.llm import brute
from tests.llm.samples import (
    assert_conflicting_columns_preserved,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)
from tests.rows import assert_rows
from trackmill.llm import queries
from trackmill.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    near_duplicate_groups,
    with_fingerprints,
)


def signed(value):
    return value - (value >> 63 << 64)


def get_expected_clusters(fingerprints, max_distance=4):
    return [
        (doc_id, signed(value), cluster_id)
        for (doc_id, value), cluster_id in zip(
            fingerprints, brute.find_connected_components(fingerprints, max_distance)
        )
    ]


@pytest.mark.parametrize("size", [1, 4])
def test_fingerprints_match_reference_on_edge_cases_and_ties(documents, size):
    rows = [*make_edge_case_rows(), (20, "A b  C\td e"), (21, "two words")]
    result_df = with_fingerprints(documents(rows), size).drop("text")
    assert_rows(
        result_df,
        [(doc_id, signed(brute.compute_simhash(text, size))) for doc_id, text in rows],
    )


@pytest.mark.parametrize(
    ("distance", "segments", "block_size"),
    [(4, None, 1000), (4, 2, 64), (4, 3, 16), (0, None, 50), (7, 4, 100)],
)
def test_clusters_match_reference_across_segment_counts_and_block_sizes(
    spark, distance, segments, block_size
):
    rng = Random(distance)

    def flip_random_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    fingerprints = [
        0,
        2**64 - 1,
        2**63,
        *(flip_random_bits(12345, 2) for _ in range(60)),
    ]
    for _ in range(120):
        fingerprints.append(rng.getrandbits(64))
        for _ in range(2):
            fingerprints.append(
                flip_random_bits(
                    fingerprints[-1], rng.choice([distance, distance, distance + 1])
                )
            )
    rng.shuffle(fingerprints)
    fingerprints_df = spark.createDataFrame(
        list(enumerate(map(signed, fingerprints))), "doc_id long, fingerprint long"
    )
    result_df = group_fingerprints(
        fingerprints_df, distance, segments=segments, block_size=block_size
    )
    assert_rows(
        result_df, get_expected_clusters(list(enumerate(fingerprints)), distance)
    )


def test_clustering_handles_edge_case_rows_and_conflicting_columns(documents):
    result_df = near_duplicate_groups(
        with_conflicting_columns(
            documents(make_edge_case_rows()), "fingerprint", "component_id"
        )
    )
    assert_rows(
        result_df,
        get_expected_clusters(
            [
                (doc_id, brute.compute_simhash(text))
                for doc_id, text in make_edge_case_rows()
            ]
        ),
    )


def test_deduplication_keeps_one_row_per_cluster(documents):
    text_a, text_b, text_c = (generate_prose(seed, 3000) for seed in range(3))
    rows = [
        (None, text_a),
        (9, text_a),
        (4, text_a + " more"),
        (5, text_b),
        (5, text_b),
        (None, text_c),
        (2, ""),
        (1, None),
    ]
    deduped_df = drop_near_duplicates(
        with_conflicting_columns(documents(rows), "identity", "fingerprint")
    )
    assert_rows(
        deduped_df.select("doc_id", "text"),
        [(4, text_a + " more"), (5, text_b), (None, text_c), (1, None)],
    )
    assert_conflicting_columns_preserved(deduped_df)


def test_handles_empty_input(documents):
    assert_rows(near_duplicate_groups(documents([])), [])
    assert_rows(drop_near_duplicates(documents([])), [])


def test_near_duplicates_job_matches_reference(spark, corpus_dir, corpus):
    clusters = get_expected_clusters(
        [(doc_id, brute.compute_simhash(text)) for doc_id, text in corpus]
    )
    expected = [
        (doc_id, f"{value % 2**64:016x}", cluster_id)
        for doc_id, value, cluster_id in clusters
    ]
    assert_rows(queries.near_duplicates(spark, corpus_dir), expected)


def test_deduplication_shuffles_text_once(spark, corpus_dir, settings, capsys):
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        drop_near_duplicates(
            spark.read.parquet(f"{corpus_dir}/documents.parquet")
        ).explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert (
        sum("row#" in columns or "text#" in columns for columns in exchange_inputs) == 1
    )
