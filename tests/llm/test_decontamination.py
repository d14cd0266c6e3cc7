import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute
from tests.llm.samples import (
    assert_conflicting_columns_preserved,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)
from tests.rows import assert_rows
from trackmill.llm import queries, sql
from trackmill.llm.decontamination import (
    WuManber,
    drop_contaminated,
    find_contamination,
)

QUESTION = "which of the 2 rivers runs past the old café near town"
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (10, QUESTION),
    (9, f"{QUESTION.upper()} again"),
    (2, "Short item!"),
    (3, "one"),
    (4, None),
    (5, " ?! "),
    (None, "has no id"),
    (6, " ".join(generate_prose(6, 60_000).split()[-25:])),
    (7, generate_prose(2, 90)),
]
WORD_LIST_STRATEGY = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=60)


@pytest.fixture(scope="module")
def benchmark_items(spark):
    return spark.createDataFrame(BENCHMARK_ITEMS, "item_id long, text string")


@settings(deadline=None, database=None)
@given(
    words=WORD_LIST_STRATEGY,
    sources=st.lists(WORD_LIST_STRATEGY, max_size=5),
    length=st.integers(1, 6),
)
def test_wu_manber_finds_all_matches(words, sources, length):
    patterns = {tuple(source[:length]) for source in sources if len(source) >= length}
    windows = [
        (start, tuple(words[start : start + length])) for start in range(len(words))
    ]
    assert list(WuManber(patterns, length).find(words)) == [
        window for window in windows if window[1] in patterns
    ]


@pytest.mark.parametrize(
    "shard_bytes", [1 << 20, 20_000], ids=["one shard", "several shards"]
)
def test_handles_edge_case_documents_and_benchmark_items(
    documents, benchmark_items, shard_bytes
):
    rows = [
        *make_edge_case_rows(),
        (20, f"So: {QUESTION.title().replace(' ', ' -_')}?"),
        (21, "short\nITEM, short items; has no id"),
    ]
    rows += [
        (22, " ".join(QUESTION.split()[:9])),
        (23, " ".join(QUESTION.split()[1:11])),
    ]
    result_df = find_contamination(
        with_conflicting_columns(documents(rows), "n_words"),
        benchmark_items,
        shard_bytes=shard_bytes,
    )
    expected = brute.contamination([text for _, text in rows], BENCHMARK_ITEMS, 10)
    assert_rows(
        result_df.select("doc_id", "n_words", "hit_spans", "item_ids"),
        [(row[0], *overlap) for row, overlap in zip(rows, expected)],
    )
    assert_conflicting_columns_preserved(result_df)


@pytest.mark.parametrize(
    "shard_bytes", [1 << 20, 20_000], ids=["one shard", "several shards"]
)
def test_ngrams_are_not_collected_to_driver(
    documents, benchmark_items, shard_bytes, monkeypatch
):
    original_collect = type(benchmark_items).collect
    collected_values = []

    def spy_collect(df):
        rows = original_collect(df)
        collected_values.extend(value for row in rows for value in row)
        return rows

    rows = [
        (1, f"Tell me {QUESTION}."),
        (2, generate_prose(2, 90)),
        (3, generate_prose(30, 50)),
    ]
    with monkeypatch.context() as patch:
        patch.setattr(type(benchmark_items), "collect", spy_collect)
        result_df = find_contamination(
            documents(rows), benchmark_items, shard_bytes=shard_bytes
        )
    assert sum(isinstance(value, (bytes, bytearray)) for value in collected_values) == 0
    expected = brute.contamination([text for _, text in rows], BENCHMARK_ITEMS, 10)
    assert_rows(result_df, [(*row, *overlap) for row, overlap in zip(rows, expected)])


def test_supports_composite_item_ids(spark, documents):
    items_df = spark.createDataFrame(
        [(("quiz", 1), "a b")],
        "item_id struct<task: string, number: long>, text string",
    )
    assert find_contamination(documents([(1, "a b")]), items_df).first()[
        "item_ids"
    ] == [("quiz", 1)]


def test_only_contaminated_rows_are_dropped(documents, benchmark_items):
    clean_rows = [
        (1, None),
        (2, generate_prose(30, 50)),
        (3, " ".join(QUESTION.split()[:9])),
    ]
    docs = with_conflicting_columns(
        documents([*clean_rows, (4, f"Tell me {QUESTION}.")]), "hit_spans"
    )
    decontaminated_df = drop_contaminated(docs, benchmark_items)
    assert decontaminated_df.columns == docs.columns
    assert_rows(decontaminated_df.select("doc_id", "text"), clean_rows)


def test_handles_empty_corpus_or_benchmark(documents, benchmark_items):
    assert_rows(find_contamination(documents([]), benchmark_items), [])
    assert_rows(
        find_contamination(documents([(1, "a b")]), benchmark_items.limit(0)),
        [(1, "a b", 2, [], [])],
    )


def test_benchmark_overlap_job_matches_sql(spark, corpus_dir):
    with duckdb.connect(config={"threads": 2}) as conn:
        for table in ("documents", "benchmark"):
            conn.execute(f"CREATE VIEW {table} AS FROM '{corpus_dir}/{table}.parquet'")
        sql_result = conn.sql(sql.BENCHMARK_OVERLAP)
        result_df = queries.benchmark_overlap(spark, corpus_dir)
        expected = sql_result.fetchall()
        assert result_df.columns == sql_result.columns and any(
            row[-1] for row in expected
        )
    assert_rows(result_df, expected)
