"""WARC reader and writer tests. All pages and corrupt archives are synthetic test data."""

import gzip

import duckdb
import pytest
from pyspark.errors import PySparkException

from tests.llm.samples import generate_prose, with_conflicting_columns
from tests.rows import assert_rows
from trackmill.llm import queries, sql
from trackmill.llm.warc import read_warc, resolve_revisits, write_warc
from trackmill.llm.warc_records import compress_record, format_record

PAGE_SCHEMA = "page_id long, url string, html string"


def record(page_id, payload, level=None):
    uncompressed = format_record(
        page_id, "http://example.org/", payload, None, "2026-01-01T00:00:00Z"
    )
    return uncompressed if level is None else compress_record(uncompressed, level)


@pytest.mark.parametrize(
    ("level", "block_bytes"), [(None, 97), (None, 1 << 20), (0, 701)]
)
def test_archives_nested_in_payloads_are_not_parsed_as_records(
    spark, tmp_path, level, block_bytes
):
    nested = b"".join(record(page_id, b"impostor", level) for page_id in (91, 92, 93))
    # With its trailing line breaks removed, the nested archive appears to end exactly where the next outer record starts.
    payloads = [
        nested,
        nested[:-4],
        b"WARC/1.1\r\nContent-Length: 999999999999\r\n\r\n\x1f\x8b\x08",
        b"",
        b"x" * 3000,
    ]
    (tmp_path / "one.warc").write_bytes(
        b"".join(record(n, payload, level) for n, payload in enumerate(payloads))
    )
    (tmp_path / "empty.warc").touch()
    assert_rows(
        read_warc(spark, str(tmp_path), block_bytes=block_bytes).select(
            "page_id", "payload"
        ),
        enumerate(payloads),
    )


def test_reads_records_from_other_writers(spark, tmp_path):
    warcinfo = b"WARC/1.0\r\nwarc-type: warcinfo\r\nX-Note: folded\r\n  value\r\n"
    warcinfo += b"content-length: 6\r\n\r\na\r\n\r\nb\r\n\r\n"
    (tmp_path / "info.warc.gz").write_bytes(gzip.compress(warcinfo) * 2)
    result_df = read_warc(spark, str(tmp_path)).selectExpr(
        "record_type", "page_id", "headers['x-note']", "payload"
    )
    assert_rows(result_df, [("warcinfo", None, "folded value", b"a\r\n\r\nb")] * 2)


@pytest.mark.parametrize("level", [None, 6])
def test_truncated_record_raises_if_strict_and_stops_reading_otherwise(
    spark, tmp_path, level
):
    (tmp_path / "cut.warc").write_bytes(
        record(1, b"whole", level)
        + record(2, generate_prose(1, 500).encode(), level)[:-9]
    )
    assert_rows(
        read_warc(spark, str(tmp_path), block_bytes=2000, strict=False).select(
            "page_id"
        ),
        [(1,)],
    )
    with pytest.raises(PySparkException, match="no well-formed record"):
        read_warc(spark, str(tmp_path)).collect()


@pytest.mark.parametrize(("level", "min_bytes"), [(1, 0), (None, 1)])
def test_edge_case_pages_round_trip_and_revisits_reference_max_page_id(
    spark, tmp_path, level, min_bytes
):
    long_text = generate_prose(2, 200_000)
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "http://a/ b\r\nWARC-Type: x", "é"),
        (None, "u", "é"),
        (9, "v", "é"),
    ]
    rows += [(9, "v", "é"), (5, "w", long_text), (None, None, "alone")]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, PAGE_SCHEMA), "payload", "digest", "original"
    )
    files_df = write_warc(
        pages_df, f"{tmp_path}/out", gzip_level=level, min_revisit_bytes=min_bytes
    )
    assert_rows(files_df.selectExpr("sum(records)"), [(len(rows),)])
    records_df = resolve_revisits(
        read_warc(spark, f"{tmp_path}/out", block_bytes=400_000), ["page_id", "payload"]
    )
    assert_rows(
        records_df.selectExpr(
            "page_id",
            "url",
            "string(coalesce(original.payload, payload))",
            "original.page_id AS first",
        ),
        [
            (1, None, "", None if min_bytes else 2),
            (2, None, "", None),
            (3, "http://a/%20b%0D%0AWARC-Type:%20x", "é", 9),
            (None, "u", "é", 9),
            *[(9, "v", "é", None)] * 2,
            (5, "w", long_text, None),
            (None, None, "alone", None),
        ],
    )


def test_empty_input_round_trips(spark, tmp_path):
    write_warc(spark.createDataFrame([], PAGE_SCHEMA), f"{tmp_path}/out")
    assert_rows(resolve_revisits(read_warc(spark, f"{tmp_path}/out"), ["payload"]), [])


def test_job_matches_reference_sql(spark, corpus_dir, tmp_path):
    pages_df = spark.read.parquet(f"{corpus_dir}/pages.parquet")
    duplicates_df = pages_df.where("page_id % 3 = 0").selectExpr(
        "1000 - page_id AS page_id", "url", "html"
    )
    pages_df.unionByName(duplicates_df).write.parquet(f"{tmp_path}/pages.parquet")
    with duckdb.connect(config={"threads": 2}) as conn:
        conn.execute(f"CREATE VIEW pages AS FROM '{tmp_path}/pages.parquet/*.parquet'")
        expected = conn.sql(sql.ARCHIVED_PAGES)
        result_df = queries.archived_pages(spark, str(tmp_path))
        assert result_df.columns == expected.columns
        assert_rows(result_df, expected.fetchall())
