"""Tests for the response formats supported in the landing zone. The malformed bodies are synthetic."""

import json
from datetime import UTC, datetime
from zlib import crc32

import pytest
from pyspark.errors import SparkRuntimeException

from tests.model import loads as model
from tests.model.site import group_by_key
from tests.odd_site import write_site
from tests.rows import assert_rows, collect_rows
from trackmill.plans import loads
from trackmill.sources.documents import read_copies
from trackmill.sources.landing import DEFAULT_FIELDS, Landing, write_landing_json
from trackmill.sources.pages import read_value_pages, split_search_pages

PAGE_SCHEMA = (
    "page_id bigint, poll_no int, team_key string, fetched_at timestamp, body string"
)
FETCHED_AT = datetime(2026, 1, 1, tzinfo=UTC)


def test_json_lines_round_trip_preserves_values_to_the_microsecond(
    spark, odd_site, tmp_path
):
    docs_df = Landing(spark, odd_site.folder).table("issue_docs")
    write_landing_json(docs_df, str(tmp_path), "issue_docs")
    assert_rows(
        Landing(spark, str(tmp_path)).table("issue_docs").select(docs_df.columns),
        collect_rows(docs_df),
    )


def test_search_responses_load_like_individual_documents(spark, odd_site, tmp_path):
    copies_by_scope = group_by_key(
        odd_site.sound, lambda copy: (copy.poll_no, copy.team_key)
    )
    pages = [
        (
            *scope,
            FETCHED_AT,
            json.dumps({"issues": [copy.doc for copy in copies[start : start + 3]]}),
        )
        for scope, copies in copies_by_scope.items()
        for start in range(0, len(copies), 3)
    ]
    pages_df = spark.createDataFrame(
        [(page_id, *page) for page_id, page in enumerate(pages)], PAGE_SCHEMA
    )
    write_landing_json(pages_df, str(tmp_path), "search_pages")
    assert_rows(
        loads.load_attachments(spark, str(tmp_path)), model.load_attachments(odd_site)
    )


def test_invalid_search_responses_are_unreadable_and_empty_ones_yield_no_rows(
    spark, tmp_path
):
    bodies = [
        '{"issues": []}',
        "{}",
        '{"errorMessages": ["busy"]}',
        '{"issues": [{"id": 1}',
        None,
    ]
    pages = [
        (page_id, 1, f"T{page_id}", FETCHED_AT, body)
        for page_id, body in enumerate(bodies)
    ]
    spark.createDataFrame(pages, PAGE_SCHEMA).write.parquet(
        f"{tmp_path}/search_pages.parquet"
    )
    copies_df = read_copies(
        Landing(spark, str(tmp_path)).table("issue_docs"), [], DEFAULT_FIELDS
    )
    assert_rows(
        copies_df.select("team_key", "verdict"),
        [(f"T{page_id}", "UNREADABLE") for page_id in (2, 3, 4)],
    )


def test_fetch_id_overflow_raises(spark, settings):
    def get_fetch_ids(page_id):
        pages_df = spark.createDataFrame(
            [(page_id, 1, "A", FETCHED_AT, '{"issues": [{}, {}]}')], PAGE_SCHEMA
        )
        return sorted(row.fetch_id for row in split_search_pages(pages_df).collect())

    with settings({"spark.sql.ansi.enabled": "false"}):
        assert get_fetch_ids(9 * 10**12) == [9 * 10**18, 9 * 10**18 + 1]
        with pytest.raises(
            SparkRuntimeException, match="search page 10000000000000 cannot be numbered"
        ):
            get_fetch_ids(10**13)


def test_only_a_single_valid_json_object_is_readable(spark):
    valid = '{"id": 1, "fields": {"created": "2026-01-01", "updated": "2026-01-01", "labels": "no list"}}'
    malformed = [
        valid[:-1],
        valid + "}",
        valid + " x",
        valid * 2,
        f"[{valid}]",
        valid.replace('"', "'"),
        "null",
        "",
    ]
    malformed += [
        valid.replace('"no list"', "NaN"),
        f"{valid},{valid}",
        f'{valid}],"x":[1',
        f"{valid}]}}}} x",
    ]
    malformed += [
        f'{valid},"x":1',
        f'{valid},"complete":true}}garbage',
        f'{valid},"value":{valid}',
    ]
    malformed.append(valid.replace('"no list"', "[" * 1200 + "1,,2" + "]" * 1200))
    expected = [
        (f" {valid}\n", "SOUND"),
        ("{}", "NO_ID"),
        *((doc, "UNREADABLE") for doc in malformed),
    ]
    docs_df = spark.createDataFrame([(doc,) for doc, _ in expected], "doc string")
    for columns in ([], ["labels"]):
        assert_rows(
            read_copies(docs_df, columns, DEFAULT_FIELDS).select("doc", "verdict"),
            expected,
        )
    pages_df = read_value_pages(docs_df.selectExpr("doc", "doc AS body"), "string")
    assert_rows(
        pages_df.select("doc", "readable"),
        [(doc, verdict != "UNREADABLE") for doc, verdict in expected],
    )


def make_nested_rich_text(depth, leaf_text):
    """Build nested rich text directly as a JSON string, since Python's encoder cannot handle such deep nesting."""
    opening = '{"content":['
    leaf = json.dumps({"text": leaf_text, "type": "text"}, separators=(",", ":"))
    return f'[{{"text":"a","type":"text"}},{opening * depth}{leaf}{"]}" * depth},{{"text":"z","type":"text"}}]'


def test_deep_and_long_rich_text_loads_from_embedded_and_paginated_lists(
    spark, tmp_path
):
    cases = [(600, 'de}ep "]\\'), (5000, "deeper"), (1, "x" * 21_000_000)]
    docs, pages, expected = [], [], []
    for index, (depth, leaf_text) in enumerate(cases * 2):
        tree = make_nested_rich_text(depth, leaf_text)
        day = '"2026-01-01"'
        comment = f'{{"id":{index},"created":{day},"body":{tree}}}'
        worklog = f'{{"comment":{tree},"created":{day},"id":{index},"started":{day},"timeSpentSeconds":1}}'
        child_lists = {
            "comment": f'{{"comments":[{comment}]}}',
            "worklog": f'{{"worklogs":[{worklog}]}}',
        }
        if index >= len(cases):
            page_metadata = {"poll_no": 1, "issue_id": str(index), "page_no": 0}
            for resource, body in child_lists.items():
                pages.append(
                    {
                        "page_id": len(pages),
                        "resource": resource,
                        "body": body,
                        **page_metadata,
                    }
                )
            child_lists = dict.fromkeys(child_lists, '{"total":1}')
        fields = f'"created":{day},"updated":{day},"comment":{child_lists["comment"]},"worklog":{child_lists["worklog"]}'
        docs.append(
            {
                "fetch_id": index,
                "poll_no": 1,
                "team_key": "A",
                "doc": f'{{"id":{index},"fields":{{{fields}}}}}',
            }
        )
        expected.append(
            [crc32(text.encode()) for text in (f"a {leaf_text} z", worklog)]
        )
    site = write_site(tmp_path, issue_docs=docs, detail_pages=pages)
    assert_rows(
        loads.load_comments(spark, site).selectExpr("crc32(body)"),
        [row[:1] for row in expected],
    )
    assert_rows(
        loads.load_worklogs(spark, site).selectExpr(
            "crc32(comment)", "crc32(raw_payload)"
        ),
        expected,
    )
