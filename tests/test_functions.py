import json
from datetime import UTC, date, datetime

import pytest

from tests.rows import collect_rows
from trackmill.functions import payloads, text, times
from trackmill.functions.rich_text import extract_plain_text


@pytest.fixture
def gives(spark):
    """Assert that a SQL expression over the string column ``value`` maps each input to its expected result."""

    def assert_results(expression, cases):
        input_df = spark.createDataFrame(
            [(value,) for value, _ in cases], "value string"
        )
        assert collect_rows(
            input_df.selectExpr("value", f"{expression} AS result")
        ) == list(cases)

    return assert_results


def to_json_cases(cases):
    return [(json.dumps(value), expected) for value, expected in cases]


def test_instant_parses_only_iso_timestamps(gives):
    expected = datetime(2026, 1, 1, 10, tzinfo=UTC)
    valid = [
        "2026-01-01T10:00:00.000Z",
        "2026-01-01T10:00Z",
        "2026-01-01 10:00",
        "  2026-01-01T10:00:00\t",
    ]
    valid += ["2026-01-01T15:30:00.000+0530", "2026-01-01T05:00-05:00"]
    valid += [
        "2026-01-02T05:00+19:00",
        "2026-01-02T09:59:00+2359",
        "2025-12-31 10:01-23:59",
        "2026-01-01 09:30-0030",
    ]
    invalid = [
        None,
        "",
        "2026",
        "2026-1-1",
        "10:00:00",
        "2026-02-30T00:00:00Z",
        "2026-01-01T10",
        "0000-01-01",
    ]
    invalid += [
        "2026-01-01T10:00:00.Z",
        "2026-01-01T10:00:00.1234567Z",
        "2026-01-01T10:00:60Z",
        "２０２６-01-01",
    ]
    invalid += [
        "2026-01-01T10:00+24:00",
        "2026-01-01T10:00:00+05:60",
        "2026-01-01Z",
        "2026-01-01+01:00",
    ]
    gives(
        times.instant("value"),
        [
            *((value, expected) for value in valid),
            *((value, None) for value in invalid),
            ("2026-01-01", expected.replace(hour=0)),
            ("2026-01-01 10:00:00.000001", expected.replace(microsecond=1)),
        ],
    )


def test_calendar_date_ignores_the_time_and_zone(gives):
    expected = date(2026, 3, 1)
    cases = [
        ("2026-03-01T23:30:00-0500", expected),
        (" 2026-03-01x", expected),
        ("2026-3-1", None),
        ("2026-02-30", None),
    ]
    gives(times.calendar_date("value"), cases)


def test_date_boundary_is_utc_midnight_including_before_epoch(gives):
    timestamp = times.instant("value")
    gives(
        times.utc_date(timestamp),
        [
            ("1969-12-31T23:59:59.9Z", date(1969, 12, 31)),
            ("2026-01-02", date(2026, 1, 2)),
        ],
    )
    cases = [
        ("2026-01-02", date(2026, 1, 2)),
        ("2026-01-02T00:00:00.000001Z", date(2026, 1, 3)),
    ]
    gives(times.ceil_to_utc_date(timestamp), cases)


def test_local_time_falls_back_to_utc_for_non_iana_zones(spark, gives):
    local_time = times.to_local_time(
        times.moment(datetime(2026, 7, 1, 10, 0, 45)),
        times.resolve_time_zone(spark, "value"),
    )
    iana_cases = [
        ("Asia/Kolkata", "15:30"),
        ("Europe/Berlin", "12:00"),
        ("EST", "05:00"),
    ]
    fallback_cases = [
        (name, "10:00")
        for name in ("Mars/Base", "", None, "PST", "+02:00", "europe/berlin")
    ]
    gives(f"date_format({local_time}, 'HH:mm')", iana_cases + fallback_cases)


def test_truncation_counts_characters_and_normalize_enum_does_not_trim(gives):
    gives(text.cut("value", 2), [(None, ""), ("😀😀😀", "😀😀"), (" a", " a")])
    gives(
        text.normalize_enum("value", ["SCRUM"], "SIMPLE"),
        [("Scrum", "SCRUM"), ("scrum\n", "SIMPLE"), (None, "SIMPLE")],
    )


def test_story_points(gives):
    valid_cases = [
        (5, 5.0),
        (" 3.5 ", 3.5),
        ("1e1", 10.0),
        ("-.5", -0.5),
        (True, 1.0),
        (False, 0.0),
    ]
    invalid_cases = [
        (value, None)
        for value in ("1d", "2,5", "NaN", "Infinity", "0x10", "", {}, [1], None)
    ]
    gives(
        payloads.story_points("parse_json(value)"),
        to_json_cases(valid_cases + invalid_cases),
    )


def test_sprint_ids_from_a_history_item(gives):
    cases = [
        ("1, 2,x,-3,,04,1", [1, 2, 4]),
        (None, []),
        (f"{2**63},{2**63 - 1}", [2**63 - 1]),
        ("1 2,+3", []),
    ]
    gives(payloads.parse_sprint_ids("value"), cases)


def test_current_sprints_from_objects_and_legacy_strings(gives):
    mixed = [
        {"id": 1},
        "S[rapidViewId=9,id=2]",
        {"id": "03"},
        {},
        7,
        None,
        "S[ID=4]",
        {"name": "id=5"},
        ["id=6"],
    ]
    cases = [
        (mixed, [1, 2, 3]),
        ("id=1", []),
        ('[{"id": 1}]', []),
        ({"id": 1}, []),
        (None, []),
    ]
    gives(payloads.current_sprints("parse_json(value)"), to_json_cases(cases))


def test_epic_key(gives):
    cases = [
        ("A-1", "A-1"),
        ({"key": "A-1"}, "A-1"),
        ("", None),
        (5, None),
        ({"key": 5}, None),
        (["A-1"], None),
    ]
    gives(payloads.epic_key("parse_json(value)"), to_json_cases(cases))


def test_account_id_with_and_without_fast_path(gives):
    cases = [
        ('{"accountId":"a1","x":"y"}', "a1"),
        ('{"x":{"accountId":"no"},"accountId":"a1"}', "a1"),
        (r'{"accountId":"a\"é"}', 'a"é'),
        ('{"accountId":""}', None),
        ('{"accountId":null}', None),
        (None, None),
    ]
    gives(payloads.account_id("value"), cases)


def test_canonical_json_ignores_key_order_and_escapes(gives):
    equivalent_docs = [
        '{"b": [1, {"d": 1, "c": "é"}], "a": null}',
        r'{"a":null,"b":[1,{"c":"é","d":1}]}',
    ]
    gives(
        payloads.canonical_json("value"),
        [(doc, '{"a":null,"b":[1,{"c":"é","d":1}]}') for doc in equivalent_docs],
    )


def make_text_nodes(*texts):
    return [{"type": "text", "text": value} for value in texts]


def test_extract_plain_text_traverses_only_content(gives):
    mention = {"type": "mention", "text": "no", "attrs": make_text_nodes("no")[0]}
    cases = [
        (
            {
                "type": "doc",
                "content": [
                    *make_text_nodes("Hello "),
                    mention,
                    *make_text_nodes("", "world\n"),
                ],
            },
            "Hello  world",
        ),
        (
            [
                [make_text_nodes("a")],
                [],
                {"type": "text", "text": "b", "content": make_text_nodes("c")[0]},
                "no",
            ],
            "a b c",
        ),
        (" a ", " a "),
        *((value, None) for value in ("", {}, [], 5, None, make_text_nodes(" "))),
    ]
    gives(extract_plain_text("parse_json(value)"), to_json_cases(cases))


def test_extract_plain_text_handles_deep_nesting(gives):
    tree = make_text_nodes("deep")
    for _ in range(400):
        tree = [{"type": "quote", "content": tree}]
    gives(
        extract_plain_text("parse_json(value)"),
        to_json_cases(
            [([*make_text_nodes("a"), *tree, *make_text_nodes("z")], "a deep z")]
        ),
    )
