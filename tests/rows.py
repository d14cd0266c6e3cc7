"""Helpers for comparing results as multisets of rows."""

import json
from collections import Counter
from datetime import UTC, datetime


def collect_rows(df) -> list[tuple]:
    """Collect a DataFrame's rows as tuples, with timestamps in UTC and ``raw_payload`` parsed from JSON."""
    columns = df.toArrow().to_pydict()
    if "raw_payload" in columns:
        columns["raw_payload"] = [
            json.loads(payload) for payload in columns["raw_payload"]
        ]
    return list(zip(*columns.values(), strict=True))


def _normalize_value(value):
    if isinstance(value, float):
        return float(f"{value:.12g}")
    if isinstance(value, datetime):
        return (
            value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
        ).isoformat()
    return (
        json.dumps(value, sort_keys=True) if isinstance(value, dict | list) else value
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that two collections contain the same rows, ignoring order."""
    actual_counts, expected_counts = (
        Counter(tuple(map(_normalize_value, row)) for row in rows)
        for rows in (actual, expected)
    )
    unexpected = sorted(actual_counts - expected_counts, key=repr)
    missing = sorted(expected_counts - actual_counts, key=repr)
    assert (
        not unexpected and not missing
    ), f"{len(unexpected)} unexpected rows, such as {unexpected[:2]}; {len(missing)} missing, such as {missing[:2]}"


def assert_rows(df, expected) -> None:
    """Assert that the DataFrame contains exactly the expected rows, ignoring order."""
    assert_same_rows(collect_rows(df), expected)
