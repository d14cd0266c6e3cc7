"""Tracker timestamp parsing, and date arithmetic in UTC or a user's time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import SparkSession

from trackmill.functions.text import WHITESPACE_PATTERN

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_SECONDS_PATTERN = r"(?::\d\d(?:\.\d{1,6})?)"
_OFFSET_PATTERN = r"[+-](?:[01]\d|2[0-3]):?[0-5]\d"
_CASTABLE_TIMESTAMP_PATTERN = (
    rf"^{_DATE_PATTERN}T\d\d:\d\d{_SECONDS_PATTERN}(?:Z|[+-](?:0\d|1[0-7]):?\d\d)\z"
)
_PARSEABLE_TIMESTAMP_PATTERN = rf"^{WHITESPACE_PATTERN}*({_DATE_PATTERN}(?:[T ]\d\d:\d\d{_SECONDS_PATTERN}?|(?![Z+-])))(?:Z|({_OFFSET_PATTERN}))?{WHITESPACE_PATTERN}*\z"

# IANA time zone names that Java does not list, mapped to equivalent zones.
_ZONE_ALIASES = {
    "EST": "Etc/GMT+5",
    "HST": "Etc/GMT+10",
    "MST": "Etc/GMT+7",
    "ROC": "Asia/Taipei",
}


def instant(text: str) -> str:
    """Parse an ISO 8601 timestamp, or return null if invalid. The offset defaults to UTC and the time to midnight.

    A plain cast accepts '2026' or '10:00:00', uses the session time zone when the offset is missing, and rejects
    offsets beyond 18 hours. The string is therefore validated with a regex first, missing components are filled
    in, and the offset is subtracted.
    """
    local_time, offset = (
        f"regexp_extract({text}, r'{_PARSEABLE_TIMESTAMP_PATTERN}', {group})"
        for group in (1, 2)
    )
    with_time = f"regexp_replace({local_time}, '^.{{10}}$', '$0T00:00')"
    with_seconds = f"regexp_replace({with_time}, '^.{{16}}$', '$0:00')"
    utc_offset = (
        f"regexp_replace(rpad(replace({offset}, ':', ''), 5, '0'), '..$', ':$0')"
    )
    return f"""IF({text} RLIKE r'{_CASTABLE_TIMESTAMP_PATTERN}', try_cast({text} AS TIMESTAMP),
        try_cast(concat({with_seconds}, 'Z') AS TIMESTAMP) - try_cast({utc_offset} AS INTERVAL HOUR TO MINUTE))"""


def calendar_date(text: str) -> str:
    """Parse the leading date of a string, ignoring any time or offset that follows."""
    return f"try_cast(regexp_extract({text}, r'^{WHITESPACE_PATTERN}*({_DATE_PATTERN})', 1) AS DATE)"


def from_epoch_millis(millis: str) -> str:
    """Convert epoch milliseconds to a timestamp; return null on overflow."""
    return f"timestamp_micros(try_multiply({millis}, 1000L))"


def moment(value: datetime | int) -> str:
    """Build a timestamp literal from a datetime (UTC if naive) or from epoch milliseconds."""
    if isinstance(value, int):
        return f"timestamp_millis({value}L)"
    aware = value if value.tzinfo else value.replace(tzinfo=UTC)
    return f"timestamp_micros({(aware - _EPOCH) // timedelta(microseconds=1)}L)"


def _floor_micros(timestamp: str, unit_micros: int) -> str:
    return (
        f"(unix_micros({timestamp}) - pmod(unix_micros({timestamp}), {unit_micros}L))"
    )


def floor_minute(timestamp: str) -> str:
    """Truncate a timestamp to the minute."""
    return f"timestamp_micros({_floor_micros(timestamp, MICROS_PER_MINUTE)})"


def utc_date(timestamp: str) -> str:
    """Return the timestamp's date in UTC."""
    return f"date_from_unix_date(int({_floor_micros(timestamp, MICROS_PER_DAY)} DIV {MICROS_PER_DAY}L))"


def utc_month(timestamp: str) -> str:
    """Return the first day of the timestamp's month in UTC."""
    return f"trunc({utc_date(timestamp)}, 'MONTH')"


def ceil_to_utc_date(timestamp: str) -> str:
    """Return the date of the first UTC midnight at or after the timestamp."""
    previous_microsecond = f"timestamp_micros(unix_micros({timestamp}) - 1)"
    return f"date_add({utc_date(previous_microsecond)}, 1)"


def utc_midnight(date: str) -> str:
    """Convert a date to its start-of-day timestamp in UTC."""
    return f"timestamp_micros(unix_date({date}) * {MICROS_PER_DAY}L)"


def seconds_between(start: str, end: str) -> str:
    """Return the fractional seconds from ``start`` to ``end``."""
    return f"((unix_micros({end}) - unix_micros({start})) / {MICROS_PER_SECOND}D)"


def days_between(start: str, end: str) -> str:
    """Return the fractional days from ``start`` to ``end``, at 86,400 seconds per day."""
    return f"((unix_micros({end}) - unix_micros({start})) / {MICROS_PER_DAY}D)"


def resolve_time_zone(spark: SparkSession, name: str) -> str:
    """Resolve an IANA name to a supported time zone; return null for offsets, abbreviations and unknown names.

    Valid names come from Spark's own JVM, because an unsupported zone would fail the whole job.
    """
    java = spark._jvm.java
    available_zones = java.lang.String.join(
        ",", java.time.ZoneId.getAvailableZoneIds()
    ).split(",")
    valid_zones = ",".join(
        sorted(zone for zone in available_zones if not zone.startswith("SystemV/"))
    )
    alias_cases = " ".join(
        f"WHEN {name} = '{alias}' THEN '{zone}'"
        for alias, zone in _ZONE_ALIASES.items()
    )
    return f"CASE {alias_cases} WHEN array_contains(split('{valid_zones}', ','), {name}) THEN {name} END"


def to_local_time(timestamp: str, zone: str) -> str:
    """Convert a timestamp to local time in a zone from ``resolve_time_zone``, or in UTC if the zone is null."""
    micros = f"INTERVAL '0.000001' SECOND * unix_micros({timestamp})"
    return f"convert_timezone('UTC', coalesce({zone}, 'UTC'), TIMESTAMP_NTZ'1970-01-01 00:00:00' + {micros})"
