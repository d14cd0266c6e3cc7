"""Parse issue documents into typed rows.

A *copy* is one landed document; an issue can have many copies. A copy is *valid* (verdict ``SOUND``) if it is
a JSON object with an id and parseable created and updated timestamps. Callers specify the columns they need,
and only the corresponding JSON fields are parsed.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

from trackmill.functions.payloads import (
    account_id,
    current_sprints,
    epic_key,
    story_points,
)
from trackmill.functions.text import cut, quote_identifier
from trackmill.functions.times import calendar_date, instant
from trackmill.sources import shapes
from trackmill.sources.landing import CustomFields

# "First" and "last" copy always refer to this ordering, never to the issue's updated timestamp.
FETCH_ORDER = ["poll_no", "team_key", "fetch_id"]

SUMMARY_LENGTH = 500


def _identity(value: str) -> str:
    return value


def _field_accessor(field_name: str) -> Callable[[str], str]:
    return lambda value: f"{value}.{field_name}"


# Maps each output column to its source field and the function that builds its SQL expression.
_FIXED_COLUMNS: dict[str, tuple[str, Callable[[str], str]]] = {
    "type_id": ("issuetype", _field_accessor("id")),
    "status_id": ("status", _field_accessor("id")),
    "priority_id": ("priority", _field_accessor("id")),
    "summary": ("summary", lambda value: cut(value, SUMMARY_LENGTH)),
    "assignee_id": ("assignee", account_id),
    "reporter_id": ("reporter", account_id),
    "creator_id": ("creator", account_id),
    "resolution_name": ("resolution", _field_accessor("name")),
    "resolved_at": ("resolutiondate", instant),
    "due_date": ("duedate", calendar_date),
    "named_parent": ("parent", _field_accessor("id")),
    "issue_type": ("issuetype", _identity),
    "status": ("status", _identity),
    "priority": ("priority", _identity),
    "assignee": ("assignee", _identity),
    "reporter": ("reporter", _identity),
    "creator": ("creator", _identity),
    "labels": ("labels", _identity),
    "components": ("components", _identity),
    "attachments": ("attachment", _identity),
    "links": ("issuelinks", _identity),
    "comments": ("comment", _field_accessor("comments")),
    "comments_total": ("comment", _field_accessor("total")),
    "worklogs": ("worklog", _field_accessor("worklogs")),
    "worklogs_total": ("worklog", _field_accessor("total")),
}
_CHANGELOG_COLUMNS = {
    "histories": "parsed.changelog.histories",
    "histories_total": "parsed.changelog.total",
}

ALL_COLUMNS = [
    *_FIXED_COLUMNS,
    *_CHANGELOG_COLUMNS,
    "story_points",
    "current_sprints",
    "named_epic",
]


def _build_schema_and_exprs(
    columns: Iterable[str], custom_fields: CustomFields
) -> tuple[str, list[str]]:
    """Return the minimal document schema for ``columns`` and a SQL expression for each column."""
    column_sources = {
        **_FIXED_COLUMNS,
        "story_points": (custom_fields.story_points, story_points),
        "current_sprints": (custom_fields.sprints, current_sprints),
        "named_epic": (custom_fields.epic, epic_key),
    }
    root_fields = {"id": "string", "key": "string"}
    issue_fields = {"created": "string", "updated": "string"}
    exprs = []
    for column in dict.fromkeys(columns):
        if column in _CHANGELOG_COLUMNS:
            root_fields["changelog"] = shapes.CHANGELOG
            exprs.append(f"{_CHANGELOG_COLUMNS[column]} AS {column}")
            continue
        field, build_expr = column_sources[column]
        if field:
            issue_fields[field] = (
                shapes.FIXED_FIELDS[field] if column in _FIXED_COLUMNS else "variant"
            )
        value = (
            f"parsed.fields.{quote_identifier(field)}"
            if field
            else "CAST(NULL AS VARIANT)"
        )
        exprs.append(f"{build_expr(value)} AS {column}")
    return _struct_ddl({**root_fields, "fields": _struct_ddl(issue_fields)}), exprs


def _struct_ddl(fields: dict[str, str]) -> str:
    return f"struct<{', '.join(f'{quote_identifier(name)}: {data_type}' for name, data_type in fields.items())}>"


def _read(docs: DataFrame, schema: str, exprs: list[str]) -> DataFrame:
    copies = shapes.with_parsed_json(docs, "doc", schema).selectExpr(
        "* EXCEPT (parsed)",
        "parsed IS NULL AS _unreadable",
        "parsed.id AS issue_id",
        "parsed.key AS given_key",
        "coalesce(parsed.key, '') AS issue_key",
        f"{instant('CAST(parsed.fields.created AS STRING)')} AS created_at",
        f"{instant('CAST(parsed.fields.updated AS STRING)')} AS updated_at",
        *exprs,
    )
    return copies.selectExpr(
        "* EXCEPT (_unreadable)",
        """CASE WHEN _unreadable THEN 'UNREADABLE' WHEN issue_id IS NULL THEN 'NO_ID'
                WHEN created_at IS NULL THEN 'BAD_CREATED' WHEN updated_at IS NULL THEN 'BAD_UPDATED'
                ELSE 'SOUND' END AS verdict""",
    )


def _filter_valid(copies: DataFrame) -> DataFrame:
    return copies.where("verdict = 'SOUND'").drop("doc", "verdict")


def read_copies(
    docs: DataFrame, columns: Iterable[str], custom_fields: CustomFields
) -> DataFrame:
    """Return all landed documents, including invalid ones, with a ``verdict`` and the requested columns.

    The result always includes the input columns, ``issue_id``, ``given_key``, ``issue_key`` (``given_key``, or ''
    if null), ``created_at`` and ``updated_at``.
    """
    return _read(docs, *_build_schema_and_exprs(columns, custom_fields))


def read_valid_copies(
    docs: DataFrame,
    columns: Iterable[str],
    custom_fields: CustomFields,
    *,
    with_content: bool = True,
) -> DataFrame:
    """Return the valid copies, without their raw JSON."""
    schema, exprs = _build_schema_and_exprs(columns, custom_fields)
    return _filter_valid(
        _read(docs, shapes.prune_schema(schema, with_content=with_content), exprs)
    )


def read_valid_copies_untyped(docs: DataFrame) -> DataFrame:
    """Return the valid copies with ``fields``, a name-to-variant map of all fields, including unknown ones."""
    schema = "struct<id: string, key: string, fields: map<string, variant>>"
    return _filter_valid(_read(docs, schema, ["parsed.fields"]))
