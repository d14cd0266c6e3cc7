"""Spark DDL schemas and a strict parser for the tracker's JSON payloads.

Ids are strings because the tracker sends both 7 and "7". Users, components and worklogs are first read as
raw JSON strings to preserve unknown keys and key order, then parsed downstream.
"""

from pyspark.sql import DataFrame

from trackmill.functions.json_text import parse_strict_json

RAW_JSON = "string"

USER = """struct<accountId: string, displayName: string, emailAddress: string, active: variant,
    timeZone: string, avatarUrls: map<string, string>>"""
ISSUE_TYPE = "struct<id: string, name: string, subtask: boolean, iconUrl: string>"
STATUS = "struct<id: string, name: string, statusCategory: struct<key: string, name: string>>"
PRIORITY = "struct<id: string, name: string, iconUrl: string>"
PROJECT = (
    "struct<id: string, key: string, name: string, type_key: string, status: string>"
)
SPRINT = """struct<id: string, name: string, state: string, goal: string,
    startDate: string, endDate: string, completeDate: string>"""
CHANGE = """struct<field: string, fieldId: string, fieldtype: string,
    `from`: string, fromString: string, `to`: string, toString: string>"""
_ITEMS = f", items: array<{CHANGE}>"
_BODY = ", body: variant"
HISTORY = f"struct<id: string, created: string, author: {RAW_JSON}{_ITEMS}>"
COMMENT = (
    f"struct<id: string, created: string, updated: string, author: {RAW_JSON}{_BODY}>"
)
WORKLOG = f"""struct<id: string, started: string, created: string, updated: string, author: {RAW_JSON},
    timeSpentSeconds: string, comment: variant>"""
ATTACHMENT = f"""struct<id: string, created: string, author: {RAW_JSON}, filename: string, size: bigint,
    mimeType: string>"""
COMPONENT = "struct<id: string, name: string, description: string>"
LINK = """struct<id: string, type: struct<name: string>,
    outwardIssue: struct<id: string>, inwardIssue: struct<id: string>>"""
FEED_ENTRY = "struct<worklogId: string, updatedTime: bigint>"

CHANGELOG = f"struct<total: bigint, histories: array<{HISTORY}>>"

# Issue fields common to all sites. The story point, sprint and epic fields are configured per site.
FIXED_FIELDS = {
    "summary": "string",
    "created": "string",
    "updated": "string",
    "resolutiondate": "string",
    "duedate": "string",
    "resolution": "struct<name: string>",
    "issuetype": ISSUE_TYPE,
    "status": STATUS,
    "priority": PRIORITY,
    "assignee": RAW_JSON,
    "reporter": RAW_JSON,
    "creator": RAW_JSON,
    "parent": "struct<id: string>",
    "labels": "array<string>",
    "components": f"array<{RAW_JSON}>",
    "attachment": f"array<{ATTACHMENT}>",
    "issuelinks": f"array<{LINK}>",
    "comment": f"struct<total: bigint, comments: array<{COMMENT}>>",
    "worklog": f"struct<total: bigint, worklogs: array<{RAW_JSON}>>",
}


def prune_schema(schema: str, *, with_content: bool) -> str:
    """Drop history items and comment bodies if ``with_content`` is false, for jobs that need only metadata."""
    return schema if with_content else schema.replace(_ITEMS, "").replace(_BODY, "")


def with_parsed_json(df: DataFrame, column: str, schema: str) -> DataFrame:
    """Parse ``column`` with ``schema`` into ``parsed``, which is null for malformed JSON or JSON of the wrong type."""
    # The generator blocks predicate pushdown, so downstream filters do not parse the JSON again.
    return df.selectExpr(
        "*", f"explode(array({parse_strict_json(column, schema)})) AS parsed"
    )
