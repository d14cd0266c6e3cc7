"""People: everyone whom issues mention, and the site's user directory."""

from pyspark.sql import DataFrame

from trackmill.entities.children import (
    ATTACHMENT,
    COMMENT,
    LATEST_POLL_FIRST_ORDER,
    WORKLOG,
)
from trackmill.functions.payloads import (
    account_id,
    canonical_json,
    is_active,
    primary_avatar,
)
from trackmill.operators.grouping import first_per_key, last_per_key, union_all
from trackmill.sources import shapes
from trackmill.sources.batch import ENTRY_ORDER, LIST_ORDER, IssueBatch, first_copy
from trackmill.sources.pages import (
    COMMENT_LIST,
    HISTORY_LIST,
    PAGE_ORDER,
    explode_page_entries,
    read_list_pages,
    filter_site_pages,
)

# The columns that a batch needs for ``mentioned_users``.
USER_COLUMNS = (
    "assignee",
    "reporter",
    "creator",
    "histories",
    "attachments",
    "comments",
    "worklogs",
)


def _with_account_id(payloads: DataFrame) -> DataFrame:
    # As a generator, the id is not read a second time for the filter.
    identified = payloads.selectExpr(
        "*", f"explode(array({account_id('payload')})) AS account_id"
    )
    return identified.where("account_id IS NOT NULL")


def _parse_profiles(payloads: DataFrame) -> DataFrame:
    return payloads.selectExpr(
        "*", f"from_json(payload, '{shapes.USER}') AS person"
    ).selectExpr(
        "account_id",
        "person.displayName AS display_name",
        "person.emailAddress AS email",
        f"{is_active('person.active')} AS is_active",
        "person.timeZone AS time_zone",
        f"{primary_avatar('person.avatarUrls')} AS avatar_url",
        f"{canonical_json('payload')} AS raw_payload",
    )


def extract_referenced_users(batch: IssueBatch) -> DataFrame:
    """Every assignee, reporter, creator and author, as first mentioned in the last poll that has them.

    A copy mentions people in the order of the lists below. Authors of dropped entries do not count.
    """
    batch = batch.only_members(HISTORY_LIST, "author").only_members(
        COMMENT_LIST, "id", "created", "author"
    )
    mentions = [
        (batch.entries("array(assignee, reporter, creator)"), "entry"),
        (batch.full_list(HISTORY_LIST, first_copy), "entry.author"),
        *(
            (kind.complete_entries(batch, first_copy), "child.author")
            for kind in (ATTACHMENT, COMMENT, WORKLOG)
        ),
    ]
    payloads = union_all(
        entries.selectExpr(*ENTRY_ORDER, f"{role} AS role", f"{person} AS payload")
        for role, (entries, person) in enumerate(mentions)
    )
    order = [*LATEST_POLL_FIRST_ORDER, "role", *LIST_ORDER]
    return _parse_profiles(
        first_per_key(_with_account_id(payloads), ["account_id"], order, ["payload"])
    )


def get_user_directory(site_pages: DataFrame) -> DataFrame:
    """Every user of the site's directory, as last listed."""
    entries = explode_page_entries(
        read_list_pages(filter_site_pages(site_pages, "users"), shapes.RAW_JSON)
    )
    payloads = _with_account_id(entries.withColumnRenamed("entry", "payload"))
    return _parse_profiles(
        last_per_key(payloads, ["account_id"], PAGE_ORDER, ["payload"])
    )
