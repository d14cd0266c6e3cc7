"""Sync the BOARDS and SPRINTS scopes. Within a run, shared boards and sprints are assigned to the first team by key."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from trackmill.entities.directory import BOARD_TYPE_EXPR, SPRINT_STATE_EXPR
from trackmill.entities.tables import BOARDS, SPRINTS
from trackmill.functions.text import parse_digits
from trackmill.operators.grouping import first_per_key, summarize, union_all
from trackmill.operators.periods import VALID_AFTER_POLL, VALID_BEFORE_POLL
from trackmill.sources import shapes
from trackmill.sources.pages import PAGE_ORDER, read_value_pages, sprint_entries
from trackmill.storage.scratch import checkpoint
from trackmill.sync.lists import page_error_sql

_SCOPE_KEYS = ["poll_no", "team_id", "team_key"]


@dataclass(frozen=True)
class FetchResult:
    """Per-scope outcomes (``fetched`` and ``error_message``) and the responses of successful scopes."""

    outcomes: DataFrame
    responses: DataFrame


def _to_fetch_result(responses: DataFrame, entity_type: str) -> FetchResult:
    """Sum the entry counts (``size``) per scope, failing a scope if any of its responses has a ``problem``."""
    responses = checkpoint(responses)
    outcomes = summarize(
        responses, _SCOPE_KEYS, "sum(size) AS fetched", "min(problem) AS error_message"
    )
    failed_scopes = responses.where("problem IS NOT NULL").selectExpr(*_SCOPE_KEYS)
    return FetchResult(
        outcomes.selectExpr("*", f"'{entity_type}' AS entity_type"),
        responses.join(failed_scopes, _SCOPE_KEYS, "left_anti"),
    )


def fetch_boards(board_listings: DataFrame, scopes: DataFrame) -> FetchResult:
    """Look up each team's pinned board, which must exist, or all of its project's boards if none is pinned."""
    requests = scopes.where("entity_type = 'BOARDS'").selectExpr(
        *_SCOPE_KEYS,
        "board_id AS pinned_id",
        "IF(board_id IS NULL, concat('project ', team_key), concat('board ', board_id)) AS request",
    )
    listings = board_listings.distinct().selectExpr(
        "* EXCEPT (project_key)",
        "IF(project_key IS NULL, concat('board ', board_id), concat('project ', project_key)) AS request",
    )
    responses = requests.join(listings, ["poll_no", "request"], "left").selectExpr(
        "*",
        "int(fetch_id IS NOT NULL) AS size",
        """IF(board_id IS NULL AND (pinned_id IS NOT NULL OR fetch_id IS NOT NULL),
              concat('the request for ', request, ' failed'), NULL) AS problem""",
    )
    return _to_fetch_result(responses, "BOARDS")


def board_rows(boards: FetchResult) -> DataFrame:
    """Deduplicate to one row per board and poll, assigned to the first team by key that fetched it."""
    df = boards.responses.where("board_id IS NOT NULL").selectExpr(
        *_SCOPE_KEYS,
        "board_id",
        "fetch_id",
        "coalesce(board_name, '') AS board_name",
        f"{BOARD_TYPE_EXPR} AS board_type",
    )
    return first_per_key(
        df,
        ["board_id", "poll_no"],
        ["team_key", "fetch_id"],
        [*BOARDS.values, "team_key"],
    )


def _scrum_boards(
    teams: DataFrame, boards: FetchResult, stored_boards: DataFrame
) -> DataFrame:
    """Return each team's Scrum boards with the sort key ``turn``, using its stored boards if no fetch succeeded."""
    fetched_boards = summarize(
        boards.responses.join(teams, _SCOPE_KEYS),
        [*_SCOPE_KEYS, "board_id"],
        "min(fetch_id) AS turn",
    )
    fallback_boards = (
        teams.join(
            boards.outcomes.where("error_message IS NULL"), _SCOPE_KEYS, "left_anti"
        )
        .join(stored_boards, "team_id")
        .where(f"{VALID_BEFORE_POLL} AND NOT is_deleted")
        .selectExpr(*_SCOPE_KEYS, "board_id", "board_id AS turn")
    )
    scrum_periods = stored_boards.where("board_type = 'SCRUM'").selectExpr(
        "board_id", "since_poll", "until_poll"
    )
    candidates = fetched_boards.unionByName(fallback_boards).join(
        scrum_periods, "board_id"
    )
    return candidates.where(VALID_AFTER_POLL).selectExpr(
        *_SCOPE_KEYS, "board_id", "turn"
    )


def fetch_sprints(
    sprint_pages: DataFrame,
    scopes: DataFrame,
    boards: FetchResult,
    stored_boards: DataFrame,
) -> FetchResult:
    """Look up each team's sprint pages, which must be complete for all of its Scrum boards.

    ``stored_boards`` holds the boards' validity periods.
    """
    pages = read_value_pages(sprint_pages.dropDuplicates(["page_id"]), shapes.SPRINT)
    teams = scopes.where("entity_type = 'SPRINTS'").selectExpr(*_SCOPE_KEYS)
    responses = _scrum_boards(teams, boards, stored_boards).join(
        pages, ["poll_no", "board_id"], "left"
    )
    error_expr = (
        f"concat('board ', board_id, ': ', {page_error_sql(parse_digits('entry.id'))})"
    )
    validated = responses.selectExpr(
        "*", "array_size(entries) AS size", f"{error_expr} AS problem"
    )
    # Union with the team rows so that teams without a Scrum board still get an outcome.
    return _to_fetch_result(union_all([validated, teams]), "SPRINTS")


def sprint_rows(sprints: FetchResult) -> DataFrame:
    """Deduplicate to one row per sprint and poll, taken from the first team and board that list it."""
    entries = sprint_entries(sprints.responses).selectExpr(
        "*", f"{SPRINT_STATE_EXPR} AS state"
    )
    order_by = ["team_key", "turn", *PAGE_ORDER]
    return first_per_key(
        entries, ["sprint_id", "poll_no"], order_by, [*SPRINTS.values, "team_key"]
    )
