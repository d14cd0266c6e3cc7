"""Enforce issue key uniqueness when issues move between teams and keys are reused.

``at_most`` is an optional upper bound on the number of issues involved, if the caller has counted them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from trackmill.operators.grouping import summarize, union_all
from trackmill.operators.joins import join_skewed
from trackmill.sources.documents import FETCH_ORDER
from trackmill.storage.scratch import checkpoint, checkpoint_and_count

_FETCH_ORDER_STRUCT = f"struct({', '.join(FETCH_ORDER)})"


def find_conflict_candidates(issue_versions: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the issues that share a stored or incoming key with another. Only these can be involved in a conflict."""
    id_key_pairs = union_all(
        df.select("issue_id", "issue_key") for df in (issue_versions, stored)
    ).distinct()
    duplicate_keys = summarize(id_key_pairs, ["issue_key"], "count(*) AS issues").where(
        "issues > 1"
    )
    return (
        join_skewed(id_key_pairs, duplicate_keys, ["issue_key"], "left_semi")
        .select("issue_id")
        .distinct()
    )


def _check_claims_against_stored(
    issue_versions: DataFrame,
    stored: DataFrame,
    scope_keys: Sequence[str],
    at_most: int | None,
) -> DataFrame:
    """Return key claims, flagging conflicts with stored keys. ``is_move`` marks a stored issue claiming an unused key."""
    claims = summarize(
        issue_versions,
        [*scope_keys, "issue_id"],
        f"max_by(issue_key, {_FETCH_ORDER_STRUCT}) AS issue_key",
        f"min({_FETCH_ORDER_STRUCT}) AS first_copy",
        f"max({_FETCH_ORDER_STRUCT}) AS last_copy",
        "count(*) AS copies",
        "max(updated_at) AS updated_at",
    )
    stored_ids = stored.selectExpr("issue_id", "true AS _is_stored")
    flagged = join_skewed(claims, stored_ids, ["issue_id"], "left", at_most=at_most)
    # If a stored key is duplicated, at least one of its min and max issue IDs differs from the claiming issue.
    key_owners = summarize(
        stored, ["issue_key"], "min(issue_id) AS _smallest", "max(issue_id) AS _largest"
    )
    other_owner_expr = (
        "coalesce(nullif(_smallest, issue_id), nullif(_largest, issue_id))"
    )
    return join_skewed(
        flagged, key_owners, ["issue_key"], "left", at_most=at_most
    ).selectExpr(
        *claims.columns,
        f"IF(_is_stored, {other_owner_expr}, NULL) AS clashes_with",
        "_is_stored AND _smallest IS NULL AS is_move",
    )


def _find_conflicting_moves(
    moves: DataFrame, scope_keys: Sequence[str], failed_scopes: DataFrame | None
) -> DataFrame:
    """Return moves to a key claimed earlier by another issue (``rival``), in the same scope or one that has not failed."""
    first_claims = summarize(
        moves,
        [*scope_keys, "issue_key"],
        "min(struct(first_copy, issue_id)) AS in_scope",
    )
    valid_claims = (
        first_claims
        if failed_scopes is None
        else first_claims.join(failed_scopes, list(scope_keys), "left_anti")
    )
    key_owners = first_claims.join(
        summarize(valid_claims, ["issue_key"], "min(in_scope) AS overall"),
        "issue_key",
        "left",
    )
    key_owners = key_owners.selectExpr(
        *scope_keys, "issue_key", "least(in_scope, overall).issue_id AS rival"
    )
    return (
        join_skewed(moves, key_owners, [*scope_keys, "issue_key"])
        .where("rival != issue_id")
        .select(*scope_keys, "issue_id", "rival")
    )


def key_claims(
    issue_versions: DataFrame,
    stored: DataFrame,
    scope_keys: Sequence[str] = (),
    *,
    faulty: DataFrame | None = None,
    at_most: int | None = None,
) -> DataFrame:
    """Eagerly compute the key that each issue claims per scope, taken from its last fetched version in that scope.

    ``clashes_with`` is set when a stored issue claims another stored issue's key, or an unused key that another
    claimed earlier. A scope's claims affect other scopes only if it has no conflicts and is not listed in ``faulty``.
    """
    claims, _, move_count = checkpoint_and_count(
        _check_claims_against_stored(issue_versions, stored, scope_keys, at_most),
        "is_move",
    )
    moves = claims.where("is_move")
    conflicting_keys = summarize(
        moves, ["issue_key"], "min(issue_id) != max(issue_id) AS is_contested"
    ).where("is_contested")
    if move_count < 2 or conflicting_keys.isEmpty():
        return claims

    moves = checkpoint(join_skewed(moves, conflicting_keys, ["issue_key"], "left_semi"))
    failed_scopes = None
    if scope_keys:
        known_failures = union_all(
            [
                claims.where("clashes_with IS NOT NULL"),
                *([] if faulty is None else [faulty]),
            ]
        )
        # Iterate to a fixed point. A scope depends only on earlier scopes, so each iteration resolves at least one more.
        failure_counts = []
        failed_scopes = known_failures.select(*scope_keys)
        while len(failure_counts) < 2 or failure_counts[-1] != failure_counts[-2]:
            failures = union_all(
                [
                    known_failures,
                    _find_conflicting_moves(moves, scope_keys, failed_scopes),
                ]
            )
            failed_scopes, failure_count, _ = checkpoint_and_count(
                failures.select(*scope_keys).distinct()
            )
            failure_counts.append(failure_count)
    with_conflicts = join_skewed(
        claims,
        _find_conflicting_moves(moves, scope_keys, failed_scopes),
        [*scope_keys, "issue_id"],
        "left",
        at_most=at_most,
    )
    conflict_expr = "coalesce(clashes_with, rival) AS clashes_with"
    return checkpoint(
        with_conflicts.selectExpr("* EXCEPT (clashes_with, rival)", conflict_expr)
    )


def settle_keys(
    claims: DataFrame, stored: DataFrame, *, at_most: int | None = None
) -> DataFrame:
    """Return the key of every stored or incoming issue after applying ``claims``, which must be conflict-free.

    A key released by a stored issue can be reused. ``rejected_for`` is set for a new issue whose key is assigned
    to a stored issue or to an earlier new one.
    """
    key_assignments = summarize(
        union_all(
            [stored.selectExpr("issue_id", "issue_key", "true AS is_stored"), claims]
        ),
        ["issue_id"],
        "max_by(issue_key, struct(last_copy)) AS issue_key",
        "IF(bool_or(is_stored), NULL, min(first_copy)) AS new_since",
    )
    key_owners = summarize(
        key_assignments,
        ["issue_key"],
        "min(struct(new_since, issue_id)).issue_id AS owner",
    )
    return join_skewed(
        key_assignments, key_owners, ["issue_key"], "left", at_most=at_most
    ).selectExpr(
        "issue_id",
        "issue_key",
        "IF(new_since IS NOT NULL AND owner != issue_id, owner, NULL) AS rejected_for",
    )


def key_conflicts(issue_versions: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the issues in a batch whose claimed key is unavailable, labeled CLASH if stored or REJECTED if new."""
    claims = key_claims(issue_versions, stored)
    resolved_keys = settle_keys(claims.where("clashes_with IS NULL"), stored)
    return union_all(
        df.where(f"{owner_column} IS NOT NULL").selectExpr(
            "issue_id",
            "issue_key AS claimed_key",
            f"'{conflict_type}' AS verdict",
            f"{owner_column} AS holder_id",
        )
        for df, owner_column, conflict_type in [
            (claims, "clashes_with", "CLASH"),
            (resolved_keys, "rejected_for", "REJECTED"),
        ]
    )
