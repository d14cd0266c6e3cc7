"""Screening of issue copies by validation result, watermark and key conflict.

This is the only sync stage that must process polls sequentially, because each poll updates the watermarks and
issue keys that the next is checked against. It uses a few narrow columns and never reads the full documents.
Keys are tracked only for issues that share a key with another issue; all other copies are just counted.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from trackmill.operators.grouping import summarize, union_all
from trackmill.operators.joins import join_skewed
from trackmill.session import run_concurrently
from trackmill.storage.scratch import CountedRows, checkpoint, checkpoint_and_count
from trackmill.sync.conflicts import key_claims, find_conflict_candidates, settle_keys
from trackmill.sync.faults import summarize_scope_faults
from trackmill.sync.options import Mode, SyncOptions
from trackmill.sync.teams import with_bounds, filter_within_bounds

_SCOPE_KEYS = ["poll_no", "team_key"]
_CLAIM_KEYS = [*_SCOPE_KEYS, "issue_id"]


@dataclass(frozen=True)
class ScreeningResult:
    """Scope outcomes and key conflicts produced by screening.

    outcomes:
        Per scope: its ``bound``, the ``fetched`` and ``rejected`` counts, the new watermark (``new_mark``) if
        any copies were accepted, and an ``error_message`` if it failed.
    conflicts:
        Per scope, the issues with a key conflict, with the ``conflict`` type (CLASH or REJECTED) and the key's
        ``holder_id``. A rejection applies only in a scope that did not fail.
    """

    outcomes: CountedRows
    conflicts: CountedRows

    def accepted(self, copies: DataFrame) -> DataFrame:
        """Filter SOUND copies to those that should be loaded. They are not shuffled as long as few are rejected."""
        successful_scopes = self.outcomes.rows.where("error_message IS NULL")
        in_bounds = filter_within_bounds(
            copies, successful_scopes, _SCOPE_KEYS, at_most=self.outcomes.size
        )
        return join_skewed(
            in_bounds,
            self.conflicts.rows,
            _CLAIM_KEYS,
            "left_anti",
            at_most=self.conflicts.size,
        )

    def _with_verdicts(self, validation_results: DataFrame) -> DataFrame:
        scopes = self.outcomes.rows.selectExpr(
            *_SCOPE_KEYS, "bound", "error_message IS NULL AS succeeded"
        )
        with_outcomes = join_skewed(
            validation_results, scopes, _SCOPE_KEYS, "left", at_most=self.outcomes.size
        )
        return join_skewed(
            with_outcomes,
            self.conflicts.rows,
            _CLAIM_KEYS,
            "left",
            at_most=self.conflicts.size,
        )

    def refused(self, validation_results: DataFrame) -> DataFrame:
        """Return the screened teams' copies that failed validation, or are within bounds and have a key conflict."""
        reason_sql = "coalesce(fault, IF(updated_at < bound OR (conflict = 'REJECTED' AND NOT succeeded), NULL, conflict))"
        quarantined = self._with_verdicts(validation_results).where(
            f"succeeded IS NOT NULL AND {reason_sql} IS NOT NULL"
        )
        holder_id_sql = "IF(fault IS NULL, holder_id, NULL) AS holder_id"
        return quarantined.selectExpr(
            "fetch_id",
            "issue_id",
            "given_key AS issue_key",
            f"{reason_sql} AS reason",
            holder_id_sql,
        )

    def decisions(self, validation_results: DataFrame) -> DataFrame:
        """Add the screening ``decision`` and the scope's ``bound`` to each row of ``validate_copies`` output."""
        return self._with_verdicts(validation_results).selectExpr(
            *validation_results.columns,
            "bound",
            """CASE WHEN succeeded IS NULL THEN 'TEAM_NOT_RUN'
                    WHEN fault IS NOT NULL THEN fault
                    WHEN NOT succeeded THEN 'TEAM_FAILED'
                    WHEN updated_at < bound THEN 'BEFORE_BOUND'
                    WHEN conflict IS NOT NULL THEN 'KEY_TAKEN' ELSE 'ACCEPTED' END AS decision""",
        )


def _outcomes(bounds: DataFrame, resolved_claims: DataFrame) -> DataFrame:
    """Return one outcome row per scope in ``bounds``, including teams that fetched nothing."""
    conflict_message_sql = "concat('issue ', issue_id, ' claims the key ', issue_key, ' of issue ', clashes_with)"
    return summarize(
        union_all([bounds, resolved_claims]),
        _SCOPE_KEYS,
        *(f"max({column}) AS {column}" for column in ("entity_type", "mark", "bound")),
        "sum(copies) AS fetched",
        "sum(copies) FILTER (WHERE rejected_for IS NOT NULL) AS rejected",
        """IF(count(clashes_with) + count(fault_message) = 0, max(updated_at) FILTER (WHERE rejected_for IS NULL), NULL)
            AS new_mark""",
        f"coalesce(max(fault_message), min({conflict_message_sql})) AS error_message",
    )


def _with_updated_watermarks(
    scopes: DataFrame, previous_outcomes: DataFrame, max_teams: int
) -> DataFrame:
    watermarks = previous_outcomes.selectExpr(
        "team_key", "coalesce(new_mark, mark) AS moved"
    )
    return join_skewed(
        scopes, watermarks, ["team_key"], "left", at_most=max_teams
    ).selectExpr("* EXCEPT (mark, moved)", "coalesce(moved, mark) AS mark")


def screen(
    validation_results: CountedRows,
    scopes: DataFrame,
    stored_issues: DataFrame,
    polls: Sequence[int],
    options: SyncOptions,
) -> ScreeningResult:
    """Screen ``validate_copies`` output for the ISSUES ``scopes``, which hold each team's stored watermark (``mark``).

    A team fails a poll if any of its copies fails validation, or if one of its stored issues has a key conflict
    with another. Copies from the remaining teams are accepted if updated at or after their bound, except for new
    issues whose key is already in use. ``stored_issues`` only needs the issues that match a copy by ID or key.
    """
    scope_errors = summarize_scope_faults(validation_results.rows).selectExpr(
        *_SCOPE_KEYS,
        "concat(faulty_copies, ' faulty copies; fetch ', first_fetch_id, ' is ', first_fault) AS fault_message",
    )
    well_formed = validation_results.rows.where("is_sound")
    conflict_candidates = checkpoint_and_count(
        find_conflict_candidates(well_formed, stored_issues)
    )

    def join_candidates(df: DataFrame, how: str) -> DataFrame:
        return join_skewed(
            df,
            conflict_candidates.rows,
            ["issue_id"],
            how,
            at_most=conflict_candidates.size,
        )

    stored_keys = join_candidates(stored_issues, "left_semi").select(
        "issue_id", "issue_key"
    )
    input_tasks = {
        "scopes": lambda: checkpoint_and_count(
            scopes.join(scope_errors, _SCOPE_KEYS, "left")
        ),
        "keys": lambda: checkpoint_and_count(stored_keys.distinct()),
        "contested": lambda: checkpoint_and_count(
            join_candidates(well_formed, "left_semi")
        ),
        "safe": lambda: checkpoint(
            join_candidates(well_formed, "left_anti").selectExpr(
                *_SCOPE_KEYS, "updated_at", "1L AS copies"
            )
        ),
    }
    all_scopes, initial_keys, candidate_copies, conflict_free_copies = run_concurrently(
        scopes.sparkSession, input_tasks
    ).values()
    max_teams = all_scopes.size
    max_issues = candidate_copies.size + initial_keys.size

    current_keys = initial_keys.rows
    outcomes = []
    all_claims = []
    rejections = []
    for poll_no in polls:
        poll_scopes = all_scopes.rows.where(f"poll_no = {poll_no}")
        if outcomes and options.mode is Mode.INCREMENTAL:
            outcomes[-1] = checkpoint(outcomes[-1])
            poll_scopes = _with_updated_watermarks(poll_scopes, outcomes[-1], max_teams)
        bounds = with_bounds(poll_scopes, options.mode, options.default_start)
        candidates_in_bounds, conflict_free_in_bounds = (
            filter_within_bounds(
                copies.where(f"poll_no = {poll_no}"), bounds, at_most=max_teams
            )
            for copies in (candidate_copies.rows, conflict_free_copies)
        )
        invalid_scopes = all_scopes.rows.where(
            f"poll_no = {poll_no} AND fault_message IS NOT NULL"
        ).select(*_SCOPE_KEYS)
        claims = key_claims(
            candidates_in_bounds,
            current_keys,
            _SCOPE_KEYS,
            faulty=invalid_scopes,
            at_most=max_issues,
        )

        failed_scopes = (
            claims.where("clashes_with IS NOT NULL")
            .select(*_SCOPE_KEYS)
            .union(invalid_scopes)
            .distinct()
        )
        eligible_claims = join_skewed(
            claims, failed_scopes, _SCOPE_KEYS, "left_anti", at_most=max_teams
        )
        resolved_keys = checkpoint(
            settle_keys(eligible_claims, current_keys, at_most=max_issues)
        )
        current_keys = resolved_keys.where("rejected_for IS NULL")
        rejected = resolved_keys.where("rejected_for IS NOT NULL")

        resolved_claims = join_skewed(
            claims, rejected.drop("issue_key"), ["issue_id"], "left", at_most=max_issues
        )
        outcomes.append(
            _outcomes(bounds, union_all([resolved_claims, conflict_free_in_bounds]))
        )
        all_claims.append(claims)
        rejections.append(
            rejected.selectExpr(f"{poll_no} AS poll_no", "issue_id", "rejected_for")
        )

    claims_with_rejections = join_skewed(
        union_all(all_claims),
        union_all(rejections),
        ["poll_no", "issue_id"],
        "left",
        at_most=max_issues,
    )
    conflicts = claims_with_rejections.selectExpr(
        *_CLAIM_KEYS,
        "IF(clashes_with IS NULL, 'REJECTED', 'CLASH') AS conflict",
        "coalesce(clashes_with, rejected_for) AS holder_id",
    )
    result_tasks = {
        "outcomes": lambda: checkpoint_and_count(union_all(outcomes)),
        "conflicts": lambda: checkpoint_and_count(
            conflicts.where("holder_id IS NOT NULL")
        ),
    }
    return ScreeningResult(**run_concurrently(scopes.sparkSession, result_tasks))
