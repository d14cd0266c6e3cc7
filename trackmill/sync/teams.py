"""Team eligibility, watermarks and per-team fetch bounds."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackmill.functions.times import (
    floor_minute,
    resolve_time_zone,
    utc_midnight,
    to_local_time,
)
from trackmill.operators.joins import broadcast_if_small
from trackmill.sources.pages import read_object_pages, filter_site_pages
from trackmill.sync.options import Mode


class UnknownTeamError(LookupError):
    """Raised when no tracked team has the requested key."""


def _eligibility_predicate(as_of: date) -> str:
    return (
        f"is_active AND coalesce(tracking_start_date <= DATE'{as_of:%Y-%m-%d}', true)"
    )


def eligible_teams(
    teams: DataFrame, as_of: date, team_keys: Sequence[str] | None = None
) -> DataFrame:
    """Return the active teams whose tracking has started by ``as_of``, optionally filtered to ``team_keys``."""
    eligible = teams.where(_eligibility_predicate(as_of))
    return (
        eligible
        if team_keys is None
        else eligible.where(F.col("team_key").isin(list(team_keys)))
    )


def get_team_by_key(teams: DataFrame, team_key: str) -> DataFrame:
    """Return the team with the given key, regardless of eligibility."""
    team = teams.where(F.col("team_key") == team_key)
    if team.isEmpty():
        raise UnknownTeamError(f"{team_key!r} is not the key of a tracked team")
    return team


def team_preview(teams: DataFrame, as_of: date, *, include_inactive: bool) -> DataFrame:
    """Return the teams with an ``eligible`` flag and, for eligible teams, their precedence as ``run_order``."""
    selected_teams = teams if include_inactive else teams.where("is_active")
    return selected_teams.selectExpr(
        "* EXCEPT (description)", f"{_eligibility_predicate(as_of)} AS eligible"
    ).selectExpr(
        "*",
        "IF(eligible, row_number() OVER (PARTITION BY eligible ORDER BY team_key), NULL) AS run_order",
    )


def with_watermarks(teams: DataFrame, sync_state: DataFrame) -> DataFrame:
    """Add each team's watermark as ``mark``: the latest update time accepted by its last issue sync, if any."""
    watermarks = sync_state.where("entity_type = 'ISSUES'").selectExpr(
        "team_id", "last_entity_updated_at AS mark"
    )
    return teams.join(watermarks, "team_id", "left")


def with_bounds(
    watermarked_teams: DataFrame, mode: Mode, default_start: date | None = None
) -> DataFrame:
    """Add each team's fetch start time (``since``), its ``source`` and the lower ``bound`` (null if unbounded).

    The tracker's search has minute precision, so the inclusive bound is truncated to the minute.
    """
    sources = {"MARK": "mark"} if mode is Mode.INCREMENTAL else {}
    sources["START_DATE"] = utc_midnight("tracking_start_date")
    if default_start:
        sources["DEFAULT_DATE"] = utc_midnight(f"DATE'{default_start:%Y-%m-%d}'")
    when_clauses = " ".join(
        f"WHEN {source_sql} IS NOT NULL THEN '{name}'"
        for name, source_sql in sources.items()
    )
    since_sql = f"coalesce({', '.join(sources.values())})"
    return watermarked_teams.selectExpr(
        "*",
        f"CASE {when_clauses} ELSE 'NONE' END AS source",
        f"{since_sql} AS since",
        f"{floor_minute(since_sql)} AS bound",
    )


def filter_within_bounds(
    copies: DataFrame,
    bounds: DataFrame,
    join_keys: Sequence[str] = ("team_key",),
    *,
    at_most: int | None = None,
) -> DataFrame:
    """Return the copies that match ``bounds`` on ``join_keys`` and were updated at or after the bound, if any."""
    aliased_bounds = bounds.selectExpr(
        *(f"{column} AS _{column}" for column in (*join_keys, "bound"))
    )
    conditions = [
        *(f"{column} = _{column}" for column in join_keys),
        "(_bound IS NULL OR updated_at >= _bound)",
    ]
    return copies.join(
        broadcast_if_small(aliased_bounds, at_most),
        F.expr(" AND ".join(conditions)),
        "left_semi",
    )


def with_local_bound(bounds: DataFrame, site_pages: DataFrame) -> DataFrame:
    """Add ``local_bound``: the bound in the searching account's time zone, which is how the tracker interprets it."""
    accounts = read_object_pages(
        filter_site_pages(site_pages, "myself"), {"zone": ("timeZone", "string")}
    )
    latest_zone_sql = "max_by(zone, struct(poll_no, page_no, page_id)) AS zone"
    time_zone = (
        accounts.where("readable")
        .selectExpr(latest_zone_sql)
        .selectExpr(resolve_time_zone(bounds.sparkSession, "zone"))
    )
    local_bound_sql = f"date_format({to_local_time('bound', '_zone')}, 'yyyy-MM-dd HH:mm') AS local_bound"
    return bounds.withColumn("_zone", time_zone.scalar()).selectExpr(
        "* EXCEPT (_zone)", local_bound_sql
    )
