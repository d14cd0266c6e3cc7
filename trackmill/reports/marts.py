"""Reporting marts over a synced warehouse. They read its typed tables to avoid re-parsing raw documents."""

from dataclasses import dataclass
from datetime import date, datetime, time

from pyspark.sql import DataFrame

from trackmill.entities import tables
from trackmill.operators.joins import join_skewed
from trackmill.reports import activity, flow, graphs, quality, runs, sprints
from trackmill.storage.scratch import checkpoint
from trackmill.storage.table import Table
from trackmill.storage.warehouse import Warehouse

REPORTS = (
    "velocity",
    "carryover",
    "burndown",
    "sprint_time",
    "status_spells",
    "status_percentiles",
    "cumulative_flow",
    "cycle_time",
    "aging_work",
    "timesheet",
    "issue_activity",
    "history_gaps",
    "hierarchy_roots",
    "hierarchy_rollup",
    "link_clusters",
    "blocker_chains",
    "launches",
    "outages",
)


@dataclass(frozen=True)
class Marts:
    """Exposes each of the ``REPORTS`` as a method. ``teams`` supplies team keys; daily reports end at ``as_of``."""

    warehouse: Warehouse
    teams: DataFrame
    as_of: date

    def _read(self, table: Table) -> DataFrame:
        return self.warehouse.read(table)

    def _issues(self, *columns: str) -> DataFrame:
        with_team_key = join_skewed(
            self._read(tables.ISSUES),
            self.teams.select("team_id", "team_key"),
            ["team_id"],
            "left",
        )
        return (
            with_team_key if "team_key" in columns else self._read(tables.ISSUES)
        ).selectExpr("issue_id", *columns)

    def _windows(self) -> DataFrame:
        return sprints.sprint_windows(self._read(tables.SPRINTS))

    def _flagged(self) -> DataFrame:
        issues = self._issues("story_points", "resolved_at")
        return sprints.flagged_intervals(
            self._read(tables.SPRINT_INTERVALS), self._windows(), issues
        )

    def fill_derived_columns(self) -> None:
        """Backfill columns a sync leaves empty: sprint interval flags and points, and user first/last seen times."""
        changes = self._read(tables.FIELD_CHANGES)
        child_dfs = map(
            self._read, (tables.COMMENTS, tables.WORKLOGS, tables.ATTACHMENTS)
        )
        spans = activity.activity_spans(
            self._issues("creator_id", "created_at"), changes, *child_dfs
        )
        snapshots = sprints.with_point_snapshots(self._flagged(), changes)
        with self.warehouse.new_pass():
            self.warehouse.patch(tables.SPRINT_INTERVALS, snapshots.drop("removed_at"))
            self.warehouse.patch(
                tables.USERS,
                spans.select("account_id", "first_seen_at", "last_seen_at"),
            )

    def velocity(self) -> DataFrame:
        """Return committed, added and completed work per closed sprint."""
        return sprints.velocity(
            self._flagged(), self._windows().where("state = 'CLOSED'")
        )

    def carryover(self) -> DataFrame:
        """Return each closed sprint's unfinished issues and the sprint each was carried over to."""
        closed_sprints = self._windows().where("state = 'CLOSED'")
        issues = self._issues("story_points", "resolved_at")
        return sprints.carryover(
            self._read(tables.SPRINT_INTERVALS), closed_sprints, issues
        )

    def burndown(self) -> DataFrame:
        """Return each sprint's daily scope and remaining work."""
        issues = self._issues("story_points", "resolved_at")
        return sprints.burndown(
            self._read(tables.SPRINT_INTERVALS), self._windows(), issues
        )

    def sprint_time(self) -> DataFrame:
        """Return logged time per team and sprint."""
        intervals = self._read(tables.SPRINT_INTERVALS)
        return sprints.logged_time(
            self._read(tables.WORKLOGS), intervals, self._issues("team_key")
        )

    def status_spells(self) -> DataFrame:
        """Return one row per interval an issue spent in a status."""
        return flow.status_spells(
            self._issues("team_key", "status_id", "created_at"),
            self._read(tables.FIELD_CHANGES),
        )

    def status_percentiles(self) -> DataFrame:
        """Return time-in-status percentiles, per team and overall."""
        return flow.status_time_percentiles(
            self.status_spells().where("team_key IS NOT NULL")
        )

    def cumulative_flow(self) -> DataFrame:
        """Return daily issue counts per team and status."""
        return flow.daily_status_counts(self.status_spells(), self.as_of)

    def cycle_time(self) -> DataFrame:
        """Return monthly throughput, lead time and cycle time per team."""
        issues = self._issues("team_key", "created_at", "resolved_at")
        return flow.monthly_cycle_times(
            issues, self.status_spells(), self._read(tables.STATUSES)
        )

    def aging_work(self) -> DataFrame:
        """Return the age of each in-progress issue, compared with its team's cycle times."""
        issues = self._issues("team_key", "status_id", "created_at", "resolved_at")
        now = datetime.combine(self.as_of, time.min)
        return flow.aging_work(
            issues, self.status_spells(), self._read(tables.STATUSES), now
        )

    def timesheet(self) -> DataFrame:
        """Return logged time per user, team and week."""
        return activity.timesheet(
            self._read(tables.WORKLOGS),
            self._issues("team_key"),
            self._read(tables.USERS),
        )

    def issue_activity(self) -> DataFrame:
        """Aggregate the child tables into one summary row per issue."""
        return activity.issue_summaries(
            self._issues("team_key", "reporter_id"),
            changes=self._read(tables.FIELD_CHANGES),
            comments=self._read(tables.COMMENTS),
            labels=self._read(tables.ISSUE_LABELS),
            worklogs=self._read(tables.WORKLOGS),
            attachments=self._read(tables.ATTACHMENTS),
            intervals=self._read(tables.SPRINT_INTERVALS),
            links=self._read(tables.LINKS),
        )

    def history_gaps(self) -> DataFrame:
        """Return changes whose new value does not match the field's next observed value."""
        return quality.history_gaps(
            self._read(tables.FIELD_CHANGES), self._read(tables.ISSUES)
        )

    def hierarchy_roots(self) -> DataFrame:
        """Return each issue's root ancestor."""
        return graphs.find_root_ancestors(
            checkpoint(self._issues("parent_id", "epic_id"))
        )

    def hierarchy_rollup(self) -> DataFrame:
        """Roll up descendant counts, points and logged time for each parent and epic."""
        issues = checkpoint(
            self._issues("parent_id", "epic_id", "story_points", "resolved_at")
        )
        return graphs.descendant_totals(issues, self._read(tables.WORKLOGS))

    def link_clusters(self) -> DataFrame:
        """Return the connected components of the issue link graph."""
        return graphs.find_connected_components(self._read(tables.LINKS))

    def blocker_chains(self) -> DataFrame:
        """Return each issue's longest blocker chain."""
        return graphs.blocking_levels(self._read(tables.LINKS))

    def launches(self) -> DataFrame:
        """Return each launch's outcome, record counts and duration."""
        return runs.launch_summaries(self._read(tables.SYNC_RUNS))

    def outages(self) -> DataFrame:
        """Return the periods of consecutive failed runs for each sync scope."""
        return runs.outages(self._read(tables.SYNC_RUNS))
