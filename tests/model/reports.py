"""Reference implementations of the data quality checks, delivery reports and graph traversals."""

from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from itertools import groupby

from tests.model import entities, graphs, loads
from tests.model.site import (
    AS_OF,
    get_account_id,
    get_nested,
    group_by_key,
    parse_timestamp,
    to_utc_midnight,
    nulls_first,
    text_id,
    resolve_time_zone,
)

DAY = timedelta(days=1)
NEW_YEAR = datetime(2026, 1, 1, tzinfo=UTC)


def _issues(site):
    return {
        key: entities.parse_issue(snapshot) for key, snapshot in site.latest.items()
    }


def _group_field_changes(site):
    """Group field changes by (issue, field) in chronological order."""
    ordered = sorted(
        entities.field_changes(site.sound).items(),
        key=lambda e: nulls_first(e[1].changed_at, e[0][1]),
    )
    histories = defaultdict(list)
    for (issue_id, _, field), change in ordered:
        histories[issue_id, field].append(change)
    return histories


def _group_sprint_intervals(site):
    """Group sprint membership intervals by (sprint, issue)."""
    return group_by_key(
        loads.sprint_membership(site), lambda interval: (interval[1], interval[0])
    )


def _interval_contains(start, end, moment):
    return start <= moment and (end is None or end > moment)


def dropped_children(site):
    issue_ids = defaultdict(list)
    for snapshot in site.sound:
        for kind in ("comment", "attachment", "worklog", "component", "label", "link"):
            for entry in entities.get_child_entries(snapshot, kind):
                issue_ids[
                    snapshot.team_key, kind, entities.classify_child_entry(kind, entry)
                ].append(snapshot.id)
    return [(*key, len(ids), len(set(ids))) for key, ids in issue_ids.items()]


def incomplete_child_lists(site):
    for resource in ("changelog", "comment", "worklog"):
        truncated = (
            snapshot for snapshot in site.sound if snapshot.truncated(resource)
        )
        for key, snapshots in group_by_key(
            truncated, lambda snapshot: (snapshot.id, snapshot.poll_no)
        ).items():
            reported_count = max(snapshot.total(resource) for snapshot in snapshots)
            ids = [text_id(entry) for entry in snapshots[0].full(resource)]
            fetched_count = len(set(ids) - {None}) + ids.count(None)
            if fetched_count < reported_count:
                yield *key, resource, reported_count, len(
                    snapshots[0].pages(resource)
                ), fetched_count


def dangling_references(site):
    issue_keys = set(loads.get_current_issue_keys(site).values())
    for issue_id, snapshot in site.latest.items():
        missing = {
            "parent": {text_id(snapshot.fields, "parent")} - site.known,
            "epic": {entities.get_epic_key(snapshot)} - issue_keys,
            "link": {
                entities.get_linked_issue_id(link)
                for _, link in entities.kept([snapshot], "link")
            }
            - site.known,
            "sprint": {
                str(s)
                for s in entities.get_current_sprint_ids(snapshot)
                if s not in site.sprints
            },
        }
        yield from (
            (issue_id, kind, target)
            for kind, targets in missing.items()
            for target in targets - {None}
        )


def vanished_children(site):
    for issue_id, all_snapshots in group_by_key(
        site.sound, lambda snapshot: snapshot.id
    ).items():
        for kind in ("comment", "worklog", "attachment", "component", "label"):
            snapshots = all_snapshots
            if kind in ("comment", "worklog"):
                snapshots = [
                    s
                    for s in snapshots
                    if not (s.truncated(kind) and len(s.full(kind)) < s.total(kind))
                ]
            last_seen = {
                (
                    ((entry or "")[:128] or None) if kind == "label" else text_id(entry)
                ): index
                for index, snapshot in enumerate(snapshots)
                for entry in entities.get_child_entries(snapshot, kind)
            }
            for child_key, index in last_seen.items():
                if child_key is not None and index + 1 < len(snapshots):
                    yield issue_id, kind, child_key, snapshots[
                        index
                    ].poll_no, snapshots[index + 1].fetched_at


def reconcile_sprint_membership(site):
    listed = {row[:2] for row in loads.scan_sprint_issues(site)}
    intervals = _group_sprint_intervals(site)
    sprints = {sprint for sprint, _ in listed}
    for pair in listed | {pair for pair in intervals if pair[0] in sprints}:
        open_since = min(
            (
                added
                for _, _, added, removed in intervals.get(pair, [])
                if removed is None
            ),
            default=None,
        )
        if open_since:
            yield *pair, "AGREE" if pair in listed else "ONLY_REBUILT", open_since
        elif pair in listed:
            status_if_fetched = "CLOSED" if pair in intervals else "ONLY_TRACKER"
            yield *pair, (
                status_if_fetched if pair[1] in site.latest else "NOT_FETCHED"
            ), None


def changelog_gaps(site):
    issues = _issues(site)
    for (issue_id, field), changes in _group_field_changes(site).items():
        if field in ("status", "assignee", "priority"):
            next_ids = [change.from_id for change in changes[1:]] + [
                getattr(issues[issue_id], f"{field}_id")
            ]
            for change_no, (change, next_id) in enumerate(
                zip(changes, next_ids, strict=True), 1
            ):
                if (change.to_id or None) != (next_id or None):
                    values = (change.to_id or None, next_id or None)
                    yield issue_id, field, change_no, change.changed_at, *values, change_no == len(
                        changes
                    )


def payload_field_census(site):
    json_types = {
        str: "string",
        int: "number",
        float: "number",
        bool: "boolean",
        list: "array",
        dict: "object",
    }
    totals = Counter(snapshot.poll_no for snapshot in site.sound)
    groups = defaultdict(list)
    for snapshot in site.sound:
        for field, value in snapshot.fields.items():
            groups[snapshot.poll_no, field, json_types.get(type(value), "null")].append(
                snapshot.team_key
            )
    return [
        (*key, len(teams), len(set(teams)), len(teams) / totals[key[0]])
        for key, teams in groups.items()
    ]


def issue_version_history(site):
    def get_tracked_values(snapshot):
        i = entities.parse_issue(snapshot)
        return (
            snapshot.team_key,
            i.issue_key,
            i.status_id,
            i.priority_id,
            i.assignee_id,
            i.story_points,
            i.summary,
        )

    for issue_id, snapshots in group_by_key(
        site.sound, lambda snapshot: snapshot.id
    ).items():
        versions = [
            (version, list(group))
            for version, group in groupby(snapshots, get_tracked_values)
        ]
        for version_no, (version, group) in enumerate(versions, 1):
            valid_to = (
                versions[version_no][1][0].fetched_at
                if version_no < len(versions)
                else None
            )
            yield issue_id, version_no, *version, len(group), group[
                0
            ].fetched_at, valid_to


def _windows(site, closed_only=False):
    windows = {
        key: (
            parse_timestamp(sprint.get("startDate")),
            parse_timestamp(sprint.get("completeDate"))
            or parse_timestamp(sprint.get("endDate")),
        )
        for key, sprint in site.sprints.items()
        if not closed_only or (sprint.get("state") or "").lower() == "closed"
    }
    return {key: window for key, window in windows.items() if all(window)}


def sprint_commitment(site):
    issues = _issues(site)
    histories = _group_field_changes(site)
    windows = _windows(site)

    def get_points_as_of(issue_id, moment):
        changes = histories[issue_id, "Story Points"]
        prior_changes = [change for change in changes if change.changed_at <= moment]
        if not changes:
            return issues[issue_id].story_points
        return entities.parse_story_points(
            prior_changes[-1].to_value if prior_changes else changes[0].from_value
        )

    for issue_id, sprint, added, removed in loads.sprint_membership(site):
        flags = (False, False, False)
        resolved = issues[issue_id].resolved_at
        if sprint in windows:
            start, end = windows[sprint]
            completed = (
                bool(resolved)
                and start <= resolved <= end
                and added <= resolved <= (removed or resolved)
            )
            flags = (
                _interval_contains(added, removed, start),
                start < added <= end,
                completed,
            )
        points = (
            get_points_as_of(issue_id, added),
            removed and get_points_as_of(issue_id, removed),
        )
        yield issue_id, sprint, added, removed, *flags, *points


def sprint_velocity(site):
    issues = _issues(site)
    rows = group_by_key(sprint_commitment(site), lambda row: row[1])
    history = defaultdict(list)
    for start, sprint in sorted(
        (window[0], key) for key, window in _windows(site, closed_only=True).items()
    ):
        committed, added, completed = (
            {row[0] for row in rows[sprint] if row[flag]} for flag in (4, 5, 6)
        )
        planned, done = (
            float(sum(issues[key].story_points or 0 for key in keys))
            for keys in (committed, completed)
        )
        board = site.sprints[sprint]["board_id"]
        history[board].append(done)
        counts = (len(committed), len(added - committed), len(completed))
        yield sprint, board, start, *counts, planned, done, sum(
            history[board][-3:]
        ) / len(history[board][-3:])


def sprint_carryover(site):
    issues = _issues(site)
    sprint_ends = {
        key: end for key, (_, end) in _windows(site, closed_only=True).items()
    }
    for issue_id, intervals in group_by_key(
        loads.sprint_membership(site), lambda interval: interval[0]
    ).items():
        issue = issues[issue_id]
        carryovers = {
            (end, sprint)
            for _, sprint, added, removed in intervals
            if (end := sprint_ends.get(sprint)) and added < end <= (removed or end)
            if _interval_contains(added, issue.resolved_at, end)
        }
        for carryover_no, (end, sprint) in enumerate(sorted(carryovers), 1):
            later = (
                (added, other)
                for _, other, added, _ in intervals
                if other != sprint and added >= end
            )
            yield sprint, issue_id, end, issue.story_points, *reversed(
                min(later, default=(None, None))
            ), carryover_no


def sprint_burndown(site):
    issues = _issues(site)
    intervals = group_by_key(
        loads.sprint_membership(site), lambda interval: interval[1]
    )
    for sprint, (start, end) in _windows(site).items():
        cutoff = to_utc_midnight(start.date()) + DAY
        while cutoff <= end:
            scope = [
                issues[key]
                for key in {
                    row[0]
                    for row in intervals[sprint]
                    if _interval_contains(*row[2:], cutoff)
                }
            ]
            remaining = [
                issue
                for issue in scope
                if issue.resolved_at is None or issue.resolved_at > cutoff
            ]
            points = (
                float(sum(issue.story_points or 0 for issue in subset))
                for subset in (scope, remaining)
            )
            yield sprint, cutoff.date(), len(scope), len(remaining), *points
            cutoff += DAY


def _aggregate_worklogs(logs):
    return (
        len(logs),
        sum(log.seconds for log in logs),
        len({log.issue_id for log in logs}),
    )


def sprint_logged_time(site):
    intervals = group_by_key(
        loads.sprint_membership(site), lambda interval: interval[0]
    )

    def get_group_key(log):
        matches = [
            (row[2], row[1])
            for row in intervals[log.issue_id]
            if _interval_contains(*row[2:], log.started_at)
        ]
        return site.latest[log.issue_id].team_key, max(matches)[1] if matches else None

    for key, logs in group_by_key(
        entities.worklogs(site.sound).values(), get_group_key
    ).items():
        yield *key, *_aggregate_worklogs(logs), len(
            {log.author_id for log in logs} - {None}
        )


def time_in_status(site):
    histories = _group_field_changes(site)
    for issue_id, issue in _issues(site).items():
        changes = histories[issue_id, "status"]
        statuses = [
            changes[0].from_id if changes else issue.status_id,
            *(change.to_id for change in changes),
        ]
        boundaries = [
            issue.created_at,
            *(max(change.changed_at, issue.created_at) for change in changes),
            None,
        ]
        for index, status in enumerate(statuses):
            entered, exited = boundaries[index : index + 2]
            yield issue_id, index + 1, status, entered, exited, exited and (
                exited - entered
            ).total_seconds()


def cumulative_flow(site):
    counts = Counter()
    for issue_id, _, status, entered, exited, _ in time_in_status(site):
        day = entered.date()
        while day <= min(AS_OF, exited.date() if exited else AS_OF):
            counts[site.latest[issue_id].team_key, day, status] += _interval_contains(
                entered, exited, to_utc_midnight(day)
            )
            day += DAY
    return [(*key, count) for key, count in counts.items() if count]


def cycle_time(site):
    wip_statuses = {
        row[1]
        for row in loads.overlay_embedded_dimensions(site)
        if row[5] == "indeterminate"
    }
    intervals = group_by_key(time_in_status(site), lambda row: row[0])
    durations = defaultdict(lambda: ([], []))
    for issue_id, issue in _issues(site).items():
        if (resolved := issue.resolved_at) and resolved >= issue.created_at:
            lead_times, cycle_times = durations[
                site.latest[issue_id].team_key, resolved.date().replace(day=1)
            ]
            lead_times.append((resolved - issue.created_at) / DAY)
            if starts := [
                row[3]
                for row in intervals[issue_id]
                if row[2] in wip_statuses and row[3] <= resolved
            ]:
                cycle_times.append((resolved - min(starts)) / DAY)
    for key, times in durations.items():
        quantiles = [
            sorted(days)[-(-p * len(days) // 100) - 1] if days else None
            for days in times
            for p in (50, 85)
        ]
        yield *key, *map(len, times), *quantiles


def aging_work_in_progress(site):
    wip_statuses = {
        row[1]
        for row in loads.overlay_embedded_dimensions(site)
        if row[5] == "indeterminate"
    }
    intervals = group_by_key(
        (row for row in time_in_status(site) if row[2] in wip_statuses),
        lambda row: row[0],
    )
    cycle_times, wip_rows = defaultdict(list), []
    for issue_id, issue in _issues(site).items():
        team = site.latest[issue_id].team_key
        started = min((row[3] for row in intervals[issue_id]), default=None)
        if not issue.resolved_at and issue.status_id in wip_statuses:
            wip_rows.append(
                (issue_id, team, issue.status_id, started or issue.created_at)
            )
        elif (
            issue.resolved_at
            and started
            and max(started, issue.created_at) <= issue.resolved_at
        ):
            cycle_times[team].append(issue.resolved_at - started)
    for row in wip_rows:
        age, baseline = to_utc_midnight(AS_OF) - row[3], cycle_times[row[1]]
        yield *row, age / DAY, len(baseline), (
            sum(t < age for t in baseline) / len(baseline) if baseline else None
        )


def issue_state_as_of(site):
    histories = _group_field_changes(site)

    def get_value_as_of(issue_id, field, suffix, current_value):
        changes = histories[issue_id, field]
        prior_changes = [change for change in changes if change.changed_at <= NEW_YEAR]
        if prior_changes:
            return getattr(prior_changes[-1], f"to_{suffix}")
        return getattr(changes[0], f"from_{suffix}") if changes else current_value

    for key, issue in _issues(site).items():
        if issue.created_at <= NEW_YEAR:
            ids = (
                get_value_as_of(key, field, "id", getattr(issue, f"{field}_id"))
                for field in ("status", "assignee", "priority")
            )
            yield key, get_value_as_of(key, "Key", "value", issue.issue_key), *ids


def worklog_timesheet(site):
    directory = site.directory()

    def get_local_date(log):
        return log.started_at.astimezone(
            resolve_time_zone(get_nested(directory, log.author_id, "timeZone"))
        ).date()

    def get_group_key(log):
        return (
            log.author_id,
            site.latest[log.issue_id].team_key,
            get_local_date(log) - get_local_date(log).weekday() * DAY,
        )

    for key, logs in group_by_key(
        entities.worklogs(site.sound).values(), get_group_key
    ).items():
        yield *key, *_aggregate_worklogs(logs), len(set(map(get_local_date, logs)))


def issue_activity_mart(site):
    totals = Counter(("changes", key[0]) for key in entities.field_changes(site.sound))
    totals.update(("labels", key[0]) for key in entities.issue_labels(site.sound))
    totals.update(
        ("sprints", issue_id) for _, issue_id in _group_sprint_intervals(site)
    )
    for _, source, target, _, _ in loads.load_issue_links(site):
        totals.update([("out", source), ("in", target)])
    for log in entities.worklogs(site.sound).values():
        totals["seconds", log.issue_id] += log.seconds
    for attachment in entities.attachments(site.sound).values():
        totals["bytes", attachment.issue_id] += attachment.size_bytes or 0
    comments = group_by_key(
        entities.comments(site.sound).values(), lambda comment: comment.issue_id
    )
    for key, issue in _issues(site).items():
        totals["comments", key] = len(comments[key])
        measures = (
            totals[m, key]
            for m in (
                "changes",
                "comments",
                "labels",
                "seconds",
                "bytes",
                "sprints",
                "out",
                "in",
            )
        )
        responses = [
            c.created_at
            for c in comments[key]
            if c.author_id not in (None, issue.reporter_id)
        ]
        yield key, site.latest[key].team_key, *measures, min(responses, default=None)


def user_activity_span(site):
    events = [
        (issue.creator_id, key, issue.created_at)
        for key, issue in _issues(site).items()
    ]
    events += {
        (c.author_id, key[0], c.changed_at, key[1])
        for key, c in entities.field_changes(site.sound).items()
    }
    for table in (entities.comments, entities.worklogs, entities.attachments):
        events += [
            (row.author_id, row.issue_id, row.created_at)
            for row in table(site.sound).values()
        ]
    for user_id, rows in group_by_key(events, lambda event: event[0]).items():
        times = [event[2] for event in rows]
        if user_id is not None:
            yield user_id, min(times), max(times), len(rows), len(
                {r[1] for r in rows}
            ), len({t.date() for t in times})


def _resolve_parents(site):
    return {
        key: next((target for target in targets if target in site.known), None)
        for key, _, *targets in loads.resolve_parent_and_epic(site)
    }


def hierarchy_roots(site):
    parents = _resolve_parents(site)
    for key in parents:
        path = graphs.find_path_to_root(parents, key)
        yield (key, path[-1], len(path) - 1, False) if path else (key, None, None, True)


def hierarchy_rollup(site):
    issues = {
        key: entities.stored_issue(row) for key, row in site.stored.items()
    } | _issues(site)
    logs = group_by_key(
        entities.worklogs(site.sound).values(), lambda log: log.issue_id
    )
    for key, distances in graphs.find_descendants(_resolve_parents(site)).items():
        descendants = [issues[descendant_id] for descendant_id in distances]
        yield (
            key,
            list(distances.values()).count(1),
            len(descendants),
            max(distances.values()),
            sum(issue.resolved_at is not None for issue in descendants),
            float(sum(issue.story_points or 0 for issue in descendants)),
            float(
                sum(
                    issue.story_points or 0
                    for issue in descendants
                    if issue.resolved_at is None
                )
            ),
            sum(
                log.seconds
                for descendant_id in distances
                for log in logs[descendant_id]
            ),
        )


def link_clusters(site):
    edges = [link[1:3] for link in loads.load_issue_links(site)]
    clusters = graphs.find_connected_components(edges)
    sizes = Counter(clusters.values())
    link_counts = Counter(clusters[source] for source, _ in edges)
    return [
        (key, cluster, sizes[cluster], link_counts[cluster])
        for key, cluster in clusters.items()
    ]


def blocker_chains(site):
    edges = {
        link[1:3]
        for link in loads.load_issue_links(site)
        if link[3].lower() == "blocks"
    }
    paths = graphs.find_longest_paths(edges)
    blocker_counts = Counter(target for _, target in edges)
    nodes = {node for edge in edges for node in edge}
    return [
        (key, blocker_counts[key], key not in paths, *paths.get(key, (None, None)))
        for key in nodes
    ]


def count_exact_contributors(site):
    """Count distinct changelog authors and issues per (team, month); None marks a rolled-up dimension."""
    groups = defaultdict(lambda: (set(), set()))
    for snapshot in site.sound:
        for history in snapshot.full("changelog"):
            if created := parse_timestamp(get_nested(history, "created")):
                for team in (snapshot.team_key, None):
                    for month in (created.date().replace(day=1), None):
                        groups[team, month][0].add(
                            get_account_id(history.get("author"))
                        )
                        groups[team, month][1].add(snapshot.id)
    return {
        key: (len(authors - {None}), len(issues))
        for key, (authors, issues) in groups.items()
    }


def get_completed_status_durations(site):
    """Return sorted durations of completed intervals in seconds per (team, status); a None team is site-wide."""
    groups = defaultdict(list)
    for issue_id, _, status, _, exited, seconds in time_in_status(site):
        if status is not None and exited:
            groups[site.latest[issue_id].team_key, status].append(seconds)
            groups[None, status].append(seconds)
    return {key: sorted(seconds) for key, seconds in groups.items()}


def split_story_point_data(site):
    """Return the training labels and a mapping of each scored issue to its label (None if unlabeled)."""
    labels = {
        key: i.story_points if (i.story_points or 0) > 0 else None
        for key, i in _issues(site).items()
    }
    training_ids = {
        key
        for key, label in labels.items()
        if label and site.latest[key].created < NEW_YEAR
    }
    return [labels[key] for key in training_ids], {
        key: labels[key] for key in labels.keys() - training_ids
    }


def split_spillover_data(site):
    """Return the number of training examples and the spillover label for each scored (issue, sprint)."""
    windows = _windows(site, closed_only=True)
    labels = {
        pair: not any(row[6] for row in rows)
        for pair, rows in group_by_key(
            sprint_commitment(site), lambda row: row[:2]
        ).items()
        if pair[1] in windows and any(row[4] or row[5] for row in rows)
    }
    scored_labels = {
        pair: label for pair, label in labels.items() if windows[pair[1]][1] >= NEW_YEAR
    }
    return len(labels) - len(scored_labels), scored_labels
