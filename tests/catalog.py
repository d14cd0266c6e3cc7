"""Checks that validate each job against the brute-force reference model and, where available, its SQL equivalent."""

from math import ceil, floor, isfinite
from pathlib import Path
from statistics import mean, median

import duckdb

from tests.model import loads, relational, reports, syncs
from tests.rows import assert_same_rows, collect_rows
from trackmill.plans import sql
from trackmill.plans.catalog import JOBS
from trackmill.sources.landing import SCHEMAS

_MODEL_MODULES = (loads, syncs, relational, reports)

_RESULT_SCHEMA_LINES = (
    Path(__file__).with_name("result_shapes.txt").read_text().splitlines()[1:]
)
_RESULT_SCHEMAS = {
    name: (key, columns)
    for name, key, columns in (line.split(" | ") for line in _RESULT_SCHEMA_LINES)
}

# Exclude or normalize columns whose exact values are unspecified. Dedicated tests check their invariants.
_COMPARISON_EXPRS = {
    "merge_issues": ["* EXCEPT (row_id)"],
    "load_labels": ["* EXCEPT (label_id)"],
    "resolve_dimension_keys": [
        "* EXCEPT (type_ref, status_ref, priority_ref, assignee_ref, reporter_ref, creator_ref)"
    ],
    "sync_all": ["* EXCEPT (error_message)", "error_message IS NOT NULL"],
    "sync_foreign_keys": ["* EXCEPT (target_ref)"],
    "sync_run_provenance": [
        "* EXCEPT (source_run_id)",
        "dense_rank() OVER (ORDER BY source_run_id) AS run_order",
    ],
}


def _assert_contributor_counts_within_tolerance(rows, site):
    exact_counts = reports.count_exact_contributors(site)
    assert sorted((row[:2] for row in rows), key=repr) == sorted(exact_counts, key=repr)
    for team, month, *estimates in rows:
        for estimate, exact_count in zip(
            estimates, exact_counts[team, month], strict=True
        ):
            assert abs(estimate - exact_count) <= (
                max(2, exact_count / 10) if exact_count else 0
            )


def _assert_percentiles_within_rank_tolerance(rows, site):
    durations_by_group = reports.get_completed_status_durations(site)
    assert sorted((row[:2] for row in rows), key=repr) == sorted(
        durations_by_group, key=repr
    )
    for team, status, count, *estimates in rows:
        durations = durations_by_group[team, status]
        assert count == len(durations) and estimates == sorted(estimates)
        for pct, estimate in zip((50, 85, 95), estimates, strict=True):
            min_rank = max(floor((pct - 1) * count / 100), 1)
            max_rank = min(ceil((pct + 1) * count / 100), count)
            assert durations[min_rank - 1] <= estimate <= durations[max_rank - 1]


def _assert_story_points_beat_median_baseline(rows, site):
    y_train, expected_labels = reports.split_story_point_data(site)
    assert (
        len(rows) == len(expected_labels)
        and {row[0]: row[1] for row in rows} == expected_labels
    )
    for _, _, predicted in rows:
        assert (
            isfinite(predicted) and min(y_train) <= predicted <= max(y_train)
            if y_train
            else predicted is None
        )
    if len(y_train) >= 300:
        labelled_predictions = [row[1:] for row in rows if row[1] is not None]
        mae = mean(
            abs(actual - predicted) for actual, predicted in labelled_predictions
        )
        assert mae <= 0.85 * mean(
            abs(actual - median(y_train)) for actual, _ in labelled_predictions
        )


def roc_auc(rows):
    pos_scores, neg_scores = (
        [risk for _, _, label, risk in rows if label is target]
        for target in (True, False)
    )
    return mean(
        (pos > neg) + (pos == neg) / 2 for pos in pos_scores for neg in neg_scores
    )


def _assert_min_spillover_auc(rows, site):
    training_size, expected_labels = reports.split_spillover_data(site)
    assert (
        len(rows) == len(expected_labels)
        and {row[:2]: row[2] for row in rows} == expected_labels
    )
    assert all(0 <= row[3] <= 1 for row in rows)
    if training_size >= 250:
        assert roc_auc(rows) >= 0.6


APPROXIMATE_JOB_CHECKS = {
    "approx_active_contributors": _assert_contributor_counts_within_tolerance,
    "approx_status_time_quantiles": _assert_percentiles_within_rank_tolerance,
    "predict_story_points": _assert_story_points_beat_median_baseline,
    "predict_sprint_spillover": _assert_min_spillover_auc,
}


def run_duckdb_query(statement, folder) -> tuple[list[str], list[tuple]]:
    """Run a SQL statement in DuckDB on the landing tables in ``folder`` and return the column names and rows."""
    with duckdb.connect(config={"threads": 2}) as conn:
        for table in SCHEMAS:
            conn.execute(f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'")
        cursor = conn.execute(statement)
        return [column[0] for column in cursor.description], cursor.fetchall()


def check_job(spark, job_name, site) -> None:
    """Assert that a job's output matches the reference model (exactly or within tolerance) and any SQL equivalent."""
    result_df = JOBS[job_name](spark, site.folder)
    comparison_df = result_df.selectExpr(*_COMPARISON_EXPRS.get(job_name, ["*"]))
    rows = collect_rows(comparison_df)
    if job_name in _RESULT_SCHEMAS:
        unique_key, expected_columns = _RESULT_SCHEMAS[job_name]
        assert (
            ", ".join(map(" ".join, result_df.dtypes)) == expected_columns
        ), result_df.dtypes
        key_indices = list(map(comparison_df.columns.index, unique_key.split(", ")))
        assert len({tuple(row[i] for i in key_indices) for row in rows}) == len(rows)
    if job_name in APPROXIMATE_JOB_CHECKS:
        APPROXIMATE_JOB_CHECKS[job_name](rows, site)
    else:
        reference_model = next(
            getattr(module, job_name)
            for module in _MODEL_MODULES
            if hasattr(module, job_name)
        )
        assert_same_rows(rows, reference_model(site))
    if job_name in sql.list_statement_names():
        expected_columns, expected_rows = run_duckdb_query(
            sql.build_statement(job_name), site.folder
        )
        assert result_df.columns == expected_columns
        assert_same_rows(rows, expected_rows)
