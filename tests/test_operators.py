"""Tests of the generic operators against brute-force results, with a third of the rows skewed to one key."""

from collections import defaultdict
from itertools import pairwise
from random import Random

import pytest

from tests.model import graphs
from tests.rows import assert_rows, collect_rows
from trackmill.operators import ordering
from trackmill.operators.components import connected_components
from trackmill.operators.forest import find_roots, aggregate_subtrees
from trackmill.operators.joins import prefilter_by_keys
from trackmill.operators.longest_paths import longest_paths
from trackmill.operators.lookup import resolve_references
from trackmill.operators.percentiles import nearest_rank_percentiles
from trackmill.operators.predicates import (
    all_of,
    any_of,
    contains_text,
    in_period,
    apply_filters,
    is_in,
)
from trackmill.operators.temporal import as_of, join_best_interval


@pytest.fixture(params=["in_windows", "in_blocks"])
def either_path(request, settings):
    force_blocks_conf = {
        ordering.MAX_GROUP_ROWS_CONF: "5",
        "spark.sql.shuffle.partitions": "11",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(force_blocks_conf if request.param == "in_blocks" else {}):
        yield


def generate_skewed_key(rng):
    return "hot" if rng.random() < 1 / 3 else f"k{rng.randint(0, 12)}"


@pytest.mark.usefixtures("either_path")
def test_with_window_measures_computes_all_measures(spark):
    rng = Random(1)
    rows = [
        (rng.choice([generate_skewed_key(rng), None]), at, rng.choice([None, at % 17]))
        for at in range(400)
    ]
    result_df = ordering.with_window_measures(
        spark.createDataFrame(rows, "key string, at int, value int"),
        ["key"],
        ["at"],
        place=ordering.row_number(),
        so_far=ordering.running_sum("at"),
        total=ordering.group_sum("at"),
        record=ordering.preceding_max("value"),
        before=ordering.lag_row("value"),
        after=ordering.lead_row("value"),
    )
    expected = []
    for key in {row[0] for row in rows}:
        group = [row for row in rows if row[0] == key]
        times = [row[1] for row in group]
        values = [None, *({"value": row[2]} for row in group), None]
        for index, row in enumerate(group):
            preceding_max = max(
                (prev_row[2] for prev_row in group[:index] if prev_row[2] is not None),
                default=None,
            )
            sums = (index + 1, sum(times[: index + 1]), sum(times))
            expected.append(
                (*row, *sums, preceding_max, values[index], values[index + 2])
            )
    assert_rows(result_df, expected)


def test_number_rows_has_no_gaps_across_partitions(spark, settings):
    df = (
        spark.range(0, 1000, numPartitions=7)
        .where("id NOT BETWEEN 100 AND 499")
        .selectExpr("-id AS value")
    )
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        sorted_rows = sorted(
            collect_rows(ordering.number_rows(df, "number", ["value"], start=5))
        )
    assert [number for _, number in sorted_rows] == list(range(5, 605))
    assert sorted(
        number for _, number in collect_rows(ordering.number_rows(df, "number"))
    ) == list(range(600))


@pytest.mark.usefixtures("either_path")
def test_as_of_join_includes_exact_matches(spark):
    rng = Random(2)
    probes = [(generate_skewed_key(rng), rng.randint(0, 30)) for _ in range(200)]
    versions = [
        (generate_skewed_key(rng), rng.randint(5, 30), serial) for serial in range(100)
    ]
    result_df = as_of(
        spark.createDataFrame(probes, "key string, at int"),
        spark.createDataFrame(versions, "key string, since int, serial int"),
        ["key"],
        at="at",
        order=["since", "serial"],
        name="version",
    )
    latest = (
        max((v for v in versions if v[0] == key and v[1] <= at), default=[None] * 3)
        for key, at in probes
    )
    expected = [
        (*probe, version[2]) for probe, version in zip(probes, latest, strict=True)
    ]
    assert_rows(result_df.select("key", "at", "version.serial"), expected)


@pytest.mark.usefixtures("either_path")
def test_join_best_interval_with_open_empty_and_reversed_intervals(spark):
    rng = Random(3)
    points = [
        (generate_skewed_key(rng), rng.randint(0, 120), serial) for serial in range(400)
    ]
    starts = [rng.randint(5, 110) for _ in range(300)]
    ends = [
        None if start > 100 else start + rng.choice([-3, 0, 1, 2, 5, 9, 40])
        for start in starts
    ]
    intervals = [
        (generate_skewed_key(rng), *bounds, serial)
        for serial, bounds in enumerate(zip(starts, ends, strict=True))
    ]
    result_df = join_best_interval(
        spark.createDataFrame(points, "key string, at int, point int"),
        spark.createDataFrame(
            intervals, "key string, since int, until int, serial int"
        ),
        ["key"],
        at="at",
        start="since",
        end="until",
        rank=["serial"],
        name="best",
    )

    def find_best_serial(key, at):
        matches = (
            i[3]
            for i in intervals
            if i[0] == key and i[1] <= at and (i[2] is None or at < i[2])
        )
        return max(matches, default=None)

    assert_rows(
        result_df.select("point", "best.serial"),
        [(serial, find_best_serial(key, at)) for key, at, serial in points],
    )


@pytest.mark.usefixtures("either_path")
def test_nearest_rank_percentiles_count_duplicates_and_skip_nulls(spark):
    rng, groups = Random(4), defaultdict(list)
    rows = [
        (generate_skewed_key(rng), rng.choice([None, *range(40)])) for _ in range(300)
    ]
    for key, value in sorted(row for row in rows if row[1] is not None):
        groups[key].append(value)
    result_df = nearest_rank_percentiles(
        spark.createDataFrame(rows, "key string, value int"),
        ["key"],
        "value",
        (1, 50, 100),
    )
    assert_rows(
        result_df,
        [(key, len(v), v[0], v[(len(v) - 1) // 2], v[-1]) for key, v in groups.items()],
    )


def test_prefilter_by_keys_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(200_000).selectExpr("nullif(id, 0) AS key")
    candidate_keys = {
        key
        for (key,) in collect_rows(
            prefilter_by_keys(df, df.where("key IS NULL OR key % 100 = 0"), ["key"])
        )
    }
    assert candidate_keys >= {None, *range(100, 200_000, 100)}
    assert len(candidate_keys) < 2_050


def test_resolve_references_prefers_id_match_then_latest_key_match(spark):
    records_df = spark.createDataFrame(
        [(1, "A", 1), (2, "A", 2), (3, "1", 3)], "id int, key string, seen int"
    )
    references_df = spark.createDataFrame(
        [("1",), ("A",), ("A",), ("a",), (None,)], "reference string"
    )
    resolved_df = resolve_references(
        references_df, records_df, "id", "key", ["seen"]
    ).select("reference", "matched_by", "id")
    assert_rows(resolved_df, [("1", "ID", 1), ("A", "KEY", 2), ("a", "NONE", None)])


def test_empty_predicates_are_skipped_and_text_is_matched_literally(spark):
    df = spark.createDataFrame([("a.É (1)",), ("abé (1)",), (None,)], "name string")
    empty_predicate = any_of(
        is_in("name", []), all_of(in_period("missing"), contains_text(["name"], ""))
    )
    assert apply_filters(df, empty_predicate).count() == 3
    assert_rows(
        apply_filters(df, any_of(empty_predicate, contains_text(["name"], "A.é ("))),
        [("a.É (1)",)],
    )
    assert_rows(
        apply_filters(df, contains_text(["name"], "é", ascii_only=True)), [("abé (1)",)]
    )


@pytest.fixture(scope="module")
def parents():
    """A node-to-parent mapping with a 300-node chain, a star, a random tree, a self-loop and a cycle with a tail."""
    rng = Random(5)
    chain = dict(pairwise([*rng.sample(range(300), 300), None]))
    star = dict.fromkeys(range(300, 600), 17)
    tree = {600: None} | {node: rng.randrange(600, node) for node in range(601, 800)}
    cycles = {800: 800, 801: 802, 802: 803, 803: 801} | {
        node: node - 1 for node in range(804, 830)
    }
    return chain | star | tree | cycles | {900: None}


def test_find_roots_at_any_depth(spark, parents):
    paths = {node: graphs.find_path_to_root(parents, node) for node in parents}
    expected = [
        (node, path[-1], len(path) - 1) if path else (node, None, None)
        for node, path in paths.items()
    ]
    assert_rows(
        find_roots(
            spark.createDataFrame(list(parents.items()), "node int, parent int")
        ),
        expected,
    )


def test_aggregate_subtrees_counts_each_descendant_once(spark, parents):
    nodes_df = spark.createDataFrame(
        list(parents.items()), "node int, parent int"
    ).selectExpr("*", "node AS weight")
    expected = [
        (node, sum(descendants), max(descendants.values()))
        for node, descendants in graphs.find_descendants(parents).items()
    ]
    assert_rows(aggregate_subtrees(nodes_df, ["weight"]), expected)


def test_connected_components_of_long_chain_star_and_random_edges(spark):
    rng = Random(6)
    edges = [
        *pairwise(rng.sample(range(600), 600)),
        *((node, 999) for node in range(600, 900)),
    ]
    edges += [
        (rng.randint(1000, 1200), rng.randint(1000, 1200)) for _ in range(120)
    ] + [(2000, 2000), edges[0]]
    result_df = connected_components(
        spark.createDataFrame(edges, "source int, target int")
    )
    assert_rows(result_df, graphs.find_connected_components(edges).items())


def check_longest_paths(spark, edges, **options):
    result_df = longest_paths(
        spark.createDataFrame(sorted(edges), "source int, target int"), **options
    )
    assert_rows(
        result_df,
        [(node, *path) for node, path in graphs.find_longest_paths(edges).items()],
    )


@pytest.mark.parametrize("shortcut_steps", [0, 2, 100])
def test_longest_paths_with_either_algorithm(spark, shortcut_steps):
    rng = Random(7)
    nodes = rng.sample(range(1000), 120)
    forward_edges = (sorted(rng.sample(range(120), 2)) for _ in range(170))
    edges = {(nodes[source], nodes[target]) for source, target in forward_edges}
    edges |= {
        (nodes[100], nodes[100]),
        (1001, 1002),
        (1002, 1003),
        (1003, 1001),
        (nodes[3], 1002),
        (1003, nodes[90]),
    }
    check_longest_paths(spark, edges, shortcut_steps=shortcut_steps)


def test_longest_paths_of_deep_dag_with_skip_edges(spark):
    nodes = Random(8).sample(range(1000), 200)
    check_longest_paths(
        spark,
        {*pairwise(nodes), *zip(nodes, nodes[2:], strict=False)},
        shortcut_steps=1,
    )
