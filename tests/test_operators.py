"""Test the generic operators against brute-force results, including on skewed keys and nulls."""

import math
import random
from collections import Counter, defaultdict
from contextlib import ExitStack

import pytest
from pyspark.sql.functions import asc, bool_and, col, count, lit

from tests.support import collect_sorted
from tillwater.operators.graph import connected_components, find_nearest_sources
from tillwater.operators.joins import filter_new_rows, lookup_join, matching
from tillwater.operators.ordered import (
    SLICE_ROWS_SETTING,
    Following,
    GroupSum,
    Previous,
    SumBefore,
    scan_groups,
)
from tillwater.operators.pagerank import bipartite_pagerank
from tillwater.operators.quantiles import exact_percentiles
from tillwater.operators.ranking import first_per_key, last_per_key, top_per_group
from tillwater.schemas import LONG, build_schema
from tillwater.session import settings
from tillwater.sources.scratch import create_small_df


def numbers(spark, rows, *columns):
    return create_small_df(spark, rows, build_schema(**dict.fromkeys(columns, LONG)))


def make_skewed_rows():
    """Return (key, position, value) rows with one hot key and long runs of null values."""
    rng = random.Random(2)
    keys = [0] * 8 + [None] * 3 + [1, 2]
    values = [None] * 12 + [-3, 0, 1, 1, 5, 8]
    return [
        (rng.choice(keys), position, rng.choice(values)) for position in range(400)
    ] + [(3, 400, None)]


def group_by_key(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row[0]].append(row)
    return groups


@pytest.mark.parametrize("slice_rows", [1, 7, 60, 1000])
def test_scan_groups_is_independent_of_slice_size(spark, slice_rows):
    expected = []
    for group in group_by_key(make_skewed_rows()).values():
        for i, (_, position, _) in enumerate(group):
            preceding, following, all_values = (
                [value for _, _, value in frame if value is not None]
                for frame in (group[:i], group[i + 1 :], group)
            )
            neighbors = (
                preceding[-1] if preceding else None,
                following[0] if following else None,
            )
            expected.append(
                (
                    position,
                    *neighbors,
                    sum(preceding),
                    sum(all_values) if all_values else None,
                )
            )

    value = col("value")
    measures = {
        measure_cls.__name__: measure_cls(value)
        for measure_cls in (Previous, Following, SumBefore, GroupSum)
    }
    with settings(spark, {SLICE_ROWS_SETTING: slice_rows}):
        scanned_df = scan_groups(
            numbers(spark, make_skewed_rows(), "key", "at", "value"),
            ["key"],
            ["at"],
            **measures,
        )
    assert collect_sorted(scanned_df, "at", *measures) == sorted(expected)


def test_scan_groups_handles_thousands_of_slices_per_group(spark):
    with settings(spark, {SLICE_ROWS_SETTING: 2}):
        numbered_df = scan_groups(
            spark.range(40_000), [], ["id"], before=SumBefore(lit(1))
        )
    assert tuple(
        numbered_df.agg(count("*"), bool_and(col("before") == col("id"))).first()
    ) == (40_000, True)


def test_exact_percentiles_use_nearest_rank(spark):
    percentiles = {"p1": 1, "p50": 50, "p75": 75, "p100": 100}
    expected = set()
    for key, group in group_by_key(make_skewed_rows()).items():
        if values := sorted(value for _, _, value in group if value is not None):
            expected.add(
                (
                    key,
                    len(values),
                    *[
                        values[math.ceil(p * len(values) / 100) - 1]
                        for p in percentiles.values()
                    ],
                )
            )
    with settings(spark, {SLICE_ROWS_SETTING: 2}):
        result_df = exact_percentiles(
            numbers(spark, make_skewed_rows(), "key", "at", "value"),
            ["key"],
            "value",
            **percentiles,
        )
    assert set(collect_sorted(result_df)) == expected


def test_ranking_operators_return_complete_rows(spark):
    df = numbers(spark, make_skewed_rows(), "key", "at", "value").repartition(3)
    groups = group_by_key(make_skewed_rows()).values()
    last_df = last_per_key(df, ["key"], ["at"], size=count("*"))
    assert set(collect_sorted(last_df)) == {
        (*group[-1], len(group)) for group in groups
    }
    assert set(collect_sorted(first_per_key(df, ["key"], ["at"]))) == {
        group[0] for group in groups
    }
    top_df = top_per_group(df, ["key"], [asc("at")], 2, "rank")
    assert set(collect_sorted(top_df)) == {
        (*row, rank) for group in groups for rank, row in enumerate(group[:2], 1)
    }


def test_lookup_join_is_null_safe_but_semi_and_anti_joins_are_not(spark):
    df = numbers(spark, [(1,), (1,), (None,), (2,), (2,)], "key")
    lookup_df = numbers(spark, [(1, 10), (None, 20), (3, 30)], "key", "value")
    assert collect_sorted(lookup_join(df, lookup_df, ["key"])) == [
        (None, 20),
        (1, 10),
        (1, 10),
        (2, None),
        (2, None),
    ]
    assert collect_sorted(matching(lookup_df, df, ["key"])) == [(1, 10)]
    assert collect_sorted(
        filter_new_rows(df.distinct(), lookup_df.union(lookup_df), ["key"]), "key"
    ) == [None, 2]


def make_graph_memberships():
    """Return (node, link) pairs for a long shuffled chain, a few random groups and one isolated node."""
    rng = random.Random(3)
    chain = rng.sample(range(24), 24)
    links = (
        [chain[i : i + 2] for i in range(23)]
        + [rng.sample(range(30, 70), 3) for _ in range(14)]
        + [[99]]
    )
    return [(node, link) for link, nodes in enumerate(links) for node in nodes]


def reference_distances(source, memberships):
    distances, frontier, hops = {}, {source}, 0
    while frontier:
        distances |= dict.fromkeys(frontier, hops)
        links = {link for node, link in memberships if node in frontier}
        frontier, hops = {node for node, link in memberships if link in links} - set(
            distances
        ), hops + 1
    return distances


def test_connected_components_are_labeled_by_min_node_id(spark):
    memberships = make_graph_memberships()
    distances_by_node = {
        node: reference_distances(node, memberships) for node, _ in memberships
    }
    expected = sorted(
        (node, min(reachable))
        for node, reachable in distances_by_node.items()
        if len(reachable) > 1
    )
    assert (
        collect_sorted(
            connected_components(numbers(spark, memberships, "node", "link"))
        )
        == expected
    )


def test_find_nearest_sources_breaks_ties_by_min_source_id(spark):
    memberships = make_graph_memberships()
    sources = [2, 5, 11, 17, 20, 31, 45, 200]
    nearest = {}
    for source in sources:
        for node, hops in reference_distances(source, memberships).items():
            nearest[node] = min(nearest.get(node, (math.inf,)), (hops, source))
    graph_df = numbers(spark, memberships, "node", "link")
    result_df = find_nearest_sources(
        graph_df, numbers(spark, [(source,) for source in sources], "node")
    )
    assert collect_sorted(result_df, "node", "hops", "source") == sorted(
        (node, *best) for node, best in nearest.items()
    )


def test_find_nearest_sources_traverses_200_hops_with_bounded_plan_size(spark):
    chain_df = numbers(
        spark,
        [(link + offset, link) for link in range(200) for offset in (0, 1)],
        "node",
        "link",
    )
    result_df = find_nearest_sources(chain_df, numbers(spark, [(0,)], "node"))
    assert collect_sorted(result_df, "node", "hops", "source") == [
        (node, node, 0) for node in range(201)
    ]
    assert result_df._jdf.queryExecution().executedPlan().toString().count("Scan") == 2


def test_settings_are_restored_when_overlapping_contexts_exit_out_of_order(spark):
    conf_key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(conf_key)
    with ExitStack() as outer_stack:
        outer_stack.enter_context(settings(spark, {conf_key: "1"}))
        with settings(spark, {conf_key: "2"}):
            outer_stack.close()
            assert spark.conf.get(conf_key) == "2"
    assert spark.conf.get(conf_key) == original_value


def test_pagerank_matches_power_iteration_when_hubs_are_split(spark):
    rng = random.Random(5)
    pairs = {
        (rng.choice([0, rng.randrange(20)]), rng.choice([50, 50, 51, 52, 53, 54]))
        for _ in range(60)
    }
    edges = [
        (*pair, rng.randint(1, 4), rng.choice([0, 0, 1])) for pair in sorted(pairs)
    ]
    seeds, degrees = Counter(), Counter()
    for payer, payee, weight, seed in edges:
        seeds[payer] += seed / sum(edge[3] for edge in edges)
        degrees.update({payer: weight, payee: weight})
    scores = seeds
    for _ in range(4):
        contributions = Counter()
        for payer, payee, weight, _ in edges:
            contributions[payee] += scores[payer] * weight / degrees[payer]
            contributions[payer] += scores[payee] * weight / degrees[payee]
        scores = {
            node: 0.2 * seeds[node] + 0.8 * contributions[node] for node in degrees
        }

    edges_df = numbers(spark, edges, "payer", "payee", "weight", "seed")
    payers_df, payees_df = bipartite_pagerank(
        edges_df, "payer", "payee", iterations=4, damping=0.8, block_edges=2
    )
    assert dict(collect_sorted(payers_df.union(payees_df))) == pytest.approx(scores)
