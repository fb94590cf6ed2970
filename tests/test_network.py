"""Test network traversal against a Python reference on graphs with long chains, cycles and poor tile locality."""

import random
from collections import Counter

import pytest

from riverflow.operators import network
from tests.support import assert_close, make_df, collect_sorted_rows

SCHEMA = "node long, target long, ending string, tile_x long, tile_y long, weight double, hops int"


def make_network_with_cycles(seed: int) -> dict[int, int | None]:
    """Build a node-to-downstream map with a long chain, a hub, cycles of several lengths and random tributaries."""
    rng = random.Random(seed)
    ids = iter(rng.sample(range(-(2**60), 2**60), 400))
    downstream = {}
    for length, is_cycle in (
        (90, False),
        (1, False),
        (1, True),
        (2, True),
        (3, True),
        (16, True),
        (21, True),
    ):
        chain = [next(ids) for _ in range(length)]
        downstream |= zip(chain, [*chain[1:], chain[0] if is_cycle else None])
    hub = rng.choice(list(downstream))
    for node in ids:
        downstream[node] = hub if rng.random() < 0.4 else rng.choice(list(downstream))
    return downstream


def trace_downstream_path(downstream: dict[int, int | None], node: int) -> list[int]:
    path = [node]
    while downstream[path[-1]] is not None and downstream[path[-1]] not in path:
        path.append(downstream[path[-1]])
    return path


def weight_of(node: int) -> float:
    return float(node % 17)


def make_links_df(spark, downstream):
    rows = [
        (
            node,
            node if target is None else target,
            "sea" if target is None else None,
            node % 5,
            0,
            weight_of(node),
            2,
        )
        for node, target in sorted(downstream.items())
    ]
    return make_df(spark, SCHEMA, rows)


BLOCK_SIZES = pytest.mark.parametrize("block_rows", [network.BLOCK_ROWS, 150, 1])


@BLOCK_SIZES
def test_trace_paths_matches_reference_traversal(spark, block_rows):
    downstream = make_network_with_cycles(block_rows)
    expected = []
    for node in sorted(downstream):
        path = trace_downstream_path(downstream, node)
        if (cycle_start := downstream[path[-1]]) is None:
            expected.append(
                (node, path[-1], "sea", len(path) - 1, sum(map(weight_of, path)))
            )
        else:
            expected.append(
                (node, min(path[path.index(cycle_start) :]), network.LOOP, None, None)
            )
    assert (
        collect_sorted_rows(
            network.trace_paths(
                make_links_df(spark, downstream), ["weight"], block_rows
            )
        )
        == expected
    )


@BLOCK_SIZES
def test_each_downstream_node_is_listed_once_with_its_distance(spark, block_rows):
    downstream = make_network_with_cycles(block_rows)
    expected = [
        (node, path_node, 2 * i)
        for node in downstream
        for i, path_node in enumerate(trace_downstream_path(downstream, node))
    ]
    assert collect_sorted_rows(
        network.downstream_nodes(make_links_df(spark, downstream), block_rows)
    ) == sorted(expected)


@BLOCK_SIZES
def test_accumulation_counts_each_upstream_node_once(spark, block_rows):
    downstream = make_network_with_cycles(block_rows)
    expected = Counter()
    for node in downstream:
        for path_node in trace_downstream_path(downstream, node):
            expected[path_node] += weight_of(node)
    links_df = make_links_df(spark, downstream).selectExpr("*", "node AS highest")
    totals_df = network.accumulate(
        links_df, ["weight"], block_rows, greatest=["highest"]
    )
    max_upstream_id = {
        path_node: node
        for node in sorted(downstream)
        for path_node in trace_downstream_path(downstream, node)
    }
    assert_close(
        collect_sorted_rows(totals_df),
        sorted(
            (node, total, max_upstream_id[node]) for node, total in expected.items()
        ),
    )


def test_trace_paths_has_no_depth_limit(spark):
    n = 30_000
    links_df = spark.range(n).selectExpr(
        "id AS node",
        "greatest(id - 1, 0) AS target",
        "if(id = 0, 'sea', NULL) AS ending",
        "id div 1000 AS tile_x",
        "0L AS tile_y",
    )
    assert collect_sorted_rows(
        network.trace_paths(links_df, block_rows=4_000), "node", "hops"
    ) == [(i, i) for i in range(n)]


def test_empty_network_returns_no_rows(spark):
    links_df = make_links_df(spark, {})
    assert network.trace_paths(links_df).isEmpty()
    assert network.downstream_nodes(links_df).isEmpty()
    assert network.accumulate(links_df, ["weight"]).isEmpty()
