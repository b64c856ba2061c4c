"""Tests comparing graph operators with brute force on hubs, long chains and duplicate edges."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from levybook.operators.components import connected_components, strong_components
from levybook.operators.walks import find_earliest_arrivals, page_rank
from levybook.storage.scratch import WorkingTable
from tests.support.compare import collect_by_key, collect_sorted


@pytest.fixture(autouse=True)
def losing_executors(spark, monkeypatch):
    """Simulate executor loss by dropping all shuffle output and cached blocks between iterations."""
    spark_env = spark._jsc.sc().env()
    original_store = WorkingTable.store

    def store_after_executor_loss(table, df):
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in spark._jsc.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        return original_store(table, df)

    monkeypatch.setattr(WorkingTable, "store", store_after_executor_loss)


def random_edges(num_nodes, num_edges):
    rng = random.Random(num_nodes)
    return [
        (rng.randrange(num_nodes), rng.randrange(num_nodes)) for _ in range(num_edges)
    ]


def shuffled_chain(min_node, length):
    return list(
        pairwise(
            random.Random(min_node).sample(range(min_node, min_node + length), length)
        )
    )


def compute_reachability(edges):
    """Map each node to the set of nodes reachable from it, including itself."""
    successors = defaultdict(set)
    for src, dst in edges:
        successors[src].add(dst)
    reachable = {}
    for start in {node for edge in edges for node in edge}:
        reachable[start] = frontier = {start}
        while (
            frontier := {dst for src in frontier for dst in successors[src]}
            - reachable[start]
        ):
            reachable[start] = reachable[start] | frontier
    return reachable


def test_connected_components(spark):
    hub_edges = [(2000, spoke) for spoke in range(1900, 2100)]
    edges = [*random_edges(120, 90), *shuffled_chain(1000, 300), *hub_edges, *hub_edges]
    reachable = compute_reachability([*edges, *((dst, src) for src, dst in edges)])
    expected = sorted(
        (node, min(component))
        for node, component in reachable.items()
        if min(component) < node
    )
    assert (
        collect_sorted(
            connected_components(spark.createDataFrame(edges, ["src", "dst"]))
        )
        == expected
    )


def test_strong_components(spark):
    chain = shuffled_chain(1000, 400)
    cycle = [*chain, (chain[-1][1], chain[0][0])]
    edges = [
        *random_edges(40, 60),
        *cycle,
        *cycle,
        (1000, 0),
        (7, 500),
        (500, 501),
        (501, 500),
    ]
    reachable = compute_reachability(edges)
    components = {
        node: [other for other in reachable[node] if node in reachable[other]]
        for node in reachable
    }
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if len(component) > 1
    )
    assert (
        collect_sorted(strong_components(spark.createDataFrame(edges, ["src", "dst"])))
        == expected
    )


@pytest.mark.parametrize("lane_rows", [8, 1000])
def test_page_rank(spark, lane_rows):
    edges = [*random_edges(30, 70), *[(0, spoke) for spoke in range(20, 50)] * 2]
    nodes = {node for edge in edges for node in edge}
    out_edge_counts = Counter(src for src, _ in edges)
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(7):
        dangling_mass = sum(scores[node] for node in nodes if not out_edge_counts[node])
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for src, dst in edges:
            contributions[dst] += scores[src] / out_edge_counts[src]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }

    ranks_df = page_rank(
        spark.createDataFrame(edges, ["src", "dst"]), 7, 0.85, lane_rows
    )
    result = collect_by_key(ranks_df, "node")
    assert {node: row.score for node, row in result.items()} == pytest.approx(
        scores, rel=1e-12
    )
    for node, row in result.items():
        assert row.in_degree == len({src for src, dst in edges if dst == node})
        assert row.out_degree == len({dst for src, dst in edges if src == node})


@pytest.mark.parametrize("lane_rows", [4, 1000])
def test_earliest_arrivals(spark, lane_rows):
    rng = random.Random(3)
    edges = [(src, dst, rng.randrange(12)) for src, dst in random_edges(40, 140)]
    early_multi_hop_path = [(100 + step, 101 + step, step + 1) for step in range(12)]
    edges += [*early_multi_hop_path, (100, 112, 50), (112, 113, 13), (113, 114, 13)]
    sources = [(0, 2), (0, 5), (1, 0), (100, 0), (999, 4)]
    paths = frontier = {(node, 0, arrival) for node, arrival in sources}
    while frontier:
        frontier = {
            (dst, hops + 1, time)
            for node, hops, arrival in frontier
            for src, dst, time in edges
            if src == node and time > arrival
        }
        paths = paths | frontier
    expected = [
        tuple(map(min, zip(*(path for path in paths if path[0] == node))))
        for node in sorted({path[0] for path in paths})
    ]

    arrivals_df = find_earliest_arrivals(
        spark.createDataFrame(sources, ["node", "arrival"]),
        spark.createDataFrame([*edges, (0, 555, None)], ["src", "dst", "time"]),
        lane_rows,
    )
    assert collect_sorted(arrivals_df) == expected
    assert {(112, 1, 12), (113, 13, 13)} <= set(expected)
