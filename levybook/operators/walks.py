"""PageRank and temporal traversal of a directed graph given as a ``src``, ``dst`` edge list.

The edges are materialized once and reused. Each iteration shuffles only the per-node state, which
is periodically checkpointed to shared storage.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    when,
)

from levybook.operators.joins import SaltedSide, union_by_name
from levybook.storage.scratch import WorkingTable, materialize

EDGES_PER_PARTITION = 200_000

# PageRank iterations between checkpoints, which bounds recomputation after an executor is lost.
CHECKPOINT_INTERVAL = 5

# ID of the virtual node through which PageRank redistributes scores evenly to all nodes.
TELEPORT_NODE_ID = -1


@contextmanager
def _edge_joiner(
    edges: DataFrame, lane_rows: int
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a reusable function that joins per-node state to the materialized edges on ``src``.

    Edge lists of up to ``lane_rows`` rows are broadcast. Larger ones are partitioned once, with
    high-degree nodes salted across several tasks.
    """
    if edges.count() <= lane_rows:
        yield lambda state: state.join(broadcast(edges), "src")
        return
    with SaltedSide(edges, ["src"], edges.columns, lane_rows).pinned() as salted_edges:
        yield lambda state: salted_edges.join(state.hint("merge"))


def page_rank(
    edges: DataFrame,
    iterations: int,
    damping: float,
    lane_rows: int = EDGES_PER_PARTITION,
) -> DataFrame:
    """Return the ``in_degree``, ``out_degree`` and PageRank ``score`` of each ``node``.

    Scores start uniform. Duplicate edges add weight; degrees count distinct neighbours. Teleport
    mass and the scores of dangling nodes go to a virtual node that is shared evenly by all nodes.
    Each iteration is therefore one join and one sum, with no global aggregate.
    """
    state_table = WorkingTable()
    with WorkingTable() as edge_table:
        weights = edge_table.store(
            edges.groupBy("src", "dst").agg(F.count("*").alias("weight"))
        )
        nodes = _compute_node_stats(weights)
        num_nodes = max(nodes.count(), 1)
        transitions = _compute_transition_weights(weights, nodes, damping)
        teleports = transitions.groupBy(lit(TELEPORT_NODE_ID).alias("src"), "dst").agg(
            F.sum("share") / num_nodes
        )
        ranks = edges.sparkSession.range(
            TELEPORT_NODE_ID, TELEPORT_NODE_ID + 1, 1, 1
        ).selectExpr("id AS src", "1D AS held")
        with _edge_joiner(
            edge_table.store(transitions.union(teleports)), lane_rows
        ) as join_edges:
            for iteration in range(1, iterations + 1):
                contributions = join_edges(ranks).groupBy(col("dst").alias("src"))
                ranks = contributions.agg(expr("sum(share * held) AS held"))
                if iteration % CHECKPOINT_INTERVAL == 0 or iteration == iterations:
                    ranks = state_table.store(ranks)
    teleport_mass = ranks.where(col("src") == TELEPORT_NODE_ID).select("held").scalar()
    score = coalesce("held", lit(0.0)) + teleport_mass / num_nodes
    return nodes.join(
        ranks.withColumnRenamed("src", "number"), "number", "left"
    ).select("node", "in_degree", "out_degree", score.alias("score"))


def _compute_node_stats(weights: DataFrame) -> DataFrame:
    """Compute each node's degrees, outgoing weight and an ID (``number``) for cheaper joins."""
    endpoints = weights.selectExpr("stack(2, src, weight, dst, NULL) AS (node, sent)")
    nodes = endpoints.groupBy("node").agg(
        expr("count_if(sent IS NULL) AS in_degree"),
        expr("count(sent) AS out_degree"),
        expr("sum(sent) AS out_weight"),
    )
    return materialize(nodes.withColumn("number", monotonically_increasing_id()))


def _compute_transition_weights(
    weights: DataFrame, nodes: DataFrame, damping: float
) -> DataFrame:
    """Compute transition probabilities (``share``) to neighbours and the teleport node, by ID."""
    edge_transitions = (
        weights.join(
            nodes.selectExpr("node AS src", "number AS sender", "out_weight"), "src"
        )
        .join(nodes.selectExpr("node AS dst", "number AS receiver"), "dst")
        .select("sender", "receiver", damping * col("weight") / col("out_weight"))
    )
    teleport_prob = when(col("out_degree") > 0, 1.0 - damping).otherwise(1.0)
    return edge_transitions.union(
        nodes.select("number", lit(TELEPORT_NODE_ID), teleport_prob)
    ).toDF("src", "dst", "share")


def find_earliest_arrivals(
    sources: DataFrame, edges: DataFrame, lane_rows: int = EDGES_PER_PARTITION
) -> DataFrame:
    """Return the minimum ``hops`` and earliest ``arrival`` per ``node`` over time-respecting paths.

    ``sources`` has ``node`` and ``arrival`` columns. A path may follow an edge only if its ``time``
    is strictly after the arrival at the edge's source. After n iterations, each node holds its
    earliest arrival within n hops. Only nodes whose arrival just improved form the next frontier.
    """
    state_table = WorkingTable()
    seeds = sources.groupBy(col("node").alias("src")).agg(
        F.min("arrival").alias("arrival")
    )
    visited = state_table.store(
        seeds.selectExpr("src", "0 AS hops", "arrival", "true AS improved")
    )
    with WorkingTable() as edge_table:
        timed_edges = edge_table.store(
            edges.select("src", "dst", "time").where("time IS NOT NULL")
        )
        with _edge_joiner(timed_edges, lane_rows) as join_edges:
            hop_counter = count(1)
            while not (frontier := visited.where("improved")).isEmpty():
                traversed = join_edges(frontier.select("src", "arrival")).where(
                    "time > arrival"
                )
                visited = state_table.store(
                    _update_arrivals(visited, traversed, next(hop_counter))
                )
    return visited.selectExpr("src AS node", "hops", "arrival")


def _update_arrivals(visited: DataFrame, traversed: DataFrame, hop: int) -> DataFrame:
    """Update each node's hop count and earliest arrival from the edges ``traversed`` in a hop."""
    new_arrivals = traversed.selectExpr("dst AS src", f"{hop} AS hops", "time")
    return (
        union_by_name(
            visited.selectExpr("src", "hops", "arrival AS known"), new_arrivals
        )
        .groupBy("src")
        .agg(*(F.min(name).alias(name) for name in ("hops", "known", "time")))
        .selectExpr(
            "src",
            "hops",
            "least(known, time) AS arrival",
            "NOT arrival <=> known AS improved",
        )
    )
