"""Connected and strongly connected components of a ``src``, ``dst`` edge list.

Both algorithms iterate until convergence, regardless of path length. Each iteration runs a few
joins and aggregations and checkpoints the result to shared storage. No iteration collects a whole
component or a node's adjacency list in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    xxhash64,
)

from levybook.operators.joins import build_lookup_table
from levybook.storage.scratch import WorkingTable, materialize

# Number of label propagation steps before each checkpoint and convergence check.
STEPS_PER_PASS = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, the smallest connected node, ignoring direction.

    The smallest node of each component is omitted. Large-star and small-star steps alternate until
    each component is a star (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).
    Long paths halve in each iteration, and the edge count never increases.
    """
    working_table = WorkingTable()
    oriented_edges = edges.where("src != dst").selectExpr(
        "greatest(src, dst) AS node", "least(src, dst) AS parent"
    )
    parent_edges = working_table.store(oriented_edges.distinct())
    while not _is_star_forest(parent_edges):
        parent_edges = working_table.store(_small_star(_large_star(parent_edges)))
    return parent_edges.withColumnRenamed("parent", "component")


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return build_lookup_table(edges, ["node"], F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's smallest parent, if there is one."""
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    joined = edges.join(grandparents, "parent", "left")
    return joined.selectExpr("node", "coalesce(least, parent) AS parent")


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and its other parents to its smallest parent."""
    joined = edges.join(_get_min_parents(edges), "node")
    rewired = joined.selectExpr(
        "if(parent = least, node, parent) AS node", "least AS parent"
    )
    return rewired.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, has_parent)"
    )
    violates_star = expr("bool_or(has_parent) AND count(*) > 1 AS tangled")
    return endpoints.groupBy("node").agg(violates_star).where("tangled").isEmpty()


def strong_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for strongly connected components of two or more nodes.

    A component is identified by its smallest node. Each node gets a hashed ID and is labelled with
    the minimum ID upstream and downstream of it. If the two labels match, they identify its
    component. Nodes in one component always share a label pair, so edges between different pairs
    are dropped and the process repeats on the remaining graph.
    """
    with WorkingTable() as edge_table, WorkingTable() as label_table:
        edges = edge_table.store(
            edges.where("src != dst").select("src", "dst").distinct()
        )
        # Hashing a single 64-bit integer is a permutation, so the IDs are pseudorandom but unique.
        hashed_id = xxhash64(monotonically_increasing_id())
        node_ids = materialize(_find_inner_nodes(edges).withColumn("number", hashed_id))
        remaining_edges = edge_table.store(
            edges.join(
                node_ids.selectExpr("node AS src", "number AS src_number"), "src"
            )
            .join(node_ids.selectExpr("node AS dst", "number AS dst_number"), "dst")
            .selectExpr("src_number AS src", "dst_number AS dst")
        )
        resolved = node_ids.selectExpr("number", "number AS label").limit(0)
        while not _find_inner_nodes(remaining_edges).isEmpty():
            labels = _propagate_min_labels(remaining_edges, label_table)
            newly_resolved = labels.where("upstream = downstream").select(
                "src", "upstream"
            )
            resolved = resolved.union(materialize(newly_resolved))
            unresolved = labels.where("upstream != downstream")
            remaining_edges = edge_table.store(
                remaining_edges.join(unresolved, "src")
                .join(
                    unresolved.withColumnRenamed("src", "dst"),
                    ["dst", "upstream", "downstream"],
                )
                .select("src", "dst")
            )
    members = resolved.join(node_ids, "number")
    components = build_lookup_table(
        members, ["label"], F.min("node").alias("component"), count("*").alias("size")
    )
    return members.join(components.where("size > 1"), "label").select(
        "node", "component"
    )


def _find_inner_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes with both incoming and outgoing edges; only these can be part of a cycle."""
    endpoints = edges.selectExpr("stack(2, src, true, dst, false) AS (node, outgoing)")
    directions = endpoints.groupBy("node").agg(
        expr("min(outgoing) != max(outgoing) AS both")
    )
    return directions.where("both").select("node")


def _propagate_min_labels(edges: DataFrame, label_table: WorkingTable) -> DataFrame:
    """Return the minimum upstream and downstream node of each ``src``, including itself.

    A node receives labels from itself, its neighbours, the node its label refers to and its
    ``distant`` pointer, which then advances to that node's own pointer (pointer jumping). The
    distance covered multiplies in each iteration, so the number of iterations is logarithmic in
    the path length.
    """
    neighbours = edges.selectExpr(
        "stack(2, src, dst, true, dst, src, false) AS (src, dst, forward)",
        "false AS leap",
    )
    endpoints = neighbours.selectExpr(
        "stack(2, dst, src, src, NULL) AS (src, previous)", "forward"
    )
    labels = label_table.store(
        endpoints.groupBy("src", "forward")
        .agg(expr("coalesce(min(previous), src) AS distant"))
        .withColumn("label", col("src"))
    )
    while True:
        shortcuts = labels.selectExpr(
            "stack(3, src, false, label, false, distant, true) AS (src, leap)",
            "src AS dst",
            "forward",
        )
        propagation_edges = neighbours.unionByName(shortcuts)
        for _ in range(STEPS_PER_PASS):
            messages = propagation_edges.join(labels, ["src", "forward"]).selectExpr(
                "dst AS src", "forward", "label", "distant", "leap", "src = dst AS own"
            )
            labels = build_lookup_table(
                messages,
                ["src", "forward"],
                expr("min(label) AS label"),
                expr("min(distant) FILTER (WHERE leap) AS distant"),
                expr("min(label) < min(label) FILTER (WHERE own) AS changed"),
            )
        labels = label_table.store(labels)
        if labels.where("changed").isEmpty():
            return build_lookup_table(
                labels,
                ["src"],
                expr("min(label) FILTER (WHERE forward) AS upstream"),
                expr("min(label) FILTER (WHERE NOT forward) AS downstream"),
            )
