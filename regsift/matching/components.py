"""Connected components by iterative graph contraction.

In each iteration, every node is assigned to the lowest-hash node in its neighbourhood, and edges within
the resulting clusters are dropped. Reseeding the hash each time eliminates a constant fraction of the
nodes regardless of topology, so even a long chain converges in O(log n) iterations, each on less data
than the last (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regsift.operators.grouping import explode_rows
from regsift.operators.skew import salted_join, with_group_aggregates
from regsift.workspace import materialize


def _choose_hubs(edges: DataFrame, seed: int) -> DataFrame:
    lowest = F.least(
        *[
            F.struct(
                F.xxhash64(F.lit(seed), col).alias("hash"), F.col(col).alias("hub")
            )
            for col in "ab"
        ]
    )
    endpoints = edges.select(
        lowest.alias("lowest"), explode_rows({"node": F.col("a")}, {"node": F.col("b")})
    )
    return endpoints.groupBy("node").agg(F.min("lowest")["hub"].alias("hub"))


def _contract_edges(edges: DataFrame, hubs: DataFrame, edge_count: int) -> DataFrame:
    for col in "ab":
        joined = salted_join(
            edges,
            hubs.withColumnRenamed("node", col),
            [col],
            "inner",
            row_count=edge_count,
        )
        edges = joined.withColumn(col, F.col("hub")).drop("hub")
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list ``a``, ``b`` with its ``component``, identified by a member node."""
    levels = []
    edges = materialize(edges, "edges")
    while edge_count := edges.count():
        hubs = materialize(_choose_hubs(edges, seed=len(levels)), "hubs")
        levels.append((hubs, 2 * edge_count))
        edges = materialize(_contract_edges(edges, hubs, edge_count), "edges")

    labels = edges.selectExpr("a AS node", "b AS component")
    for hubs, max_nodes in reversed(levels):
        joined = salted_join(
            hubs, labels.withColumnRenamed("node", "hub"), ["hub"], row_count=max_nodes
        )
        labels = joined.selectExpr("node", "coalesce(component, hub) AS component")
    return labels


def describe_components(
    nodes: DataFrame, edges: DataFrame, key: str = "node"
) -> DataFrame:
    """Return each node with its component's ``smallest`` node, ``node_count`` and ``total_weight``.

    ``nodes`` must have a ``weight`` column. Endpoints missing from ``nodes`` still connect other nodes
    but are not counted. Edges reference nodes by the ``key`` column, which is shuffled in every
    iteration, so prefer a compact surrogate key for large node values.
    """
    labelled = nodes.join(
        connected_components(edges).withColumnRenamed("node", key), key, "left"
    )
    labelled = materialize(
        labelled.select("node", "weight", "component"), "components", "zstd"
    )
    connected = with_group_aggregates(
        labelled.filter(F.isnotnull("component")),
        ["component"],
        smallest=F.min("node"),
        node_count=F.count("*"),
        total_weight=F.sum("weight"),
    )
    singletons = labelled.filter(F.isnull("component")).selectExpr(
        "node", "node AS smallest", "1L AS node_count", "weight AS total_weight"
    )
    return connected.select(*singletons.columns).union(singletons)
