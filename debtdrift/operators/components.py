"""Distributed connected components for graphs of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debtdrift.operators.lookup import Lookup
from debtdrift.sources.scratch import materialize_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the component of each ``node`` connected to another node by an edge ``(a, b)``.

    ``component`` is the smallest node ID in the component, and ``members`` is its node count.
    """
    node_roots = _contract_graph(_deduplicate_edges(edges))
    components = node_roots.groupBy("root").agg(
        F.expr("min(node) as component"), F.expr("count(*) as members")
    )
    labelled = Lookup(materialize_parquet(components), "root").join(
        node_roots, "inner", row_id="node"
    )
    return labelled.drop("root")


def _contract_graph(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to a ``root`` shared by all nodes in its connected component.

    Each iteration merges every node into its minimum neighbour and relabels the edges. The first
    iteration compares node IDs, which resolves any star centred on its smallest node. Later ones
    compare a reseeded hash. That shrinks any graph, even a long chain, by an expected constant
    factor, so the iteration count is logarithmic and each iteration is cheaper than the last
    (Boegeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    min_neighbours = _find_min_neighbours(edges, "other")
    node_roots = min_neighbours.rows.withColumnRenamed("leader", "root")
    seed = 0
    while not (edges := _relabel_edges(min_neighbours, edges)).isEmpty():
        seed += 1
        min_neighbours = _find_min_neighbours(edges, f"xxhash64(other, {seed})")
        node_roots = _relabel_nodes(min_neighbours, node_roots, "root", row_id="node")
    return materialize_parquet(node_roots) if seed else node_roots


def _find_min_neighbours(edges: DataFrame, order_expr: str) -> Lookup:
    neighbours = edges.selectExpr("stack(4, a, b, b, a, a, a, b, b) as (node, other)")
    min_neighbour = F.expr(f"min_by(other, {order_expr}) as leader")
    return Lookup(
        materialize_parquet(neighbours.groupBy("node").agg(min_neighbour)), "node"
    )


def _relabel_edges(node_mapping: Lookup, edges: DataFrame) -> DataFrame:
    a_relabelled = _relabel_nodes(node_mapping, edges, "a", row_id="b")
    return _deduplicate_edges(
        _relabel_nodes(node_mapping, a_relabelled, "b", row_id="a")
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Return distinct undirected edges, excluding self-loops.

    Materialized as Parquet because a checkpoint would propagate a size estimate that is cubed on
    each iteration.
    """
    undirected = edges.where("a != b").selectExpr(
        "least(a, b) as a", "greatest(a, b) as b"
    )
    return materialize_parquet(undirected.distinct())


def _relabel_nodes(
    node_mapping: Lookup, df: DataFrame, column: str, row_id: str
) -> DataFrame:
    joined = node_mapping.join(df, "left", on=column, row_id=row_id)
    return joined.withColumn(column, F.coalesce("leader", column)).drop("leader")
