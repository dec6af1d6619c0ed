"""Compute the connected components of an edge list using only joins.

Each iteration hooks every node to its smallest neighbour, shortcuts it to that neighbour's parent,
and redirects its other edges to the parents (Liu and Tarjan, SOSA 2019). The graph converges to a
star forest in O(log diameter) iterations. Each iteration is materialized in the shared scratch
directory, and the hub nodes of large components are salted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.operators.lookups import Lookup, join_lookups
from halfstar.sources.scratch import materialize_with_cleanup, materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots get no row.

    ``input_edges`` has the same two columns and is undirected, so results can be reused as input.
    """

    def run_until_converged() -> DataFrame:
        edges = materialize(_orient_edges(input_edges, "node", "root"))
        while True:
            parents = materialize(_find_parents(edges))
            if not parents.filter("unsettled").count():
                return parents.selectExpr("node", "parent AS root")
            edges = materialize(
                _step(edges, Lookup.of(parents.select("node", "parent"), "node"))
            )

    return materialize_with_cleanup(input_edges.sparkSession, run_until_converged)


def _orient_edges(edges: DataFrame, src: str, dst: str) -> DataFrame:
    endpoint_exprs = f"greatest({src}, {dst}) AS node", f"least({src}, {dst}) AS root"
    return edges.selectExpr(*endpoint_exprs).filter("node > root")


def _find_parents(edges: DataFrame) -> DataFrame:
    """Find each node's smallest lower-id neighbour. Nodes with other neighbours are ``unsettled``."""
    bidirectional_expr = "inline(array(struct(node, root AS other), struct(root AS node, node AS other)))"
    return (
        edges.selectExpr(bidirectional_expr)
        .groupBy("node")
        .agg(
            F.min("other").alias("parent"),
            F.expr("min(other) < max(other) AS unsettled"),
        )
        .filter("parent < node")
    )


def _step(edges: DataFrame, parents: Lookup) -> DataFrame:
    grandparents = Lookup(
        parents.table.toDF("root", "grandparent"), ("root",), parents.hint
    )
    return _orient_edges(
        join_lookups(edges, [parents, grandparents]),
        "if(root = parent, node, parent)",
        "coalesce(grandparent, root)",
    )
