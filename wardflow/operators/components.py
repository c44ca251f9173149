"""Connected components of an undirected graph.

Implements the alternating large-star and small-star contraction of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). The iteration count is logarithmic in the length of the
longest path, and no task ever holds a whole component or all neighbours of a node.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least

from wardflow.operators.joins import lookup_join
from wardflow.sources.workspace import materialize


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each `node` to its component's smallest node, the `root`. Roots themselves are omitted.

    `edges` is read several times and should be materialized.
    """
    graph = edges.select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    while not _is_all_stars(graph):
        graph = materialize(_small_star(materialize(_large_star(graph))))
    return graph


def _min_neighbours(graph: DataFrame, key: str) -> DataFrame:
    return graph.groupBy("node").agg(F.min("root")).toDF(key, "least")


def _large_star(graph: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of that node and its neighbours."""
    joined = lookup_join(graph, _min_neighbours(graph, "root"), ["root"], "left")
    return joined.selectExpr("node", "coalesce(least, root) AS root")


def _small_star(graph: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the minimum among them."""
    return (
        lookup_join(graph, _min_neighbours(graph, "node"), ["node"])
        .selectExpr("explode(array(node, root)) AS node", "least AS root")
        .filter("node <> root")
        .distinct()
    )


def _is_all_stars(graph: DataFrame) -> bool:
    """Check for convergence: every node with an outgoing edge has degree one."""
    endpoints = graph.selectExpr("stack(2, node, true, root, false) AS (end, points)")
    node_flags = endpoints.groupBy("end").agg(
        expr("bool_or(points) AND count(*) > 1 AS tangled")
    )
    return node_flags.filter("tangled").isEmpty()
