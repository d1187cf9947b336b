"""Distributed connected components, computed without collecting edges to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, greatest, least, lit

from tallystar.operators.joins import lookup_join
from tallystar.sources.scratch import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each non-root `node` with its `root`, the smallest id in its connected component.

    `input_edges` has two id columns, in either order. In each iteration a node takes its smallest neighbour as its
    parent. The edge to that parent is redirected to the grandparent (pointer jumping), and every other edge is
    redirected to the parents of its endpoints. This preserves the components, never increases the edge count and
    halves the tree depth, until every node points directly to its root.
    """
    updated_edges = input_edges.toDF("near", "far").withColumn("moved", lit(True))
    while True:
        endpoint_cols = [
            greatest("near", "far").alias("node"),
            least("near", "far").alias("root"),
        ]
        distinct_edges = materialize(
            updated_edges.groupBy(*endpoint_cols).agg(bool_or("moved").alias("moved"))
        )
        edges = distinct_edges.filter("node <> root").select("node", "root")
        if distinct_edges.filter("moved").isEmpty():
            return edges

        parents = edges.groupBy("node").agg(F.min("root"))
        edges = lookup_join(
            edges, parents.toDF("node", "parent"), ["node"], spread_by="root"
        )
        edges = lookup_join(
            edges, parents.toDF("root", "above"), ["root"], "left", spread_by="node"
        )
        updated_edges = edges.selectExpr(
            "if(root = parent, node, parent) AS near",
            "coalesce(above, root) AS far",
            "root <> parent OR above IS NOT NULL AS moved",
        )
