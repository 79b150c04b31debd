"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of iterations is logarithmic in the length of the longest path, and the edge count never
increases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, when

from tillstar.functions.columns import explode_records
from tillstar.operators.groups import with_group_aggregates
from tillstar.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every non-root node of each connected component.

    ``edges`` has two columns of node ids. ``root`` is the minimum node id in the component; roots
    have no row of their own.
    """
    directed_edges = edges.select(
        greatest(*edges.columns).alias("node"), least(*edges.columns).alias("root")
    )
    directed_edges = materialize(
        directed_edges.filter(col("node") != col("root")).distinct()
    )
    while not _is_star_forest(directed_edges):
        directed_edges = materialize(_small_star(_large_star(directed_edges)))
    return directed_edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    node, root = col("node"), col("root")
    return edges.select(
        explode_records([{"hub": node, "other": root}, {"hub": root, "other": node}])
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    neighbours = with_group_aggregates(
        _symmetrize_edges(edges), ["hub"], ["other"], lowest=(F.min, "other")
    )
    return neighbours.filter(col("other") > col("hub")).select(
        col("other").alias("node"), least("hub", "lowest").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    neighbours = with_group_aggregates(
        edges, ["node"], ["root"], lowest=(F.min, "root")
    )
    source_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return neighbours.select(
        source_node.alias("node"), col("lowest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    return (
        _symmetrize_edges(edges)
        .groupBy("hub")
        .agg(F.min("other").alias("lowest"), count("*").alias("neighbours"))
        .filter((col("lowest") < col("hub")) & (col("neighbours") > 1))
        .isEmpty()
    )
