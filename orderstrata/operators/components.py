"""Connected components of a graph given as an edge list.

Implements the alternating large-star and small-star algorithm of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). It converges in few iterations even for long chains,
never increases the edge count, and never collects a node's neighbours in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from orderstrata.operators.lookup import join_lookup
from orderstrata.sources.workspace import materialise


def component_roots(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node id in its component. Roots are omitted.

    Args:
        edge_list: Two columns of node ids. Direction, duplicates and self-loops are ignored.
    """
    node_cols = edge_list.columns
    edges = edge_list.select(
        greatest(*node_cols).alias("high"), least(*node_cols).alias("low")
    )
    edges = materialise(edges.filter(col("high") != col("low")).distinct(), "links")
    while not _is_star_forest(edges):
        edges = materialise(_small_star(_large_star(edges)), "links")
    return edges.select(col("high").alias("node"), col("low").alias("root"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(col("high").alias("low")).agg(
        F.min("low").alias("least")
    )
    # The join key is skewed: a large component's root is the low endpoint of most of its edges.
    joined = join_lookup(edges, min_neighbours, ["low"], "left")
    return joined.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return (
        join_lookup(edges, min_neighbours, ["high"])
        .select(new_high.alias("high"), col("least").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    return (
        edges.unpivot([], ["high", "low"], "end", "node")
        .groupBy("node")
        .agg(count("*").alias("degree"), bool_or(col("end") == "high").alias("is_leaf"))
        .filter(col("is_leaf") & (col("degree") > 1))
        .isEmpty()
    )
