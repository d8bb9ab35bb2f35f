"""Connected components by alternating large-star and small-star steps.

From Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
grows with the logarithm of a component's size, not with its diameter. Each step is a per-node min
aggregation and a join, so adjacency lists are never collected. All edges of a component converge
on its root, so the joins use hot key handling to mitigate the resulting skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from casario.operators.hot_keys import salted_lookup_join, with_group_aggregates
from casario.sinks.scratch import materialize


def with_component(nodes: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add a `component` column with the smallest node id in each node's connected component.

    `edges` has two node id columns. Edge direction, duplicates and self-loops are ignored.
    """
    src_col, dst_col = edges.columns
    canonical_edges = materialize(
        edges.filter(col(src_col) != col(dst_col))
        .select(
            greatest(src_col, dst_col).alias("high"),
            least(src_col, dst_col).alias("low"),
        )
        .distinct()
    )
    while not _is_star_forest(canonical_edges):
        canonical_edges = materialize(
            _small_star(materialize(_large_star(canonical_edges)))
        )
    components = canonical_edges.select(
        col("high").alias(node_col), col("low").alias("component")
    )
    return nodes.join(components, node_col, "left").withColumn(
        "component", coalesce("component", node_col)
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's `low` endpoint with that node's smallest lower neighbour, if any."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
    joined = salted_lookup_join(edges, min_neighbours, ["low"], ["high"], "left")
    return joined.select("high", coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its lower neighbours to the smallest of them."""
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return (
        with_group_aggregates(edges, ["high"], {"lowest": F.min("low")})
        .select(new_high.alias("high"), col("lowest").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has exactly one edge."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    return (
        endpoints.groupBy("node")
        .agg(((F.max("is_high") == 1) & (count("*") > 1)).alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
