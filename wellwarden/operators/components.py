"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
increases, and the number of iterations is logarithmic rather than linear in the path length. High-degree nodes are
salted in every join, so no task receives a whole component.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    posexplode,
    when,
)

from wellwarden.operators.hot_keys import salted_join, compute_salt_counts
from wellwarden.session import get_shuffle_partitions
from wellwarden.sources.scratch import DoubleBuffer


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the minimum node in its component. Edges must have ``low`` < ``high``."""
    buffer = DoubleBuffer(edges.sparkSession)
    edges = buffer.write(edges.select("low", "high").distinct())
    while (salt_counts := _hot_nodes_unless_converged(edges)) is not None:
        edges = buffer.write(_small_star(_large_star(edges, salt_counts), salt_counts))
    return edges.select(
        explode(array("low", "high")).alias("node"), col("low").alias("root")
    ).distinct()


def _min_neighbours(edges: DataFrame, name: str) -> DataFrame:
    return (
        edges.groupBy("high")
        .agg(F.min("low").alias("lowest"))
        .withColumnRenamed("high", name)
    )


def _large_star(edges: DataFrame, salt_counts: Mapping[object, int]) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = salted_join(
        edges,
        _min_neighbours(edges, "low"),
        "low",
        "left",
        salt_counts,
        split_by="high",
    )
    return joined_df.select(coalesce("lowest", "low").alias("low"), "high").distinct()


def _small_star(edges: DataFrame, salt_counts: Mapping[object, int]) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the minimum among them."""
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    joined_df = salted_join(
        edges,
        _min_neighbours(edges, "high"),
        "high",
        "inner",
        salt_counts,
        split_by="low",
    )
    return joined_df.select(
        col("lowest").alias("low"), new_high.alias("high")
    ).distinct()


def _hot_nodes_unless_converged(edges: DataFrame) -> dict[object, int] | None:
    """Return salt counts for the next iteration, or None once every node with a smaller neighbour has degree 1."""
    spark = edges.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    edge_count = edges.count()
    endpoints = edges.select(posexplode(array("low", "high")).alias("hangs", "node"))
    degree = count("*")
    nodes = endpoints.groupBy("node").agg(
        degree.alias("edges"),
        ((F.max("hangs") == 1) & (degree > 1)).alias("unfinished"),
    )
    # There are fewer than 2 * num_partitions hot nodes, so the limit leaves room for an unconverged node if one exists.
    candidates = nodes.filter(
        col("unfinished") | (col("edges") * num_partitions > edge_count)
    )
    top_nodes = candidates.orderBy(desc("edges")).limit(2 * num_partitions).collect()
    if not any(row.unfinished for row in top_nodes):
        return None
    return compute_salt_counts(
        spark, [(row.node, row.edges) for row in top_nodes], edge_count
    )
