"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The algorithm converges in
about log n iterations even for long chains and never increases the edge count. Each step is a min aggregation
and a lookup join, so the neighbors of a high-degree node are never collected in one task.
"""

from __future__ import annotations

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

from tillhouse.operators.joins import lookup_join
from tillhouse.session import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column undirected edge list to ``root``, the smallest node in its component.

    Roots and isolated nodes have no output row.
    """
    endpoint_columns = edge_list.columns
    edges = edge_list.select(
        greatest(*endpoint_columns).alias("node"),
        least(*endpoint_columns).alias("root"),
    )
    edges = materialize(edges.filter(col("node") != col("root")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to its smallest neighbor. Edges always point to the smaller node."""
    min_neighbors = (
        edges.groupBy("node")
        .agg(F.min("root").alias("smallest"))
        .toDF("root", "smallest")
    )
    joined = lookup_join(edges, min_neighbors, ["root"], "left")
    return joined.select("node", coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    min_neighbors = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    source_node = when(col("root") == col("smallest"), col("node")).otherwise(
        col("root")
    )
    return (
        lookup_join(edges, min_neighbors, ["node"])
        .select(source_node, "smallest")
        .toDF("node", "root")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), count("*").alias("degree")
    )
    return degrees.filter((col("side") == 0) & (col("degree") > 1)).isEmpty()
