"""Connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never grows, and a chain of any length converges in a logarithmic number of iterations. Minimum
neighbours are computed by aggregation, so a node's neighbours are never collected into a list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.joins import lookup_join
from playmart.storage.scratch import IterationCheckpointer


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Assign each ``node`` in a two-column undirected edge list to its connected ``component``.

    A component is labelled by its smallest node, which has no row of its own in the result.
    """
    src_col, dst_col = input_edges.columns
    checkpointer = IterationCheckpointer(input_edges.sparkSession)
    edges = checkpointer.materialize(
        input_edges.filter(F.col(src_col) != F.col(dst_col))
        .select(
            F.greatest(src_col, dst_col).alias("high"),
            F.least(src_col, dst_col).alias("low"),
        )
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = checkpointer.materialize(_small_star(_large_star(edges)))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup_join(edges, min_neighbours, "low").select(
        "high", F.coalesce("smallest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        lookup_join(edges, _find_min_neighbours(edges), "high", "inner")
        .select(new_high.alias("high"), F.col("smallest").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("n")
    )
    return degrees.filter("is_high = 1 AND n > 1").isEmpty()
