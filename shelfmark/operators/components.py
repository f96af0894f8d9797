"""Connected components using the large-star/small-star algorithm of Kiveris et al. (SoCC 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.operators.joins import skew_safe_join
from shelfmark.storage.scratch import Scratch


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. No row is returned for the roots.

    ``input_edges`` has two columns of the same orderable type. Each iteration shortens paths by a constant factor,
    and neighbours are only aggregated to their minimum, so the algorithm scales to long paths and high-degree nodes.
    """
    scratch = Scratch(input_edges.sparkSession, "components")
    edges = scratch.table(_orient_edges(input_edges))
    while not _has_converged(edges):
        edges = scratch.replace(edges, _small_star(_large_star(edges)))
    return edges.toDF("node", "root")


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Orient each edge from the larger node to the smaller, dropping self-loops and duplicates."""
    oriented_edges = edges.select(
        F.greatest(*edges.columns).alias("high"), F.least(*edges.columns).alias("low")
    )
    return oriented_edges.filter(F.col("high") != F.col("low")).distinct()


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    return skew_safe_join(edges, min_neighbours, ["low"], "left").select(
        "high", F.coalesce("smallest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return _orient_edges(
        skew_safe_join(edges, _find_min_neighbours(edges), ["high"]).select(
            source_node.alias("moved"), "smallest"
        )
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("edges")
    )
    return degrees.filter((F.col("is_high") == 1) & (F.col("edges") > 1)).isEmpty()
