"""Distributed connected components, computed without collecting the graph to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit, when

from shiftguard.operators.joins import salted_join
from shiftguard.runtime import materialize, materialize_with_stats


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has out-degree 1 and in-degree 0."""
    endpoints = edges.select("node", lit(1).alias("out")).unionByName(
        edges.select(col("root").alias("node"), lit(0).alias("out"))
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("out").alias("out"), count("*").alias("all")
    )
    return degrees.filter((col("out") > 0) & (col("all") > 1)).count() == 0


def _contract_stars(edges: DataFrame) -> DataFrame:
    """Run one large-star and one small-star step (Kiveris et al., 2014). Both preserve connectivity."""
    min_neighbors = (
        edges.groupBy("node")
        .agg(F.min("root").alias("smallest"))
        .withColumnRenamed("node", "root")
    )
    large_star = salted_join(edges, min_neighbors, ["root"], "left").select(
        "node", coalesce("smallest", "root").alias("root")
    )
    large_star = materialize(large_star)
    min_roots = large_star.groupBy("node").agg(F.min("root").alias("smallest"))
    relinked_node = when(col("root") == col("smallest"), col("node")).otherwise(
        col("root")
    )
    return (
        salted_join(large_star, min_roots, ["node"])
        .select(relinked_node.alias("node"), col("smallest").alias("root"))
        .distinct()
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` in the two-column edge list ``links`` to its ``root``, the smallest id in its component.

    Roots themselves are omitted. The number of iterations is logarithmic in the size of the largest component.
    """
    id_cols = links.columns
    edges = links.select(
        greatest(*id_cols).alias("node"), least(*id_cols).alias("root")
    )
    edges = materialize_with_stats(edges.filter(col("node") != col("root")).distinct())
    while not _is_star_forest(edges):
        edges = materialize_with_stats(_contract_stars(edges))
    return edges
