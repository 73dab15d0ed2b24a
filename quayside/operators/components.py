"""Connected components of a graph given as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.records import explode_structs, record
from quayside.operators.joins import lookup_join
from quayside.sources.scratch import stage


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each connected ``node`` to ``root``, the minimum id in its component; roots get no row.

    ``input_edges`` has two id columns. Uses the alternating large-star and small-star algorithm of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): the iteration count is
    logarithmic in path length, and the number of edges never grows.
    """
    src, dst = input_edges.columns
    edges = stage(_orient_edges(input_edges, src, dst))
    while not _is_star_forest(edges):
        edges = stage(_small_star(stage(_large_star(edges))))
    return edges.toDF("node", "root")


def _orient_edges(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Orient edges from the ``high`` id to the ``low`` id, dropping self-loops and duplicates."""
    oriented = edges.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    return oriented.filter(F.col("high") != F.col("low")).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum id in its neighbourhood."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = lookup_join(edges, min_neighbours, ["low"], spread_by="high", like=edges)
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum id among them."""
    joined = lookup_join(
        edges, _min_neighbours(edges), ["high"], spread_by="low", like=edges
    )
    node = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return _orient_edges(joined.withColumn("node", node), "node", "lowest")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller id has degree 1."""
    endpoints = edges.select(
        explode_structs(
            [
                record(node=F.col("high"), down=True),
                record(node=F.col("low"), down=False),
            ]
        )
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("down").alias("down"), F.count("*").alias("degree")
    )
    return nodes.filter(F.col("down") & (F.col("degree") > 1)).isEmpty()
