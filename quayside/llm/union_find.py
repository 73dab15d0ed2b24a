"""Distributed union-find (connected components) using only DataFrame operations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.staging import checkpoint_to_storage
from quayside.operators.joins import lookup_join


def find_roots(edges_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to ``root``, the minimum id in its connected component.

    ``edges_df`` has two id columns. In each iteration, every node with a smaller neighbour takes
    the smallest as its parent. The edge to the parent is redirected to the grandparent (path
    halving), and every other edge is redirected to the parents of its endpoints, merging their
    trees. The edge count never grows, and iteration stops once the graph is a star forest.
    """
    oriented_df = checkpoint_to_storage(_orient_edges(edges_df, *edges_df.columns))
    while not _is_star_forest(oriented_df):
        oriented_df = checkpoint_to_storage(_shortcut_edges(oriented_df))
    return oriented_df.toDF("node", "root")


def merge_components(roots_df: DataFrame, new_edges_df: DataFrame) -> DataFrame:
    """Return the updated roots after adding ``new_edges_df``, which should be cheap to read."""
    return (
        roots_df if new_edges_df.isEmpty() else find_roots(roots_df.union(new_edges_df))
    )


def with_roots(df: DataFrame, roots_df: DataFrame, salt_col: str) -> DataFrame:
    """Add the ``root`` of each row's ``node``, defaulting to the node itself."""
    joined_df = lookup_join(df, roots_df, ["node"], salt_col, like=df)
    return joined_df.withColumn("root", F.coalesce("root", "node"))


def _orient_edges(
    edges_df: DataFrame, src: Column | str, dst: Column | str
) -> DataFrame:
    oriented_df = edges_df.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    return oriented_df.filter(F.col("high") != F.col("low")).distinct()


def _shortcut_edges(edges_df: DataFrame) -> DataFrame:
    parents_df = edges_df.groupBy("high").agg(F.min("low"))
    joined_df = lookup_join(
        edges_df, parents_df.toDF("high", "above_high"), ["high"], "low", like=edges_df
    )
    joined_df = lookup_join(
        joined_df, parents_df.toDF("low", "above_low"), ["low"], "high", like=edges_df
    )
    is_parent_edge = F.col("low") == F.col("above_high")
    new_high = F.when(is_parent_edge, F.col("high")).otherwise(F.col("above_high"))
    return _orient_edges(joined_df, new_high, F.coalesce("above_low", "low"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("edges")
    )
    return degrees_df.filter((F.col("is_high") == 1) & (F.col("edges") > 1)).isEmpty()
