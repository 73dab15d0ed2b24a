"""Candidate pair generation for finding connected bucket members without an all-pairs comparison.

Members are rows of ``bucket``, ``node`` and ``rank``. Each member is first compared only with its
bucket's hub, which connects most of a near-duplicate cluster in linear time. A second pass compares
only the pairs in a bucket that are still in different components. The resulting components match
those of an all-pairs comparison within each bucket, and buckets are never truncated.

``may_match`` is a cheap prefilter on two members' ``facts`` structs, with no false negatives. It is
evaluated inside the join, so rejected pairs are never materialized.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.staging import is_broadcastable, checkpoint_to_storage
from quayside.llm.union_find import with_roots
from quayside.operators.joins import lookup_join

PairPredicate = Callable[[Column, Column], Column]
TILE_MEMBERS = 1_024


def generate_hub_pairs(
    members: DataFrame, may_match: PairPredicate | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return distinct pairs of ``node`` and ``other``, its bucket's hub (minimum-rank member).

    Also returns the non-hub members that still have pairs left to compare.
    """
    hub = F.min(F.struct("rank", "node", *(["facts"] if may_match else []))).alias(
        "hub"
    )
    hubs = members.groupBy("bucket").agg(hub, F.count("*").alias("members"))
    hubs = hubs.filter(F.col("members") > 1)
    joined = lookup_join(members, hubs, ["bucket"], "node", "inner", like=members)
    joined = checkpoint_to_storage(joined.filter(F.col("node") != F.col("hub.node")))
    candidates = (
        joined.filter(may_match(F.col("facts"), F.col("hub.facts")))
        if may_match
        else joined
    )
    pairs = checkpoint_to_storage(
        candidates.select("node", F.col("hub.node").alias("other")).distinct()
    )
    return pairs, joined.filter(F.col("members") > 2).drop("hub", "members")


def find_unresolved_members(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the members of multi-component buckets, for ``generate_cross_component_pairs``.

    The ``outsider`` column flags members outside their bucket's largest component.
    """
    rooted = checkpoint_to_storage(with_roots(members, roots, "bucket"))
    component_size = F.col("count")
    unresolved_buckets = (
        rooted.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct(component_size, "root"))["root"].alias("main_root"),
            F.sum(component_size).alias("members"),
            (F.sum(component_size) - F.max(component_size)).alias("outsiders"),
        )
        .filter(F.col("outsiders") > 0)
    )
    joined = lookup_join(
        rooted, unresolved_buckets, ["bucket"], "node", "inner", like=rooted
    )
    flagged = joined.withColumn("outsider", F.col("root") != F.col("main_root"))
    return checkpoint_to_storage(flagged.drop("main_root", "rank"))


def generate_cross_component_pairs(
    members: DataFrame, may_match: PairPredicate, tile_members: int = TILE_MEMBERS
) -> DataFrame:
    """Return distinct pairs of members that share a bucket but belong to different components.

    ``members`` is the output of ``find_unresolved_members``. A bucket's outsiders are joined to
    its members in tiles of bounded size, which spreads a skewed bucket across tasks.
    """
    fact_cols = members.select("facts.*").columns
    # Flatten the struct, because the join reads its fields for every pair in a tile.
    flattened = members.select("*", "facts.*")

    def assign_tiles(
        df: DataFrame, size_col: str, other_size_col: str, prefix: str
    ) -> DataFrame:
        n_tiles, n_other_tiles = (
            F.ceil(F.col(c) / tile_members) for c in (size_col, other_size_col)
        )
        return df.select(
            "bucket",
            F.pmod(F.xxhash64("node"), n_tiles).alias(f"tile_of_{size_col}"),
            F.explode(F.sequence(F.lit(0), n_other_tiles - 1)).alias(
                f"tile_of_{other_size_col}"
            ),
            *[
                F.col(c).alias(f"{prefix}_{c}")
                for c in ("node", "root", "outsider", *fact_cols)
            ],
        )

    def facts_struct(prefix: str) -> Column:
        return F.struct(*[F.col(f"{prefix}_{c}").alias(c) for c in fact_cols])

    outsiders = assign_tiles(
        flattened.filter("outsider"), "outsiders", "members", "one"
    )
    all_members = assign_tiles(flattened, "members", "outsiders", "two")
    node_cols = F.col("one_node"), F.col("two_node")
    pairs = outsiders.join(
        all_members, ["bucket", "tile_of_outsiders", "tile_of_members"]
    ).filter(
        (F.col("one_root") != F.col("two_root"))
        & (~F.col("two_outsider") | (node_cols[0] < node_cols[1]))
        & may_match(facts_struct("one"), facts_struct("two"))
    )
    ordered = pairs.select(
        F.greatest(*node_cols).alias("node"), F.least(*node_cols).alias("other")
    )
    return checkpoint_to_storage(ordered.distinct())


def join_node_attributes(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join the attributes in ``nodes`` to both sides of each pair, as ``one`` and ``two``."""
    if is_broadcastable(pairs):
        paired_nodes = pairs.select(F.explode(F.array("node", "other")).alias("node"))
        nodes = nodes.join(F.broadcast(paired_nodes), "node", "left_semi")
    attrs = nodes.select("node", F.struct(*nodes.drop("node").columns))
    joined = lookup_join(
        pairs, attrs.toDF("node", "one"), ["node"], "other", "inner", like=pairs
    )
    return lookup_join(
        joined, attrs.toDF("other", "two"), ["other"], "node", "inner", like=pairs
    )
