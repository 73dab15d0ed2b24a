"""Joins and unions."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import chain
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.operators.sieve import should_use_bloom_filter
from quayside.operators.sizes import fits_broadcast
from quayside.sources.scratch import stage

MAX_HOT_KEYS = 1_000
# With a few short values per key, broadcasting this many keys takes tens of megabytes.
MAX_BUSY_KEYS = 500_000
SALT_BUCKETS_PER_TASK = 4

# Key frequencies are sketched once per DataFrame and reused by every join that gets it as ``like``.
_salt_bucket_cache: WeakKeyDictionary[DataFrame, dict[tuple[str, ...], Column]] = (
    WeakKeyDictionary()
)


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "left",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` to a ``lookup`` table with one row per key, handling skewed join keys.

    The lookup table is broadcast if it is small enough. Otherwise the join is salted on
    ``spread_by``, a column that varies within each key. ``how`` is any join type that returns no
    unmatched lookup rows.

    If the lookup table grows with the data, pass as ``like`` a DataFrame that is cheap to scan and
    has roughly the key distribution of ``facts``: only hot keys are then salted, in proportion to
    their frequency. Without it, every key is salted using ``uniform_salt_buckets``.
    """
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), list(on), how)
    if like is None:
        return salted_join(
            facts, lookup, on, spread_by, how, uniform_salt_buckets(facts)
        )
    cached_buckets = _salt_bucket_cache.setdefault(like, {})
    if tuple(on) not in cached_buckets:
        cached_buckets[tuple(on)] = _estimate_salt_buckets(like.select(*on))
    return salted_join(facts, lookup, on, spread_by, how, cached_buckets[tuple(on)])


def lookup_join_wide(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: str,
    like: DataFrame,
) -> DataFrame:
    """Left join facts that are cheaper to scan twice than to shuffle to a narrow lookup table.

    If the table is too large to broadcast in full, its rows for the ``MAX_BUSY_KEYS`` most frequent
    keys in ``like`` are still broadcast. Only facts with the remaining keys are shuffled; if no
    keys remain, the facts are scanned once. ``like`` must contain every key in ``facts``.
    """
    if fits_broadcast(lookup) or not should_use_bloom_filter(like):
        return lookup_join(facts, lookup, on, spread_by, like=like)
    counts = stage(like.groupBy(*on).agg(F.count("*").alias("_rows")))
    threshold = _hot_key_threshold(counts)
    hot_keys = counts.filter(F.col("_rows") > threshold).drop("_rows")
    hot_lookup = F.broadcast(stage(hot_keys.join(lookup, list(on), "left")))
    if not threshold:
        return facts.join(hot_lookup, list(on), "left")
    cold_joined = join_null_safe(facts, hot_lookup, on, "left_anti").join(
        lookup, list(on), "left"
    )
    return cold_joined.unionByName(join_null_safe(facts, hot_lookup, on))


def _hot_key_threshold(counts: DataFrame) -> int:
    """Return the lowest row count exceeded by at most ``MAX_BUSY_KEYS`` keys; 0 if all keys fit."""
    remaining_capacity = MAX_BUSY_KEYS
    # Safe to collect: n rows produce at most sqrt(2n) distinct counts.
    for row_count, num_keys in sorted(
        counts.groupBy("_rows").count().collect(), reverse=True
    ):
        remaining_capacity -= num_keys
        if remaining_capacity < 0:
            return row_count
    return 0


def uniform_salt_buckets(df: DataFrame) -> Column:
    """Return a salt bucket count of one per shuffle partition, enough if one key has all rows."""
    return F.lit(_shuffle_partitions(df))


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str,
    parts: Column,
) -> DataFrame:
    """Join with each key salted into ``parts`` buckets, replicating its lookup row per bucket.

    The salt is a hash rather than a random number, so task retries are deterministic.
    No downstream step can reuse the salted partitioning, which lets adaptive query execution
    split any partition that is still too large.
    """
    salted_facts = facts.withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), parts).cast("int")
    )
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), parts - 1))
    )
    return salted_facts.join(replicated_lookup, [*on, "_salt"], how).drop("_salt")


def _estimate_salt_buckets(keys: DataFrame) -> Column:
    """Estimate the salt bucket count per key in one pass of a fixed-size frequent-items sketch."""
    key_hash = F.xxhash64(
        *[F.col(field.name).try_cast(field.dataType) for field in keys.schema]
    )
    sketch_sizes = F.lit(MAX_HOT_KEYS), F.lit(4 * MAX_HOT_KEYS)
    top_k = F.call_function("approx_top_k", key_hash, *sketch_sizes)
    row_count, top_keys = keys.agg(F.count("*"), top_k).first()
    total_buckets = SALT_BUCKETS_PER_TASK * _shuffle_partitions(keys)
    buckets_by_key = {
        key: math.ceil(total_buckets * n / row_count)
        for key, n in top_keys
        if total_buckets * n > row_count
    }
    if not buckets_by_key:
        return F.lit(1)
    bucket_map = F.create_map(*map(F.lit, chain(*buckets_by_key.items())))
    return F.when(key_hash.isin(*buckets_by_key), bucket_map[key_hash]).otherwise(1)


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join using null-safe equality, keeping the left side's join key columns."""
    right_aliases = {name: f"_right_{name}" for name in on}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def union_all(parts: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), parts
    )
