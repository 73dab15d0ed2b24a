"""Checkpoint and join helpers for intermediate tables, to limit disk usage in long-running jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.joins import lookup_join
from quayside.operators.sizes import is_broadcast_enabled
from quayside.session import session_options
from quayside.sources.scratch import create_scratch_folder, scratch_scope

SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Assumes narrow tables with a few numeric columns, which take tens of megabytes at this limit.
MAX_BROADCAST_ROWS = 1_000_000


def checkpoint_to_storage(
    df: DataFrame, checkpoint_dir: str | None = None
) -> DataFrame:
    """Write ``df`` to shared storage, clean up its shuffle files and read it back.

    The checkpoint survives executor loss, so the upstream shuffle files are never needed again.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir or create_scratch_folder(spark)}/rows"
    with session_options(spark, SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def settled(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to checkpoint its result and then delete its intermediate tables."""

    @wraps(operator)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        checkpoint_dir = create_scratch_folder(df.sparkSession)
        with scratch_scope():
            return checkpoint_to_storage(operator(df, *args, **kwargs), checkpoint_dir)

    return wrapper


def is_broadcastable(df: DataFrame) -> bool:
    """Check by row count whether ``df`` is safe to broadcast, assuming a few numeric columns."""
    return is_broadcast_enabled(df) and df.count() <= MAX_BROADCAST_ROWS


def join_narrow_lookup(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_col: str,
    how: str = "left",
    entries: DataFrame | None = None,
) -> DataFrame:
    """Join a large ``fact_df`` to a ``lookup_df`` with one row per key and a few numeric columns.

    The lookup table is broadcast if its row count is small enough, which avoids shuffling the
    fact table. Otherwise skewed keys are salted. If the lookup table was aggregated from a
    DataFrame that is cheaper to count, pass that as ``entries`` to count it instead.
    """
    if is_broadcastable(lookup_df if entries is None else entries):
        return fact_df.join(F.broadcast(lookup_df), list(join_keys), how)
    return lookup_join(fact_df, lookup_df, join_keys, salt_col, how, like=fact_df)
