"""Size checks for choosing between equivalent execution strategies."""

from __future__ import annotations

from pyspark.sql import DataFrame

# A multiple of ``spark.sql.files.openCostInBytes``, giving a threshold of 16 MB by default.
LARGE_INPUT_FACTOR = 4


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the size of ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return _estimate_size_bytes(df) <= _get_sql_conf(df).autoBroadcastJoinThreshold()


def is_broadcast_enabled(df: DataFrame) -> bool:
    """Return whether broadcast joins are enabled in the session of ``df``."""
    return _get_sql_conf(df).autoBroadcastJoinThreshold() >= 0


def saturates_cluster(df: DataFrame) -> bool:
    """Return whether ``df`` is large enough to produce at least one input split per core."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return _estimate_size_bytes(df) >= cores * _get_sql_conf(df).filesOpenCostInBytes()


def min_split_bytes(df: DataFrame) -> int:
    """Return the size in bytes up to which the session never splits a file across tasks."""
    return min(
        _get_sql_conf(df).filesMaxPartitionBytes(),
        _get_sql_conf(df).filesOpenCostInBytes(),
    )


def is_large_input(df: DataFrame) -> bool:
    """Return whether the source files of ``df`` are large enough to justify avoiding a shuffle."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    size_bytes = sum(
        scan.stats().sizeInBytes()
        for scan in scans
        if scan.nodeName() == "LogicalRelation"
    )
    return size_bytes >= LARGE_INPUT_FACTOR * _get_sql_conf(df).filesOpenCostInBytes()


def _estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimiser's size estimate, derived from file sizes without running a job."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _get_sql_conf(df: DataFrame):
    return df.sparkSession._jsparkSession.sessionState().conf()
