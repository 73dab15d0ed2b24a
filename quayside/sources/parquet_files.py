"""Write Parquet tables that persist after a job ends."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quayside.session import session_options

CODEC = "zstd"
MAX_OPEN_FILES = 64


def write_partitioned(df: DataFrame, partition_col: str, path: str) -> None:
    """Write ``df`` as Parquet, partitioned by ``partition_col``.

    With fewer than ``MAX_OPEN_FILES`` partition values, each task uses concurrent writers. This
    avoids sorting by the partition column, which would buffer or spill all of the task's rows.
    """
    writer_conf = {"spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_FILES)}
    with session_options(df.sparkSession, writer_conf):
        df.write.partitionBy(partition_col).parquet(path, compression=CODEC)
