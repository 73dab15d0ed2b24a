"""Base class and shared helpers for streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quayside.sources.keyed_table import KeyedTable
from quayside.sources.schemas import TableSpec
from quayside.sources.scratch import scratch_scope

# Resubmissions and corrections can arrive arbitrarily late, so jobs have no watermark and never
# evict state. Keep it in RocksDB on the executors' disks unless the session overrides this.
STATE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_inbox_stream(
    spark: SparkSession,
    spec: TableSpec,
    inbox: str,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files recursively from ``inbox`` using the table's schema."""
    reader = spark.readStream.schema(spec.schema).option("recursiveFileLookup", True)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(inbox)


def read_inbox_batch(spark: SparkSession, spec: TableSpec, inbox: str) -> DataFrame:
    """Read the Parquet files currently in ``inbox`` as a batch DataFrame."""
    return spark.read.schema(spec.schema).parquet(inbox, recursiveFileLookup=True)


@contextmanager
def session_defaults(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any ``options`` that are not already set on the session."""
    unset_keys = [key for key in options if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, options[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class StreamJob:
    """A streaming job that maintains one table, with its checkpoint and data under ``folder``.

    With an ``interval`` such as '5 minutes' it runs until stopped; otherwise it processes the
    available files and exits. Both modes resume from the checkpoint. Spark may replay the last
    micro-batch after a restart, so ``apply`` must be idempotent.
    """

    key: Sequence[str]
    # Partition columns that batches use to look up rows, if different from the key.
    part_by: Sequence[str] = ()
    # Merges rows with the same key; by default, the latest batch overwrites earlier ones.
    combine: Callable[[DataFrame], DataFrame] | None = None

    def __init__(
        self, spark: SparkSession, folder: str, interval: str | None = None
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.interval = interval
        self.table = KeyedTable(
            spark, f"{folder}/table", self.key, self.combine, part_by=self.part_by
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        """Write the micro-batch identified by ``label``, upserting its rows by default."""
        self.table.upsert(batch, label)

    def read(self) -> DataFrame:
        """Read the job's table as of the last completed batch."""
        return self.table.read()

    def _start(self, stream_df: DataFrame) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(self._on_batch)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
        )
        with session_defaults(self.spark, STATE_OPTIONS):
            return writer.start()

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            self.apply(batch, f"batch-{batch_id}")
