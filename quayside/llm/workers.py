"""Helpers for running this package's NumPy code on executors, one Arrow batch at a time.

The supplied functions return their result as a dict mapping column names to values.
"""

from __future__ import annotations

import gc
import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayside.sources import files
from quayside.sources.scratch import get_shared_folder

ARCHIVE_NAME = "quayside-workers.zip"
BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Processing a batch of text takes about 20 times its size in memory.
BATCH_BYTES = "2m"
# Unused memory is released to the OS before and after processing a group at least this large.
LARGE_GROUP_BYTES = 4 << 20

_MEMORY_POOLS = (pa.default_memory_pool(), pa.system_memory_pool())


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of Arrow batches."""
    prepare_executors(df.sparkSession)
    output_schema = arrow_schema(schema)

    def run(batches):
        _use_system_allocator()
        _release_memory()
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, output_schema)
        _release_unused_pool_memory()

    return df.mapInArrow(run, schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Apply ``func`` to each Arrow batch. It may return any number of rows."""
    return map_partitions(df, lambda batches: map(func, batches), schema)


def map_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    func: Callable[[pa.Table], dict],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each whole group. The caller must ensure group sizes are bounded."""
    prepare_executors(df.sparkSession)
    output_schema = arrow_schema(schema)

    def run(group):
        _use_system_allocator()
        if is_large := group.nbytes >= LARGE_GROUP_BYTES:
            _release_unused_pool_memory()
        result = pa.Table.from_pydict(func(group), output_schema)
        if is_large:
            _release_unused_pool_memory()
        return result

    return df.groupBy(*group_cols).applyInArrow(run, schema)


def apply_arrow_udf(
    spark: SparkSession, func: Callable[..., dict], schema: str, *columns: Column | str
) -> Column:
    """Apply ``func`` to ``columns`` and return a struct column; other columns stay in the JVM."""
    prepare_executors(spark)
    output_schema = arrow_schema(schema)

    def run(*arrays: pa.Array) -> pa.Array:
        _use_system_allocator()
        return pa.RecordBatch.from_pydict(
            func(*arrays), output_schema
        ).to_struct_array()

    # Mark the UDF nondeterministic so the optimizer does not rerun it for a filter on its result.
    return F.arrow_udf(run, StructType.fromDDL(schema)).asNondeterministic()(*columns)


def _use_system_allocator() -> None:
    """Make Arrow use NumPy's allocator. Arrow's own retains freed memory NumPy cannot reuse."""
    pa.set_memory_pool(pa.system_memory_pool())


def _release_memory() -> None:
    """Release memory left by earlier tasks, since Spark reuses Python workers across operators."""
    gc.collect()
    _release_unused_pool_memory()


def _release_unused_pool_memory() -> None:
    for pool in _MEMORY_POOLS:
        pool.release_unused()


def prepare_executors(spark: SparkSession) -> None:
    """Ship the package to the executors and limit the Arrow batch size, unless already done."""
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, BATCH_BYTES)
    if ARCHIVE_NAME in map(files.base_name, spark.sparkContext.listFiles):
        return
    package = Path(__file__).parents[1]
    # If the package is not a directory, it was submitted as an archive and is already distributed.
    if package.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package.parent).as_posix(), module.read_bytes()
                )
        path = f"{files.TemporaryFolder(spark, get_shared_folder(spark)).path}/{ARCHIVE_NAME}"
        files.create(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(files.qualify_path(spark, path))
