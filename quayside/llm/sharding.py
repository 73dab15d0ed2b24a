"""Split a corpus into shards of similar byte size, each covering a bounding box of its metadata.

Readers that filter on a language or a length range can then skip most shards. The bounding boxes
are the leaves of a k-d tree. The tree is built from a narrow projection of the metadata, so the
texts are shuffled only once, directly to their target partition.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from quayside.functions.numbers import coalesce_zero
from quayside.llm import documents
from quayside.llm.kd_tree import COORDINATE_BITS, GROUP_BITS, ROW_BITS, build_tree
from quayside.llm.staging import join_narrow_lookup, checkpoint_to_storage
from quayside.llm.workers import apply_arrow_udf

DIMENSIONS = ("lang", "source", "n_chars")
TARGET_SHARD_BYTES = 256 << 20
ROW_OVERHEAD_BYTES = 16
# Shards larger than this are sorted and written by multiple tasks.
PART_BYTES = 128 << 20
MAX_COORDINATE = (1 << COORDINATE_BITS) - 1


def estimated_row_bytes() -> Column:
    """Estimate a document's size as the UTF-8 length of its text plus a fixed row overhead."""
    return (
        coalesce_zero(F.octet_length(documents.text())).cast("long")
        + ROW_OVERHEAD_BYTES
    )


def shard_documents(
    docs: DataFrame,
    dimensions: Sequence[str] = DIMENSIONS,
    target_bytes: int = TARGET_SHARD_BYTES,
    shards: int | None = None,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Add a ``shard`` id and a ``slot`` (row index within the shard) to ``docs``, both zero-based.

    The shard count is derived from ``target_bytes`` unless ``shards`` is given. Numeric
    ``dimensions`` are min-max scaled, and other types are ordered by the hash of their values.
    Nulls and non-finite numbers sort before all other values.

    Ties are broken by the text hash and then the id hash, so a frequent value is spread across
    shards. Duplicate texts with equal metadata share a shard unless they are large enough to skew
    it. Rows with identical id, text and metadata always share a shard, each in its own slot.

    Null texts count as zero bytes and long texts are never split, so a shard may miss its target
    size by about one document, or be empty. Existing ``shard`` and ``slot`` columns are replaced
    and all others are preserved. Empty input produces empty output. The result is independent of
    the input partitioning.
    """
    if (
        not dimensions
        or min(target_bytes, part_bytes, 1 if shards is None else shards) < 1
    ):
        raise ValueError(
            "sharding needs a dimension, and sizes and counts of at least 1"
        )
    sharding_cols = _sharding_columns(docs, dimensions)
    metadata_df = checkpoint_to_storage(docs.select(*sharding_cols))
    dimension_cols = [F.col("position")[i] for i in range(len(dimensions))]
    bounds = F.array(*map(F.min, dimension_cols)), F.array(*map(F.max, dimension_cols))
    total_bytes, mins, maxs = metadata_df.agg(
        coalesce_zero(F.sum("weight")), *bounds
    ).first()
    coordinates = F.array(*map(_scale_coordinate, dimension_cols, mins, maxs)).alias(
        "coordinates"
    )
    shards = shards or max(1, math.ceil(total_bytes / target_bytes))
    tree = build_tree(
        metadata_df.select(coordinates, "tie", "weight"), len(dimensions), shards
    )

    def assign_shards(points: pa.Array, tiebreakers: pa.Array) -> dict:
        return {"shard": tree.route(points, tiebreakers)}

    partition_cols = {
        "shard": apply_arrow_udf(
            docs.sparkSession, assign_shards, "shard int", coordinates, "tie"
        )["shard"],
        "part": F.pmod(
            F.xxhash64("tie"),
            F.lit(max(1, math.ceil(total_bytes / shards / part_bytes))),
        ),
    }
    preceding_parts = (
        Window.partitionBy("shard")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    parts_df = metadata_df.withColumns(partition_cols).groupBy(*partition_cols).count()
    parts_df = checkpoint_to_storage(
        parts_df.select(
            *partition_cols,
            coalesce_zero(F.sum("count").over(preceding_parts)).alias("first_slot"),
        )
    )

    sharded_df = docs.select(documents.row_struct(), *sharding_cols).withColumns(
        partition_cols
    )
    sharded_df = join_narrow_lookup(sharded_df, parts_df, list(partition_cols), "tie")
    row_number = F.row_number().over(
        Window.partitionBy(*partition_cols).orderBy("tie", "row.doc_id")
    )
    numbered_df = sharded_df.withColumn("slot", F.col("first_slot") + row_number - 1)
    output_row = (
        F.col("row").withField("shard", F.col("shard")).withField("slot", F.col("slot"))
    )
    return numbered_df.select(output_row.alias("row")).select("row.*")


def write_shards(docs: DataFrame, path: str, **options) -> DataFrame:
    """Shard ``docs``, write them to a new directory partitioned by shard, and read them back."""
    sharded_df = shard_documents(docs, **options)
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return docs.sparkSession.read.schema(sharded_df.schema).parquet(path)


def _sharding_columns(docs: DataFrame, dimensions: Sequence[str]) -> list[Column]:
    """Build the ``position`` (unscaled), ``tie`` (tiebreaker) and ``weight`` (bytes) columns."""
    dimension_cols = []
    for name in dimensions:
        if isinstance(docs.schema[name].dataType, NumericType):
            value = F.col(name).cast("double")
            # Halve the values so that the difference between any two cannot overflow.
            dimension_cols.append(F.when(F.abs(value) < math.inf, value / 2))
        else:
            dimension_cols.append(
                F.when(F.col(name).isNotNull(), F.hash(name).cast("double"))
            )
    text_hash = F.shiftrightunsigned(F.xxhash64(documents.text()), 64 - GROUP_BITS)
    id_hash = F.shiftrightunsigned(F.xxhash64(documents.doc_id()), 64 - ROW_BITS)
    tiebreaker = F.shiftleft(text_hash, ROW_BITS) + id_hash
    return [
        F.array(*dimension_cols).alias("position"),
        tiebreaker.alias("tie"),
        estimated_row_bytes().alias("weight"),
    ]


def _scale_coordinate(side: Column, low: float | None, high: float | None) -> Column:
    normalized = (side - low) / (high - low) if low != high else side * 0
    return coalesce_zero((1 + normalized * (MAX_COORDINATE - 1)).cast("int"))
