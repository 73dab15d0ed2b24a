"""Write valid rows to a table and quarantine invalid rows in a single pass."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.sources.parquet_files import write_partitioned
from quayside.sources.versions import VersionStore


@dataclass(frozen=True)
class ValidatedTables:
    """The accepted and quarantined tables. Each input row is in exactly one of them."""

    accepted: DataFrame
    quarantined: DataFrame


def publish_with_quarantine(
    df: DataFrame, is_valid: Column, folder: str
) -> ValidatedTables:
    """Publish the partitions ``table=accepted`` and ``table=quarantined`` and read them back."""
    spark = df.sparkSession
    routed_df = df.withColumn(
        "table", F.when(is_valid, "accepted").otherwise("quarantined")
    )
    with VersionStore(spark, folder).publish() as path:
        write_partitioned(routed_df, "table", path)
    written_df = spark.read.schema(routed_df.schema).parquet(path)
    return ValidatedTables(
        accepted=written_df.filter(F.col("table") == "accepted").drop("table"),
        quarantined=written_df.filter(F.col("table") == "quarantined").drop("table"),
    )
