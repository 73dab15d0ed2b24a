"""Approximate distinct order and supplier counts per period, from mergeable monthly sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.dates import utc_date, year_month, year_quarter
from quayside.functions.records import explode_structs, record
from quayside.sources.keyed_table import KeyedTable

# 2**14 registers give a standard error of 0.8%, in at most 16 KB per sketch.
SKETCH_BITS = 14
DISTINCT_COUNT_COLUMNS = {"orders": "po_id", "suppliers": "supplier_id"}


class ActivitySketches:
    """A stored table with a row count and two HyperLogLog sketches per month of entry."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = KeyedTable(spark, folder, ["month"])

    def store_months(self, submissions: DataFrame) -> None:
        """Aggregate complete months of raw rows, overwriting any stored summaries for those months."""
        month = F.trunc(utc_date("entered_at"), "month").alias("month")
        sketches = [
            _build_hll_sketch(F.col(column)).alias(name)
            for name, column in DISTINCT_COUNT_COLUMNS.items()
        ]
        monthly_summaries = submissions.groupBy(month).agg(
            F.count("*").alias("row_count"), *sketches
        )
        self.table.upsert(monthly_summaries)

    def rollup(self) -> DataFrame:
        """Return monthly, quarterly and overall estimates using only the stored summaries."""
        month = F.col("month")
        periods = {
            "month": year_month(month),
            "quarter": year_quarter(month),
            "all": "all",
        }
        exploded_periods = explode_structs(
            record(period_type=kind, period=label) for kind, label in periods.items()
        )
        estimates = [
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"approx_{name}")
            for name in DISTINCT_COUNT_COLUMNS
        ]
        return (
            self.table.read()
            .select("*", exploded_periods)
            .groupBy("period_type", "period")
            .agg(F.sum("row_count").alias("row_count"), *estimates)
        )


def _build_hll_sketch(ids: Column) -> Column:
    """Build an HLL sketch of the non-null ids, hashed first because sketches skip empty strings."""
    return F.hll_sketch_agg(F.when(ids.isNotNull(), F.xxhash64(ids)), SKETCH_BITS)
