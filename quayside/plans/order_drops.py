"""Incremental loading of the clean order table from the portal's export file drops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.records import alias_columns, record
from quayside.operators.sieve import split_duplicate_candidates
from quayside.orders.cleaning import CLEAN_COLUMNS, standardise
from quayside.sources.keyed_table import KeyedTable


class FirstSubmissionTable:
    """A stored table with the first submission of each order across all merged drops.

    Each submission must appear once, in a single drop. Merges are idempotent and order-independent:
    each order stores one submission count per drop, and replayed counts are deduplicated.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = KeyedTable(spark, folder, ["po_id"], _merge_across_drops)

    def merge(self, submissions: DataFrame, drop_no: int) -> None:
        """Atomically merge one drop of raw rows without reading earlier drops."""
        order_struct = F.struct(*[name for name in CLEAN_COLUMNS if name != "po_id"])
        submission_count = record(drop_no=drop_no, submissions=F.count("*"))
        aggregations = alias_columns(
            image=F.min_by(order_struct, "row_seq"), tallies=F.array(submission_count)
        )
        single_count = record(drop_no=drop_no, submissions=F.lit(1).cast("long"))
        unique_df, candidates_df = map(
            standardise, split_duplicate_candidates(submissions, ["po_id"])
        )
        orders = unique_df.select(
            "po_id", *alias_columns(image=order_struct, tallies=F.array(single_count))
        )
        orders = orders.union(candidates_df.groupBy("po_id").agg(*aggregations))
        self.table.upsert(orders, f"drop-{drop_no}")

    def read(self) -> DataFrame:
        """Return each clean order with its first drop, last drop and total submission count."""
        zero = F.lit(0).cast("long")
        drop_stats = alias_columns(
            first_drop=F.array_min("tallies.drop_no"),
            last_drop=F.array_max("tallies.drop_no"),
            submissions=F.aggregate(
                "tallies.submissions", zero, lambda acc, n: acc + n
            ),
        )
        return self.table.read().select("po_id", "image.*", *drop_stats)


def _merge_across_drops(orders: DataFrame) -> DataFrame:
    """Return each order's earliest submission across drops and its per-drop submission counts."""
    submission_counts = F.array_distinct(F.flatten(F.collect_list("tallies")))
    aggregations = alias_columns(
        image=F.min_by("image", "image.row_seq"), tallies=submission_counts
    )
    return orders.groupBy("po_id").agg(*aggregations)
