"""Audit trail of all submissions, including discarded duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.numbers import coalesce_zero
from quayside.functions.records import alias_columns
from quayside.functions.text import concat_text
from quayside.operators.joins import join_null_safe, union_all
from quayside.operators.running import BLOCK_COLUMN, in_blocks
from quayside.operators.sieve import split_duplicate_candidates
from quayside.orders.pricing import price_orders
from quayside.sources.csv_folder import number_arrivals
from quayside.sources.schemas import ORDER_COLUMNS


def number_occurrences(submissions: DataFrame) -> DataFrame:
    """Add ``occurrence_no``, ``is_first_occurrence`` and ``first_row_seq`` within each order.

    A retry loop can heavily skew an export towards one id, so rows are numbered within evenly
    sized blocks, and only the block counts are combined per order.
    """
    block_key = ["po_id", BLOCK_COLUMN]
    blocked_df = in_blocks(submissions, ["po_id", "row_seq"])
    order_window = Window.partitionBy("po_id").orderBy(BLOCK_COLUMN)
    preceding_blocks = order_window.rowsBetween(Window.unboundedPreceding, -1)
    offset_cols = alias_columns(
        _rows=F.sum("_rows").over(preceding_blocks),
        _first=F.min("_first").over(preceding_blocks),
    )
    offsets = (
        blocked_df.groupBy(*block_key)
        .agg(*alias_columns(_rows=F.count("*"), _first=F.min("row_seq")))
        .select(*block_key, *offset_cols)
        .filter(F.col("_rows").isNotNull())
    )
    block_window = (
        Window.partitionBy(*block_key)
        .orderBy("row_seq")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        join_null_safe(blocked_df, offsets, block_key, "left")
        .withColumns(
            {
                "occurrence_no": coalesce_zero("_rows")
                + F.row_number().over(block_window),
                "first_row_seq": F.coalesce(
                    "_first", F.min("row_seq").over(block_window)
                ),
            }
        )
        .withColumn("is_first_occurrence", (F.col("occurrence_no") == 1).cast("int"))
        .drop(BLOCK_COLUMN, "_rows", "_first")
    )


def build_occurrence_ledger(
    submissions: DataFrame, suppliers: DataFrame, tariffs: DataFrame
) -> DataFrame:
    """Return every raw row with its occurrence number within the order and its tariff lookup."""
    numbered = number_occurrences(submissions)
    priced = price_orders(
        numbered, suppliers, tariffs, spread_by="row_seq", like=submissions
    )
    return priced.select(
        "row_seq",
        "po_id",
        "occurrence_no",
        "is_first_occurrence",
        "first_row_seq",
        *alias_columns(
            supplier_country=concat_text(F.col("country")),
            tariff_key=concat_text(F.col("country"), "|", F.col("hs_code")),
            effective_tariff_rate=F.col("base_effective_rate"),
            landed_cost_total=F.col("landed_spend_usd").cast("double"),
        ),
    )


def build_arrival_log(records: DataFrame) -> DataFrame:
    """Number the records from ``read_csv_folder`` from 1 and flag each order's first occurrence."""
    unique_df, candidates_df = split_duplicate_candidates(
        number_arrivals(records), ["po_id"]
    )
    flagged_dfs = [
        unique_df.withColumn("is_first_occurrence", F.lit(1)),
        number_occurrences(candidates_df),
    ]
    return union_all(flagged_dfs).select(
        F.col("row_seq").alias("arrival_no"), "is_first_occurrence", *ORDER_COLUMNS
    )
