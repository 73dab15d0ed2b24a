"""Order-level reports over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.functions.numbers import as_doubles
from quayside.orders.cleaning import CLEAN_COLUMNS, clean_orders
from quayside.orders.ledger import build_occurrence_ledger
from quayside.orders.pricing import (
    ENRICHED_COLUMNS,
    SOURCE_DECIMAL_COLUMNS,
    load_priced_orders,
)
from quayside.sources.scratch import create_scratch_folder
from quayside.sources.tables import Tables


def po_clean(
    spark: SparkSession, data_dir: str, strict_dates: bool = False
) -> DataFrame:
    """Return the first submission of each order, standardised, with lead time and on-time flag.

    One row per order. A value that is not a valid yyyy-MM-dd date becomes null. With
    ``strict_dates``, an invalid order date or promised date fails the report instead.
    """
    return clean_orders(Tables(spark, data_dir).submissions, strict_dates).select(
        *CLEAN_COLUMNS
    )


def po_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every clean order with its origin, tariff rate, base spend, landed cost and duty.

    One row per order, regardless of status. The rate defaults to 0 if none is listed for the
    order's origin and HS code. Orders without a price have null amounts.
    """
    orders = load_priced_orders(Tables(spark, data_dir))
    return as_doubles(orders.select(*ENRICHED_COLUMNS), keep=SOURCE_DECIMAL_COLUMNS)


def po_occurrence_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw order row with a first-occurrence flag and its tariff lookup.

    One row per submission. This audit trail shows which rows deduplication discarded.
    """
    tables = Tables(spark, data_dir)
    return build_occurrence_ledger(tables.submissions, tables.suppliers, tables.tariffs)
