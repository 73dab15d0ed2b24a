"""Jobs that read a folder of tables and persist their results.

Each job writes to ``folder``, or to a scratch folder if none is given, and returns the stored data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.functions.numbers import as_doubles
from quayside.operators.batches import split_into_ranges
from quayside.plans.activity import ActivitySketches
from quayside.plans.order_updates import OrderBook, StoredScorecard
from quayside.plans.order_versions import OrderVersions
from quayside.plans.site_orders import consolidate_orders
from quayside.settings import RiskModel
from quayside.sources.scratch import create_scratch_folder
from quayside.sources.tables import Tables, follows_settings


def po_status_upsert(
    spark: SparkSession, data_dir: str, folder: str | None = None, batches: int = 3
) -> DataFrame:
    """Store the clean orders and upsert the change feed in batches, ordered by ``update_id``.

    Returns one row per order with its latest state. The job is idempotent.
    """
    tables = Tables(spark, data_dir)
    order_book = OrderBook(spark, folder or create_scratch_folder(spark))
    if not order_book.table.exists():
        order_book.load_export(tables.submissions)
    for batch in split_into_ranges(tables.updates, "update_id", batches):
        order_book.apply(batch)
    return order_book.read()


def po_version_history(
    spark: SparkSession, data_dir: str, folder: str | None = None, batches: int = 2
) -> DataFrame:
    """Store the clean orders and merge the change feed in batches, keeping SCD Type 2 history.

    Returns one row per order and validity period. The job is idempotent.
    """
    tables = Tables(spark, data_dir)
    versions = OrderVersions(spark, folder or create_scratch_folder(spark))
    if not versions.table.exists():
        versions.load_export(tables.submissions)
    for batch in split_into_ranges(tables.updates, "update_id", batches):
        versions.merge(batch)
    return versions.read()


@follows_settings
def site_orders_consolidation(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    model: RiskModel = RiskModel(),
) -> DataFrame:
    """Consolidate portal and branch site orders into one table and score suppliers on it.

    Returns one row per supplier, including order counts by source and a portal-only score and tier.
    """
    result = consolidate_orders(
        Tables(spark, data_dir), folder or create_scratch_folder(spark), model
    )
    report = result.scorecard.select(
        "supplier_id",
        "portal_pos",
        "site_pos",
        "repeated_site_rows",
        "delivered_pos",
        "on_time_rate",
        "lead_time_stdev_days",
        "total_landed_spend",
        "tariff_exposure_pct",
        "defect_rate_pct",
        "composite_risk_score",
        "rag_status",
        "portal_risk_score",
        "portal_rag",
    )
    return as_doubles(report)


@follows_settings
def scorecard_incremental_update(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    model: RiskModel = RiskModel(),
) -> DataFrame:
    """Store the scorecard, apply the change feed and rescore only the affected suppliers.

    Returns one row per supplier, including its score and tier from before the changes.
    """
    tables = Tables(spark, data_dir)
    folder = folder or create_scratch_folder(spark)
    order_book = OrderBook(spark, f"{folder}/orders")
    scorecard = StoredScorecard(
        order_book, tables.suppliers, tables.tariffs, f"{folder}/scorecard", model
    )
    if not order_book.table.exists():
        order_book.load_export(tables.submissions)
    if not scorecard.table.exists():
        scorecard.rebuild()
    order_book.apply(tables.updates)
    scorecard.catch_up()
    report = scorecard.read().select(
        "supplier_id",
        "rescored",
        "delivered_pos",
        "in_transit_pos",
        "on_time_rate",
        "median_lead_time_days",
        "lead_time_stdev_days",
        "total_landed_spend",
        "tariff_exposure_pct",
        "defect_rate_pct",
        "composite_risk_score",
        "rag_status",
        "prior_risk_score",
        "prior_rag",
    )
    return as_doubles(report)


def approx_distinct_rollup(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Store monthly sketches and use them to estimate distinct orders and suppliers per period.

    Returns one row per month, per quarter and overall. An id seen in several months counts once.
    """
    sketches = ActivitySketches(spark, folder or create_scratch_folder(spark))
    sketches.store_months(Tables(spark, data_dir).submissions)
    return sketches.rollup()
