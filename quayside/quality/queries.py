"""Data quality reports over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.orders.cleaning import load_clean_orders
from quayside.orders.pricing import load_priced_orders
from quayside.quality import costs, defects, duplicates, keys, sampling
from quayside.sources.scratch import create_scratch_folder
from quayside.sources.tables import Tables


def key_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary keys and references to suppliers or orders that do not exist.

    Returns one row per check and key, with the number of rows that a join would duplicate or drop.
    """
    return keys.check_key_integrity(Tables(spark, data_dir).inputs())


def defect_log_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose defect flag, supplier, quantity or date conflicts with the inspection log.

    Returns one row per order and issue. The risk score relies on the flag, so these can distort it.
    """
    tables = Tables(spark, data_dir)
    return defects.reconcile_defect_log(load_clean_orders(tables), tables.defects)


def defect_cost_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the landed cost of logged defects by defect type and resolution.

    Returns one row per case-insensitive pair, with the mean days from delivery to detection.
    """
    tables = Tables(spark, data_dir)
    return defects.summarise_defect_costs(load_priced_orders(tables), tables.defects)


def missing_cost_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute costs for orders with a pending invoice, whose spend is missing from the scorecard.

    Returns one row per order without a cost; ``basis`` identifies the imputation method.
    """
    return costs.estimate_missing_costs(load_priced_orders(Tables(spark, data_dir)))


def unit_cost_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unit cost outliers, which are likely data entry errors.

    Returns one row per order more than six median absolute deviations from its HS code's median.
    """
    return costs.find_cost_outliers(load_clean_orders(Tables(spark, data_dir)))


def rekeyed_order_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders re-entered under a new order number and report the double-counted spend.

    Returns one row per order in a group with the same supplier, HS code, quantity and cost, and at
    most three days between consecutive orders.
    """
    return duplicates.find_rekeyed_orders(load_clean_orders(Tables(spark, data_dir)))


def supplier_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate supplier records, which split a firm's spend and risk on the scorecard.

    Returns one row per supplier record, with its firm's lowest supplier id and record count.
    """
    return duplicates.find_duplicate_suppliers(Tables(spark, data_dir).suppliers)


def spend_weighted_audit_sample(
    spark: SparkSession, data_dir: str, seed: int = 0, size: int = 1_000
) -> DataFrame:
    """Sample delivered orders for an invoice audit, with probability proportional to spend.

    Returns about ``size`` rows, one per sampled order. Deterministic for the same data and ``seed``.
    """
    return sampling.sample_by_spend(
        load_priced_orders(Tables(spark, data_dir)), size, seed
    )
