"""Lead-time, open-order and stock reports built from a directory of tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quayside.delivery import lead_times, open_orders, shifts, stock
from quayside.orders.cleaning import load_clean_orders
from quayside.orders.pricing import load_orders_with_origin, load_priced_orders
from quayside.sources.tables import Tables


def lead_time_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each supplier's monthly, prior-month and trailing three-month mean lead time.

    Returns one row per supplier and order month with deliveries. Each mean weights orders equally.
    """
    tables = Tables(spark, data_dir)
    return lead_times.compute_monthly_trend(load_clean_orders(tables), tables.suppliers)


def approx_lead_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lead-time percentiles per origin and freight mode, with subtotals.

    Returns one row per route, per origin and overall, each with p50, p90 and p99.
    """
    return lead_times.compute_route_quantiles(
        load_orders_with_origin(Tables(spark, data_dir))
    )


def lead_time_clipped_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each supplier's lead-time volatility after removing outliers.

    Returns one row per supplier. Lead times more than three standard deviations from the mean are
    removed iteratively until no outliers remain.
    """
    return lead_times.compute_clipped_volatility(
        load_clean_orders(Tables(spark, data_dir))
    )


def on_time_shifts(spark: SparkSession, data_dir: str, min_z: float = 3.5) -> DataFrame:
    """Report suppliers with a sustained change in on-time rate, and the month it began.

    Returns one row per affected supplier. The scorecard averages over all orders, so a long record
    of good performance can mask a recent decline and prevent an alert.
    """
    return shifts.detect_on_time_change_points(
        load_clean_orders(Tables(spark, data_dir)), min_z
    )


def open_order_ageing(
    spark: SparkSession, data_dir: str, as_of: str = "2026-06-30"
) -> DataFrame:
    """Report open and in-transit orders by days overdue, with outstanding spend and duty.

    Returns one row per supplier, status and age bucket on the ``as_of`` date.
    """
    orders = load_priced_orders(Tables(spark, data_dir))
    return open_orders.age_open_orders(orders, date.fromisoformat(as_of))


def daily_outstanding_value(
    spark: SparkSession,
    data_dir: str,
    first_day: str = "2024-07-01",
    last_day: str = "2026-06-30",
) -> DataFrame:
    """Report the daily outstanding order value exposed to tariff changes, per origin.

    Returns one row per origin and calendar day, including days with no activity.
    """
    date_bounds = map(date.fromisoformat, (first_day, last_day))
    return open_orders.compute_daily_outstanding(
        load_priced_orders(Tables(spark, data_dir)), *date_bounds
    )


def reorder_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the safety stock and reorder point per supplier and product.

    Returns one row per supplier and tariff code, in units, based on demand and lead-time
    variability.
    """
    return stock.compute_reorder_levels(load_clean_orders(Tables(spark, data_dir)))


def multi_echelon_safety_stock(
    spark: SparkSession,
    data_dir: str,
    network: stock.SupplyNetwork = stock.SupplyNetwork(),
) -> DataFrame:
    """Allocate safety stock across supplier, hub and sites to meet a service level at least cost.

    Returns three rows per supplier and tariff code, one per echelon. Order data has no hub or site
    information, so ``network`` provides it.
    """
    return stock.optimize_safety_stock(
        load_priced_orders(Tables(spark, data_dir)), network
    )
