"""Tariff reports over a directory of input tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quayside.functions.dates import utc_date
from quayside.orders.pricing import load_priced_orders
from quayside.sources.scratch import create_scratch_folder
from quayside.sources.tables import Tables
from quayside.tariffs import reviews, schedule


def tariff_schedule_merge(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Merge published revisions into the baseline and return the stored effective-dated schedule.

    One row per origin, HS code and rate period. Periods have no overlaps or gaps.
    """
    tables = Tables(spark, data_dir)
    folder = folder or create_scratch_folder(spark)
    schedule.merge_revisions(tables.tariffs, tables.revisions, folder)
    return schedule.read_schedule(spark, folder)


def landed_cost_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprice each delivered order at the tariff in effect on its delivery date.

    One row per order, with the difference from the duty at the undated baseline rate.
    """
    tables = Tables(spark, data_dir)
    periods = schedule.build_rate_schedule(tables.tariffs, tables.revisions)
    return schedule.reprice_at_delivery(load_priced_orders(tables), periods)


def upcoming_duty_changes(
    spark: SparkSession, data_dir: str, as_of: str = "2026-06-30"
) -> DataFrame:
    """Report outstanding orders affected by a scheduled rate change before they arrive.

    One row per open or in-transit order whose rate on arrival differs from the rate on ``as_of``,
    with the change in duty and whether to expedite or hold it. Only revisions published by that
    date are used. Overdue and undated orders are flagged and evaluated at their next rate change.
    """
    tables = Tables(spark, data_dir)
    as_of_date = date.fromisoformat(as_of)
    published = tables.revisions.filter(utc_date("published_at") <= as_of_date)
    periods = schedule.build_rate_schedule(tables.tariffs, published)
    return schedule.get_rate_changes_before_arrival(
        load_priced_orders(tables), periods, as_of_date
    )


def tariff_component_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split duty into standard rate, penalty and surcharge, with spend after the surcharge expires.

    One row per origin and HS code. ``unexplained_dollars`` reveals rates that differ from the sum
    of their components.
    """
    tables = Tables(spark, data_dir)
    return reviews.duty_by_component(load_priced_orders(tables), tables.tariffs)


def tariff_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report spend whose tariff silently defaulted to zero or has conflicting rates, by reason.

    One row per reason, origin and HS code, showing what to fix in the tariff reference table.
    """
    tables = Tables(spark, data_dir)
    return reviews.find_coverage_gaps(load_priced_orders(tables), tables.tariffs)


def usmca_duty_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report spend where a supplier's USMCA qualification conflicts with the tariff reference.

    One row per supplier and HS code where duty may be refundable or a preferential rate may have
    been applied incorrectly.
    """
    tables = Tables(spark, data_dir)
    return reviews.find_preference_mismatches(
        load_priced_orders(tables), tables.suppliers, tables.tariffs
    )


def prepaid_duty_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duty double-counted in landed cost because the supplier's price already includes it.

    One row per supplier with duty on orders under the DDP Incoterm.
    """
    return reviews.summarise_prepaid_duty(load_priced_orders(Tables(spark, data_dir)))
