"""Forecasting and estimation queries over the tables in a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quayside.models import order_outcomes
from quayside.models.anomalies import flag_slow_deliveries
from quayside.models.customs import forecast_customs
from quayside.models.fair_lead_times import adjusted_lead_times
from quayside.models.score_intervals import score_intervals
from quayside.models.segments import segment_suppliers
from quayside.orders.cleaning import load_clean_orders
from quayside.orders.pricing import load_orders_with_origin, load_priced_orders
from quayside.scoring.scorecard import build_scorecard
from quayside.settings import RiskModel
from quayside.sources.tables import Tables, follows_settings

# Forecasts train on data available before this date and apply to orders placed on or after it.
CUTOFF = "2026-01-01"


def lead_time_forecast(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Predict each new order's lead time from promised date, supplier, product, route and season.

    Returns one row per order placed on or after ``cutoff``, with the actual lead time if known.
    """
    orders = load_orders_with_origin(Tables(spark, data_dir))
    return order_outcomes.forecast_lead_times(orders, date.fromisoformat(cutoff))


def late_delivery_risk(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Predict each new order's probability of missing its promised date.

    Returns one row per order placed on or after ``cutoff``, with the actual outcome if known.
    """
    orders = load_orders_with_origin(Tables(spark, data_dir))
    return order_outcomes.predict_lateness_risk(orders, date.fromisoformat(cutoff))


def defect_risk(spark: SparkSession, data_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Predict each new order's defect probability, to prioritise incoming inspection.

    Returns one row per order placed on or after ``cutoff``, with the actual outcome if known.
    """
    orders = load_orders_with_origin(Tables(spark, data_dir))
    return order_outcomes.predict_defect_risk(orders, date.fromisoformat(cutoff))


def customs_delay_forecast(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Forecast customs clearance time per origin for the six months from the cutoff.

    Returns one row per origin and month, with the actual mean for orders delivered so far.
    """
    return forecast_customs(
        load_orders_with_origin(Tables(spark, data_dir)), date.fromisoformat(cutoff)
    )


def lead_time_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each delivery's expected lead time and flag the 1% that exceeded it most.

    Returns one row per delivery with plausible dates. The expected lead time depends on supplier,
    product, route and season.
    """
    return flag_slow_deliveries(load_orders_with_origin(Tables(spark, data_dir)))


def supplier_adjusted_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate supplier lead times, controlling for product and freight mode.

    Returns one row per supplier. The adjustment makes sea and air freight suppliers comparable.
    """
    return adjusted_lead_times(load_clean_orders(Tables(spark, data_dir)))


@follows_settings
def score_confidence_intervals(
    spark: SparkSession, data_dir: str, model: RiskModel = RiskModel()
) -> DataFrame:
    """Estimate the sampling uncertainty of each supplier's risk score and Red tier assignment.

    Returns one row per supplier with deliveries: a 90% confidence interval and the probability of
    being Red, bootstrapped from its orders. Both are null with fewer than 20 deliveries.
    """
    return score_intervals(load_priced_orders(Tables(spark, data_dir)), model)


@follows_settings
def supplier_segments(
    spark: SparkSession, data_dir: str, model: RiskModel = RiskModel()
) -> DataFrame:
    """Cluster suppliers into five segments by risk profile, which can differ despite equal scores.

    Returns one row per supplier with at least five deliveries.
    """
    return segment_suppliers(
        build_scorecard(Tables(spark, data_dir), model), model=model
    )
