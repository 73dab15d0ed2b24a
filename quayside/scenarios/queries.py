"""Tariff what-if reports over a folder of tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quayside.functions.numbers import as_doubles
from quayside.orders.pricing import load_priced_orders
from quayside.scenarios import orders
from quayside.scenarios.spend_at_risk import spend_at_risk
from quayside.scoring.scorecard import build_scorecard, load_supplier_totals
from quayside.settings import DOMESTIC_COUNTRY, RiskModel
from quayside.sources.scratch import stage
from quayside.sources.tables import Tables, follows_settings


@follows_settings
def scenario_measures(
    spark: SparkSession, data_dir: str, domestic_country: str = DOMESTIC_COUNTRY
) -> DataFrame:
    """Compute the dashboard's scenario measures by country, category and month, and overall.

    Returns one row per scenario and group, based on the group's blended exposure.
    """
    tables = Tables(spark, data_dir)
    return orders.apply_scenarios_to_slices(
        load_priced_orders(tables), tables.scenarios, domestic_country
    )


@follows_settings
def scenario_order_level(
    spark: SparkSession, data_dir: str, domestic_country: str = DOMESTIC_COUNTRY
) -> DataFrame:
    """Apply each scenario to the order-level tariff rates of delivered and open orders.

    Returns one row per scenario, book ('delivered' or 'on_order'), origin and HS code.
    """
    tables = Tables(spark, data_dir)
    return orders.reprice_orders(
        load_priced_orders(tables), tables.scenarios, domestic_country
    )


@follows_settings
def tariff_spend_at_risk(
    spark: SparkSession, data_dir: str, domestic_country: str = DOMESTIC_COUNTRY
) -> DataFrame:
    """Estimate the spend distribution per category when any scenario may apply to each country.

    Returns one row per supplier category, with expected and worst-case spend and three quantiles.
    """
    tables = Tables(spark, data_dir)
    return spend_at_risk(build_scorecard(tables), tables.scenarios, domestic_country)
