"""Scorecard, KPI and dashboard reports over the tables in a data directory."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from quayside.functions.numbers import as_doubles
from quayside.functions.text import strip_title
from quayside.orders.cleaning import load_clean_orders
from quayside.orders.pricing import load_orders_with_origin, load_priced_orders
from quayside.quality.duplicates import find_duplicate_suppliers
from quayside.scoring import dashboard, kpis, scorecard
from quayside.scoring.firms import score_firms
from quayside.scoring.scorecard import build_scorecard, load_supplier_totals
from quayside.settings import RiskModel
from quayside.sources.tables import Tables, follows_settings


@follows_settings
def supplier_scorecard(
    spark: SparkSession, data_dir: str, model: RiskModel = RiskModel()
) -> DataFrame:
    """Return each supplier's measures, risk score and tier, lowest risk first.

    One row per supplier in the master, based on its delivered orders. Suppliers without deliveries
    are kept with zeros; their on-time rate of 0 makes them Red under the default weights.
    """
    scorecard_df = as_doubles(build_scorecard(Tables(spark, data_dir), model))
    return scorecard_df.orderBy(*scorecard.RISK_SORT_COLUMNS)


@follows_settings
def scorecard_with_total(
    spark: SparkSession, data_dir: str, model: RiskModel = RiskModel()
) -> DataFrame:
    """Return the scorecard as a worksheet with unrounded measures and a blended total row.

    The total row has no score, and its rates are recomputed from the summed counts and spend.
    """
    return scorecard.build_sheet_with_total_row(
        load_supplier_totals(Tables(spark, data_dir)), model
    )


@follows_settings
def risk_components(
    spark: SparkSession, data_dir: str, model: RiskModel = RiskModel()
) -> DataFrame:
    """Break down each supplier's risk score into its four weighted components.

    Four rows per supplier, whose ``points`` sum to the unrounded score.
    """
    return scorecard.score_components(
        load_supplier_totals(Tables(spark, data_dir)), model
    )


def scorecard_weight_sensitivity(
    spark: SparkSession,
    data_dir: str,
    profiles: Mapping[str, RiskModel] = scorecard.WEIGHT_PROFILES,
) -> DataFrame:
    """Score suppliers under alternative weights and thresholds to show rating sensitivity.

    One row per supplier and profile, ranked within the profile. Tiers are compared against the
    profile named 'default'.
    """
    return scorecard.score_under_profiles(
        load_supplier_totals(Tables(spark, data_dir)), profiles
    )


@follows_settings
def firm_scorecard(
    spark: SparkSession, data_dir: str, model: RiskModel = RiskModel()
) -> DataFrame:
    """Score each firm after merging its duplicate supplier records.

    One row per firm. A firm with several supplier ids can be Green under one and Red under
    another; ``misjudged`` flags firms with a record whose tier differs from the firm's.
    """
    tables = Tables(spark, data_dir)
    return as_doubles(
        score_firms(
            load_supplier_totals(tables),
            find_duplicate_suppliers(tables.suppliers),
            model,
        )
    )


def landed_spend_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank suppliers by landed spend, split into base and duty, with cumulative share of total.

    One row per supplier. The cumulative share shows how concentrated the spend is.
    """
    return scorecard.spend_shares(build_scorecard(Tables(spark, data_dir)))


def kpi_on_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the on-time delivery rate by supplier name, country and region, highest first.

    A delivery with a missing actual or promised date counts as late.
    """
    tables = Tables(spark, data_dir)
    return kpis.on_time_report(load_clean_orders(tables), tables.suppliers)


def kpi_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average lead time and its volatility by supplier name, most volatile first.

    Unlike the scorecard, both measures exclude deliveries with a missing date.
    """
    tables = Tables(spark, data_dir)
    return kpis.lead_time_report(load_clean_orders(tables), tables.suppliers)


def kpi_landed_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare quoted and landed cost by supplier name, for orders with a known price and tariff.

    Orders that fell back to the default rate of 0 are excluded to avoid diluting the averages.
    """
    tables = Tables(spark, data_dir)
    return kpis.landed_cost_report(load_priced_orders(tables), tables.suppliers)


def kpi_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the defect rate and defective units by supplier name, highest rate first.

    The rate counts each order once, regardless of how many findings it has in the inspection log.
    """
    tables = Tables(spark, data_dir)
    return kpis.defect_report(
        load_clean_orders(tables), tables.suppliers, tables.defects
    )


@follows_settings
def kpi_composite_priced(
    spark: SparkSession, data_dir: str, model: RiskModel = RiskModel()
) -> DataFrame:
    """Compute risk scores using only deliveries with a known price and tariff.

    One row per supplier with such deliveries. No measure defaults to 0, so this shows how much
    a scorecard rating is affected by missing data.
    """
    tables = Tables(spark, data_dir)
    return kpis.priced_score_report(load_priced_orders(tables), tables.suppliers, model)


def portfolio_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's headline KPIs for the whole purchasing portfolio.

    One row covering all delivered orders, including those from unknown suppliers.
    """
    return dashboard.compute_portfolio_kpis(load_priced_orders(Tables(spark, data_dir)))


@follows_settings
def measures_any_grouping(
    spark: SparkSession, data_dir: str, model: RiskModel = RiskModel()
) -> DataFrame:
    """Build a cube of all measures by supplier, country, month and category.

    ``grouped_by`` lists a row's dimensions. Rates and scores are non-additive, so a dashboard
    looks up the row for its current filters instead of re-aggregating.
    """
    return dashboard.build_measure_cube(
        load_priced_orders(Tables(spark, data_dir)), model
    )


def country_quality_customs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the defect rate and customs clearance time by country of origin.

    One row per country. Deliveries of unknown origin are grouped under a null country.
    """
    return dashboard.quality_by_country(
        load_orders_with_origin(Tables(spark, data_dir))
    )


@follows_settings
def region_comparison(
    spark: SparkSession, data_dir: str, model: RiskModel = RiskModel()
) -> DataFrame:
    """Compare domestic, nearshore and offshore supply on cost, delivery, quality and risk.

    One row per normalized region name, scored as if the region were a single supplier.
    """
    orders = load_priced_orders(Tables(spark, data_dir)).withColumn(
        "region", strip_title("region")
    )
    return dashboard.aggregate_measures(orders, ["region"], model)
