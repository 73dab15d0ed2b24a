"""Sourcing reports built from the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.orders.pricing import load_priced_orders
from quayside.settings import DOMESTIC_COUNTRY, RiskModel
from quayside.sources.tables import Tables, follows_settings
from quayside.sourcing import offers, switching
from quayside.sourcing.concentration import compute_spend_concentration
from quayside.sourcing.frontier import compute_pareto_frontier
from quayside.sourcing.spend_bridge import spend_bridge


def quoted_vs_landed_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each product's suppliers by quoted and landed price.

    One row per tariff code and supplier. A ``false_bargain`` is cheapest only before duty.
    """
    return offers.rank_offers_by_price(load_priced_orders(Tables(spark, data_dir)))


def supplier_value_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each product's Pareto-optimal suppliers by price, delivery and quality.

    One row per product and supplier. Each dominated offer includes the cheapest frontier supplier
    that dominates it, and the amount that buying from that supplier would have saved.
    """
    return compute_pareto_frontier(load_priced_orders(Tables(spark, data_dir)))


def cost_per_good_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each product's suppliers by cost per usable unit, after duty and defects.

    One row per tariff code and supplier. Cost and rank are null if all units are defective.
    """
    tables = Tables(spark, data_dir)
    return offers.rank_offers_by_good_unit_cost(
        load_priced_orders(tables), tables.defects
    )


@follows_settings
def breakeven_tariff_rate(
    spark: SparkSession, data_dir: str, domestic_country: str = DOMESTIC_COUNTRY
) -> DataFrame:
    """Compute the tariff rate at which each foreign origin costs the same as domestic supply.

    One row per tariff code and foreign origin. The rate is negative if the origin is more
    expensive even without duty.
    """
    return offers.breakeven_rates(
        load_priced_orders(Tables(spark, data_dir)), domestic_country
    )


def landed_spend_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each product's quarterly landed spend change into volume, price, mix and duty.

    One row per tariff code and order quarter after its first, if it has purchases in that quarter
    or the previous one. Shows whether duty offset the savings from moving to cheaper suppliers.
    """
    return spend_bridge(load_priced_orders(Tables(spark, data_dir)))


@follows_settings
def sourcing_concentration(
    spark: SparkSession, data_dir: str, model: RiskModel = RiskModel()
) -> DataFrame:
    """Measure each product's dependence on one supplier, one country or Red suppliers.

    One row per tariff code, with shares of landed spend; an index of 1 means a single source.
    """
    return compute_spend_concentration(
        load_priced_orders(Tables(spark, data_dir)), model
    )


@follows_settings
def alternate_supplier_shortlist(
    spark: SparkSession, data_dir: str, model: RiskModel = RiskModel()
) -> DataFrame:
    """For each Red offer, list up to three Green suppliers of the product from other countries.

    One row per Red offer and alternative, numbered cheapest first, or a single row with
    ``choice_no`` 0 if there is no alternative.
    """
    return switching.shortlist_alternatives(
        offers.score_offers(load_priced_orders(Tables(spark, data_dir)), model)
    )


@follows_settings
def volume_reallocation(
    spark: SparkSession, data_dir: str, model: RiskModel = RiskModel()
) -> DataFrame:
    """Plan the reallocation of Red volume to the cheapest Green suppliers with spare capacity.

    One row per product, source supplier and target supplier. Units that cannot be allocated have
    a null ``to_supplier_id``.
    """
    return switching.reallocate_volume(
        offers.score_offers(load_priced_orders(Tables(spark, data_dir)), model)
    )
