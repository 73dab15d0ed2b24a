"""Supplier prices and price comparisons by product.

An offer aggregates the delivered orders for one known supplier and one tariff code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.numbers import (
    as_doubles,
    coalesce_zero,
    safe_divide,
    relative_change,
    rounded_ratio,
)
from quayside.functions.records import alias_columns
from quayside.operators.joins import lookup_join
from quayside.operators.running import with_ranks
from quayside.orders.cleaning import is_delivered
from quayside.quality.defects import aggregate_findings_by_order
from quayside.scoring.measures import order_totals, summed_totals, with_rounded_measures
from quayside.scoring.risk import with_score
from quayside.settings import DOMESTIC_COUNTRY, RiskModel
from quayside.sources.scratch import stage

OFFER_KEY = ("hs_code", "supplier_id", "country")
PRICE_DECIMALS = 4


def is_valid_purchase() -> Column:
    """Match delivered orders with a known supplier, a tariff code and positive quantity and cost."""
    is_identified = F.col("known_supplier") & F.col("hs_code").isNotNull()
    return (
        is_delivered()
        & is_identified
        & (F.col("quantity") > 0)
        & (F.col("unit_cost_usd") > 0)
    )


def offer_aggregates() -> list[Column]:
    """Return aggregates for purchased ``units`` and mean unit prices before and after duty."""

    def sum_purchases(col_name: str) -> Column:
        return F.sum(F.when(is_valid_purchase(), F.col(col_name)))

    units = sum_purchases("quantity")
    return alias_columns(
        units=units,
        quoted_price=rounded_ratio(
            sum_purchases("base_spend_usd"), units, PRICE_DECIMALS
        ),
        landed_price=rounded_ratio(
            sum_purchases("landed_spend_usd"), units, PRICE_DECIMALS
        ),
    )


def aggregate_with_supplier_risk(
    priced_orders: DataFrame,
    aggregates: list[Column],
    model: RiskModel = RiskModel(),
    figures: Sequence[str] = ("composite_risk_score", "rag_status"),
) -> DataFrame:
    """Aggregate by product and known supplier, and join the scorecard columns in ``figures``.

    Supplier totals are rolled up from the product totals, so the orders are scanned only once.
    """
    known_supplier_orders = priced_orders.filter("known_supplier")
    products = stage(
        known_supplier_orders.groupBy(*OFFER_KEY).agg(*aggregates, *order_totals())
    )
    scores = with_score(products.groupBy("supplier_id").agg(*summed_totals()), model)
    risk_metrics = with_rounded_measures(scores).select("supplier_id", *figures)
    offers = products.dropna(subset="hs_code")
    return lookup_join(
        offers, risk_metrics, ["supplier_id"], "hs_code", "inner", like=offers
    )


def score_offers(priced_orders: DataFrame, model: RiskModel = RiskModel()) -> DataFrame:
    """Return all offers with their supplier's risk score and tier."""
    offers = aggregate_with_supplier_risk(
        priced_orders, offer_aggregates(), model
    ).dropna(subset="units")
    return offers.select(
        *OFFER_KEY, "units", "landed_price", "composite_risk_score", "rag_status"
    )


def rank_offers_by_price(priced_orders: DataFrame) -> DataFrame:
    """Rank each product's offers by quoted and landed price.

    ``false_bargain`` flags offers that rank first before duty but not after.
    """
    offers = stage(
        priced_orders.filter(is_valid_purchase())
        .groupBy(*OFFER_KEY)
        .agg(*offer_aggregates())
    )
    ranks = {"quoted_rank": "quoted_price", "landed_rank": "landed_price"}
    is_false_bargain = (F.col("quoted_rank") == 1) & (F.col("landed_rank") != 1)
    ranked = with_ranks(offers, ["hs_code"], ranks, "supplier_id")
    return as_doubles(ranked.withColumn("false_bargain", is_false_bargain))


def rank_offers_by_good_unit_cost(
    priced_orders: DataFrame, defects: DataFrame
) -> DataFrame:
    """Rank each product's offers by landed spend per unit that passed inspection."""
    defective_units = F.least(coalesce_zero("positive_defect_units"), F.col("quantity"))
    good_units = F.col("units") - F.col("defective_units")
    unit_cost = rounded_ratio(F.col("landed_spend"), good_units, PRICE_DECIMALS)
    offers = stage(
        priced_orders.filter(is_valid_purchase())
        .join(aggregate_findings_by_order(defects), "po_id", "left")
        .groupBy("hs_code", "supplier_id")
        .agg(
            *alias_columns(
                units=F.sum("quantity"),
                defective_units=F.sum(defective_units),
                landed_spend=F.sum("landed_spend_usd"),
            )
        )
        .withColumn("cost_per_good_unit", unit_cost)
    )
    ranks = {"value_rank": "cost_per_good_unit"}
    return as_doubles(with_ranks(offers, ["hs_code"], ranks, "supplier_id"))


def breakeven_rates(
    priced_orders: DataFrame, domestic_country: str = DOMESTIC_COUNTRY
) -> DataFrame:
    """Compute the breakeven tariff rate against domestic supply per product and foreign origin.

    The rate is ``domestic_price / quoted_price - 1``. It is computed from the underlying sums so
    that no precision is lost before the final rounding.
    """
    is_domestic = F.col("country") == domestic_country

    def get_domestic_value(col_name: str) -> Column:
        return F.max(F.when(is_domestic, F.col(col_name))).over(
            Window.partitionBy("hs_code")
        )

    origins = (
        priced_orders.filter(is_valid_purchase() & F.col("country").isNotNull())
        .groupBy(
            "hs_code", "country", F.col("base_effective_rate").alias("current_rate")
        )
        .agg(
            *alias_columns(
                units=F.sum("quantity"),
                base=F.sum("base_spend_usd"),
                landed=F.sum("landed_spend_usd"),
            )
        )
        .withColumns(
            {
                "home_units": get_domestic_value("units"),
                "home_landed": get_domestic_value("landed"),
            }
        )
        .filter(~is_domestic)
    )
    base_spend, units = F.col("base"), F.col("units")
    domestic_spend = F.col("home_landed")
    domestic_units = F.col("home_units")
    quoted_price = safe_divide(base_spend, units)
    domestic_price = safe_divide(domestic_spend, domestic_units)
    breakeven = relative_change(
        (domestic_spend, domestic_units), (base_spend, units), PRICE_DECIMALS
    )
    rates = origins.select(
        "hs_code",
        "country",
        units,
        quoted_price.alias("quoted_price"),
        "current_rate",
        domestic_price.alias("domestic_price"),
        breakeven.alias("breakeven_rate"),
    )
    still_cheaper = F.col("current_rate") < F.col("breakeven_rate")
    return as_doubles(rates.withColumn("still_cheaper", still_cheaper))
