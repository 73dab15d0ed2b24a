"""Measure each product's spend concentration by supplier, by country and in high-risk suppliers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.numbers import safe_divide, total
from quayside.functions.records import alias_columns, record
from quayside.orders.cleaning import is_delivered
from quayside.settings import RiskModel
from quayside.sources.schemas import RED
from quayside.sourcing.offers import aggregate_with_supplier_risk


def compute_spend_concentration(
    priced_orders: DataFrame, model: RiskModel = RiskModel()
) -> DataFrame:
    """Compute each product's top supplier share, Red-tier share, and supplier and country HHI.

    The Herfindahl-Hirschman index (HHI) is the sum of squared shares, or the sum of squared spends
    divided by the squared total. The latter needs only one rollup and avoids joining totals back.
    """

    def square(amount: Column) -> Column:
        return F.pow(amount.cast("double"), 2)

    landed_spend = F.col("landed_spend_usd")
    spend = F.col("spend")
    delivered_spend = F.sum(F.when(is_delivered() & (landed_spend > 0), landed_spend))
    spend_by_country = (
        aggregate_with_supplier_risk(
            priced_orders, alias_columns(spend=delivered_spend), model
        )
        .dropna(subset="spend")
        .groupBy("hs_code", "country")
        .agg(
            *alias_columns(
                spend=F.sum(spend),
                suppliers=F.count("*"),
                top=F.min(record(minus_spend=-spend, supplier_id=F.col("supplier_id"))),
                supplier_squares=F.sum(square(spend)),
                red_spend=total(F.when(F.col("rag_status") == RED, spend)),
            )
        )
    )
    total_spend = F.sum(spend)
    top_supplier = F.min("top")
    return spend_by_country.groupBy("hs_code").agg(
        *alias_columns(
            landed_spend=total_spend.cast("double"),
            supplier_count=F.sum("suppliers"),
            top_supplier_id=top_supplier["supplier_id"],
            top_supplier_share=safe_divide(-top_supplier["minus_spend"], total_spend),
            supplier_hhi=F.sum("supplier_squares") / square(total_spend),
            country_hhi=F.sum(square(spend)) / square(total_spend),
            red_share=safe_divide(F.sum("red_spend"), total_spend),
        )
    )
