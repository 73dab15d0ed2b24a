"""Apply tariff scenarios to groups of orders and to order-level rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.dates import year_month
from quayside.functions.numbers import as_doubles, coalesce_zero, safe_divide
from quayside.functions.records import alias_columns, explode_structs, record
from quayside.orders.cleaning import is_delivered, is_on_order
from quayside.scenarios.rule import (
    PARAMETERS,
    adjusted,
    under_each,
    with_blended_outcome,
)
from quayside.scoring.measures import MONEY_TOTALS, order_totals, summed_totals
from quayside.settings import DOMESTIC_COUNTRY

SLICE_DIMENSIONS = ("country", "product_category", "po_year_month")


def apply_scenarios_to_slices(
    priced_orders: DataFrame,
    scenarios: DataFrame,
    domestic_country: str = DOMESTIC_COUNTRY,
) -> DataFrame:
    """Apply each scenario to the blended exposure per country, category and month, and overall.

    This matches what a filtered dashboard shows. A group is only exempt if all its orders are
    domestic, so the groups may not sum to the grand total.
    """
    base_totals = (
        priced_orders.withColumn("po_year_month", year_month(F.col("po_date")))
        .groupBy(*SLICE_DIMENSIONS)
        .agg(*order_totals(MONEY_TOTALS))
    )
    slices = [
        record(grouped_by=name, group_value=F.col(name)) for name in SLICE_DIMENSIONS
    ]
    overall_slice = record(grouped_by="all", group_value=F.lit(None).cast("string"))
    slice_totals = (
        base_totals.select("*", explode_structs([*slices, overall_slice]))
        .groupBy("grouped_by", "group_value")
        .agg(
            *summed_totals(MONEY_TOTALS),
            F.every(F.col("country").eqNullSafe(domestic_country)).alias("domestic"),
        )
    )
    outcomes = with_blended_outcome(
        under_each(slice_totals, scenarios.select(*PARAMETERS), "group_value"),
        F.col("domestic"),
    )
    base_spend = F.col("base_spend")
    duty = F.col("duty")
    new_duty = F.col("scenario_duty")
    measures = alias_columns(
        total_base_spend=base_spend,
        total_landed_spend=base_spend + duty,
        selected_adjustment=coalesce_zero("adjustment_value"),
        scenario_new_rate=F.col("scenario_new_rate"),
        scenario_landed_spend=base_spend + new_duty,
        delta_spend=new_duty - duty,
        delta_spend_fraction=coalesce_zero(
            safe_divide(new_duty - duty, base_spend + duty)
        ),
    )
    return as_doubles(
        outcomes.select("scenario_name", "grouped_by", "group_value", *measures)
    )


def reprice_orders(
    priced_orders: DataFrame,
    scenarios: DataFrame,
    domestic_country: str = DOMESTIC_COUNTRY,
) -> DataFrame:
    """Apply each scenario to the order-level tariff rates of delivered and open orders.

    Orders with the same origin and HS code share a rate, so they can be pre-aggregated before
    the scenarios are applied without changing the result.
    """
    book = F.when(is_delivered(), "delivered").when(is_on_order(), "on_order")
    totals = (
        priced_orders.withColumn("book", book)
        .dropna(subset=["book", "base_spend_usd"])
        .groupBy("book", "country", "hs_code", "base_effective_rate")
        .agg(
            *alias_columns(order_count=F.count("*"), base_spend=F.sum("base_spend_usd"))
        )
    )
    base_spend = F.col("base_spend")
    rate = F.col("base_effective_rate")
    new_rate = adjusted(rate, F.col("country") == domestic_country)
    repriced = under_each(totals, scenarios.select(*PARAMETERS), "hs_code").select(
        "scenario_name",
        "book",
        "country",
        "hs_code",
        "order_count",
        base_spend,
        *alias_columns(
            current_landed_spend=base_spend * (1 + rate),
            scenario_landed_spend=base_spend * (1 + new_rate),
            delta_spend=base_spend * (new_rate - rate),
        ),
    )
    return as_doubles(repriced)
