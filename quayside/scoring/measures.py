"""Delivery, lead-time, spend and quality measures, shared by all groupings.

Orders are aggregated to ``TOTALS``: exact, additive sums that can be rolled up, accumulated or
retracted. Rates, means and standard deviations are derived from a group's totals in the final
step. This avoids averaging averages and allows partial aggregation of large suppliers before the
shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.numbers import (
    coalesce_zero,
    population_stdev,
    rounded_mean,
    rounded_share,
    safe_share,
    square,
    total,
)
from quayside.orders.cleaning import is_defective, is_delivered
from quayside.sources.schemas import IN_TRANSIT

MONEY_TOTALS = ("base_spend", "duty")
TOTALS = (
    "delivered_pos",
    "in_transit_pos",
    "on_time_pos",
    "defect_pos",
    "lead_days",
    "lead_days_squared",
    "customs_pos",
    "customs_days",
    *MONEY_TOTALS,
)
# Ratio measures: name -> (numerator total, denominator total, decimal places on the scorecard).
RATIOS = {
    "on_time_rate": ("on_time_pos", "delivered_pos", 4),
    "defect_rate_pct": ("defect_pos", "delivered_pos", 4),
    "tariff_exposure_pct": ("duty", "base_spend", 4),
    "avg_lead_time_days": ("lead_days", "delivered_pos", 1),
    "avg_customs_days": ("customs_days", "customs_pos", 1),
}


def order_contributions(names: Iterable[str] = TOTALS) -> dict[str, Column]:
    """Return an order's contribution to each named total. Only money totals need priced orders."""
    delivered_exprs = {
        "delivered_pos": F.lit(1),
        "on_time_pos": F.col("on_time_flag"),
        "defect_pos": is_defective().cast("int"),
        "lead_days": F.col("lead_time_days"),
        "lead_days_squared": square(F.col("lead_time_days")),
        "customs_pos": F.col("customs_clearance_days").isNotNull().cast("int"),
        "customs_days": F.col("customs_clearance_days").cast("long"),
        "base_spend": F.col("base_spend_usd"),
        "duty": F.col("tariff_dollars"),
    }
    delivered = is_delivered()
    contributions = {
        name: F.when(delivered, expr) for name, expr in delivered_exprs.items()
    }
    contributions["in_transit_pos"] = (F.col("po_status") == IN_TRANSIT).cast("int")
    return {name: contributions[name] for name in names}


def order_totals(names: Iterable[str] = TOTALS) -> list[Column]:
    """Return aggregate expressions that compute the named totals from orders."""
    return [
        total(expr).alias(name) for name, expr in order_contributions(names).items()
    ]


def summed_totals(names: Iterable[str] = TOTALS) -> list[Column]:
    """Return aggregate expressions that roll up totals to a coarser grain."""
    return [total(name).alias(name) for name in names]


def negated_totals(names: Iterable[str] = TOTALS) -> dict[str, Column]:
    """Return the negated totals, used to retract earlier contributions."""
    return {name: -F.col(name) for name in names}


def lead_time_stdev() -> Column:
    """Return the population standard deviation of a group's lead times, or 0 without deliveries."""
    sums = map(F.col, ("delivered_pos", "lead_days", "lead_days_squared"))
    return coalesce_zero(population_stdev(*sums))


def ratio_measure(name: str) -> Column:
    """Return a ``RATIOS`` measure, unrounded, or 0 if its denominator is not positive."""
    numerator, denominator, _ = RATIOS[name]
    return safe_share(F.col(numerator), F.col(denominator))


def rounded_ratio_measure(name: str) -> Column:
    """Return a ``RATIOS`` measure as an exact decimal, rounded to scorecard precision."""
    numerator, denominator, decimals = RATIOS[name]
    if denominator in MONEY_TOTALS:
        return rounded_share(F.col(numerator), F.col(denominator), decimals)
    return coalesce_zero(rounded_mean(F.col(numerator), F.col(denominator), decimals))


def _spend_measures() -> dict[str, Column]:
    base_spend = F.col("base_spend")
    duty = F.col("duty")
    return {
        "total_base_spend": base_spend,
        "total_landed_spend": base_spend + duty,
        "tariff_dollars": duty,
    }


def with_measures(totals: DataFrame) -> DataFrame:
    """Add all measures, unrounded. Despite the suffix, ``_pct`` columns hold fractions."""
    return totals.withColumns(
        {name: ratio_measure(name) for name in RATIOS}
        | _spend_measures()
        | {"lead_time_stdev_days": lead_time_stdev()}
    )


def with_rounded_measures(totals: DataFrame) -> DataFrame:
    """Add all measures at scorecard precision: fractions to 4 decimals, money to 2, days to 1."""
    return totals.withColumns(
        {name: rounded_ratio_measure(name) for name in RATIOS}
        | {name: F.round(spend, 2) for name, spend in _spend_measures().items()}
        | {"lead_time_stdev_days": F.round(lead_time_stdev(), 1)}
    )
