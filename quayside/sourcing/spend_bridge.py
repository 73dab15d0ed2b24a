"""Quarter-over-quarter variance analysis of landed spend by product."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.dates import year_quarter
from quayside.functions.numbers import as_doubles, coalesce_zero, rounded_ratio, total
from quayside.functions.records import alias_columns
from quayside.operators.joins import union_all
from quayside.sources.scratch import stage
from quayside.sourcing.offers import is_valid_purchase

SUM_COLUMNS = ("units", "base", "duty")


def spend_bridge(priced_orders: DataFrame) -> DataFrame:
    """Decompose each product's change in landed spend into four effects that sum to it exactly.

    Volume is the change in units at the prior quarter's mean cost. Price is the change in each
    supplier's own mean price, for suppliers present in both quarters. Mix is the remaining change
    in mean quoted price, caused by shifts between suppliers. Duty is the change in duty per unit.

    When purchasing stops or resumes, the whole change is attributed to volume, so a product's
    effects reconcile its first quarter's spend with that of the last quarter in the data.
    """
    base, duty = F.col("base"), F.col("duty")
    sum_exprs = map(F.sum, ("quantity", "base_spend_usd", "tariff_dollars"))
    offers = (
        priced_orders.filter(is_valid_purchase() & F.col("po_date").isNotNull())
        .groupBy(
            "hs_code", "supplier_id", F.trunc("po_date", "quarter").alias("quarter")
        )
        .agg(*alias_columns(**dict(zip(SUM_COLUMNS, sum_exprs))))
    )
    products = stage(
        _with_prior_quarter(offers, ["hs_code", "supplier_id"])
        .groupBy("hs_code", "quarter")
        .agg(
            *[F.sum(col_name).alias(col_name) for col_name in SUM_COLUMNS],
            total(base - _cost_at_prior_mean("base")).alias("price_effect"),
        )
    )
    quarter, spend = F.col("quarter"), base + duty
    window = Window.partitionBy("hs_code").orderBy(quarter)
    quarterly = _with_prior_quarter(products, ["hs_code"]).withColumns(
        {"last": F.lag(quarter).over(window), "next": F.lead(quarter).over(window)}
    )
    prior_spend = coalesce_zero(F.col("prior.base") + F.col("prior.duty"))
    expected_base, expected_duty = (
        F.coalesce(_cost_at_prior_mean(col_name), col_name)
        for col_name in ("base", "duty")
    )
    bridge_columns = alias_columns(
        po_quarter=year_quarter(quarter),
        prior_landed_spend=prior_spend,
        volume_effect=expected_base + expected_duty - prior_spend,
        price_effect=F.col("price_effect"),
        mix_effect=base - expected_base - F.col("price_effect"),
        duty_effect=duty - expected_duty,
        landed_spend=spend,
    )
    active = quarterly.dropna(subset="last").select("hs_code", *bridge_columns)

    next_quarter = F.add_months(quarter, 3)
    in_date_range = next_quarter <= products.agg(F.max(quarter)).scalar()
    gap_columns = alias_columns(
        po_quarter=year_quarter(next_quarter),
        prior_landed_spend=spend,
        volume_effect=-spend,
    )
    before_gap = quarterly.filter(
        in_date_range & ~F.col("next").eqNullSafe(next_quarter)
    )
    return union_all(
        map(as_doubles, [active, before_gap.select("hs_code", *gap_columns)])
    ).fillna(0)


def _with_prior_quarter(df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Add ``prior``: the group's totals for the previous quarter, or null if it had no purchases."""
    window = Window.partitionBy(*group_keys).orderBy("quarter")
    is_consecutive = F.add_months(F.lag("quarter").over(window), 3) == F.col("quarter")
    return df.withColumn(
        "prior", F.when(is_consecutive, F.lag(F.struct(*SUM_COLUMNS)).over(window))
    )


def _cost_at_prior_mean(col_name: str) -> Column:
    """Price this quarter's units at the prior quarter's mean unit cost, rounded to the cent."""
    return rounded_ratio(
        F.col(f"prior.{col_name}") * F.col("units"), F.col("prior.units"), 2
    )
