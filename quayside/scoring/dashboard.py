"""Dashboard measures over all delivered orders, including those from unknown suppliers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.dates import year_month
from quayside.functions.numbers import as_doubles, safe_divide
from quayside.functions.records import alias_columns
from quayside.operators.joins import union_all
from quayside.orders.cleaning import is_delivered
from quayside.scoring.measures import (
    order_totals,
    ratio_measure,
    summed_totals,
    with_measures,
)
from quayside.scoring.risk import with_score
from quayside.settings import RiskModel

DIMENSIONS = ("supplier_id", "country", "po_year_month", "product_category")
MEASURES = (
    "delivered_pos",
    "total_base_spend",
    "total_landed_spend",
    "tariff_dollars",
    "tariff_exposure_pct",
    "on_time_rate",
    "defect_rate_pct",
    "avg_lead_time_days",
    "lead_time_stdev_days",
    "avg_customs_days",
    "composite_risk_score",
    "rag_status",
)


def compute_portfolio_kpis(priced_orders: DataFrame) -> DataFrame:
    """Return a single row with overall spend, tariff exposure, on-time rate and defect rate."""
    kpis = with_measures(priced_orders.agg(*order_totals())).select(
        "delivered_pos",
        "total_base_spend",
        "total_landed_spend",
        F.col("tariff_dollars").alias("total_tariff_exposure_usd"),
        "tariff_exposure_pct",
        "on_time_rate",
        F.col("defect_rate_pct").alias("defect_rate"),
    )
    return as_doubles(kpis)


def build_measure_cube(
    priced_orders: DataFrame, model: RiskModel = RiskModel()
) -> DataFrame:
    """Compute measures, score and tier for every subset of ``DIMENSIONS``, named in ``grouped_by``.

    A plain cube would shuffle every order 16 times. A supplier has one country, so the subsets
    with a supplier need only four grouping sets, each emitted with and without the country. The
    other subsets are rolled up from the much smaller totals per country, month and category.
    """

    def name_if_grouped(dimension: str) -> Column:
        return F.when(F.grouping(dimension) == 0, dimension)

    supplier, country, month, category = DIMENSIONS
    base_totals = (
        priced_orders.filter(is_delivered())
        .withColumn(month, year_month(F.col("po_date")))
        .groupBy(*DIMENSIONS)
        .agg(*order_totals())
    )
    dimension_subsets = ([month, category], [month], [category], [])
    by_supplier = (
        base_totals.groupingSets(
            [[supplier, country, *subset] for subset in dimension_subsets], *DIMENSIONS
        )
        .agg(
            *summed_totals(),
            F.array(*map(name_if_grouped, (month, category))).alias("detail"),
        )
        .withColumn("lead", F.explode(F.lit([supplier, f"{supplier},{country}"])))
        .withColumns(
            {
                country: F.when(F.col("lead") != supplier, F.col(country)),
                "grouped_by": F.concat_ws(",", "lead", "detail"),
            }
        )
    )
    cube_dimensions = (country, month, category)
    across_suppliers = (
        base_totals.groupBy(*cube_dimensions)
        .agg(*summed_totals())
        .cube(*cube_dimensions)
        .agg(
            *summed_totals(),
            F.concat_ws(",", *map(name_if_grouped, cube_dimensions)).alias(
                "grouped_by"
            ),
        )
    )
    return _select_scored_measures(
        union_all([by_supplier, across_suppliers]), ["grouped_by", *DIMENSIONS], model
    )


def aggregate_measures(
    priced_orders: DataFrame, dimensions: Sequence[str], model: RiskModel = RiskModel()
) -> DataFrame:
    """Compute measures, score and tier for delivered orders, grouped by any of their columns."""
    totals = (
        priced_orders.filter(is_delivered()).groupBy(*dimensions).agg(*order_totals())
    )
    return _select_scored_measures(totals, dimensions, model)


def _select_scored_measures(
    totals: DataFrame, group_columns: Sequence[str], model: RiskModel
) -> DataFrame:
    return as_doubles(
        with_measures(with_score(totals, model)).select(*group_columns, *MEASURES)
    )


def quality_by_country(orders_with_origin: DataFrame) -> DataFrame:
    """Compute defect rate and mean customs days per origin, grouping unknown origins under null."""
    totals = (
        orders_with_origin.filter(is_delivered())
        .groupBy("country")
        .agg(
            *order_totals(
                ["delivered_pos", "defect_pos", "customs_pos", "customs_days"]
            )
        )
    )
    measures = alias_columns(
        defect_rate=ratio_measure("defect_rate_pct"),
        avg_customs_days=safe_divide(F.col("customs_days"), F.col("customs_pos")),
    )
    return totals.select("country", "delivered_pos", "defect_pos", *measures)
