"""KPI reports for analysts.

These intentionally differ from the scorecard: most merge suppliers with the same name, all exclude
suppliers without deliveries, an order with a missing date has a null lead time instead of 0, and
the cost reports exclude orders without a price or a listed tariff rate.

Orders are pre-aggregated by supplier id before joining supplier names, so large suppliers do not
skew the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.numbers import (
    as_doubles,
    coalesce_zero,
    population_stdev,
    safe_divide,
    rounded_mean,
    rounded_ratio,
    square,
)
from quayside.functions.records import alias_columns
from quayside.orders.cleaning import is_defective, is_delivered, known_lead_time
from quayside.quality.defects import aggregate_findings_by_order
from quayside.scoring.risk import risk_score, risk_tier
from quayside.settings import RiskModel


def _sum_deliveries(
    orders: DataFrame, suppliers: DataFrame, by: Sequence[str], **sum_inputs: Column
) -> DataFrame:
    """Sum ``sum_inputs`` and count ``delivered_pos``, grouped by supplier master columns."""
    sum_inputs = {"delivered_pos": F.lit(1), **sum_inputs}
    return (
        orders.filter(is_delivered())
        .groupBy("supplier_id")
        .agg(*[F.sum(expr).alias(name) for name, expr in sum_inputs.items()])
        .join(suppliers, "supplier_id")
        .groupBy(*by)
        .agg(*[F.sum(name).alias(name) for name in sum_inputs])
    )


def _per_delivery(column_name: str, decimals: int, scale: int = 1) -> Column:
    return rounded_ratio(scale * F.col(column_name), F.col("delivered_pos"), decimals)


def _lead_time_sum_inputs() -> dict[str, Column]:
    days = known_lead_time()
    return {
        "timed_pos": days.isNotNull().cast("int"),
        "days": days,
        "days_squared": square(days),
    }


def _lead_time_stdev() -> Column:
    return population_stdev(F.col("timed_pos"), F.col("days"), F.col("days_squared"))


def _lead_time_stats() -> list[Column]:
    return alias_columns(
        avg_lead_time_days=rounded_mean(F.col("days"), F.col("timed_pos"), 1),
        lead_time_stdev_days=F.round(_lead_time_stdev(), 1),
    )


def _filter_known_price_and_rate(priced_orders: DataFrame) -> DataFrame:
    return priced_orders.dropna(subset=["unit_cost_usd", "listed_rate"])


def on_time_report(orders: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Return the on-time delivery rate by supplier name, country and region, highest first."""
    group_cols = ["supplier_name", "country", "region"]
    totals = _sum_deliveries(
        orders, suppliers, group_cols, on_time_pos=F.col("on_time_flag")
    )
    report = totals.withColumn(
        "on_time_rate_pct", _per_delivery("on_time_pos", 2, scale=100)
    )
    return as_doubles(report).orderBy(F.desc("on_time_rate_pct"), *group_cols)


def lead_time_report(orders: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Return lead time mean and standard deviation by supplier name, most volatile first."""
    totals = _sum_deliveries(
        orders, suppliers, ["supplier_name"], **_lead_time_sum_inputs()
    )
    delivery_count = F.col("delivered_pos").alias("n_pos")
    report = totals.select("supplier_name", delivery_count, *_lead_time_stats())
    return as_doubles(report).orderBy(F.desc("lead_time_stdev_days"), "supplier_name")


def landed_cost_report(priced_orders: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Compare quoted and landed cost by supplier name, highest landed spend first.

    Averages are per order and are not weighted by quantity.
    """
    totals = _sum_deliveries(
        _filter_known_price_and_rate(priced_orders),
        suppliers,
        ["supplier_name"],
        quoted=F.col("unit_cost_usd"),
        rates=F.col("listed_rate"),
        landed=F.col("landed_cost_per_unit"),
        base=F.col("base_spend_usd"),
        duty=F.col("tariff_dollars"),
    )
    measures = alias_columns(
        avg_quoted_unit_cost=_per_delivery("quoted", 2),
        avg_tariff_rate_pct=_per_delivery("rates", 1, scale=100),
        avg_landed_cost_per_unit=_per_delivery("landed", 2),
        total_base_spend=F.round("base", 2),
        total_landed_spend=F.round(F.col("base") + F.col("duty"), 2),
        total_tariff_dollars=F.round("duty", 2),
    )
    report = as_doubles(totals.select("supplier_name", *measures))
    return report.orderBy(F.desc("total_landed_spend"), "supplier_name")


def defect_report(
    orders: DataFrame, suppliers: DataFrame, defects: DataFrame
) -> DataFrame:
    """Return the defect rate and defective units by supplier name, highest rate first.

    ``defect_pos_fanout`` counts a flagged order once per finding, reproducing the fan-out of a
    direct join with the inspection log. Use it to reconcile with reports built that way.
    """
    totals = _sum_deliveries(
        orders.join(aggregate_findings_by_order(defects), "po_id", "left"),
        suppliers,
        ["supplier_name"],
        defect_pos=F.when(is_defective(), 1).otherwise(0),
        total_defect_units=coalesce_zero("defect_units"),
        defect_pos_fanout=F.when(
            is_defective(), F.coalesce("findings", F.lit(1))
        ).otherwise(0),
    )
    report = totals.select(
        "supplier_name",
        "delivered_pos",
        "defect_pos",
        _per_delivery("defect_pos", 2, scale=100).alias("defect_rate_pct"),
        "total_defect_units",
        "defect_pos_fanout",
    )
    return as_doubles(report).orderBy(F.desc("defect_rate_pct"), "supplier_name")


def priced_score_report(
    priced_orders: DataFrame, suppliers: DataFrame, model: RiskModel = RiskModel()
) -> DataFrame:
    """Score suppliers using only orders with a known price and tariff, lowest risk first.

    Missing measures do not default to 0: a supplier with a null measure gets a null score.
    """
    group_cols = ["supplier_id", "supplier_name", "country"]
    totals = _sum_deliveries(
        _filter_known_price_and_rate(priced_orders),
        suppliers,
        group_cols,
        on_time_pos=F.col("on_time_flag"),
        defect_pos=F.when(is_defective(), 1).otherwise(0),
        base=F.col("base_spend_usd"),
        duty=F.col("tariff_dollars"),
        **_lead_time_sum_inputs(),
    )
    base_spend, duty = F.col("base"), F.col("duty")
    stdev = _lead_time_stdev()
    score = F.when(
        stdev.isNotNull(),
        risk_score(model, exposure=safe_divide(duty, base_spend), stdev=stdev),
    )
    report = totals.select(
        *group_cols,
        _per_delivery("on_time_pos", 1, scale=100).alias("on_time_pct"),
        *_lead_time_stats(),
        *alias_columns(
            base_spend=F.round(base_spend, 2),
            landed_spend=F.round(base_spend + duty, 2),
            tariff_exposure_pct=rounded_ratio(100 * duty, base_spend, 1),
            defect_rate_pct=_per_delivery("defect_pos", 1, scale=100),
            composite_risk_score=score,
        ),
    ).withColumn("rag_status", risk_tier(F.col("composite_risk_score"), model))
    return as_doubles(report).orderBy(
        F.asc_nulls_last("composite_risk_score"), "supplier_id"
    )
