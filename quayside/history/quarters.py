"""Score each quarter independently, so past performance does not mask recent deterioration."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.dates import year_quarter
from quayside.functions.numbers import as_doubles
from quayside.functions.records import alias_columns
from quayside.history import alerts
from quayside.history.changes import metrics_struct, with_deltas
from quayside.orders.cleaning import is_delivered
from quayside.scoring.measures import order_totals, summed_totals, with_rounded_measures
from quayside.scoring.risk import with_score
from quayside.settings import AlertLimits, RiskModel
from quayside.sources.schemas import RED
from quayside.sources.scratch import stage

QUARTER_FLAGS = {
    "tier_changed": alerts.TIER_MIGRATION,
    "score_surge": alerts.SCORE_SURGE,
    "delivery_drop": alerts.DELIVERY_DROP,
    "quality_warning": alerts.QUALITY_WARNING,
}


def _aggregate_by_quarter(priced_orders: DataFrame, *extra_keys: Column) -> DataFrame:
    is_eligible = (
        is_delivered() & F.col("known_supplier") & F.col("po_date").isNotNull()
    )
    group_keys = (
        "supplier_id",
        F.trunc("po_date", "quarter").alias("quarter"),
        *extra_keys,
    )
    return priced_orders.filter(is_eligible).groupBy(*group_keys).agg(*order_totals())


def _score_quarters(priced_orders: DataFrame, model: RiskModel) -> DataFrame:
    """Build one scorecard row per known supplier and order quarter with deliveries.

    ``prior`` holds the metrics from the supplier's previous row, and ``follows`` indicates whether
    that row is from the immediately preceding quarter.
    """
    quarter = F.col("quarter")
    totals = _aggregate_by_quarter(priced_orders)
    supplier_window = Window.partitionBy("supplier_id").orderBy(quarter)
    return with_rounded_measures(with_score(totals, model)).withColumns(
        {
            "po_quarter": year_quarter(quarter),
            "prior": F.lag(metrics_struct()).over(supplier_window),
            "follows": F.add_months(F.lag(quarter).over(supplier_window), 3).eqNullSafe(
                quarter
            ),
        }
    )


def build_quarterly_review(
    priced_orders: DataFrame,
    model: RiskModel = RiskModel(),
    limits: AlertLimits = AlertLimits(),
) -> DataFrame:
    """Score each supplier per quarter and apply the alert rules to quarter-over-quarter changes."""
    has_prior = F.col("follows")
    review = with_deltas(_score_quarters(priced_orders, model)).select(
        "supplier_id",
        "po_quarter",
        "delivered_pos",
        "on_time_rate",
        "defect_rate_pct",
        "composite_risk_score",
        "rag_status",
        F.when(has_prior, F.col("prior_risk_score")).alias("prior_risk_score"),
        *[
            (has_prior & rule.fires(limits)).alias(flag)
            for flag, rule in QUARTER_FLAGS.items()
        ],
    )
    return as_doubles(review)


def backtest_tiers(
    priced_orders: DataFrame, model: RiskModel = RiskModel()
) -> DataFrame:
    """Aggregate each quarter's supplier performance by the previous quarter's tier.

    If the tiers are predictive, last quarter's Red suppliers have higher late-delivery and defect
    rates than its Green ones. To avoid look-ahead bias, a tier uses only the quarter's orders that
    were delivered by quarter end. Rates are pooled over the next quarter's orders.
    """
    next_quarter_start = F.add_months(F.trunc("po_date", "quarter"), 3)
    delivered_in_quarter = (F.col("actual_delivery_date") < next_quarter_start).alias(
        "in_time"
    )
    totals = stage(_aggregate_by_quarter(priced_orders, delivered_in_quarter))
    tier = F.col("rag_status")
    prior_tier = F.col("prior_rag")
    predicted_tiers = with_score(totals.filter("in_time"), model).select(
        "supplier_id",
        *alias_columns(quarter=F.add_months("quarter", 3), prior_rag=tier),
    )
    outcome_counts = alias_columns(
        suppliers=F.count("*"),
        same_tier_suppliers=F.count_if(tier == prior_tier),
        red_suppliers=F.count_if(tier == RED),
    )
    cohorts = (
        with_score(
            totals.groupBy("supplier_id", "quarter").agg(*summed_totals()), model
        )
        .join(predicted_tiers, ["supplier_id", "quarter"])
        .groupBy(year_quarter(F.col("quarter")).alias("po_quarter"), prior_tier)
        .agg(*outcome_counts, *summed_totals())
    )
    results = with_rounded_measures(cohorts).select(
        "po_quarter",
        "prior_rag",
        "suppliers",
        "same_tier_suppliers",
        "red_suppliers",
        "delivered_pos",
        "on_time_rate",
        "defect_rate_pct",
    )
    return as_doubles(results)
