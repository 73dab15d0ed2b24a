"""Anomaly detection for deliveries that took far longer than similar orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.models.effects import EffectsModel
from quayside.models.order_outcomes import LEAD_TIME_FACTORS, order_features
from quayside.operators.running import with_row_numbers
from quayside.orders.cleaning import is_delivered, known_lead_time
from quayside.sources.scratch import stage


def flag_slow_deliveries(orders_with_origin: DataFrame, percent: int = 1) -> DataFrame:
    """Return deliveries with their expected lead time, flagging the top ``percent`` by residual.

    The promised date is ignored, so a supplier cannot mask a delay by quoting a long lead time.
    """
    valid_orders = orders_with_origin.filter(is_delivered() & (known_lead_time() >= 0))
    deliveries = stage(valid_orders.select(*order_features(), "lead_time_days"))
    days = F.col("lead_time_days")
    model = EffectsModel.fit(deliveries, days, LEAD_TIME_FACTORS)
    scored = stage(
        model.predict(deliveries, "expected_days").select(
            "po_id",
            days,
            "expected_days",
            (days - F.col("expected_days")).alias("excess_days"),
        )
    )
    return scored.withColumn("is_anomaly", _is_among_slowest(scored, percent))


def _is_among_slowest(scored: DataFrame, percent: int) -> Column:
    """Return a predicate matching exactly the top ``percent`` of rows by excess days, rounded up.

    Ties are broken by lowest ``po_id``. An approximate percentile prefilters to twice that share,
    a margin well above its error, so only those rows are ranked to find the boundary row.
    """
    excess = F.col("excess_days")
    percentile = F.percentile_approx(excess, max(0.0, 1 - 2 * percent / 100))
    row_count, threshold = scored.agg(F.count("*"), percentile).first()
    anomaly_count = -(-row_count * percent // 100)
    if anomaly_count == 0:
        return F.lit(False)
    ranked = with_row_numbers(
        scored.filter(excess >= threshold), [excess.desc(), "po_id"], "place"
    )
    boundary = ranked.filter(F.col("place") == anomaly_count).first()
    is_included_tie = (excess == boundary.excess_days) & (
        F.col("po_id") <= boundary.po_id
    )
    return (excess > boundary.excess_days) | is_included_tie
