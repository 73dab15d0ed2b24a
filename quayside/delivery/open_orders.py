"""Ageing and daily balances of undelivered orders, which the scorecard excludes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.numbers import as_doubles, coalesce_zero, total
from quayside.functions.records import alias_columns, explode_structs, record
from quayside.orders.cleaning import is_delivered, is_on_order

# Maximum days overdue (inclusive) -> age bucket label.
AGE_BUCKETS = {0: "not_due", 7: "1-7", 30: "8-30", 90: "31-90"}
BALANCE_COLUMNS = ("outstanding_orders", "base_value", "tariff_dollars")


def age_open_orders(priced_orders: DataFrame, as_of: date) -> DataFrame:
    """Aggregate open and in-transit orders by supplier, status and days-overdue bucket."""
    days_overdue = F.datediff(F.lit(as_of), "promised_delivery_date")
    bucket = F.when(days_overdue.isNull(), "no_promise")
    for max_days, label in AGE_BUCKETS.items():
        bucket = bucket.when(days_overdue <= max_days, label)
    ageing_summary = (
        priced_orders.filter(is_on_order())
        .groupBy(
            "supplier_id", "po_status", bucket.otherwise("over_90").alias("age_bucket")
        )
        .agg(
            *alias_columns(
                order_count=F.count("*"),
                unpriced_orders=F.count_if(F.col("landed_spend_usd").isNull()),
                landed_value=total("landed_spend_usd"),
                tariff_dollars=total("tariff_dollars"),
                max_days_overdue=F.max(days_overdue),
            )
        )
    )
    return as_doubles(ageing_summary)


def compute_daily_outstanding(
    priced_orders: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Compute the count, value and duty of outstanding orders per origin and day.

    To avoid exploding orders into one row per outstanding day, each order emits a +1 event when
    placed and a -1 event when delivered. The daily balance is then a running sum over at most one
    row per origin and day.
    """
    if first_day > last_day:
        raise ValueError(f"the first day {first_day} lies after the last, {last_day}")
    order_date = F.col("po_date")
    delivery_date = F.col("actual_delivery_date")
    has_close_event = is_delivered() & (delivery_date > order_date)
    has_open_event = has_close_event | (is_on_order() & order_date.isNotNull())

    def build_event(condition: Column, event_date: Column, sign: int) -> Column:
        """Build a balance event. Inapplicable events get a null sign to retain the country."""
        is_applicable = condition & (event_date <= last_day)
        effective_date = F.greatest(F.when(is_applicable, event_date), F.lit(first_day))
        return record(day=effective_date, sign=F.when(is_applicable, sign))

    events = explode_structs(
        [
            build_event(has_open_event, order_date, 1),
            build_event(has_close_event, delivery_date, -1),
        ]
    )
    amounts = (F.lit(1), F.col("base_spend_usd"), F.col("tariff_dollars"))
    delta_aggs = [
        total(F.col("sign") * amount).alias(name)
        for name, amount in zip(BALANCE_COLUMNS, amounts)
    ]
    daily_deltas = (
        priced_orders.select("*", events).groupBy("country", "day").agg(*delta_aggs)
    )
    window = Window.partitionBy("country").orderBy("day")
    balance_intervals = daily_deltas.select(
        "country",
        "day",
        *[F.sum(name).over(window).alias(name) for name in BALANCE_COLUMNS],
        *alias_columns(
            since=F.when(F.row_number().over(window) == 1, first_day).otherwise(
                F.col("day")
            ),
            until=F.coalesce(
                F.date_sub(F.lead("day").over(window), 1), F.lit(last_day)
            ),
        ),
    )
    is_effective = F.col("as_of_date") >= F.col("day")
    daily_balances = balance_intervals.withColumn(
        "as_of_date", F.explode(F.sequence("since", "until"))
    ).select(
        "country",
        "as_of_date",
        *[
            coalesce_zero(F.when(is_effective, F.col(name))).alias(name)
            for name in BALANCE_COLUMNS
        ],
    )
    return as_doubles(daily_balances)
