"""Lead-time statistics.

Lead times are whole days, so any number of orders can be pre-aggregated into a small histogram
before applying window functions or iterating.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.dates import month_index, year_month
from quayside.functions.numbers import (
    WIDE_INTEGER,
    population_stdev,
    safe_divide,
    scaled_variance,
    square,
)
from quayside.functions.records import alias_columns, record
from quayside.orders.cleaning import is_delivered, known_lead_time

PERCENTILES = {"p50_days": 50, "p90_days": 90, "p99_days": 99}


def filter_dated_deliveries(orders: DataFrame) -> DataFrame:
    """Return delivered orders that have both an order date and a delivery date."""
    return orders.filter(is_delivered() & known_lead_time().isNotNull())


def compute_monthly_trend(orders: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Compute mean lead time per supplier and order month.

    Also includes the prior month's mean and the trailing three-month mean.
    """
    monthly_totals = (
        orders.filter(is_delivered() & F.col("po_date").isNotNull())
        .groupBy("supplier_id", F.trunc("po_date", "month").alias("month"))
        .agg(*alias_columns(delivered_pos=F.count("*"), days=F.sum("lead_time_days")))
        .withColumn("month_no", month_index("month"))
    )

    def rolling_mean(start: int, end: int) -> Column:
        window = (
            Window.partitionBy("supplier_id")
            .orderBy("month_no")
            .rangeBetween(start, end)
        )
        return safe_divide(
            F.sum("days").over(window), F.sum("delivered_pos").over(window)
        )

    return monthly_totals.join(suppliers, "supplier_id").select(
        "supplier_id",
        "supplier_name",
        year_month(F.col("month")).alias("po_year_month"),
        "delivered_pos",
        *alias_columns(
            avg_lead_time_days=safe_divide(F.col("days"), F.col("delivered_pos")),
            prior_month_avg_days=rolling_mean(-1, -1),
            trailing_3m_avg_days=rolling_mean(-2, 0),
        ),
    )


def compute_route_quantiles(orders_with_origin: DataFrame) -> DataFrame:
    """Compute p50, p90 and p99 lead times per origin and freight mode, with subtotals.

    Lead-time histograms are mergeable like quantile sketches, but are smaller and exact.
    """
    route_keys = ["country", "freight_mode"]
    days = F.col("lead_time_days")
    frequency = F.col("orders")
    grouping_level = (
        F.when(F.grouping("country") == 1, "all")
        .when(F.grouping("freight_mode") == 1, "country")
        .otherwise("country,freight_mode")
    )
    histograms = (
        filter_dated_deliveries(orders_with_origin)
        .groupBy(*route_keys, days)
        .agg(F.count("*").alias("orders"))
        .groupingSets(
            [[*route_keys, days], ["country", days], [days]], *route_keys, days
        )
        .agg(*alias_columns(orders=F.sum(frequency), grouped_by=grouping_level))
    )
    window = Window.partitionBy("grouped_by", *route_keys)
    cumulative_counts = histograms.withColumns(
        {
            "up_to": F.sum(frequency).over(window.orderBy(days)),
            "order_count": F.sum(frequency).over(window),
        }
    )
    return cumulative_counts.groupBy("grouped_by", *route_keys, "order_count").agg(
        *[
            F.min(
                F.when(100 * F.col("up_to") >= percentile * F.col("order_count"), days)
            ).alias(name)
            for name, percentile in PERCENTILES.items()
        ]
    )


def compute_clipped_volatility(orders: DataFrame, max_stdevs: int = 3) -> DataFrame:
    """Compute each supplier's lead-time standard deviation before and after sigma clipping.

    Values more than ``max_stdevs`` standard deviations from the mean of the remaining values are
    removed until convergence. The iteration runs on the supplier's histogram within a single row,
    using integer arithmetic.
    """
    histograms = (
        filter_dated_deliveries(orders.dropna(subset="supplier_id"))
        .groupBy("supplier_id", F.col("lead_time_days").alias("days"))
        .agg(F.count("*").alias("orders"))
        .groupBy("supplier_id")
        .agg(F.collect_list(F.struct("days", "orders")).alias("cells"))
        .withColumn("raw", _moments(F.col("cells")))
    )

    def clip_outliers(state: Column, _: Column) -> Column:
        moments = state["sums"]
        threshold = max_stdevs**2 * scaled_variance(
            moments["orders"], moments["days"], moments["squares"]
        )

        def is_inlier(bucket: Column) -> Column:
            scaled_deviation = (
                moments["orders"] * bucket["days"] - moments["days"]
            ).cast(WIDE_INTEGER)
            return scaled_deviation * scaled_deviation <= threshold

        inliers = F.filter(state["cells"], is_inlier)
        next_state = record(
            cells=inliers,
            sums=_moments(inliers),
            before=moments["orders"],
            passes=state["passes"] + 1,
        )
        return F.when(state["before"] == moments["orders"], state).otherwise(next_state)

    # Every iteration but the last removes at least one bucket, so one per bucket is enough.
    initial_state = record(
        cells=F.col("cells"), sums=F.col("raw"), before=F.lit(0).cast("long"), passes=0
    )
    raw, clipped = F.col("raw"), F.col("end.sums")
    return histograms.withColumn(
        "end", F.aggregate("cells", initial_state, clip_outliers)
    ).select(
        "supplier_id",
        *alias_columns(
            order_count=raw["orders"],
            raw_stdev_days=population_stdev(raw["orders"], raw["days"], raw["squares"]),
            kept_orders=clipped["orders"],
            clipped_mean_days=safe_divide(clipped["days"], clipped["orders"]),
            clipped_stdev_days=population_stdev(
                clipped["orders"], clipped["days"], clipped["squares"]
            ),
            rounds=F.col("end.passes") - 1,
        ),
    )


def _moments(histogram: Column) -> Column:
    """Return the count, sum and sum of squares of the lead times in a histogram."""
    zero = F.lit(0).cast("long")
    return F.aggregate(
        histogram,
        record(orders=zero, days=zero, squares=zero.cast(WIDE_INTEGER)),
        lambda acc, bucket: record(
            orders=acc["orders"] + bucket["orders"],
            days=acc["days"] + bucket["orders"] * bucket["days"],
            squares=acc["squares"] + bucket["orders"] * square(bucket["days"]),
        ),
    )
