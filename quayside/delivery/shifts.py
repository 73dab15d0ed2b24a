"""Change-point detection for sustained shifts in a supplier's on-time delivery rate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.dates import year_month
from quayside.functions.numbers import safe_divide
from quayside.functions.records import alias_columns
from quayside.operators.top_rows import top_n_per_key
from quayside.orders.cleaning import is_delivered

# Number of months with deliveries used to estimate a supplier's initial and latest on-time rates.
MIN_SEGMENT_MONTHS = 3
Z_SCORE_DECIMALS = 6


def detect_on_time_change_points(orders: DataFrame, min_z: float = 3.5) -> DataFrame:
    """Find the order month with the most significant change in each supplier's on-time rate.

    Every month is a candidate change point, scored by a likelihood-ratio test of all earlier
    orders against those from that month onward. Unlike the usual z-test, this does not overstate
    significance on small samples, so no minimum order count is needed. The best candidate is
    reported if the magnitude of its signed root statistic reaches ``min_z``, which is set high to
    account for multiple comparisons.

    The change must also be sustained: the supplier's first months must be closer to the old rate,
    and its latest months closer to the new one. This excludes both ends of a temporary dip. Orders
    are pre-aggregated, so each window partition has at most one row per calendar month.
    """
    monthly_counts = (
        orders.filter(is_delivered())
        .dropna(subset=["supplier_id", "po_date"])
        .groupBy("supplier_id", year_month(F.col("po_date")).alias("shift_month"))
        .agg(*alias_columns(orders=F.count("*"), on_time=F.sum("on_time_flag")))
    )
    supplier_window = Window.partitionBy("supplier_id")
    asc_window = supplier_window.orderBy("shift_month")
    desc_window = supplier_window.orderBy(F.desc("shift_month"))
    before_window = asc_window.rowsBetween(Window.unboundedPreceding, -1)
    after_window = desc_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    boundary_flags = {
        "is_first": F.row_number().over(asc_window) <= MIN_SEGMENT_MONTHS,
        "is_latest": F.row_number().over(desc_window) <= MIN_SEGMENT_MONTHS,
    }
    segments = {
        "before": (before_window, F.lit(True)),
        "after": (after_window, F.lit(True)),
        "first": (before_window, F.col("is_first")),
        "latest": (after_window, F.col("is_latest")),
    }
    segment_totals = {
        f"{metric}_{segment}": F.sum(F.when(condition, F.col(metric))).over(window)
        for segment, (window, condition) in segments.items()
        for metric in ("orders", "on_time")
    }

    rate_before, rate_after, initial_rate, latest_rate = map(_on_time_rate, segments)
    direction = F.signum(rate_after - rate_before)
    midpoint = (rate_before + rate_after) / 2
    margin = F.least(
        direction * (midpoint - initial_rate), direction * (latest_rate - midpoint)
    )
    z_score = F.round(direction * F.sqrt(F.abs(_likelihood_ratio())), Z_SCORE_DECIMALS)
    stat_columns = alias_columns(
        on_time_rate_before=rate_before, on_time_rate_after=rate_after, z_score=z_score
    )
    candidates = (
        monthly_counts.withColumns(boundary_flags)
        .withColumns(segment_totals)
        .filter(F.round(margin, Z_SCORE_DECIMALS) > 0)
        .select(
            "supplier_id", "shift_month", "orders_before", "orders_after", *stat_columns
        )
        .filter(F.abs("z_score") >= min_z)
    )
    return top_n_per_key(
        candidates, ["supplier_id"], [F.abs("z_score").desc(), "shift_month"]
    )


def _on_time_rate(stretch: str) -> Column:
    return safe_divide(F.col(f"on_time_{stretch}"), F.col(f"orders_{stretch}"))


def _likelihood_ratio() -> Column:
    """Return the G statistic for on-time and late counts before and after a change point."""

    def log_likelihood(on_time_count: Column, order_count: Column) -> Column:
        counts = on_time_count, order_count - on_time_count
        return sum(
            F.when(n > 0, n * F.log(safe_divide(n, order_count))).otherwise(0)
            for n in counts
        )

    segments = [
        (F.col(f"on_time_{segment}"), F.col(f"orders_{segment}"))
        for segment in ("before", "after")
    ]
    return 2 * (
        log_likelihood(*segments[0])
        + log_likelihood(*segments[1])
        - log_likelihood(*map(sum, zip(*segments)))
    )
