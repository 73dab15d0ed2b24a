"""Customs clearance time forecasts based on seasonal port congestion."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.dates import year_month
from quayside.functions.numbers import coalesce_zero, safe_divide
from quayside.functions.records import alias_columns
from quayside.orders.cleaning import is_delivered
from quayside.sources.scratch import stage

REFIT_ITERATIONS = 5
# Relative deviation of a monthly mean from the seasonal curve that remains at any sample size.
MONTHLY_NOISE_SCALE = 0.03
# A residual of this many standard errors halves a month's weight (standard Cauchy tuning).
CAUCHY_TUNING_CONSTANT = 2.385
# Ridge penalty on the seasonal terms, in orders; stabilises the fit for low-volume origins.
SEASONAL_SHRINKAGE = 2.0


def forecast_customs(
    orders_with_origin: DataFrame, cutoff: date, months: int = 6
) -> DataFrame:
    """Forecast mean clearance days per origin and month from ``cutoff``, alongside the actuals.

    Ports peak at different times of year, so an annual seasonal curve is fitted to each origin's
    monthly means. Outlier months are downweighted so one-off congestion is not fitted as seasonal.
    """
    days = F.col("customs_clearance_days")
    is_settled = F.greatest("po_date", "actual_delivery_date") < cutoff
    monthly = stage(
        orders_with_origin.dropna(subset=["country", "po_date", "actual_delivery_date"])
        .filter(is_delivered() & (days >= 0))
        .groupBy(
            "country",
            *alias_columns(month=F.trunc("po_date", "month"), settled=is_settled),
        )
        .agg(
            *alias_columns(
                orders=F.count("*"), mean_days=safe_divide(F.sum(days), F.count("*"))
            )
        )
    )
    horizon = F.array(
        *[F.add_months(F.lit(cutoff.replace(day=1)), step) for step in range(months)]
    )
    output_cols = alias_columns(
        po_year_month=year_month(F.col("month")),
        predicted_customs_days=F.round(
            F.greatest(_seasonal_prediction(), F.lit(0.0)), 6
        ),
        order_count=coalesce_zero("orders"),
        actual_customs_days=F.col("mean_days"),
    )
    return (
        _fit_robust_seasonality(monthly.filter("settled"))
        .withColumn("month", F.explode(horizon))
        .join(monthly.filter(~F.col("settled")), ["country", "month"], "left")
        .select("country", *output_cols)
    )


def _fourier_terms() -> tuple[Column, Column]:
    angle = F.month("month") * math.tau / 12
    return F.cos(angle), F.sin(angle)


def _seasonal_prediction() -> Column:
    cosine, sine = _fourier_terms()
    return F.col("level") + F.col("cosine_part") * cosine + F.col("sine_part") * sine


def _weighted_mean_by_origin(value: Column, weight: Column) -> Column:
    origin_window = Window.partitionBy("country")
    return F.sum(weight * value).over(origin_window) / F.sum(weight).over(origin_window)


def _fit_robust_seasonality(monthly: DataFrame) -> DataFrame:
    """Fit each origin's seasonal curve by iteratively reweighted least squares on monthly means.

    Clearance days are counts, so their variance is assumed to equal the origin's mean (``usual``).
    """
    order_count = F.col("orders")
    origin_mean = F.col("usual")
    base_weight = F.col("evidence")
    df = monthly.withColumn(
        "usual", _weighted_mean_by_origin(F.col("mean_days"), order_count)
    )
    df = df.withColumn(
        "evidence",
        order_count / (1 + order_count * origin_mean * MONTHLY_NOISE_SCALE**2),
    )
    squared_errors = coalesce_zero(
        F.try_divide(
            base_weight * F.pow(F.col("mean_days") - _seasonal_prediction(), 2),
            origin_mean,
        )
    )
    df = _fit_weighted_seasonality(df, base_weight)
    for _ in range(REFIT_ITERATIONS):
        df = _fit_weighted_seasonality(
            df, base_weight / (1 + squared_errors / CAUCHY_TUNING_CONSTANT**2)
        )
    return df.select("country", "level", "cosine_part", "sine_part").distinct()


def _fit_weighted_seasonality(df: DataFrame, weights: Column) -> DataFrame:
    """Add the origin's weighted least-squares seasonal coefficients to each monthly row."""
    weight = F.col("weight")
    terms = dict(zip("csy", (*_fourier_terms(), F.col("mean_days"))))
    pairs = ("cc", "ss", "cs", "cy", "sy")
    moments = {
        name: _weighted_mean_by_origin(value, weight) for name, value in terms.items()
    }
    moments |= {
        a + b: _weighted_mean_by_origin(terms[a] * terms[b], weight) for a, b in pairs
    }
    moments["ridge"] = SEASONAL_SHRINKAGE / F.sum(weight).over(
        Window.partitionBy("country")
    )

    # Solve the 2x2 normal equations built from the covariances of cosine (c), sine (s), days (y).
    cc, ss, cs, cy, sy = (F.col(a + b) - F.col(a) * F.col(b) for a, b in pairs)
    cc, ss = cc + F.col("ridge"), ss + F.col("ridge")
    cosine_coef = (ss * cy - cs * sy) / (cc * ss - cs * cs)
    sine_coef = (cc * sy - cs * cy) / (cc * ss - cs * cs)
    intercept = (
        F.col("y") - F.col("cosine_part") * F.col("c") - F.col("sine_part") * F.col("s")
    )
    return (
        df.withColumn("weight", weights)
        .withColumns(moments)
        .withColumns({"cosine_part": cosine_coef, "sine_part": sine_coef})
        .withColumn("level", intercept)
    )
