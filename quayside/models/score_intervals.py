"""Bootstrap confidence intervals for the risk score."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.orders.cleaning import is_delivered
from quayside.scoring.measures import order_totals, summed_totals
from quayside.scoring.risk import risk_score
from quayside.settings import RiskModel

NUM_RESAMPLES = 400
MAX_BUCKETS = 1_024
MIN_DELIVERIES = 20
RESAMPLED_COLUMNS = (
    "delivered_pos",
    "on_time_pos",
    "defect_pos",
    "lead_days",
    "lead_days_squared",
    "base_spend",
    "duty",
)


def score_intervals(
    priced_orders: DataFrame, model: RiskModel = RiskModel()
) -> DataFrame:
    """Bootstrap the 5th and 95th percentiles of each risk score and its probability of being Red.

    A supplier's orders are hashed into at most ``MAX_BUCKETS`` buckets, and the bucket totals are
    resampled. For a small supplier nearly every order has its own bucket, and for a large one the
    totals reflect the variance of the orders, so work per supplier is bounded without dropping
    any order. Suppliers with fewer than ``MIN_DELIVERIES`` deliveries get a null interval.
    """
    bucket = F.pmod(F.xxhash64("po_id"), F.lit(MAX_BUCKETS)).alias("bucket")
    bucket_totals = F.array(*[F.col(name).cast("double") for name in RESAMPLED_COLUMNS])
    flattened_totals = F.flatten(F.sort_array(F.collect_list(bucket_totals)))
    suppliers = (
        priced_orders.filter(is_delivered() & F.col("known_supplier"))
        .groupBy("supplier_id", bucket)
        .agg(*order_totals(RESAMPLED_COLUMNS))
        .groupBy("supplier_id")
        .agg(*summed_totals(RESAMPLED_COLUMNS), flattened_totals.alias("buckets"))
    )
    buckets = F.when(F.col("delivered_pos") >= MIN_DELIVERIES, F.col("buckets"))
    interval = _bootstrap(buckets, F.xxhash64("supplier_id"), model)
    return suppliers.withColumn("interval", interval).select(
        "supplier_id",
        "delivered_pos",
        risk_score(model).cast("double").alias("composite_risk_score"),
        "interval.*",
    )


def _bootstrap(buckets: Column, seed: Column, model: RiskModel) -> Column:
    """Resample each supplier's bucket totals in an Arrow UDF.

    The closure captures only plain values, so executors need NumPy but not this package.
    """
    weights = list(model.weights.values())
    cap = model.volatility_cap_days
    red_threshold = model.red_from - 0.05
    num_cols = len(RESAMPLED_COLUMNS)
    resamples = NUM_RESAMPLES
    fields = ("score_low", "score_high", "red_probability")

    def compute_interval(
        totals: np.ndarray, rng: np.random.Generator
    ) -> tuple[float, float, float]:
        size = len(totals)
        draws = (
            rng.integers(size, size=(resamples, size))
            + size * np.arange(resamples)[:, None]
        )
        draw_counts = np.bincount(draws.ravel(), minlength=draws.size).reshape(
            draws.shape
        )
        orders, on_time, defective, days, days_squared, base_spend, duty = (
            draw_counts @ totals
        ).T
        stdev = np.sqrt(np.maximum(days_squared / orders - (days / orders) ** 2, 0))
        exposure = np.divide(
            duty, base_spend, out=np.zeros(resamples), where=base_spend > 0
        )
        penalties = [
            1 - on_time / orders,
            np.minimum(stdev / cap, 1),
            exposure,
            defective / orders,
        ]
        scores = 100 * np.dot(weights, penalties)
        return *np.quantile(scores, [0.05, 0.95]), np.mean(scores >= red_threshold)

    def bootstrap_batch(bucket_lists: pa.Array, seeds: pa.Array) -> pa.Array:
        intervals = [
            (
                compute_interval(
                    totals.values.to_numpy().reshape(-1, num_cols),
                    np.random.default_rng(abs(row_seed)),
                )
                if totals.is_valid
                else None
            )
            for totals, row_seed in zip(bucket_lists, seeds.to_pylist())
        ]
        return pa.array(intervals, pa.struct(dict.fromkeys(fields, pa.float64())))

    return F.arrow_udf(bootstrap_batch, ", ".join(f"{name} double" for name in fields))(
        buckets, seed
    )
