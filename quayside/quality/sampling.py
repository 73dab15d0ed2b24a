"""Sample orders for an invoice and duty audit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.numbers import safe_divide
from quayside.orders.cleaning import is_delivered
from quayside.sources.scratch import stage

DOUBLE_BITS = 53


def sample_by_spend(
    priced_orders: DataFrame, size: int = 1_000, seed: int = 0
) -> DataFrame:
    """Sample about ``size`` delivered orders, with probability proportional to landed spend.

    ``represented_spend`` is spend weighted by inverse inclusion probability, so findings can be
    extrapolated to total spend. Selection hashes the order id and the seed, so auditors can
    reproduce the sample regardless of data layout or task retries.
    """
    spend = F.col("landed_spend_usd")
    inclusion_probability = F.col("inclusion_probability")
    population = stage(
        priced_orders.filter(is_delivered() & (spend > 0)).select(
            "po_id", "supplier_id", spend
        )
    )
    total_spend = population.agg(F.sum(spend)).scalar()
    hash_bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "po_id"), 64 - DOUBLE_BITS)
    capped_probability = F.least(safe_divide(size * spend, total_spend), F.lit(1.0))
    return (
        population.withColumn("inclusion_probability", capped_probability)
        .filter(hash_bits / 2**DOUBLE_BITS < inclusion_probability)
        .withColumn("landed_spend_usd", spend.cast("double"))
        .withColumn("represented_spend", spend / inclusion_probability)
    )
