"""Pareto frontier of offers by price, on-time rate, lead time volatility and defect rate.

Offers with identical metrics are deduplicated into one candidate. Candidates are grouped into small
blocks, where most are already dominated, and the block size grows while pruning remains effective.
The remaining candidates are compared across blocks to find the frontier, and all offers are then
compared with the frontier's blocks. Neither a product nor its frontier has to fit in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.numbers import as_doubles
from quayside.functions.records import alias_columns
from quayside.operators.joins import lookup_join
from quayside.sources.scratch import stage
from quayside.sourcing.offers import offer_aggregates, aggregate_with_supplier_risk

SUPPLIER_MEASURES = ("on_time_rate", "lead_time_stdev_days", "defect_rate_pct")
OFFERS_PER_BLOCK = 128
# Block size multiplier per pass, and the maximum multiple of the initial block size.
BLOCK_GROWTH, MAX_BLOCK_GROWTH = 4, 16


def compute_pareto_frontier(
    priced_orders: DataFrame, block_offers: int = OFFERS_PER_BLOCK
) -> DataFrame:
    """Flag each offer as ``on_frontier``, or report the cheapest frontier offer dominating it."""
    scored = aggregate_with_supplier_risk(
        priced_orders, offer_aggregates(), figures=SUPPLIER_MEASURES
    )
    offer = F.struct("landed_price", "supplier_id", "units", *SUPPLIER_MEASURES).alias(
        "offer"
    )
    offers = stage(scored.dropna(subset="units").select("hs_code", offer))

    better_offer = F.col("better")
    max_block_size = block_offers * MAX_BLOCK_GROWTH
    candidates = _prune_dominated_offers(
        _deduplicate_offers(offers), block_offers, max_block_size
    )
    frontier = stage(
        _with_better(candidates, candidates, max_block_size).filter(
            better_offer.isNull()
        )
    )

    price_diff = F.col("offer.landed_price") - better_offer["landed_price"]
    comparison_columns = alias_columns(
        on_frontier=better_offer.isNull(),
        better_supplier_id=better_offer["supplier_id"],
        saving_usd=F.col("offer.units") * price_diff,
    )
    offer_columns = (
        "hs_code",
        "supplier_id",
        "units",
        "landed_price",
        *SUPPLIER_MEASURES,
    )
    compared = _with_better(offers, frontier, max_block_size).select("*", "offer.*")
    return as_doubles(compared.select(*offer_columns, *comparison_columns))


def _deduplicate_offers(offers: DataFrame) -> DataFrame:
    """Deduplicate each product's offers on all four metrics, keeping the lowest supplier ID."""
    flattened = offers.select("hs_code", "offer.*")
    deduplicated = flattened.groupBy("hs_code", "landed_price", *SUPPLIER_MEASURES).agg(
        F.min("supplier_id").alias("supplier_id")
    )
    # Price and supplier come first so that the minimum struct is the preferred offer.
    offer = F.struct("landed_price", "supplier_id", *SUPPLIER_MEASURES).alias("offer")
    return stage(deduplicated.select("hs_code", offer))


def _prune_dominated_offers(
    offers: DataFrame, block_offers: int, max_block_size: int
) -> DataFrame:
    """Repeatedly drop offers that are dominated within their block.

    Stop when every product fits in one block, or when a pass at ``max_block_size`` fails to halve
    the largest per-product offer count.
    """
    non_dominated = F.filter(
        "rivals", lambda x: ~F.exists("rivals", lambda y: _dominates(y, x))
    )
    prev_max = None
    while True:
        blocks = _group_into_blocks(offers, block_offers)
        offers = stage(
            blocks.select("hs_code", F.explode(non_dominated).alias("offer"))
        )
        max_count = (
            offers.groupBy("hs_code").count().agg(F.max("count")).first()[0] or 0
        )
        stalled = (
            block_offers == max_block_size
            and prev_max is not None
            and 2 * max_count > prev_max
        )
        prev_max = max_count
        block_offers = min(block_offers * BLOCK_GROWTH, max_block_size)
        if stalled or max_count <= block_offers:
            return offers


def _dominates(candidate: Column, offer: Column) -> Column:
    lower_is_better = ("landed_price", "lead_time_stdev_days", "defect_rate_pct")
    no_worse = candidate["on_time_rate"] >= offer["on_time_rate"]
    differs = candidate["on_time_rate"] != offer["on_time_rate"]
    for metric in lower_is_better:
        no_worse &= candidate[metric] <= offer[metric]
        differs |= candidate[metric] != offer[metric]
    return no_worse & differs


def _group_into_blocks(offers: DataFrame, block_offers: int) -> DataFrame:
    """Hash each product's offers into ``rivals`` arrays of about ``block_offers`` elements."""
    block_counts = offers.groupBy("hs_code").agg(
        F.ceil(F.count("*") / block_offers).alias("blocks")
    )
    joined = lookup_join(
        offers, block_counts, ["hs_code"], "offer", "inner", like=offers
    )
    blocks = joined.groupBy(
        "hs_code", F.pmod(F.xxhash64("offer"), "blocks").alias("block")
    )
    return blocks.agg(F.collect_list("offer").alias("rivals")).drop("block")


def _with_better(offers: DataFrame, rivals: DataFrame, block_offers: int) -> DataFrame:
    """Add ``better``: the cheapest dominating offer for the same product in ``rivals``, or null."""
    joined = lookup_join(
        offers,
        _group_into_blocks(rivals, block_offers),
        ["hs_code"],
        "offer",
        "inner",
        offers,
    )
    cheapest = F.array_min(
        F.filter("rivals", lambda rival: _dominates(rival, F.col("offer")))
    )
    # The aggregation sorts its input, so drop the ``rivals`` arrays first.
    block_results = joined.select("hs_code", "offer", cheapest.alias("better"))
    return block_results.groupBy("hs_code", "offer").agg(
        F.min("better").alias("better")
    )
