"""Switching from Red to Green suppliers. Both public functions take ``score_offers`` output."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.numbers import as_doubles, coalesce_zero
from quayside.functions.records import alias_columns
from quayside.operators.joins import lookup_join, union_all
from quayside.operators.running import with_running_sums
from quayside.operators.top_rows import top_n_per_key
from quayside.sources.schemas import GREEN, RED
from quayside.sources.scratch import stage

# Larger than any real order volume, but small enough not to overflow a 64-bit sum.
UNLIMITED_CAPACITY = 2**62


def shortlist_alternatives(offers: DataFrame, top_n: int = 3) -> DataFrame:
    """For each Red offer, return the cheapest Green offers of that product from other countries.

    Avoids a pairwise join of Red and Green offers. Only each country's best ``top_n`` offers can
    qualify, and excluding one country removes at most ``top_n`` of them, so the best ``2 * top_n``
    candidates cover every Red offer of the product.
    """
    sort_columns = ["landed_price", "composite_risk_score", "supplier_id"]
    green_offers = offers.filter(F.col("rag_status") == GREEN)
    top_per_country = top_n_per_key(
        green_offers, ["hs_code", "country"], sort_columns, top_n
    )
    candidates = (
        top_n_per_key(top_per_country, ["hs_code"], sort_columns, 2 * top_n)
        .groupBy("hs_code")
        .agg(
            F.sort_array(F.collect_list(F.struct(*sort_columns, "country"))).alias(
                "finalists"
            )
        )
    )
    red_offers = lookup_join(
        offers.filter(F.col("rag_status") == RED),
        candidates,
        ["hs_code"],
        "supplier_id",
    )
    eligible = F.filter(
        "finalists", lambda offer: ~offer["country"].eqNullSafe(F.col("country"))
    )
    shortlist = F.slice(eligible, 1, top_n)
    exploded = red_offers.select(
        "*", F.posexplode_outer(shortlist).alias("place", "other")
    )
    output_columns = alias_columns(
        choice_no=coalesce_zero(F.col("place") + 1),
        landed_price=F.col("landed_price"),
        alternate_supplier_id=F.col("other.supplier_id"),
        alternate_country=F.col("other.country"),
        alternate_risk_score=F.col("other.composite_risk_score"),
        alternate_landed_price=F.col("other.landed_price"),
        saving_usd=F.col("units")
        * (F.col("landed_price") - F.col("other.landed_price")),
    )
    return as_doubles(exploded.select("supplier_id", "hs_code", *output_columns))


def reallocate_volume(offers: DataFrame) -> DataFrame:
    """Reallocate each product's Red volume, riskiest first, to Green suppliers, cheapest first.

    A Green supplier's spare capacity is half its own volume. Units that cannot be allocated have
    a null ``to_supplier_id``.

    Equivalent to a greedy allocation, without iterating. Running sums assign an interval of units
    to each source (``giver``) and target (``taker``) supplier. Each segment between consecutive
    endpoints is one transfer between the source and target whose intervals contain it.
    """
    queues = _build_allocation_queues(offers)
    transfers = breakpoints = _allocation_breakpoints(queues)
    for side, side_filter in (("giver", F.col("gives")), ("taker", ~F.col("gives"))):
        join_keys = ["hs_code", f"{side}_place"]
        supplier = F.struct("supplier_id", "landed_price", "start")
        suppliers = (
            queues.filter(side_filter)
            .select("hs_code", "place", supplier)
            .toDF(*join_keys, side)
        )
        transfers = lookup_join(
            transfers, suppliers, join_keys, "cut", "inner", like=breakpoints
        )

    units = F.col("cut") - F.greatest("giver.start", "taker.start")
    price_change = F.col("taker.landed_price") - F.col("giver.landed_price")
    return transfers.select(
        "hs_code",
        *alias_columns(
            from_supplier_id=F.col("giver.supplier_id"),
            to_supplier_id=F.col("taker.supplier_id"),
            units=units,
            cost_change_usd=(units * price_change).cast("double"),
        ),
    )


def _build_allocation_queues(offers: DataFrame) -> DataFrame:
    """Queue each product's sources and targets, with position (``place``), ``start`` and ``end``.

    Each product's last target is a sentinel row with a null supplier and unlimited capacity.
    """
    is_source = F.col("rag_status") == RED
    suppliers = offers.filter(F.col("rag_status").isin(RED, GREEN)).select(
        "hs_code",
        "supplier_id",
        "landed_price",
        *alias_columns(
            gives=is_source,
            length=F.when(is_source, F.col("units")).otherwise(
                F.shiftright("units", 1)
            ),
            priority=F.when(is_source, -F.col("composite_risk_score")).otherwise(
                F.col("landed_price")
            ),
        ),
    )
    sentinels = suppliers.select(
        "hs_code", *alias_columns(gives=False, length=UNLIMITED_CAPACITY)
    ).distinct()
    queues = with_running_sums(
        union_all([suppliers.filter(F.col("length") > 0), sentinels]),
        by=["hs_code", "gives"],
        order=[F.asc_nulls_last("priority"), "supplier_id"],
        sums={"place": F.lit(1), "end": F.col("length")},
    )
    start = (F.col("end") - F.col("length")).alias("start")
    return stage(
        queues.select(
            "hs_code", "gives", "place", "supplier_id", "landed_price", start, "end"
        )
    )


def _allocation_breakpoints(queues: DataFrame) -> DataFrame:
    """Return each interval endpoint with the source and target queue positions just before it."""
    is_source = F.col("gives")
    source_ends = F.col("giver_ends")
    target_ends = F.col("taker_ends")
    endpoints = queues.groupBy("hs_code", F.col("end").alias("cut")).agg(
        *alias_columns(
            giver_ends=F.count_if(is_source), taker_ends=F.count_if(~is_source)
        )
    )
    end_counts = {"givers_ended": source_ends, "takers_ended": target_ends}
    positions = alias_columns(
        giver_place=F.col("givers_ended") - source_ends + 1,
        taker_place=F.col("takers_ended") - target_ends + 1,
    )
    return stage(
        with_running_sums(endpoints, ["hs_code"], ["cut"], end_counts).select(
            "hs_code", "cut", *positions
        )
    )
