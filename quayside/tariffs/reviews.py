"""Reviews of the duty charged.

Orders are aggregated before any join to the tariff reference table, so far fewer rows are joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.numbers import as_doubles, coalesce_zero, safe_share, total
from quayside.functions.records import alias_columns
from quayside.functions.text import strip_upper
from quayside.operators.joins import lookup_join
from quayside.orders.cleaning import is_delivered
from quayside.orders.pricing import RATE_KEY, deduplicate_tariffs

# Components of an effective rate: standard duty, trade penalty and temporary surcharge.
DUTY_COMPONENTS = {
    "mfn_dollars": "base_mfn_rate",
    "section_301_dollars": "section_301_rate",
    "section_122_dollars": "section_122_surcharge",
}
SPEND_COLUMNS = ("order_count", "base_spend", "tariff_dollars")
DELIVERED_DUTY_PAID = "DDP"


def _spend_aggregates() -> list[Column]:
    return alias_columns(
        order_count=F.count("*"),
        base_spend=total("base_spend_usd"),
        tariff_dollars=total("tariff_dollars"),
    )


def duty_by_component(priced_orders: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Return duty by component and landed spend excluding the surcharge, per origin and HS code."""
    delivered = priced_orders.filter(
        is_delivered() & F.col("base_spend_usd").isNotNull()
    )
    totals = (
        delivered.groupBy(*RATE_KEY)
        .agg(*_spend_aggregates())
        .join(deduplicate_tariffs(tariffs), list(RATE_KEY))
    )
    base_spend = F.col("base_spend")
    components = {
        name: base_spend * coalesce_zero(rate) for name, rate in DUTY_COMPONENTS.items()
    }
    rate_without_surcharge = coalesce_zero("base_effective_rate") - coalesce_zero(
        "section_122_surcharge"
    )
    metrics = alias_columns(
        **components,
        unexplained_dollars=F.col("tariff_dollars") - sum(components.values()),
        landed_without_surcharge=base_spend
        * (1 + F.greatest(rate_without_surcharge, F.lit(0))),
    )
    return as_doubles(totals.select(*RATE_KEY, *SPEND_COLUMNS, *metrics))


def find_coverage_gaps(priced_orders: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Return spend whose rate defaulted to 0 or has conflicts, by the first matching reason."""
    distinct_rates = F.count_distinct("base_effective_rate").alias("rates")
    rate_counts = tariffs.groupBy(*RATE_KEY).agg(distinct_rates)
    grouped = priced_orders.groupBy(
        "supplier_id", "known_supplier", *RATE_KEY, "listed_rate"
    )
    reason = (
        F.when(~F.col("known_supplier"), "unknown_supplier")
        .when(F.col("country").isNull(), "no_country")
        .when(F.col("hs_code").isNull(), "no_hs_code")
        .when(F.col("rates").isNull(), "no_rate_row")
        .when(F.col("listed_rate").isNull(), "null_rate")
        .when(F.col("rates") > 1, "conflicting_rates")
    )
    gaps = (
        lookup_join(
            grouped.agg(*_spend_aggregates()), rate_counts, RATE_KEY, "supplier_id"
        )
        .withColumn("reason", reason)
        .dropna(subset="reason")
        .groupBy("reason", *RATE_KEY)
        .agg(
            *alias_columns(
                order_count=F.sum("order_count"),
                supplier_count=F.count("supplier_id"),
                base_spend=F.sum("base_spend"),
            )
        )
    )
    return as_doubles(gaps)


def find_preference_mismatches(
    priced_orders: DataFrame, suppliers: DataFrame, tariffs: DataFrame
) -> DataFrame:
    """Return spend where a qualifying supplier paid duty or a non-qualifying one got a USMCA rate."""
    qualifies = strip_upper("usmca_qualifying").eqNullSafe("Y")
    supplier_flags = suppliers.select(
        "supplier_id", qualifies.alias("supplier_qualifies")
    )
    rate_flags = deduplicate_tariffs(tariffs).select(
        *RATE_KEY, "base_effective_rate", qualifies.alias("rate_qualifies")
    )
    totals = (
        priced_orders.filter(is_delivered())
        .groupBy("supplier_id", *RATE_KEY)
        .agg(*_spend_aggregates())
    )
    flagged = lookup_join(totals, rate_flags, RATE_KEY, "supplier_id", "inner")
    flagged = flagged.join(supplier_flags, "supplier_id")

    supplier_qualifies = F.col("supplier_qualifies")
    paid_duty = F.col("base_effective_rate") > 0
    finding = (
        F.when(supplier_qualifies & paid_duty, "duty_despite_qualification")
        .when(
            ~supplier_qualifies & F.col("rate_qualifies"),
            "preference_without_qualification",
        )
        .alias("finding")
    )
    findings = flagged.select(
        "supplier_id", "hs_code", "country", finding, *SPEND_COLUMNS
    )
    return as_doubles(findings.dropna(subset="finding"))


def summarise_prepaid_duty(priced_orders: DataFrame) -> DataFrame:
    """Return each supplier's duty on deliveries whose Incoterm already includes it.

    Under Delivered Duty Paid (DDP) the seller pays the duty and the quoted price covers it, but
    landed cost adds duty to every order. This quantifies the overstated spend and exposure.
    """
    is_prepaid = F.col("incoterm") == DELIVERED_DUTY_PAID
    totals = (
        priced_orders.filter(is_delivered() & F.col("known_supplier"))
        .groupBy("supplier_id", "country")
        .agg(
            *_spend_aggregates(),
            F.count_if(is_prepaid).alias("prepaid_orders"),
            total(F.when(is_prepaid, F.col("tariff_dollars"))).alias("prepaid_duty"),
        )
    )
    base_spend = F.col("base_spend")
    duty = F.col("tariff_dollars")
    prepaid_duty = F.col("prepaid_duty")
    exposures = {
        "tariff_exposure": safe_share(duty, base_spend),
        "exposure_without_prepaid": safe_share(duty - prepaid_duty, base_spend),
    }
    return as_doubles(totals.filter(prepaid_duty != 0).withColumns(exposures))
