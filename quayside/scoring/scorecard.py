"""The supplier scorecard and its supporting breakdowns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.numbers import as_doubles, coalesce_zero, safe_share
from quayside.functions.records import alias_columns, explode_structs, record
from quayside.operators.joins import union_all
from quayside.operators.running import with_row_numbers, with_running_sums, with_ranks
from quayside.orders.cleaning import is_delivered
from quayside.orders.pricing import load_priced_orders
from quayside.scoring.measures import (
    order_totals,
    summed_totals,
    with_measures,
    with_rounded_measures,
)
from quayside.scoring.risk import compute_penalties, risk_score, risk_tier, with_score
from quayside.settings import RiskModel
from quayside.sources.scratch import stage
from quayside.sources.tables import Tables

SUPPLIER_COLUMNS = (
    "supplier_id",
    "supplier_name",
    "country",
    "region",
    "primary_category",
)
SCORECARD_COLUMNS = (
    *SUPPLIER_COLUMNS,
    "delivered_pos",
    "in_transit_pos",
    "on_time_pos",
    "on_time_rate",
    "avg_lead_time_days",
    "median_lead_time_days",
    "lead_time_stdev_days",
    "total_base_spend",
    "total_landed_spend",
    "tariff_dollars",
    "tariff_exposure_pct",
    "defect_pos",
    "defect_rate_pct",
    "avg_customs_days",
    "composite_risk_score",
    "rag_status",
)
RISK_SORT_COLUMNS = ("composite_risk_score", "supplier_id")

# Alternative weights for on-time delivery, volatility, tariffs and defects, plus stricter tiers.
WEIGHT_PROFILES = {
    "default": RiskModel(),
    "delivery": RiskModel(0.50, 0.30, 0.10, 0.10),
    "tariff": RiskModel(0.20, 0.10, 0.50, 0.20),
    "quality": RiskModel(0.20, 0.10, 0.20, 0.50),
    "strict": RiskModel(volatility_cap_days=10, yellow_from=10, red_from=25),
}


def fill_missing_suppliers(
    totals: DataFrame, suppliers: DataFrame, detail_cols: Sequence[str] = ()
) -> DataFrame:
    """Left join totals to the supplier master, filling nulls with 0 except in ``detail_cols``."""
    filled_totals = [
        coalesce_zero(name).alias(name)
        for name in totals.drop("supplier_id", *detail_cols).columns
    ]
    joined = suppliers.select(*SUPPLIER_COLUMNS).join(totals, "supplier_id", "left")
    return joined.select(*SUPPLIER_COLUMNS, *filled_totals, *detail_cols)


def supplier_totals(orders: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Aggregate priced orders into totals for every supplier in the master."""
    return fill_missing_suppliers(
        orders.groupBy("supplier_id").agg(*order_totals()), suppliers
    )


def totals_by_lead_time(orders: DataFrame) -> DataFrame:
    """Aggregate priced orders by supplier and ``lead_time`` (null for undelivered orders)."""
    lead_time = F.when(is_delivered(), F.col("lead_time_days")).alias("lead_time")
    return orders.groupBy("supplier_id", lead_time).agg(*order_totals())


def median_lead_time() -> Column:
    """Compute the median from ``totals_by_lead_time``, so orders only need sum aggregations."""
    return F.percentile("lead_time", 0.5, F.col("delivered_pos")).alias(
        "median_lead_time_days"
    )


def median_lead_times(orders: DataFrame) -> DataFrame:
    """Compute the median lead time of each supplier with deliveries from a whole-day histogram."""
    days = F.col("lead_time_days")
    supplier_window = Window.partitionBy("supplier_id")
    running_window = supplier_window.orderBy(days).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    count = F.col("count")
    running_count = F.sum("count").over(running_window)
    total_count = F.sum("count").over(full_window)
    histogram = orders.filter(is_delivered()).groupBy("supplier_id", days).count()
    flagged = histogram.withColumn(
        "middle",
        (2 * running_count >= total_count)
        & (2 * (running_count - count) <= total_count),
    )
    median = ((F.min(days) + F.max(days)) / 2).alias("median_lead_time_days")
    return flagged.filter("middle").groupBy("supplier_id").agg(median)


def score_suppliers(
    orders: DataFrame,
    suppliers: DataFrame,
    model: RiskModel = RiskModel(),
    clean_orders: DataFrame | None = None,
) -> DataFrame:
    """Build the scorecard from priced orders: one row per supplier, keeping exact decimals.

    If the same orders are materialized in cleaned form, pass them as ``clean_orders`` to compute
    the median in a separate column-pruned scan. Totals are then shuffled by supplier only, rather
    than by supplier and lead time, and reports that omit the median skip that scan.
    """
    by_supplier = totals_by_lead_time(orders).groupBy("supplier_id")
    totals = by_supplier.agg(*summed_totals(), median_lead_time())
    if clean_orders is not None:
        sums = orders.groupBy("supplier_id").agg(*order_totals())
        totals = sums.join(median_lead_times(clean_orders), "supplier_id", "left").to(
            totals.schema
        )
    totals = fill_missing_suppliers(totals, suppliers)
    return with_rounded_measures(with_score(totals, model)).select(*SCORECARD_COLUMNS)


def load_supplier_totals(tables: Tables) -> DataFrame:
    """Compute ``supplier_totals`` from the orders and suppliers in ``tables``."""
    return supplier_totals(load_priced_orders(tables), tables.suppliers)


def build_scorecard(tables: Tables, model: RiskModel | None = None) -> DataFrame:
    """Run ``score_suppliers`` on ``tables``, defaulting to the model in the stored settings."""
    model = model or tables.settings.risk
    clean_orders = tables.stored_clean_orders
    return score_suppliers(
        load_priced_orders(tables), tables.suppliers, model, clean_orders
    )


def rank_by_risk(scorecard: DataFrame) -> DataFrame:
    """Add ``line_no``, a 1-based row number in ascending order of risk."""
    return with_row_numbers(scorecard, RISK_SORT_COLUMNS, "line_no")


def build_sheet_with_total_row(
    totals: DataFrame, model: RiskModel = RiskModel()
) -> DataFrame:
    """Return unrounded supplier measures plus a total row with rates recomputed from the sums."""
    totals = stage(totals.drop("region", "primary_category"))
    supplier_rows = with_measures(with_score(totals, model)).select(
        F.lit(False).alias("is_total"),
        "supplier_id",
        "supplier_name",
        "country",
        "delivered_pos",
        "on_time_pos",
        "on_time_rate",
        "avg_lead_time_days",
        "lead_time_stdev_days",
        "total_base_spend",
        "total_landed_spend",
        "tariff_exposure_pct",
        "defect_rate_pct",
        "avg_customs_days",
        "composite_risk_score",
        "rag_status",
    )
    total_row = with_measures(totals.agg(*summed_totals())).select(
        *alias_columns(is_total=True, supplier_name="TOTAL / BLENDED"),
        "delivered_pos",
        "on_time_pos",
        "on_time_rate",
        "total_base_spend",
        "total_landed_spend",
        "tariff_exposure_pct",
    )
    return union_all([as_doubles(supplier_rows), as_doubles(total_row)])


def score_components(totals: DataFrame, model: RiskModel = RiskModel()) -> DataFrame:
    """Return four rows per supplier: each penalty, its weight and its contribution to the score."""
    components = explode_structs(
        record(component=name, penalty=penalty, weight=float(model.weights[name]))
        for name, penalty in compute_penalties(model).items()
    )
    return (
        totals.withColumn("composite_risk_score", risk_score(model).cast("double"))
        .select("supplier_id", components, "composite_risk_score")
        .withColumn("points", F.col("penalty") * F.col("weight"))
        .select(
            "supplier_id",
            "component",
            "penalty",
            "weight",
            "points",
            "composite_risk_score",
        )
    )


def score_under_profiles(
    totals: DataFrame,
    profiles: Mapping[str, RiskModel] = WEIGHT_PROFILES,
    baseline: str = "default",
) -> DataFrame:
    """Score and rank every supplier under each profile, and compare tiers with the baseline."""
    score_cols = {name: f"score_{index}" for index, name in enumerate(profiles)}
    scored = totals.withColumns(
        {score_cols[name]: risk_score(profiles[name]) for name in profiles}
    )

    def build_profile_struct(name: str) -> Column:
        score = F.col(score_cols[name])
        return record(
            profile=name, risk_score=score, rag_status=risk_tier(score, profiles[name])
        )

    baseline_tier = build_profile_struct(baseline)["rag_status"].alias("usual_tier")
    scores = stage(
        scored.select(
            "supplier_id",
            baseline_tier,
            explode_structs(map(build_profile_struct, profiles)),
        )
    )
    return with_ranks(
        scores, ["profile"], {"risk_rank": "risk_score"}, "supplier_id"
    ).select(
        "profile",
        "supplier_id",
        F.col("risk_score").cast("double"),
        "rag_status",
        "risk_rank",
        (F.col("rag_status") != F.col("usual_tier")).alias("tier_changed"),
    )


def spend_shares(scorecard: DataFrame) -> DataFrame:
    """Rank suppliers by landed spend, with their individual and cumulative share of the total."""
    columns = ["supplier_id", "supplier_name", "total_base_spend", "tariff_dollars"]
    spend = F.col("total_landed_spend")
    ranked = with_running_sums(
        scorecard.select(*columns, spend),
        by=[],
        order=[spend.desc(), "supplier_id"],
        sums={"spend_rank": F.lit(1), "spent": spend},
    )
    shares = alias_columns(
        spend_share=safe_share(spend, F.col("spent_total")),
        cumulative_share=safe_share(F.col("spent"), F.col("spent_total")),
    )
    return as_doubles(ranked.select(*columns, spend, "spend_rank", *shares))
