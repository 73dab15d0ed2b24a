"""Score firms whose orders are split across multiple supplier records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.records import alias_columns
from quayside.scoring.measures import summed_totals, with_rounded_measures
from quayside.scoring.risk import risk_score, risk_tier, with_score
from quayside.settings import RiskModel


def score_firms(
    totals: DataFrame, groups: DataFrame, model: RiskModel = RiskModel()
) -> DataFrame:
    """Score each group of supplier records on their combined orders.

    ``totals`` comes from ``supplier_totals`` and ``groups`` maps each record to its ``group_id``.
    Summing the existing totals avoids rescanning the orders. A firm is ``misjudged`` if any of
    its records with deliveries has a different risk tier from the firm as a whole.
    """
    record_score = F.when(F.col("delivered_pos") > 0, risk_score(model))
    scored_records = totals.withColumn("record_score", record_score).join(
        groups, "supplier_id"
    )
    aggregations = alias_columns(
        supplier_name=F.min_by("supplier_name", "supplier_id"),
        country=F.min("country"),
        supplier_records=F.count("*"),
        best_record_score=F.min("record_score"),
        worst_record_score=F.max("record_score"),
    )
    firms = scored_records.groupBy(F.col("group_id").alias("firm_id")).agg(
        *aggregations, *summed_totals()
    )

    best_score, worst_score, firm_tier = map(
        F.col, ("best_record_score", "worst_record_score", "rag_status")
    )
    has_tier_mismatch = (risk_tier(best_score, model) != firm_tier) | (
        risk_tier(worst_score, model) != firm_tier
    )
    return with_rounded_measures(with_score(firms, model)).select(
        "firm_id",
        "supplier_name",
        "country",
        "supplier_records",
        "delivered_pos",
        "total_landed_spend",
        "composite_risk_score",
        firm_tier,
        best_score,
        worst_score,
        has_tier_mismatch.eqNullSafe(True).alias("misjudged"),
    )
