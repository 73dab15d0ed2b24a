"""Backfill historical month-end scorecards from orders."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.dates import year_month
from quayside.functions.numbers import as_doubles, coalesce_zero
from quayside.operators.joins import union_all
from quayside.orders.cleaning import is_delivered
from quayside.scoring.measures import TOTALS, order_totals, with_rounded_measures
from quayside.scoring.risk import with_score
from quayside.settings import RiskModel
from quayside.sources.schemas import DOUBLE, LONG, TEXT, build_schema
from quayside.sources.tables import create_empty_df
from quayside.sources.versions import VersionStore

MONTH_END_SCHEMA = build_schema(
    {
        "snapshot_tag": TEXT,
        "supplier_id": TEXT,
        "delivered_pos": LONG,
        "on_time_rate": DOUBLE,
        "lead_time_stdev_days": DOUBLE,
        "total_landed_spend": DOUBLE,
        "tariff_exposure_pct": DOUBLE,
        "defect_rate_pct": DOUBLE,
        "composite_risk_score": DOUBLE,
        "rag_status": TEXT,
    }
)


def build_month_end_scorecards(
    priced_orders: DataFrame,
    suppliers: DataFrame,
    first_month: str,
    last_month: str,
    model: RiskModel = RiskModel(),
) -> DataFrame:
    """Score onboarded suppliers as of each month end, using all their deliveries to date.

    Months use the 'yyyy-MM' format. Orders are scanned once, aggregated by delivery month and
    accumulated as running totals, so the cost barely grows with the number of months.
    """
    start = date.fromisoformat(f"{first_month}-01")
    end = date.fromisoformat(f"{last_month}-01")
    if start > end:
        raise ValueError(
            f"the first month {first_month} lies after the last, {last_month}"
        )
    delivery_month = F.trunc("actual_delivery_date", "month")
    monthly_totals = (
        priced_orders.filter(is_delivered() & (delivery_month <= end))
        .groupBy("supplier_id", F.greatest(delivery_month, F.lit(start)).alias("month"))
        .agg(*order_totals())
    )
    months = F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 MONTH")))
    is_before_onboarding = F.trunc("onboarded_date", "month") > F.col("month")
    supplier_months = (
        suppliers.withColumn("month", months)
        .filter(~is_before_onboarding.eqNullSafe(True))
        .select(
            "supplier_id", "month", year_month(F.col("month")).alias("snapshot_tag")
        )
    )
    supplier_window = Window.partitionBy("supplier_id").orderBy("month")
    running_totals = (
        union_all([supplier_months, monthly_totals])
        .withColumns(
            {name: coalesce_zero(F.sum(name).over(supplier_window)) for name in TOTALS}
        )
        .filter(F.col("snapshot_tag").isNotNull())
    )
    scorecards = with_rounded_measures(with_score(running_totals, model))
    return as_doubles(scorecards.select(MONTH_END_SCHEMA.names))


def rebuild_month_ends(
    priced_orders: DataFrame,
    suppliers: DataFrame,
    folder: str,
    first_month: str,
    last_month: str,
    model: RiskModel = RiskModel(),
) -> None:
    """Write one snapshot per month in the range, superseding earlier ones for those months only."""
    df = build_month_end_scorecards(
        priced_orders, suppliers, first_month, last_month, model
    )
    with VersionStore(df.sparkSession, folder).publish(
        f"{first_month}_{last_month}"
    ) as path:
        df.write.partitionBy("snapshot_tag").parquet(path)


def read_month_ends(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored snapshots, taking each month from the latest backfill that covers it."""
    dfs = [create_empty_df(spark, MONTH_END_SCHEMA)]
    is_superseded = F.lit(False)
    for version in VersionStore(spark, folder).newest_first():
        snapshots = spark.read.schema(MONTH_END_SCHEMA).parquet(version.path)
        dfs.append(snapshots.filter(~is_superseded))
        is_superseded |= F.col("snapshot_tag").between(*version.label.split("_"))
    return union_all(dfs)
