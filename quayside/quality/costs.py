"""Imputation and outlier detection for unit costs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.numbers import as_doubles
from quayside.functions.records import alias_columns
from quayside.operators.joins import lookup_join
from quayside.operators.running import exact_medians
from quayside.sources.scratch import stage

COST_COLUMN = "unit_cost_usd"


def estimate_missing_costs(priced_orders: DataFrame) -> DataFrame:
    """Impute the unit cost of each order whose invoice is pending.

    Uses the supplier's last price for the product on or before the order date, falling back to
    the product's median price. Only positive, invoiced costs are considered.
    """
    daily_key = ["supplier_id", "hs_code", "po_date"]
    orders = stage(
        priced_orders.select(
            "po_id",
            *daily_key,
            "row_seq",
            COST_COLUMN,
            "quantity",
            "base_effective_rate",
        )
    )
    is_missing_cost = F.col(COST_COLUMN).isNull()
    has_valid_cost = F.col(COST_COLUMN) > 0

    # Pre-aggregate by supplier, product and day to bound window partitions by the number of dates.
    daily_groups = orders.dropna(subset=daily_key).groupBy(*daily_key)
    date_window = Window.partitionBy("supplier_id", "hs_code").orderBy("po_date")
    last_prices = (
        daily_groups.agg(
            F.max(
                F.when(has_valid_cost, F.struct("row_seq", "po_id", COST_COLUMN))
            ).alias("donor"),
            F.max(is_missing_cost).alias("needed"),
        )
        .withColumn("donor", F.last("donor", ignorenulls=True).over(date_window))
        .filter("needed")
    )
    medians = exact_medians(
        orders.filter(has_valid_cost), ["hs_code"], COST_COLUMN, "median_cost"
    )

    unpriced = orders.filter(is_missing_cost)
    joined = lookup_join(unpriced, last_prices, daily_key, "po_id", like=unpriced)
    joined = lookup_join(joined, medians, ["hs_code"], "po_id", like=unpriced)
    estimated_cost = F.coalesce(f"donor.{COST_COLUMN}", "median_cost")
    estimate_columns = alias_columns(
        basis=F.when(F.col("donor").isNotNull(), "last_price")
        .when(F.col("median_cost").isNotNull(), "code_median")
        .otherwise("none"),
        donor_po_id=F.col("donor.po_id"),
        estimated_unit_cost=estimated_cost,
        estimated_landed_spend=estimated_cost
        * F.col("quantity")
        * (1 + F.col("base_effective_rate")),
    )
    return as_doubles(joined.select("po_id", "supplier_id", *estimate_columns))


def find_cost_outliers(orders: DataFrame, mad_threshold: int = 6) -> DataFrame:
    """Return orders whose unit cost is over ``mad_threshold`` MADs from the product's median.

    Uses the median and median absolute deviation (MAD) because the outliers would skew a mean.
    """
    product_key = ["hs_code"]
    priced = stage(
        orders.dropna(subset=[*product_key, COST_COLUMN]).select(
            "po_id", "supplier_id", *product_key, COST_COLUMN
        )
    )
    medians = stage(exact_medians(priced, product_key, COST_COLUMN, "median_cost"))
    deviation = F.col(COST_COLUMN) - F.col("median_cost")
    with_deviation = lookup_join(priced, medians, product_key, "po_id").withColumn(
        "distance", F.abs(deviation)
    )
    product_mads = stage(
        exact_medians(with_deviation, product_key, "distance", "median_abs_deviation")
    )

    mad = F.col("median_abs_deviation")
    outliers = lookup_join(
        with_deviation, product_mads.filter(mad > 0), product_key, "po_id", "inner"
    ).filter(F.col("distance") > mad_threshold * mad)
    direction = F.when(deviation > 0, "high").otherwise("low").alias("direction")
    return as_doubles(
        outliers.select(*priced.columns, "median_cost", mad, direction), [COST_COLUMN]
    )
