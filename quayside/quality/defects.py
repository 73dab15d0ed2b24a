"""Reconcile the inspection log with orders and summarise defect costs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.numbers import as_doubles, coalesce_zero, safe_divide, total
from quayside.functions.records import alias_columns, non_null_array
from quayside.functions.text import strip_upper


def _deduplicate_findings(defects: DataFrame) -> DataFrame:
    """Deduplicate on ``defect_id``. Rows that share an id are identical, so any one can be kept."""
    return defects.dropDuplicates(["defect_id"])


def _sum_defective_units() -> Column:
    return total(F.when(F.col("defect_qty") > 0, F.col("defect_qty")))


def aggregate_findings_by_order(defects: DataFrame) -> DataFrame:
    """Aggregate the log to one row per ``po_id`` so that it joins to orders without fan-out."""
    return (
        _deduplicate_findings(defects.dropna(subset="po_id"))
        .groupBy("po_id")
        .agg(
            *alias_columns(
                findings=F.count("*"),
                defect_units=total("defect_qty"),
                positive_defect_units=_sum_defective_units(),
                lowest_supplier_id=F.min("supplier_id"),
                highest_supplier_id=F.max("supplier_id"),
                first_detected=F.min("detected_date"),
            )
        )
    )


def reconcile_defect_log(orders: DataFrame, defects: DataFrame) -> DataFrame:
    """Compare clean orders with the inspection log, returning one row per order and discrepancy."""
    is_logged = F.col("findings").isNotNull()
    is_flagged = F.col("defect_flag").eqNullSafe("Y")
    supplier_id = F.col("supplier_id")
    checks = {
        "flag_without_log": is_flagged & ~is_logged,
        "log_without_flag": is_logged & ~is_flagged,
        "supplier_differs": (F.col("lowest_supplier_id") != supplier_id)
        | (F.col("highest_supplier_id") != supplier_id),
        "units_exceed_quantity": F.col("defect_units") > F.col("quantity"),
        "detected_before_delivery": F.col("first_detected")
        < F.col("actual_delivery_date"),
    }
    return orders.join(aggregate_findings_by_order(defects), "po_id", "left").select(
        "po_id",
        F.explode(
            non_null_array(
                F.when(condition, name) for name, condition in checks.items()
            )
        ).alias("issue"),
        "supplier_id",
        *alias_columns(
            findings=coalesce_zero("findings"),
            defect_units=coalesce_zero("defect_units"),
        ),
    )


def summarise_defect_costs(priced_orders: DataFrame, defects: DataFrame) -> DataFrame:
    """Aggregate findings, units, landed value and mean days to detect by type and resolution."""
    group_columns = ["defect_type", "resolution"]
    findings_by_order = (
        _deduplicate_findings(defects)
        .groupBy("po_id", *[strip_upper(name).alias(name) for name in group_columns])
        .agg(
            *alias_columns(
                findings=F.count("*"),
                units=_sum_defective_units(),
                dated=F.count("detected_date"),
                detected_days=F.sum(F.unix_date("detected_date")),
            )
        )
    )
    orders = priced_orders.select(
        "po_id",
        "landed_cost_per_unit",
        *alias_columns(delivery_day=F.unix_date("actual_delivery_date"), matched=True),
    )
    days_to_detect = F.col("detected_days") - F.col("dated") * F.col("delivery_day")
    measures = alias_columns(
        findings=F.sum("findings"),
        unmatched_findings=total(F.when(F.col("matched").isNull(), F.col("findings"))),
        defect_units=F.sum("units"),
        landed_value=total(F.col("units") * F.col("landed_cost_per_unit")),
        avg_days_to_detect=safe_divide(
            F.sum(days_to_detect),
            F.sum(F.when(days_to_detect.isNotNull(), F.col("dated"))),
        ),
    )
    return as_doubles(
        findings_by_order.join(orders, "po_id", "left")
        .groupBy(*group_columns)
        .agg(*measures)
    )
