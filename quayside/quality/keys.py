"""Checks for duplicate keys and orphaned foreign keys, both of which distort joins."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.joins import union_all


def _count_rows_by_key(df: DataFrame, *key_columns: str) -> DataFrame:
    counts = (
        df.dropna(subset=key_columns)
        .groupBy(*key_columns)
        .agg(F.count("*").alias("row_count"))
    )
    return counts.select(
        F.concat_ws("|", *key_columns).alias("key_value"), *key_columns, "row_count"
    )


def find_duplicate_keys(df: DataFrame, *key_columns: str) -> DataFrame:
    """Return duplicate keys with their ``row_count``, ignoring keys that contain a null."""
    return _count_rows_by_key(df, *key_columns).filter(F.col("row_count") > 1)


def find_orphaned_keys(
    child_df: DataFrame, parent_df: DataFrame, join_key: str
) -> DataFrame:
    """Return keys with no parent row. Both sides are reduced to one row per key before the join."""
    return _count_rows_by_key(child_df, join_key).join(
        parent_df.select(join_key).distinct(), join_key, "left_anti"
    )


def check_key_integrity(inputs: Mapping[str, DataFrame]) -> DataFrame:
    """Run all key checks on the five inputs, returning one row per check and violating key."""
    suppliers = inputs["suppliers"]
    orders = inputs["purchase_orders"]
    defects = inputs["quality_defects"]
    checks = {
        "duplicate_supplier": find_duplicate_keys(suppliers, "supplier_id"),
        "duplicate_scenario": find_duplicate_keys(
            inputs["tariff_scenarios"], "scenario_name"
        ),
        "duplicate_tariff": find_duplicate_keys(
            inputs["tariff_reference"], "country", "hs_code"
        ),
        "duplicate_defect": find_duplicate_keys(defects, "defect_id"),
        "order_unknown_supplier": find_orphaned_keys(orders, suppliers, "supplier_id"),
        "defect_unknown_supplier": find_orphaned_keys(
            defects, suppliers, "supplier_id"
        ),
        "defect_unknown_order": find_orphaned_keys(defects, orders, "po_id"),
    }
    return union_all(
        violations.select(F.lit(name).alias("check_name"), "key_value", "row_count")
        for name, violations in checks.items()
    )
