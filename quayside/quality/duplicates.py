"""Detect duplicate records with different ids, which deduplicating on the id would miss."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.records import alias_columns
from quayside.operators.components import find_connected_components
from quayside.operators.joins import lookup_join
from quayside.sources.schemas import CANCELLED
from quayside.sources.scratch import stage


def find_rekeyed_orders(orders: DataFrame, max_gap_days: int = 3) -> DataFrame:
    """Group clean orders for the same purchase, each within ``max_gap_days`` of the previous one.

    Avoids a self-join: the few purchases that occur more than once are counted per day, and the
    days are sessionised (gaps and islands), so the work per purchase is bounded by the number of
    distinct dates.
    """
    purchase_key = ["supplier_id", "hs_code", "quantity", "unit_cost_usd"]
    daily_key = [*purchase_key, "po_date"]
    eligible = stage(
        orders.dropna(subset=daily_key)
        .filter(~F.col("po_status").eqNullSafe(CANCELLED))
        .select("po_id", "row_seq", *daily_key)
    )
    duplicate_keys = (
        eligible.groupBy(*purchase_key)
        .count()
        .filter(F.col("count") > 1)
        .select(*purchase_key)
    )
    candidates = stage(
        lookup_join(
            eligible,
            stage(duplicate_keys),
            purchase_key,
            "po_id",
            "left_semi",
            like=eligible,
        )
    )
    date_window = Window.partitionBy(*purchase_key).orderBy("po_date")
    session_window = Window.partitionBy(*purchase_key, "stretch_no")
    sessionised_days = (
        candidates.groupBy(*daily_key)
        .agg(
            *alias_columns(
                orders=F.count("*"),
                first=F.min(F.struct("po_date", "row_seq", "po_id")),
            )
        )
        .withColumn("gap", F.datediff("po_date", F.lag("po_date").over(date_window)))
        .withColumn(
            "stretch_no", F.count_if(F.col("gap") > max_gap_days).over(date_window)
        )
        .select(
            *daily_key,
            *alias_columns(
                group_size=F.sum("orders").over(session_window),
                original=F.min("first").over(session_window),
            ),
        )
        .filter(F.col("group_size") > 1)
    )
    is_duplicate = F.col("po_id") != F.col("original.po_id")
    spend = F.col("quantity") * F.col("unit_cost_usd")
    return lookup_join(
        candidates, sessionised_days, daily_key, "po_id", "inner", like=candidates
    ).select(
        "po_id",
        "supplier_id",
        F.col("original.po_id").alias("original_po_id"),
        "group_size",
        F.datediff("po_date", "original.po_date").alias("days_after_original"),
        F.when(is_duplicate, spend)
        .otherwise(0)
        .cast("double")
        .alias("excess_base_spend"),
    )


def find_duplicate_suppliers(suppliers: DataFrame) -> DataFrame:
    """Cluster suppliers in the same country whose names are within an edit distance of one.

    Case, whitespace and punctuation are ignored. Matching is exhaustive and transitive, with no
    limit on chain length.
    """
    normalised_name = F.regexp_replace(F.lower("supplier_name"), r"[^\p{L}\p{Nd}]", "")
    name_key = ["country", "plain_name"]
    all_suppliers = suppliers.select(
        "supplier_id", "country", normalised_name.alias("plain_name")
    )
    candidates = all_suppliers.filter(
        F.col("country").isNotNull() & (F.col("plain_name") != "")
    )
    names = stage(candidates.groupBy(*name_key).agg(F.min("supplier_id").alias("node")))
    components = names.join(
        find_connected_components(_build_one_edit_edges(names)), "node", "left"
    )
    members = stage(
        lookup_join(
            all_suppliers, components, name_key, "supplier_id", like=all_suppliers
        ).select(
            "supplier_id", F.coalesce("root", "node", "supplier_id").alias("group_id")
        )
    )
    group_sizes = members.groupBy("group_id").agg(F.count("*").alias("group_size"))
    with_group_size = lookup_join(
        members, group_sizes, ["group_id"], "supplier_id", like=members
    )
    return with_group_size.select("supplier_id", "group_id", "group_size")


def _build_one_edit_edges(names: DataFrame) -> DataFrame:
    """Build edges that connect all distinct names in a country that are one edit apart.

    Each name is expanded into patterns by substituting or inserting a wildcard at every position.
    Two names are one edit apart if and only if they share a pattern. A pattern matches at most one
    name per character in the alphabet, and each match is linked only to the minimum node id.
    """
    name = F.col("plain_name")
    slots = names.withColumn(
        "slot", F.explode(F.sequence(F.lit(0), 2 * F.length(name)))
    )
    # Even slots insert the wildcard; odd slots substitute it for a character.
    prefix_length = F.shiftright("slot", 1)
    skip_length = F.col("slot").bitwiseAND(1)
    pattern = F.concat(
        F.left(name, prefix_length),
        F.lit("?"),
        F.substr(name, prefix_length + skip_length + 1),
    )
    # Hash the patterns so shuffle size stays linear in name length, even for very long names.
    patterns = slots.select("node", "country", F.unhex(F.md5(pattern)).alias("pattern"))
    min_node = F.min("node").over(Window.partitionBy("country", "pattern"))
    return patterns.select("node", min_node.alias("lowest"))
