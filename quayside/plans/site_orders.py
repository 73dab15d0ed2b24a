"""Consolidate branch site order files with the portal export."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.records import alias_columns
from quayside.operators.joins import join_null_safe, union_all
from quayside.operators.top_rows import top_n_per_key
from quayside.orders.cleaning import standardise
from quayside.orders.pricing import ENRICHED_COLUMNS, price_orders
from quayside.scoring.scorecard import score_suppliers
from quayside.settings import RiskModel
from quayside.sources.order_files import LOADED, parse_lines
from quayside.sources.scratch import stage
from quayside.sources.tables import Tables, write_table
from quayside.sources.versions import VersionStore

PORTAL, SITE = "portal", "site"
# Provenance columns also set deduplication precedence: "portal" sorts before "site".
PROVENANCE_COLUMNS = ("source", "file_name", "line_no")


@dataclass(frozen=True)
class Consolidation:
    """The three output tables of a consolidation, read back from the same published version."""

    orders: DataFrame
    scorecard: DataFrame
    quarantine: DataFrame


def consolidate_orders(
    tables: Tables, folder: str, model: RiskModel = RiskModel()
) -> Consolidation:
    """Publish the priced orders from all sources, their scorecard and the quarantined lines.

    Deduplication keeps the entire first row per order: portal rows take precedence, then site rows
    by file name and line number. Rerunning replaces all three tables.
    """
    is_missing_po_id = (F.col("outcome") == LOADED) & F.col("po_id").isNull()
    outcome = F.when(is_missing_po_id, "no_order_number").otherwise(F.col("outcome"))
    lines = stage(parse_lines(tables.order_lines).withColumn("outcome", outcome))
    is_valid = F.col("outcome") == LOADED
    site_rows = lines.filter(is_valid).withColumn("source", F.lit(SITE))
    submissions = union_all(
        [tables.submissions.withColumn("source", F.lit(PORTAL)), site_rows]
    )
    deduplicated = standardise(
        top_n_per_key(submissions, ["po_id"], [*PROVENANCE_COLUMNS, "row_seq"])
    )
    priced = price_orders(
        deduplicated, tables.suppliers, tables.tariffs, like=submissions
    )
    rejected_lines = lines.filter(~is_valid).select(
        "file_name", "line_no", "line_text", "outcome"
    )

    with VersionStore(tables.spark, folder).publish() as path:
        orders = write_table(
            priced.select(*ENRICHED_COLUMNS, *PROVENANCE_COLUMNS), path, "orders"
        )
        scorecard = _compare_with_portal(orders, site_rows, tables.suppliers, model)
        scorecard = write_table(scorecard, path, "scorecard")
        quarantine = write_table(rejected_lines, path, "quarantine")
    return Consolidation(orders, scorecard, quarantine)


def _compare_with_portal(
    orders: DataFrame, site_rows: DataFrame, suppliers: DataFrame, model: RiskModel
) -> DataFrame:
    """Score suppliers on all orders, adding counts by source and a portal-only score and tier."""
    source = F.col("source")
    count_exprs = {
        "portal_pos": F.count_if(source == PORTAL),
        "site_pos": F.count_if(source == SITE),
        "repeated_site_rows": F.count_if(source.isNull()) - F.count_if(source == SITE),
    }
    source_rows = union_all(
        [orders.select("supplier_id", source), site_rows.select("supplier_id")]
    )
    source_counts = source_rows.groupBy("supplier_id").agg(
        *alias_columns(**count_exprs)
    )
    portal_scores = score_suppliers(
        orders.filter(source == PORTAL), suppliers, model
    ).select(
        "supplier_id",
        *alias_columns(
            portal_risk_score=F.col("composite_risk_score"),
            portal_rag=F.col("rag_status"),
        ),
    )
    scorecard = score_suppliers(orders, suppliers, model).join(
        source_counts, "supplier_id", "left"
    )
    return join_null_safe(
        scorecard.fillna(0, list(count_exprs)), portal_scores, ["supplier_id"]
    )
