"""Match a stream of inspection findings to a stream of orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.dates import parse_trimmed_date
from quayside.functions.records import alias_columns, explode_structs, record
from quayside.operators.joins import lookup_join, union_all
from quayside.sources.scratch import stage
from quayside.streaming.job import StreamJob

CLAIM_WINDOW_DAYS = 30


class DefectMatches(StreamJob):
    """Matches each finding to its order and records whether it was within 30 days of delivery.

    A stream-stream join would pair every finding with every submission of its order. Instead, both
    streams feed one stateful aggregation that holds each order's first submission. Each finding
    also emits a no-op update for its order's key, re-emitting the order without a table lookup.
    """

    key = ("defect_id",)
    part_by = ("po_id",)

    def start(self, submissions: DataFrame, defects: DataFrame) -> StreamingQuery:
        """Start or resume matching a stream of findings to a stream of raw order rows."""
        delivery_date = parse_trimmed_date("actual_delivery_date").alias("delivered")
        order = F.struct("row_seq", "supplier_id", delivery_date).alias("order")
        details = F.struct("defect_qty", "detected_date")
        finding = record(defect_id=F.col("defect_id"), finding=details)
        noop_update = record(defect_id=None, finding=None)
        findings = defects.select("po_id", explode_structs([finding, noop_update]))
        events = union_all([submissions.select("po_id", order), findings])
        aggregates = alias_columns(order=F.min("order"), finding=F.min("finding"))
        return self._start(events.groupBy("po_id", "defect_id").agg(*aggregates))

    def apply(self, batch: DataFrame, label: str) -> None:
        """Match new findings, and rematch stored findings whose order is in the batch."""
        staged = stage(batch, self.spark)
        orders = staged.filter(F.col("order").isNotNull()).select("po_id", "order")
        findings = staged.dropna(subset="defect_id").select(
            "defect_id", "po_id", "finding.*"
        )
        if self.table.exists():
            existing = self.table.written_rows(near=orders).select(*findings.columns)
            affected = lookup_join(
                existing, orders, ["po_id"], "defect_id", "left_semi", existing
            )
            findings = stage(findings.unionByName(affected).distinct())
        matched = lookup_join(findings, orders, ["po_id"], "defect_id", like=findings)
        self.table.upsert(matched.select(*findings.columns, *_match_columns()), label)


def _match_columns() -> list[Column]:
    days_after_delivery = F.datediff("detected_date", "order.delivered")
    status = (
        F.when(F.col("order").isNull(), "no_order")
        .when(days_after_delivery.isNull(), "undated")
        .when(days_after_delivery.between(0, CLAIM_WINDOW_DAYS), "in_window")
        .otherwise("out_of_window")
    )
    supplier_id = F.col("order.supplier_id")
    return alias_columns(
        order_supplier_id=supplier_id,
        days_after_delivery=days_after_delivery,
        match_status=status,
    )
