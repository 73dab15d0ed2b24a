"""Incremental updates to the stored orders and supplier scorecard from the change feed (CDC)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.records import alias_columns
from quayside.operators.top_rows import top_n_per_key
from quayside.orders.cleaning import STANDARD_COLUMNS, clean_orders, standardise
from quayside.orders.pricing import price_orders
from quayside.scoring.measures import (
    TOTALS,
    negated_totals,
    summed_totals,
    with_rounded_measures,
)
from quayside.scoring.risk import with_score
from quayside.scoring.scorecard import (
    SCORECARD_COLUMNS,
    fill_missing_suppliers,
    median_lead_time,
    totals_by_lead_time,
)
from quayside.settings import RiskModel
from quayside.sources.keyed_table import KeyedTable
from quayside.sources.scratch import stage

# Sort key for the updates to an order. Rows from the export have nulls, which sort first.
SEQUENCE_COLUMNS = ("changed_at", "update_id")


class OrderBook:
    """A stored table with the latest record for each order.

    Each row carries the timestamp and id of the update that wrote it, so batches can be applied
    out of order or replayed: an older update never overwrites a newer one.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = KeyedTable(spark, folder, ["po_id"], _get_latest_records)

    def load_export(self, submissions: DataFrame) -> None:
        """Initialise an empty table with the clean orders from an export."""
        if self.table.exists():
            raise ValueError(f"{self.table.versions.folder} already holds orders")
        metadata_cols = alias_columns(
            changed_at=F.lit(None).cast("timestamp"),
            update_id=F.lit(None).cast("long"),
            exported=True,
        )
        self.table.replace(
            clean_orders(submissions).select(*STANDARD_COLUMNS, *metadata_cols),
            "export",
        )

    def apply(self, updates: DataFrame) -> None:
        """Upsert a batch of full order records, writing only the orders that change.

        A stored row can supersede an update only if it is no older than the batch's oldest update,
        so the batch is compared with those recent rows instead of the whole table.
        """
        sequence = F.struct(*SEQUENCE_COLUMNS)
        stored_sequence = F.col("stored")
        min_changed_at = updates.agg(F.min("changed_at")).scalar()
        recent_sequences = (
            self.table.written_rows(near=updates)
            .filter(F.col("changed_at") >= min_changed_at)
            .groupBy("po_id")
            .agg(F.max(sequence).alias("stored"))
        )
        newer_updates = (
            top_n_per_key(
                updates, ["po_id"], [F.desc(name) for name in SEQUENCE_COLUMNS]
            )
            .join(recent_sequences, "po_id", "left")
            .filter(stored_sequence.isNull() | (sequence > stored_sequence))
        )
        upserts = standardise(newer_updates).select(
            *STANDARD_COLUMNS, *SEQUENCE_COLUMNS, *alias_columns(exported=False)
        )
        self.table.upsert(upserts, "updates")

    def read(self) -> DataFrame:
        """Return all orders, with a ``change_type`` of inserted, updated or unchanged."""
        change_type = (
            F.when(F.col("update_id").isNull(), "unchanged")
            .when(F.col("exported"), "updated")
            .otherwise("inserted")
            .alias("change_type")
        )
        return self.table.read().select(
            *STANDARD_COLUMNS, change_type, "update_id", "changed_at"
        )

    def version(self) -> int:
        """Return the current table version, which increases with every write."""
        return self.table.versions.latest().number

    def changes_after(self, version: int) -> tuple[DataFrame, DataFrame]:
        """Return the before and after images of the orders changed since ``version``."""
        changed_keys = stage(self.table.keys_written_after(version))
        return self.table.rows_for(changed_keys, as_of=version), self.table.rows_for(
            changed_keys
        )


def _get_latest_records(images: DataFrame) -> DataFrame:
    """Return the latest record for each order, flagged as ``exported`` if any of its records is.

    An order has at most one record per table version, so window partitions are always small.
    """
    flagged = images.withColumn(
        "exported", F.max("exported").over(Window.partitionBy("po_id"))
    )
    return top_n_per_key(
        flagged, ["po_id"], [F.desc(name) for name in SEQUENCE_COLUMNS]
    )


class StoredScorecard:
    """An incrementally maintained scorecard that tracks the order book version it reflects.

    Each supplier's row stores its totals per lead time. For changed orders, the after images are
    added and the before images are subtracted. Unchanged orders are never reread.
    """

    def __init__(
        self,
        book: OrderBook,
        suppliers: DataFrame,
        tariffs: DataFrame,
        folder: str,
        model: RiskModel = RiskModel(),
    ) -> None:
        self.book = book
        self.suppliers = suppliers
        self.tariffs = tariffs
        self.model = model
        self.table = KeyedTable(suppliers.sparkSession, folder, ["supplier_id"])

    def rebuild(self) -> None:
        """Score all suppliers. Required initially and after suppliers, tariffs or weights change."""
        lead_time_totals = self._by_lead_time(
            self.book.read(), self.book.table.written_rows()
        )
        scorecard = self._score(lead_time_totals, self.suppliers)
        rows = scorecard.select(
            "*", F.lit(False).alias("rescored"), *_prior_score_columns()
        )
        self.table.replace(rows, str(self.book.version()))

    def catch_up(self) -> None:
        """Rescore the suppliers affected by order changes since the last refresh.

        Their rows are flagged as ``rescored`` and also record the previous score and tier.
        """
        scored_version = int(self.table.last_label())
        current_version = self.book.version()
        if scored_version == current_version:
            return
        old_totals, new_totals = (
            self._by_lead_time(df, df) for df in self.book.changes_after(scored_version)
        )
        deltas = stage(old_totals.withColumns(negated_totals()).union(new_totals))
        prior_rows = stage(self.table.rows_for(deltas))
        totals = (
            deltas.join(prior_rows, "supplier_id", "left_semi")
            .unionByName(prior_rows.select("supplier_id", F.inline("by_lead_time")))
            .groupBy("supplier_id", "lead_time")
            .agg(*summed_totals())
        )
        scorecard = self._score(
            totals, self.suppliers.join(prior_rows, "supplier_id", "left_semi")
        )
        prior_scores = prior_rows.select(
            "supplier_id", F.lit(True).alias("rescored"), *_prior_score_columns()
        )
        self.table.upsert(
            scorecard.join(prior_scores, "supplier_id"), str(current_version)
        )

    def read(self) -> DataFrame:
        """Return the scorecard as of the last ``rebuild`` or ``catch_up``."""
        return self.table.read().drop("by_lead_time")

    def _by_lead_time(self, orders: DataFrame, like: DataFrame) -> DataFrame:
        return totals_by_lead_time(
            price_orders(orders, self.suppliers, self.tariffs, like=like)
        )

    def _score(self, lead_time_totals: DataFrame, suppliers: DataFrame) -> DataFrame:
        totals_array = F.collect_list(F.struct("lead_time", *TOTALS)).alias(
            "by_lead_time"
        )
        totals = lead_time_totals.groupBy("supplier_id").agg(
            *summed_totals(), median_lead_time(), totals_array
        )
        scored = with_score(
            fill_missing_suppliers(totals, suppliers, ["by_lead_time"]), self.model
        )
        return with_rounded_measures(scored).select(*SCORECARD_COLUMNS, "by_lead_time")


def _prior_score_columns() -> list[Column]:
    return alias_columns(
        prior_risk_score=F.col("composite_risk_score"), prior_rag=F.col("rag_status")
    )
