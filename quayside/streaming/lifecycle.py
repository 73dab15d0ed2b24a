"""Track order lifecycles from the change feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.records import alias_columns
from quayside.operators.joins import lookup_join
from quayside.operators.running import BLOCK_COLUMN, in_blocks
from quayside.orders.cleaning import standardise
from quayside.sources.keyed_table import KeyedTable
from quayside.sources.schemas import DELIVERED, IN_TRANSIT
from quayside.streaming.job import StreamJob

SEQUENCE_COLUMNS = ("changed_at", "update_id")
STATE_COLUMNS = (*SEQUENCE_COLUMNS, "po_status", "promised_delivery_date")


def summarise_lifecycles(updates: DataFrame) -> DataFrame:
    """Aggregate deduplicated, standardised updates chronologically into one row per order.

    To handle skew, runs of consecutive updates are pre-aggregated and then merged, so an order
    with a very large number of updates is still spread across many tasks.
    """
    status = F.col("po_status")
    state = F.struct(*STATE_COLUMNS)
    initial_runs = in_blocks(updates, ["po_id", *SEQUENCE_COLUMNS]).select(
        "po_id",
        BLOCK_COLUMN,
        *alias_columns(
            update_count=1,
            first=state,
            last=state,
            first_in_transit_at=F.when(status == IN_TRANSIT, F.col("changed_at")),
            first_delivered_at=F.when(status == DELIVERED, F.col("changed_at")),
            status_changes=0,
            promise_slips=0,
        ),
    )
    return _merge_runs(
        _merge_runs(initial_runs, ["po_id", BLOCK_COLUMN]), ["po_id"]
    ).select(
        "po_id",
        "update_count",
        *alias_columns(
            latest_status=F.col("last.po_status"),
            last_changed_at=F.col("last.changed_at"),
        ),
        "first_in_transit_at",
        "first_delivered_at",
        "status_changes",
        "promise_slips",
    )


def _merge_runs(runs: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Merge each group's consecutive runs of updates, also counting changes at run boundaries."""
    previous = F.col("before")
    current = F.col("first")
    status_changed = previous.isNotNull() & ~previous["po_status"].eqNullSafe(
        current["po_status"]
    )
    date_slipped = (
        current["promised_delivery_date"] > previous["promised_delivery_date"]
    )
    return (
        runs.withColumn(
            "before",
            F.lag("last").over(Window.partitionBy(*group_keys).orderBy("first")),
        )
        .groupBy(*group_keys)
        .agg(
            *alias_columns(
                update_count=F.sum("update_count"),
                first=F.min("first"),
                last=F.max("last"),
                first_in_transit_at=F.min("first_in_transit_at"),
                first_delivered_at=F.min("first_delivered_at"),
                status_changes=F.sum("status_changes") + F.count_if(status_changed),
                promise_slips=F.sum("promise_slips") + F.count_if(date_slipped),
            )
        )
    )


class OrderLifecycles(StreamJob):
    """Tracks each order's latest status, milestones, status changes and promised date slips.

    Updates can arrive out of order, so the job keeps a narrow log of all updates and recomputes
    the orders in each batch from the log partitions that contain them.
    """

    key = ("po_id",)

    def __init__(
        self, spark: SparkSession, folder: str, interval: str | None = None
    ) -> None:
        super().__init__(spark, folder, interval)
        self.log = KeyedTable(
            spark, f"{folder}/updates", ["po_id", "update_id"], part_by=["po_id"]
        )

    def start(self, updates: DataFrame) -> StreamingQuery:
        """Start or resume processing a stream of raw order updates."""
        return self._start(standardise(updates).select("po_id", *STATE_COLUMNS))

    def apply(self, batch: DataFrame, label: str) -> None:
        """Upsert the updates into the log and recompute affected orders from their full history."""
        new_updates = self.log.upsert(batch.distinct(), label)
        order_ids = new_updates.select("po_id").distinct()
        log_rows = self.log.written_rows(near=new_updates)
        histories = lookup_join(
            log_rows, order_ids, ["po_id"], "update_id", "left_semi", log_rows
        ).distinct()
        self.table.upsert(summarise_lifecycles(histories), label)
