"""Order version history (SCD Type 2) for point-in-time audits of the order book."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.records import alias_columns
from quayside.operators.joins import lookup_join
from quayside.operators.running import (
    BLOCK_COLUMN,
    in_blocks,
    with_running_sums,
    with_nearest_non_null,
)
from quayside.operators.sieve import prefilter_by_keys
from quayside.operators.top_rows import top_n_per_key
from quayside.orders.cleaning import clean_orders, standardise
from quayside.sources.keyed_table import KeyedTable
from quayside.sources.schemas import ORDER_COLUMNS
from quayside.sources.scratch import stage

TRACKED_COLUMNS = [name for name in ORDER_COLUMNS if name != "po_id"]
VERSION_KEY = ("po_id", "valid_from")
RECORD_COLUMNS = (*VERSION_KEY, "update_id", *TRACKED_COLUMNS)
VERSION_COLUMNS = (
    "po_id",
    "version_no",
    "valid_from",
    "valid_to",
    "update_id",
    *TRACKED_COLUMNS,
)
# Orders with more records than this are treated as skewed and split across tasks.
MAX_WINDOW_IMAGES = 1_000


class OrderVersions:
    """A stored table of order records, valid from ``valid_from`` until ``valid_to`` (exclusive).

    A record identical to the previous one is not a new version. It is still stored, with a null
    version number, because a late-arriving update may fall between the two.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = KeyedTable(spark, folder, VERSION_KEY, part_by=["po_id"])

    def load_export(self, submissions: DataFrame) -> None:
        """Initialise an empty table with an export's clean orders, with unbounded validity."""
        if self.table.exists():
            raise ValueError(f"{self.table.versions.folder} already holds orders")
        null_timestamp = F.lit(None).cast("timestamp")
        initial_cols = alias_columns(
            version_no=1,
            valid_from=null_timestamp,
            valid_to=null_timestamp,
            update_id=F.lit(None).cast("long"),
        )
        self.table.replace(
            clean_orders(submissions)
            .select("*", *initial_cols)
            .select(*VERSION_COLUMNS),
            "export",
        )

    def merge(self, updates: DataFrame) -> None:
        """Merge a batch, rewriting only its orders. Batches may be replayed or out of order."""
        incoming = (
            standardise(updates)
            .withColumnRenamed("changed_at", "valid_from")
            .select(*RECORD_COLUMNS)
        )
        order_ids = updates.select("po_id").distinct()
        candidates_df = prefilter_by_keys(
            self.table.written_rows(near=updates), order_ids
        )
        stored = lookup_join(
            candidates_df, order_ids, ["po_id"], "update_id", "left_semi", candidates_df
        )
        records = top_n_per_key(
            incoming.union(stored.select(*RECORD_COLUMNS)),
            VERSION_KEY,
            [F.desc("update_id")],
        )
        self.table.upsert(_with_validity_periods(records), "updates")

    def read(self) -> DataFrame:
        """Return all versions. An order's validity periods have no overlaps or gaps."""
        return self.table.read().dropna(subset="version_no")

    def as_of(self, timestamp: datetime) -> DataFrame:
        """Return a snapshot with the version of each order that was valid at ``timestamp``."""
        has_started = F.col("valid_from").isNull() | (F.col("valid_from") <= timestamp)
        not_expired = F.col("valid_to").isNull() | (F.col("valid_to") > timestamp)
        return self.read().filter(has_started & not_expired)


def _with_validity_periods(records: DataFrame) -> DataFrame:
    """Add ``version_no`` and ``valid_to`` to complete order histories, handling skewed keys."""
    records = stage(records)
    counts = records.groupBy("po_id").count()
    skewed_keys = stage(
        counts.filter(F.col("count") > MAX_WINDOW_IMAGES).select("po_id")
    )
    if skewed_keys.isEmpty():
        return _periods_by_order(records)
    regular_df, skewed_df = (
        lookup_join(records, skewed_keys, ["po_id"], "update_id", how)
        for how in ("left_anti", "left_semi")
    )
    return _periods_by_order(regular_df).union(_periods_by_block(skewed_df))


def _periods_by_order(records: DataFrame) -> DataFrame:
    """Compute validity periods in one shuffle, which sends all of an order's records to one task."""
    tracked = F.struct(*TRACKED_COLUMNS)
    is_version = F.col("is_version")
    order_window = Window.partitionBy("po_id")
    ascending_window = order_window.orderBy("valid_from")
    running_window = ascending_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    following_window = order_window.orderBy(F.desc("valid_from")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    flagged = records.withColumn(
        "is_version", ~tracked.eqNullSafe(F.lag(tracked).over(ascending_window))
    )
    period_cols = {
        "version_no": F.when(
            is_version, F.sum(is_version.cast("int")).over(running_window)
        ).cast("int"),
        "valid_to": F.last(F.when(is_version, F.col("valid_from")), True).over(
            following_window
        ),
    }
    return flagged.withColumns(period_cols).select(*VERSION_COLUMNS)


def _periods_by_block(records: DataFrame) -> DataFrame:
    """Compute validity periods for histories too large for one task, using several shuffles."""
    tracked = F.struct(*TRACKED_COLUMNS)
    is_version = F.col("is_version")
    with_previous = with_nearest_non_null(
        in_blocks(records, VERSION_KEY), ["po_id"], "valid_from", tracked, "before"
    )
    flagged = with_previous.withColumn(
        "is_version", ~tracked.eqNullSafe(F.col("before"))
    ).drop("before")
    version_start = F.when(is_version, F.col("valid_from"))
    with_valid_to = with_nearest_non_null(
        flagged, ["po_id"], "valid_from", version_start, "valid_to", following=True
    )
    sums = {"versions": is_version.cast("int")}
    numbered = with_running_sums(
        with_valid_to, ["po_id"], ["valid_from"], sums, F.col(BLOCK_COLUMN)
    )
    version_no = F.when(is_version, F.col("versions")).cast("int")
    return numbered.withColumn("version_no", version_no).select(*VERSION_COLUMNS)
