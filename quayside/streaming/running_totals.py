"""Running totals that count each order once, by first submission, despite out-of-order arrival."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.numbers import coalesce_zero
from quayside.functions.records import alias_columns
from quayside.operators.joins import union_all
from quayside.operators.sieve import split_by_keys, should_use_bloom_filter
from quayside.orders.cleaning import standardise
from quayside.orders.pricing import with_origin_by_rescan, with_origin
from quayside.scoring.measures import order_contributions, negated_totals, summed_totals
from quayside.sources.keyed_table import KeyedTable
from quayside.sources.scratch import stage
from quayside.streaming.job import StreamJob

# Cleaned order columns needed to compute all non-monetary totals.
DELIVERY_COLUMNS = (
    "supplier_id",
    "po_status",
    "on_time_flag",
    "defect_flag",
    "lead_time_days",
    "customs_clearance_days",
)


def with_order_state(
    submissions: DataFrame, payload: Sequence[Column | str]
) -> DataFrame:
    """Union the submission stream with state updates for resubmitted orders.

    Each submission is a ``row`` struct of ``row_seq`` and ``payload``. The only state per order is
    its minimum ``row_seq`` (``lowest``) and submission count (``seen``). State for an order with a
    single submission is stored but not emitted.
    """
    rows = submissions.select("po_id", F.struct("row_seq", *payload).alias("row"))
    state_aggs = alias_columns(lowest=F.min("row_seq"), seen=F.count("*"))
    return union_all(
        [rows, submissions.groupBy("po_id").agg(*state_aggs).filter(F.col("seen") > 1)]
    )


def new_first_submissions(batch: DataFrame) -> DataFrame:
    """Return orders whose lowest ``row_seq`` so far arrived in this ``with_order_state`` batch.

    ``counted`` holds that submission, and ``displaces`` is true if an earlier batch had the order.
    For a large batch, which should be staged first, only orders with a state row are shuffled.
    """
    if not should_use_bloom_filter(batch):
        return stage(_settle_orders(batch))
    unique, repeated = split_by_keys(batch, batch.dropna(subset="seen").select("po_id"))
    first_rows = unique.select(
        "po_id", *alias_columns(counted=F.col("row"), displaces=False)
    )
    return first_rows.unionByName(stage(_settle_orders(repeated)))


def _settle_orders(batch: DataFrame) -> DataFrame:
    orders = batch.groupBy("po_id").agg(
        *alias_columns(
            counted=F.min("row"),
            lowest=F.min("lowest"),
            displaces=coalesce_zero(F.max("seen")) > F.count("row"),
        )
    )
    row_seq = F.col("counted.row_seq")
    return orders.filter(row_seq == F.coalesce("lowest", row_seq)).drop("lowest")


class RunningTotals(StreamJob, ABC):
    """Streaming job that maintains totals over first submissions and retracts superseded ones.

    The cost of a batch is proportional to its size. Each order's contribution is stored, but is
    only read back when the streaming state shows that it has been superseded.
    """

    totals: Sequence[str]
    # Grouping columns stored with each order's contribution, used by ``assign``.
    groups: Sequence[str]

    def __init__(
        self, spark: SparkSession, folder: str, interval: str | None = None
    ) -> None:
        super().__init__(spark, folder, interval)
        self.counted = KeyedTable(spark, f"{folder}/counted", ["po_id"])

    @abstractmethod
    def describe(self, orders: DataFrame) -> DataFrame:
        """Add ``groups`` and any other columns the totals need to orders enriched with origin."""

    @abstractmethod
    def assign(self, changes: DataFrame) -> DataFrame:
        """Map each signed contribution to the key of every output row it contributes to."""

    @abstractmethod
    def finish(self, totals: DataFrame) -> DataFrame:
        """Add the metrics derived from each row's totals."""

    def _start_totals(
        self,
        submissions: DataFrame,
        suppliers: DataFrame,
        like: DataFrame | None,
        *columns: str,
    ) -> StreamingQuery:
        """Start the stream with ``DELIVERY_COLUMNS`` and ``columns`` as each order's payload.

        Suppliers are joined to the staged batch. A join inside the stream would also run for the
        state rows, and would shuffle every order because its plan cannot adapt to the batch's keys.
        """
        self.suppliers, self.like = suppliers, like
        payload = [*DELIVERY_COLUMNS, *columns]
        return self._start(with_order_state(standardise(submissions), payload))

    def apply(self, batch: DataFrame, label: str) -> None:
        """Add the batch to the totals, unless its label shows it was applied before a restart.

        The batch's submissions are committed last, because retractions need the previous ones.
        """
        batch = stage(batch, self.spark)
        orders = new_first_submissions(batch)
        with self.counted.upserting(
            self._contributions(orders, batch), label
        ) as counted:
            if self.table.last_label() != label:
                totals = self._new_totals(counted, orders.filter("displaces"))
                self.table.upsert(self.finish(totals), label)

    def _contributions(
        self, first_submissions: DataFrame, batch: DataFrame
    ) -> DataFrame:
        """Return the contribution of each first submission in the batch as a ``counted`` struct."""
        orders = first_submissions.select("po_id", "counted.*")
        if should_use_bloom_filter(batch):
            orders = with_origin_by_rescan(
                orders, self.suppliers, batch.select("row.*")
            )
        else:
            orders = with_origin(orders, self.suppliers, like=self.like)
        counted = F.struct(
            "row_seq", *self.groups, *alias_columns(**order_contributions(self.totals))
        )
        return self.describe(orders).select("po_id", counted.alias("counted"))

    def _new_totals(self, counted: DataFrame, superseding: DataFrame) -> DataFrame:
        """Return the affected totals after adding ``counted`` and retracting what it supersedes."""
        deltas = counted.select("counted.*")
        if self.counted.exists():
            superseded = self.counted.rows_for(superseding).select("counted.*")
            deltas = deltas.union(superseded.withColumns(negated_totals(self.totals)))
        totals = self._summed(self.assign(deltas))
        if not self.table.exists():
            return totals
        changes = stage(totals)
        return self._summed(union_all([changes, self.table.rows_for(changes)]))

    def _summed(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.key).agg(*summed_totals(self.totals))
