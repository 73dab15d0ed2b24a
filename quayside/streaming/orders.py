"""Streaming jobs for incoming order exports.

Suppliers and tariffs are read as of stream start. If the supplier master is too large to
broadcast, pass earlier submissions as ``like`` (see ``lookup_join``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.dates import parse_trimmed_date, utc_date
from quayside.functions.numbers import safe_divide
from quayside.functions.records import alias_columns
from quayside.operators.sieve import deduplicate_by_key
from quayside.orders.cleaning import first_submissions, is_delivered, standardise
from quayside.orders.pricing import (
    ENRICHED_COLUMNS,
    price_orders,
    with_duty,
    with_origin,
)
from quayside.quality.audit import has_inconsistent_incoterm
from quayside.scoring.measures import (
    TOTALS,
    ratio_measure,
    summed_totals,
    with_rounded_measures,
)
from quayside.scoring.risk import with_score
from quayside.scoring.scorecard import fill_missing_suppliers
from quayside.settings import RiskModel
from quayside.sources.scratch import stage
from quayside.streaming.job import StreamJob
from quayside.streaming.running_totals import RunningTotals

WINDOW_WEEKS = 4
LATE_AFTER_DAYS = 7


class EnrichedOrders(StreamJob):
    """Maintains the dashboard's table of cleaned, priced orders.

    The stream is stateless and batches never read earlier orders. Each batch writes its own first
    submissions, and the table deduplicates across batches, keeping the earliest per order.
    """

    key = ("po_id",)
    combine = staticmethod(first_submissions)

    def start(
        self,
        submissions: DataFrame,
        suppliers: DataFrame,
        tariffs: DataFrame,
        like: DataFrame | None = None,
    ) -> StreamingQuery:
        """Start or resume cleaning and pricing a stream of raw order rows."""
        priced = price_orders(
            standardise(submissions), suppliers, tariffs, "row_seq", like
        )
        return self._start(priced.select(*ENRICHED_COLUMNS))

    def apply(self, batch: DataFrame, label: str) -> None:
        """Upsert each order's first submission in the batch, shuffling only duplicate keys."""
        staged = stage(batch, self.spark)
        self.table.upsert(
            deduplicate_by_key(staged, self.key, first_submissions), label
        )


class LiveScorecard(RunningTotals):
    """Maintains each supplier's totals, measures, score and tier, excluding median lead time."""

    key = groups = ("supplier_id",)
    totals = TOTALS

    def start(
        self,
        submissions: DataFrame,
        suppliers: DataFrame,
        tariffs: DataFrame,
        like: DataFrame | None = None,
        model: RiskModel = RiskModel(),
    ) -> StreamingQuery:
        """Start or resume scoring from a stream of raw order rows."""
        self.tariffs, self.model = tariffs, model
        pricing_columns = ("hs_code", "quantity", "unit_cost_usd")
        return self._start_totals(submissions, suppliers, like, *pricing_columns)

    def describe(self, orders: DataFrame) -> DataFrame:
        """Price the orders and set ``supplier_id`` to null if it is not in the supplier master."""
        supplier_id = F.when(F.col("known_supplier"), F.col("supplier_id"))
        return with_duty(orders, self.tariffs).withColumn("supplier_id", supplier_id)

    def assign(self, changes: DataFrame) -> DataFrame:
        """Drop changes whose supplier is not in the supplier master."""
        return changes.dropna(subset="supplier_id")

    def finish(self, totals: DataFrame) -> DataFrame:
        """Score the changed suppliers; the first batch also includes suppliers without orders."""
        if not self.table.exists():
            totals = fill_missing_suppliers(totals, self.suppliers).select(
                *totals.columns
            )
        return with_rounded_measures(with_score(totals, self.model))


class DeliveryWindows(RunningTotals):
    """Maintains on-time rate, defect rate and customs time per origin country.

    Metrics cover four-week sliding windows that start every Monday.
    """

    key = ("country", "window_start")
    groups = ("country", "week")
    totals = (
        "delivered_pos",
        "on_time_pos",
        "defect_pos",
        "customs_pos",
        "customs_days",
    )

    def start(
        self,
        submissions: DataFrame,
        suppliers: DataFrame,
        like: DataFrame | None = None,
    ) -> StreamingQuery:
        """Start or resume aggregating deliveries from a stream of raw order rows."""
        return self._start_totals(submissions, suppliers, like, "actual_delivery_date")

    def describe(self, orders: DataFrame) -> DataFrame:
        """Add ``week``, the Monday of the week in which each order was delivered."""
        week_start = F.when(is_delivered(), F.trunc("actual_delivery_date", "week"))
        return orders.withColumn("week", week_start)

    def assign(self, changes: DataFrame) -> DataFrame:
        """Aggregate deliveries by country and week, then explode each week into its windows."""
        by_week = changes.dropna(subset="week").groupBy("country", "week")
        window_starts = F.array(
            *[F.date_sub("week", 7 * offset) for offset in range(WINDOW_WEEKS)]
        )
        return by_week.agg(*summed_totals(self.totals)).withColumn(
            "window_start", F.explode(window_starts)
        )

    def finish(self, totals: DataFrame) -> DataFrame:
        """Add each window's exclusive end date and derived metrics."""
        return totals.withColumns(
            {
                "window_end": F.date_add("window_start", 7 * WINDOW_WEEKS),
                "on_time_rate": ratio_measure("on_time_rate"),
                "defect_rate": ratio_measure("defect_rate_pct"),
                "avg_customs_days": safe_divide(
                    F.col("customs_days"), F.col("customs_pos")
                ),
            }
        )

    def read(self) -> DataFrame:
        """Read the windows with deliveries, excluding any whose orders were all retracted."""
        metric_columns = (
            "delivered_pos",
            "on_time_rate",
            "defect_rate",
            "avg_customs_days",
        )
        non_empty_windows = self.table.read().filter(F.col("delivered_pos") > 0)
        return non_empty_windows.select(*self.key, "window_end", *metric_columns)


class IntakeAudit(StreamJob):
    """Maintains daily counts of missing costs, invalid dates, unknown suppliers and late entries.

    Counts cover raw rows, including resubmissions. The state holds one row per day.
    """

    key = ("entry_date",)

    def start(
        self,
        submissions: DataFrame,
        suppliers: DataFrame,
        like: DataFrame | None = None,
    ) -> StreamingQuery:
        """Start or resume counting a stream of raw order rows by UTC entry date."""
        lag_days = F.col("lag_days")
        by_entry_date = (
            with_origin(submissions, suppliers, "row_seq", like)
            .withColumn("entry_date", utc_date("entered_at"))
            .withColumn(
                "lag_days", F.datediff("entry_date", parse_trimmed_date("po_date"))
            )
            .groupBy("entry_date")
        )
        aggregates = alias_columns(
            row_count=F.count("*"),
            missing_cost_rows=F.count_if(F.col("unit_cost_usd").isNull()),
            inconsistent_incoterm_rows=F.count_if(has_inconsistent_incoterm()),
            unknown_supplier_rows=F.count_if(~F.col("known_supplier")),
            bad_po_date_rows=F.count_if(lag_days.isNull()),
            late_rows=F.count_if(lag_days > LATE_AFTER_DAYS),
            max_lag_days=F.max(lag_days),
        )
        return self._start(by_entry_date.agg(*aggregates))
