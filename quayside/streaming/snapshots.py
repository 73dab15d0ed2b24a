"""Streaming alerts on incoming scorecard snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.numbers import total
from quayside.functions.records import alias_columns
from quayside.history.alerts import ALERT_COLUMNS, TIER_MIGRATION, raise_alerts
from quayside.history.changes import diff_consecutive_runs, deduplicate_history
from quayside.operators.joins import union_all
from quayside.settings import AlertLimits
from quayside.sources.keyed_table import KeyedTable
from quayside.sources.scratch import stage
from quayside.streaming.job import StreamJob

COUNTER_COLUMNS = ("runs_seen", "alert_count", "migration_count")


class Watchlist(StreamJob):
    """Streaming job that logs each alert once and tracks suppliers' latest records and alert counts.

    Batches must contain complete runs in ascending order. Alerts cannot be retracted, so a late
    record for a closed run fails the stream. New runs are compared with the records on the
    watchlist, and older snapshots are never reread.
    """

    key = ("supplier_id",)

    def __init__(
        self, spark: SparkSession, folder: str, interval: str | None = None
    ) -> None:
        super().__init__(spark, folder, interval)
        self.alert_log = KeyedTable(
            spark, f"{folder}/alerts", ["run_no", "supplier_id", "rule_no"]
        )

    def start(
        self, snapshots: DataFrame, limits: AlertLimits = AlertLimits()
    ) -> StreamingQuery:
        """Start or resume processing a stream of snapshot records."""
        self.limits = limits
        return self._start(snapshots)

    def apply(self, batch: DataFrame, label: str) -> None:
        """Log the batch's alerts, then update the counts. Skip a batch that was already applied."""
        if self.table.last_label() == label:
            return
        records = stage(deduplicate_history(batch), self.spark)
        changes = diff_consecutive_runs(self._after_last_run(records))
        new_alerts = raise_alerts(changes, self.limits).select(*ALERT_COLUMNS)
        alerts = self.alert_log.upsert(new_alerts, label)

        record_cols = alias_columns(record=F.struct(*records.columns), runs_seen=1)
        alert_cols = alias_columns(
            alert_count=1,
            migration_count=(F.col("rule_no") == TIER_MIGRATION.number).cast("int"),
            last_alert_run_no=F.col("run_no"),
        )
        parts = [
            records.select("supplier_id", *record_cols),
            alerts.select("supplier_id", *alert_cols),
        ]
        if self.table.exists():
            parts.append(self.table.rows_for(records))
        by_supplier = union_all(parts).groupBy("supplier_id")
        self.table.upsert(
            by_supplier.agg(
                F.max_by("record", "record.run_no").alias("record"),
                *[total(name).alias(name) for name in COUNTER_COLUMNS],
                F.max("last_alert_run_no").alias("last_alert_run_no"),
            ),
            label,
        )

    def _after_last_run(self, records: DataFrame) -> DataFrame:
        """Union the new records with those of the last processed run."""
        if not self.table.exists():
            return records
        existing = self.table.read().select("record.*")
        (last_run_no,) = existing.agg(F.max("run_no")).first()
        if not records.filter(F.col("run_no") <= F.lit(last_run_no)).isEmpty():
            raise ValueError(
                f"records arrived for runs up to {last_run_no}, which are closed"
            )
        return records.unionByName(
            existing.filter(F.col("run_no") == F.lit(last_run_no))
        )

    def read(self) -> DataFrame:
        """Return one row per supplier seen so far, with its latest tier, score and alert counts."""
        latest_cols = alias_columns(
            last_run_no=F.col("record.run_no"),
            latest_rag=F.col("record.rag_status"),
            latest_risk_score=F.col("record.composite_risk_score").cast("double"),
        )
        return self.table.read().select(
            "supplier_id", *latest_cols, *COUNTER_COLUMNS, "last_alert_run_no"
        )
