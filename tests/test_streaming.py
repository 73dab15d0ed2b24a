"""Test that streaming results match batch results despite out-of-order rows and job failures."""

import re
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise
from unittest.mock import Mock, patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from quayside.functions.numbers import as_doubles
from quayside.orders.cleaning import standardise
from quayside.orders.pricing import SOURCE_DECIMAL_COLUMNS
from quayside.orders.queries import po_clean, po_enriched
from quayside.scoring.queries import supplier_scorecard
from quayside.session import session_options
from quayside.sources import files
from quayside.sources.schemas import (
    DEFECTS,
    HISTORY,
    PURCHASE_ORDERS,
    SUPPLIERS,
    TARIFFS,
    UPDATES,
)
from quayside.sources.tables import Tables
from quayside.streaming import running_totals
from quayside.streaming.defects import DefectMatches
from quayside.streaming.job import read_inbox_stream
from quayside.streaming.lifecycle import OrderLifecycles
from quayside.streaming.orders import (
    DeliveryWindows,
    EnrichedOrders,
    IntakeAudit,
    LiveScorecard,
)
from tests.support import (
    SIMULATED_LARGE_INPUT_CONF,
    SimulatedJobFailure,
    create_arrow_table,
    collect_as_dicts,
    create_df,
    order,
    stop_at_commit,
    supplier,
    tariff,
    tuples,
)


class StreamingJobHarness:
    """Manage a streaming job's input folders and recreate the job per run to simulate restarts."""

    def __init__(self, spark, folder, job_type, specs, *static_dfs):
        self.spark = spark
        self.folder = folder
        self.job_type = job_type
        self.specs, self.static = specs, static_dfs
        for spec in specs:
            (folder / spec.name).mkdir()

    def job(self, trigger_interval=None):
        return self.job_type(self.spark, str(self.folder / "job"), trigger_interval)

    def land(self, *rows_per_table):
        for spec, rows in zip(self.specs, rows_per_table):
            inbox = self.folder / spec.name
            pq.write_table(create_arrow_table(spec, rows), inbox / ".incoming")
            (inbox / ".incoming").rename(
                inbox / f"{len(list(inbox.iterdir()))}.parquet"
            )

    def start(self, job):
        streams = [
            read_inbox_stream(self.spark, spec, str(self.folder / spec.name))
            for spec in self.specs
        ]
        return job.start(*streams, *self.static)

    def run(self, job=None):
        self.start(job or self.job()).awaitTermination()

    def run_and_die_before_the_checkpoint(self):
        """Publish the batch, then fail before the checkpoint commit so that Spark replays it."""
        job = self.job()
        original_apply = job.apply

        def apply_then_fail(batch, label):
            original_apply(batch, label)
            raise SimulatedJobFailure("stopped on purpose")

        job.apply = apply_then_fail
        with pytest.raises(StreamingQueryException, match="stopped on purpose"):
            self.run(job)

    def deliver_roughly(self, *batches):
        """Process three batches with injected failures and return the final output.

        The second batch fails before it is published and the third just after. Both are retried.
        """
        self.land(*batches[0])
        self.run()
        self.land(*batches[1])
        with stop_at_commit(1):
            self.run()
        self.run()
        self.land(*batches[2])
        self.run_and_die_before_the_checkpoint()
        self.run()
        return self.job().read()


def split_into_three_batches(*tables):
    return [[rows[start::3] for rows in tables] for start in range(3)]


@pytest.fixture
def tables(spark, awkward_dir):
    return Tables(spark, awkward_dir)


def test_enriched_orders(spark, tmp_path, awkward, tables):
    harness = StreamingJobHarness(
        spark,
        tmp_path,
        EnrichedOrders,
        [PURCHASE_ORDERS],
        tables.suppliers,
        tables.tariffs,
    )
    actual_df = harness.deliver_roughly(
        *split_into_three_batches(awkward["purchase_orders"])
    )
    assert tuples(as_doubles(actual_df, SOURCE_DECIMAL_COLUMNS)) == tuples(
        po_enriched(spark, tables.folder)
    )


def test_live_scorecard(spark, tmp_path, awkward, tables):
    harness = StreamingJobHarness(
        spark,
        tmp_path,
        LiveScorecard,
        [PURCHASE_ORDERS],
        tables.suppliers,
        tables.tariffs,
    )
    actual_df = as_doubles(
        harness.deliver_roughly(*split_into_three_batches(awkward["purchase_orders"]))
    )
    expected_df = supplier_scorecard(spark, tables.folder)
    common_columns = [name for name in expected_df.columns if name in actual_df.columns]
    assert len(common_columns) == 16 and tuples(actual_df, *common_columns) == tuples(
        expected_df, *common_columns
    )


def test_large_batch_groups_only_resubmitted_orders(spark, tmp_path):
    static_dfs = create_df(spark, SUPPLIERS, map(supplier, "AB")), create_df(
        spark, TARIFFS, []
    )
    harness = StreamingJobHarness(
        spark, tmp_path, LiveScorecard, [PURCHASE_ORDERS], *static_dfs
    )
    first_batch = [order(row_seq, supplier_id="A") for row_seq in range(100, 200)]
    first_batch.append(order(200, po_id="PO-100", supplier_id="B"))
    po_id_by_seq = {1: "PO-101", 2: "PO-2", 300: "PO-102"}
    second_batch = [
        order(row_seq, po_id=po_id, supplier_id="B")
        for row_seq, po_id in po_id_by_seq.items()
    ]
    grouped_po_ids = []
    original_settle_orders = running_totals._settle_orders

    def settle_orders_spy(df):
        grouped_po_ids.append({po_id for (po_id,) in tuples(df, "po_id")})
        return original_settle_orders(df)

    with session_options(spark, SIMULATED_LARGE_INPUT_CONF):
        with patch.object(running_totals, "_settle_orders", settle_orders_spy):
            for batch in (first_batch, second_batch):
                harness.land(batch)
                harness.run()
    assert grouped_po_ids == [{"PO-100"}, {"PO-101", "PO-102"}]
    assert tuples(harness.job().read(), "supplier_id", "delivered_pos") == [
        ("A", 99),
        ("B", 2),
    ]


def test_superseded_submission_is_retracted_at_original_price(spark, tmp_path):
    suppliers_df = create_df(spark, SUPPLIERS, map(supplier, "ABC"))
    harness = StreamingJobHarness(spark, tmp_path, LiveScorecard, [PURCHASE_ORDERS])
    for row_seq, supplier_id, rate in (
        (30, "A", "0.1"),
        (20, "B", "0.2"),
        (10, "C", "0.3"),
    ):
        harness.static = (suppliers_df, create_df(spark, TARIFFS, [tariff(1, rate)]))
        harness.land([order(row_seq, po_id="PO-1", supplier_id=supplier_id)])
        if supplier_id == "C":
            with stop_at_commit(2):
                harness.run()
        harness.run()
        duties = dict(tuples(harness.job().read(), "supplier_id", "tariff_dollars"))
        assert duties == dict.fromkeys("ABC", 0) | {
            supplier_id: round(100 * float(rate))
        }


@pytest.mark.parametrize("clock_step", [0, -60_000])
def test_successive_retractions_do_not_depend_on_batch_timestamps(
    spark, tmp_path, clock_step
):
    static_dfs = create_df(spark, SUPPLIERS, map(supplier, "ABC")), create_df(
        spark, TARIFFS, []
    )
    harness = StreamingJobHarness(
        spark, tmp_path, LiveScorecard, [PURCHASE_ORDERS], *static_dfs
    )
    offsets_dir = tmp_path / "job" / "checkpoint" / "offsets"
    for batch_id, supplier_id in enumerate("ABC"):
        harness.land([order(30 - batch_id, po_id="PO-1", supplier_id=supplier_id)])
        # Spark replays a failed batch with its offset log timestamp, which this test overwrites.
        job = harness.job()
        job.apply = Mock(side_effect=SimulatedJobFailure("stopped on purpose"))
        with pytest.raises(StreamingQueryException, match="stopped on purpose"):
            harness.run(job)
        timestamp_field = f'"batchTimestampMs":{10**12 + batch_id * clock_step}'
        offset_entry = re.sub(
            r'"batchTimestampMs":\d+',
            timestamp_field,
            (offsets_dir / str(batch_id)).read_text(),
        )
        files.create(
            spark, offsets_dir / str(batch_id), offset_entry.encode(), overwrite=True
        )
        harness.run()
    counts = tuples(harness.job().read(), "supplier_id", "delivered_pos")
    assert counts == [("A", 0), ("B", 0), ("C", 1)]


def test_delivery_windows(spark, tmp_path, awkward, tables):
    harness = StreamingJobHarness(
        spark, tmp_path, DeliveryWindows, [PURCHASE_ORDERS], tables.suppliers
    )
    actual_df = harness.deliver_roughly(
        *split_into_three_batches(awkward["purchase_orders"])
    )
    on_time_flags = defaultdict(list)
    for row in collect_as_dicts(po_enriched(spark, tables.folder)):
        if row["po_status"] == "Delivered" and (
            delivery_date := row["actual_delivery_date"]
        ):
            for window_start in (
                delivery_date - timedelta(days_back) for days_back in range(28)
            ):
                if window_start.weekday() == 0:
                    on_time_flags[row["country"], window_start].append(
                        row["on_time_flag"]
                    )
    expected = {
        (*key, len(flags), sum(flags) / len(flags))
        for key, flags in on_time_flags.items()
    }
    actual = tuples(
        actual_df, "country", "window_start", "delivered_pos", "on_time_rate"
    )
    assert Counter(actual) == Counter(expected)


def test_intake_audit_updates_while_query_is_running(spark, tmp_path, awkward, tables):
    harness = StreamingJobHarness(
        spark, tmp_path, IntakeAudit, [PURCHASE_ORDERS], tables.suppliers
    )
    query = harness.start(harness.job("100 milliseconds"))
    expected_counts = Counter()
    try:
        for (rows,) in split_into_three_batches(awkward["purchase_orders"]):
            harness.land(rows)
            query.processAllAvailable()
            expected_counts.update(row["entered_at"].date() for row in rows)
            assert (
                dict(tuples(harness.job().read(), "entry_date", "row_count"))
                == expected_counts
            )
    finally:
        query.stop()


def test_defect_matches(spark, tmp_path, awkward, tables):
    harness = StreamingJobHarness(
        spark, tmp_path, DefectMatches, [PURCHASE_ORDERS, DEFECTS]
    )
    actual_df = harness.deliver_roughly(
        *split_into_three_batches(
            awkward["purchase_orders"], awkward["quality_defects"]
        )
    )
    orders_by_id = {
        row["po_id"]: row for row in collect_as_dicts(po_clean(spark, tables.folder))
    }
    expected = set()
    for defect in awkward["quality_defects"]:
        matched_order = orders_by_id.get(defect["po_id"], {})
        dates = defect["detected_date"], matched_order.get("actual_delivery_date")
        days_after_delivery = (dates[0] - dates[1]).days if all(dates) else None
        expected.add(
            (defect["defect_id"], matched_order.get("supplier_id"), days_after_delivery)
        )
    actual = tuples(actual_df, "defect_id", "order_supplier_id", "days_after_delivery")
    assert actual == sorted(expected)


def test_order_lifecycles(spark, tmp_path, awkward, tables):
    harness = StreamingJobHarness(spark, tmp_path, OrderLifecycles, [UPDATES])
    actual_df = harness.deliver_roughly(
        *split_into_three_batches(awkward["po_updates"])
    )
    statuses_by_order = defaultdict(list)
    updates_df = standardise(tables.updates.distinct())
    for po_id, _, _, status in tuples(
        updates_df, "po_id", "changed_at", "update_id", "po_status"
    ):
        statuses_by_order[po_id].append(status)
    expected = [
        (po_id, len(statuses), statuses[-1], sum(a != b for a, b in pairwise(statuses)))
        for po_id, statuses in statuses_by_order.items()
    ]
    assert (
        tuples(actual_df, "po_id", "update_count", "latest_status", "status_changes")
        == expected
    )
