"""Check that incremental loads converge regardless of batching, ordering, replays and failures."""

from collections import defaultdict

from pyspark.sql import functions as F

from quayside.operators.batches import split_into_ranges
from quayside.orders.cleaning import CLEAN_COLUMNS
from quayside.orders.pricing import price_orders
from quayside.orders.queries import po_clean
from quayside.plans import queries
from quayside.plans.activity import ActivitySketches
from quayside.plans.order_drops import FirstSubmissionTable
from quayside.plans.order_updates import OrderBook, StoredScorecard
from quayside.scoring.scorecard import SCORECARD_COLUMNS, score_suppliers
from quayside.sources.schemas import UPDATES
from quayside.sources.tables import Tables
from tests.support import create_df, order, run_sql, stop_at_commit, tuples, utc


def count_keys_in_latest_write(table):
    return table.keys_written_after(table.versions.latest().number - 1).count()


def test_merge_handles_out_of_order_replayed_and_empty_batches(
    spark, awkward_dir, tmp_path
):
    submissions_df = Tables(spark, awkward_dir).submissions
    batches = [
        *split_into_ranges(submissions_df, "row_seq", 3),
        submissions_df.filter(F.lit(False)),
    ]
    table = FirstSubmissionTable(spark, str(tmp_path))
    table.merge(batches[2], 2)
    with stop_at_commit(1):
        table.merge(batches[0], 0)
    for batch_id in (3, 0, 2, 1, 0):
        table.merge(batches[batch_id], batch_id)
    assert tuples(table.read(), *CLEAN_COLUMNS) == tuples(po_clean(spark, awkward_dir))
    counts_df = submissions_df.groupBy("po_id").count()
    assert tuples(table.read(), "po_id", "submissions") == tuples(counts_df)


def test_updates_are_order_independent_and_idempotent(spark, awkward_dir, tmp_path):
    tables = Tables(spark, awkward_dir)
    order_book = OrderBook(spark, str(tmp_path))
    order_book.load_export(tables.submissions)
    batches = split_into_ranges(tables.updates, "update_id", 3)
    initial_rows = tuples(order_book.read())
    with stop_at_commit(1):
        order_book.apply(batches[1])
    assert tuples(order_book.read()) == initial_rows
    for batch_id in (2, 0, 1, 2):
        order_book.apply(batches[batch_id])
    assert tuples(order_book.read()) == tuples(
        queries.po_status_upsert(spark, awkward_dir, batches=1)
    )
    assert count_keys_in_latest_write(order_book.table) == 0


def test_catch_up_rescores_only_affected_suppliers_and_is_idempotent(
    spark, example_dir, tmp_path
):
    tables = Tables(spark, example_dir)
    order_book = OrderBook(spark, str(tmp_path / "orders"))
    scorecard = StoredScorecard(
        order_book, tables.suppliers, tables.tariffs, str(tmp_path / "scores")
    )
    order_book.load_export(tables.submissions)
    scorecard.rebuild()
    reassigned_order = order(
        0, po_id="PO-3", supplier_id="IDLE", update_id=1, changed_at=utc(2026, 7, 1)
    )
    for rows_written in (2, 0):
        order_book.apply(create_df(spark, UPDATES, [reassigned_order]))
        scorecard.catch_up()
        assert count_keys_in_latest_write(scorecard.table) == rows_written
        columns = (
            "supplier_id",
            "rescored",
            "prior_rag",
            "rag_status",
            "delivered_pos",
        )
        assert tuples(scorecard.read(), *columns) == [
            ("FAR", False, "Red", "Red", 2),
            ("HOME", False, "Green", "Green", 2),
            ("IDLE", True, "Red", "Green", 1),
            ("NEAR", True, "Yellow", "Green", 1),
        ]


def test_catch_up_reads_only_changed_partition(spark, example_dir, tmp_path):
    tables = Tables(spark, example_dir)
    order_book = OrderBook(spark, str(tmp_path / "orders"))
    scorecard = StoredScorecard(
        order_book, tables.suppliers, tables.tariffs, str(tmp_path / "scores")
    )
    order_book.load_export(tables.submissions)
    scorecard.rebuild()
    late_delivery = order(
        0, 40, po_id="PO-3", supplier_id="NEAR", update_id=1, changed_at=utc(2026, 7, 1)
    )
    order_book.apply(create_df(spark, UPDATES, [late_delivery]))
    priced_df = price_orders(order_book.read(), tables.suppliers, tables.tariffs)
    expected = tuples(score_suppliers(priced_df, tables.suppliers))
    # Deliberately corrupt the unchanged partitions so that reading them would fail.
    unchanged_paths = [
        partition[0].path
        for partition in order_book.table.contents().parts
        if len(partition) == 1
    ]
    for path in unchanged_paths:
        for file in (tmp_path / "orders" / path).glob("part-*"):
            file.write_bytes(b"not Parquet at all")
    scorecard.catch_up()
    assert unchanged_paths and tuples(scorecard.read(), *SCORECARD_COLUMNS) == expected


def test_recovers_from_failure_between_order_and_scorecard_commits(
    spark, awkward_dir, tmp_path
):
    scorecard_commit = 4
    with stop_at_commit(scorecard_commit):
        queries.scorecard_incremental_update(spark, awkward_dir, str(tmp_path))
    resumed_df = queries.scorecard_incremental_update(spark, awkward_dir, str(tmp_path))
    assert tuples(resumed_df) == tuples(
        queries.scorecard_incremental_update(spark, awkward_dir)
    )


def assert_estimates_close(estimates_df, submissions):
    rows_by_period = defaultdict(list)
    for row in submissions:
        ts = row["entered_at"]
        for period in (f"{ts:%Y-%m}", f"{ts.year}-Q{(ts.month + 2) // 3}", "all"):
            rows_by_period[period].append(row)
    actual = estimates_df.collect()
    assert sorted(row.period for row in actual) == sorted(rows_by_period)
    for row in actual:
        assert row.row_count == len(rows_by_period[row.period])
        estimates_by_column = {
            "po_id": row.approx_orders,
            "supplier_id": row.approx_suppliers,
        }
        for column, estimate in estimates_by_column.items():
            exact_count = len(
                {submission[column] for submission in rows_by_period[row.period]}
                - {None}
            )
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_approx_distinct_counts_are_within_tolerance_on_sample_data(spark, sample_dir):
    submissions = run_sql(
        "SELECT po_id, supplier_id, entered_at FROM purchase_orders", sample_dir
    )
    assert_estimates_close(
        queries.approx_distinct_rollup(spark, sample_dir), submissions.to_pylist()
    )


def test_sketches_support_incremental_monthly_loads(
    spark, awkward, awkward_dir, tmp_path
):
    submissions_df = Tables(spark, awkward_dir).submissions
    sketches = ActivitySketches(spark, str(tmp_path))
    is_recent = F.col("entered_at") >= utc(2026, 5, 1)
    for month_filter in (~is_recent, is_recent, is_recent):
        sketches.store_months(submissions_df.filter(month_filter))
    assert_estimates_close(sketches.rollup(), awkward["purchase_orders"])
