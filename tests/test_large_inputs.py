"""Check that large-input paths match small-input results with minimal shuffle, sort and storage."""

import csv
import gzip
import json
from decimal import Decimal
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quayside.catalogue import reports
from quayside.operators import joins, sieve
from quayside.orders.cleaning import clean_orders
from quayside.orders.ledger import build_arrival_log
from quayside.orders.pricing import load_priced_orders, with_origin_wide, with_origin
from quayside.plans import order_versions
from quayside.plans.order_drops import FirstSubmissionTable
from quayside.session import session_options
from quayside.sources.keyed_table import KeyedTable
from quayside.sources.schemas import PURCHASE_ORDERS, SCENARIOS
from quayside.sources.scratch import stage
from quayside.sources.tables import Tables
from quayside.sourcing import frontier
from quayside.streaming.job import read_inbox_stream
from quayside.streaming.orders import EnrichedOrders
from tests.support import (
    SIMULATED_LARGE_INPUT_CONF,
    create_df,
    order,
    count_shuffled_rows,
    supplier,
    tuples,
    write_tables,
)

ORDERS, FEW = 200, 10


@pytest.fixture
def large(spark):
    with session_options(spark, SIMULATED_LARGE_INPUT_CONF):
        yield spark


@pytest.fixture
def export(large, tmp_path):
    """Return source tables with many orders, where only the first has a duplicate submission."""
    rows = [
        *map(order, range(1, ORDERS + 1)),
        order(ORDERS + 1, po_id="PO-1", po_date="soon"),
    ]
    tables = {"purchase_orders": rows, "supplier_master": [supplier("S1")]}
    return Tables(large, write_tables(tmp_path / "tables", tables))


def test_pareto_frontier_deduplicates_equal_offers_before_comparison(spark, tmp_path):
    supplier_ids = [f"S{i:02d}" for i in range(60)]
    prices = [100] * 20 + list(range(101, 141))
    rows = [
        order(i, supplier_id=supplier_id, unit_cost_usd=Decimal(price))
        for i, (supplier_id, price) in enumerate(zip(supplier_ids, prices))
    ]
    tables = {"purchase_orders": rows, "supplier_master": map(supplier, supplier_ids)}
    orders_df = load_priced_orders(Tables(spark, write_tables(tmp_path, tables)))
    with patch.object(
        frontier, "_with_better", wraps=frontier._with_better
    ) as with_better_spy:
        result_df = frontier.compute_pareto_frontier(orders_df, block_offers=2)
    assert tuples(result_df, "supplier_id", "better_supplier_id", "saving_usd") == [
        (supplier_id, "S00", price - 100) if price > 100 else (supplier_id, None, None)
        for supplier_id, price in zip(supplier_ids, prices)
    ]
    assert with_better_spy.call_args.args[1].count() == 1


def test_cleaning_shuffles_full_rows_only_for_duplicate_orders(export):
    orders_df = clean_orders(export.submissions)
    assert tuples(orders_df, "row_seq") == [
        (row_seq,) for row_seq in range(1, ORDERS + 1)
    ]
    assert count_shuffled_rows(orders_df) < FEW
    assert tuples(clean_orders(export.submissions, strict_dates=True)) == tuples(
        orders_df
    )


@pytest.mark.parametrize("words", [1, sieve.FILTER_WORDS])
def test_duplicate_candidate_split_preserves_rows_regardless_of_filter_saturation(
    large, words
):
    row_id = F.col("id")
    df = stage(large.range(500).withColumn("key", F.when(row_id > 2, row_id % 400)))
    with patch.object(sieve, "FILTER_WORDS", words):
        unique_rows, candidate_rows = map(
            tuples, sieve.split_duplicate_candidates(df, ["key"])
        )
    assert sorted(unique_rows + candidate_rows) == tuples(df)
    assert not {key for _, key in unique_rows} & {None, *range(3, 100)}


def test_version_history_splits_into_blocks_only_above_window_limit(large, awkward_dir):
    with patch.object(
        order_versions, "in_blocks", wraps=order_versions.in_blocks
    ) as in_blocks_spy:
        expected = tuples(reports()["po_version_history"](large, awkward_dir))
        assert not in_blocks_spy.called
        with patch.object(order_versions, "MAX_WINDOW_IMAGES", 2):
            assert (
                tuples(reports()["po_version_history"](large, awkward_dir, batches=1))
                == expected
            )
        assert in_blocks_spy.called


def test_arrival_log_shuffles_only_duplicate_orders(export):
    log_df = build_arrival_log(export.submissions)
    expected = [
        (arrival_no, int(arrival_no <= ORDERS)) for arrival_no in range(1, ORDERS + 2)
    ]
    assert tuples(log_df, "arrival_no", "is_first_occurrence") == expected
    with session_options(export.spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        assert count_shuffled_rows(build_arrival_log(export.submissions)) < FEW


def test_merge_aggregates_only_duplicate_orders(export, tmp_path):
    orders = FirstSubmissionTable(export.spark, str(tmp_path / "orders"))
    with patch.object(orders.table, "upsert", wraps=orders.table.upsert) as upsert_spy:
        for _ in range(2):
            orders.merge(export.submissions, 1)
    assert count_shuffled_rows(upsert_spy.call_args.args[0]) < FEW
    expected = [(row_seq, 1 + (row_seq == 1)) for row_seq in range(1, ORDERS + 1)]
    assert tuples(orders.read(), "row_seq", "submissions") == expected


def test_key_lookup_does_not_shuffle_stored_table(export, tmp_path):
    table = KeyedTable(export.spark, str(tmp_path / "table"), ["row_seq"], parts=1)
    table.replace(export.submissions)
    result_df = table.rows_for(export.submissions.filter("row_seq = 7"))
    assert (
        tuples(result_df, "po_id") == [("PO-7",)]
        and count_shuffled_rows(result_df) < FEW
    )


def test_micro_batch_shuffles_only_duplicate_orders(export, tmp_path):
    job = EnrichedOrders(export.spark, str(tmp_path / "job"))
    shuffled_row_counts = []

    def upsert_spy(rows, label, original_upsert=job.table.upsert):
        shuffled_row_counts.append(count_shuffled_rows(rows))
        original_upsert(rows, label)

    export.submissions.write.parquet(inbox := str(tmp_path / "inbox"))
    stream_df = read_inbox_stream(export.spark, PURCHASE_ORDERS, inbox)
    with patch.object(job.table, "upsert", upsert_spy):
        job.start(stream_df, export.suppliers, export.tariffs).awaitTermination()
    assert tuples(job.read(), "row_seq") == [
        (row_seq,) for row_seq in range(1, ORDERS + 1)
    ]
    assert max(shuffled_row_counts) < FEW


def test_large_batch_is_written_without_repartitioning(export, tmp_path):
    table = KeyedTable(export.spark, str(tmp_path / "table"), ["row_seq"], parts=1)
    odd_df, even_df = (
        export.submissions.filter(F.col("row_seq") % 2 == remainder)
        for remainder in (1, 0)
    )
    stored_df = table.replace(odd_df.union(even_df))
    assert len(list((tmp_path / "table").rglob("part-*"))) == 2
    assert tuples(stored_df) == tuples(export.submissions)


def test_read_after_upsert_shuffles_only_changed_rows(export, tmp_path):
    table = KeyedTable(export.spark, str(tmp_path / "table"), ["row_seq"], parts=1)
    table.replace(export.submissions)
    table.upsert(create_df(export.spark, PURCHASE_ORDERS, [order(7, quantity=2)]))
    expected = [(row_seq, 1 + (row_seq == 7)) for row_seq in range(1, ORDERS + 2)]
    assert tuples(table.read(), "row_seq", "quantity") == expected
    assert count_shuffled_rows(table.read()) < FEW


@pytest.mark.parametrize(("room", "rare_orders"), [(0, 102), (1, 52), (4, 2), (5, 0)])
def test_origin_join_shuffles_only_orders_of_infrequent_suppliers(
    large, tmp_path, room, rare_orders
):
    supplier_ids = ["S1"] * 50 + [None] * 30 + ["unknown"] * 20 + ["S2", "S3"]
    rows = [
        order(i, supplier_id=supplier_id) for i, supplier_id in enumerate(supplier_ids)
    ]
    suppliers = [
        supplier("S1"),
        supplier("S2", country=None),
        supplier(None),
        supplier("S4"),
    ]
    data_dir = write_tables(
        tmp_path, {"purchase_orders": rows, "supplier_master": suppliers}
    )
    tables = Tables(large, data_dir)
    orders_df = stage(clean_orders(tables.submissions))
    with patch.object(joins, "MAX_BUSY_KEYS", room):
        result_df = with_origin_wide(orders_df, tables.suppliers, tables.submissions)
    assert rare_orders <= count_shuffled_rows(result_df) <= rare_orders + len(suppliers)
    assert tuples(result_df) == tuples(
        with_origin(orders_df, tables.suppliers), *result_df.columns
    )
