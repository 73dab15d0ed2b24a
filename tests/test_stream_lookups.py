"""Test that streaming totals join suppliers once per stored batch and persist the counted rows."""

from unittest.mock import patch

import pytest

from quayside.operators import joins
from quayside.session import session_options
from quayside.sources.keyed_table import KeyedTable
from quayside.sources.schemas import PURCHASE_ORDERS, SUPPLIERS, TARIFFS
from quayside.streaming.job import read_inbox_stream
from quayside.streaming.orders import LiveScorecard
from tests.support import (
    SIMULATED_LARGE_INPUT_CONF,
    SimulatedJobFailure,
    create_df,
    order,
    count_shuffled_rows,
    supplier,
    tariff,
    tuples,
)


def test_large_batch_shuffles_only_orders_of_low_volume_suppliers(spark, tmp_path):
    supplier_ids = ["A"] * 100 + ["B", "unknown", None]
    rows = [
        order(row_seq, supplier_id=supplier_id)
        for row_seq, supplier_id in enumerate(supplier_ids)
    ]
    create_df(spark, PURCHASE_ORDERS, rows).write.parquet(
        inbox := str(tmp_path / "inbox")
    )
    static_dfs = create_df(spark, SUPPLIERS, map(supplier, "AB")), create_df(
        spark, TARIFFS, [tariff(1, "0.1")]
    )
    job = LiveScorecard(spark, str(tmp_path / "job"))
    shuffled_row_counts = []

    def describe_spy(orders, original_describe=job.describe):
        shuffled_row_counts.append(count_shuffled_rows(orders))
        return original_describe(orders)

    job.describe = describe_spy
    with session_options(spark, SIMULATED_LARGE_INPUT_CONF), patch.object(
        joins, "MAX_BUSY_KEYS", 1
    ):
        query = job.start(read_inbox_stream(spark, PURCHASE_ORDERS, inbox), *static_dfs)
        query.awaitTermination()
    plan = query._jsq.explainInternal(False)
    assert "StateStoreSave" in plan and "Join" not in plan
    assert max(shuffled_row_counts) < 10
    actual = tuples(job.read(), "supplier_id", "delivered_pos", "tariff_dollars")
    assert actual == [("A", 100, 1_000), ("B", 1, 10)]


def test_staged_upsert_rows_are_readable_before_commit(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.upsert(spark.range(1))
    with pytest.raises(SimulatedJobFailure), table.upserting(
        spark.range(1, 3)
    ) as staged_df:
        assert (tuples(staged_df), tuples(table.read())) == ([(1,), (2,)], [(0,)])
        raise SimulatedJobFailure("stopped on purpose")
    table.upsert(spark.range(3, 4))
    assert tuples(table.read()) == [(0,), (3,)]
