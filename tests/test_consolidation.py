"""Tests for order version history, site order consolidation and the Pareto frontier."""

from collections import defaultdict
from quayside.operators.batches import split_into_ranges
from quayside.orders.cleaning import clean_orders, standardise
from quayside.orders.pricing import load_priced_orders
from quayside.plans.order_versions import TRACKED_COLUMNS, OrderVersions
from quayside.plans.queries import scorecard_incremental_update
from quayside.plans.site_orders import consolidate_orders
from quayside.scoring.queries import supplier_scorecard
from quayside.session import session_options
from quayside.sources.order_files import HEADER_NAMES
from quayside.sources.schemas import ORDER_COLUMNS, PURCHASE_ORDERS, UPDATES
from quayside.sources.tables import Tables
from quayside.sourcing.frontier import compute_pareto_frontier
from tests.support import (
    SIMULATED_CLUSTER_CONF,
    collect_as_dicts,
    create_df,
    order,
    supplier,
    tuples,
    utc,
    write_tables,
)


def test_versions_match_sequential_replay_regardless_of_batch_order(
    spark, awkward_dir, tmp_path
):
    tables = Tables(spark, awkward_dir)
    versions = OrderVersions(spark, str(tmp_path))
    versions.load_export(tables.submissions)
    batches = split_into_ranges(tables.updates, "update_id", 2)
    with session_options(spark, SIMULATED_CLUSTER_CONF):
        for batch_id in (1, 0, 1):
            versions.merge(batches[batch_id])

    images_by_order = defaultdict(dict)
    updates_df = standardise(tables.updates).orderBy("changed_at", "update_id")
    for row in collect_as_dicts(clean_orders(tables.submissions)) + collect_as_dicts(
        updates_df
    ):
        images_by_order[row["po_id"]][row.get("changed_at")] = [
            row[name] for name in TRACKED_COLUMNS
        ]
    expected = []
    for po_id, row_images in sorted(images_by_order.items()):
        starts = [
            ts
            for ts, previous in zip(row_images, [None, *row_images.values()])
            if row_images[ts] != previous
        ]
        periods = enumerate(zip(starts, [*starts[1:], None]), 1)
        expected += [
            (po_id, version_no, start, end, *row_images[start])
            for version_no, (start, end) in periods
        ]
    assert tuples(versions.read().drop("update_id")) == expected


def test_late_arriving_update_turns_no_op_update_into_new_version(spark, tmp_path):
    def create_update_df(day, quantity):
        row = order(1, quantity=quantity, update_id=day, changed_at=utc(2026, 7, day))
        return create_df(spark, UPDATES, [row])

    versions = OrderVersions(spark, str(tmp_path))
    versions.load_export(create_df(spark, PURCHASE_ORDERS, [order(1)]))
    versions.merge(create_update_df(9, quantity=1))
    assert tuples(versions.read(), "version_no", "valid_to") == [(1, None)]
    versions.merge(create_update_df(5, quantity=2))
    for day, expected in ((4, (1, 1)), (5, (2, 2)), (9, (3, 1))):
        assert tuples(versions.as_of(utc(2026, 7, day)), "version_no", "quantity") == [
            expected
        ]


def test_consolidation_prefers_portal_orders_then_earliest_site_file(spark, tmp_path):
    def build_csv_lines(file_name, *orders):
        csv_rows = [
            HEADER_NAMES,
            *([row[name] or "" for name in ORDER_COLUMNS] for row in orders),
        ]
        return [
            {
                "file_name": file_name,
                "line_no": n,
                "line_text": ",".join(map(str, fields)),
            }
            for n, fields in enumerate(csv_rows)
        ]

    rows_by_table = {
        "supplier_master": [supplier("S1"), supplier("S2")],
        "purchase_orders": [order(1)],
        "po_csv_lines": [
            *build_csv_lines(
                "b",
                order(2, supplier_id="S2"),
                order(3, po_id=None),
                order(4, quantity="x"),
            ),
            *build_csv_lines(
                "a", order(1, 20), order(2, 20), order(5, supplier_id="GHOST")
            ),
        ],
    }
    tables = Tables(spark, write_tables(tmp_path / "in", rows_by_table))
    consolidate_orders(tables, str(tmp_path / "out"))
    rerun_result = consolidate_orders(tables, str(tmp_path / "out"))
    assert tuples(rerun_result.orders, "po_id", "source", "file_name") == [
        ("PO-1", "portal", None),
        ("PO-2", "site", "a"),
        ("PO-5", "site", "a"),
    ]
    count_columns = ("supplier_id", "portal_pos", "site_pos", "repeated_site_rows")
    assert tuples(
        rerun_result.scorecard,
        *count_columns,
        "composite_risk_score",
        "portal_risk_score"
    ) == [
        ("S1", 1, 1, 1, 20, 0),
        ("S2", 0, 0, 1, 30, 30),
    ]
    quarantined = tuples(rerun_result.quarantine, "file_name", "line_no", "outcome")
    assert quarantined == [("b", 2, "no_order_number"), ("b", 3, "bad_number")]


def test_pareto_frontier_is_independent_of_block_size(spark, awkward_dir):
    orders_df = load_priced_orders(Tables(spark, awkward_dir))
    assert tuples(compute_pareto_frontier(orders_df, block_offers=2)) == tuples(
        compute_pareto_frontier(orders_df)
    )
