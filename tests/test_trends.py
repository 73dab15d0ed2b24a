"""Test trend queries against synthetic data with known causes of change."""

from datetime import date
from decimal import Decimal
from math import log, sqrt

from quayside.delivery.queries import on_time_shifts
from quayside.history.queries import risk_tier_backtest
from quayside.sourcing.queries import landed_spend_bridge
from quayside.tariffs.queries import upcoming_duty_changes
from tests.support import order, supplier, tariff, tuples, utc, write_tables

ON_TIME_DAYS, LATE_DAYS = 10, 20
Q2_START = date(2025, 4, 1)


def test_on_time_shifts_detects_only_sustained_changes_at_any_volume(spark, tmp_path):
    is_late = {
        "SLIPPING": lambda month, n: month >= 9 and n < 6,
        "RECOVERED": lambda month, n: month in (7, 8),
        "STEADY": lambda month, n: n < 3,
        "PERFECT": lambda month, n: False,
        None: lambda month, n: month >= 9,
    }
    cases = [
        (name, month, n)
        for name in is_late
        for month in range(1, 13)
        for n in range(10)
    ]
    orders = [
        order(
            row_seq,
            LATE_DAYS if is_late[name](month, n) else ON_TIME_DAYS,
            date(2025, month, 1),
            supplier_id=name,
        )
        for row_seq, (name, month, n) in enumerate(cases)
    ]
    for month in range(1, 13):
        days = LATE_DAYS if month <= 6 else ON_TIME_DAYS
        orders.append(order(-month, days, date(2025, month, 1), supplier_id="SMALL"))
    shifts_df = on_time_shifts(
        spark, write_tables(tmp_path, {"purchase_orders": orders})
    )
    log_likelihood_ratio = 16 * log(0.4) + 24 * log(0.6) - 96 * log(0.8) - 24 * log(0.2)
    assert tuples(shifts_df) == [
        (
            "SLIPPING",
            "2025-09",
            80,
            40,
            1.0,
            0.4,
            -round(sqrt(2 * log_likelihood_ratio), 6),
        ),
        ("SMALL", "2025-07", 6, 6, 0.0, 1.0, round(sqrt(24 * log(2)), 6)),
    ]


def test_spend_bridge_attributes_cheaper_supplier_to_mix_and_tariff_to_duty(
    spark, tmp_path
):
    tables = {
        "supplier_master": [supplier("S1", country="United States"), supplier("FAR")],
        "tariff_reference": [tariff(1, "0.5")],
        "purchase_orders": [
            order(1, quantity=10),
            order(2, placed=Q2_START, quantity=5, unit_cost_usd=Decimal(110)),
            order(
                3,
                placed=Q2_START,
                quantity=7,
                unit_cost_usd=Decimal(80),
                supplier_id="FAR",
            ),
            order(4, placed=date(2026, 1, 1)),
            order(5, hs_code="ONCE"),
        ],
    }
    bridge_df = landed_spend_bridge(spark, write_tables(tmp_path, tables))
    assert tuples(bridge_df) == [
        ("0010.10", "2025-Q2", 1_000, 200, 50, -140, 280, 1_390),
        ("0010.10", "2025-Q3", 1_390, -1_390, 0, 0, 0, 0),
        ("0010.10", "2026-Q1", 0, 100, 0, 0, 0, 100),
        ("ONCE", "2025-Q2", 100, -100, 0, 0, 0, 0),
    ]


def test_backtest_uses_risk_tiers_as_of_previous_quarter_end(spark, tmp_path):
    tables = {
        "supplier_master": [supplier(name) for name in ("S1", "LATE", "NEW")],
        "purchase_orders": [
            order(1),
            order(2, LATE_DAYS, supplier_id="LATE"),
            order(3, placed=Q2_START),
            order(4, LATE_DAYS, Q2_START, supplier_id="LATE", defect_flag="Y"),
            order(5, placed=Q2_START, supplier_id="NEW"),
            order(6, 90),
            order(7, 90, supplier_id="NEW"),
        ],
    }
    assert tuples(risk_tier_backtest(spark, write_tables(tmp_path, tables))) == [
        ("2025-Q2", "Green", 1, 1, 0, 1, 1.0, 0.0),
        ("2025-Q2", "Red", 1, 1, 1, 1, 0.0, 1.0),
    ]


def test_duty_changes_affect_only_orders_arriving_on_or_after_effective_date(
    spark, tmp_path
):
    def make_revision(revision_id, day, rate, published_at=utc(2025, 2, 1, 23, 59)):
        dates = {"effective_date": date(2025, 2, day), "published_at": published_at}
        return tariff(0, rate) | dates | {"revision_id": revision_id}

    tables = {
        "supplier_master": [supplier("S1")],
        "tariff_reference": [tariff(1, "0.1")],
        "tariff_revisions": [
            make_revision(1, 10, "0.3"),
            make_revision(2, 20, "0"),
            make_revision(3, 5, "0.9", published_at=utc(2025, 2, 2)),
        ],
        "purchase_orders": [
            order(day, po_status="Open", promised_delivery_date=f"2025-02-{day:02d}")
            for day in (0, 1, 9, 10, 25)
        ],
    }
    affected_df = upcoming_duty_changes(
        spark, write_tables(tmp_path, tables), "2025-02-01"
    )
    assert tuples(
        affected_df, "po_id", "change_date", "duty_change_usd", "advice", "timing"
    ) == [
        ("PO-0", date(2025, 2, 10), 20, "expedite", "undated"),
        ("PO-1", date(2025, 2, 10), 20, "expedite", "overdue"),
        ("PO-10", date(2025, 2, 10), 20, "expedite", "promised"),
        ("PO-25", date(2025, 2, 20), -10, "hold", "promised"),
    ]
