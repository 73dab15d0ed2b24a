"""Sample dataset of four suppliers and eight order rows, small enough to verify scores by hand."""

from decimal import Decimal

from tests.support import order, supplier, tariff, utc

HOME = {"supplier_id": "HOME", "quantity": 10, "unit_cost_usd": Decimal(1000)}
NEAR = {"supplier_id": "NEAR", "quantity": 5, "unit_cost_usd": Decimal(500)}
FAR = {"supplier_id": "FAR", "quantity": 20, "unit_cost_usd": Decimal(200)}


def make_scenario(name, adjustment_type, value):
    value = None if value is None else Decimal(value)
    return {
        "scenario_name": name,
        "adjustment_type": adjustment_type,
        "adjustment_value": value,
    }


def make_history_record(
    entry_no, run_no, supplier_id, score, tier, on_time, defects, exposure="0"
):
    return {
        "entry_no": entry_no,
        "run_no": run_no,
        "snapshot_tag": f"2026-{run_no:02d}",
        "recorded_at": utc(2026, run_no, 1),
        "supplier_id": supplier_id,
        "supplier_name": f"Firm {supplier_id}",
        "composite_risk_score": Decimal(score),
        "rag_status": tier,
        "on_time_rate": Decimal(on_time),
        "defect_rate_pct": Decimal(defects),
        "tariff_exposure_pct": Decimal(exposure),
    }


EXAMPLE_TABLES = {
    "supplier_master": [
        supplier(
            "HOME", country="United States", region="Domestic", usmca_qualifying="N/A"
        ),
        supplier("NEAR", country="Nearland", region="Nearshore", usmca_qualifying="Y"),
        supplier("FAR"),
        supplier("IDLE"),
    ],
    "tariff_reference": [
        tariff(1, "0", "United States"),
        tariff(2, "0", "Nearland"),
        tariff(3, "0.35"),
    ],
    "tariff_scenarios": [
        make_scenario("Hold", "Additive", "0"),
        make_scenario("Ten more", "Additive", "0.10"),
        make_scenario("Flat half", "Absolute", "0.50"),
    ],
    "purchase_orders": [
        order(1, days=10, **HOME),
        order(2, days=12, **HOME),
        order(3, days=15, customs_clearance_days=2, **NEAR),
        order(
            4,
            days=25,
            customs_clearance_days=2,
            promised_delivery_date="2025-01-30",
            **NEAR,
        ),
        order(5, days=30, customs_clearance_days=5, defect_flag="Y", **FAR),
        order(6, days=50, customs_clearance_days=7, **FAR),
        order(7, po_status="In Transit", actual_delivery_date="", **HOME),
        order(8, po_id="PO-1", **HOME),
    ],
    "quality_defects": [
        {"defect_id": "D1", "po_id": "PO-5", "supplier_id": "FAR", "defect_qty": 2},
    ],
    "scorecard_history": [
        make_history_record(1, 6, "HOME", "1.5", "Green", "0.99", "0"),
        make_history_record(2, 6, "FAR", "25.0", "Yellow", "0.80", "0.05", "0.20"),
        make_history_record(3, 6, "GONE", "40.0", "Red", "0.10", "0.30"),
    ],
}
