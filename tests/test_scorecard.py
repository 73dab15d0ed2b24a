"""Test cleaning, scoring and scenarios against hand-calculated expected values."""

from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException

from quayside import AlertLimits, RiskModel, Settings
from quayside.orders.cleaning import clean_orders
from quayside.orders.queries import po_clean, po_enriched
from quayside.quality.queries import supplier_duplicate_groups
from quayside.scenarios import queries as scenarios
from quayside.scoring import queries as scoring
from quayside.session import session_options
from quayside.sources.schemas import PURCHASE_ORDERS
from tests.support import (
    SIMULATED_CLUSTER_CONF,
    create_df,
    order,
    supplier,
    tariff,
    tuples,
    write_tables,
)


def test_scorecard_matches_worked_example(spark, example_dir):
    rows = scoring.supplier_scorecard(spark, example_dir).collect()
    assert [(row.supplier_id, *row[5:]) for row in rows] == [
        ("HOME", 2, 1, 2, 1.0, 11, 11, 1, 20_000, 20_000, 0, 0, 0, 0, 0, 1.0, "Green"),
        ("NEAR", 2, 0, 1, 0.5, 20, 20, 5, 5_000, 5_000, 0, 0, 0, 0, 2, 20.0, "Yellow"),
        ("IDLE", 0, 0, 0, 0.0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 30.0, "Red"),
        (
            "FAR",
            2,
            0,
            0,
            0.0,
            40,
            40,
            10,
            8_000,
            10_800,
            2_800,
            0.35,
            1,
            0.5,
            6,
            61.3,
            "Red",
        ),
    ]


def test_scores_round_half_up_into_next_tier(spark, tmp_path):
    # S1 scores 25 * 0.598 = 14.95. S2, with one of three orders late, scores
    # 10 + 25 * 0.798 = 29.95.
    late_overrides = {"promised_delivery_date": "2025-01-02"}
    folder = write_tables(
        tmp_path,
        {
            "supplier_master": [supplier("S1"), supplier("S2", country="Other")],
            "tariff_reference": [tariff(1, "0.598"), tariff(2, "0.798", "Other")],
            "purchase_orders": [
                order(1),
                order(2, supplier_id="S2"),
                order(3, supplier_id="S2"),
                order(4, supplier_id="S2", **late_overrides),
            ],
        },
    )
    actual = tuples(
        scoring.supplier_scorecard(spark, folder), "composite_risk_score", "rag_status"
    )
    assert actual == [(15.0, "Yellow"), (30.0, "Red")]


def test_deduplication_keeps_first_submission_and_rate_even_with_nulls(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        {
            "supplier_master": [supplier("S1")],
            "tariff_reference": [tariff(2, "0.5"), tariff(1, None)],
            "purchase_orders": [
                order(2, po_id="PO-1"),
                order(1, unit_cost_usd=None),
                order(3),
            ],
        },
    )
    actual = tuples(
        po_enriched(spark, folder), "po_id", "base_effective_rate", "landed_spend_usd"
    )
    assert actual == [("PO-1", Decimal(0), None), ("PO-3", Decimal(0), 100.0)]


def test_strict_dates_fail_only_on_malformed_order_and_promised_dates(spark):
    accepted_rows = [order(1, po_date=" "), order(2, actual_delivery_date="TBD")]
    assert (
        len(
            clean_orders(
                create_df(spark, PURCHASE_ORDERS, accepted_rows), True
            ).collect()
        )
        == 2
    )
    for column in ("po_date", "promised_delivery_date"):
        malformed_df = create_df(
            spark, PURCHASE_ORDERS, [order(1, **{column: "2025-02-30"})]
        )
        with pytest.raises(
            SparkRuntimeException, match=f"PO-1 has a malformed {column}"
        ):
            clean_orders(malformed_df, strict_dates=True).count()


def test_custom_weights_change_risk_score(spark, example_dir):
    tariff_only_model = RiskModel(0, 0, 1, 0, red_from=35.1)
    scorecard_df = scoring.supplier_scorecard(spark, example_dir, tariff_only_model)
    assert tuples(scorecard_df, "composite_risk_score", "rag_status")[-1] == (
        35.0,
        "Yellow",
    )


@pytest.mark.parametrize(
    "values",
    [
        {"on_time_weight": 0.5},
        {"tariff_weight": float("nan")},
        {"volatility_cap_days": 0},
        {"red_from": 5},
    ],
)
def test_invalid_risk_settings_are_rejected(values):
    with pytest.raises(ValueError):
        RiskModel(**values)


def test_settings_from_mapping_uses_defaults_for_missing_keys():
    settings = Settings.from_mapping(
        {"risk": {"red_from": 40}, "alerts": {"score_rise": 1}}
    )
    assert settings == Settings(
        RiskModel(red_from=40), AlertLimits(score_rise=1, exposure_rise=None)
    )


@pytest.mark.parametrize(
    ("report", "column", "falling"),
    [
        (scoring.supplier_scorecard, "composite_risk_score", False),
        (scoring.kpi_composite_priced, "composite_risk_score", False),
        (scoring.kpi_on_time, "on_time_rate_pct", True),
        (scoring.kpi_lead_time, "lead_time_stdev_days", True),
        (scoring.kpi_landed_cost, "total_landed_spend", True),
        (scoring.kpi_defects, "defect_rate_pct", True),
    ],
)
def test_reports_are_sorted(spark, awkward_dir, report, column, falling):
    values = [
        row[column]
        for row in report(spark, awkward_dir).collect()
        if row[column] is not None
    ]
    assert len(values) > 5 and values == sorted(values, reverse=falling)


def test_firm_scorecard_matches_scorecard_of_merged_suppliers(
    spark, awkward, awkward_dir, tmp_path
):
    supplier_to_firm = dict(
        tuples(supplier_duplicate_groups(spark, awkward_dir), "supplier_id", "group_id")
    )
    merged_tables = {
        "supplier_master": [
            row
            for row in awkward["supplier_master"]
            if row["supplier_id"] in supplier_to_firm.values()
        ],
        "purchase_orders": [
            row | {"supplier_id": supplier_to_firm.get(row["supplier_id"])}
            for row in awkward["purchase_orders"]
        ],
    }
    expected_df = scoring.supplier_scorecard(
        spark, write_tables(tmp_path, awkward | merged_tables)
    )
    firms_df = scoring.firm_scorecard(spark, awkward_dir)
    common_columns = [name for name in firms_df.columns if name in expected_df.columns]
    assert (
        len(merged_tables["supplier_master"]) < len(supplier_to_firm)
        and len(common_columns) == 6
    )
    assert tuples(firms_df, "firm_id", *common_columns) == tuples(
        expected_df, "supplier_id", *common_columns
    )


def test_firm_is_flagged_when_active_supplier_record_has_different_tier(
    spark, tmp_path
):
    names = {"A1": "Acme Ltd", "A2": "ACME Ltd.", "B1": "Bolt Works", "B2": "Bolt Work"}
    tables = {
        "supplier_master": [
            supplier(key, supplier_name=name) for key, name in names.items()
        ],
        "purchase_orders": [
            order(1, supplier_id="A1"),
            order(2, supplier_id="A2", promised_delivery_date="2025-01-02"),
            order(3, supplier_id="B1"),
        ],
    }
    firms_df = scoring.firm_scorecard(spark, write_tables(tmp_path, tables))
    assert tuples(firms_df.drop("supplier_name", "country", "total_landed_spend")) == [
        ("A1", 2, 2, 15.0, "Yellow", 0.0, 30.0, True),
        ("B1", 2, 1, 0.0, "Green", 0.0, 0.0, False),
    ]


def test_scorecard_scans_orders_once_and_prunes_unused_columns(
    spark, example_dir, capsys
):
    scoring.supplier_scorecard(spark, example_dir).explain("formatted")
    read_schemas = [
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("ReadSchema")
    ]
    (orders_schema,) = [schema for schema in read_schemas if "po_id" in schema]
    assert not [
        name
        for name in ("product_category", "incoterm", "entered_at")
        if name in orders_schema
    ]


@pytest.mark.parametrize(
    ("options", "early"), [({}, False), (SIMULATED_CLUSTER_CONF, True)]
)
def test_only_large_exports_are_cleaned_before_shuffle(
    spark, example_dir, capsys, options, early
):
    with session_options(spark, options):
        po_clean(spark, example_dir).explain()
    _, pre_shuffle_plan = capsys.readouterr().out.split("Exchange")
    assert ("lead_time_days" in pre_shuffle_plan) == early
