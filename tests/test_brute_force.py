"""Check reports that cannot be expressed in SQL against Python reference implementations."""

import math
import random
import statistics
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction
from itertools import combinations, product

import numpy as np
import pytest

from quayside.delivery.queries import (
    lead_time_clipped_volatility,
    multi_echelon_safety_stock,
)
from quayside.delivery.stock import SupplyNetwork
from quayside.models.fair_lead_times import adjusted_lead_times
from quayside.models.queries import score_confidence_intervals
from quayside.orders.pricing import load_priced_orders
from quayside.orders.queries import po_clean, po_enriched
from quayside.quality.duplicates import find_duplicate_suppliers
from quayside.quality.queries import spend_weighted_audit_sample
from quayside.quality.sampling import sample_by_spend
from quayside.scenarios.queries import tariff_spend_at_risk
from quayside.scoring.queries import supplier_scorecard
from quayside.sources.schemas import SUPPLIERS
from quayside.sources.tables import Tables
from tests.support import (
    collect_as_dicts,
    create_df,
    order,
    supplier,
    tariff,
    tuples,
    write_tables,
)


def collect_delivered_orders(spark, data_dir):
    return [
        row
        for row in collect_as_dicts(po_enriched(spark, data_dir))
        if row["po_status"] == "Delivered"
    ]


def filter_with_supplier_and_dates(rows):
    return [
        row
        for row in rows
        if row["supplier_id"] and row["po_date"] and row["actual_delivery_date"]
    ]


def group_rows(rows, *key_columns):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[name] for name in key_columns)].append(row)
    return groups


def test_sigma_clipping_iterates_until_no_outliers_remain(spark, awkward, tmp_path):
    long_tail_days = [10] * 60 + [11] * 60 + [4**power for power in range(2, 9)]
    boundary_days = [10] * 9 + [20]
    edge_cases = [("LADDER", days) for days in long_tail_days] + [
        ("LIMIT", days) for days in boundary_days
    ]
    orders = [
        order(10**6 + n, days, supplier_id=supplier_id)
        for n, (supplier_id, days) in enumerate(edge_cases)
    ]
    data_dir = write_tables(
        tmp_path, {"purchase_orders": awkward["purchase_orders"] + orders}
    )

    expected = {}
    for (supplier_id,), rows in group_rows(
        filter_with_supplier_and_dates(collect_delivered_orders(spark, data_dir)),
        "supplier_id",
    ).items():
        inliers = lead_times = [Fraction(row["lead_time_days"]) for row in rows]
        for passes in range(len(lead_times)):
            mean, variance = statistics.mean(inliers), statistics.pvariance(inliers)
            previous, inliers = inliers, [
                days for days in inliers if (days - mean) ** 2 <= 9 * variance
            ]
            if inliers == previous:
                break
        clipped_stats = (len(inliers), float(mean), math.sqrt(variance), passes)
        stats = (len(lead_times), statistics.pstdev(lead_times), *clipped_stats)
        expected[supplier_id] = pytest.approx(stats)
    actual = {
        row[0]: row[1:] for row in tuples(lead_time_clipped_volatility(spark, data_dir))
    }
    assert actual == expected
    assert actual["LADDER"][-1] >= 5 and actual["LIMIT"][-1] == 0


def is_one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    shorter, longer = sorted((a, b), key=len)
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_duplicate_suppliers_match_pairwise_comparison(spark):
    rng = random.Random(11)
    names = [
        "".join(rng.choices("abcÉé電𝐒7 .", k=rng.randint(3, 9))) for _ in range(250)
    ]
    names += ["z" * length for length in range(5, 45)] + [
        "q" * 600,
        "q" * 300 + "x" + "q" * 299,
    ]
    names += ["Acme, Inc.", "ACME inc", "Acem Inc", "x", "y", "--", "½", "", None]
    rng.shuffle(names)
    rows = [
        supplier(
            f"S{n}", supplier_name=name, country=rng.choice(["A"] * 12 + ["a", None])
        )
        for n, name in enumerate(names)
    ]
    normalised = {
        row["supplier_id"]: "".join(
            c
            for c in (row["supplier_name"] or "").lower()
            if c.isalpha() or c.isdecimal()
        )
        for row in rows
    }
    groups = {supplier_id: {supplier_id} for supplier_id in normalised}
    for left, right in combinations(rows, 2):
        a, b = left["supplier_id"], right["supplier_id"]
        same_country = (
            left["country"] is not None and left["country"] == right["country"]
        )
        if (
            same_country
            and normalised[a]
            and normalised[b]
            and is_one_edit_apart(normalised[a], normalised[b])
        ):
            merged = groups[a] | groups[b]
            groups |= dict.fromkeys(merged, merged)
    expected = sorted(
        (supplier_id, min(group), len(group)) for supplier_id, group in groups.items()
    )
    assert (
        tuples(find_duplicate_suppliers(create_df(spark, SUPPLIERS, rows))) == expected
    )


@pytest.mark.parametrize("lanes_in_memory", [1_000, 0])
def test_adjusted_lead_times_match_ridge_regression(
    spark, awkward_dir, lanes_in_memory
):
    rows = [
        row
        for row in filter_with_supplier_and_dates(
            collect_delivered_orders(spark, awkward_dir)
        )
        if row["lead_time_days"] >= 0
    ]
    supplier_lanes = [
        (row["supplier_id"], (row["hs_code"], row["freight_mode"])) for row in rows
    ]
    levels = list(dict.fromkeys(level for pair in supplier_lanes for level in pair))
    design = np.array(
        [[level in pair for level in levels] for pair in supplier_lanes], dtype=float
    )
    days = np.array([row["lead_time_days"] for row in rows])
    effects = np.linalg.solve(
        design.T @ design + 10 * np.eye(len(levels)), design.T @ (days - days.mean())
    )
    expected = {
        supplier_id: days.mean() + effects[levels.index(supplier_id)]
        for supplier_id, _ in supplier_lanes
    }

    result_df = adjusted_lead_times(
        po_clean(spark, awkward_dir), max_lanes_in_memory=lanes_in_memory
    )
    adjusted = dict(tuples(result_df, "supplier_id", "adjusted_lead_time_days"))
    assert adjusted == pytest.approx(expected, abs=1e-6)
    assert dict(tuples(result_df, "supplier_id", "order_count")) == Counter(
        supplier_id for supplier_id, _ in supplier_lanes
    )


def compute_bootstrap_scores(rows, num_resamples, rng):
    columns = ("on_time_flag", "lead_time_days", "base_spend_usd", "tariff_dollars")
    values = np.array(
        [
            [row[name] or 0 for name in columns] + [row["defect_flag"] == "Y"]
            for row in rows
        ]
    )
    sample_indices = rng.integers(len(rows), size=(num_resamples, len(rows)))
    on_time, days, base_spend, duty, defective = values.T[:, sample_indices]
    exposure = np.divide(
        duty.sum(1),
        base_spend.sum(1),
        out=np.zeros(num_resamples),
        where=base_spend.sum(1) > 0,
    )
    delivery_points = 30 * (1 - on_time.mean(1)) + np.minimum(days.std(1), 20)
    return delivery_points + 25 * (exposure + defective.mean(1))


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_score_confidence_intervals_match_reference_bootstrap(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rng = np.random.default_rng(0)
    orders_by_supplier = group_rows(
        collect_delivered_orders(spark, data_dir), "supplier_id"
    )
    intervals_df = score_confidence_intervals(spark, data_dir)
    scorecard_df = supplier_scorecard(spark, data_dir).filter("delivered_pos > 0")
    assert tuples(intervals_df, *intervals_df.columns[:3]) == tuples(
        scorecard_df, *intervals_df.columns[:3]
    )
    assert tuples(intervals_df) == tuples(score_confidence_intervals(spark, data_dir))

    within_tolerance = []
    for supplier_id, order_count, _, lower, upper, red_probability in tuples(
        intervals_df
    ):
        if order_count < 20:
            assert lower is upper is red_probability is None
            continue
        scores = compute_bootstrap_scores(
            orders_by_supplier[(supplier_id,)], 2_000, rng
        )
        p01, p12, p88, p99 = np.quantile(scores, [0.01, 0.12, 0.88, 0.99])
        within_tolerance.append(
            p01 <= lower <= p12
            and p88 <= upper <= p99
            and abs(red_probability - np.mean(scores >= 29.95)) <= 0.12
        )
    assert np.mean(within_tolerance) >= 0.97


def test_audit_sample_is_representative_of_total_spend(spark, sample_dir):
    rows = [
        row
        for row in collect_delivered_orders(spark, sample_dir)
        if (row["landed_spend_usd"] or 0) > 0
    ]
    total_spend = sum(row["landed_spend_usd"] for row in rows)
    probabilities = {
        row["po_id"]: min(1, 1000 * row["landed_spend_usd"] / total_spend)
        for row in rows
    }
    sample = {
        row["po_id"]: row
        for row in collect_as_dicts(spend_weighted_audit_sample(spark, sample_dir))
    }

    assert {
        po_id for po_id, probability in probabilities.items() if probability == 1
    } <= set(sample)
    assert all(
        row["inclusion_probability"] == pytest.approx(probabilities[po_id])
        for po_id, row in sample.items()
    )
    assert sum(row["represented_spend"] for row in sample.values()) == pytest.approx(
        total_spend, rel=0.16
    )
    for group in [rows, *group_rows(rows, "country").values()]:
        expected_count = sum(probabilities[row["po_id"]] for row in group)
        assert (
            abs(sum(row["po_id"] in sample for row in group) - expected_count)
            <= 5 * math.sqrt(expected_count) + 3
        )


def test_audit_sample_depends_on_seed_but_not_row_order(spark, awkward_dir):
    orders_df = load_priced_orders(Tables(spark, awkward_dir))
    sample = tuples(sample_by_spend(orders_df, size=100_000))
    assert sample == tuples(sample_by_spend(orders_df.repartition(7), size=100_000))
    assert sample != tuples(sample_by_spend(orders_df, size=100_000, seed=1))


@pytest.mark.parametrize(
    "network",
    [
        SupplyNetwork(),
        SupplyNetwork(sites=40, hub_holding_rate=0.05),
        SupplyNetwork(supplier_holding_rate=0.01),
    ],
)
def test_safety_stock_cost_matches_grid_search_minimum(spark, tmp_path, network):
    order_specs = [(20, 5), (30, 9), (46, 1), (24, 30)]
    orders = [
        order(n, days, quantity=units) for n, (days, units) in enumerate(order_specs)
    ]
    orders += [order(8, -3), order(9, quantity=0), order(10, supplier_id=None)]
    orders += [
        order(11, supplier_id="NO PRICE", unit_cost_usd=None, po_date="2024-12-23")
    ]
    tables = {"purchase_orders": orders, "supplier_master": [supplier("S1")]}
    data_dir = write_tables(
        tmp_path, tables | {"tariff_reference": [tariff(1, Decimal("0.5"))]}
    )

    (lead_times, units), span_days = zip(*order_specs), 10
    demand = sum(units) / span_days
    demand_variance = sum(u * u for u in units) / span_days
    z_score = statistics.NormalDist().inv_cdf(network.service_level)

    def compute_safety_stock(lead_time_share, extra_days=0, locations=1):
        days = lead_time_share * statistics.mean(lead_times) + extra_days
        lead_time_variance = lead_time_share * statistics.pvariance(lead_times)
        total_variance = (
            locations * days * demand_variance + demand**2 * lead_time_variance
        )
        return z_score * math.sqrt(total_variance)

    costs = []
    for supplier_coverage, hub_coverage in product(np.linspace(0, 1, 21), repeat=2):
        supplier_share = supplier_coverage * network.production_share
        site_stock = compute_safety_stock(
            (1 - supplier_share) * (1 - hub_coverage),
            network.hub_to_site_days,
            network.sites,
        )
        costs.append(
            100 * network.supplier_holding_rate * compute_safety_stock(supplier_share)
            + 150
            * network.hub_holding_rate
            * compute_safety_stock((1 - supplier_share) * hub_coverage)
            + 150 * network.site_holding_rate * site_stock
        )
    actual = group_rows(
        collect_as_dicts(multi_echelon_safety_stock(spark, data_dir, network)),
        "supplier_id",
    )
    assert set(actual) == {("S1",), ("NO PRICE",)}
    actual_cost = sum(row["annual_holding_cost_usd"] for row in actual[("S1",)])
    assert actual_cost == pytest.approx(min(costs))
    assert [row["echelon"] for row in actual[("S1",)]] == ["supplier", "hub", "site"]
    site_row = actual[("NO PRICE",)][-1]
    assert site_row["safety_stock"] > 0 and site_row["stock_value_usd"] is None
