"""ML model tests: holdout accuracy, target leakage, and valid output on edge-case rows."""

import math
import random
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest

from quayside.models import queries
from quayside.models.segments import FEATURES, segment_suppliers
from quayside.orders.queries import po_enriched
from tests.support import order, supplier, tuples, write_tables

CUTOFF_DATE = np.datetime64(queries.CUTOFF)
PREDICTION_COLUMNS = {
    queries.lead_time_forecast: ("po_id", "predicted_lead_time_days"),
    queries.late_delivery_risk: ("po_id", "late_probability"),
    queries.defect_risk: ("po_id", "defect_probability"),
    queries.customs_delay_forecast: (
        "country",
        "po_year_month",
        "predicted_customs_days",
    ),
}


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory):
    """Write synthetic orders with known patterns for the models to recover.

    Lead times and defect rates vary by supplier. The two origin countries have opposite
    seasonality in customs delays, and one has a month-long congestion spike.
    """
    rng = random.Random(2)
    suppliers = [supplier(f"S{n}", country="AB"[n % 2]) for n in range(12)]
    orders = []
    for row_seq in range(4_000):
        n, po_date = rng.randrange(12), date(2024, 7, 1) + timedelta(rng.randrange(730))
        seasonality = 3 * (-1) ** n * math.cos(po_date.month * math.tau / 12)
        congestion_days = 15 * (n % 2 and (po_date.year, po_date.month) == (2025, 3))
        outlier_days = 90 * (rng.random() < 0.004)
        orders.append(
            order(
                row_seq,
                8 + n + rng.randint(-3, 3) + outlier_days * (po_date.year < 2026),
                po_date,
                supplier_id=rng.choice([f"S{n}"] * 50 + [None, f"NEW{row_seq}"]),
                quantity=rng.choice([1, 5, -2, None]),
                defect_flag="Y" if rng.random() < n / 30 else "N",
                customs_clearance_days=round(
                    6 + seasonality + congestion_days + rng.uniform(-2, 2)
                ),
            )
        )
    tables = {"purchase_orders": orders, "supplier_master": suppliers}
    return write_tables(tmp_path_factory.mktemp("planted"), tables)


@pytest.fixture(params=["planted_dir", "sample_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def deliveries(spark, folder):
    delivered_df = po_enriched(spark, folder).where("po_status = 'Delivered'")
    return delivered_df.toArrow().to_pandas(date_as_object=False)


def settled(deliveries):
    return deliveries[
        (deliveries.po_date < CUTOFF_DATE)
        & (deliveries.actual_delivery_date < CUTOFF_DATE)
    ]


def compute_roc_auc(labels, probabilities):
    positives = labels.sum()
    u_statistic = (
        probabilities.rank()[labels == 1].sum() - positives * (positives + 1) / 2
    )
    return u_statistic / positives / (len(labels) - positives)


def test_lead_time_forecast_beats_mean_and_promised_date_baselines(
    spark, folder, deliveries
):
    scored = (
        queries.lead_time_forecast(spark, folder).toPandas().dropna().merge(deliveries)
    )
    actual = scored.actual_lead_time_days
    predicted = scored.predicted_lead_time_days
    train_mean = settled(deliveries).query("lead_time_days >= 0").lead_time_days.mean()
    assert np.linalg.norm(actual - predicted) <= 0.55 * np.linalg.norm(
        actual - train_mean
    )
    promised = (scored.promised_delivery_date - scored.po_date).dt.days
    assert (actual - promised).corr(predicted - promised) >= 0.1


@pytest.mark.parametrize(
    ("report", "least_area", "most_bias"),
    [(queries.late_delivery_risk, 0.65, 0.07), (queries.defect_risk, 0.62, 0.04)],
)
def test_classifiers_meet_auc_and_calibration_limits(
    spark, folder, report, least_area, most_bias
):
    scored = report(spark, folder).toPandas().dropna()
    labels = scored.iloc[:, 1]
    probabilities = scored.iloc[:, 2]
    assert compute_roc_auc(labels, probabilities) >= least_area
    assert abs(probabilities.mean() - labels.mean()) <= most_bias


def test_customs_forecast_beats_country_mean_baseline(spark, folder, deliveries):
    train = settled(deliveries).query("customs_clearance_days >= 0")
    means = train.groupby("country").customs_clearance_days.mean()
    monthly = queries.customs_delay_forecast(spark, folder).toPandas()
    assert len(monthly) == 6 * len(means)

    def weighted_error(forecast):
        return (
            (forecast - monthly.actual_customs_days).abs() * monthly.order_count
        ).sum()

    assert weighted_error(monthly.predicted_customs_days) <= 0.8 * weighted_error(
        monthly.country.map(means)
    )
    holdout = deliveries.dropna(subset="actual_delivery_date").query(
        "customs_clearance_days >= 0"
    )
    holdout = holdout[
        holdout.po_date.between("2026-01-01", "2026-06-30")
        & holdout.country.isin(means.index)
    ]
    assert monthly.order_count.sum() == len(holdout)
    total_customs_days = (monthly.order_count * monthly.actual_customs_days).sum()
    assert total_customs_days == pytest.approx(holdout.customs_clearance_days.sum())


@pytest.mark.parametrize("report", PREDICTION_COLUMNS)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, awkward, awkward_dir, tmp_path, report
):
    overrides = {"actual_delivery_date": "2025-06-01", "customs_clearance_days": 99}
    overrides |= {"defect_flag": "Y", "po_status": "Delivered"}
    modified_orders = [
        row | overrides if "2026-" in (row["po_date"] or "") else row
        for row in awkward["purchase_orders"]
    ]
    expected = tuples(report(spark, awkward_dir), *PREDICTION_COLUMNS[report])
    actual_df = report(
        spark, write_tables(tmp_path, awkward | {"purchase_orders": modified_orders})
    )
    assert expected and tuples(actual_df, *PREDICTION_COLUMNS[report]) == expected
    upper_bound = 1 if "probability" in PREDICTION_COLUMNS[report][-1] else 1_000
    assert all(0 <= row[-1] <= upper_bound for row in expected)


@pytest.mark.parametrize("folder", ["sample_dir"], indirect=True)
def test_expected_days_halve_mean_baseline_error(spark, folder):
    scored = queries.lead_time_anomalies(spark, folder).toPandas()
    baseline_mae = (scored.lead_time_days - scored.lead_time_days.mean()).abs().mean()
    assert scored.excess_days.abs().mean() <= baseline_mae / 2


@pytest.mark.parametrize("folder", ["planted_dir"], indirect=True)
def test_expected_days_recover_true_supplier_lead_times(spark, folder, deliveries):
    scored = queries.lead_time_anomalies(spark, folder).toPandas().merge(deliveries)
    matched = scored.dropna(subset="country")
    true_days = 8 + matched.supplier_id.str.removeprefix("S").astype(int)
    assert (matched.expected_days - true_days).abs().mean() <= 0.25


def test_extreme_delays_are_flagged_as_anomalies(spark, folder, deliveries):
    scored = queries.lead_time_anomalies(spark, folder).toPandas().merge(deliveries)
    days_late = (scored.actual_delivery_date - scored.promised_delivery_date).dt.days
    assert scored.is_anomaly[days_late >= 60].mean() >= 0.8


@pytest.mark.parametrize("all_equal", [False, True])
def test_flags_exactly_top_one_percent_by_excess_days(
    spark, awkward, tmp_path, all_equal
):
    orders = (
        [order(row_seq) for row_seq in range(301)]
        if all_equal
        else awkward["purchase_orders"]
    )
    folder = write_tables(tmp_path, awkward | {"purchase_orders": orders})
    scored = queries.lead_time_anomalies(spark, folder).toPandas()
    ranked = scored.sort_values(["excess_days", "po_id"], ascending=[False, True])
    num_flagged = math.ceil(len(scored) / 100)
    assert list(ranked.is_anomaly) == [True] * num_flagged + [False] * (
        len(scored) - num_flagged
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_segments_are_compact_and_converged(spark, request, tables):
    segments = queries.supplier_segments(
        spark, request.getfixturevalue(tables)
    ).toPandas()
    features = segments[list(FEATURES)]
    scaled = ((features - features.mean()) / features.std(ddof=0)).fillna(0)
    centroids = scaled.groupby(segments.segment).mean()
    distances = np.linalg.norm(scaled.values[:, None] - centroids.values, axis=2)
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert segments.distance.values == pytest.approx(
        distances[range(len(segments)), segments.segment - 1]
    )
    assert np.mean(segments.distance <= distances.min(axis=1) + 1e-9) >= 0.97
    assert (segments.distance**2).sum() <= 0.55 * (scaled.values**2).sum()


@pytest.mark.parametrize("distinct", [1, 3, 5, 6])
def test_segment_count_is_capped_by_distinct_feature_vectors(spark, distinct):
    rates = [0] * 300 + list(range(1, distinct))
    rows = [
        (f"S{n}", 9, Decimal(rate**4) / 1000, *[Decimal("0.1")] * 3)
        for n, rate in enumerate(rates)
    ]
    metrics = (
        "on_time_rate",
        "lead_time_stdev_days",
        "tariff_exposure_pct",
        "defect_rate_pct",
    )
    scorecard_df = spark.createDataFrame(
        rows, ["supplier_id", "delivered_pos", *metrics]
    )
    assignments = set(
        tuples(segment_suppliers(scorecard_df), "on_time_rate", "segment")
    )
    assert len(assignments) == distinct
    assert {segment for _, segment in assignments} == set(
        range(1, min(distinct, 5) + 1)
    )
