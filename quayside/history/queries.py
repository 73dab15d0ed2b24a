"""Reports on supplier changes over time, built from a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.functions.numbers import as_doubles
from quayside.history import periods, quarters, tiers
from quayside.history.changes import (
    CHANGE_COLUMNS,
    diff_consecutive_runs,
    diff_against_latest_run,
    attribute_score_changes,
    deduplicate_history,
)
from quayside.orders.pricing import price_orders, load_priced_orders
from quayside.plans.order_updates import OrderBook
from quayside.scoring.scorecard import (
    SCORECARD_COLUMNS,
    rank_by_risk,
    score_suppliers,
    build_scorecard,
)
from quayside.settings import AlertLimits, RiskModel
from quayside.sources.scratch import create_scratch_folder
from quayside.sources.tables import Tables, follows_settings


@follows_settings
def snapshot_diff(
    spark: SparkSession, data_dir: str, model: RiskModel = RiskModel()
) -> DataFrame:
    """Compare the current scorecard with the latest stored snapshot.

    Returns one row per supplier present in both. The latest snapshot is the one with the highest
    run number, regardless of its tag.
    """
    tables = Tables(spark, data_dir)
    changes = diff_against_latest_run(build_scorecard(tables, model), tables.history)
    return as_doubles(changes.select("supplier_id", "supplier_name", *CHANGE_COLUMNS))


def history_diffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each supplier's changes between consecutive stored runs.

    Returns one row per run and supplier that is also present in the immediately preceding run.
    """
    changes = diff_consecutive_runs(Tables(spark, data_dir).history)
    key_columns = ("run_no", "prior_run_no", "snapshot_tag", "supplier_id")
    return as_doubles(
        changes.select(*key_columns, *CHANGE_COLUMNS, "tariff_exposure_delta")
    )


def rag_tier_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each supplier's time in each tier, to separate persistent from transient problems.

    Returns one row per supplier and sequence of consecutive runs in the same tier.
    """
    return tiers.compute_tier_spells(Tables(spark, data_dir).history)


def rag_tier_outlook(
    spark: SparkSession, data_dir: str, horizon: int = 12
) -> DataFrame:
    """Forecast supplier tier transitions over upcoming refreshes.

    Returns one row per tier pair and number of runs ahead, based on observed transitions.
    """
    return tiers.forecast_tier_transitions(Tables(spark, data_dir).history, horizon)


@follows_settings
def scorecard_backfill(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    first_month: str = "2024-07",
    last_month: str = "2026-06",
    model: RiskModel = RiskModel(),
) -> DataFrame:
    """Backfill and store month-end scorecards, using deliveries up to each month end.

    Returns one row per month and onboarded supplier, priced at current rates. Months in ``folder``
    outside the given range are left unchanged and included in the result.
    """
    tables = Tables(spark, data_dir)
    folder = folder or create_scratch_folder(spark)
    orders = load_priced_orders(tables)
    periods.rebuild_month_ends(
        orders, tables.suppliers, folder, first_month, last_month, model
    )
    return periods.read_month_ends(spark, folder)


@follows_settings
def quarterly_sla_review(
    spark: SparkSession,
    data_dir: str,
    model: RiskModel = RiskModel(),
    limits: AlertLimits = AlertLimits(),
) -> DataFrame:
    """Score each supplier per quarter and flag deterioration.

    Returns one row per supplier and order quarter with deliveries. The flags apply the alert rules
    to changes from the immediately preceding quarter.
    """
    return quarters.build_quarterly_review(
        load_priced_orders(Tables(spark, data_dir)), model, limits
    )


@follows_settings
def risk_tier_backtest(
    spark: SparkSession, data_dir: str, model: RiskModel = RiskModel()
) -> DataFrame:
    """Backtest how well each quarter's tiers predict the next quarter's on-time and defect rates.

    Returns one row per quarter and tier as of the previous quarter end. Pass a different
    ``model`` to evaluate new weights before adopting them.
    """
    return quarters.backtest_tiers(load_priced_orders(Tables(spark, data_dir)), model)


@follows_settings
def score_change_causes(
    spark: SparkSession, data_dir: str, model: RiskModel = RiskModel()
) -> DataFrame:
    """Attribute score changes between runs to delivery, volatility, tariffs or defects.

    Returns one row per run and supplier with complete metrics in that run and the previous one.
    """
    changes = diff_consecutive_runs(Tables(spark, data_dir).history)
    return as_doubles(attribute_score_changes(changes.filter("complete"), model))
