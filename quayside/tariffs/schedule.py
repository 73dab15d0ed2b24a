"""Build the effective-dated tariff schedule and price orders at their delivery-date rate."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.records import alias_columns
from quayside.operators.joins import lookup_join, union_all
from quayside.operators.top_rows import top_n_per_key
from quayside.orders.cleaning import is_delivered, is_on_order
from quayside.orders.pricing import RATE_KEY, deduplicate_tariffs
from quayside.sources.schemas import REVISIONS
from quayside.sources.versions import VersionStore

RATE_COLUMN = "base_effective_rate"


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the last published complete revision per origin, HS code and effective date."""
    key_cols = [*RATE_KEY, "effective_date"]
    latest_first = [F.desc("published_at"), F.desc("revision_id")]
    return top_n_per_key(
        revisions.dropna(subset=[*key_cols, RATE_COLUMN]), key_cols, latest_first
    )


def build_rate_schedule(tariffs: DataFrame, revisions: DataFrame) -> DataFrame:
    """Build the validity periods ``[valid_from, valid_to)`` for each origin and HS code.

    The baseline has a null ``valid_from`` and the last period has a null ``valid_to``. A revision
    that leaves the rate unchanged does not start a period. Each key has at most one entry per day.
    """
    baseline = (
        deduplicate_tariffs(tariffs)
        .dropna(subset=RATE_COLUMN)
        .select(*RATE_KEY, RATE_COLUMN)
    )
    revised = get_latest_revisions(revisions).withColumnRenamed(
        "effective_date", "valid_from"
    )
    window = Window.partitionBy(*RATE_KEY).orderBy(F.asc_nulls_first("valid_from"))
    return (
        union_all([baseline, revised])
        .withColumn(
            "changes_rate",
            ~F.lag(RATE_COLUMN).over(window).eqNullSafe(F.col(RATE_COLUMN)),
        )
        .filter("changes_rate")
        .select(
            *RATE_KEY,
            F.row_number().over(window).alias("version_no"),
            "valid_from",
            F.lead("valid_from").over(window).alias("valid_to"),
            RATE_COLUMN,
            "revision_id",
        )
    )


def merge_revisions(tariffs: DataFrame, revisions: DataFrame, folder: str) -> None:
    """Merge revisions into the schedule in ``folder``. Idempotent and independent of arrival order.

    No-op revisions are stored too, because a backdated revision may later make them relevant.
    """
    spark = tariffs.sparkSession
    versions = VersionStore(spark, folder)
    reader = spark.read.schema(REVISIONS.schema)
    if latest_version := versions.latest():
        revisions = revisions.unionByName(
            reader.parquet(f"{latest_version.path}/revisions")
        )
    with versions.publish() as path:
        get_latest_revisions(revisions).write.parquet(f"{path}/revisions")
        merged = reader.parquet(f"{path}/revisions")
        build_rate_schedule(tariffs, merged).write.parquet(f"{path}/schedule")


def read_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest schedule written by ``merge_revisions``."""
    return spark.read.parquet(f"{VersionStore(spark, folder).current_path()}/schedule")


def _with_periods(
    orders: DataFrame, schedule: DataFrame, **period_cols: Column
) -> DataFrame:
    """Add one column per keyword, each selecting a period from the order's ``periods`` array.

    Periods are collected into a small array per rate key and equi-joined to avoid a range join.
    """
    period = F.struct("valid_from", F.col(RATE_COLUMN).alias("rate"), "revision_id")
    periods = schedule.groupBy(*RATE_KEY).agg(F.collect_list(period).alias("periods"))
    return (
        lookup_join(orders, periods, RATE_KEY, "po_id")
        .withColumns(period_cols)
        .drop("periods")
    )


def _effective_period(as_of: Column) -> Column:
    started = F.filter(
        "periods", lambda period: F.coalesce(period["valid_from"], as_of) <= as_of
    )
    return F.array_max(started)


def reprice_at_delivery(priced_orders: DataFrame, schedule: DataFrame) -> DataFrame:
    """Reprice delivered orders at their delivery-date rate, falling back to the baseline rate."""
    delivery_date = F.col("actual_delivery_date")
    base_spend = F.col("base_spend_usd")
    dated_rate = F.coalesce("period.rate", RATE_COLUMN)
    repriced_cols = alias_columns(
        baseline_rate=F.col(RATE_COLUMN),
        dated_rate=dated_rate,
        revision_id=F.col("period.revision_id"),
        dated_landed_spend_usd=(base_spend * (1 + dated_rate)).cast("double"),
        duty_change_usd=(base_spend * (dated_rate - F.col(RATE_COLUMN))).cast("double"),
    )
    orders = _with_periods(
        priced_orders.filter(is_delivered()),
        schedule,
        period=_effective_period(delivery_date),
    )
    return orders.select("po_id", "supplier_id", delivery_date, *repriced_cols)


def get_rate_changes_before_arrival(
    priced_orders: DataFrame, schedule: DataFrame, as_of: date
) -> DataFrame:
    """Return outstanding orders whose rate on arrival differs from the rate in effect on ``as_of``.

    Duty is owed at the arrival-date rate, so the advice is to 'expedite' an order ahead of an
    increase, or 'hold' it until a decrease takes effect on ``change_date``. ``timing`` is
    'promised' if the promised date is after ``as_of``. An 'overdue' or 'undated' order may arrive
    at any time, so it is evaluated at the next rate change.
    """
    promised_date = F.col("promised_delivery_date")
    as_of_date = F.lit(as_of)
    timing = F.when(promised_date > as_of_date, "promised").when(
        promised_date.isNull(), "undated"
    )
    next_change = F.array_min(
        F.filter("periods", lambda period: period["valid_from"] > as_of_date)
    )
    arrival_period = F.when(
        promised_date > as_of_date, _effective_period(promised_date)
    ).otherwise(next_change)
    outstanding = priced_orders.filter(is_on_order())
    orders = _with_periods(
        outstanding, schedule, now=_effective_period(as_of_date), arrival=arrival_period
    )
    current_rate = F.coalesce("now.rate", RATE_COLUMN)
    arrival_rate = F.col("arrival.rate")
    change_cols = alias_columns(
        current_rate=current_rate,
        arrival_rate=arrival_rate,
        change_date=F.col("arrival.valid_from"),
        duty_change_usd=(F.col("base_spend_usd") * (arrival_rate - current_rate)).cast(
            "double"
        ),
        advice=F.when(arrival_rate > current_rate, "expedite").otherwise("hold"),
        timing=timing.otherwise("overdue"),
    )
    rate_changes = orders.select(
        "po_id", "supplier_id", *RATE_KEY, promised_date, *change_cols
    )
    return rate_changes.filter(F.col("arrival_rate") != F.col("current_rate"))
