"""Order enrichment with supplier origin, tariff rate and landed cost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.numbers import coalesce_zero
from quayside.operators.joins import lookup_join, lookup_join_wide
from quayside.operators.top_rows import top_n_per_key
from quayside.orders.cleaning import CLEAN_COLUMNS, load_clean_orders
from quayside.sources.tables import ORIGIN_COLUMNS, Tables

RATE_KEY = ("country", "hs_code")
AMOUNT_COLUMNS = (
    "base_spend_usd",
    "landed_cost_per_unit",
    "landed_spend_usd",
    "tariff_dollars",
)
ENRICHED_COLUMNS = (
    *CLEAN_COLUMNS,
    "country",
    "region",
    "base_effective_rate",
    *AMOUNT_COLUMNS,
)
# Decimal columns that are copied from the inputs and keep their type in reports.
SOURCE_DECIMAL_COLUMNS = ("unit_cost_usd", "base_effective_rate")


def deduplicate_tariffs(tariffs: DataFrame) -> DataFrame:
    """Keep the first tariff per country and HS code, so that the join cannot duplicate orders."""
    return top_n_per_key(tariffs.dropna(subset=RATE_KEY), RATE_KEY, ["row_seq"]).drop(
        "row_seq"
    )


def with_origin(
    orders: DataFrame,
    suppliers: DataFrame,
    spread_by: str = "po_id",
    like: DataFrame | None = None,
) -> DataFrame:
    """Add the supplier's ``country`` and ``region``, and a ``known_supplier`` flag.

    ``spread_by`` and ``like`` (usually the raw submissions) are passed to ``lookup_join``.
    """
    orders = orders.drop("country", "region")
    return _flag_known_suppliers(
        lookup_join(
            orders,
            _select_supplier_origins(suppliers),
            ["supplier_id"],
            spread_by,
            like=like,
        )
    )


def with_origin_wide(
    orders: DataFrame, suppliers: DataFrame, submissions: DataFrame
) -> DataFrame:
    """Like ``with_origin``, but keep all clean order columns while shuffling only a few of them."""
    joined = with_origin_by_rescan(
        orders.select(*CLEAN_COLUMNS), suppliers, submissions
    )
    return joined.select(*CLEAN_COLUMNS, *ORIGIN_COLUMNS)


def with_origin_by_rescan(
    orders: DataFrame, suppliers: DataFrame, like: DataFrame
) -> DataFrame:
    """Like ``with_origin``, but for orders that are cheaper to scan twice than to shuffle."""
    return _flag_known_suppliers(
        lookup_join_wide(
            orders, _select_supplier_origins(suppliers), ["supplier_id"], "po_id", like
        )
    )


def _select_supplier_origins(suppliers: DataFrame) -> DataFrame:
    return suppliers.select(
        "supplier_id", "country", "region", F.lit(True).alias("_known")
    )


def _flag_known_suppliers(joined: DataFrame) -> DataFrame:
    return joined.withColumn("known_supplier", F.col("_known").isNotNull()).drop(
        "_known"
    )


def price_orders(
    orders: DataFrame,
    suppliers: DataFrame,
    tariffs: DataFrame,
    spread_by: str = "po_id",
    like: DataFrame | None = None,
) -> DataFrame:
    """Add origin, duty and exact decimal ``AMOUNT_COLUMNS`` without dropping or duplicating rows.

    ``listed_rate`` is null where the tariff table has no rate; ``base_effective_rate``, which
    is used to calculate the amounts, then defaults to 0.
    """
    return with_duty(
        with_origin(orders, suppliers, spread_by, like), tariffs, spread_by
    )


def with_duty(
    orders: DataFrame, tariffs: DataFrame, spread_by: str = "po_id"
) -> DataFrame:
    """Like ``price_orders``, but for orders that already have their origin columns."""
    rates = deduplicate_tariffs(tariffs).select(
        *RATE_KEY, F.col("base_effective_rate").alias("listed_rate")
    )
    orders_with_rates = lookup_join(orders, rates, RATE_KEY, spread_by)
    rate = coalesce_zero("listed_rate")
    unit_cost = F.col("unit_cost_usd")
    base_spend = unit_cost * F.col("quantity")
    return orders_with_rates.withColumns(
        {
            "base_effective_rate": rate,
            "base_spend_usd": base_spend,
            "landed_cost_per_unit": unit_cost * (1 + rate),
            "landed_spend_usd": base_spend * (1 + rate),
            "tariff_dollars": base_spend * rate,
        }
    )


def load_priced_orders(tables: Tables) -> DataFrame:
    """Load the clean, priced orders that most reports are built on."""
    return with_duty(load_orders_with_origin(tables), tables.tariffs)


def load_orders_with_origin(tables: Tables) -> DataFrame:
    """Load clean orders with their supplier origin, for reports that do not need duty."""
    if (stored := tables.stored_orders_with_origin) is not None:
        return stored
    return with_origin(
        load_clean_orders(tables), tables.suppliers, like=tables.submissions
    )
