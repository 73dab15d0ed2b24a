"""Safety stock and reorder points based on supplier lead times and their variability."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.numbers import population_stdev, safe_divide, square
from quayside.functions.records import alias_columns, explode_structs, record
from quayside.orders.cleaning import is_delivered, known_lead_time
from quayside.sources.scratch import stage

SUPPLY_LINE_KEYS = ("supplier_id", "hs_code")


def aggregate_supply_lines(orders: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate demand and lead time per supplier and product from deliveries with valid dates.

    Daily demand is averaged over ``span_days``, the order date range across all supply lines.
    """
    is_valid = is_delivered() & (F.col("quantity") > 0) & (known_lead_time() >= 0)
    days = F.col("lead_time_days")
    count = F.count("*")
    supply_lines = stage(
        orders.dropna(subset=SUPPLY_LINE_KEYS)
        .filter(is_valid)
        .groupBy(*SUPPLY_LINE_KEYS)
        .agg(
            *alias_columns(
                order_count=count,
                units=F.sum("quantity"),
                avg_lead_time_days=safe_divide(F.sum(days), count),
                lead_time_stdev_days=population_stdev(
                    count, F.sum(days), F.sum(square(days))
                ),
                first_order=F.min("po_date"),
                last_order=F.max("po_date"),
            ),
            *extra_aggs,
        )
    )
    span_days = supply_lines.agg(
        F.datediff(F.max("last_order"), F.min("first_order")) + 1
    ).scalar()
    lines_with_span = supply_lines.withColumn("span_days", span_days)
    return lines_with_span.withColumn(
        "daily_demand", F.col("units") / F.col("span_days")
    )


def compute_reorder_levels(
    orders: DataFrame, service_factor: float = 1.65
) -> DataFrame:
    """Compute the safety stock and reorder point for each supply line.

    Safety stock is ``z * s * sqrt(d)`` and the reorder point is ``d * L`` plus safety stock.
    ``d`` is daily demand, ``L`` and ``s`` are the mean and standard deviation of lead time, and
    ``z`` is the service factor; 1.65 avoids a stockout in about 95% of replenishment cycles.
    """
    demand = F.col("daily_demand")
    lead_time_mean = F.col("avg_lead_time_days")
    lead_time_stdev = F.col("lead_time_stdev_days")
    safety_stock = service_factor * lead_time_stdev * F.sqrt(demand)
    stock_levels = alias_columns(
        safety_stock=safety_stock, reorder_point=demand * lead_time_mean + safety_stock
    )
    return aggregate_supply_lines(orders).select(
        *SUPPLY_LINE_KEYS,
        "order_count",
        demand,
        lead_time_mean,
        lead_time_stdev,
        *stock_levels,
    )


@dataclass(frozen=True)
class SupplyNetwork:
    """Parameters of the supplier -> single hub -> sites network that the order data lacks.

    ``production_share`` is the fraction of the lead time, and of its variance, incurred before
    goods leave the supplier. Holding rates are annual costs per dollar of stock.
    """

    service_level: float = 0.95
    sites: int = 4
    hub_to_site_days: float = 2.0
    production_share: float = 0.4
    supplier_holding_rate: float = 0.12
    hub_holding_rate: float = 0.18
    site_holding_rate: float = 0.25

    def __post_init__(self) -> None:
        if not 0.5 <= self.service_level < 1:
            raise ValueError("service_level must be at least 0.5 and below 1")
        if (
            self.sites < 1
            or self.hub_to_site_days < 0
            or not 0 <= self.production_share <= 1
        ):
            raise ValueError(
                "a network needs a site, no negative time and a share from 0 to 1"
            )


@dataclass(frozen=True)
class _Echelon:
    """A supply chain echelon, with the mean and variance of its inbound lead time in days."""

    name: str
    locations: int
    days: Column
    variance: Column
    unit_value: Column
    holding_rate: float


def optimize_safety_stock(
    priced_orders: DataFrame, network: SupplyNetwork = SupplyNetwork()
) -> DataFrame:
    """Find the minimum-cost allocation of safety stock across supplier, hub and sites.

    Returns three rows per supply line, using the guaranteed-service model (Simpson 1958; Graves
    and Willems 2000). The cost is concave, so at the optimum each echelon either covers the full
    lead time from the nearest upstream stock or holds none. Sites must serve demand immediately,
    which leaves only four candidate placements. Supplier stock is valued before duty, and hub
    stock is pooled across sites.

    Orders are assumed to follow a Poisson process, so the variance of daily demand is the sum of
    squared quantities per day. Supply lines without a price are optimized on relative cost alone.
    """
    quantity = F.col("quantity")
    has_price = F.col("unit_cost_usd") > 0
    priced_spend = F.sum(F.when(has_price, F.col("base_spend_usd")))
    supply_lines = aggregate_supply_lines(
        priced_orders,
        *alias_columns(
            squared_units=F.sum(
                (quantity.cast("long") * quantity).cast("decimal(20,0)")
            ),
            price=safe_divide(priced_spend, F.sum(F.when(has_price, quantity))),
            duty_factor=F.greatest(
                1 + F.max("base_effective_rate").cast("double"), F.lit(0.0)
            ),
        ),
    )
    placements = product((False, True), repeat=2)
    best_placement = F.least(
        *[_evaluate_placement(network, *placement) for placement in placements]
    )
    stock_levels = _compute_echelon_stock(
        network, F.col("cheapest.at_supplier"), F.col("cheapest.at_hub")
    )
    stock_value = F.col("safety_stock") * F.col("unit_value") * F.col("price")
    cost_columns = alias_columns(
        stock_value_usd=stock_value,
        annual_holding_cost_usd=stock_value * F.col("holding_rate"),
    )
    return (
        supply_lines.withColumn("cheapest", best_placement)
        .select("*", explode_structs(stock_levels))
        .select(
            *SUPPLY_LINE_KEYS,
            "echelon",
            "daily_demand",
            "covered_days",
            "safety_stock",
            *cost_columns,
        )
    )


def _build_echelons(network: SupplyNetwork) -> list[_Echelon]:
    """Build the echelons, upstream first. Unit values are relative to the quoted price."""
    days = F.col("avg_lead_time_days")
    variance = F.pow("lead_time_stdev_days", 2)
    production_share = network.production_share
    transit_share = 1 - network.production_share
    duty_factor = F.col("duty_factor")
    hub_to_site_days = F.lit(float(network.hub_to_site_days))
    return [
        _Echelon(
            "supplier",
            1,
            production_share * days,
            production_share * variance,
            F.lit(1.0),
            network.supplier_holding_rate,
        ),
        _Echelon(
            "hub",
            1,
            transit_share * days,
            transit_share * variance,
            duty_factor,
            network.hub_holding_rate,
        ),
        _Echelon(
            "site",
            network.sites,
            hub_to_site_days,
            F.lit(0.0),
            duty_factor,
            network.site_holding_rate,
        ),
    ]


def _evaluate_placement(
    network: SupplyNetwork, at_supplier: bool, at_hub: bool
) -> Column:
    """Return a stock placement and its relative holding cost as a struct that sorts by cost."""
    cost = sum(
        level["safety_stock"] * level["unit_value"] * level["holding_rate"]
        for level in _compute_echelon_stock(network, F.lit(at_supplier), F.lit(at_hub))
    )
    return record(cost=cost, at_supplier=at_supplier, at_hub=at_hub)


def _compute_echelon_stock(
    network: SupplyNetwork, at_supplier: Column, at_hub: Column
) -> list[Column]:
    """Compute safety stock per echelon, carrying uncovered lead time to the next one downstream."""
    service_factor = NormalDist().inv_cdf(network.service_level)
    demand_variance = safe_divide(F.col("squared_units"), F.col("span_days"))
    days = variance = F.lit(0.0)
    stock_levels = []
    for echelon, holds_stock in zip(
        _build_echelons(network), (at_supplier, at_hub, F.lit(True))
    ):
        days, variance = days + echelon.days, variance + echelon.variance
        lead_time_demand_variance = (
            echelon.locations * days * demand_variance
            + F.pow("daily_demand", 2) * variance
        )
        stock_levels.append(
            record(
                echelon=echelon.name,
                covered_days=F.when(holds_stock, days).otherwise(0.0),
                safety_stock=F.when(
                    holds_stock, service_factor * F.sqrt(lead_time_demand_variance)
                ).otherwise(0.0),
                unit_value=echelon.unit_value,
                holding_rate=float(echelon.holding_rate),
            )
        )
        days, variance = (
            F.when(holds_stock, 0.0).otherwise(carryover)
            for carryover in (days, variance)
        )
    return stock_levels
