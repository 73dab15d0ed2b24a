"""Supplier lead times adjusted for the lanes each supplier serves.

A lane is a combination of product and freight mode. The model is a ridge regression of lead time
on one effect per supplier and one per lane. Given the lane effects, supplier effects have a closed
form, so only lane effects are solved for and supplier data is never collected to the driver.
"""

from __future__ import annotations

import json
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.numbers import coalesce_zero, safe_divide
from quayside.functions.records import alias_columns
from quayside.operators.joins import lookup_join
from quayside.orders.cleaning import is_delivered, known_lead_time
from quayside.sources.scratch import stage

MAX_LANES_IN_MEMORY = 200_000
TOLERANCE_DAYS = 1e-8


def adjusted_lead_times(
    orders: DataFrame,
    penalty: float = 10.0,
    max_lanes_in_memory: int = MAX_LANES_IN_MEMORY,
) -> DataFrame:
    """Return each supplier's raw mean lead time and its estimated lead time on an average lane.

    ``penalty`` is the L2 regularisation strength; it shrinks low-volume suppliers towards the mean.
    """
    if not penalty > 0:
        raise ValueError("without a positive penalty the effects are not unique")
    cells = stage(
        orders.filter(
            is_delivered() & F.col("supplier_id").isNotNull() & (known_lead_time() >= 0)
        )
        .groupBy("supplier_id", "hs_code", "freight_mode")
        .agg(*alias_columns(orders=F.count("*"), days=F.sum("lead_time_days")))
        .withColumn("lane", F.to_json(F.struct("hs_code", "freight_mode")))
        .select("supplier_id", "lane", "orders", "days")
    )
    (global_mean,) = cells.agg(
        coalesce_zero(safe_divide(F.sum("days"), F.sum("orders")))
    ).first()
    cells = cells.withColumn("excess", F.col("days") - global_mean * F.col("orders"))
    lanes = stage(
        cells.groupBy("lane").agg((F.sum("orders") + penalty).alias("weight"))
    )
    solve = (
        _solve_in_memory
        if 0 < lanes.count() <= max_lanes_in_memory
        else _solve_with_joins
    )

    with_lane_effects = lookup_join(
        cells, solve(cells, lanes, penalty), ["lane"], "supplier_id"
    )
    return with_lane_effects.groupBy("supplier_id").agg(
        *alias_columns(
            order_count=F.sum("orders"),
            avg_lead_time_days=safe_divide(F.sum("days"), F.sum("orders")),
            adjusted_lead_time_days=global_mean + _ridge_effect(penalty),
        )
    )


def _ridge_effect(penalty: float) -> Column:
    """Estimate a supplier or lane effect, given the other factor's ``effect`` in each cell."""
    return F.sum(F.col("excess") - F.col("orders") * F.col("effect")) / (
        F.sum("orders") + penalty
    )


def _solve_in_memory(cells: DataFrame, lanes: DataFrame, penalty: float) -> DataFrame:
    """Solve for lane effects by conjugate gradients; each iteration is one scan with no join."""
    lane_table = lanes.toArrow().sort_by("lane")
    weights = lane_table["weight"].to_numpy()
    indexed_lanes = lanes.sparkSession.createDataFrame(
        lane_table.select(["lane"]).append_column(
            "slot", [np.arange(len(weights), dtype="int32")]
        )
    )
    suppliers = stage(
        lookup_join(cells, indexed_lanes, ["lane"], "supplier_id")
        .groupBy("supplier_id")
        .agg(
            F.collect_list(F.struct("slot", "orders", "excess")).alias("cells"),
            (F.sum("orders") + penalty).alias("weight"),
        )
    )

    def sum_lane_residuals(get_days: Callable[[Column], Column]) -> np.ndarray:
        """Sum ``get_days(cell)`` per lane after subtracting the fitted supplier effects."""
        supplier_total = F.aggregate(
            "cells", F.lit(0.0), lambda acc, cell: acc + get_days(cell)
        )
        with_supplier_effects = suppliers.withColumn(
            "own", supplier_total / F.col("weight")
        )
        exploded = with_supplier_effects.withColumn("cell", F.explode("cells"))
        residual = get_days(F.col("cell")) - F.col("cell.orders") * F.col("own")
        lane_totals = exploded.groupBy("cell.slot").agg(F.sum(residual).alias("rest"))
        return lane_totals.toArrow().sort_by("slot")["rest"].to_numpy()

    def apply_normal_matrix(vector: np.ndarray) -> np.ndarray:
        effects = _constant_array(vector)
        return (
            sum_lane_residuals(lambda cell: cell["orders"] * effects[cell["slot"]])
            + penalty * vector
        )

    rhs = sum_lane_residuals(lambda cell: cell["excess"])
    solution = _conjugate_gradients(apply_normal_matrix, rhs, weights)
    return indexed_lanes.select(
        "lane", _constant_array(solution)[F.col("slot")].alias("effect")
    )


def _constant_array(values: np.ndarray) -> Column:
    return F.from_json(F.lit(json.dumps(values.tolist())), "array<double>")


def _conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    """Solve the positive definite system ``matvec(x) = rhs``, preconditioned by ``diagonal``."""
    solution, residual = np.zeros_like(rhs), rhs
    direction = preconditioned = residual / diagonal
    while np.abs(preconditioned).max() > TOLERANCE_DAYS:
        matrix_product = matvec(direction)
        residual_dot = residual @ preconditioned
        step = residual_dot / (direction @ matrix_product)
        solution = solution + step * direction
        residual = residual - step * matrix_product
        preconditioned = residual / diagonal
        direction = (
            preconditioned + (residual @ preconditioned) / residual_dot * direction
        )
    return solution


def _solve_with_joins(cells: DataFrame, lanes: DataFrame, penalty: float) -> DataFrame:
    """Solve by alternating least squares on DataFrames: slower, but scales to any lane count.

    At the optimum, supplier and lane effects have the same sum. Enforcing that after each
    iteration removes the one direction in which plain alternation converges slowly.
    """

    def fit_effects(key: str, other_effects: DataFrame, other_key: str) -> DataFrame:
        joined = lookup_join(cells, other_effects, [other_key], key, like=cells)
        return stage(joined.groupBy(key).agg(_ridge_effect(penalty).alias("effect")))

    effects = lanes.select("lane", F.lit(0.0).alias("effect"))
    max_change = float("inf")
    while max_change > TOLERANCE_DAYS:
        supplier_effects = fit_effects("supplier_id", effects, "lane")
        lane_effects = fit_effects("lane", supplier_effects, "supplier_id")
        signed = supplier_effects.select("effect").union(
            lane_effects.select(-F.col("effect"))
        )
        (shift,) = signed.agg(coalesce_zero(F.avg("effect"))).first()
        previous = effects.withColumnRenamed("effect", "before")
        effects = lane_effects.withColumn("effect", F.col("effect") + shift)
        max_change_expr = F.max(F.abs(F.col("effect") - F.col("before")))
        (max_change,) = (
            effects.join(previous, "lane").agg(coalesce_zero(max_change_expr)).first()
        )
    return effects
