"""Column expressions that compute the weighted risk score and tier from a group's totals."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.numbers import decimal_literal
from quayside.scoring.measures import lead_time_stdev, ratio_measure
from quayside.settings import RiskModel
from quayside.sources.schemas import GREEN, RED, YELLOW

# The score involves a square root, so it is summed as doubles. Casting to this decimal scale removes
# floating-point error, so a score of exactly 14.95 rounds up even if computed as 14.94999...
STABLE_ROUNDING_DECIMALS = 11


def compute_penalties(
    model: RiskModel, exposure: Column | None = None, stdev: Column | None = None
) -> dict[str, Column]:
    """Return the four penalties, from 0 (best) to 100 (high risk). Tariff exposure is unbounded.

    ``exposure`` and ``stdev`` override the group's own measures, e.g. in a what-if scenario.
    """
    exposure = ratio_measure("tariff_exposure_pct") if exposure is None else exposure
    stdev = lead_time_stdev() if stdev is None else stdev
    return {
        "on_time": 100 * (1 - ratio_measure("on_time_rate")),
        "lead_time_volatility": F.least(
            100 * stdev / model.volatility_cap_days, F.lit(100.0)
        ),
        "tariff_exposure": 100 * exposure,
        "defect_rate": 100 * ratio_measure("defect_rate_pct"),
    }


def risk_score(
    model: RiskModel, exposure: Column | None = None, stdev: Column | None = None
) -> Column:
    """Compute the risk score from a group's totals. See ``compute_penalties`` for the arguments."""
    return weighted_score(compute_penalties(model, exposure, stdev), model)


def weighted_score(penalties: Mapping[str, Column], model: RiskModel) -> Column:
    """Return the weighted sum of the four unrounded penalties as a decimal rounded to one place."""
    weighted_sum = sum(
        weight * penalties[name] for name, weight in model.weights.items()
    )
    return F.round(weighted_sum.cast(f"decimal(38,{STABLE_ROUNDING_DECIMALS})"), 1)


def risk_tier(score: Column, model: RiskModel) -> Column:
    """Classify the rounded score, as shown in reports, as Green, Yellow or Red."""
    return (
        F.when(score >= decimal_literal(model.red_from), RED)
        .when(score >= decimal_literal(model.yellow_from), YELLOW)
        .when(score.isNotNull(), GREEN)
    )


def with_score(totals: DataFrame, model: RiskModel = RiskModel()) -> DataFrame:
    """Add ``composite_risk_score`` and ``rag_status``.

    A group without deliveries has an on-time rate of 0, so the default weights score it 30 (Red).
    """
    scored = totals.withColumn("composite_risk_score", risk_score(model))
    return scored.withColumn(
        "rag_status", risk_tier(F.col("composite_risk_score"), model)
    )
