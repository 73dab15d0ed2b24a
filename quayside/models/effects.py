"""An additive model with one regularised effect per level of each factor.

There can be as many effects as suppliers, so they are stored in DataFrames and joined rather than
held in a single vector as in a regression library. Each factor takes one grouped aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.numbers import coalesce_zero
from quayside.operators.joins import lookup_join
from quayside.sources.scratch import stage

PROBABILITY_EPSILON = 1e-6
# Residuals are clipped to this many days to limit the influence of outliers.
MAX_RESIDUAL_DAYS = 21.0
# Effects are rounded so that results do not depend on floating-point summation order.
EFFECT_DECIMALS = 6


@dataclass(frozen=True)
class Factor:
    """A categorical feature made of one or more columns; null is treated as a distinct value.

    ``caution`` is the shrinkage strength: a level seen in that many orders gets half its observed
    effect, and rarer levels get less.
    """

    columns: Sequence[str]
    caution: float

    def level(self) -> Column:
        """Hash the columns into a single join key, which keeps the effect tables narrow."""
        return F.xxhash64(*self.columns, *map(F.isnull, self.columns)).alias("_level")


@dataclass(frozen=True)
class EffectsModel:
    """A baseline plus effects that sum to the prediction, or its log-odds if ``chances`` is set."""

    chances: bool
    baseline: float
    effects: tuple[tuple[Factor, DataFrame], ...] = ()

    @classmethod
    def fit(
        cls,
        orders: DataFrame,
        target: Column,
        factors: Sequence[Factor],
        chances: bool = False,
    ) -> EffectsModel:
        """Fit the factors sequentially, each on the residuals left by the previous ones.

        The target is a number of days, or a 0/1 label if ``chances`` is set; orders with a null
        target are skipped. ``orders`` is scanned once per factor.
        """
        train_df = orders.withColumn("_target", target.cast("double")).dropna(
            subset="_target"
        )
        link = _log_odds if chances else F.lit
        (baseline,) = train_df.agg(
            F.round(link(coalesce_zero(F.avg("_target"))), EFFECT_DECIMALS)
        ).first()
        model = cls(chances, baseline)

        expected = F.avg("_expected")
        residual = F.col("_target") - F.col("_expected")
        clipped_sum = F.sum(
            F.signum(residual) * F.least(F.abs(residual), F.lit(MAX_RESIDUAL_DAYS))
        )
        for factor in factors:
            smoothed = expected + clipped_sum / (F.count("*") + factor.caution)
            effects = (
                model.predict(train_df, "_expected")
                .groupBy(factor.level())
                .agg(
                    F.round(link(smoothed) - link(expected), EFFECT_DECIMALS).alias(
                        "_effect"
                    )
                )
            )
            model = replace(model, effects=(*model.effects, (factor, stage(effects))))
        return model

    def predict(self, orders: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as ``output_col``. Levels not seen in training have zero effect."""
        df = orders.withColumn(output_col, F.lit(self.baseline))
        for factor, effects in self.effects:
            level = factor.level()
            joined = lookup_join(
                df.select("*", level),
                effects,
                ["_level"],
                "po_id",
                like=orders.select(level),
            )
            adjusted = joined.withColumn(
                output_col, F.col(output_col) + coalesce_zero("_effect")
            )
            df = adjusted.drop("_level", "_effect")
        return (
            df.withColumn(output_col, 1 / (1 + F.exp(-F.col(output_col))))
            if self.chances
            else df
        )


def _log_odds(chance: Column) -> Column:
    return F.log((chance + PROBABILITY_EPSILON) / (1 - chance + PROBABILITY_EPSILON))
