"""Estimate the spend distribution when a different scenario may apply to each country."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.numbers import as_doubles, safe_divide
from quayside.functions.records import alias_columns
from quayside.operators.joins import join_null_safe
from quayside.scenarios.suppliers import SPEND, price_scenarios
from quayside.settings import DOMESTIC_COUNTRY
from quayside.sources.scratch import stage

CATEGORY_COLUMN = "primary_category"
QUANTILES = {"p05_spend": 0.05, "p50_spend": 0.50, "p95_spend": 0.95}
# 16,384 draws keep each quantile's rank error within 0.02 at five standard errors.
DRAW_BATCHES = 16
DRAWS_PER_BATCH = 1_024


def spend_at_risk(
    scorecard: DataFrame, scenarios: DataFrame, domestic_country: str = DOMESTIC_COUNTRY
) -> DataFrame:
    """Compute expected, worst-case and quantile spend per supplier category.

    Scenarios are equally likely and independent across countries. The mean and maximum are exact.
    Quantiles come from a deterministic Monte Carlo simulation over spend per category and country,
    so their cost does not depend on the number of suppliers.
    """
    exposures = stage(
        price_scenarios(scorecard, scenarios, domestic_country, keep=[CATEGORY_COLUMN])
        .groupBy(CATEGORY_COLUMN, "country", "scenario_name")
        .agg(
            *alias_columns(
                spend=F.sum(SPEND), current=F.sum("current_landed_spend_usd")
            )
        )
        .groupBy(CATEGORY_COLUMN, "country")
        .agg(
            *alias_columns(
                outcomes=F.sort_array(
                    F.collect_list(F.struct("scenario_name", "spend"))
                )["spend"],
                current=F.max("current"),
                summed=F.sum("spend"),
            )
        )
    )
    exact_stats = exposures.groupBy(CATEGORY_COLUMN).agg(
        *alias_columns(
            current_landed_spend=F.sum("current"),
            expected_spend=safe_divide(F.sum("summed"), F.max(F.size("outcomes"))),
            worst_spend=F.sum(F.array_max("outcomes")),
        )
    )
    return as_doubles(
        join_null_safe(exact_stats, _simulate_quantiles(exposures), [CATEGORY_COLUMN])
    )


def _simulate_quantiles(exposures: DataFrame) -> DataFrame:
    """Estimate spend quantiles per category by sampling one scenario per country in each trial."""
    # The input is small but compute-heavy, so partition by core count rather than data size.
    num_partitions = exposures.sparkSession.sparkContext.defaultParallelism
    scenario_index = F.pmod(
        F.xxhash64("batch", "draw", "country"), F.size("outcomes")
    ).cast("int")
    trials = (
        exposures.withColumn(
            "batch", F.explode(F.sequence(F.lit(1), F.lit(DRAW_BATCHES)))
        )
        .repartition(num_partitions, CATEGORY_COLUMN, "batch")
        .withColumn("draw", F.explode(F.sequence(F.lit(1), F.lit(DRAWS_PER_BATCH))))
        .groupBy(CATEGORY_COLUMN, "batch", "draw")
        .agg(F.sum(F.get("outcomes", scenario_index)).cast("double").alias("spend"))
    )
    percentiles = F.percentile("spend", list(QUANTILES.values()))
    return trials.groupBy(CATEGORY_COLUMN).agg(
        *[percentiles[index].alias(name) for index, name in enumerate(QUANTILES)]
    )
