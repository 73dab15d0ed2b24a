"""Compare supplier metrics against the previous snapshot."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.numbers import decimal_literal, coalesce_zero
from quayside.functions.records import record
from quayside.operators.joins import lookup_join
from quayside.operators.running import with_row_numbers
from quayside.operators.top_rows import top_n_per_key
from quayside.settings import RiskModel
from quayside.sources.scratch import stage

# Maps each metric's base name in the diff output to its snapshot column.
COMPARED_METRICS = {
    "risk_score": "composite_risk_score",
    "on_time_rate": "on_time_rate",
    "defect_rate": "defect_rate_pct",
    "tariff_exposure": "tariff_exposure_pct",
}
CHANGE_COLUMNS = (
    "prior_risk_score",
    "current_risk_score",
    "risk_score_delta",
    "prior_rag",
    "current_rag",
    "rag_changed",
    "on_time_rate_delta",
    "defect_rate_delta",
)
MAX_INLINE_RUNS = 1_000


def metrics_struct(*extra_columns: str) -> Column:
    """Build a struct of the tier and compared metrics, for use as the ``prior`` column."""
    return F.struct("rag_status", *COMPARED_METRICS.values(), *extra_columns)


def with_deltas(df: DataFrame) -> DataFrame:
    """Add prior_X, current_X and X_delta columns by comparing each row with its ``prior`` struct.

    A null metric is treated as 0 and sets ``complete`` to false. Deltas are exact, so a delta
    equal to an alert threshold meets that threshold.
    """
    prior = F.col("prior")
    columns = {
        "complete": sum(
            F.col(name) - prior[name] for name in COMPARED_METRICS.values()
        ).isNotNull(),
        "prior_rag": prior["rag_status"],
        "current_rag": F.col("rag_status"),
        "rag_changed": ~F.col("rag_status").eqNullSafe(prior["rag_status"]),
    }
    for metric, name in COMPARED_METRICS.items():
        old = coalesce_zero(prior[name])
        new = coalesce_zero(name)
        columns |= {
            f"prior_{metric}": old,
            f"current_{metric}": new,
            f"{metric}_delta": new - old,
        }
    return df.withColumns(columns).drop("prior")


def deduplicate_history(history: DataFrame) -> DataFrame:
    """Keep the most recently written record for each run and supplier."""
    return top_n_per_key(history, ["run_no", "supplier_id"], [F.desc("entry_no")])


def get_latest_run(history: DataFrame) -> DataFrame:
    """Return deduplicated records for the highest run number, regardless of tag or timestamp."""
    latest_run_no = history.agg(F.max("run_no")).scalar()
    return deduplicate_history(history.filter(F.col("run_no") == latest_run_no))


def with_runs_ago(history: DataFrame) -> DataFrame:
    """Deduplicate the history and add ``runs_ago``: 0 for the latest run, 1 for the previous, etc.

    Each supplier has at most one record per run, so per-supplier window partitions stay small. Up
    to ``MAX_INLINE_RUNS`` run numbers are inlined in the plan as a literal; more require a join.
    """
    records = deduplicate_history(history)
    runs = history.select("run_no").distinct()
    newest_first = [F.desc("run_no")]
    run_numbers = [
        run_no for (run_no,) in runs.orderBy(newest_first).take(MAX_INLINE_RUNS + 1)
    ]
    if len(run_numbers) > MAX_INLINE_RUNS:
        run_ranks = stage(with_row_numbers(runs, newest_first, "place"))
        ranked = lookup_join(records, run_ranks, ["run_no"], "supplier_id")
    else:
        run_rank = F.array_position(
            F.lit(run_numbers).cast("array<long>"), F.col("run_no")
        )
        ranked = records.withColumn("place", run_rank)
    return ranked.withColumn("runs_ago", F.col("place") - 1).drop("place")


def diff_against_latest_run(scorecard: DataFrame, history: DataFrame) -> DataFrame:
    """Compare a scorecard with the latest stored run, excluding added and removed suppliers."""
    prior = get_latest_run(history).select(
        "supplier_id", metrics_struct().alias("prior")
    )
    return with_deltas(scorecard.join(prior, "supplier_id"))


def diff_consecutive_runs(history: DataFrame) -> DataFrame:
    """Compare each run with the immediately preceding run, for suppliers present in both."""
    supplier_window = Window.partitionBy("supplier_id").orderBy("run_no")
    paired = (
        with_runs_ago(history)
        .withColumn(
            "prior", F.lag(metrics_struct("run_no", "runs_ago")).over(supplier_window)
        )
        .filter(F.col("prior.runs_ago") == F.col("runs_ago") + 1)
        .withColumn("prior_run_no", F.col("prior.run_no"))
    )
    return with_deltas(paired)


def attribute_score_changes(
    changes: DataFrame, model: RiskModel = RiskModel()
) -> DataFrame:
    """Break down each score change into points per metric and identify the ``main_cause``.

    Older snapshots lack the lead-time standard deviation, so the residual, including rounding
    error, is attributed to volatility. The main cause is the metric with the largest contribution
    in the direction of the change, or null if the score is unchanged.
    """
    weights = {
        name: 100 * decimal_literal(weight) for name, weight in model.weights.items()
    }
    delta = F.col("risk_score_delta")
    points = {
        "on_time": -weights["on_time"] * F.col("on_time_rate_delta"),
        "tariff_exposure": weights["tariff_exposure"] * F.col("tariff_exposure_delta"),
        "defect_rate": weights["defect_rate"] * F.col("defect_rate_delta"),
    }
    points["lead_time_volatility"] = delta - sum(points.values())
    impacts = [
        record(push=F.signum(delta) * value, cause=name)
        for name, value in points.items()
    ]
    return changes.select(
        "run_no",
        "snapshot_tag",
        "supplier_id",
        delta,
        *[value.alias(f"{name}_points") for name, value in points.items()],
        F.when(delta != 0, F.greatest(*impacts)["cause"]).alias("main_cause"),
    )
