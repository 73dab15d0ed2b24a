"""Supplier risk tier durations and transition forecasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.records import alias_columns
from quayside.history.changes import with_runs_ago
from quayside.sources.schemas import TIERS


def _with_previous_tier(history: DataFrame) -> DataFrame:
    """Add the supplier's ``previous_tier``, flagged ``adjacent`` if from the preceding run."""
    window = Window.partitionBy("supplier_id").orderBy("run_no")
    return with_runs_ago(history).withColumns(
        {
            "previous_tier": F.lag("rag_status").over(window),
            "adjacent": F.lag("runs_ago")
            .over(window)
            .eqNullSafe(F.col("runs_ago") + 1),
        }
    )


def compute_tier_spells(history: DataFrame) -> DataFrame:
    """Group each supplier's consecutive runs in one tier into spells. A missed run ends a spell."""
    is_same_spell = F.col("adjacent") & F.col("previous_tier").eqNullSafe(
        F.col("rag_status")
    )
    window = Window.partitionBy("supplier_id").orderBy("run_no")
    return (
        _with_previous_tier(history)
        .withColumn(
            "first_run_no", F.max(F.when(~is_same_spell, F.col("run_no"))).over(window)
        )
        .groupBy("supplier_id", "first_run_no")
        .agg(
            *alias_columns(
                last_run_no=F.max("run_no"),
                rag_status=F.max("rag_status"),
                runs=F.count("*"),
                peak_risk_score=F.max("composite_risk_score").cast("double"),
                is_current=F.min("runs_ago") == 0,
            )
        )
    )


def forecast_tier_transitions(history: DataFrame, horizon: int = 12) -> DataFrame:
    """Forecast tier transition probabilities 1 to ``horizon`` runs ahead with a Markov chain.

    The transition matrix is estimated from consecutive runs. A tier with no observed transitions,
    even to itself, is an absorbing state. The history is aggregated once into one row of counts.
    """

    def count_transitions(origin: str, target: str) -> Column:
        is_from_origin = F.col("adjacent") & (F.col("previous_tier") == origin)
        return F.count_if(is_from_origin & (F.col("rag_status") == target))

    def count_current_suppliers(tier: str) -> Column:
        return F.count_if((F.col("runs_ago") == 0) & (F.col("rag_status") == tier))

    counts = _with_previous_tier(history).agg(
        F.array(
            *[F.array(*[count_transitions(a, b) for b in TIERS]) for a in TIERS]
        ).alias("moves"),
        F.array(*map(count_current_suppliers, TIERS)).alias("members"),
    )
    tiers = F.lit(list(TIERS))
    origin = F.col("origin")
    target = F.col("target")
    initial_probs = F.transform(
        tiers, lambda _, index: (index == origin).cast("double")
    )
    steps = F.sequence(F.lit(1), F.col("runs_ahead"))
    probs = F.aggregate(
        steps, initial_probs, lambda acc, _: _apply_transition(acc, F.col("step"))
    )
    return (
        counts.withColumn("step", F.transform("moves", _transition_probabilities))
        .withColumn("runs_ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
        .select("*", F.posexplode(tiers).alias("origin", "from_rag"))
        .select("*", F.posexplode(probs).alias("target", "probability"))
        .select(
            "runs_ahead",
            "from_rag",
            tiers[target].alias("to_rag"),
            F.col("moves")[origin][target].alias("observed_moves"),
            "probability",
            (F.col("probability") * F.col("members")[origin]).alias(
                "expected_suppliers"
            ),
        )
    )


def _transition_probabilities(moves: Column, origin: Column) -> Column:
    """Normalize the transition counts from tier ``origin`` into a row of the transition matrix."""
    total_count = sum(moves[index] for index in range(len(TIERS)))

    def to_probability(count: Column, target: Column) -> Column:
        return F.coalesce(
            F.try_divide(count, total_count), (target == origin).cast("double")
        )

    return F.transform(moves, to_probability)


def _apply_transition(probs: Column, transition_matrix: Column) -> Column:
    """Advance the tier probability vector by one run by multiplying it by the transition matrix."""
    indices = range(len(TIERS))
    return F.array(
        *[sum(probs[i] * transition_matrix[i][j] for i in indices) for j in indices]
    )
