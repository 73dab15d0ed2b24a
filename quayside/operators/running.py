"""Skew-tolerant running sums, ranks and medians for groups of any size.

A plain window sends a whole group to one task. Here each group is split into blocks of consecutive
rows: blocks are aggregated independently, and only the block totals are combined in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.numbers import coalesce_zero
from quayside.operators.joins import join_null_safe, lookup_join
from quayside.sources.scratch import stage

BLOCK_COLUMN = "_block"
# Amounts have at most four decimal places, so a block this wide has at most 100,000 distinct values.
AMOUNT_BLOCK_WIDTH = 10


def in_blocks(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition rows evenly by ``order`` and add the partition id as ``BLOCK_COLUMN``.

    Range boundaries are sampled, so the result is materialised to keep block ids stable downstream.
    """
    return stage(
        rows.repartitionByRange(*order).withColumn(BLOCK_COLUMN, F.spark_partition_id())
    )


def with_running_sums(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    sums: Mapping[str, Column],
    block_expr: Column | None = None,
) -> DataFrame:
    """For each entry in ``sums``, add an inclusive running sum NAME and a group total NAME_total.

    ``order`` must be unique within a group, and the summed values must not be null. To avoid
    sampling and materialising the rows, pass a ``block_expr`` that is non-decreasing in ``order``
    and has a bounded number of rows per value.
    """
    if not by:
        single_group = rows.withColumn("_group", F.lit(0))
        return with_running_sums(
            single_group, ["_group"], order, sums, block_expr
        ).drop("_group")
    blocked_df = (
        in_blocks(rows, [*by, *order])
        if block_expr is None
        else rows.withColumn(BLOCK_COLUMN, block_expr)
    )

    group_window = Window.partitionBy(*by)
    preceding_blocks = group_window.orderBy(BLOCK_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        blocked_df.groupBy(*by, BLOCK_COLUMN)
        .agg(*[F.sum(value).alias(name) for name, value in sums.items()])
        .select(
            *by,
            BLOCK_COLUMN,
            *[
                coalesce_zero(F.sum(name).over(preceding_blocks)).alias(
                    f"_before_{name}"
                )
                for name in sums
            ],
            *[F.sum(name).over(group_window).alias(f"{name}_total") for name in sums],
        )
    )
    running_window = (
        Window.partitionBy(*by, BLOCK_COLUMN)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_sums = {
        name: F.col(f"_before_{name}") + F.sum(value).over(running_window)
        for name, value in sums.items()
    }
    return (
        join_null_safe(blocked_df, offsets, [*by, BLOCK_COLUMN])
        .withColumns(running_sums)
        .drop(BLOCK_COLUMN, *[f"_before_{name}" for name in sums])
    )


def with_nearest_non_null(
    blocked_df: DataFrame,
    by: Sequence[str],
    order: str,
    value: Column,
    output_col: str,
    following: bool = False,
) -> DataFrame:
    """Add the previous non-null ``value`` in the group, or the next one if ``following`` is set.

    ``blocked_df`` must come from ``in_blocks`` on ``by`` and ``order``, which must have no ties.
    """
    sort_fn, boundary_agg = (F.desc, F.min_by) if following else (F.asc, F.max_by)

    def nearest_non_null(
        column: Column | str, partition_cols: Sequence[str], order_col: str
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(sort_fn(order_col))
        return F.last(column, True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    block_key = [*by, BLOCK_COLUMN]
    boundary_value = boundary_agg(
        value, F.when(value.isNotNull(), F.struct(order))
    ).alias("_carried")
    boundaries = blocked_df.groupBy(*block_key).agg(boundary_value)
    fill_values = boundaries.withColumn(
        "_carried", nearest_non_null("_carried", by, BLOCK_COLUMN)
    )
    joined = join_null_safe(
        blocked_df, fill_values.filter(F.col("_carried").isNotNull()), block_key, "left"
    )
    nearest_value = F.coalesce(nearest_non_null(value, block_key, order), "_carried")
    return joined.withColumn(output_col, nearest_value).drop("_carried")


def with_row_numbers(
    rows: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add consecutive global row numbers starting at 1. ``order`` must have no ties."""
    return with_running_sums(rows, [], order, {output_col: F.lit(1)}).drop(
        f"{output_col}_total"
    )


def _cumulative_counts(
    rows: DataFrame, by: Sequence[str], amount_col: str, weight: Column
) -> DataFrame:
    """Return the weight, cumulative weight and group total for each non-null group and amount."""
    for name in (*by, amount_col):
        rows = rows.filter(F.col(name).isNotNull())
    counts = rows.groupBy(*by, amount_col).agg(F.sum(weight).alias("_here"))
    block_expr = F.floor(F.col(amount_col).cast("double") / AMOUNT_BLOCK_WIDTH)
    return with_running_sums(
        counts, by, [amount_col], {"_through": F.col("_here")}, block_expr
    )


def amount_ranks(
    rows: DataFrame, by: Sequence[str], amount_col: str, output_col: str
) -> DataFrame:
    """Rank each distinct rounded amount in its group: 1 plus the count of rows with a lower one."""
    counts = _cumulative_counts(rows, by, amount_col, F.lit(1))
    return counts.select(
        *by, amount_col, (F.col("_through") - F.col("_here") + 1).alias(output_col)
    )


def with_ranks(
    rows: DataFrame, by: Sequence[str], ranks: Mapping[str, str], spread_by: str
) -> DataFrame:
    """Add ranks within each non-null group. ``ranks`` maps output columns to amount columns.

    Ties share a rank, and null amounts get a null rank. The input is scanned several times.
    """
    ranked = rows
    for output_col, amount_col in ranks.items():
        rank_lookup = amount_ranks(rows, by, amount_col, output_col)
        ranked = lookup_join(
            ranked, rank_lookup, [*by, amount_col], spread_by, like=rows
        )
    return ranked.select(*rows.columns, *ranks)


def exact_medians(
    rows: DataFrame,
    by: Sequence[str],
    amount_col: str,
    output_col: str,
    weight_col: str | None = None,
) -> DataFrame:
    """Compute the median of a decimal amount per non-null group, averaging the two middle values.

    Spark's built-in ``median`` holds all distinct values of a group in one task's memory, which is
    fine for day counts but not for prices. If given, ``weight_col`` holds frequency weights.
    """
    counts = _cumulative_counts(
        rows, by, amount_col, F.col(weight_col) if weight_col else F.lit(1)
    )
    cumulative = F.col("_through")
    total = F.col("_through_total")
    middle_rows = counts.filter(
        (2 * cumulative >= total) & (2 * (cumulative - F.col("_here")) <= total)
    )
    median = (F.min(amount_col) + F.max(amount_col)) * F.lit(Decimal("0.5"))
    return middle_rows.groupBy(*by).agg(median.alias(output_col))
