"""Exact arithmetic helpers.

Monetary amounts stay decimals and day counts stay integers until output. Their sums do not
depend on row order, so results are deterministic across clusters and retries.
"""

from __future__ import annotations

from collections.abc import Collection
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

WIDE_INTEGER = "decimal(38,0)"


def decimal_literal(value: float) -> Column:
    """Convert a float setting to a decimal literal, so that 0.05 is exactly 5/100."""
    return F.lit(Decimal(str(value)))


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0, preserving the column's data type."""
    return F.coalesce(value, F.lit(0).cast("tinyint"))


def total(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce_zero(F.sum(value))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null when the denominator is 0.

    Dividing high-precision decimals directly would keep only six decimal places.
    """
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def safe_share(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning 0 unless the denominator is positive."""
    return F.when(denominator > 0, safe_divide(numerator, denominator)).otherwise(0.0)


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Round the exact quotient to ``scale`` decimal places (at most five), half away from zero.

    The quotient is first truncated exactly at one extra place. Rounding Spark's own six-place
    quotient instead would round twice and turn 0.12344996 into 0.1235.
    """
    scaled = numerator * F.lit(Decimal(10 ** (scale + 1)))
    truncated = F.try_divide(scaled - F.try_mod(scaled, denominator), denominator)
    return _round_last_digit(truncated.cast("decimal(30,0)"), scale)


def rounded_mean(value_sum: Column, count: Column, scale: int) -> Column:
    """Compute ``rounded_ratio`` of an integer sum and its count, using cheaper integer division."""
    truncated = F.call_function(
        "div", value_sum * 10 ** (scale + 1), F.when(count != 0, count)
    )
    return _round_last_digit(truncated, scale)


def _round_last_digit(unscaled_value: Column, scale: int) -> Column:
    return F.round(unscaled_value * F.lit(Decimal(10) ** -(scale + 1)), scale)


def rounded_share(numerator: Column, denominator: Column, scale: int) -> Column:
    """Return ``rounded_ratio`` if the denominator is positive, otherwise 0."""
    return F.when(
        denominator > 0, rounded_ratio(numerator, denominator, scale)
    ).otherwise(0)


def relative_change(
    new: tuple[Column, Column], old: tuple[Column, Column], scale: int
) -> Column:
    """Compute ``new / old - 1`` exactly for two ratios, then round half away from zero.

    Cross-multiplying two sums can overflow a decimal's 38 digits, so this uses Python's
    arbitrary-precision fractions in a UDF and is intended for aggregated rows. Returns null if
    any operand is null or any divisor is 0.
    """

    def compute_change(new_num, new_denom, old_num, old_denom) -> Decimal | None:
        if new_num is None or not (new_denom and old_num and old_denom):
            return None
        quotient = Fraction(new_num) / Fraction(new_denom) / Fraction(old_num)
        scaled_change = (quotient * Fraction(old_denom) - 1) * 10**scale
        magnitude = int(abs(scaled_change) + Fraction(1, 2))
        return Decimal(f"{magnitude if scaled_change > 0 else -magnitude}e-{scale}")

    @F.arrow_udf(DecimalType(30, scale))
    def relative_change_udf(*operands: pa.Array) -> pa.Array:
        changes = map(compute_change, *[operand.to_pylist() for operand in operands])
        return pa.array(list(changes), pa.decimal128(30, scale))

    return relative_change_udf(*new, *old)


def square(days: Column) -> Column:
    """Square a day count as a decimal, so sums don't overflow on sentinel dates like 9999-12-31."""
    return (days.cast("long") * days).cast("decimal(18,0)")


def scaled_variance(count: Column, value_sum: Column, sum_of_squares: Column) -> Column:
    """Compute the exact population variance times the squared count, from integer sums."""
    return count * sum_of_squares - value_sum.cast(WIDE_INTEGER) * value_sum


def population_stdev(
    count: Column, value_sum: Column, sum_of_squares: Column
) -> Column:
    """Compute the population standard deviation from exact sums. Null if empty, never NaN."""
    return F.try_divide(
        F.sqrt(scaled_variance(count, value_sum, sum_of_squares)), count
    )


def as_doubles(rows: DataFrame, keep: Collection[str] = ()) -> DataFrame:
    """Cast decimal columns to double, except those in ``keep``."""
    return rows.withColumns(
        {
            field.name: F.col(field.name).cast("double")
            for field in rows.schema
            if isinstance(field.dataType, DecimalType) and field.name not in keep
        }
    )
