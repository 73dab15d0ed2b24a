"""Helpers for splitting a backlog into batches that can be committed one at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.numbers import coalesce_zero


def split_into_ranges(
    df: DataFrame, range_col: str, num_ranges: int
) -> list[DataFrame]:
    """Split ``df`` into ascending, equal-width ranges of a non-null integer column."""
    lower, upper = df.agg(
        coalesce_zero(F.min(range_col)), coalesce_zero(F.max(range_col))
    ).first()
    boundaries = [
        lower + (upper - lower + 1) * i // num_ranges for i in range(num_ranges + 1)
    ]
    return [
        df.filter(F.col(range_col).between(start, next_start - 1))
        for start, next_start in zip(boundaries, boundaries[1:])
    ]
