"""Top-N row selection per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[Column | str], n: int = 1
) -> DataFrame:
    """Return the first ``n`` rows per key in the given order, with all their columns.

    Spark also applies this limit before the shuffle (``WindowGroupLimit``), so each input
    partition shuffles at most ``n`` rows per key, regardless of skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") <= n).drop("_place")
    )
