"""Helpers for building structs and arrays and exploding them into rows."""

from __future__ import annotations

from collections.abc import Iterable
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def alias_columns(**values: Any) -> list[Column]:
    """Alias each column or literal value to its keyword name."""
    return [F.lit(value).alias(name) for name, value in values.items()]


def record(**values: Any) -> Column:
    """Build a struct from columns or literal values, using the keywords as field names."""
    return F.struct(*alias_columns(**values))


def explode_structs(structs: Iterable[Column]) -> Column:
    """Explode structs into one row each, with the struct fields as columns."""
    return F.inline(F.array(*structs))


def non_null_array(values: Iterable[Column]) -> Column:
    """Build an array of the non-null values, preserving their order."""
    return F.array_compact(F.array(*values))
