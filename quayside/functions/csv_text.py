"""Strict parsing of single CSV lines (RFC 4180).

``from_csv`` silently repairs stray quotes, so it cannot distinguish valid from malformed lines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+)'
RECORD_PATTERN = rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z"


def split_raw_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes; return null unless it is exactly one record.

    Most lines contain no quotes or line breaks and take a fast path that splits on commas.
    """
    has_special_chars = line.contains('"') | line.contains("\r") | line.contains("\n")
    split_fields = F.split(line, ",")
    regex_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({FIELD_PATTERN})"), 1
    )
    return F.when(~has_special_chars, split_fields).when(
        line.rlike(RECORD_PATTERN), regex_fields
    )


def unquote(field: Column) -> Column:
    """Strip enclosing quotes and unescape doubled quotes in a field from ``split_raw_fields``."""
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
