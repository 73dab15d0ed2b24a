"""Date parsing and calendar keys. All results are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.functions.text import strip

# Spark's cast also accepts '2025-1-5', '2025' and year 0, so validate the format first.
ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
SECONDS_PER_DAY = 86_400


def iso_date(text: Column) -> Column:
    """Parse ``text`` as a strict yyyy-MM-dd date, returning null if it is invalid."""
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def parse_trimmed_date(column_name: str) -> Column:
    """Parse a string column with ``iso_date``, ignoring leading and trailing whitespace.

    Trimming costs more than parsing, so values are only trimmed if the first parse fails.
    """
    return F.coalesce(iso_date(F.col(column_name)), iso_date(strip(column_name)))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def year_month(date_col: Column) -> Column:
    """Format a date as its year and month, e.g. '2025-07'."""
    return F.substring(date_col.cast("string"), 1, len("yyyy-MM"))


def year_quarter(date_col: Column) -> Column:
    """Format a date as its year and calendar quarter, e.g. '2025-Q3'."""
    return F.concat(
        F.substring(date_col.cast("string"), 1, len("yyyy")),
        F.lit("-Q"),
        F.quarter(date_col),
    )


def month_index(date_col: Column | str) -> Column:
    """Return an integer index that increases by one for each calendar month."""
    return F.year(date_col) * 12 + F.month(date_col) - 1
