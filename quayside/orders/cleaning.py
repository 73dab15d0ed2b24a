"""Deduplication and standardisation of raw order submissions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.dates import parse_trimmed_date
from quayside.functions.numbers import coalesce_zero
from quayside.functions.text import concat_text, strip, strip_title, strip_upper
from quayside.operators.sieve import deduplicate_by_key, should_use_bloom_filter
from quayside.operators.sizes import saturates_cluster
from quayside.operators.top_rows import top_n_per_key
from quayside.sources.schemas import (
    DELIVERED,
    IN_TRANSIT,
    OPEN,
    ORDER_COLUMNS,
    ORDER_DATE_COLUMNS,
    STATUSES,
)
from quayside.sources.tables import Tables

# Each text column's cleaning function and its most common values, which are already standardised.
# Nearly all rows hold one of these, and a membership check is far cheaper than cleaning the value.
TEXT_RULES = {
    "product_category": (strip, ()),
    "incoterm": (strip_upper, ("FOB", "CIF", "FCA", "DAP", "DDP", "EXW", "CPT")),
    "freight_mode": (
        strip_title,
        ("Truck", "Rail", "Air", "Ocean", "Sea-Air", "Parcel Express"),
    ),
    "defect_flag": (strip_upper, ("N", "Y")),
    "po_status": (strip_title, STATUSES),
}
STRICT_DATE_COLUMNS = ("po_date", "promised_delivery_date")
STANDARD_COLUMNS = (*ORDER_COLUMNS, "lead_time_days", "on_time_flag")
CLEAN_COLUMNS = (*STANDARD_COLUMNS, "row_seq")


def is_delivered() -> Column:
    """Return whether a clean order is delivered; only these count towards the risk score."""
    return F.col("po_status") == DELIVERED


def is_on_order() -> Column:
    """Return whether a clean order is open or in transit."""
    return F.col("po_status").isin(OPEN, IN_TRANSIT)


def is_defective() -> Column:
    """Return whether a clean order is flagged as defective, regardless of the inspection log."""
    return F.col("defect_flag") == "Y"


def known_lead_time() -> Column:
    """Return days from order to delivery; unlike ``lead_time_days``, null if a date is missing."""
    return F.datediff("actual_delivery_date", "po_date")


def standardise_text(col_name: str, raw: Column) -> Column:
    """Standardise ``raw`` using the rule for the text column ``col_name``."""
    clean_fn, common_values = TEXT_RULES[col_name]
    return (
        F.when(raw.isin(*common_values), raw).otherwise(clean_fn(raw))
        if common_values
        else clean_fn(raw)
    )


def validate_dates(rows: DataFrame) -> DataFrame:
    """Fail the query if an order date or promised date is neither blank nor a valid date.

    The check is a filter that drops no rows, so it runs even for reports that do not select the
    date column.
    """
    for name in STRICT_DATE_COLUMNS:
        is_malformed = parse_trimmed_date(name).isNull() & (strip(name) != "")
        error_message = concat_text(
            "order ", F.col("po_id"), f" has a malformed {name}: ", F.col(name)
        )
        rows = rows.filter(
            F.when(is_malformed, F.raise_error(error_message)).otherwise(True)
        )
    return rows


def standardise(rows: DataFrame) -> DataFrame:
    """Clean the text and dates of order rows, and add ``lead_time_days`` and ``on_time_flag``.

    A delivery with missing dates has a lead time of 0 and counts as late. Numbers, ids and
    codes pass through unchanged, even if invalid; ``quayside.quality`` validates them.
    """
    cleaned = rows.withColumns(
        {name: standardise_text(name, F.col(name)) for name in TEXT_RULES}
        | {name: parse_trimmed_date(name) for name in ORDER_DATE_COLUMNS}
    )
    is_on_time = F.col("actual_delivery_date") <= F.col("promised_delivery_date")
    return cleaned.withColumns(
        {
            "lead_time_days": coalesce_zero(known_lead_time()),
            "on_time_flag": F.when(
                is_delivered(), coalesce_zero(is_on_time.cast("int"))
            ),
        }
    )


def first_submissions(submissions: DataFrame) -> DataFrame:
    """Return the earliest row per order, without filling its missing values from later rows."""
    return top_n_per_key(submissions, ["po_id"], ["row_seq"])


def clean_orders(submissions: DataFrame, strict_dates: bool = False) -> DataFrame:
    """Return one standardised row per order. ``strict_dates`` fails on bad order or promised dates.

    For a large export, only the ids and duplicate candidates are shuffled. With broadcasts disabled,
    it is cleaned before a full shuffle, which then carries parsed dates instead of strings. A small
    export is read by only a few tasks, so it is cleaned after the shuffle to use all cores. With
    ``strict_dates``, cleaning also follows the shuffle so discarded submissions are not validated.
    """
    if should_use_bloom_filter(submissions) and not strict_dates:
        return standardise(
            deduplicate_by_key(submissions, ["po_id"], first_submissions)
        )
    if saturates_cluster(submissions) and not strict_dates:
        return first_submissions(standardise(submissions))
    deduplicated_df = first_submissions(submissions)
    return standardise(
        validate_dates(deduplicated_df) if strict_dates else deduplicated_df
    )


def load_clean_orders(tables: Tables) -> DataFrame:
    """Load clean orders, reusing the stored table if there is one to avoid a shuffle."""
    stored = tables.stored_clean_orders
    return clean_orders(tables.submissions) if stored is None else stored
