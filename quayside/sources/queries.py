"""Reports on incoming order files, run against a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.operators.joins import union_all
from quayside.sources.order_files import check_headers, ingest_lines
from quayside.sources.scratch import create_scratch_folder
from quayside.sources.tables import Tables


def po_csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each order file's header for the required columns before loading any rows.

    Returns one row per file, listing missing and extra column names.
    """
    return check_headers(Tables(spark, data_dir).order_lines)


def po_csv_ingest(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load the order files into a typed table and a quarantine table; return each line's outcome.

    Returns one row per data line. A line is quarantined if its file's header was rejected, if it is
    not a single CSV record with the header's field count, or if a numeric field is invalid.
    """
    tables = ingest_lines(
        Tables(spark, data_dir).order_lines, folder or create_scratch_folder(spark)
    )
    return union_all([tables.accepted, tables.quarantined.drop("line_text")])
