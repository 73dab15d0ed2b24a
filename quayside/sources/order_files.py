"""Ingest order files from branch sites, which may have varying headers and malformed lines.

The files are processed as a DataFrame with one row per line: ``file_name``, ``line_no`` and
``line_text``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.csv_text import split_raw_fields, unquote
from quayside.functions.records import alias_columns
from quayside.operators.joins import lookup_join
from quayside.operators.top_rows import top_n_per_key
from quayside.sources import files
from quayside.sources.quarantine import ValidatedTables, publish_with_quarantine
from quayside.sources.schemas import ORDER_COLUMNS, PURCHASE_ORDERS
from quayside.sources.scratch import stage

# Expected order file headers. Lowercased, they match the table's column names.
HEADER_NAMES = (
    "PO_ID",
    "Supplier_ID",
    "Product_Category",
    "HS_Code",
    "PO_Date",
    "Quantity",
    "Unit_Cost_USD",
    "Incoterm",
    "Freight_Mode",
    "Promised_Delivery_Date",
    "Actual_Delivery_Date",
    "Customs_Clearance_Days",
    "Defect_Flag",
    "PO_Status",
)
REQUIRED_HEADERS = [
    name for name in HEADER_NAMES if name.lower() in PURCHASE_ORDERS.required
]
OPTIONAL_HEADERS = [name for name in HEADER_NAMES if name not in REQUIRED_HEADERS]

INTEGER_PATTERN = r"\A-?[0-9]+\z"
NUMBER_PATTERNS = {
    "quantity": INTEGER_PATTERN,
    "unit_cost_usd": r"\A-?[0-9]{1,10}(\.[0-9]{1,2})?\z",
    "customs_clearance_days": INTEGER_PATTERN,
}
LOADED = "loaded"


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of all files in a folder, numbered from 1 within each file.

    Large files are read in splits. Only the per-split line counts are shuffled, to compute the
    offsets that convert each task's row IDs to line numbers.
    """
    split_keys = ["file_name", "split_start"]
    line_cols = alias_columns(
        file_name=files.source_file_name(),
        split_start=F.col("_metadata.file_block_start"),
        position=F.monotonically_increasing_id(),
        line_text=F.col("value"),
    )
    lines = stage(spark.read.text(files.escape_glob(folder)).select(*line_cols))
    running_count = F.sum("size").over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    offsets = stage(
        lines.groupBy(*split_keys)
        .agg(*alias_columns(size=F.count("*"), last=F.max("position")))
        .select(*split_keys, (running_count - F.col("last")).alias("shift"))
    )
    line_no = (F.col("position") + F.col("shift")).alias("line_no")
    return lookup_join(lines, offsets, split_keys, "position").select(
        "file_name", line_no, "line_text"
    )


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Parse each file's header into ``names``; it is ``accepted`` if it has all required ones."""
    header = F.regexp_replace("line_text", r"\A\x{FEFF}", "")
    names = F.when(header != "", F.transform(split_raw_fields(header), unquote))
    return (
        top_n_per_key(lines, ["file_name"], ["line_no"])
        .withColumn("names", F.coalesce(names, F.array()))
        .withColumn(
            "accepted", F.size(F.array_except(F.lit(REQUIRED_HEADERS), "names")) == 0
        )
    )


def check_headers(lines: DataFrame) -> DataFrame:
    """Return each file's missing and extra header names and its data line count.

    Names must match exactly, in any order. An empty or incorrectly quoted header has no names.
    """

    def format_difference(names: Column, excluded: Column) -> Column:
        return F.array_join(F.array_sort(F.array_except(names, excluded)), ",")

    is_non_empty = F.col("line_text") != ""
    counts = lines.groupBy("file_name").agg(
        F.count_if(is_non_empty).alias("filled_lines")
    )
    names = F.col("names")
    report_cols = alias_columns(
        missing_required=format_difference(F.lit(REQUIRED_HEADERS), names),
        missing_optional=format_difference(F.lit(OPTIONAL_HEADERS), names),
        extra_columns=format_difference(names, F.lit(list(HEADER_NAMES))),
        data_lines=F.col("filled_lines") - is_non_empty.cast("long"),
    )
    return (
        _parse_headers(lines)
        .join(counts, "file_name")
        .select("file_name", "accepted", *report_cols)
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Return each data line with its ``outcome`` and, if 'loaded', the typed order columns.

    Each line is joined to its file's header metadata and parsed independently, so a very large
    file is never shuffled into a single task.
    """
    layouts = _parse_headers(lines).select(
        "file_name",
        "accepted",
        *alias_columns(
            header_line=F.col("line_no"),
            width=F.size("names"),
            places=F.array(
                *[F.array_position("names", name) - 1 for name in HEADER_NAMES]
            ),
        ),
    )
    tokenized_df = (
        lookup_join(
            lines, stage(layouts), ["file_name"], "line_no", "inner", like=lines
        )
        .filter((F.col("line_no") != F.col("header_line")) & (F.col("line_text") != ""))
        .withColumn("fields", split_raw_fields(F.col("line_text")))
    )
    extracted_df = tokenized_df.withColumns(
        {
            name: F.nullif(
                unquote(F.get("fields", F.col("places")[index].cast("int"))), F.lit("")
            )
            for index, name in enumerate(ORDER_COLUMNS)
        }
    )
    outcome = (
        F.when(~F.col("accepted"), "file_rejected")
        .when(~F.array_size("fields").eqNullSafe(F.col("width")), "malformed")
        .when(
            F.greatest(*[_is_invalid_number(name) for name in NUMBER_PATTERNS]),
            "bad_number",
        )
        .otherwise(LOADED)
    )
    typed_cols = [
        F.when(F.col("outcome") == LOADED, F.col(name).try_cast(dtype)).alias(name)
        for name, dtype in ORDER_COLUMNS.items()
    ]
    validated_df = extracted_df.withColumn("outcome", outcome)
    return validated_df.select(
        "file_name", "line_no", "line_text", "outcome", *typed_cols
    )


def _is_invalid_number(name: str) -> Column:
    text = F.col(name)
    is_valid = (
        text.rlike(NUMBER_PATTERNS[name])
        & text.try_cast(ORDER_COLUMNS[name]).isNotNull()
    )
    return text.isNotNull() & ~is_valid


def ingest_lines(lines: DataFrame, folder: str) -> ValidatedTables:
    """Write valid lines as typed orders and quarantine the rest with their raw text and reason."""
    is_loaded = F.col("outcome") == LOADED
    parsed_df = parse_lines(lines).withColumn(
        "line_text", F.when(~is_loaded, F.col("line_text"))
    )
    tables = publish_with_quarantine(parsed_df, is_loaded, folder)
    return ValidatedTables(
        tables.accepted.drop("line_text"), tables.quarantined.drop(*ORDER_COLUMNS)
    )
