"""Tests for reading and writing CSV exports. Edge-case and malformed inputs are synthetic."""

import gzip

import pytest
from quayside.session import session_options
from quayside.sources.order_files import ingest_lines, read_lines
from quayside.sources.schemas import PURCHASE_ORDERS
from quayside.sources.tables import Tables
from tests.support import tuples, write_csv_exports
from tests.worked_example import EXAMPLE_TABLES

COMMON_COLUMNS = "Supplier_ID,Product_Category,HS_Code,PO_Date,Quantity,Unit_Cost_USD,Promised_Delivery_Date"
HEADER = f"PO_ID,{COMMON_COLUMNS},PO_Status,Defect_Flag"
COMMON_VALUES = "S1,N/A,0046.30,2025-01-01,1,2.50,2025-01-09"
LONG_FIELD = '"' + "long\n" * 1_500 + '"'


@pytest.fixture
def exports(tmp_path):
    """Return a CSV export directory with an empty subdirectory for purchase orders."""
    write_csv_exports(tmp_path, EXAMPLE_TABLES, skip="purchase_orders")
    (tmp_path / "purchase_orders.csv").mkdir()
    return tmp_path


def order_lines(*po_ids, end="\n"):
    return "".join(
        line + end
        for line in [HEADER, *[f"{po_id},{COMMON_VALUES},Open,N" for po_id in po_ids]]
    )


def test_quarantined_lines_preserve_raw_text(spark, awkward_dir, tmp_path):
    lines_df = Tables(spark, awkward_dir).order_lines
    quarantined_df = ingest_lines(lines_df, str(tmp_path)).quarantined
    assert set(tuples(quarantined_df, *lines_df.columns)) < set(tuples(lines_df))
    assert set(tuples(quarantined_df, "outcome")) == {
        ("bad_number",),
        ("file_rejected",),
        ("malformed",),
    }


def test_line_numbers_are_correct_across_input_splits(spark, tmp_path):
    file_contents = {
        "site 1+2.csv": order_lines(*map(str, range(700))),
        "b.csv": "x\r\n\r\ny",
    }
    for file_name, text in file_contents.items():
        (tmp_path / file_name).write_bytes(text.encode())
    with session_options(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        actual = tuples(read_lines(spark, str(tmp_path)))
    assert actual == sorted(
        (file_name, line_no, line)
        for file_name, text in file_contents.items()
        for line_no, line in enumerate(text.splitlines(), start=1)
    )
