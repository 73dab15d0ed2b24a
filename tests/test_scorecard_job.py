"""End-to-end tests of the scorecard job, from CSV exports to published outputs and history."""

import pyarrow.parquet as pq
import pytest
from quayside.catalogue import reports
from quayside.sources.schemas import HISTORY, MissingColumnsError
from tests.support import (
    write_csv_exports,
    write_tables,
)
from tests.worked_example import EXAMPLE_TABLES

RUN_ID = "scheduled/2026-07-01T06:00:00+00:00"


@pytest.fixture
def data(tmp_path):
    return write_csv_exports(tmp_path / "data", EXAMPLE_TABLES)


@pytest.fixture
def output(tmp_path):
    return tmp_path / "output"


@pytest.mark.parametrize("column", ["po_status", "row_seq"])
def test_report_error_names_missing_parquet_column(spark, tmp_path, column):
    folder = write_tables(tmp_path, EXAMPLE_TABLES)
    orders_path = tmp_path / "purchase_orders.parquet"
    pq.write_table(pq.read_table(orders_path).drop_columns(column), orders_path)
    with pytest.raises(MissingColumnsError, match=f"purchase_orders: .* {column}"):
        reports()["supplier_scorecard"](spark, folder)
