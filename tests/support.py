"""Test helpers for building small tables and comparing results."""

import csv
import math
from contextlib import contextmanager
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from itertools import count
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.pandas.types import to_arrow_schema

from quayside.sources import schemas
from quayside.sources.versions import VersionStore

ALL_TABLES = (
    *schemas.INPUTS.values(),
    schemas.HISTORY,
    schemas.UPDATES,
    schemas.REVISIONS,
    schemas.ORDER_LINES,
)
# Exercise large-scale execution paths on tiny tables: split every file, and disable automatic
# broadcast joins and partition coalescing.
SIMULATED_CLUSTER_CONF = {
    "spark.sql.files.openCostInBytes": "1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.session.timeZone": "Pacific/Auckland",
}
# Treat tiny tables as large, so that only data of bounded size is broadcast.
SIMULATED_LARGE_INPUT_CONF = {
    "spark.sql.files.openCostInBytes": "1",
    "spark.sql.autoBroadcastJoinThreshold": "1",
}


def utc(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


def order(row_seq, days=10, placed=date(2025, 1, 1), **changes):
    """Build a valid order with a two-week promised lead time, delivered after ``days`` days."""
    return {
        "row_seq": row_seq,
        "po_id": f"PO-{row_seq}",
        "supplier_id": "S1",
        "product_category": "Racks",
        "hs_code": "0010.10",
        "po_date": placed.isoformat(),
        "quantity": 1,
        "unit_cost_usd": Decimal(100),
        "incoterm": "FOB",
        "freight_mode": "Ocean",
        "promised_delivery_date": (placed + timedelta(14)).isoformat(),
        "actual_delivery_date": (placed + timedelta(days)).isoformat(),
        "customs_clearance_days": 0,
        "defect_flag": "N",
        "po_status": "Delivered",
        "entered_at": utc(placed.year, placed.month, placed.day),
    } | changes


def supplier(supplier_id, **changes):
    return {
        "supplier_id": supplier_id,
        "supplier_name": f"Firm {supplier_id}",
        "country": "Farland",
        "region": "Offshore",
        "primary_category": "Racks",
    } | changes


def tariff(row_seq, rate, country="Farland", hs_code="0010.10"):
    rate = None if rate is None else Decimal(rate)
    return {
        "row_seq": row_seq,
        "country": country,
        "hs_code": hs_code,
        "base_effective_rate": rate,
    }


def create_arrow_table(spec, rows):
    """Build an Arrow table from dicts using the schema of ``spec``. Missing fields are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(spec.schema))


def create_df(spark, spec, rows):
    return spark.createDataFrame(create_arrow_table(spec, rows), spec.schema)


def write_tables(data_dir, rows_by_table):
    """Write all input tables as Parquet, empty if no rows are given, and return the directory."""
    data_dir.mkdir(exist_ok=True)
    for spec in ALL_TABLES:
        table = create_arrow_table(spec, rows_by_table.get(spec.name, []))
        pq.write_table(table, data_dir / f"{spec.name}.parquet")
    return str(data_dir)


def write_csv_exports(data_dir, rows_by_table, skip=None):
    """Write one portal-style CSV per input, with title-case headers and no ordering columns."""
    data_dir.mkdir(exist_ok=True)
    for name in schemas.INPUTS.keys() - {skip}:
        spec = schemas.INPUTS[name]
        columns = [
            column for column in spec.columns if column not in ("row_seq", "entered_at")
        ]
        records = [
            [row.get(column) for column in columns] for row in rows_by_table[spec.name]
        ]
        with open(data_dir / f"{name}.csv", "w", newline="", encoding="utf-8") as file:
            csv.writer(file).writerows([map(str.title, columns), *records])
    return str(data_dir)


def read_published_lines(output_dir):
    """Read lines from the part files of a single-version output directory, in filename order."""
    part_files = sorted(output_dir.glob("*/part-*"))
    return "".join(path.read_text(encoding="utf-8") for path in part_files).splitlines()


def collect_as_dicts(rows):
    return rows.toArrow().to_pylist()


def tuples(rows, *columns):
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    table = (rows.select(*columns) if columns else rows).toArrow()
    return sorted(_to_tuples(table), key=_nulls_first_key)


def count_shuffled_rows(rows):
    """Execute the ``rows`` DataFrame and return the total number of shuffle records written."""

    def sum_shuffle_records(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_total = sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    rows.collect()
    return sum_shuffle_records(rows._jdf.queryExecution().executedPlan())


def run_sql(query, data_dir):
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for spec in ALL_TABLES:
            connection.execute(
                f"CREATE VIEW {spec.name} AS FROM '{data_dir}/{spec.name}.parquet'"
            )
        return connection.sql(query).to_arrow_table()


def assert_same_table(actual, expected):
    """Assert that two Arrow tables are equal within float tolerance, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    float_mask = [pa.types.is_floating(dtype) for dtype in actual.schema.types]

    def non_float_sort_key(row):
        return _nulls_first_key(
            value for value, is_float in zip(row, float_mask) if not is_float
        )

    expected = expected.cast(pa.schema(zip(actual.column_names, actual.schema.types)))
    actual_rows, expected_rows = (
        sorted(_to_tuples(table), key=non_float_sort_key)
        for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        for name, a, b in zip(actual.column_names, actual_row, expected_row):
            both_floats = isinstance(a, float) and isinstance(b, float)
            is_equal = (
                math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-7)
                if both_floats
                else a == b
            )
            assert is_equal, f"{name}: {a!r} != {b!r} in {actual_row}"


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_at_commit(number):
    """Inject and expect a failure at commit ``number``, with that version written but unpublished."""
    commit_counter = count(1)
    original_commit = VersionStore.commit

    def commit_or_fail(store, path):
        if next(commit_counter) == number:
            raise SimulatedJobFailure("stopped on purpose")
        original_commit(store, path)

    with patch.object(VersionStore, "commit", commit_or_fail):
        with pytest.raises(
            (SimulatedJobFailure, StreamingQueryException), match="stopped on purpose"
        ):
            yield


def _to_tuples(table):
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _nulls_first_key(values):
    return [(value is not None, value) for value in values]
