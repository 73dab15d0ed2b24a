"""Input table schemas and the allowed values of their categorical columns."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()
MONEY = DecimalType(12, 2)
SPEND = DecimalType(38, 2)
RATE = DecimalType(9, 4)
SCORE = DecimalType(9, 1)

# Order statuses.
DELIVERED, IN_TRANSIT, OPEN, CANCELLED = STATUSES = (
    "Delivered",
    "In Transit",
    "Open",
    "Cancelled",
)
# Risk tiers, from lowest to highest risk.
GREEN, YELLOW, RED = TIERS = ("Green", "Yellow", "Red")
# Scenario adjustment types: additive adds to the tariff rate, absolute replaces it.
ADDITIVE, ABSOLUTE = ADJUSTMENT_TYPES = ("Additive", "Absolute")


def build_schema(columns: dict[str, DataType]) -> StructType:
    """Build a schema of nullable columns."""
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's name, column types and required columns."""

    name: str
    columns: dict[str, DataType]
    required: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        """The columns as a Spark schema."""
        return build_schema(self.columns)

    def check(self, column_names: Iterable[str], origin: str = "the input") -> None:
        """Raise ``MissingColumnsError`` if a required column is missing (case-insensitive)."""
        missing = sorted(set(self.required) - {name.lower() for name in column_names})
        if missing:
            raise MissingColumnsError(
                f"{self.name}: {origin} lacks the columns {', '.join(missing)}"
            )

    def check_stored(self, column_names: Iterable[str], origin: str) -> None:
        """Like ``check``, but also require ``row_seq`` if declared: Parquet rows are unordered."""
        sequence_cols = [name for name in self.columns if name == "row_seq"]
        replace(self, required=(*self.required, *sequence_cols)).check(
            column_names, origin
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Cast to the schema, fill missing optional columns with nulls, and put extras last."""
        self.check(df.columns)
        input_cols = {name.lower() for name in df.columns}
        declared = [
            (F.col(name) if name in input_cols else F.lit(None)).cast(dtype).alias(name)
            for name, dtype in self.columns.items()
        ]
        extra = [name for name in df.columns if name.lower() not in self.columns]
        return df.select(
            *declared, *["`{}`".format(name.replace("`", "``")) for name in extra]
        )


def _all_required_spec(name: str, columns: dict[str, DataType]) -> TableSpec:
    return TableSpec(name, columns, tuple(columns))


ORDER_COLUMNS = {
    "po_id": TEXT,
    "supplier_id": TEXT,
    "product_category": TEXT,
    "hs_code": TEXT,
    "po_date": TEXT,
    "quantity": INT,
    "unit_cost_usd": MONEY,
    "incoterm": TEXT,
    "freight_mode": TEXT,
    "promised_delivery_date": TEXT,
    "actual_delivery_date": TEXT,
    "customs_clearance_days": INT,
    "defect_flag": TEXT,
    "po_status": TEXT,
}
ORDER_DATE_COLUMNS = ("po_date", "promised_delivery_date", "actual_delivery_date")

PURCHASE_ORDERS = TableSpec(
    "purchase_orders",
    {"row_seq": LONG, **ORDER_COLUMNS, "entered_at": TIMESTAMP},
    required=(
        "po_id",
        "supplier_id",
        "product_category",
        "hs_code",
        "po_date",
        "quantity",
        "unit_cost_usd",
        "promised_delivery_date",
        "defect_flag",
        "po_status",
    ),
)
SUPPLIERS = TableSpec(
    "supplier_master",
    {
        "supplier_id": TEXT,
        "supplier_name": TEXT,
        "country": TEXT,
        "region": TEXT,
        "city": TEXT,
        "primary_category": TEXT,
        "onboarded_date": DATE,
        "usmca_qualifying": TEXT,
    },
    required=("supplier_id", "supplier_name", "country", "region", "primary_category"),
)
TARIFFS = TableSpec(
    "tariff_reference",
    {
        "row_seq": LONG,
        "country": TEXT,
        "hs_code": TEXT,
        "product_category": TEXT,
        "base_mfn_rate": RATE,
        "section_301_rate": RATE,
        "section_122_surcharge": RATE,
        "usmca_qualifying": TEXT,
        "base_effective_rate": RATE,
    },
    required=("country", "hs_code", "base_effective_rate"),
)
SCENARIOS = TableSpec(
    "tariff_scenarios",
    {
        "scenario_name": TEXT,
        "adjustment_type": TEXT,
        "adjustment_value": RATE,
        "description": TEXT,
    },
    required=("scenario_name", "adjustment_type", "adjustment_value"),
)
DEFECTS = TableSpec(
    "quality_defects",
    {
        "defect_id": TEXT,
        "po_id": TEXT,
        "supplier_id": TEXT,
        "defect_type": TEXT,
        "defect_qty": INT,
        "detected_date": DATE,
        "resolution": TEXT,
    },
    required=("defect_id", "po_id", "supplier_id", "defect_qty"),
)
HISTORY = TableSpec(
    "scorecard_history",
    {
        "entry_no": LONG,
        "run_no": LONG,
        "snapshot_tag": TEXT,
        "recorded_at": TIMESTAMP,
        "supplier_id": TEXT,
        "supplier_name": TEXT,
        "composite_risk_score": SCORE,
        "rag_status": TEXT,
        "on_time_rate": RATE,
        "defect_rate_pct": RATE,
        "tariff_exposure_pct": RATE,
    },
    required=("entry_no", "run_no", "snapshot_tag", "recorded_at", "supplier_id"),
)
# The history schema as written by this library. Exposure, and therefore the score, has no upper
# bound, so the decimals use a higher precision.
STORED_HISTORY = TableSpec(
    HISTORY.name,
    {
        name: DecimalType(18, dtype.scale) if isinstance(dtype, DecimalType) else dtype
        for name, dtype in HISTORY.columns.items()
    },
    HISTORY.required,
)
# Snapshots store the full scorecard. The extra columns are null in imported and older snapshots.
SNAPSHOTS = TableSpec(
    HISTORY.name,
    STORED_HISTORY.columns
    | dict.fromkeys(("country", "region", "primary_category"), TEXT)
    | dict.fromkeys(
        ("delivered_pos", "in_transit_pos", "on_time_pos", "defect_pos"), LONG
    )
    | dict.fromkeys(("avg_lead_time_days", "median_lead_time_days"), DOUBLE)
    | dict.fromkeys(("lead_time_stdev_days", "avg_customs_days"), DOUBLE)
    | dict.fromkeys(
        ("total_base_spend", "total_landed_spend", "tariff_dollars"), SPEND
    ),
    HISTORY.required,
)
UPDATES = TableSpec(
    "po_updates",
    {"update_id": LONG, **ORDER_COLUMNS, "changed_at": TIMESTAMP},
    required=("update_id", *PURCHASE_ORDERS.required, "changed_at"),
)
REVISIONS = _all_required_spec(
    "tariff_revisions",
    {
        "revision_id": LONG,
        "country": TEXT,
        "hs_code": TEXT,
        "effective_date": DATE,
        "base_effective_rate": RATE,
        "published_at": TIMESTAMP,
    },
)
ORDER_LINES = _all_required_spec(
    "po_csv_lines", {"file_name": TEXT, "line_no": LONG, "line_text": TEXT}
)

# The five inputs of the scorecard job, keyed by the name used for CSV exports and in SQL.
INPUTS = {
    "suppliers": SUPPLIERS,
    "purchase_orders": PURCHASE_ORDERS,
    "tariff_reference": TARIFFS,
    "tariff_scenarios": SCENARIOS,
    "quality_defects": DEFECTS,
}
