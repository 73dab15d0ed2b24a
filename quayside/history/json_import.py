"""Import snapshot history from nested JSON documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from quayside.functions.numbers import coalesce_zero
from quayside.functions.records import alias_columns
from quayside.history.changes import COMPARED_METRICS
from quayside.history.store import SnapshotHistory
from quayside.sources import files
from quayside.sources.schemas import STORED_HISTORY, build_schema
from quayside.sources.tables import create_empty_df

RUN_FIELDS = ("run_no", "snapshot_tag", "recorded_at")
RECORD_FIELDS = [name for name in STORED_HISTORY.columns if name not in RUN_FIELDS]
# Record field names in a single-file history. Lowercased, they match the table's column names.
TITLE_CASE_FIELDS = (
    "Supplier_ID",
    "Supplier_Name",
    "Composite_Risk_Score",
    "RAG_Status",
    "On_Time_Rate",
    "Defect_Rate_Pct",
    "Tariff_Exposure_Pct",
)


def _read_documents(
    spark: SparkSession, path: str, fields: list[str], multi_line: bool
) -> DataFrame:
    record_schema = build_schema(
        {name: STORED_HISTORY.columns[name.lower()] for name in fields}
    )
    run_columns = {name: STORED_HISTORY.columns[name] for name in RUN_FIELDS}
    schema = build_schema({**run_columns, "scorecard": ArrayType(record_schema)})
    if not files.exists(spark, path):
        return create_empty_df(spark, schema)
    reader = spark.read.options(
        mode="FAILFAST", ignoreCorruptFiles=False, multiLine=multi_line
    )
    return reader.schema(schema).json(path)


def read_json_history(spark: SparkSession, path: str) -> DataFrame:
    """Read records from JSON Lines documents, each with ``RUN_FIELDS`` and a ``scorecard`` array.

    A run may span any number of documents and files. A missing path returns an empty DataFrame,
    and a malformed document fails the job.
    """
    documents = _read_documents(spark, path, RECORD_FIELDS, multi_line=False)
    return documents.select(*RUN_FIELDS, F.inline("scorecard"))


def read_json_array_history(spark: SparkSession, path: str) -> DataFrame:
    """Read records with ``TITLE_CASE_FIELDS`` from a single JSON file that lists runs in order.

    Desktop tools use this format. It has no run or entry numbers, so both are derived from
    position. The file is not splittable and is read by a single task.
    """
    if len(files.list_file_sizes(spark, path)) > 1:
        raise ValueError(f"{path} is not a single file")
    documents = _read_documents(spark, path, list(TITLE_CASE_FIELDS), multi_line=True)
    return (
        documents.withColumn("run_no", F.monotonically_increasing_id() + 1)
        .select(*RUN_FIELDS, F.posexplode("scorecard").alias("position", "record"))
        .select(
            *RUN_FIELDS,
            (F.shiftleft("run_no", 32) + F.col("position")).alias("entry_no"),
            *[F.col("record")[name].alias(name.lower()) for name in TITLE_CASE_FIELDS],
        )
    )


def flatten(records: DataFrame) -> DataFrame:
    """Keep the latest record per run and supplier, counting dropped duplicates in ``superseded``.

    Null scores and rates become 0. A null run number, supplier ID or entry number fails the job.
    """

    def require(name: str) -> Column:
        return F.coalesce(name, F.raise_error(f"a history record has no {name}")).alias(
            name
        )

    key_columns = ("run_no", "supplier_id")
    data = F.struct(*[name for name in records.columns if name not in key_columns])
    return (
        records.groupBy(*map(require, key_columns))
        .agg(
            *alias_columns(
                record=F.max_by(data, require("entry_no")), superseded=F.count("*") - 1
            )
        )
        .select(*key_columns, "record.*", "superseded")
        .withColumns({name: coalesce_zero(name) for name in COMPARED_METRICS.values()})
    )


def import_history(records: DataFrame, folder: str) -> DataFrame:
    """Seed a new history for later refreshes with deduplicated records; return the stored rows."""
    history = SnapshotHistory(records.sparkSession, folder)
    history.start_from(flatten(records))
    return records.sparkSession.read.parquet(history.versions.current_path())
