"""Read the input tables from a folder."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cached_property, wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.settings import Settings
from quayside.sources import files, schemas
from quayside.sources.parquet_files import CODEC
from quayside.sources.versions import Version, VersionStore

# Output subfolders for the loaded tables and the snapshots.
WAREHOUSE_FOLDER = "warehouse"
HISTORY_FOLDER = "history"
# The table that the scorecard job writes alongside its five inputs.
CLEAN_ORDERS_TABLE = "clean_orders"
ORIGIN_COLUMNS = ("country", "region", "known_supplier")
SETTINGS_FILE = "settings.json"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    null_cols = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*null_cols).filter(F.lit(False))


def table_path(folder: str, name: str) -> str:
    """Return the path of the Parquet file or folder for table ``name``."""
    return f"{folder}/{name}.parquet"


def write_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as a new table in ``folder`` and read it back."""
    df.write.parquet(table_path(folder, name), compression=CODEC)
    return df.sparkSession.read.schema(df.schema).parquet(table_path(folder, name))


def read_snapshots(
    spark: SparkSession,
    versions: Iterable[Version],
    spec: schemas.TableSpec = schemas.STORED_HISTORY,
) -> DataFrame:
    """Read history versions, failing on corrupt or missing files regardless of session config."""
    schema = spec.schema
    paths = [version.path for version in versions]
    if not paths:
        return create_empty_df(spark, schema)
    strict_reader = spark.read.options(
        ignoreCorruptFiles=False, ignoreMissingFiles=False
    )
    return strict_reader.schema(schema).parquet(*paths)


@dataclass(frozen=True)
class Tables:
    """Lazily loaded source tables for reports.

    ``folder`` contains one ``NAME.parquet`` per table. It may also be an output folder of the
    scorecard job, in which case that job's latest load and snapshot history are used.
    """

    spark: SparkSession
    folder: str

    @cached_property
    def _last_load(self) -> Version | None:
        return VersionStore(self.spark, f"{self.folder}/{WAREHOUSE_FOLDER}").latest()

    def _path(self, name: str) -> str:
        return table_path(
            self._last_load.path if self._last_load else self.folder, name
        )

    def _checked(self, spec: schemas.TableSpec) -> DataFrame:
        df = self.spark.read.parquet(self._path(spec.name))
        spec.check_stored(df.columns, origin=self._path(spec.name))
        return df

    def read(self, spec: schemas.TableSpec) -> DataFrame:
        """Read a table with its declared schema; raise if a required column is missing."""
        self._checked(spec)
        return self.spark.read.schema(spec.schema).parquet(self._path(spec.name))

    def inputs(self) -> dict[str, DataFrame]:
        """Return the five inputs of the scorecard job, preserving any extra columns."""
        return {
            name: spec.conform(self._checked(spec))
            for name, spec in schemas.INPUTS.items()
        }

    @cached_property
    def settings(self) -> Settings:
        """The settings used for the latest load, or the defaults."""
        last_load = self._last_load
        text = last_load and files.read_text(
            self.spark, f"{last_load.path}/{SETTINGS_FILE}"
        )
        return Settings.from_json(text) if text else Settings()

    @cached_property
    def _stored_orders(self) -> DataFrame | None:
        if self._last_load and files.exists(self.spark, self._path(CLEAN_ORDERS_TABLE)):
            return self.spark.read.parquet(self._path(CLEAN_ORDERS_TABLE))
        return None

    @cached_property
    def stored_clean_orders(self) -> DataFrame | None:
        """The clean orders, if they were published with the raw orders."""
        orders = self._stored_orders
        return None if orders is None else orders.drop(*ORIGIN_COLUMNS)

    @cached_property
    def stored_orders_with_origin(self) -> DataFrame | None:
        """The clean orders with their ``ORIGIN_COLUMNS``, if the load wrote those columns."""
        orders = self._stored_orders
        return (
            orders
            if orders is not None and {*ORIGIN_COLUMNS} <= {*orders.columns}
            else None
        )

    @cached_property
    def submissions(self) -> DataFrame:
        """The raw order export: one row per order submission."""
        return self.read(schemas.PURCHASE_ORDERS)

    @cached_property
    def suppliers(self) -> DataFrame:
        """One row per supplier."""
        return self.read(schemas.SUPPLIERS)

    @cached_property
    def tariffs(self) -> DataFrame:
        """Manually maintained baseline duty per origin and HS code; may have duplicate keys."""
        return self.read(schemas.TARIFFS)

    @cached_property
    def scenarios(self) -> DataFrame:
        """One row per what-if scenario."""
        return self.read(schemas.SCENARIOS)

    @cached_property
    def defects(self) -> DataFrame:
        """The inspection log; rows that share a ``defect_id`` are duplicates."""
        return self.read(schemas.DEFECTS)

    @cached_property
    def history(self) -> DataFrame:
        """Historical scorecards: one row per run and supplier, with some duplicates."""
        if self._last_load is None:
            return self.read(schemas.HISTORY)
        versions = VersionStore(self.spark, f"{self.folder}/{HISTORY_FOLDER}")
        return read_snapshots(self.spark, versions.newest_first())

    @cached_property
    def updates(self) -> DataFrame:
        """Change records since the export, each a full after-image of an order."""
        return self.read(schemas.UPDATES)

    @cached_property
    def revisions(self) -> DataFrame:
        """Effective-dated changes to the baseline duty."""
        return self.read(schemas.REVISIONS)

    @cached_property
    def order_lines(self) -> DataFrame:
        """Unparsed order files from branch sites: one row per line."""
        return self.read(schemas.ORDER_LINES)


def follows_settings(report: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Default a report's ``model`` and ``domestic_country`` to the settings stored in its folder.

    This keeps a report on a run's output consistent with that run's scorecard.
    """
    signature = inspect.signature(report)

    @wraps(report)
    def wrapper(spark: SparkSession, data_dir: str, *args, **kwargs) -> DataFrame:
        settings = Tables(spark, data_dir).settings
        stored = {"model": settings.risk, "domestic_country": settings.domestic_country}
        defaults = {
            name: value
            for name, value in stored.items()
            if name in signature.parameters
        }
        return report(
            **defaults | signature.bind(spark, data_dir, *args, **kwargs).arguments
        )

    return wrapper
