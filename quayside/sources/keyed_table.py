"""A Parquet table with one row per key that supports batch upserts."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from itertools import chain, takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.operators.joins import join_null_safe
from quayside.operators.sieve import (
    prefilter_by_keys,
    deduplicate_by_key,
    should_use_bloom_filter,
)
from quayside.operators.sizes import fits_broadcast, is_large_input
from quayside.operators.top_rows import top_n_per_key
from quayside.sources import files
from quayside.sources.parquet_files import MAX_OPEN_FILES, write_partitioned
from quayside.sources.tables import create_empty_df
from quayside.sources.versions import Version, VersionStore

MANIFEST_FILE = "_CONTENTS.json"
PART, VERSION = "table_part", "table_version"
MAX_CHANGE_SETS = 8


class Layer(NamedTuple):
    """One version's data for a partition: its path relative to the table folder and row count."""

    path: str
    rows: int


@dataclass(frozen=True)
class Manifest:
    """The schema of a table version and the layers of each partition, oldest first."""

    schema: StructType
    parts: list[list[Layer]]

    @classmethod
    def of(cls, spark: SparkSession, version: Version) -> Manifest:
        """Load the manifest stored with ``version``."""
        text = files.read_text(spark, f"{version.path}/{MANIFEST_FILE}")
        if text is None:
            raise ValueError(f"{version.path} is not a version of a keyed table")
        payload = json.loads(text)
        parts = [[Layer(*layer) for layer in part] for part in payload["parts"]]
        return cls(StructType.fromJson(payload["schema"]), parts)

    def store(self, spark: SparkSession, path: str) -> None:
        """Write the manifest to a version directory that is about to be published."""
        text = json.dumps({"schema": self.schema.jsonValue(), "parts": self.parts})
        files.create(spark, f"{path}/{MANIFEST_FILE}", text.encode())


class KeyedTable:
    """A merge-on-read table, hash-partitioned by key, that stores change sets as layers.

    An upsert appends a layer to each affected partition, and a lookup reads only the partitions
    of its keys. When a partition has more than ``max_change_sets`` layers, the newest are
    compacted into one. An older layer is included only if it does not exceed their combined size,
    so compaction cost scales with the upserted data rather than the table size.

    Duplicate keys are resolved by last-write-wins. If write order must not matter, pass a
    ``combine`` function that reduces the rows to one per key and preserves the columns.

    ``part_by`` overrides the columns to partition by; their values must be constant for each key.
    The partition count, ``parts``, is fixed on the first write and defaults to one per core.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str],
        combine: Callable[[DataFrame], DataFrame] | None = None,
        max_change_sets: int = MAX_CHANGE_SETS,
        part_by: Sequence[str] = (),
        parts: int | None = None,
    ) -> None:
        self.spark = spark
        self.versions = VersionStore(spark, folder)
        self.key = list(key)
        self.part_by = list(part_by or key)
        self.combine = combine
        self.max_change_sets = max_change_sets
        self.parts = parts or spark.sparkContext.defaultParallelism

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return self.versions.latest() is not None

    def last_label(self) -> str | None:
        """Return the label of the latest write, used to detect replayed batches."""
        latest = self.versions.latest()
        return latest.label if latest else None

    def replace(self, df: DataFrame, label: str = "rows") -> DataFrame:
        """Overwrite the table with ``df`` and return the rows as stored."""
        with self._adding(
            df, label, self.versions.latest(), self._blank(df)
        ) as stored_df:
            return stored_df

    def upsert(self, df: DataFrame, label: str = "rows") -> DataFrame:
        """Upsert ``df``, which must have unique keys, and return its rows as stored."""
        with self.upserting(df, label) as stored_df:
            return stored_df

    def upserting(
        self, df: DataFrame, label: str = "rows"
    ) -> AbstractContextManager[DataFrame]:
        """Stage an upsert, yield the staged rows, and commit if the ``with`` block succeeds."""
        latest = self.versions.latest()
        manifest = Manifest.of(self.spark, latest) if latest else self._blank(df)
        return self._adding(df, label, latest, manifest)

    def read(
        self, as_of: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest snapshot, or the snapshot at version number ``as_of``.

        If ``near`` is given, read only the partitions that its ``part_by`` values hash to.
        Single-layer partitions skip deduplication, as do most unchanged rows of a large table.
        """
        manifest = self.contents(as_of)
        parts = manifest.parts if near is None else self._parts_of(near, manifest)
        unchanged_df = self._scan(
            manifest, (part[0] for part in parts if len(part) == 1)
        )
        changed_parts = [part for part in parts if len(part) > 1]
        if not changed_parts:
            return unchanged_df.drop(VERSION)
        base_df = self._scan(manifest, (part[0] for part in changed_parts))
        updates_df = self._scan(manifest, chain(*(part[1:] for part in changed_parts)))
        layers_df = base_df.union(updates_df)
        if should_use_bloom_filter(layers_df) and not fits_broadcast(updates_df):
            deduplicated_df = deduplicate_by_key(layers_df, self.key, self._one_per_key)
            return unchanged_df.drop(VERSION).unionByName(deduplicated_df)
        if fits_broadcast(keys_df := updates_df.select(*self.key)):
            # The changed keys are small enough to broadcast, so all other rows avoid a shuffle.
            unchanged_df = unchanged_df.union(
                join_null_safe(base_df, keys_df, self.key, "left_anti")
            )
            base_df = join_null_safe(base_df, keys_df, self.key, "left_semi")
            base_df = base_df.filter(F.lit(self.combine is not None))
        return unchanged_df.drop(VERSION).unionByName(
            self._one_per_key(base_df.union(updates_df))
        )

    def rows_for(self, batch_df: DataFrame, as_of: int | None = None) -> DataFrame:
        """Look up stored rows by the keys in ``batch_df``, which should be cheap to read twice."""
        manifest = self.contents(as_of)
        df = self._scan(manifest, chain(*self._parts_of(batch_df, manifest)))
        keys_df = batch_df.select(*self.key).distinct()
        return self._one_per_key(
            join_null_safe(
                prefilter_by_keys(df, keys_df), keys_df, self.key, "left_semi"
            )
        )

    def written_rows(self, near: DataFrame | None = None) -> DataFrame:
        """Scan the same layers as ``read`` without deduplicating, keeping superseded rows."""
        manifest = self.contents()
        parts = manifest.parts if near is None else self._parts_of(near, manifest)
        return self._scan(manifest, chain(*parts)).drop(VERSION)

    def keys_written_after(self, version_number: int) -> DataFrame:
        """Return the distinct keys upserted after ``version_number``; a later write must exist."""
        newer_versions = takewhile(
            lambda version: version.number > version_number,
            self.versions.newest_first(),
        )
        reader = self.spark.read.schema(self.contents().schema).option(
            "recursiveFileLookup", True
        )
        written_df = reader.parquet(
            *[f"{version.path}/written" for version in newer_versions]
        )
        return written_df.select(*self.key).distinct()

    def contents(self, as_of: int | None = None) -> Manifest:
        """Return the latest manifest, or the manifest at version number ``as_of``."""
        for version in self.versions.newest_first():
            if as_of is None or version.number <= as_of:
                return Manifest.of(self.spark, version)
        raise FileNotFoundError(
            f"no table has been published in {self.versions.folder}"
        )

    def _blank(self, df: DataFrame) -> Manifest:
        return Manifest(df.schema.toNullable(), [[] for _ in range(self.parts)])

    @contextmanager
    def _adding(
        self, df: DataFrame, label: str, latest: Version | None, manifest: Manifest
    ) -> Iterator[DataFrame]:
        version_number = latest.number + 1 if latest else 1
        with self.versions.publish_after(latest, label) as path:
            version_dir = files.base_name(path)
            new_layers = self._write(
                df, manifest, f"{version_dir}/written", version_number
            )
            parts_to_compact = [
                part for part in manifest.parts if len(part) > self.max_change_sets
            ]
            if parts_to_compact:
                compacted_df = self._one_per_key(
                    self._scan(
                        manifest, chain(*map(_pop_layers_to_compact, parts_to_compact))
                    )
                )
                self._write(
                    compacted_df, manifest, f"{version_dir}/merged", version_number
                )
            manifest.store(self.spark, path)
            yield self._scan(manifest, new_layers).drop(VERSION)

    def _write(
        self, df: DataFrame, manifest: Manifest, relative_path: str, version_number: int
    ) -> list[Layer]:
        """Write a new layer for each partition with rows in ``df`` and append it to the manifest."""
        path = f"{self.versions.folder}/{relative_path}"
        output_df = df.to(manifest.schema).withColumns(
            {VERSION: F.lit(version_number), PART: self._part(manifest)}
        )
        # Rebalancing by partition only serves to avoid small files, which large tasks don't write.
        if len(manifest.parts) >= MAX_OPEN_FILES or not is_large_input(df):
            output_df = output_df.hint("rebalance", PART)
        write_partitioned(output_df, PART, path)
        layers = []
        counts_df = (
            self.spark.read.schema(output_df.schema).parquet(path).groupBy(PART).count()
        )
        for part_id, row_count in counts_df.collect():
            layers.append(Layer(f"{relative_path}/{PART}={part_id}", row_count))
            manifest.parts[part_id].append(layers[-1])
        return layers

    def _part(self, manifest: Manifest) -> Column:
        hash_cols = [
            F.col(name).cast(manifest.schema[name].dataType) for name in self.part_by
        ]
        return F.pmod(F.xxhash64(*hash_cols), F.lit(len(manifest.parts))).cast("int")

    def _parts_of(self, batch_df: DataFrame, manifest: Manifest) -> list[list[Layer]]:
        part_id_rows = batch_df.select(self._part(manifest)).distinct().collect()
        return [manifest.parts[part_id] for (part_id,) in part_id_rows]

    def _scan(self, manifest: Manifest, layers: Iterable[Layer]) -> DataFrame:
        schema = StructType(list(manifest.schema)).add(VERSION, "integer")
        paths = [f"{self.versions.folder}/{layer.path}" for layer in layers]
        if not paths:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _one_per_key(self, df: DataFrame) -> DataFrame:
        if self.combine is not None:
            return self.combine(df.drop(VERSION))
        return top_n_per_key(df, self.key, [F.desc(VERSION)]).drop(VERSION)


def _pop_layers_to_compact(part: list[Layer]) -> list[Layer]:
    """Pop the two newest layers, then older ones while each is no larger than the total popped."""
    popped = [part.pop()]
    while part and (
        part[-1].rows <= sum(layer.rows for layer in popped) or len(popped) == 1
    ):
        popped.append(part.pop())
    return popped
