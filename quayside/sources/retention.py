"""Find published versions that have expired. Deleting them is left to the operator."""

from __future__ import annotations

from pyspark.sql import SparkSession

from quayside.sources import files
from quayside.sources.keyed_table import MANIFEST_FILE, Manifest
from quayside.sources.last_run import announced_outputs
from quayside.sources.versions import DATA_FOLDER, Version, VersionStore


def find_expired_versions(
    spark: SparkSession, folder: str, keep: int = 1
) -> list[Version]:
    """Return the versions in ``folder`` that are not needed to read the newest ``keep`` versions.

    For the scorecard job's output folder, this covers all of its outputs. Versions written by the
    last completed run never expire, nor do those of an append-only dataset such as the history.
    """
    if keep < 1:
        raise ValueError("the current version must be kept")
    folder = files.qualify_path(spark, folder)
    if outputs := announced_outputs(spark, folder):
        paths = [f"{folder}/{name}" for name in outputs]
        return [
            version
            for path in paths
            for version in find_expired_versions(spark, path, keep)
        ]

    last_run_outputs = announced_outputs(spark, folder.rpartition("/")[0])
    in_use = set(map(files.base_name, last_run_outputs.values()))
    versions = list(VersionStore(spark, folder).newest_first())
    for version in versions[:keep]:
        if files.exists(spark, f"{version.path}/{MANIFEST_FILE}"):
            parts = Manifest.of(spark, version).parts
            in_use |= {layer.path.partition("/")[0] for part in parts for layer in part}
        elif version.label != DATA_FOLDER:
            return []
    return [
        version
        for version in versions[keep:]
        if files.base_name(version.path) not in in_use
    ]
