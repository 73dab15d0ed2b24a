"""Publish versioned datasets atomically.

Each write goes to a new numbered subfolder and is committed by creating an empty marker file.
This needs no atomic rename, so it also works on object stores. A dataset is replaced by
publishing a newer version: no data is overwritten or deleted, so readers of the old version
are unaffected. Each folder supports only one writer at a time.

External tools locate a dataset through the ``_CURRENT`` pointer file, which contains the name of
the most recently published subfolder.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from quayside.sources import files

MARKER_FILE = "_PUBLISHED"
POINTER_FILE = "_CURRENT"
LABEL_PATTERN = r"[A-Za-z0-9_.-]+"
# The label of a version that supersedes all earlier versions.
DATA_FOLDER = "data"
VERSION_FOLDER_PATTERN = re.compile(
    rf"v(?P<number>\d+)-[0-9a-f]{{8}}-(?P<label>{LABEL_PATTERN})"
)


@dataclass(frozen=True)
class Version:
    """A published subfolder. Its label lets a restarted job detect writes it already committed."""

    number: int
    label: str
    path: str


class VersionStore:
    """Manages the published versions of a dataset."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def newest_first(self) -> Iterator[Version]:
        """Yield published versions, newest first. Raise if the folder has unrecognized entries."""
        versions = [
            self._parse(path) for path in files.list_paths(self.spark, self.folder)
        ]
        for version in sorted(versions, key=lambda version: -version.number):
            if files.exists(self.spark, f"{version.path}/{MARKER_FILE}"):
                yield version

    def latest(self) -> Version | None:
        """Return the latest published version, if any."""
        return next(self.newest_first(), None)

    def current_path(self) -> str:
        """Return the path of the latest published version."""
        latest = self.latest()
        if latest is None:
            raise FileNotFoundError(f"nothing has been published in {self.folder}")
        return latest.path

    def labelled(self, label: str) -> Version | None:
        """Return the latest version published with ``label``, if any."""
        return next(
            (version for version in self.newest_first() if version.label == label), None
        )

    def publish(self, label: str = DATA_FOLDER) -> AbstractContextManager[str]:
        """Yield a path to write to, and publish it if the ``with`` block succeeds."""
        return self.publish_after(self.latest(), label)

    @contextmanager
    def publish_after(self, latest: Version | None, label: str) -> Iterator[str]:
        """Like ``publish``, for a caller that has just looked up the latest version."""
        if not re.fullmatch(LABEL_PATTERN, label):
            raise ValueError(
                f"{label!r} may only hold ASCII letters, digits, '_', '.' and '-'"
            )
        pointer_path = f"{self.folder}/{POINTER_FILE}"
        expected_pointer = files.read_text(self.spark, pointer_path)
        version_no = latest.number + 1 if latest else 1
        path = f"{self.folder}/v{version_no:08d}-{uuid.uuid4().hex[:8]}-{label}"
        yield path
        if files.read_text(self.spark, pointer_path) != expected_pointer:
            raise RuntimeError(
                f"another job published to {self.folder} meanwhile; run again"
            )
        self.commit(path)
        files.write_pointer_atomically(
            self.spark, pointer_path, files.base_name(path).encode()
        )

    def commit(self, path: str) -> None:
        """Create the marker file that atomically makes a written version visible."""
        files.create(self.spark, f"{path}/{MARKER_FILE}")

    def _parse(self, path: str) -> Version:
        match = VERSION_FOLDER_PATTERN.fullmatch(files.base_name(path))
        if match is None:
            raise ValueError(
                f"{self.folder} holds {path}, which is not a version of a result"
            )
        return Version(int(match["number"]), match["label"], path)
