"""Directory listing and marker file helpers, using the same Hadoop file system as Spark."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

HIDDEN_PREFIXES = ("_", ".")
# File systems that expose partially written files. Object stores only expose complete files.
NON_ATOMIC_WRITE_SCHEMES = ("file", "hdfs", "viewfs", "webhdfs", "abfs", "abfss")


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def list_file_sizes(spark: SparkSession, path: str) -> dict[str, int]:
    """Map a directory's entries to their sizes in bytes, sorted by path.

    Entries that Spark treats as hidden are excluded. A file path returns just that file, and a
    missing path returns an empty dict.
    """
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        return {}
    entries = (
        (status.getPath().toString(), status.getLen())
        for status in fs.listStatus(hadoop_path)
    )
    return {
        entry: size
        for entry, size in sorted(entries)
        if not base_name(entry).startswith(HIDDEN_PREFIXES)
    }


def list_paths(spark: SparkSession, path: str) -> list[str]:
    """List the same paths as ``list_file_sizes``, using a constant number of JVM calls."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        return []
    entries = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    joined_paths = spark._jvm.scala.Predef.genericWrapArray(entries).mkString("\0")
    paths = sorted(filter(None, joined_paths.split("\0")))
    return [
        entry for entry in paths if not base_name(entry).startswith(HIDDEN_PREFIXES)
    ]


def base_name(path: str) -> str:
    """Return the last segment of a path or URL."""
    return path.rpartition("/")[2]


def source_file_name() -> Column:
    """Return the source file name of each row in a file scan.

    Spark URL-encodes the name but leaves plus signs literal, so they must not decode to spaces.
    """
    return F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, including the file system scheme."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def create(
    spark: SparkSession, path: str, content: bytes = b"", overwrite: bool = False
) -> None:
    """Create a small file. Fail if it already exists, unless ``overwrite`` is set."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.create(hadoop_path, overwrite)) as stream:
        stream.write(content)


def write_pointer_atomically(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically overwrite a pointer file. If the writer crashes, the old content is preserved."""
    fs, hadoop_path = _resolve(spark, path)
    if fs.getUri().getScheme() not in NON_ATOMIC_WRITE_SCHEMES:
        create(spark, path, content, overwrite=True)
        return
    hadoop = spark._jvm.org.apache.hadoop.fs
    temp_path = hadoop.Path(hadoop_path.getParent(), f"_draft-{uuid.uuid4().hex}")
    create(spark, temp_path.toString(), content)
    # A plain rename only overwrites an existing file on the local file system.
    if not fs.rename(temp_path, hadoop_path):
        rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        rename_options[0] = hadoop.Options.Rename.OVERWRITE
        file_context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
        file_context.rename(temp_path, hadoop_path, rename_options)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small UTF-8 file, or return None if it does not exist."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


class TemporaryFolder:
    """A randomly named temporary directory, deleted by ``discard`` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.path = f"{parent.rstrip('/')}/quayside-{uuid.uuid4().hex}"
        self._system, self._location = _resolve(spark, self.path)
        if self._system.exists(self._location) or not self._system.mkdirs(
            self._location
        ):
            raise FileExistsError(f"cannot create {self.path} as a new folder")
        self._system.deleteOnExit(self._location)

    def discard(self) -> None:
        """Recursively delete the directory created by this instance."""
        self._system.cancelDeleteOnExit(self._location)
        self._system.delete(self._location, True)


@contextmanager
def text_lines(spark: SparkSession, path: str) -> Iterator[Iterator[str]]:
    """Open a plain or compressed UTF-8 file as a lazy iterator for inspecting its first lines."""
    jvm = spark._jvm
    fs, hadoop_path = _resolve(spark, path)
    codec_factory = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        fs.getConf()
    )
    codec = codec_factory.getCodec(hadoop_path)
    stream = fs.open(hadoop_path)
    try:
        if codec is not None:
            stream = codec.createInputStream(stream)
        reader = jvm.java.io.BufferedReader(
            jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        yield (line + "\n" for line in iter(reader.readLine, None))
    finally:
        stream.close()
