"""File utilities for any Hadoop-compatible file system."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.functions import regexp_replace


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, which resolves the same way on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def require_absent(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if ``path`` already exists."""
    if exists(spark, path):
        raise FileExistsError(f"{path} already exists")


def list_files(spark: SparkSession, path: str) -> dict[str, int]:
    """Map glob-escaped data file paths to sizes for a file, directory or glob. Reads no content."""
    listing = spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
    escaped_path = regexp_replace("path", r"[\\*?\[\]{}]", r"\\$0")
    return dict(listing.select(escaped_path, "length").collect())


def total_size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of a file, directory or glob."""
    fs, pattern = _resolve_hadoop_path(spark, path)
    return sum(
        fs.getContentSummary(status.getPath()).getLength()
        for status in fs.globStatus(pattern)
    )


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Rename a file or directory, failing if ``destination`` already exists."""
    require_absent(spark, destination)
    fs, destination_path = _resolve_hadoop_path(spark, destination)
    fs.mkdirs(destination_path.getParent())
    if not fs.rename(_resolve_hadoop_path(spark, source)[1], destination_path):
        raise OSError(f"could not move {source} to {destination}")


class TemporaryFolder:
    """A uniquely named directory that is deleted on :meth:`close` or at application exit."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = posixpath.join(parent, f"{prefix}-{uuid.uuid4().hex}")
        self._fs, self._folder = _resolve_hadoop_path(spark, self.path)
        self._fs.mkdirs(self._folder)
        self._fs.deleteOnExit(self._folder)

    def close(self) -> None:
        """Delete the directory and its contents."""
        self._fs.delete(self._folder, True)
        self._fs.cancelDeleteOnExit(self._folder)


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging path and rename it to ``path`` if the block succeeds.

    Publishing is a single rename, so ``path`` never holds partial output. If ``path`` already
    exists, ``FileExistsError`` is raised before the block runs.
    """
    require_absent(spark, path)
    parent, name = posixpath.split(path.rstrip("/"))
    with closing(TemporaryFolder(spark, parent, ".draft")) as temp_dir:
        staging_path = posixpath.join(temp_dir.path, name)
        yield staging_path
        move(spark, staging_path, path)
