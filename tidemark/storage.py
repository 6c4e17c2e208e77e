"""Manage folders and small files on storage shared by all executors.

All I/O uses the session's Hadoop file systems, so any path Spark can write to is supported.
Only scratch folders are ever deleted. Superseded output is archived.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tidemark.errors import DefinitionError

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"
SUPERSEDED = "_superseded"

_intermediates: ContextVar[list[ScratchFolder]] = ContextVar("intermediates")


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder configured for intermediate data.

    The setting is required except in local mode, which falls back to a temporary directory.
    """
    root = (
        spark.conf.get(SHARED_FOLDER_CONF_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise DefinitionError(
            f"set {SHARED_FOLDER_CONF_KEY} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-"))
    return spark.sparkContext.getCheckpointDir()


def generate_unique_path(spark: SparkSession, label: str) -> str:
    """Return a new, unique path under the shared folder."""
    return f"{shared_root(spark)}/tidemark/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` in the shared folder so it is computed once and survives executor loss."""
    folder = ScratchFolder(df.sparkSession, label)
    _intermediates.get([]).append(folder)
    return write_table(df, folder.uri)


@contextmanager
def releasing_intermediates() -> Iterator[None]:
    """On exit, delete the tables that this thread materialized inside the block.

    Write or collect results inside the block, since they may depend on those tables.
    """
    token = _intermediates.set(scratch_folders := [])
    try:
        yield
    finally:
        _intermediates.reset(token)
        for folder in scratch_folders:
            folder.discard()


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as a new Parquet table and read it back. Fails if the path already exists."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Folder:
    """Hadoop file system wrapper for small files under a root path."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._path_class = getattr(jvm, "org.apache.hadoop.fs.Path")
        root = self._path_class(path)
        self._files = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.uri: str = self._files.makeQualified(root).toString()

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._files.mkdirs(self._path_class(self.uri))

    def exists(self, name: str) -> bool:
        """Check whether the file or folder exists."""
        return self._files.exists(self._path(name))

    def matching(self, pattern: str) -> list[str]:
        """Return the relative paths that match a glob pattern."""
        statuses = self._files.globStatus(self._path(pattern)) or []
        return [
            status.getPath().toString().removeprefix(f"{self.uri}/")
            for status in statuses
        ]

    def size(self, name: str = "") -> int:
        """Return the total size in bytes of a file or subfolder, or of this folder by default."""
        return self._files.getContentSummary(self._path(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create or overwrite a small text file. Not safe with concurrent readers."""
        stream = self._files.create(self._path(name), True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or folder. Fails if the target already exists."""
        target = self._path(new_name)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(
            self._path(name), target
        ):
            raise OSError(f"could not rename {name} to {new_name} in {self.uri}")

    def set_aside(self, name: str) -> None:
        """Archive any existing output at `name` to a folder that readers ignore."""
        if self.exists(name):
            self.rename(name, f"{SUPERSEDED}/{uuid.uuid4().hex}/{name}")

    def _path(self, name: str):
        return self._path_class(f"{self.uri}/{name}")


class ScratchFolder(Folder):
    """A temporary folder on shared storage. Its unique path makes it safe for its owner to delete."""

    def __init__(self, spark: SparkSession, label: str):
        super().__init__(spark, generate_unique_path(spark, label))

    def discard(self) -> None:
        """Delete the folder recursively."""
        self._files.delete(self._path_class(self.uri), True)
