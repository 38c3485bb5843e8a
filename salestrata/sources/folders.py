"""Utilities for folders and small files on any file system that Spark can access."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Folders created by this process. The library never deletes any others.
_claimed_paths: set[str] = set()


class Folder:
    """A folder on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def _locate(self, name: str = ""):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _matches(self, pattern: str):
        fs, path = self._locate(pattern)
        return fs.globStatus(path) or []

    def uri(self) -> str:
        """Return the fully qualified URI, for readers unaware of Spark's default file system."""
        fs, path = self._locate()
        return fs.makeQualified(path).toUri().toASCIIString().rstrip("/")

    def contains(self, name: str) -> bool:
        fs, path = self._locate(name)
        return fs.exists(path)

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted entry names matching a glob, or ``[]`` if the folder does not exist."""
        return [entry.getPath().getName() for entry in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last name in ``names(pattern)`` without fetching the others."""
        entries = self._matches(pattern)
        return entries[len(entries) - 1].getPath().getName() if entries else None

    def read_text(self, name: str) -> str:
        fs, path = self._locate(name)
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _draft(self, fs, text: str):
        _, temp_path = self._locate(f"draft-{uuid.uuid4().hex}")
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return temp_path

    def create_text(self, name: str, text: str) -> None:
        """Create a file atomically. Raise ``FileExistsError`` if it already exists."""
        fs, path = self._locate(name)
        if fs.exists(path) or not fs.rename(self._draft(fs, text), path):
            raise FileExistsError(f"{self.path}/{name}")

    def replace_text(self, name: str, text: str) -> None:
        """Create or overwrite a file using a rename, which is atomic on HDFS and local disks."""
        fs, path = self._locate(name)
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        if fs.getUri().getScheme() == "file":
            # Bypass Hadoop's checksum sidecar file, since two files cannot be replaced atomically.
            raw_fs = hadoop.RawLocalFileSystem()
            raw_fs.initialize(fs.getUri(), fs.getConf())
            if not raw_fs.rename(self._draft(raw_fs, text), path):
                raise OSError(f"cannot replace {self.path}/{name}")
            return
        rename_options = self.spark.sparkContext._gateway.new_array(
            hadoop.Options.Rename, 1
        )
        rename_options[0] = hadoop.Options.Rename.OVERWRITE
        file_context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
        file_context.rename(self._draft(fs, text), path, rename_options)

    def move_to(self, target: Folder) -> None:
        (fs, path), (_, destination) = self._locate(), target._locate()
        if not (fs.mkdirs(destination.getParent()) and fs.rename(path, destination)):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def claim(self, prefix: str) -> Folder:
        """Reserve a uniquely named subfolder that this process may write to and later delete."""
        folder = self / f"{prefix}{uuid.uuid4().hex}"
        _claimed_paths.add(folder.path)
        return folder

    def discard(self) -> bool:
        """Delete the folder if this process claimed it, and return whether it was deleted."""
        if self.path not in _claimed_paths:
            return False
        fs, path = self._locate()
        fs.delete(path, True)
        fs.cancelDeleteOnExit(path)
        _claimed_paths.remove(self.path)
        return True

    @contextmanager
    def discarded_on_failure(self) -> Iterator[None]:
        try:
            yield
        except Exception:
            self.discard()
            raise

    @classmethod
    def scratch(cls, spark: SparkSession) -> Folder:
        """Create a temporary folder that all executors can access, deleted on application exit."""
        folder = cls(spark, _shared_root(spark)).claim("salestrata-")
        fs, path = folder._locate()
        fs.mkdirs(path)
        fs.deleteOnExit(path)
        return folder


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return f"file://{tempfile.gettempdir()}"


def _write_and_read_back(rows: DataFrame, scratch: Folder) -> DataFrame:
    path = (scratch / "rows").path
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch space and read it back.

    This truncates its lineage in a way that survives executor loss, and gives the optimizer
    accurate size statistics.
    """
    return _write_and_read_back(rows, Folder.scratch(rows.sparkSession))


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the scratch folder on block exit, for long-running jobs."""
    scratch = Folder.scratch(rows.sparkSession)
    try:
        yield _write_and_read_back(rows, scratch)
    finally:
        scratch.discard()


class IterationCheckpointer:
    """Materialize each iteration's result, then delete the previous checkpoint."""

    def __init__(self) -> None:
        self._held: Folder | None = None

    def __call__(self, rows: DataFrame) -> DataFrame:
        previous_folder, self._held = self._held, Folder.scratch(rows.sparkSession)
        checkpointed_df = _write_and_read_back(rows, self._held)
        if previous_folder:
            previous_folder.discard()
        return checkpointed_df
