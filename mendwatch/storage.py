"""Shared storage utilities for small files, numbered versions and scratch space for intermediate results."""

import tempfile
from collections.abc import Iterator
from contextlib import closing, contextmanager
from itertools import count
from urllib.parse import unquote
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
VERSION_DIGITS = 10


class Location:
    """A path on any file system accessible through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def _hadoop(self, class_name: str):
        return getattr(self.spark._jvm, f"org.apache.hadoop.fs.{class_name}")

    def _resolve(self):
        path = self._hadoop("Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def data_files(self) -> list[str]:
        """Recursively list the data files under this folder, sorted by path."""
        file_uris = (
            self.spark.read.option("recursiveFileLookup", True)
            .text(self.path)
            .inputFiles()
        )
        return sorted(map(unquote, file_uris))

    def read_text(self) -> str:
        file_system, path = self._resolve()
        with closing(file_system.open(path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Create a small text file, failing if it already exists."""
        file_system, path = self._resolve()
        with closing(file_system.create(path, False)) as stream:
            stream.write(text.encode())

    def finished_or_new(self, name: str) -> "Location":
        """Return the subfolder of a successful Spark write for `name`, or an unused one for the next attempt."""
        candidates = (self / f"{name}-{attempt}" for attempt in count(1))
        return next(
            folder
            for folder in candidates
            if not folder.exists() or (folder / "_SUCCESS").exists()
        )

    def version(self, number: int) -> "Location":
        return self / f"v{number:0{VERSION_DIGITS}d}"

    def latest_version(self, known_version: int = 0) -> int:
        """Return the latest version published in this folder, or 0 if there is none.

        Versions are contiguous, so probing from `known_version` avoids a listing that grows with every commit.
        """
        if known_version and self.version(known_version).exists():
            return next(
                number
                for number in count(known_version)
                if not self.version(number + 1).exists()
            )
        file_system, pattern = (self / ("v" + "[0-9]" * VERSION_DIGITS))._resolve()
        statuses = file_system.globStatus(pattern)
        return (
            int(statuses[len(statuses) - 1].getPath().getName()[1:]) if statuses else 0
        )

    def publish(self, staged: "Location", version: int) -> None:
        """Publish a staged file or folder as `version` with a single rename, failing if that version exists."""
        target = self.version(version)
        try:
            staged.rename(target)
        except Py4JJavaError as error:
            if target.exists():
                raise FileExistsError(
                    f"another writer has published {target.path}"
                ) from error
            raise

    def rename(self, target: "Location", overwrite: bool = False) -> None:
        """Rename this path to `target`.

        Uses Hadoop's FileContext, which, unlike FileSystem, handles an existing target the same on every file system.
        """
        file_system, source = self._resolve()
        _, destination = target._resolve()
        if not file_system.exists(destination.getParent()):
            file_system.mkdirs(destination.getParent())
        rename_enum = self._hadoop("Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE if overwrite else rename_enum.NONE
        file_context = self._hadoop("FileContext").getFileContext(
            file_system.getUri(), file_system.getConf()
        )
        file_context.rename(
            file_system.makeQualified(source),
            file_system.makeQualified(destination),
            options,
        )


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder configured for intermediate data. Only local sessions fall back to a temporary folder."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="mendwatch-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid4().hex}"


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared folder, preserving its partitioning and row order."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write to Parquet and read back, truncating lineage and giving the planner accurate size statistics."""
    path = new_scratch_path(rows.sparkSession, prefix)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within the context. Lineage is preserved, so blocks lost with an executor are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
