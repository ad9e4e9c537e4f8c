"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from lotclock.errors import InputError
from lotclock.storage import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Applied only while materializing a table.
_MATERIALIZE_CONF = {
    # Materializing truncates the lineage, so Spark can clean up shuffle files after the write.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Arrow batches are held off-heap, several at a time, in the JVM and in each Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, setting it on the SparkContext if needed.

    It must be configured except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or current_dir
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise InputError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="lotclock-")
    if current_dir is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def make_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty shared folder that is deleted when the application exits."""
    return files.make_temporary_folder(spark, get_checkpoint_dir(spark), purpose)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage and return the checkpointed DataFrame."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage as Parquet and read it back.

    Unlike a checkpoint, the result is compressed, supports column pruning and has size statistics.
    """
    return _store(rows, make_scratch_folder(rows.sparkSession, "table"))


def _store(rows: DataFrame, folder: str) -> DataFrame:
    spark = rows.sparkSession
    original_conf = {key: spark.conf.get(key) for key in _MATERIALIZE_CONF}
    try:
        for key, value in _MATERIALIZE_CONF.items():
            spark.conf.set(key, value)
        rows.write.mode("append").parquet(folder)
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
    return spark.read.schema(rows.schema).parquet(folder)


class Workspace:
    """Context manager that tracks a job's intermediate tables and deletes them on exit."""

    def __init__(self) -> None:
        self._folders: dict[DataFrame, str] = {}

    def store(self, rows: DataFrame) -> DataFrame:
        """Like ``materialize``, for an intermediate table that the job's result won't read."""
        folder = make_scratch_folder(rows.sparkSession, "step")
        table = _store(rows, folder)
        self._folders[table] = folder
        return table

    def discard(self, *tables: DataFrame) -> None:
        """Delete tables returned by ``store``. Call only once no downstream step needs them."""
        for table in tables:
            files.remove_temporary_folder(table.sparkSession, self._folders.pop(table))

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.discard(*self._folders)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Partitions on a lost executor are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
