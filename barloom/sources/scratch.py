"""Temporary directories and intermediate tables in the cluster's shared checkpoint directory."""

import re
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from barloom.sources import files

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Per session: the number of active contexts and the config value to restore on the last exit.
_ACTIVE_SCRATCH_STATE: dict[SparkSession, tuple[int, str]] = {}
_LOCK = threading.Lock()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="barloom-"))
    return sc.getCheckpointDir()


def create_temp_dir(spark: SparkSession) -> str:
    """Create a temporary directory that is deleted when the application exits."""
    temp_dir = f"{get_checkpoint_dir(spark)}/barloom-{uuid.uuid4().hex}"
    fs, hadoop_path = files.get_fs_and_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return temp_dir


def materialize(frame: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage.

    The result is written to Parquet on shared storage, so it survives executor loss, supports
    column pruning, and gives the optimizer accurate size statistics.
    """
    return files.save_parquet(frame, f"{create_temp_dir(frame.sparkSession)}/rows")


class Scratch:
    """Context manager that stores an operator's intermediate tables and deletes them on exit.

    It also enables shuffle file cleanup after each action. Downstream steps read the materialized
    tables, so executors keep only one step's shuffle data on disk at a time.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._tables: list[tuple[DataFrame, str]] = []

    def __enter__(self) -> Self:
        self._folder = create_temp_dir(self._spark)
        with _LOCK:
            ref_count, original_value = _ACTIVE_SCRATCH_STATE.get(
                self._spark, (0, self._spark.conf.get(_SHUFFLE_CLEANUP_SETTING))
            )
            _ACTIVE_SCRATCH_STATE[self._spark] = ref_count + 1, original_value
            self._spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
        return self

    def __exit__(self, *_) -> None:
        with _LOCK:
            ref_count, original_value = _ACTIVE_SCRATCH_STATE.pop(self._spark)
            if ref_count > 1:
                _ACTIVE_SCRATCH_STATE[self._spark] = ref_count - 1, original_value
            else:
                self._spark.conf.set(_SHUFFLE_CLEANUP_SETTING, original_value)
        _delete_temp_dir(self._spark, self._folder)

    def save(self, frame: DataFrame, replacing: DataFrame | None = None) -> DataFrame:
        """Like :func:`materialize`, but also delete the earlier result ``replacing``, if given."""
        path = f"{self._folder}/{uuid.uuid4().hex}"
        saved_df = files.save_parquet(frame, path)
        for table_df, table_dir in self._tables:
            if table_df is replacing:
                _delete_temp_dir(self._spark, table_dir)
        self._tables = [entry for entry in self._tables if entry[0] is not replacing]
        self._tables.append((saved_df, path))
        return saved_df


@contextmanager
def materialized(frame: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the files when the context exits."""
    temp_dir = create_temp_dir(frame.sparkSession)
    try:
        yield files.save_parquet(frame, f"{temp_dir}/rows")
    finally:
        _delete_temp_dir(frame.sparkSession, temp_dir)


def _delete_temp_dir(spark: SparkSession, temp_dir: str) -> None:
    fs, hadoop_path = files.get_fs_and_path(spark, temp_dir)
    fs.delete(hadoop_path, True)
    fs.cancelDeleteOnExit(hadoop_path)
