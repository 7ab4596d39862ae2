"""Intermediate tables, written to shared storage so they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from runframe.sinks import filesystem

SHARED_FOLDER_OPTION = "spark.checkpoint.dir"

# Intermediate tables written by this process that have not been cleaned up yet.
_created_folders: list[tuple[SparkSession, str]] = []


@cache
def _local_temp_folder() -> str:
    folder = tempfile.mkdtemp(prefix="runframe-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return f"file://{folder}"


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(SHARED_FOLDER_OPTION, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_OPTION} to a folder that all executors can reach"
        )
    return _local_temp_folder()


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Generate a unique path in shared storage."""
    app_id = spark.sparkContext.applicationId
    return f"{shared_folder(spark)}/runframe-{app_id}/{purpose}-{uuid.uuid4().hex}"


def output_folder(spark: SparkSession, out: str | None) -> str:
    """Return the job's output folder: `out` if given, otherwise a new path in shared storage."""
    return out or new_folder(spark, "output")


def materialise(rows: DataFrame, purpose: str) -> DataFrame:
    """Checkpoint a DataFrame to Parquet to truncate its lineage and avoid recomputing it."""
    materialised_df, folder = _write_and_reload(rows, purpose)
    _created_folders.append((rows.sparkSession, folder))
    return materialised_df


@contextmanager
def temporary(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Materialise a DataFrame for the duration of a `with` block and delete its files on exit."""
    materialised_df, folder = _write_and_reload(rows, purpose)
    try:
        yield materialised_df
    finally:
        filesystem.remove_tree(rows.sparkSession, folder)


@contextmanager
def freeing_intermediates() -> Iterator[None]:
    """On exit, delete the intermediate tables materialised by any thread during the `with` block.

    Published tables are not affected.
    """
    initial_count = len(_created_folders)
    try:
        yield
    finally:
        while len(_created_folders) > initial_count:
            filesystem.remove_tree(*_created_folders.pop())


def _write_and_reload(rows: DataFrame, purpose: str) -> tuple[DataFrame, str]:
    folder = new_folder(rows.sparkSession, purpose)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder), folder
