"""Scratch storage that is shared by all executors and survives executor loss.

The root directory is set by `spark.checkpoint.dir`, which is optional only in local mode. Each use creates a
randomly named subdirectory, and only those subdirectories are ever deleted.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from airmart.session import is_local
from airmart.sources.files import get_fs_and_path

CHECKPOINT_DIR = "spark.checkpoint.dir"

_materialized_dirs: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_materialized_in_scope: ContextVar[list[DataFrame]] = ContextVar("stages")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create a scratch directory that is deleted when the application exits."""
    path = (
        f"{_get_scratch_root(spark).rstrip('/')}/airmart-{purpose}-{uuid.uuid4().hex}"
    )
    fs, hadoop_path = get_fs_and_path(spark, path)
    if fs.exists(hadoop_path) or not fs.mkdirs(hadoop_path):
        raise OSError(f"Cannot make a new folder at {path}")
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_dir(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a scratch directory that is deleted when the context exits."""
    path = scratch_dir(spark, purpose)
    try:
        yield path
    finally:
        _delete_scratch_dir(spark, path)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a scratch table and read it back, truncating its lineage.

    This also gives the planner accurate size statistics, so it only broadcasts the table if it is small enough.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, "stage")
    df.write.mode("append").parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _materialized_dirs[materialized_df] = path
    _materialized_in_scope.get([]).append(materialized_df)
    return materialized_df


def drop_materialized(*dfs: DataFrame) -> None:
    """Delete the scratch tables backing DataFrames returned by `materialize`. They must not be read afterwards."""
    for df in dfs:
        _delete_scratch_dir(df.sparkSession, _materialized_dirs.pop(df))


@contextmanager
def releasing_stages() -> Iterator[None]:
    """On exit, drop all tables this thread materialized within the context. Results must not be read afterwards."""
    materialized_dfs = []
    token = _materialized_in_scope.set(materialized_dfs)
    try:
        yield
    finally:
        _materialized_in_scope.reset(token)
        drop_materialized(*(df for df in materialized_dfs if df in _materialized_dirs))


def _delete_scratch_dir(spark: SparkSession, scratch_path: str) -> None:
    fs, hadoop_path = get_fs_and_path(spark, scratch_path)
    fs.delete(hadoop_path, True)
    fs.cancelDeleteOnExit(hadoop_path)


def _get_scratch_root(spark: SparkSession) -> str:
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_DIR, None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(f"Set {CHECKPOINT_DIR} to a folder that all executors share")
    return Path(tempfile.gettempdir()).as_uri()
