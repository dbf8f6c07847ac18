"""File and directory utilities for any Hadoop-compatible file system."""

import re
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

_OWNER_PREFIX = "_owned-by-"


def get_fs_and_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop `FileSystem` and `Path` for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def small_file_settings(spark: SparkSession) -> dict[str, str]:
    """Return Spark settings for scanning thousands of small JSON files.

    By default, Spark runs one listing task per directory, overestimates file open cost relative to parsing so that
    one task gets all the large files, and logs a stack trace when it checks a glob for streaming sink metadata.
    """
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        ),
        "spark.sql.files.openCostInBytes": "32k",
        "spark.sql.streaming.fileStreamSink.ignoreMetadata": "true",
    }


def validate_path_component(name: str) -> None:
    """Reject names that allow path traversal or would need escaping in a path or glob pattern."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9._-]*", name):
        raise ValueError(
            f"{name!r} must consist of letters, digits, dots, hyphens and underscores"
        )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def glob_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted base names of the files and directories matching a glob pattern."""
    fs, hadoop_path = get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().getName() for status in fs.globStatus(hadoop_path) or []
    )


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of a directory's contents."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, such as a report."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def claim_folder(spark: SparkSession, folder: str, owner: str) -> None:
    """Write an ownership marker for `owner`, raising if the directory already has a different owner."""
    markers = glob_names(spark, f"{folder}/{_OWNER_PREFIX}*")
    if not markers:
        write_text(spark, f"{folder}/{_OWNER_PREFIX}{owner}", "")
    elif markers != [_OWNER_PREFIX + owner]:
        raise RuntimeError(
            f"{folder} belongs to {markers[0].removeprefix(_OWNER_PREFIX)}, not to {owner}"
        )


def swap_partitions(
    rows: DataFrame, base_path: str, *partition_cols: str, file_format: str = "parquet"
) -> None:
    """Overwrite only the partitions under `base_path` that are present in `rows` (dynamic partition overwrite).

    Spark writes to a hidden staging directory and renames each partition into place on job commit. Readers therefore
    never see a partial partition, a failed job leaves existing data intact, and retries are idempotent.
    """
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_cols).format(file_format).save(base_path)


def replace_partitions(
    rows: DataFrame,
    base_path: str,
    partition_col: str,
    partition_values: Collection[str],
    file_format: str = "parquet",
) -> None:
    """Overwrite like `swap_partitions`, also writing an empty partition for any of `partition_values` with no rows."""
    spark = rows.sparkSession
    for value in partition_values:
        validate_path_component(value)
    partition_dirs = [
        f"{base_path}/{partition_col}={value}" for value in partition_values
    ]
    previous_files = {
        partition_dir: glob_names(spark, f"{partition_dir}/part-*")
        for partition_dir in partition_dirs
    }
    swap_partitions(rows, base_path, partition_col, file_format=file_format)
    for partition_dir, part_files in previous_files.items():
        if glob_names(spark, f"{partition_dir}/part-*") == part_files:
            rows.drop(partition_col).limit(0).write.mode("overwrite").format(
                file_format
            ).save(partition_dir)
