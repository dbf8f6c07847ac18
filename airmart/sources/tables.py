"""Parquet tables with idempotent batch writes: rewriting a batch never duplicates rows."""

import uuid
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from airmart.sources import files

BATCH = "batch"
BASE_BATCH = "base"
DELETED = "deleted"
FOLD_AFTER = 16

SUCCESSOR_INFIX = ".next-"
_COMPLETE_MARKER = "_whole"
_COPIED_MARKER = "_copied"


def format_version_label(version: int) -> str:
    """Format a version as a zero-padded batch label that sorts in numeric order."""
    return f"v{version:010d}"


class BatchTable:
    """A Parquet table partitioned by batch label."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._schema: StructType | None = None

    def labels(self, before: str | None = None) -> list[str]:
        """Return the sorted labels of committed batches, optionally only those less than `before`."""
        dir_names = files.glob_names(self.spark, f"{self.readable_path()}/{BATCH}=*")
        labels = (dir_name.removeprefix(f"{BATCH}=") for dir_name in dir_names)
        return [label for label in labels if before is None or label < before]

    def put(self, df: DataFrame, label: str) -> None:
        """Write `df` as one batch, overwriting any existing batch with the same label."""
        self.put_labelled(df.withColumn(BATCH, F.lit(label)), [label])

    def put_labelled(self, df: DataFrame, labels: Collection[str]) -> None:
        """Overwrite each batch in `labels` with the rows that have the matching `batch` value."""
        if (staging_path := self.readable_path()) != self.path:
            self._take_over(staging_path)
        files.replace_partitions(df, self.path, BATCH, labels)
        self._schema = df.schema

    def replace(self, df: DataFrame) -> None:
        """Replace the table's contents with `df`. If interrupted, readers see either the old or the new data."""
        if set(self.labels()) <= {BASE_BATCH}:
            self.put(df, BASE_BATCH)
            return
        # Multiple batches can't be replaced atomically, so write to a sibling staging directory first.
        staging_path = f"{self.path}{SUCCESSOR_INFIX}{uuid.uuid4().hex}"
        BatchTable(self.spark, staging_path).start_over(df, BASE_BATCH)
        self._take_over(staging_path)
        fs, hadoop_path = files.get_fs_and_path(self.spark, staging_path)
        fs.delete(hadoop_path, True)

    def start_over(self, df: DataFrame, label: str) -> None:
        """Overwrite the table with a single batch. It must not be read until `is_whole` returns True again."""
        labelled_df = df.withColumn(BATCH, F.lit(label))
        labelled_df.write.option("partitionOverwriteMode", "static").parquet(
            self.path, "overwrite", partitionBy=BATCH
        )
        if not files.exists(
            self.spark, partition_dir := f"{self.path}/{BATCH}={label}"
        ):
            df.limit(0).write.parquet(partition_dir)
        files.write_text(self.spark, f"{self.path}/{_COMPLETE_MARKER}", "")
        self._schema = labelled_df.schema

    def is_whole(self) -> bool:
        """Return whether the last `start_over` completed."""
        return files.exists(self.spark, f"{self.path}/{_COMPLETE_MARKER}")

    def read(self, *labels: str) -> DataFrame:
        """Read the given batches, or all batches if none are given."""
        return self.read_labelled(*labels).drop(BATCH)

    def read_labelled(self, *labels: str) -> DataFrame:
        """Read the same rows as `read`, including the `batch` label column."""
        path = self.readable_path()
        if not files.exists(self.spark, path):
            raise FileNotFoundError(f"No table at {path}")
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        return reader.option("basePath", path).parquet(
            *[f"{path}/{BATCH}={label}" for label in labels] or [path]
        )

    def readable_path(self) -> str:
        """Return the table path, or the staging path if `replace` has not finished copying the staged data."""
        for dir_name in files.glob_names(self.spark, f"{self.path}{SUCCESSOR_INFIX}*"):
            staging_path = self.path + dir_name[dir_name.rindex(SUCCESSOR_INFIX) :]
            if BatchTable(self.spark, staging_path).is_whole() and not files.exists(
                self.spark, f"{staging_path}/{_COPIED_MARKER}"
            ):
                return staging_path
        return self.path

    def with_batch_before(self, df: DataFrame, label: str) -> DataFrame:
        """Union `df` with the latest batch before `label`, if any. A retry sees the same previous state."""
        previous_labels = self.labels(before=label)
        return (
            df.unionByName(self.read(previous_labels[-1]), allowMissingColumns=True)
            if previous_labels
            else df
        )

    def _take_over(self, staging_path: str) -> None:
        self.start_over(BatchTable(self.spark, staging_path).read(), BASE_BATCH)
        files.write_text(self.spark, f"{staging_path}/{_COPIED_MARKER}", "")


class KeyedTable:
    """A merge-on-read table with one row per key, maintained by upserts.

    Each batch stores only changed rows, and readers take the latest row per key. Once `fold_after` batches have
    accumulated, the next one compacts them into a full snapshot. Snapshots alternate between two directories, so a
    retry can still read the state before its batch, and at most 2 * `fold_after` batches are stored.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        fold_after: int = FOLD_AFTER,
    ):
        self.path = path
        self.keys = keys
        self.fold_after = fold_after
        self._folders = [
            BatchTable(spark, f"{path}/{name}") for name in ("even", "odd")
        ]

    def last_label(self) -> str | None:
        """Return the label of the latest committed batch, if any."""
        return max(self._in_turn(None)[0], default=None)

    def upsert(self, changes: DataFrame, label: str) -> None:
        """Insert or replace one row per key, or delete it if the optional `deleted` column is true.

        Labels must increase from batch to batch, and only the latest batch may be rewritten.
        """
        if DELETED not in changes.columns:
            changes = changes.withColumn(DELETED, F.lit(False))
        active_labels, active_table, standby_table = self._in_turn(label)
        if 0 < len(active_labels) < self.fold_after:
            active_table.put(changes, label)
        elif active_labels:
            changelog = active_table.read_labelled(*active_labels).unionByName(
                changes.withColumn(BATCH, F.lit(label))
            )
            standby_table.start_over(
                get_latest_per_key(changelog, self.keys).filter(~col(DELETED)), label
            )
        else:
            standby_table.start_over(changes, label)

    def replace(self, df: DataFrame, label: str) -> None:
        """Write `df` as a full snapshot of the table as of batch `label`."""
        self._in_turn(label)[2].start_over(df.withColumn(DELETED, F.lit(False)), label)

    def read(self) -> DataFrame:
        """Read the current state of the table."""
        df = self.read_before(None)
        if df is None:
            raise FileNotFoundError(f"No table at {self.path}")
        return df

    def read_before(
        self, label: str | None, matching: DataFrame | None = None
    ) -> DataFrame | None:
        """Read the table as it was before batch `label`, or return None if there is no earlier batch.

        If given, `matching` holds values for some of the key columns and filters the rows before deduplication.
        """
        active_labels, active_table, _ = self._in_turn(label)
        if not active_labels:
            return None
        changelog = active_table.read_labelled(*active_labels)
        if matching is not None:
            changelog = changelog.join(
                matching.distinct(), matching.columns, "left_semi"
            )
        latest_df = (
            get_latest_per_key(changelog, self.keys)
            if len(active_labels) > 1
            else changelog.drop(BATCH)
        )
        return latest_df.filter(~col(DELETED)).drop(DELETED)

    def _in_turn(self, before: str | None) -> tuple[list[str], BatchTable, BatchTable]:
        """Return the active batch labels, active table and standby table for the state preceding batch `before`."""
        labels_per_table = [
            table.labels(before) if table.is_whole() else [] for table in self._folders
        ]
        active_index = labels_per_table.index(max(labels_per_table))
        return (
            labels_per_table[active_index],
            self._folders[active_index],
            self._folders[1 - active_index],
        )


def get_latest_per_key(changelog: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows from the latest `batch` for each key."""
    batch_rank = F.rank().over(Window.partitionBy(*keys).orderBy(F.desc(BATCH)))
    return (
        changelog.withColumn("_age", batch_rank)
        .filter(col("_age") == 1)
        .drop("_age", BATCH)
    )
