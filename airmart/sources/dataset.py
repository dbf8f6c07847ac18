"""Readers for the landed input tables, each stored as `<name>.parquet` in one data directory."""

import math

from pyspark.sql import DataFrame, SparkSession

from airmart.schema import EVENT_FIELDS, to_ddl
from airmart.sources import files
from airmart.sources.topic import COMMIT_SCHEMA, MESSAGE_SCHEMA, TableTopic

STATE_EVENT_SCHEMA = f"{to_ddl(EVENT_FIELDS)}, squawk string, landed_at timestamp"
LOG_LINE_SCHEMA = (
    "file_name string, line_no bigint, landed_at timestamp, line_text string"
)
SNAPSHOT_SCHEMA = "snapshot_id bigint, fetched_at timestamp, payload string"

# Text compresses well in Parquet, so even this many bytes justify a task. A row group, the smallest unit a scan
# can assign to a task, holds roughly TASKS_PER_ROW_GROUP times as much.
TEXT_BYTES_PER_TASK = 512 * 1024
TASKS_PER_ROW_GROUP = 8


def state_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read parsed but unvalidated events with their ingestion timestamps."""
    return spark.read.schema(STATE_EVENT_SCHEMA).parquet(
        f"{data_dir}/state_events.parquet"
    )


def consumer_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the topic offsets committed by consumer groups."""
    return spark.read.schema(COMMIT_SCHEMA).parquet(
        f"{data_dir}/consumer_commits.parquet"
    )


def topic_messages(
    spark: SparkSession, data_dir: str, *, to_parse: bool = False
) -> DataFrame:
    """Read the event topic's retained messages. If `to_parse` is set, repartition as needed for parsing."""
    return _read_json_table(
        spark, f"{data_dir}/topic_messages.parquet", MESSAGE_SCHEMA, to_parse
    )


def archived_topic(spark: SparkSession, data_dir: str) -> TableTopic:
    """Return `topic_messages` as a readable topic. The braces form a glob, as streams reject a plain file path."""
    return TableTopic(spark, f"{data_dir}/{{topic_messages.parquet}}")


def raw_log_lines(
    spark: SparkSession, data_dir: str, *, to_parse: bool = False
) -> DataFrame:
    """Read the archive of all raw files, one row per line. If `to_parse` is set, repartition as needed for parsing."""
    return _read_json_table(
        spark, f"{data_dir}/raw_log_lines.parquet", LOG_LINE_SCHEMA, to_parse
    )


def api_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read position API responses, one row per fetch."""
    return _read_json_table(
        spark, f"{data_dir}/api_snapshots.parquet", SNAPSHOT_SCHEMA, to_parse=True
    )


def repartition_for_parsing(df: DataFrame, path: str) -> DataFrame:
    """Repartition text data read from `path`, but only if it has too few row groups to use all cores."""
    spark = df.sparkSession
    num_tasks = math.ceil(files.size_in_bytes(spark, path) / TEXT_BYTES_PER_TASK)
    num_cores = spark.sparkContext.defaultParallelism
    return (
        df.repartition(min(num_tasks, num_cores))
        if 1 < num_tasks < TASKS_PER_ROW_GROUP * num_cores
        else df
    )


def _read_json_table(
    spark: SparkSession, path: str, schema: str, to_parse: bool
) -> DataFrame:
    df = spark.read.schema(schema).parquet(path)
    return repartition_for_parsing(df, path) if to_parse else df
