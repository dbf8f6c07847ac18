"""Replay stored tables to jobs in batches, through a topic, a stream or a raw log directory.

The job is started again after each batch, so every batch after the first also restarts it from its checkpoint.
The temporary copy of the input is deleted afterwards.
"""

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from airmart.scratch import temporary_dir
from airmart.session import default_settings
from airmart.sources import dataset
from airmart.sources.inbox import Inbox, split_into_batches
from airmart.sources.raw_log import RawLog
from airmart.sources.topic import TableTopic

Result = TypeVar("Result")


def replay_messages(
    spark: SparkSession,
    data_dir: str,
    job: Callable[[TableTopic], object],
    count: int = 2,
) -> None:
    """Replay `topic_messages` to a new topic in offset order."""
    messages = dataset.topic_messages(spark, data_dir, to_parse=True)
    with temporary_dir(spark, "topic") as temp_dir:
        _replay_in_batches(
            messages, "message_offset", count, TableTopic(spark, temp_dir), job
        )


def replay_events(
    spark: SparkSession,
    data_dir: str,
    job: Callable[[DataFrame], object],
    count: int = 2,
) -> None:
    """Replay `state_events` as a stream in `landed_at` order."""
    with temporary_dir(spark, "inbox") as temp_dir:
        inbox = Inbox(spark, temp_dir, dataset.STATE_EVENT_SCHEMA)
        _replay_in_batches(
            dataset.state_events(spark, data_dir),
            "landed_at",
            count,
            inbox,
            lambda _: job(inbox.stream()),
        )


def replay_log(
    spark: SparkSession, data_dir: str, job: Callable[[RawLog], Result], count: int = 1
) -> Result:
    """Restore `raw_log_lines` to a new raw log in batches of whole files, and return the job's last result."""
    with temporary_dir(spark, "raw") as temp_dir:
        log = RawLog(spark, temp_dir)
        for lines in split_into_batches(
            dataset.raw_log_lines(spark, data_dir), col("file_name"), count
        ):
            log.restore(lines)
            result = job(log)
        return result


def _replay_in_batches(
    df: DataFrame,
    order_column: str,
    count: int,
    sink: Inbox | TableTopic,
    job: Callable,
) -> None:
    # Each batch covers only a fraction of the input splits, so create enough splits for it to use every core.
    scan_conf = {
        "spark.sql.files.minPartitionNum": str(
            count * sink.spark.sparkContext.defaultParallelism
        )
    }
    for batch in split_into_batches(df, col(order_column), count):
        with default_settings(sink.spark, scan_conf):
            sink.append(batch)
        job(sink)
