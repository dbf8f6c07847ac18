"""Consumers that copy the topic into the raw log."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from airmart.operators.skew import coalesce_to_parallelism
from airmart.operators.topic_audit import latest_committed_offsets
from airmart.scratch import materialize, drop_materialized
from airmart.sources import files
from airmart.sources.raw_log import FINISHED_SUFFIX, TOPIC_PREFIX, RawLog
from airmart.sources.tables import BatchTable, format_version_label
from airmart.sources.topic import Topic, messages_to_lines
from airmart.streaming.runner import cached, get_current_stream_id, run_stream

DEFAULT_GROUP = "warehouse-sink"
DEFAULT_MESSAGE_CAP = 500

_COMMITTING_DRAINS_DIR = "committing-drains"


@dataclass(frozen=True)
class ConsumerGroup:
    """A named topic consumer with its own persisted offsets. A new name replays the topic from the earliest offset."""

    name: str
    progress_dir: str

    def __post_init__(self):
        files.validate_path_component(self.name)

    @property
    def checkpoint(self) -> str:
        """The checkpoint location of the group's stream."""
        return f"{self.progress_dir}/{self.name}/checkpoint"

    def use_for(self, spark: SparkSession, job_type: str) -> None:
        """Bind the group to one job type. Another type would misread its progress and lose or duplicate messages."""
        files.claim_folder(spark, f"{self.progress_dir}/{self.name}", job_type)

    def commits(self, spark: SparkSession) -> BatchTable:
        """Return the table of offsets committed by `drain_capped` and `resume_from_commits`, in commit log format."""
        return BatchTable(spark, f"{self.progress_dir}/{self.name}/commits")

    def receipts(self, spark: SparkSession) -> BatchTable:
        """Return the table that records which messages `drain_capped` and `resume_from_commits` consumed.

        It is needed because raw log lines don't include their offsets.
        """
        return BatchTable(spark, f"{self.progress_dir}/{self.name}/receipts")

    def file_name(self, batch_name: str) -> str:
        """Return the log file name for one of the group's batches."""
        return f"{TOPIC_PREFIX}{self.name}_{batch_name}{FINISHED_SUFFIX}"


class LoggedBatch(NamedTuple):
    """A micro-batch and its log file.

    If `is_retry` is set, the file is already complete and must not be rewritten, as readers may have consumed it.
    """

    label: str
    file_name: str
    is_retry: bool


def drain_topic(
    topic: Topic, group: ConsumerGroup, log: RawLog, every: str | None = None
) -> StreamingQuery:
    """Append each of the group's unread messages to the log as a single line, preserving all its fields."""
    group.use_for(log.spark, "streaming-drains")

    def process_batch(lines: DataFrame, label: str) -> None:
        batch = get_logged_batch(group, log, label)
        if not batch.is_retry:
            log.write(lines, batch.file_name)

    return run_stream(
        messages_to_lines(topic.stream()), process_batch, group.checkpoint, every=every
    )


def drain_capped(
    topic: Topic,
    group: ConsumerGroup,
    log: RawLog,
    max_messages: int = DEFAULT_MESSAGE_CAP,
) -> DataFrame:
    """Append up to `max_messages` unread messages with the lowest offsets to the log and return their receipts.

    Offsets are stored in the group's `commits`, from which the next capped drain or `resume_from_commits` resumes.
    If a capped drain was interrupted after writing its lines, the next call only commits that batch.
    """
    if max_messages <= 0:
        raise ValueError(f"max_messages must be positive, not {max_messages}")
    committed_batch_count = sum(
        name.startswith("capped-") for name in group.commits(log.spark).labels()
    )
    batch_name = f"capped-{format_version_label(committed_batch_count)}"
    receipts = group.receipts(log.spark)
    starting_offsets = _get_group_offsets(group, log)
    if not log.written(group.file_name(batch_name)):
        lines = materialize(
            messages_to_lines(
                _get_earliest_messages(topic.read(starting_offsets), max_messages)
            )
        )
        receipts.put(lines.drop("line_text"), batch_name)
        log.write(lines, group.file_name(batch_name))
        _commit_offsets(group, log.spark, batch_name)
        drop_materialized(lines)
    return receipts.read(batch_name)


def resume_from_commits(
    topic: Topic,
    commits: DataFrame,
    group: ConsumerGroup,
    log: RawLog,
    every: str | None = None,
    then: Callable[[LoggedBatch], None] | None = None,
) -> StreamingQuery:
    """Resume a consumer group from the offsets in a commit log and append only its unread messages to the raw log.

    Each partition starts at the greater of its commit log offset and the group's own stored offset, or at the earliest
    offset if it has neither. New offsets are committed only after their lines are durably written. The `then` callback
    receives each logged batch.
    """
    starting_offsets = _get_group_offsets(group, log)
    for _, partition, offset in latest_committed_offsets(
        commits.filter(col("group_id") == group.name)
    ).collect():
        starting_offsets[partition] = max(
            offset, starting_offsets.get(partition, offset)
        )

    def process_batch(lines: DataFrame, label: str) -> None:
        batch = get_logged_batch(group, log, label)
        batch_name = _build_batch_name(log.spark, label)
        if not batch.is_retry:
            with cached(lines):
                group.receipts(log.spark).put(lines.drop("line_text"), batch_name)
                log.write(lines, batch.file_name)
            _commit_offsets(group, log.spark, batch_name)
        if then:
            then(batch)

    return run_stream(
        messages_to_lines(topic.stream(starting_offsets)),
        process_batch,
        group.checkpoint,
        every=every,
    )


def get_logged_batch(group: ConsumerGroup, log: RawLog, label: str) -> LoggedBatch:
    """Return the current micro-batch's log file name and retry status. Must be called within a micro-batch."""
    file_name = group.file_name(_build_batch_name(log.spark, label))
    return LoggedBatch(label, file_name, is_retry=bool(log.written(file_name)))


def _build_batch_name(spark: SparkSession, label: str) -> str:
    return f"{get_current_stream_id(spark)}_{label}"


def _get_earliest_messages(messages: DataFrame, max_messages: int) -> DataFrame:
    """Return the messages with the lowest offsets. The cutoff is computed from offsets alone to limit payload reads."""
    offset = col("message_offset")
    max_offset = (
        coalesce_to_parallelism(messages.select(offset))
        .orderBy(offset)
        .limit(max_messages)
        .agg(F.max(offset))
        .first()[0]
    )
    return (
        messages.filter(offset <= max_offset)
        .orderBy(offset, "partition_id")
        .limit(max_messages)
    )


def _get_group_offsets(group: ConsumerGroup, log: RawLog) -> dict[int, int]:
    """Return the group's offset for each partition, first committing any batch that was written but not committed."""
    group.use_for(log.spark, _COMMITTING_DRAINS_DIR)
    commits = group.commits(log.spark)
    for batch_name in set(group.receipts(log.spark).labels()) - set(commits.labels()):
        if log.written(group.file_name(batch_name)):
            _commit_offsets(group, log.spark, batch_name)
    return (
        dict(commits.read().groupBy("partition_id").max("committed_offset").collect())
        if commits.labels()
        else {}
    )


def _commit_offsets(group: ConsumerGroup, spark: SparkSession, batch_name: str) -> None:
    consumed_messages = group.receipts(spark).read(batch_name)
    next_offsets = consumed_messages.groupBy(
        F.lit(group.name).alias("group_id"), "partition_id"
    ).agg(
        (F.max("message_offset") + 1).alias("committed_offset"),
        F.current_timestamp().alias("committed_at"),
    )
    group.commits(spark).put(next_offsets, batch_name)
