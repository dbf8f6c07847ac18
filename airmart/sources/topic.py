"""The event topic's message format and its Kafka-backed and table-backed implementations."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from airmart.functions.conditions import any_of
from airmart.functions.json_text import to_json_object
from airmart.functions.numbers import zero_if_null
from airmart.functions.text import null_if_empty
from airmart.schema import EVENT_FIELDS
from airmart.sources import files
from airmart.sources.event_json import decode_events
from airmart.sources.inbox import BYTES_PER_BATCH, Inbox

MESSAGE_SCHEMA = "partition_id bigint, message_offset bigint, sent_at timestamp, message_key binary, message_value binary"
COMMIT_SCHEMA = "group_id string, partition_id bigint, committed_offset bigint, committed_at timestamp"
MESSAGE_POSITION = ("partition_id", "message_offset")
# Fields that identify an event. Both are strings, so they can be parsed from any JSON object.
EVENT_KEY_COLUMNS = ("observed_at", "icao24")

# Message key for events without an aircraft ID.
FALLBACK_KEY = "invalid-aircraft"

# By default, Spark reads each Kafka partition in a single task, regardless of skew.
MESSAGES_PER_TASK = 500_000
MESSAGES_PER_BATCH = 500_000_000

# Maps partition ID to the next offset to read. Partitions may be omitted.
PartitionOffsets = Mapping[int, int]


def message_key(icao24: Column) -> Column:
    """Build the message key from the raw aircraft ID, using the fallback key if it is null or empty."""
    return F.coalesce(null_if_empty(icao24), F.lit(FALLBACK_KEY)).cast("binary")


def encode_messages(events: DataFrame) -> DataFrame:
    """Serialize each event to a binary `message_key` and `message_value`."""
    return events.select(
        message_key(col("icao24")).alias("message_key"),
        to_json_object(EVENT_FIELDS).cast("binary").alias("message_value"),
    )


def with_value_text(messages: DataFrame) -> DataFrame:
    """Add each message's value as the string column `line_text`, without validating it."""
    return messages.withColumn("line_text", col("message_value").cast("string"))


def decode_messages(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse each message into event fields, followed by the columns in `keep`. A malformed value fails the job."""
    return decode_events(with_value_text(messages), keep)


def messages_to_lines(messages: DataFrame) -> DataFrame:
    """Return each message's partition, offset, raw `observed_at` and `icao24`, and value as a single-line `line_text`.

    A value that is not a JSON object fails the job. Line breaks in valid JSON are only whitespace, so they are
    replaced with spaces.
    """
    single_line = F.replace(
        F.replace("line_text", F.lit("\n"), F.lit(" ")), F.lit("\r"), F.lit(" ")
    )
    parsed_df = decode_events(
        with_value_text(messages), [*MESSAGE_POSITION, "line_text"], EVENT_KEY_COLUMNS
    )
    return parsed_df.select(
        *MESSAGE_POSITION, *EVENT_KEY_COLUMNS, single_line.alias("line_text")
    )


def filter_unread_messages(
    messages: DataFrame, start_offsets: PartitionOffsets | None
) -> DataFrame:
    """Keep messages at or after their partition's start offset, using a filter that can be pushed down to Parquet."""
    if not start_offsets:
        return messages
    partition, offset = map(col, MESSAGE_POSITION)
    offset_filters = [
        (partition == partition_id) & (offset >= start)
        for partition_id, start in start_offsets.items()
    ]
    return messages.filter(any_of([*offset_filters, ~partition.isin(*start_offsets)]))


class Topic(Protocol):
    """A partitioned message log. Reads return the columns of `MESSAGE_SCHEMA`."""

    def publish(self, messages: DataFrame) -> None:
        """Append `message_key` and `message_value` rows."""

    def read(self, start_offsets: PartitionOffsets | None = None) -> DataFrame:
        """Read retained messages from `start_offsets`. Omitted partitions are read from their earliest offset."""

    def stream(
        self, start_offsets: PartitionOffsets | None = None, *, in_order: bool = False
    ) -> DataFrame:
        """Stream the same rows as `read` in bounded micro-batches. If `in_order`, batches arrive in offset order."""


def read_event_stream(topic: Topic, *, in_order: bool = True) -> DataFrame:
    """Read the topic as a stream of events, each with its message's `partition_id`, `message_offset` and `sent_at`."""
    return decode_messages(
        topic.stream(in_order=in_order), keep=[*MESSAGE_POSITION, "sent_at"]
    )


@dataclass(frozen=True)
class TableTopic:
    """A Parquet-backed topic for archives and runs without a broker. Concurrent writers are not supported."""

    spark: SparkSession
    path: str
    partitions: int = 8
    bytes_per_batch: int = BYTES_PER_BATCH

    def read(self, start_offsets: PartitionOffsets | None = None) -> DataFrame:
        """Read messages from `start_offsets`, skipping earlier row groups."""
        return filter_unread_messages(self._inbox.read(), start_offsets)

    def stream(
        self, start_offsets: PartitionOffsets | None = None, *, in_order: bool = False
    ) -> DataFrame:
        """Stream messages from `start_offsets`.

        Files from a single write are unordered, so `in_order` reads all new files in one micro-batch.
        """
        return filter_unread_messages(
            self._inbox.stream(None if in_order else self.bytes_per_batch),
            start_offsets,
        )

    def append(self, messages: DataFrame) -> None:
        """Append messages that already have a partition and offset."""
        self._inbox.append(messages)

    def publish(self, messages: DataFrame) -> None:
        """Append messages, partitioned by key. Offsets increase with gaps so tasks can assign them independently."""
        self.append(
            messages.select(
                F.pmod(F.xxhash64("message_key"), F.lit(self.partitions)).alias(
                    "partition_id"
                ),
                (F.monotonically_increasing_id() + self._next_offset()).alias(
                    "message_offset"
                ),
                F.current_timestamp().alias("sent_at"),
                "message_key",
                "message_value",
            )
        )

    @property
    def _inbox(self) -> Inbox:
        return Inbox(self.spark, self.path, MESSAGE_SCHEMA)

    def _next_offset(self) -> int:
        if not files.exists(self.spark, self.path):
            return 0
        return self.read().select(zero_if_null(F.max("message_offset") + 1)).first()[0]


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka-backed topic. Requires the `spark-sql-kafka-0-10` connector, to which `options` are passed.

    Seeking requires an offset for every partition. Set `partitions` to the partition count if the start offsets may
    omit the highest-numbered ones.
    """

    spark: SparkSession
    bootstrap_servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)
    partitions: int = 0

    def publish(self, messages: DataFrame) -> None:
        """Publish messages to Kafka. Delivery is at-least-once, so task retries may produce duplicates."""
        records = messages.select(
            col("message_key").alias("key"), col("message_value").alias("value")
        )
        records.write.save(
            format="kafka", mode="append", **self._options(topic=self.name)
        )

    def read(self, start_offsets: PartitionOffsets | None = None) -> DataFrame:
        """Read retained messages from `start_offsets`."""
        return self._messages(self.spark.read, start_offsets)

    def stream(
        self, start_offsets: PartitionOffsets | None = None, *, in_order: bool = False
    ) -> DataFrame:
        """Stream messages from `start_offsets`, always in offset order.

        A restarted query does not seek, so `start_offsets` is also applied as a filter.
        """
        return filter_unread_messages(
            self._messages(
                self.spark.readStream,
                start_offsets,
                maxOffsetsPerTrigger=str(MESSAGES_PER_BATCH),
            ),
            start_offsets,
        )

    def _options(self, **defaults: str) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            **defaults,
            **self.options,
        }

    def _starting_offsets(self, start_offsets: PartitionOffsets | None) -> str:
        if not start_offsets:
            return "earliest"
        partitions = range(max(self.partitions, max(start_offsets) + 1))
        earliest = -2
        return json.dumps(
            {
                self.name: {
                    partition: start_offsets.get(partition, earliest)
                    for partition in partitions
                }
            }
        )

    def _messages(
        self, reader, start_offsets: PartitionOffsets | None, **limits: str
    ) -> DataFrame:
        limits["maxRecordsPerPartition"] = str(MESSAGES_PER_TASK)
        options = self._options(
            subscribe=self.name,
            startingOffsets=self._starting_offsets(start_offsets),
            **limits,
        )
        return reader.load(format="kafka", **options).select(
            col("partition").cast("long").alias("partition_id"),
            col("offset").alias("message_offset"),
            col("timestamp").alias("sent_at"),
            col("key").alias("message_key"),
            col("value").alias("message_value"),
        )
