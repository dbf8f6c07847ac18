"""Event ingestion into the raw log or the topic."""

from pyspark.sql import DataFrame

from airmart.sources.event_json import encode_lines
from airmart.sources.raw_log import DIRECT_PREFIX, FINISHED_SUFFIX, RawLog
from airmart.sources.topic import Topic, encode_messages

DEFAULT_LOG_NAME = "events"


def land_events(events: DataFrame, log: RawLog, name: str = DEFAULT_LOG_NAME) -> None:
    """Write events to the log file `direct_<name>.jsonl` without validation. A rerun overwrites the file."""
    log.write(encode_lines(events), f"{DIRECT_PREFIX}{name}{FINISHED_SUFFIX}")


def publish_events(events: DataFrame, topic: Topic) -> None:
    """Publish one message per event, keyed by aircraft, without validation."""
    topic.publish(encode_messages(events))
