"""Ingestion queries that move events between the position API, the topic and the raw log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airmart.functions.instants import instant
from airmart.operators.frames import union_by_name
from airmart.plans import ingest
from airmart.queries.replay import replay_messages
from airmart.schema import ADDITIVE_FIELDS, EVENT_FIELDS
from airmart.scratch import scratch_dir
from airmart.sources import dataset
from airmart.sources.event_json import decode_events, decode_with_additive_fields
from airmart.sources.raw_log import RawLog
from airmart.sources.snapshots import parse_snapshot_events
from airmart.sources.topic import EVENT_KEY_COLUMNS, TableTopic, decode_messages
from airmart.streaming.drain import (
    DEFAULT_GROUP,
    ConsumerGroup,
    drain_capped,
    drain_topic,
    resume_from_commits,
)


def land_events_to_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write `state_events` to a raw log without a broker, and return the log's events."""
    return _round_trip_via_log(dataset.state_events(spark, data_dir))


def ingest_snapshots_to_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the events in `api_snapshots` to a raw log, and return the log's events with parsed timestamps."""
    return _parse_timestamps(
        _round_trip_via_log(
            parse_snapshot_events(dataset.api_snapshots(spark, data_dir))
        )
    )


def publish_events_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish `state_events` as messages keyed by aircraft, and return the decoded messages."""
    return _round_trip_via_topic(dataset.state_events(spark, data_dir))


def ingest_snapshots_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the events in `api_snapshots`, and return the decoded messages with parsed timestamps."""
    return _parse_timestamps(
        _round_trip_via_topic(
            parse_snapshot_events(dataset.api_snapshots(spark, data_dir))
        )
    )


def drain_topic_to_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic into a raw log across a restart, and return the events with their extra field names."""
    log = _new_log(spark)
    group = _new_consumer_group(spark, DEFAULT_GROUP)
    replay_messages(spark, data_dir, lambda topic: drain_topic(topic, group, log))
    extra_fields = F.array_join(F.sort_array(F.map_keys(ADDITIVE_FIELDS)), ",")
    return decode_with_additive_fields(log.read()).select(
        *EVENT_FIELDS, extra_fields.alias("extra_fields")
    )


def drain_topic_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic's first 500 messages into a raw log, and report which messages were consumed."""
    return drain_capped(
        dataset.archived_topic(spark, data_dir),
        _new_consumer_group(spark, DEFAULT_GROUP),
        _new_log(spark),
    )


def resume_topic_from_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the warehouse's consumer group from `consumer_commits`, and return the newly consumed messages."""
    log = _new_log(spark)
    group = _new_consumer_group(spark, DEFAULT_GROUP)
    resume_from_commits(
        dataset.archived_topic(spark, data_dir),
        dataset.consumer_commits(spark, data_dir),
        group,
        log,
    )
    return group.receipts(spark).read()


def replay_topic_to_new_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a raw log with a new consumer group, and compare it with the original group's log per aircraft."""
    consumers = {
        name: (_new_consumer_group(spark, name), _new_log(spark))
        for name in ("original", "replay")
    }
    for name in ("original", "replay", "original"):
        drain_topic(dataset.archived_topic(spark, data_dir), *consumers[name])

    lines = union_by_name(
        log.read().withColumn("log_name", F.lit(name))
        for name, (_, log) in consumers.items()
    )
    return (
        decode_events(lines, ["log_name"], EVENT_KEY_COLUMNS)
        .groupBy("log_name", "icao24")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("observed_at").alias("distinct_times"),
        )
    )


def _new_log(spark: SparkSession) -> RawLog:
    return RawLog(spark, scratch_dir(spark, "raw"))


def _new_consumer_group(spark: SparkSession, name: str) -> ConsumerGroup:
    return ConsumerGroup(name, scratch_dir(spark, "progress"))


def _round_trip_via_log(events: DataFrame) -> DataFrame:
    log = _new_log(events.sparkSession)
    ingest.land_events(events, log)
    return log.read_events()


def _round_trip_via_topic(events: DataFrame) -> DataFrame:
    topic = TableTopic(
        events.sparkSession, f"{scratch_dir(events.sparkSession, 'topic')}/messages"
    )
    ingest.publish_events(events, topic)
    decoded = decode_messages(topic.read(), keep=["message_key"])
    return decoded.select(F.col("message_key").cast("string"), *EVENT_FIELDS)


def _parse_timestamps(events: DataFrame) -> DataFrame:
    return events.withColumn("observed_at", instant(F.col("observed_at")))
