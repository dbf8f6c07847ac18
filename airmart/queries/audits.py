"""Audits of raw files, the topic and its consumers, and position API polling."""

from pyspark.sql import DataFrame, SparkSession

from airmart.operators import log_audit, poll_audit, sketches, topic_audit
from airmart.sources.dataset import (
    api_snapshots,
    consumer_commits,
    raw_log_lines,
    topic_messages,
)
from airmart.sources.raw_log import TOPIC_PREFIX, filter_finished_lines


def log_compatibility_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which raw files would break a build and which have only additive schema changes."""
    return log_audit.compatibility_check(raw_log_lines(spark, data_dir, to_parse=True))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every field and JSON type in the raw files, with when it was first and last seen."""
    return log_audit.schema_drift(raw_log_lines(spark, data_dir, to_parse=True))


def reconcile_topic_and_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the topic with its raw files to find lost, duplicated and unconsumed events."""
    log_lines = filter_finished_lines(raw_log_lines(spark, data_dir), TOPIC_PREFIX)
    return topic_audit.reconcile(topic_messages(spark, data_dir), log_lines)


def topic_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report load, offset gaps, producer retries, key mismatches and out-of-order timestamps per topic partition."""
    return topic_audit.partition_audit(topic_messages(spark, data_dir, to_parse=True))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lag per consumer group and topic partition."""
    return topic_audit.consumer_lag(
        topic_messages(spark, data_dir), consumer_commits(spark, data_dir)
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate counts for keys that account for about 2% or more of their topic partition's messages."""
    return sketches.hot_keys(topic_messages(spark, data_dir))


def snapshot_poll_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly polling coverage and counts of malformed, empty, duplicate and stale responses."""
    return poll_audit.hourly_polls(api_snapshots(spark, data_dir))
