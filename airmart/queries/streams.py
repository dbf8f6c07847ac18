"""Streaming jobs replayed over historical data, with restarts between batches. Each returns its final table."""

from pyspark.sql import DataFrame, SparkSession

from airmart.queries.replay import replay_events, replay_log, replay_messages
from airmart.scratch import scratch_dir
from airmart.sources.warehouse import Warehouse
from airmart.streaming import live_tables
from airmart.streaming.band_changes import BandChanges
from airmart.streaming.contact_sessions import ContactSessions
from airmart.streaming.curation import curate_log, build_file_ledger


def stream_log_curation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split raw files into clean and rejected rows as they arrive, and return the per-file reconciliation ledger."""
    warehouse = Warehouse(spark, scratch_dir(spark, "warehouse"))
    checkpoint_dir = scratch_dir(spark, "progress")
    replay_log(
        spark, data_dir, lambda log: curate_log(log, warehouse, checkpoint_dir), count=3
    )
    return build_file_ledger(warehouse)


def stream_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each aircraft's latest valid state from the topic."""
    return _stream_from_topic(spark, data_dir, live_tables.LatestState)


def stream_altitude_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the altitude mart from the topic, with exact distinct counts."""
    return _stream_from_topic(spark, data_dir, live_tables.AltitudeDistribution)


def stream_rejection_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the topic's validation failures per rule in sliding windows, for alerting."""
    return _stream_from_topic(spark, data_dir, live_tables.RejectionMonitor)


def stream_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the topic's clean events, removing producer retries."""
    return _stream_from_topic(spark, data_dir, live_tables.DistinctPositions)


def stream_band_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a change event for each message that changes an aircraft's current altitude band."""
    return _stream_from_topic(spark, data_dir, BandChanges)


def stream_country_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic per country in ten-minute windows, updating them as late events arrive."""
    return _stream_from_landed_events(spark, data_dir, live_tables.CountryWindows)


def stream_contact_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sessions of continuous contact per aircraft, merging them when late events close a gap."""
    return _stream_from_landed_events(spark, data_dir, ContactSessions)


def _stream_from_topic(
    spark: SparkSession, data_dir: str, kind: type[live_tables.LiveTable]
) -> DataFrame:
    table = kind(spark, scratch_dir(spark, "live"))
    replay_messages(spark, data_dir, table.follow_topic)
    return table.read()


def _stream_from_landed_events(
    spark: SparkSession, data_dir: str, kind: type[live_tables.LiveTable]
) -> DataFrame:
    table = kind(spark, scratch_dir(spark, "live"))
    replay_events(spark, data_dir, table.follow)
    return table.read()
