"""Data quality, timeliness and coverage metrics for incoming events."""

from pyspark.sql import DataFrame, SparkSession

from airmart.operators import consistency, faults, monitoring
from airmart.queries.curated import clean_positions
from airmart.sources.dataset import (
    api_snapshots,
    raw_log_lines,
    state_events,
    topic_messages,
)
from airmart.sources.event_json import decode_events
from airmart.sources.raw_log import DIRECT_PREFIX, filter_finished_lines
from airmart.sources.snapshots import parse_snapshot_events
from airmart.sources.topic import decode_messages


def rejection_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected events and affected aircraft per combination of failed validation rules."""
    return faults.rejection_reason_counts(state_events(spark, data_dir))


def top_faulty_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 aircraft by failure count for each validation rule."""
    return faults.top_faulty_aircraft(state_events(spark, data_dir))


def sample_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 20 rejected events per reason for manual review."""
    return faults.sample_quarantine(state_events(spark, data_dir))


def stricter_rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events and aircraft that would be dropped by requiring a country, a ground flag or a known source."""
    return faults.rule_impact(state_events(spark, data_dir), faults.stricter_rules())


def stale_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find aircraft with no valid event for over a day, and count their invalid events since then."""
    return faults.stale_aircraft(state_events(spark, data_dir))


def rejected_last_known_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each aircraft's last known position before it sent invalid coordinates, to locate reception faults."""
    return faults.last_known_positions(state_events(spark, data_dir))


def acceptance_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the acceptance rate per ingestion hour, flagging rates over 5 points below the preceding day's."""
    return monitoring.acceptance_rate_alerts(state_events(spark, data_dir))


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure arrival delay and the frequency of out-of-order events, to size reprocessing windows."""
    return monitoring.arrival_lateness(state_events(spark, data_dir))


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, distinct values and numeric range for each event field per ingestion date."""
    return monitoring.field_profile(state_events(spark, data_dir))


def feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which feeds (API snapshots, topic, direct logs) contain each aircraft."""
    return monitoring.feed_coverage(
        {
            "snapshot": parse_snapshot_events(api_snapshots(spark, data_dir)),
            "topic": decode_messages(topic_messages(spark, data_dir, to_parse=True)),
            "log": decode_events(
                filter_finished_lines(
                    raw_log_lines(spark, data_dir, to_parse=True), DIRECT_PREFIX
                )
            ),
        }
    )


def day_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event date's cumulative completeness by day, to show when daily metrics are final."""
    return monitoring.day_completeness(state_events(spark, data_dir))


def registration_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find aircraft counted more than once in the country mart, with their most frequently reported country."""
    return consistency.registration_conflicts(clean_positions(spark, data_dir))


def speed_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare reported and position-derived speeds per aircraft, to detect unit errors and frozen positions."""
    return consistency.speed_agreement(clean_positions(spark, data_dir))


def reception_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find one-degree grid cells where aircraft stop reporting mid-flight, to locate gaps in receiver coverage."""
    return consistency.reception_gaps(clean_positions(spark, data_dir))
