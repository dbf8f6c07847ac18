"""Silver and gold tables computed directly from `state_events`."""

from pyspark.sql import DataFrame, SparkSession

from airmart.operators import curation, marts, points
from airmart.sources.dataset import state_events


def clean_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid events, typed and normalised, with speed in km/h and altitude band."""
    return curation.clean_events(state_events(spark, data_dir))


def rejected_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid events unchanged, with all the validation rules each one failed."""
    return curation.quarantine_events(state_events(spark, data_dir))


def deduplicate_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate positions by aircraft and timestamp, with counts of copies and conflicting variants."""
    return points.deduplicate(clean_positions(spark, data_dir))


def country_airspace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return aircraft count, altitude and speed metrics, and last-seen time per country."""
    return marts.sort_country_mart(
        marts.country_airspace(marts.to_activity(clean_positions(spark, data_dir)))
    )


def altitude_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event count, aircraft count and mean speed per altitude band, busiest first."""
    return marts.sort_altitude_mart(
        marts.altitude_distribution(marts.to_activity(clean_positions(spark, data_dir)))
    )


def aircraft_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid position for each aircraft."""
    return marts.latest_state(
        marts.roll_up(clean_positions(spark, data_dir), marts.LATEST_MEASURES)
    )


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with raw, clean and rejected counts, coverage and acceptance rate."""
    rollup = marts.roll_up(clean_positions(spark, data_dir), marts.TOTAL_MEASURES)
    return marts.run_summary_from_events(state_events(spark, data_dir), rollup)
