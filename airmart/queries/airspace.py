"""Air traffic queries by hour, country, altitude band and location."""

from pyspark.sql import DataFrame, SparkSession

from airmart.operators import networks, sketches, traffic
from airmart.plans.summaries import AircraftSketchTable
from airmart.queries.curated import clean_positions
from airmart.scratch import scratch_dir


def country_airspace_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country mart as an hourly time series, with the change in aircraft count for each hour."""
    return traffic.country_airspace_hourly(clean_positions(spark, data_dir))


def country_band_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate by country and altitude band, including subtotals with exact distinct counts."""
    return traffic.country_band_totals(clean_positions(spark, data_dir))


def airspace_as_of_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each aircraft's position as of every hour boundary."""
    return traffic.airspace_as_of_hour(clean_positions(spark, data_dir))


def rolling_active_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each country's active aircraft over a trailing 24-hour window, and those seen for the first time."""
    return traffic.rolling_active_aircraft(clean_positions(spark, data_dir))


def traffic_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event count, aircraft count and mean speed per one-degree grid cell and altitude band."""
    return traffic.density_grid(clean_positions(spark, data_dir))


def close_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of airborne aircraft within five nautical miles and 300 m of each other in the same minute."""
    return traffic.close_encounters(clean_positions(spark, data_dir))


def discover_airfields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer airfields from telemetry alone, as connected components of ground positions."""
    return networks.discover_airfields(clean_positions(spark, data_dir))


def fleet_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group aircraft into likely fleets based on shared callsigns."""
    return networks.fleet_groups(clean_positions(spark, data_dir))


def approx_aircraft_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct aircraft counts from sketches stored per day and country."""
    sketch_table = AircraftSketchTable(spark, scratch_dir(spark, "summaries"))
    sketch_table.refresh(clean_positions(spark, data_dir))
    return sketch_table.estimate()


def approx_band_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate speed and altitude percentiles per altitude band."""
    return sketches.band_quantiles(clean_positions(spark, data_dir))
