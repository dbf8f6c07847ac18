"""Pre-aggregated sketches for estimating distinct aircraft counts without scanning events."""

from pyspark.sql import Column, DataFrame, SparkSession

from airmart.operators import sketches
from airmart.sources import files


class AircraftSketchTable:
    """One mergeable aircraft sketch per day and country, partitioned by `event_date`."""

    SCHEMA = "origin_country string, events bigint, sketch binary, event_date date"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def refresh(self, positions: DataFrame) -> None:
        """Overwrite the partitions for the dates in `positions`, which must contain all rows for those dates."""
        files.swap_partitions(
            sketches.aircraft_sketches(positions), self.path, "event_date"
        )

    def estimate(self, predicate: Column | None = None) -> DataFrame:
        """Estimate distinct aircraft at every grain, optionally filtering on `event_date` and `origin_country`."""
        sketch_df = self.spark.read.schema(self.SCHEMA).parquet(self.path)
        return sketches.estimate_aircraft(
            sketch_df if predicate is None else sketch_df.filter(predicate)
        )
