"""Points: clean positions deduplicated to their declared grain of one row per aircraft and timestamp."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airmart.schema import CLEAN_FIELDS

# The timestamp comes first because events are stored roughly in time order, which makes sorting by it cheap.
GRAIN = ("observed_at", "icao24")
_STATE_COLUMNS = [name for name in CLEAN_FIELDS if name not in GRAIN]


def deduplicate(positions: DataFrame) -> DataFrame:
    """Keep the row with the max state per aircraft and timestamp, with counts of `copies` and distinct `variants`."""
    # Pre-aggregate by variant so that even a heavily skewed group of conflicting reports is spread across all tasks.
    variant_counts = positions.groupBy(*CLEAN_FIELDS).count()
    return (
        variant_counts.groupBy(*GRAIN)
        .agg(
            F.max(F.struct(*_STATE_COLUMNS)).alias("state"),
            F.sum("count").alias("copies"),
            F.count("*").alias("variants"),
        )
        .select(*GRAIN, "state.*", "copies", "variants")
    )


def get_tiebreak_columns(*columns: str) -> list[str]:
    """Return the shortest prefix of state columns covering `columns`. Later ones cannot affect which values are kept."""
    return _STATE_COLUMNS[: max(map(_STATE_COLUMNS.index, columns)) + 1]


def deduplicate_points(positions: DataFrame, *columns: str) -> DataFrame:
    """Return the `deduplicate` rows with only `icao24`, `observed_at` and `columns`. Duplicates are combined map-side."""
    return (
        positions.groupBy(*GRAIN)
        .agg(F.max(F.struct(*get_tiebreak_columns(*columns))).alias("state"))
        .select("icao24", "observed_at", *(f"state.{name}" for name in columns))
    )
