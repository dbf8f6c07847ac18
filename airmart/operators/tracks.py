"""Per-aircraft trajectory analysis on the deduplicated points of clean positions.

A *step* is the segment from an aircraft's `previous` point to the current one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from airmart.functions.conditions import is_true
from airmart.functions.geo import distance_km, place, wrap_longitude
from airmart.functions.instants import (
    HOUR_S,
    MICROS_PER_SECOND,
    MINUTE_S,
    micros_between,
    period_number,
    period_start,
)
from airmart.operators.curation import is_airborne
from airmart.operators.points import deduplicate_points
from airmart.operators.sequences import (
    CUMULATIVE_FRAME,
    Ordering,
    time_ordering,
    consecutive_pairs,
    merge_slice_boundaries,
    with_previous,
)
from airmart.schema import CONTACT_GAP_S, SPEED_RANGE_KMH


def track_ordering(positions: DataFrame) -> Ordering:
    """Build the ordering of each aircraft's points by observation time."""
    return time_ordering(positions, "icao24", "observed_at")


def with_steps(track: DataFrame, ordering: Ordering, max_gap_s: int) -> DataFrame:
    """Add each point's `previous` point and an `in_contact` flag, true if they are at most `max_gap_s` apart.

    `previous` is only meaningful where `in_contact` is true.
    """
    lagged = with_previous(track, ordering, max_gap_s)
    return lagged.withColumn(
        "in_contact", is_true(step_micros() <= max_gap_s * MICROS_PER_SECOND)
    )


def step_micros() -> Column:
    """Return the duration of a step in microseconds."""
    return micros_between("previous.observed_at", "observed_at")


def step_km() -> Column:
    """Return the length of a step in kilometres."""
    return distance_km(place("previous"), place())


def is_airborne_step() -> Column:
    """Return whether a step is `in_contact` and airborne at both endpoints."""
    return col("in_contact") & is_airborne() & is_airborne("previous.on_ground")


def position_jumps(
    positions: DataFrame, min_km: float = 5, max_kmh: float = SPEED_RANGE_KMH[1]
) -> DataFrame:
    """Find points more than `min_km` from the previous point whose implied speed exceeds `max_kmh`."""
    distance = step_km()
    speed = distance / (step_micros() / (HOUR_S * MICROS_PER_SECOND))
    track = deduplicate_points(positions, "longitude", "latitude")
    return consecutive_pairs(
        track, track_ordering(positions), (distance > min_km) & (speed > max_kmh)
    ).select(
        "icao24",
        "observed_at",
        col("previous.observed_at").alias("previous_at"),
        distance.alias("distance_km"),
        speed.alias("implied_speed_kmh"),
    )


def callsign_history(positions: DataFrame) -> DataFrame:
    """Build each aircraft's callsign validity periods (SCD Type 2). A null callsign doesn't end a period.

    Runs of the same callsign are found within each slice, then merged across slices. Only the first and last run of a
    slice can merge with another.
    """
    callsign_points = deduplicate_points(positions, "callsign").filter(
        col("callsign").isNotNull()
    )
    ordering = track_ordering(positions)
    slice_window = ordering.within_slice
    callsign_changed = col("callsign") != F.lag("callsign").over(slice_window)
    runs = (
        ordering.sliced(callsign_points)
        .withColumns(
            {
                "changed": callsign_changed,
                "next_at": F.lead("observed_at").over(slice_window),
            }
        )
        .withColumn(
            "piece_no",
            F.count_if("changed").over(slice_window.rowsBetween(*CUMULATIVE_FRAME)),
        )
        .groupBy(*ordering.slice_keys, "piece_no", "callsign")
        .agg(
            F.min("observed_at").alias("observed_at"),
            F.max_by("next_at", "observed_at").alias("next_at"),
            F.max("observed_at").alias("last_seen_at"),
            F.count("*").alias("points"),
        )
    )
    is_first_in_slice = col("piece_no") == 0
    is_last_in_slice = col("next_at").isNull()
    valid_from = F.max(F.when(~col("continues"), col("observed_at"))).over(
        slice_window.rowsBetween(*CUMULATIVE_FRAME)
    )
    return (
        merge_slice_boundaries(runs, is_first_in_slice | is_last_in_slice)
        .withColumns(
            {
                "continues": is_first_in_slice & is_true(~callsign_changed),
                "next_at": F.coalesce(
                    "next_at", F.lead("observed_at").over(slice_window)
                ),
            }
        )
        .withColumn("valid_from", valid_from)
        .groupBy(*ordering.slice_keys, "valid_from", "callsign")
        .agg(
            F.max_by("next_at", "last_seen_at").alias("valid_to"),
            F.max("last_seen_at").alias("last_seen_at"),
            F.sum("points").alias("points"),
        )
        .select(
            "icao24", "valid_from", "valid_to", "callsign", "last_seen_at", "points"
        )
    )


def band_transitions(positions: DataFrame, max_gap_s: int = CONTACT_GAP_S) -> DataFrame:
    """Aggregate steps by altitude band transition. Same-band transitions give the dwell time in that band."""
    return (
        with_steps(
            deduplicate_points(positions, "altitude_band"),
            track_ordering(positions),
            max_gap_s,
        )
        .filter("in_contact")
        .groupBy(
            col("previous.altitude_band").alias("from_band"),
            col("altitude_band").alias("to_band"),
        )
        .agg(
            F.count("*").alias("step_count"),
            F.count_distinct("icao24").alias("aircraft_count"),
            (F.sum(step_micros().cast("double")) / MICROS_PER_SECOND).alias("total_s"),
        )
    )


def resample(positions: DataFrame, max_gap_s: int = 300) -> DataFrame:
    """Resample tracks to a one-minute grid, interpolating across gaps of up to `max_gap_s` and never extrapolating."""
    # Each point generates the grid minutes in the interval (previous.observed_at, observed_at].
    last_minute = period_number("observed_at", MINUTE_S)
    first_minute = F.when(
        col("in_contact"), period_number("previous.observed_at", MINUTE_S) + 1
    ).when(col("observed_at") == period_start(last_minute, MINUTE_S), last_minute)

    def interpolate(name: str, delta: Column) -> Column:
        return col(f"previous.{name}") + col("share") * delta

    deltas = {
        name: col(name) - col(f"previous.{name}")
        for name in ("longitude", "latitude", "baro_altitude_m")
    }
    estimates = {name: interpolate(name, deltas[name]) for name in deltas}
    estimates["longitude"] = wrap_longitude(
        interpolate("longitude", wrap_longitude(deltas["longitude"]))
    )
    is_interpolated = col("minute_at") != col("observed_at")
    return (
        with_steps(
            deduplicate_points(positions, *estimates),
            track_ordering(positions),
            max_gap_s,
        )
        .withColumn(
            "minute_no",
            F.explode(
                F.when(
                    first_minute <= last_minute, F.sequence(first_minute, last_minute)
                )
            ),
        )
        .withColumn("minute_at", period_start(col("minute_no"), MINUTE_S))
        .withColumn(
            "share", micros_between("previous.observed_at", "minute_at") / step_micros()
        )
        .select(
            "icao24",
            "minute_at",
            *(
                F.when(is_interpolated, estimate).otherwise(col(name)).alias(name)
                for name, estimate in estimates.items()
            ),
            is_interpolated.alias("interpolated"),
        )
    )
