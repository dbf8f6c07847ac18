"""Flights: legs, utilisation, take-offs and landings, and routes. Every function takes clean positions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from airmart.functions.geo import degree_cell, place
from airmart.functions.instants import (
    DAY_S,
    MICROS_PER_SECOND,
    MINUTE_S,
    micros_between,
    utc_date,
)
from airmart.functions.numbers import zero_if_null
from airmart.operators.curation import is_airborne
from airmart.operators.points import deduplicate_points
from airmart.operators.sequences import (
    CUMULATIVE_FRAME,
    Ordering,
    time_ordering,
    consecutive_pairs,
    exact_medians,
    with_prior_slices_aggregate,
)
from airmart.operators.tracks import (
    track_ordering,
    is_airborne_step,
    step_km,
    step_micros,
    with_steps,
)
from airmart.schema import CONTACT_GAP_S
from airmart.scratch import materialize

# A take-off further than this from the previous landing implies an unobserved flight in between.
SAME_AIRFIELD_KM = 15


def flight_legs(positions: DataFrame, max_gap_s: int = CONTACT_GAP_S) -> DataFrame:
    """Sessionise each aircraft's track into airborne legs. A ground point or a gap over `max_gap_s` ends a leg.

    Points are pre-aggregated into partial legs within each slice, so only those partial legs are numbered across slices.
    """
    track = deduplicate_points(
        positions, "longitude", "latitude", "baro_altitude_m", "speed_kmh", "on_ground"
    )
    ordering = track_ordering(positions)
    is_in_flight = is_airborne_step()
    measures = {
        "started_at": (F.min, col("observed_at")),
        "ended_at": (F.max, col("observed_at")),
        "points": (F.sum, F.lit(1)),
        "distance_km": (F.sum, F.when(is_in_flight, step_km()).otherwise(0.0)),
        "max_altitude_m": (F.max, col("baro_altitude_m")),
        "max_speed_kmh": (F.max, col("speed_kmh")),
    }
    partial_legs = materialize(
        with_steps(track, ordering, max_gap_s)
        .filter(is_airborne())
        .withColumn(
            "legs_in_slice",
            F.count_if(~is_in_flight).over(
                ordering.within_slice.rowsBetween(*CUMULATIVE_FRAME)
            ),
        )
        .groupBy(*ordering.slice_keys, "legs_in_slice")
        .agg(
            *(
                agg_func(value).alias(name)
                for name, (agg_func, value) in measures.items()
            )
        )
    )
    return (
        with_prior_slices_aggregate(
            partial_legs, ordering, F.max("legs_in_slice"), F.sum, "earlier_legs"
        )
        .groupBy(
            "icao24",
            (zero_if_null("earlier_legs") + col("legs_in_slice")).alias("leg_no"),
        )
        .agg(*(agg_func(name).alias(name) for name, (agg_func, _) in measures.items()))
    )


def daily_activity(positions: DataFrame, max_gap_s: int = CONTACT_GAP_S) -> DataFrame:
    """Compute airborne time, distance and distinct callsigns per aircraft and day. Steps count towards their end date."""
    is_in_flight = is_airborne_step()
    return (
        with_steps(
            deduplicate_points(
                positions, "callsign", "longitude", "latitude", "on_ground"
            ),
            track_ordering(positions),
            max_gap_s,
        )
        .groupBy("icao24", utc_date("observed_at").alias("event_date"))
        .agg(
            F.count("*").alias("points"),
            F.count_distinct("callsign").alias("callsigns"),
            (
                F.sum(F.when(is_in_flight, step_micros()).otherwise(0))
                / MICROS_PER_SECOND
            ).alias("airborne_s"),
            F.sum(F.when(is_in_flight, step_km()).otherwise(0.0)).alias("distance_km"),
        )
    )


def takeoffs_and_landings(
    positions: DataFrame, max_gap_s: int = CONTACT_GAP_S
) -> DataFrame:
    """Detect `on_ground` transitions and locate each at its ground point. Points with a null flag are skipped."""
    on_ground = col("on_ground")
    output_columns = ("longitude", "latitude", "callsign")
    return (
        with_steps(
            deduplicate_points(positions, *output_columns, "on_ground").filter(
                on_ground.isNotNull()
            ),
            track_ordering(positions),
            max_gap_s,
        )
        .filter(col("in_contact") & (on_ground != col("previous.on_ground")))
        .select(
            "icao24",
            col("observed_at").alias("moved_at"),
            F.when(on_ground, "landing").otherwise("takeoff").alias("movement"),
            *(
                F.when(on_ground, col(name))
                .otherwise(col(f"previous.{name}"))
                .alias(name)
                for name in output_columns
            ),
        )
    )


def route_flows(positions: DataFrame, max_flight_s: int = DAY_S) -> DataFrame:
    """Summarise flights between one-degree grid cells. A flight is a take-off whose next movement is a landing."""
    origin = degree_cell(place("previous"))
    dest = degree_cell(place())
    route_keys = {
        "from_lon": origin.longitude,
        "from_lat": origin.latitude,
        "to_lon": dest.longitude,
        "to_lat": dest.latitude,
    }
    return _summarise_durations(
        _pair_movements(positions, "takeoff", "landing", max_flight_s),
        route_keys,
        "flights",
    )


def ground_turnarounds(positions: DataFrame, max_stay_s: int = DAY_S) -> DataFrame:
    """Summarise turnarounds per one-degree grid cell. A turnaround is a landing whose next movement is a nearby take-off."""
    turnarounds = _pair_movements(positions, "landing", "takeoff", max_stay_s).filter(
        step_km() <= SAME_AIRFIELD_KM
    )
    landing_cell = degree_cell(place("previous"))
    return _summarise_durations(
        turnarounds,
        {"cell_lon": landing_cell.longitude, "cell_lat": landing_cell.latitude},
        "turnarounds",
    )


def _pair_movements(
    positions: DataFrame, start_type: str, end_type: str, max_duration_s: int
) -> DataFrame:
    """Return each `end_type` movement whose `previous` movement is a `start_type`, with the elapsed time in `micros`."""
    movements = takeoffs_and_landings(positions).drop("callsign")
    duration_micros = micros_between("previous.moved_at", "moved_at")
    is_match = (
        (col("previous.movement") == start_type)
        & (col("movement") == end_type)
        & (duration_micros <= max_duration_s * MICROS_PER_SECOND)
    )
    ordering = time_ordering(positions, "icao24", "moved_at")
    return consecutive_pairs(movements, ordering, is_match).withColumn(
        "micros", duration_micros
    )


def _summarise_durations(
    intervals: DataFrame, keys: dict[str, Column], count_name: str
) -> DataFrame:
    """Compute interval and aircraft counts and the exact median duration per group. Skewed groups span multiple tasks."""
    durations = materialize(
        intervals.withColumns(keys).select(*keys, "icao24", "micros")
    )
    totals = durations.groupBy(*keys).agg(
        F.count("*").alias(count_name),
        F.count_distinct("icao24").alias("aircraft_count"),
    )
    medians = exact_medians(
        durations, Ordering(tuple(keys), "micros", MINUTE_S * MICROS_PER_SECOND)
    )
    return totals.join(
        medians.select(
            *keys, (col("median") / MICROS_PER_SECOND).alias("median_duration_s")
        ),
        list(keys),
    )
