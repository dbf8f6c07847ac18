"""Validation: split raw events into clean positions and quarantined events. Supports batch and streaming input."""

from collections.abc import Mapping, Sequence
from functools import cache
from types import MappingProxyType

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from airmart import schema
from airmart.functions.conditions import all_of, is_true
from airmart.functions.instants import instant
from airmart.functions.numbers import is_finite, two_decimals
from airmart.functions.text import null_if_empty, trim_spaces

# Maps each rejection reason to the condition an event must satisfy. A null condition counts as a failure.
Rules = Mapping[str, Column]


@cache
def standard_rules() -> Rules:
    """Return the six telemetry validation rules, in the order their failures are reported."""
    return MappingProxyType(
        {
            "missing_observed_at": col("observed_at").isNotNull(),
            "missing_icao24": trim_spaces("icao24") != "",
            "invalid_longitude": col("longitude").between(*schema.LONGITUDE_RANGE),
            "invalid_latitude": col("latitude").between(*schema.LATITUDE_RANGE),
            "invalid_velocity": col("velocity").between(*schema.VELOCITY_RANGE_MS),
            "invalid_altitude": col("baro_altitude").between(*schema.ALTITUDE_RANGE_M),
        }
    )


def is_valid(rules: Rules | None = None) -> Column:
    """Return true for events that pass all rules, otherwise false or null. Range predicates push down to Parquet."""
    return all_of((rules or standard_rules()).values())


def violates_rule(rule_name: str) -> Column:
    """Return whether an event violates the named standard rule. The result is never null."""
    return ~is_true(standard_rules()[rule_name])


def normalized_aircraft_id() -> Column:
    """Trim and lowercase `icao24` so that all events from one aircraft share the same key."""
    return F.lower(trim_spaces("icao24"))


def is_airborne(on_ground_col: str = "on_ground") -> Column:
    """Return true when the on-ground flag is false or null."""
    return ~is_true(on_ground_col)


def to_positions(events: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Project events to the clean schema, followed by the columns in `keep`, without validating them."""
    return events.select(*_position_columns(), *keep)


def clean_events(
    events: DataFrame, keep: Sequence[str] = (), rules: Rules | None = None
) -> DataFrame:
    """Return valid events as typed, normalised positions. Duplicates are kept; an unparsable timestamp fails the job."""
    return to_positions(events.filter(is_valid(rules)), keep)


def quarantine_events(events: DataFrame, rules: Rules | None = None) -> DataFrame:
    """Return exactly the events that `clean_events` rejects, unchanged, with all failed rules in `rejection_reason`."""
    reasons = [
        F.when(~is_true(rule), name)
        for name, rule in (rules or standard_rules()).items()
    ]
    return events.filter(~is_true(is_valid(rules))).withColumn(
        "rejection_reason", F.concat_ws("; ", *reasons)
    )


def zero_ground_altitude(events: DataFrame) -> DataFrame:
    """Replace null or finite negative altitudes with 0 on the ground, where such barometer readings are common."""
    altitude = col("baro_altitude")
    is_unreliable = altitude.isNull() | ((altitude < 0) & is_finite(altitude))
    return events.withColumn(
        "baro_altitude",
        F.when(col("on_ground") & is_unreliable, 0.0).otherwise(altitude),
    )


@cache
def _position_columns() -> tuple[Column, ...]:
    altitude = col("baro_altitude")
    derived = {
        "observed_at": instant(col("observed_at")),
        "icao24": normalized_aircraft_id(),
        "callsign": null_if_empty(trim_spaces("callsign")),
        "baro_altitude_m": altitude,
        "speed_kmh": two_decimals(col("velocity") * schema.KMH_PER_MS),
        "altitude_band": (
            F.when(col("on_ground"), "ground")
            .when(altitude < schema.MEDIUM_MIN_ALTITUDE_M, "low")
            .when(altitude < schema.CRUISE_MIN_ALTITUDE_M, "medium")
            .otherwise("cruise")
        ),
    }
    return tuple(
        derived[name].alias(name) if name in derived else col(name)
        for name in schema.CLEAN_FIELDS
    )
