"""Schemas and validation thresholds shared by all warehouse layers."""

from collections.abc import Mapping

# Raw aircraft state event. Every field is nullable so that invalid events can reach the quarantine table.
EVENT_FIELDS = {
    "observed_at": "string",
    "icao24": "string",
    "callsign": "string",
    "origin_country": "string",
    "longitude": "double",
    "latitude": "double",
    "baro_altitude": "double",
    "velocity": "double",
    "true_track": "double",
    "vertical_rate": "double",
    "on_ground": "boolean",
    "source": "string",
}

# Map column in the bronze and quarantine tables that holds fields added by newer producers (schema evolution).
ADDITIVE_FIELDS = "additive_fields"

# Validated position record. Column order is also the tie-break order for records with the same aircraft and timestamp.
CLEAN_FIELDS = {
    "observed_at": "timestamp",
    "icao24": "string",
    "callsign": "string",
    "origin_country": "string",
    "longitude": "double",
    "latitude": "double",
    "baro_altitude_m": "double",
    "speed_kmh": "double",
    "true_track": "double",
    "vertical_rate": "double",
    "on_ground": "boolean",
    "altitude_band": "string",
    "source": "string",
}

# Country mart schema.
COUNTRY_MART_FIELDS = {
    "origin_country": "string",
    "aircraft_count": "bigint",
    "position_events": "bigint",
    "avg_altitude_m": "double",
    "avg_speed_kmh": "double",
    "airborne_events": "bigint",
    "latest_event_at": "timestamp",
}

# Altitude mart schema.
ALTITUDE_MART_FIELDS = {
    "altitude_band": "string",
    "position_events": "bigint",
    "aircraft_count": "bigint",
    "avg_speed_kmh": "double",
}

# Run summary metrics.
SUMMARY_FIELDS = {
    "raw_events": "bigint",
    "clean_events": "bigint",
    "rejected_events": "bigint",
    "distinct_aircraft": "bigint",
    "countries": "bigint",
    "altitude_bands": "bigint",
    "acceptance_rate_pct": "double",
}

# Inclusive bounds of valid telemetry.
LONGITUDE_RANGE = (-180, 180)
LATITUDE_RANGE = (-90, 90)
VELOCITY_RANGE_MS = (0, 388.89)
SPEED_RANGE_KMH = (0, 1400)
ALTITUDE_RANGE_M = (0, 20000)

# Altitude bands in ascending order, and the lower bounds of the top two.
ALTITUDE_BANDS = ("ground", "low", "medium", "cruise")
MEDIUM_MIN_ALTITUDE_M = 3000
CRUISE_MIN_ALTITUDE_M = 9000

# Event sources: the live position API or a sample data producer.
LIVE_SOURCE = "live"
SOURCES = (LIVE_SOURCE, "sample")

KMH_PER_MS = 3.6

# An aircraft with no events for longer than this is considered out of contact.
CONTACT_GAP_S = 900


def to_ddl(fields: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in fields.items())
