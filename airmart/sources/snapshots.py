"""Parsing of live position API responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from airmart.functions.instants import format_iso_timestamp
from airmart.functions.json_text import parse_object
from airmart.functions.text import null_if_empty, strip_white_space
from airmart.schema import EVENT_FIELDS, LIVE_SOURCE

# Index of each event field in a state vector.
VECTOR_POSITIONS = {
    "icao24": 0,
    "callsign": 1,
    "origin_country": 2,
    "longitude": 5,
    "latitude": 6,
    "baro_altitude": 7,
    "on_ground": 8,
    "velocity": 9,
    "true_track": 10,
    "vertical_rate": 11,
}
VECTOR_LENGTH = max(VECTOR_POSITIONS.values()) + 1


def parse_snapshot_events(snapshots: DataFrame, source: str = LIVE_SOURCE) -> DataFrame:
    """Explode each `payload` into one unvalidated event per state vector, using `fetched_at` as the event time.

    A payload without states produces no events. A malformed payload or a vector that is too short fails the job.
    """
    vectors = parse_object(col("payload"), "struct<states array<array<string>>>")[
        "states"
    ]
    fields = {
        name: _parse_vector_field(col("vector"), name) for name in VECTOR_POSITIONS
    }
    fields["callsign"] = strip_white_space(null_if_empty(fields["callsign"]))
    return (
        snapshots.select(
            format_iso_timestamp("fetched_at").alias("observed_at"), "payload"
        )
        .select(
            "observed_at",
            F.explode(F.transform(vectors, _validate_vector_length)).alias("vector"),
        )
        .withColumns({**fields, "source": F.lit(source)})
        .select(*EVENT_FIELDS)
    )


def _validate_vector_length(vector: Column) -> Column:
    error_message = F.concat_ws(
        ": ", F.lit("State vector is too short"), F.to_json(vector)
    )
    return F.when(F.size(vector) >= VECTOR_LENGTH, vector).otherwise(
        F.raise_error(error_message)
    )


def _parse_vector_field(vector: Column, name: str) -> Column:
    raw_value = F.get(vector, VECTOR_POSITIONS[name])
    data_type = EVENT_FIELDS[name]
    if data_type == "string":
        return raw_value
    # The JSON parser returns non-finite numbers in quotes, so strip them before casting.
    parsed_value = F.replace(raw_value, F.lit('"')).try_cast(data_type)
    cast_error = F.raise_error(F.concat(F.lit(f"Incompatible {name}: "), raw_value))
    return F.coalesce(parsed_value, F.when(raw_value.isNotNull(), cast_error))
