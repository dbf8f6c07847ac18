"""Traffic aggregations by time and location. Every function takes clean positions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from airmart.functions.conditions import is_true
from airmart.functions.geo import degree_cell, place
from airmart.functions.instants import (
    HOUR_S,
    MICROS_PER_SECOND,
    MINUTE_S,
    period_number,
    period_start,
)
from airmart.functions.numbers import mean_of_hundredths, zero_if_null
from airmart.operators import marts
from airmart.operators.curation import is_airborne
from airmart.operators.points import deduplicate_points
from airmart.operators.proximity import nearby_pairs
from airmart.schema import CONTACT_GAP_S, COUNTRY_MART_FIELDS
from airmart.scratch import materialize

# Height of an altitude layer in the proximity join, as a multiple of the vertical separation threshold.
LIMITS_PER_LAYER = 4


def country_airspace_hourly(positions: DataFrame) -> DataFrame:
    """Compute the country mart per hour, with the change in aircraft count from the previous clock hour."""
    activity = marts.to_activity(
        positions, period_number("observed_at", HOUR_S).alias("hour_no")
    )
    prev_hour_window = (
        Window.partitionBy("origin_country").orderBy("hour_no").rangeBetween(-1, -1)
    )
    return marts.with_means(
        marts.group_totals(activity, "hour_no", "origin_country"), rounded=False
    ).select(
        period_start(col("hour_no"), HOUR_S).alias("hour_start"),
        *COUNTRY_MART_FIELDS,
        (
            col("aircraft_count")
            - zero_if_null(F.max("aircraft_count").over(prev_hour_window))
        ).alias("aircraft_change"),
    )


def country_band_totals(positions: DataFrame) -> DataFrame:
    """Aggregate by country and altitude band, with subtotals and a grand total.

    The cube runs on a rollup, so it expands pre-aggregated rows rather than individual events.
    """
    grains = F.lit(["country_band", "country", "band", "total"])
    return (
        marts.roll_up(positions, marts.TOTAL_MEASURES)
        .cube("origin_country", "altitude_band")
        .agg(
            F.get(grains, F.grouping_id().cast("int")).alias("grain"),
            F.sum("position_events").alias("position_events"),
            F.count_distinct("icao24").alias("aircraft_count"),
            mean_of_hundredths(
                F.sum("speed_total"), F.sum("position_events"), rounded=False
            ).alias("avg_speed_kmh"),
        )
        .select(
            "grain",
            "origin_country",
            "altitude_band",
            "position_events",
            "aircraft_count",
            "avg_speed_kmh",
        )
    )


def density_grid(positions: DataFrame) -> DataFrame:
    """Compute event count, aircraft count and mean speed per one-degree grid cell and altitude band."""
    cell = degree_cell(place())
    keys = ("cell_lon", "cell_lat", "altitude_band")
    activity = marts.to_activity(
        positions, cell.longitude.alias("cell_lon"), cell.latitude.alias("cell_lat")
    )
    totals = marts.with_means(marts.group_totals(activity, *keys), rounded=False)
    return totals.select(*keys, "position_events", "aircraft_count", "avg_speed_kmh")


def airspace_as_of_hour(
    positions: DataFrame, max_age_s: int = CONTACT_GAP_S
) -> DataFrame:
    """Return each aircraft's latest position as of every hour boundary.

    Only positions less than `max_age_s` seconds old are included. `max_age_s` must not exceed one hour.
    """
    if not 0 < max_age_s <= HOUR_S:
        raise ValueError(f"max_age_s must be between 1 and {HOUR_S}, not {max_age_s}")
    observed_micros = F.unix_micros("observed_at")
    age_micros = F.pmod(-observed_micros, F.lit(HOUR_S * MICROS_PER_SECOND))
    output_cols = (
        "observed_at",
        "callsign",
        "longitude",
        "latitude",
        "baro_altitude_m",
        "speed_kmh",
        "altitude_band",
    )
    return (
        positions.filter(is_true(age_micros < max_age_s * MICROS_PER_SECOND))
        .groupBy(
            F.timestamp_micros(observed_micros + age_micros).alias("as_of"), "icao24"
        )
        .agg(F.max(marts.position()).alias("newest"))
        .select("as_of", "icao24", *(f"newest.{name}" for name in output_cols))
    )


def rolling_active_aircraft(positions: DataFrame) -> DataFrame:
    """Compute exact counts of trailing 24-hour, new and cumulative aircraft per country and hour.

    Each hour in which an aircraft is seen emits a +1 delta, deferred until its previous sighting expires, and a -1
    delta 24 hours after that hour. Running sums of these deltas replace 24 overlapping distinct counts. Each window
    partition holds at most one row per hour.
    """

    def make_delta(
        hour_no: Column, change: int, is_new: Column | None = None
    ) -> Column:
        return F.struct(hour_no, F.lit(change), F.lit(is_new)).cast(
            "struct<hour_no bigint, change int, debut int>"
        )

    hour, prev_hour = col("seen"), col("seen_before")
    deltas = F.array(
        make_delta(hour, 0, is_new=prev_hour.isNull()),
        make_delta(F.greatest(hour, prev_hour + 24), 1),
        make_delta(hour + 24, -1),
    )
    cumulative_window = Window.partitionBy("origin_country").orderBy("hour_no")
    return (
        positions.select(
            "origin_country",
            "icao24",
            period_number("observed_at", HOUR_S).alias("seen"),
        )
        .distinct()
        .withColumn(
            "seen_before",
            F.lag("seen").over(
                Window.partitionBy("icao24", "origin_country").orderBy("seen")
            ),
        )
        .select("origin_country", F.inline(deltas))
        .groupBy("origin_country", "hour_no")
        .agg(F.sum("change").alias("change"), F.sum("debut").alias("new_aircraft"))
        .select(
            "origin_country",
            period_start(col("hour_no"), HOUR_S).alias("hour_start"),
            F.sum("change").over(cumulative_window).alias("active_24h"),
            "new_aircraft",
            F.sum("new_aircraft").over(cumulative_window).alias("aircraft_to_date"),
        )
        .filter(col("new_aircraft").isNotNull())
    )


def close_encounters(
    positions: DataFrame, within_km: float = 9.26, within_m: float = 300
) -> DataFrame:
    """Find pairs of airborne aircraft whose latest points in the same minute are closer than both thresholds."""
    coordinates = ("longitude", "latitude", "baro_altitude_m")
    latest_points = materialize(
        deduplicate_points(positions, *coordinates, "on_ground")
        .filter(is_airborne())
        .groupBy(period_number("observed_at", MINUTE_S).alias("minute_no"), "icao24")
        .agg(*(F.max_by(name, "observed_at").alias(name) for name in coordinates))
    )
    # Match each pair once, from the lower aircraft, so the join only needs to search the same layer and upward.
    min_layer, max_layer = (
        F.floor((col("baro_altitude_m") + offset) / (LIMITS_PER_LAYER * within_m))
        for offset in (0, within_m)
    )
    lower_points = latest_points.withColumn(
        "layer", F.explode(F.sequence(min_layer, max_layer))
    )
    upper_points = latest_points.withColumn("layer", min_layer)
    altitude_gap = col("b.baro_altitude_m") - col("a.baro_altitude_m")
    a_is_lower = (altitude_gap > 0) | (
        (altitude_gap == 0) & (col("a.icao24") < col("b.icao24"))
    )
    return (
        nearby_pairs(lower_points, upper_points, ["minute_no", "layer"], within_km)
        .filter(a_is_lower & (altitude_gap < within_m))
        .select(
            period_start(col("a.minute_no"), MINUTE_S).alias("minute_at"),
            F.least("a.icao24", "b.icao24").alias("icao24_a"),
            F.greatest("a.icao24", "b.icao24").alias("icao24_b"),
            "distance_km",
            altitude_gap.alias("altitude_gap_m"),
        )
    )
