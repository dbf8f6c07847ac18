"""Consistency checks across each aircraft's cleaned positions, for errors that row-level validation cannot detect."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from airmart.functions.geo import degree_cell, place
from airmart.functions.instants import HOUR_S, MICROS_PER_SECOND
from airmart.functions.text import null_if_empty, strip_white_space
from airmart.operators.points import deduplicate_points
from airmart.operators.tracks import (
    track_ordering,
    is_airborne_step,
    step_km,
    step_micros,
    with_steps,
)
from airmart.schema import CONTACT_GAP_S


def registration_conflicts(positions: DataFrame) -> DataFrame:
    """Find aircraft that the country mart counts more than once because their `origin_country` varies.

    `reported_countries` counts distinct values, including null. `prevailing_country` is the non-blank value with the
    most events; ties go to the value that sorts first. `conflict` is 'different_countries' if names differ beyond case
    and surrounding whitespace, 'spelling' if they differ only in those, and 'missing_country' otherwise.
    """
    country = col("origin_country")
    event_count = col("count")
    normalized_country = null_if_empty(F.upper(strip_white_space(country)))
    non_blank_country = F.when(normalized_country.isNotNull(), country)
    conflict_type = (
        F.when(
            F.min(normalized_country) != F.max(normalized_country),
            "different_countries",
        )
        .when(F.count(non_blank_country) > 1, "spelling")
        .otherwise("missing_country")
    )
    most_frequent = F.min(
        F.when(
            normalized_country.isNotNull(), F.struct(-event_count, country, event_count)
        )
    )
    return (
        positions.groupBy("icao24", country)
        .count()
        .groupBy("icao24")
        .agg(
            conflict_type.alias("conflict"),
            F.count("*").alias("reported_countries"),
            F.sum(event_count).alias("position_events"),
            most_frequent["origin_country"].alias("prevailing_country"),
            most_frequent["count"].alias("prevailing_events"),
        )
        .filter(col("reported_countries") > 1)
    )


def speed_agreement(
    positions: DataFrame,
    min_step_s: int = 10,
    max_step_s: int = 120,
    tolerance: float = 0.25,
    noise_km: float = 0.5,
) -> DataFrame:
    """Count each aircraft's short airborne steps whose distance disagrees with the speeds reported at their endpoints.

    A step is too long or too short if it deviates from the expected distance by more than the relative `tolerance` plus
    `noise_km`. Deviations in only one direction suggest a speed in the wrong unit or a stale position.
    """
    expected_km = (
        (col("speed_kmh") + col("previous.speed_kmh"))
        / 2
        * step_micros()
        / (HOUR_S * MICROS_PER_SECOND)
    )
    excess_km = col("excess_km")
    allowed_km = col("allowed_km")
    return (
        with_steps(
            deduplicate_points(
                positions, "longitude", "latitude", "speed_kmh", "on_ground"
            ),
            track_ordering(positions),
            max_step_s,
        )
        .filter(is_airborne_step() & (step_micros() >= min_step_s * MICROS_PER_SECOND))
        .withColumns(
            {
                "excess_km": step_km() - expected_km,
                "allowed_km": tolerance * expected_km + noise_km,
            }
        )
        .groupBy("icao24")
        .agg(
            F.count("*").alias("compared_steps"),
            F.count_if(excess_km > allowed_km).alias("too_long_steps"),
            F.count_if(excess_km < -allowed_km).alias("too_short_steps"),
            (100.0 * F.count_if(F.abs(excess_km) <= allowed_km) / F.count("*")).alias(
                "agreement_pct"
            ),
        )
    )


def reception_gaps(
    positions: DataFrame, min_gap_s: int = 300, max_gap_s: int = CONTACT_GAP_S
) -> DataFrame:
    """Find one-degree grid cells with in-flight reception gaps, which indicate missing receiver coverage.

    Each airborne step is assigned to its starting cell and counts as a gap if it lasts longer than `min_gap_s`.
    """
    cell = degree_cell(place("previous"))
    is_gap = step_micros() > min_gap_s * MICROS_PER_SECOND
    return (
        with_steps(
            deduplicate_points(positions, "longitude", "latitude", "on_ground"),
            track_ordering(positions),
            max_gap_s,
        )
        .filter(is_airborne_step())
        .groupBy(cell.longitude.alias("cell_lon"), cell.latitude.alias("cell_lat"))
        .agg(
            F.count("*").alias("flown_steps"),
            F.count_if(is_gap).alias("gaps"),
            F.count_distinct(F.when(is_gap, col("icao24"))).alias("affected_aircraft"),
            (F.sum(F.when(is_gap, step_micros())) / MICROS_PER_SECOND).alias(
                "silent_s"
            ),
        )
        .filter(col("gaps") > 0)
    )
