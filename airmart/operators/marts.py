"""Gold-layer marts.

Marts are computed from *activity*: rows of mergeable measures keyed by aircraft, country and altitude band.
`to_activity` maps each position to one activity row, and the output of `merge_activity` can be merged again. The same
mart functions therefore work on a single scan, a stored roll-up or incrementally updated state.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from airmart.functions.numbers import (
    to_hundredths,
    mean_of_hundredths,
    zero_if_null,
    rounded_percent,
)
from airmart.operators.curation import is_airborne
from airmart.operators.frames import concat_columns, union_by_name
from airmart.operators.skew import apply_bloom_filter
from airmart.schema import ALTITUDE_MART_FIELDS, CLEAN_FIELDS, COUNTRY_MART_FIELDS
from airmart.scratch import materialize

# The finest grain that any gold table needs.
ACTIVITY_GRAIN = ("icao24", "origin_country", "altitude_band")
LAYER_COUNTS = ("raw_events", "clean_events", "rejected_events")
COVERAGE_COLUMNS = ("distinct_aircraft", "countries", "altitude_bands")

# Maps each activity measure to the aggregate function that merges it.
MEASURES = {
    "position_events": F.sum,
    "airborne_events": F.sum,
    "altitude_total": F.sum,
    "speed_total": F.sum,
    "latest_event_at": F.max,
    "latest": F.max,
}
# Measures required by the country and altitude marts, and by the latest-state mart, respectively.
TOTAL_MEASURES = tuple(name for name in MEASURES if name != "latest")
LATEST_MEASURES = ("latest_event_at", "latest")


def position() -> Column:
    """Pack a clean row into a struct. The max struct is the latest position, with the other columns breaking ties."""
    return F.struct(*CLEAN_FIELDS)


def to_activity(positions: DataFrame, *dimensions: Column | str) -> DataFrame:
    """Convert each clean position to an activity row, including any additional `dimensions`."""
    return positions.select(*ACTIVITY_GRAIN, *dimensions, *_position_measures())


def measure_aggregates(activity: DataFrame) -> list[Column]:
    """Return the aggregate expressions that merge the measures present in `activity`."""
    return [
        agg_func(name).alias(name)
        for name, agg_func in MEASURES.items()
        if name in activity.columns
    ]


def merge_activity(activity: DataFrame, *grain: str) -> DataFrame:
    """Aggregate activity to one row per `grain` key. Merging `latest` makes each task sort all of its input rows."""
    return activity.groupBy(*grain).agg(*measure_aggregates(activity))


def merge_activity_two_pass(activity: DataFrame, *grain: str) -> DataFrame:
    """Compute `merge_activity` for large groups, sorting only the rows that are candidates for `latest`.

    The first pass aggregates the other measures, which need no sort, and finds each group's `latest_event_at`. The
    second filters to rows with those timestamps and compares only them. Both passes must read identical `activity`.
    """
    if "latest" not in activity.columns:
        return merge_activity(activity, *grain)
    totals = materialize(merge_activity(activity.drop("latest"), *grain))
    candidates = apply_bloom_filter(
        activity, totals, [*grain, "latest_event_at"]
    ).select(*grain, "latest")
    return merge_activity(union_by_name([totals, candidates]), *grain)


def roll_up(
    positions: DataFrame, measures: Sequence[str] = tuple(MEASURES)
) -> DataFrame:
    """Aggregate clean positions to `ACTIVITY_GRAIN`. `measures` defaults to all those the gold tables need."""
    return merge_activity_two_pass(
        to_activity(positions).select(*ACTIVITY_GRAIN, *measures), *ACTIVITY_GRAIN
    )


def group_totals(activity: DataFrame, *keys: str) -> DataFrame:
    """Aggregate activity measures by `keys`, with an exact `aircraft_count` per group.

    Spark partially aggregates by aircraft before aggregating by group, so a skewed group is spread across all tasks.
    """
    return activity.groupBy(*keys).agg(
        F.count_distinct("icao24").alias("aircraft_count"),
        *measure_aggregates(activity)
    )


def with_means(totals: DataFrame, *, rounded: bool) -> DataFrame:
    """Add `avg_altitude_m` and `avg_speed_kmh` to aggregated measures."""
    event_count = col("position_events")
    return totals.withColumns(
        {
            "avg_altitude_m": mean_of_hundredths(
                col("altitude_total"), event_count, rounded=rounded
            ),
            "avg_speed_kmh": mean_of_hundredths(
                col("speed_total"), event_count, rounded=rounded
            ),
        }
    )


def country_airspace(activity: DataFrame) -> DataFrame:
    """Compute aircraft, event and airborne event counts, mean altitude and speed, and freshness per origin country."""
    return with_means(group_totals(activity, "origin_country"), rounded=True).select(
        *COUNTRY_MART_FIELDS
    )


def sort_country_mart(mart: DataFrame) -> DataFrame:
    """Sort the country mart into its published order."""
    return mart.orderBy(
        F.desc("aircraft_count"), F.desc("position_events"), "origin_country"
    )


def altitude_distribution(activity: DataFrame) -> DataFrame:
    """Compute event and aircraft counts and mean speed per altitude band. An aircraft counts in every band it visited."""
    totals = with_means(group_totals(activity, "altitude_band"), rounded=True)
    return totals.select(*ALTITUDE_MART_FIELDS)


def sort_altitude_mart(mart: DataFrame) -> DataFrame:
    """Sort the altitude mart into its published order."""
    return mart.orderBy(F.desc("position_events"), "altitude_band")


def latest_state(activity: DataFrame) -> DataFrame:
    """Return each aircraft's latest position. With partial aggregation, each task shuffles only one row per aircraft."""
    return (
        activity.groupBy("icao24")
        .agg(F.max("latest").alias("latest"))
        .select("latest.*")
    )


def layer_counts(bronze: DataFrame, clean: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return one row with the raw, clean and rejected event counts."""
    layers = zip((bronze, clean, rejected), LAYER_COUNTS, strict=True)
    return merge_layer_counts(
        union_by_name(layer.agg(F.count("*").alias(name)) for layer, name in layers)
    )


def merge_layer_counts(counts: DataFrame) -> DataFrame:
    """Sum `layer_counts` rows into a single row."""
    return counts.agg(*(F.sum(name).alias(name) for name in LAYER_COUNTS))


def run_summary(counts: DataFrame, rollup: DataFrame) -> DataFrame:
    """Return one row with the `layer_counts`, the coverage metrics of a `roll_up` and the acceptance rate."""
    return format_run_summary(
        concat_columns([counts, rollup.agg(*_coverage_aggregates())])
    )


def run_summary_from_events(events: DataFrame, rollup: DataFrame) -> DataFrame:
    """Build the `run_summary` without stored layers. Raw `events` missing from the roll-up count as rejected."""
    clean_count = zero_if_null(F.sum("position_events")).alias("clean_events")
    clean_metrics = rollup.agg(clean_count, *_coverage_aggregates())
    metrics = concat_columns(
        [events.agg(F.count("*").alias("raw_events")), clean_metrics]
    )
    return format_run_summary(
        metrics.withColumn("rejected_events", col("raw_events") - col("clean_events"))
    )


def run_summaries_by_key(key: str, counts: DataFrame, rollup: DataFrame) -> DataFrame:
    """Build a `run_summary` per value of `key` from `raw_events` counts and activity. Both inputs must contain `key`."""
    raw_count, clean_count = (
        zero_if_null(F.sum(name)) for name in ("raw_events", "position_events")
    )
    grouped = union_by_name([counts, rollup]).groupBy(key)
    metrics = grouped.agg(
        raw_count, clean_count, raw_count - clean_count, *_coverage_aggregates()
    )
    return format_run_summary(metrics.toDF(key, *LAYER_COUNTS, *COVERAGE_COLUMNS), key)


def format_run_summary(metrics: DataFrame, *keys: str) -> DataFrame:
    """Select the layer counts and coverage metrics in run summary order, and add the acceptance rate."""
    rate = rounded_percent(col("clean_events"), col("raw_events"))
    return metrics.select(
        *keys, *LAYER_COUNTS, *COVERAGE_COLUMNS, rate.alias("acceptance_rate_pct")
    )


def _coverage_aggregates() -> list[Column]:
    return [
        F.count_distinct(key).alias(name)
        for key, name in zip(ACTIVITY_GRAIN, COVERAGE_COLUMNS, strict=True)
    ]


@cache
def _position_measures() -> tuple[Column, ...]:
    return (
        F.lit(1).cast("long").alias("position_events"),
        is_airborne().cast("long").alias("airborne_events"),
        to_hundredths(col("baro_altitude_m")).alias("altitude_total"),
        to_hundredths(col("speed_kmh")).alias("speed_total"),
        col("observed_at").alias("latest_event_at"),
        position().alias("latest"),
    )
