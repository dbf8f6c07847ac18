"""Approximate aggregations using sketches whose size doesn't grow with the data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from airmart.functions.instants import utc_date
from airmart.operators.skew import coalesce_to_parallelism

# 2^15 registers give a standard error of 0.6% in at most 32 KiB.
HLL_LOG_REGISTERS = 15
# The relative rank error of a percentile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000
# With this many counters, the error in a key's count is below 0.1% of its partition's size.
MAX_TRACKED_KEYS = 2000


def aircraft_sketches(positions: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog `sketch` of the aircraft and an exact `events` count per day and country."""
    # Pre-aggregate by aircraft so that a task doesn't hold and shuffle a sketch for every group in its input.
    return (
        positions.groupBy(
            utc_date("observed_at").alias("event_date"), "origin_country", "icao24"
        )
        .count()
        .groupBy("event_date", "origin_country")
        .agg(
            F.sum("count").alias("events"),
            F.hll_sketch_agg("icao24", HLL_LOG_REGISTERS).alias("sketch"),
        )
    )


def estimate_aircraft(sketches: DataFrame) -> DataFrame:
    """Estimate distinct aircraft per day and country, per day, per country and overall.

    `sketches` may be any subset of the rows returned by `aircraft_sketches`.
    """
    grains = F.lit(["day_country", "day", "country", "total"])
    return (
        sketches.cube("event_date", "origin_country")
        .agg(
            F.get(grains, F.grouping_id().cast("int")).alias("grain"),
            F.sum("events").alias("position_events"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_aircraft"),
        )
        .select(
            "grain",
            "event_date",
            "origin_country",
            "position_events",
            "approx_aircraft",
        )
    )


def band_quantiles(
    positions: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Compute approximate percentiles of speed and altitude for each altitude band."""
    measures = ["speed_kmh", "baro_altitude_m"]
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates = (
        F.percentile_approx(name, probabilities, QUANTILE_ACCURACY).alias(name)
        for name in measures
    )
    by_percentile = F.inline(F.arrays_zip(F.lit(list(percentiles)), "estimates")).alias(
        "percentile", "approx_value"
    )
    return (
        coalesce_to_parallelism(positions)
        .groupBy("altitude_band")
        .agg(F.count("*").alias("position_events"), *estimates)
        .unpivot(["altitude_band", "position_events"], measures, "measure", "estimates")
        .select("*", by_percentile)
        .select(
            "altitude_band", "measure", "percentile", "position_events", "approx_value"
        )
    )


def hot_keys(messages: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Find keys with at least `min_share` of their partition's messages. Keys slightly below that may be included."""
    if min_share < 0.01:
        raise ValueError(
            f"Shares below 1% are lost in the error of the summary, so {min_share} is too low"
        )
    share_threshold = 0.9 * min_share
    # `approx_top_k` doesn't accept binary values, and hex encoding keeps keys with invalid UTF-8 distinct.
    top_keys = F.call_function(
        "approx_top_k",
        F.hex("message_key"),
        F.lit(int(2 / share_threshold)),
        F.lit(MAX_TRACKED_KEYS),
    )
    return (
        coalesce_to_parallelism(messages)
        .groupBy("partition_id")
        .agg(F.count("*").alias("partition_messages"), top_keys.alias("leaders"))
        .select("partition_id", "partition_messages", F.inline("leaders"))
        .filter(
            col("item").isNotNull()
            & (col("count") >= share_threshold * col("partition_messages"))
        )
        .select(
            "partition_id",
            F.make_valid_utf8(F.unhex("item").cast("string")).alias("message_key"),
            col("count").alias("approx_messages"),
            "partition_messages",
        )
    )
