"""Feed health monitoring: acceptance rate, lateness, field profiling and coverage. Functions take raw events."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from airmart.functions.conditions import is_true
from airmart.functions.instants import (
    DAY_S,
    HOUR_S,
    MICROS_PER_SECOND,
    micros_between,
    period_number,
    period_start,
    utc_date,
)
from airmart.functions.numbers import is_finite, zero_if_null
from airmart.operators.curation import clean_events, is_valid
from airmart.operators.frames import union_by_name
from airmart.operators.sequences import time_ordering, with_preceding_max
from airmart.operators.skew import lookup_join
from airmart.schema import EVENT_FIELDS
from airmart.scratch import materialize

# Exclusive upper bound of each delay class, in seconds. Longer delays are classified as 'later'.
DELAY_CLASSES = {"early": 0, "under_10m": 600, "under_1h": HOUR_S, "under_1d": DAY_S}


def acceptance_rate_alerts(
    events: DataFrame, baseline_hours: int = 24, max_drop_points: int = 5
) -> DataFrame:
    """Compute the acceptance rate per ingestion hour, alerting on drops over `max_drop_points` from the trailing baseline."""
    ingest_hour = col("landed")
    is_current_hour = ingest_hour == col("hour_no")
    is_baseline_hour = ingest_hour < col("hour_no")
    hourly_counts = (
        events.groupBy(period_number("landed_at", HOUR_S).alias("landed"))
        .agg(F.count("*").alias("raw"), F.count_if(is_valid()).alias("accepted"))
        .withColumn(
            "hour_no", F.explode(F.sequence(ingest_hour, ingest_hour + baseline_hours))
        )
        .groupBy("hour_no")
        .agg(
            F.sum(F.when(is_current_hour, col("raw"))).alias("raw_events"),
            F.sum(F.when(is_current_hour, col("accepted"))).alias("clean_events"),
            F.sum(F.when(is_baseline_hour, col("raw"))).alias("raw_before"),
            F.sum(F.when(is_baseline_hour, col("accepted"))).alias("clean_before"),
        )
        .filter(col("raw_events").isNotNull())
    )
    # Cross-multiply the two rates as decimals so the comparison is exact and cannot overflow.
    raw, accepted, baseline_raw, baseline_accepted = (
        col(name).cast("decimal(19)")
        for name in ("raw_events", "clean_events", "raw_before", "clean_before")
    )
    exceeds_max_drop = (
        100 * (baseline_accepted * raw - accepted * baseline_raw)
        > max_drop_points * raw * baseline_raw
    )
    return hourly_counts.select(
        period_start(col("hour_no"), HOUR_S).alias("hour_start"),
        "raw_events",
        "clean_events",
        (100.0 * col("clean_events") / col("raw_events")).alias("acceptance_rate_pct"),
        (100.0 * col("clean_before") / col("raw_before")).alias("baseline_pct"),
        is_true(exceeds_max_drop).alias("alert"),
    )


def arrival_lateness(events: DataFrame) -> DataFrame:
    """Count clean events per source and delay class, and how many arrived after a newer event from the same aircraft."""
    arrivals = clean_events(events, keep=["landed_at"])
    batch_keys = ["icao24", "landed_at"]
    batches = materialize(
        arrivals.groupBy(*batch_keys).agg(
            F.max("observed_at").alias("newest"), F.min("observed_at").alias("oldest")
        )
    )
    # Only the few batches that contain an out-of-order event are joined back to the events.
    out_of_order_batches = materialize(
        with_preceding_max(
            batches, time_ordering(batches, *batch_keys), "newest", "newest_before"
        )
        .filter(col("newest_before") > col("oldest"))
        .select(*batch_keys, "newest_before")
    )
    delay = col("delay")
    delay_cases = (
        F.when(delay < limit_s * MICROS_PER_SECOND, name)
        for name, limit_s in DELAY_CLASSES.items()
    )
    return (
        lookup_join(arrivals, out_of_order_batches, batch_keys, "left")
        .withColumn("delay", micros_between("observed_at", "landed_at"))
        .groupBy(
            "source", F.coalesce(*delay_cases, F.lit("later")).alias("delay_class")
        )
        .agg(
            F.count("*").alias("position_events"),
            (F.max(delay) / MICROS_PER_SECOND).alias("max_delay_s"),
            F.count_if(col("newest_before") > col("observed_at")).alias(
                "out_of_order_events"
            ),
        )
    )


def field_profile(events: DataFrame) -> DataFrame:
    """Profile each event field per ingestion date in one scan: null count, exact distinct count and numeric range."""
    numeric_fields = [
        name for name, data_type in EVENT_FIELDS.items() if data_type == "double"
    ]
    stack_args = []
    for name in EVENT_FIELDS:
        text, number = (
            (F.lit(None), col(name))
            if name in numeric_fields
            else (col(name).cast("string"), F.lit(None))
        )
        stack_args += [F.lit(name), text, number]
    value_counts = (
        events.withColumn("landing_date", utc_date("landed_at"))
        .select(
            "landing_date",
            F.stack(F.lit(len(EVENT_FIELDS)), *stack_args).alias(
                "field_name", "text", "number"
            ),
        )
        .groupBy("landing_date", "field_name", "text", "number")
        .count()
    )
    row_count = col("count")
    is_finite_value = is_finite("number")
    is_null = col("text").isNull() & col("number").isNull()
    return value_counts.groupBy("landing_date", "field_name").agg(
        F.sum(row_count).alias("row_count"),
        zero_if_null(F.sum(F.when(is_null, row_count))).alias("null_rows"),
        F.count_if(~is_null).alias("distinct_values"),
        F.when(
            col("field_name").isin(numeric_fields),
            zero_if_null(F.sum(F.when(~is_finite_value, row_count))),
        ).alias("non_finite_rows"),
        F.min(F.when(is_finite_value, col("number"))).alias("min_value"),
        F.max(F.when(is_finite_value, col("number"))).alias("max_value"),
    )


def feed_coverage(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Count each aircraft's clean events per feed as `<feed>_events`, and its distinct timestamps across all feeds."""
    tagged_events = union_by_name(
        events.select(*EVENT_FIELDS, F.lit(feed).alias("feed"))
        for feed, events in feeds.items()
    )
    return (
        clean_events(tagged_events, keep=["feed"])
        .groupBy("icao24")
        .agg(
            *(
                F.count_if(col("feed") == feed).alias(f"{feed}_events")
                for feed in feeds
            ),
            F.count_distinct("observed_at").alias("distinct_instants"),
            F.max("observed_at").alias("latest_event_at"),
        )
    )


def day_completeness(events: DataFrame) -> DataFrame:
    """Measure the completeness of each event date's clean events by ingestion lag in days.

    `new_aircraft` counts aircraft with no previously ingested events for that date, and `complete_pct` is the cumulative
    percentage of the date's events received. Use this to decide how many days to wait before finalising daily metrics.
    """
    arrival_counts = (
        clean_events(events, keep=["landed_at"])
        .withColumn("event_date", utc_date("observed_at"))
        .groupBy(
            "event_date",
            "icao24",
            F.datediff(utc_date("landed_at"), "event_date").alias("days_late"),
        )
        .count()
    )
    # In both windows, each partition has at most one row per ingestion date.
    is_first_arrival = col("days_late") == F.min("days_late").over(
        Window.partitionBy("event_date", "icao24")
    )
    date_window = Window.partitionBy("event_date")
    event_count = F.sum("position_events")
    return (
        arrival_counts.withColumn("is_first", is_first_arrival)
        .groupBy("event_date", "days_late")
        .agg(
            F.sum("count").alias("position_events"),
            F.count_if("is_first").alias("new_aircraft"),
        )
        .withColumn(
            "complete_pct",
            100.0
            * event_count.over(date_window.orderBy("days_late"))
            / event_count.over(date_window),
        )
    )
