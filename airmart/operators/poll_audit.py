"""Polling audit for the position service. Unlike ingestion, it counts invalid responses instead of failing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from airmart.functions.instants import HOUR_S, MINUTE_S, period_number, period_start
from airmart.functions.json_text import try_parse_object
from airmart.functions.numbers import zero_if_null
from airmart.functions.text import fingerprint


def hourly_polls(snapshots: DataFrame) -> DataFrame:
    """Count polls, minutes covered, state vectors, and malformed, empty and duplicate responses per hour.

    Events are timestamped at poll time, so a cached response makes stale positions look fresh.
    `max_payload_age_s` reports the maximum staleness in whole seconds.
    """
    response = try_parse_object(
        col("payload"), "struct<time double, states array<array<string>>>"
    )
    states = col("response.states")
    poll_count = F.count("*")
    vector_count = zero_if_null(F.array_size(states))
    return (
        snapshots.withColumn("response", F.explode(F.array(response)))
        .groupBy(
            period_start(period_number("fetched_at", HOUR_S), HOUR_S).alias(
                "hour_start"
            )
        )
        .agg(
            poll_count.alias("polls"),
            F.size(F.collect_set(period_number("fetched_at", MINUTE_S)))
            .cast("long")
            .alias("covered_minutes"),
            F.count_if(col("response").isNull()).alias("malformed_polls"),
            F.count_if(col("response").isNotNull() & (vector_count == 0)).alias(
                "empty_polls"
            ),
            (poll_count - F.count_distinct(fingerprint("payload"))).alias(
                "repeated_polls"
            ),
            F.sum(vector_count).alias("state_vectors"),
            F.max(F.unix_seconds("fetched_at") - col("response.time")).alias(
                "max_payload_age_s"
            ),
        )
    )
