"""Diagnostics for rejected events: which rules fail, for which aircraft and where. Functions take raw events."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from airmart.functions.conditions import is_true
from airmart.functions.instants import (
    DAY_S,
    MICROS_PER_SECOND,
    instant,
    micros_between,
    seconds_between,
    try_instant,
)
from airmart.functions.json_text import to_json_object
from airmart.functions.numbers import zero_if_null, rounded_percent
from airmart.functions.text import null_if_empty, trim_spaces
from airmart.operators import points
from airmart.operators.curation import (
    Rules,
    normalized_aircraft_id,
    violates_rule,
    clean_events,
    is_valid,
    quarantine_events,
    standard_rules,
)
from airmart.operators.frames import union_by_name
from airmart.operators.sequences import with_recent_max
from airmart.operators.skew import salted_join
from airmart.operators.tracks import track_ordering
from airmart.schema import CONTACT_GAP_S, EVENT_FIELDS, SOURCES
from airmart.scratch import materialize
from airmart.sources.event_json import decode_events


def rule_failure_aggregates() -> list[Column]:
    """Return aggregates for the `raw_events` count and one failure count per rule, named after that rule."""
    return [
        F.count("*").alias("raw_events"),
        *(F.count_if(violates_rule(name)).alias(name) for name in standard_rules()),
    ]


def unpivot_rule_failures(counts: DataFrame) -> DataFrame:
    """Unpivot the rule columns of `rule_failure_aggregates` to `rule_name` and `failed_events`, dropping zero counts."""
    rule_names = list(standard_rules())
    id_columns = [name for name in counts.columns if name not in rule_names]
    return counts.unpivot(id_columns, rule_names, "rule_name", "failed_events").filter(
        col("failed_events") > 0
    )


def rejection_reason_counts(events: DataFrame) -> DataFrame:
    """Count events and aircraft per combination of failed rules, and add the number of distinct combinations."""
    aircraft_count = F.count_distinct(null_if_empty(normalized_aircraft_id()))
    by_reason = quarantine_events(events).groupBy("rejection_reason")
    counts = by_reason.agg(
        F.count("*").alias("rejected_events"), aircraft_count.alias("aircraft_count")
    )
    # Collecting into one row is safe: six rules produce at most 63 combinations.
    collected = counts.agg(
        F.collect_list(F.struct("*")).alias("reasons"),
        F.count("*").alias("distinct_reasons"),
    )
    return collected.select(F.inline("reasons"), "distinct_reasons")


def top_faulty_aircraft(events: DataFrame, places: int = 20) -> DataFrame:
    """Return the top `places` aircraft by failure count for each rule. Each task shuffles only its local top N."""
    counts = (
        events.filter(~violates_rule("missing_icao24"))
        .groupBy(normalized_aircraft_id().alias("aircraft"))
        .agg(*rule_failure_aggregates())
    )
    rank = F.row_number().over(
        Window.partitionBy("rule_name").orderBy(F.desc("failed_events"), "aircraft")
    )
    return (
        unpivot_rule_failures(counts)
        .select(
            "rule_name",
            rank.alias("place"),
            col("aircraft").alias("icao24"),
            "failed_events",
            "raw_events",
        )
        .filter(col("place") <= places)
    )


def stricter_rules() -> Rules:
    """Return rules that consumers of the clean table often assume but validation does not enforce."""
    return {
        "missing_origin_country": trim_spaces("origin_country") != "",
        "missing_on_ground": col("on_ground").isNotNull(),
        "unknown_source": col("source").isin(*SOURCES),
    }


def rule_impact(events: DataFrame, candidate_rules: Rules) -> DataFrame:
    """Measure the impact of enforcing each candidate rule independently.

    Reports the number of clean events the rule would reject, the number of aircraft that would lose some or all of
    their events, and the resulting acceptance rate.
    """
    is_accepted = is_valid()
    per_aircraft = events.groupBy(normalized_aircraft_id()).agg(
        F.count("*").alias("raw"),
        F.count_if(is_accepted).alias("accepted"),
        *(
            F.count_if(is_accepted & ~is_true(rule)).alias(name)
            for name, rule in candidate_rules.items()
        ),
    )
    failed_count = col("failed")
    return (
        per_aircraft.unpivot(
            ["raw", "accepted"], list(candidate_rules), "rule_name", "failed"
        )
        .groupBy("rule_name")
        .agg(
            F.sum(failed_count).alias("newly_rejected_events"),
            F.count_if(failed_count > 0).alias("affected_aircraft"),
            F.count_if((failed_count > 0) & (failed_count == col("accepted"))).alias(
                "lost_aircraft"
            ),
            rounded_percent(
                F.sum("accepted") - F.sum(failed_count), F.sum("raw")
            ).alias("acceptance_rate_pct"),
        )
    )


def stale_aircraft(events: DataFrame, max_age_s: int = DAY_S) -> DataFrame:
    """Find aircraft whose last valid event is more than `max_age_s` older than the latest valid event overall.

    `rejected_since` is 0 for aircraft that stopped reporting, and positive for those that now send only invalid events.
    """
    # Aggregate valid events to one row per aircraft, and rejected events to one row per aircraft and timestamp.
    is_accepted = col("valid")
    event_time = col("observed_at")
    event_stats = materialize(
        events.withColumn("valid", is_true(is_valid()))
        .groupBy(
            normalized_aircraft_id().alias("icao24"),
            F.when(~is_accepted, try_instant(event_time)).alias("rejected_at"),
        )
        .agg(
            F.max(F.when(is_accepted, instant(event_time))).alias("last_valid_at"),
            F.count("*").alias("events"),
        )
    )
    age_s = seconds_between(
        "last_valid_at", event_stats.agg(F.max("last_valid_at")).scalar()
    )
    stale = event_stats.select("icao24", "last_valid_at", age_s.alias("age_s")).filter(
        col("age_s") > max_age_s
    )
    rejections = event_stats.filter(col("rejected_at").isNotNull()).drop(
        "last_valid_at"
    )
    later_rejections = salted_join(rejections, stale, ["icao24"]).filter(
        col("rejected_at") > col("last_valid_at")
    )
    return (
        union_by_name([stale, later_rejections])
        .groupBy(*stale.columns)
        .agg(zero_if_null(F.sum("events")).alias("rejected_since"))
    )


def last_known_positions(
    events: DataFrame, max_age_s: int = CONTACT_GAP_S
) -> DataFrame:
    """For each aircraft and timestamp with invalid coordinates, find the latest valid position up to `max_age_s` earlier.

    This as-of join unions both sides into one timeline and forward-fills the latest position.
    """
    invalid_positions = (
        events.filter(
            ~violates_rule("missing_icao24")
            & (violates_rule("invalid_longitude") | violates_rule("invalid_latitude"))
        )
        .select(
            try_instant(col("observed_at")).alias("observed_at"),
            normalized_aircraft_id().alias("icao24"),
        )
        .filter(col("observed_at").isNotNull())
    )
    valid_positions = clean_events(events).select(
        *points.GRAIN, F.struct(*points.get_tiebreak_columns("latitude")).alias("state")
    )
    position_fix = F.when(
        col("state").isNotNull(),
        F.struct("observed_at", "state.longitude", "state.latitude"),
    )
    timeline = (
        union_by_name([valid_positions, invalid_positions])
        .groupBy(*points.GRAIN)
        .agg(
            F.max("state").alias("state"),
            F.count_if(col("state").isNull()).alias("rejected_events"),
        )
        .select(*points.GRAIN, "rejected_events", position_fix.alias("fix"))
    )
    is_fresh = (
        micros_between("known.observed_at", "observed_at")
        <= max_age_s * MICROS_PER_SECOND
    )
    return (
        with_recent_max(
            timeline,
            track_ordering(union_by_name([valid_positions, invalid_positions])),
            max_age_s,
            "fix",
            "earlier_fix",
        )
        .filter(col("rejected_events") > 0)
        .withColumn("known", F.coalesce("fix", "earlier_fix"))
        .withColumn("known", F.when(is_fresh, col("known")))
        .select(
            "icao24",
            "observed_at",
            "rejected_events",
            col("known.observed_at").alias("known_at"),
            col("known.longitude").alias("known_longitude"),
            col("known.latitude").alias("known_latitude"),
        )
    )


def sample_quarantine(events: DataFrame, size: int = 20, seed: int = 0) -> DataFrame:
    """Uniformly sample up to `size` rejected events per reason. The result depends only on row values and `seed`.

    Each row gets an exponentially distributed sort key derived from a hash, and the smallest keys are selected.
    Duplicate rows share a hash, so their keys are generated as order statistics: the k-th smallest of n keys is the
    previous key plus a new draw divided by (n - k + 1). This gives every duplicate its exact inclusion probability
    without expanding more than `size` copies of a row. Each task shuffles only its local top N.
    """
    rejected = quarantine_events(events)
    copy_count = col("count")

    def next_order_statistic(acc: Column, k: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(F.lit(seed), "line_text", k), 11) + 0.5
        ) / 2**53
        return acc - F.log(uniform) / (copy_count - k + 1)

    sample_window = Window.partitionBy("rejection_reason").orderBy("wait", "line_text")
    sampled = (
        rejected.groupBy(
            "rejection_reason", to_json_object(EVENT_FIELDS).alias("line_text")
        )
        .count()
        .withColumn(
            "copy_no", F.explode(F.sequence(F.lit(1), F.least(copy_count, F.lit(size))))
        )
        .withColumn(
            "wait",
            F.aggregate(
                F.sequence(F.lit(1), "copy_no"), F.lit(0.0), next_order_statistic
            ),
        )
        .withColumn("sample_no", F.row_number().over(sample_window))
        .filter(col("sample_no") <= size)
    )
    totals = rejected.groupBy("rejection_reason").agg(
        F.count("*").alias("reason_events")
    )
    metadata_columns = ("rejection_reason", "sample_no", "reason_events")
    return decode_events(
        sampled.join(totals, "rejection_reason"), keep=metadata_columns
    ).select(*metadata_columns, *EVENT_FIELDS)
