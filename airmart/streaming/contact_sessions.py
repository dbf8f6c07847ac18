"""Sessionization of each aircraft's events into periods of continuous contact."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from airmart.functions.instants import MICROS_PER_SECOND, micros_between, period_number
from airmart.operators import curation
from airmart.operators.sequences import PRECEDING_FRAME, CUMULATIVE_FRAME
from airmart.schema import CONTACT_GAP_S
from airmart.sources.tables import DELETED
from airmart.streaming.live_tables import UpsertedTable
from airmart.streaming.runner import cached

# The measures of a full or partial session, each mapped to the aggregate function that merges it.
_MEASURE_AGGREGATIONS = {
    "started_at": F.min,
    "ended_at": F.max,
    "position_events": F.sum,
    "max_altitude_m": F.max,
}


class ContactSessions(UpsertedTable):
    """Per-aircraft sessions in which the time between consecutive events never exceeds the contact gap.

    Spark's session windows either drop late events or rewrite every session in every micro-batch. This class uses the
    stored table as its state instead: each batch is merged into nearby sessions, and a late event that bridges two
    sessions replaces both with the merged session.
    """

    output_mode = "append"
    keys = ("icao24", "started_at")

    def _transform(self, events: DataFrame) -> DataFrame:
        return curation.clean_events(events).select(
            "icao24",
            col("observed_at").alias("started_at"),
            col("observed_at").alias("ended_at"),
            F.lit(1).alias("position_events"),
            col("baro_altitude_m").alias("max_altitude_m"),
        )

    def _store(self, batch_df: DataFrame, label: str) -> None:
        # Events in the same gap-sized time bucket always share a session. Aggregating them before the shuffle reduces
        # even a hot key to fewer than a hundred partial sessions per day.
        time_buckets = batch_df.groupBy(
            "icao24", period_number("started_at", CONTACT_GAP_S).alias("period")
        )
        with cached(
            time_buckets.agg(*_build_measure_aggregations()).drop("period")
        ) as incoming_sessions:
            partial_sessions = incoming_sessions.withColumn("stored", F.lit(False))
            stored_sessions = self._table.read_before(
                label, matching=incoming_sessions.select("icao24")
            )
            if stored_sessions is not None:
                partial_sessions = partial_sessions.unionByName(
                    _find_merge_candidates(
                        stored_sessions, incoming_sessions
                    ).withColumn("stored", F.lit(True))
                )
            self._table.upsert(_compute_session_changes(partial_sessions), label)


def _find_merge_candidates(
    stored_sessions: DataFrame, incoming_sessions: DataFrame
) -> DataFrame:
    """Return the stored sessions within the contact gap of the time span of their aircraft's incoming sessions."""
    spans = incoming_sessions.groupBy("icao24").agg(
        F.min("started_at").alias("span_from"), F.max("ended_at").alias("span_to")
    )
    is_out_of_range = _exceeds_contact_gap(
        "ended_at", "span_from"
    ) | _exceeds_contact_gap("span_to", "started_at")
    return (
        stored_sessions.join(spans, "icao24")
        .filter(~is_out_of_range)
        .select(*stored_sessions.columns)
    )


def _compute_session_changes(partial_sessions: DataFrame) -> DataFrame:
    """Return new and updated sessions, plus a tombstone for each stored session that was merged into another."""
    aircraft_window = Window.partitionBy("icao24").orderBy("started_at", "stored")
    session_no = F.count_if(_exceeds_contact_gap("heard_until", "started_at")).over(
        aircraft_window.rowsBetween(*CUMULATIVE_FRAME)
    )
    return (
        partial_sessions.withColumn(
            "heard_until",
            F.max("ended_at").over(aircraft_window.rowsBetween(*PRECEDING_FRAME)),
        )
        .withColumn("session_no", session_no)
        .groupBy("icao24", "session_no")
        .agg(
            *_build_measure_aggregations(),
            F.collect_list(F.when(col("stored"), col("started_at"))).alias(
                "stored_starts"
            ),
            F.bool_and("stored").alias("unchanged"),
        )
        .filter(~col("unchanged"))
        .withColumn(
            "start", F.explode(F.array_union(F.array("started_at"), "stored_starts"))
        )
        .withColumns(
            {DELETED: col("start") != col("started_at"), "started_at": col("start")}
        )
        .select("icao24", *_MEASURE_AGGREGATIONS, DELETED)
    )


def _exceeds_contact_gap(start_col: str, end_col: str) -> Column:
    return micros_between(start_col, end_col) > CONTACT_GAP_S * MICROS_PER_SECOND


def _build_measure_aggregations() -> list[Column]:
    return [
        agg_func(name).alias(name) for name, agg_func in _MEASURE_AGGREGATIONS.items()
    ]
