"""Tables maintained incrementally from a stream of raw events. Each micro-batch writes only its changes."""

from abc import ABC, abstractmethod
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from airmart.functions.instants import utc_date
from airmart.functions.numbers import to_hundredths, mean_of_hundredths
from airmart.operators import curation, faults, marts
from airmart.operators.frames import union_by_name
from airmart.plans.repairs import PartitionedPositionsTable
from airmart.schema import ALTITUDE_MART_FIELDS, CLEAN_FIELDS
from airmart.scratch import materialize
from airmart.session import run_concurrently
from airmart.sources.tables import BatchTable, KeyedTable
from airmart.sources.topic import Topic, read_event_stream
from airmart.streaming.runner import run_stream


class LiveTable(ABC):
    """Base class for a table updated by a stream. The data and the stream's checkpoint share one directory."""

    output_mode = "append"
    needs_offset_order = False

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def follow(self, events: DataFrame, every: str | None = None) -> StreamingQuery:
        """Update the table from a stream of raw events, resuming from the last checkpoint."""
        return run_stream(
            self._transform(events),
            self._store,
            f"{self.location}/checkpoint",
            self.output_mode,
            every,
        )

    def follow_topic(self, topic: Topic, every: str | None = None) -> StreamingQuery:
        """Update the table from a topic's event stream. See `follow`."""
        return self.follow(
            read_event_stream(topic, in_order=self.needs_offset_order), every
        )

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table as of the last completed micro-batch."""

    @abstractmethod
    def _transform(self, events: DataFrame) -> DataFrame:
        """Apply the streaming transformations to the raw events."""

    @abstractmethod
    def _store(self, batch_df: DataFrame, label: str) -> None:
        """Write the output of a micro-batch. Implementations must be idempotent."""


class UpsertedTable(LiveTable):
    """A live table in which each micro-batch upserts only the changed rows."""

    output_mode = "update"
    keys: tuple[str, ...]

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self._table = KeyedTable(spark, f"{location}/table", self.keys)

    def read(self) -> DataFrame:
        return self._table.read()

    def _store(self, batch_df: DataFrame, label: str) -> None:
        self._table.upsert(batch_df, label)


class AppendedTable(LiveTable):
    """A live table to which each micro-batch appends rows."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self._table = BatchTable(spark, f"{location}/table")

    def read(self) -> DataFrame:
        return self._table.read()

    def _store(self, batch_df: DataFrame, label: str) -> None:
        self._table.put(batch_df, label)


class LatestState(UpsertedTable):
    """The latest valid position of each aircraft. A late event never overwrites a newer one."""

    keys = ("icao24",)

    def _transform(self, events: DataFrame) -> DataFrame:
        return marts.latest_state(marts.to_activity(curation.clean_events(events)))


class CountryWindows(UpsertedTable):
    """Traffic per country in 10-minute tumbling event-time windows. A late event updates its window."""

    keys = ("window_start", "origin_country")

    def _transform(self, events: DataFrame) -> DataFrame:
        mean_speed = mean_of_hundredths(
            F.sum(to_hundredths(col("speed_kmh"))), F.count("*"), rounded=False
        )
        return (
            curation.clean_events(events)
            .groupBy(
                F.window("observed_at", "10 minutes")["start"].alias("window_start"),
                "origin_country",
            )
            .agg(
                F.count("*").alias("position_events"),
                F.count_if(curation.is_airborne()).alias("airborne_events"),
                F.max("baro_altitude_m").alias("max_altitude_m"),
                mean_speed.alias("avg_speed_kmh"),
            )
        )


class RejectionMonitor(UpsertedTable):
    """Failure counts per validation rule in 15-minute windows on `sent_at`, sliding every 5 minutes."""

    keys = ("window_start", "rule_name")

    def _transform(self, events: DataFrame) -> DataFrame:
        window_start = F.window("sent_at", "15 minutes", "5 minutes")["start"].alias(
            "window_start"
        )
        counts = events.groupBy(window_start).agg(*faults.rule_failure_aggregates())
        return faults.unpivot_rule_failures(counts).select(
            *self.keys, "failed_events", "raw_events"
        )


class AltitudeDistribution(LiveTable):
    """The altitude mart with exact distinct counts, published after each micro-batch.

    The stream maintains running totals per band and emits the (band, aircraft) pairs seen in each batch. Pairs that
    are not yet in the sightings table increment the band's aircraft count.
    """

    output_mode = "update"
    _TOTALS = ("position_events", "speed_total")
    _SIGHTING = ("altitude_band", "icao24")

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self._mart = KeyedTable(spark, f"{location}/mart", ["altitude_band"])
        self._sightings = KeyedTable(spark, f"{location}/sightings", self._SIGHTING)

    def read(self) -> DataFrame:
        return self._mart.read().select(*ALTITUDE_MART_FIELDS)

    def _transform(self, events: DataFrame) -> DataFrame:
        activity = marts.to_activity(curation.clean_events(events))
        groups = activity.groupingSets(
            [self._SIGHTING, ["altitude_band"]], *self._SIGHTING
        )
        return groups.agg(*(F.sum(name).alias(name) for name in self._TOTALS))

    def _store(self, batch_df: DataFrame, label: str) -> None:
        updates = materialize(batch_df)
        mart_inputs = [updates.filter(col("icao24").isNull())]
        new_sightings = updates.select(*self._SIGHTING).dropna()
        if (
            stored_sightings := self._sightings.read_before(
                label, matching=new_sightings
            )
        ) is not None:
            new_sightings = new_sightings.join(
                stored_sightings, list(self._SIGHTING), "left_anti"
            )
            mart_inputs.append(self._mart.read_before(label))
        # Running totals never decrease, so the maximum is the current value.
        mart = (
            union_by_name(
                [*mart_inputs, new_sightings.withColumn("aircraft_count", F.lit(1))]
            )
            .groupBy("altitude_band")
            .agg(
                F.sum("aircraft_count").alias("aircraft_count"),
                *(F.max(name).alias(name) for name in self._TOTALS),
            )
            .withColumn(
                "avg_speed_kmh",
                mean_of_hundredths(
                    col("speed_total"), col("position_events"), rounded=True
                ),
            )
        )
        run_concurrently(
            self.spark,
            partial(self._sightings.upsert, new_sightings, label),
            partial(self._mart.replace, mart, label),
        )


class DistinctPositions(LiveTable):
    """Clean positions, deduplicated regardless of arrival time or differences in raw formatting.

    The stored table is the only state. Each batch is deduplicated map-side before the shuffle, then anti-joined
    against the stored positions for its event dates.
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self._table = PartitionedPositionsTable(spark, f"{location}/table")

    def read(self) -> DataFrame:
        return self._table.read().select(*CLEAN_FIELDS)

    def _transform(self, events: DataFrame) -> DataFrame:
        return curation.clean_events(events)

    def _store(self, batch_df: DataFrame, label: str) -> None:
        incoming_positions = materialize(batch_df.distinct())
        event_dates = [
            day
            for (day,) in incoming_positions.select(
                utc_date("observed_at").cast("string")
            )
            .distinct()
            .collect()
        ]
        # Join on a struct so that the comparison is null-safe.
        position = marts.position().alias("position")
        stored_positions = (
            self._table.read_dates(event_dates)
            .filter(col("delivery") != label)
            .select(position)
        )
        new_positions = incoming_positions.select(position).join(
            stored_positions, "position", "left_anti"
        )
        self._table.add_positions(new_positions.select("position.*"), label)
