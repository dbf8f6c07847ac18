"""Marts updated in daily increments from stored state, without reprocessing history.

A batch contains all events that landed on one UTC date. A job may run before a date is complete: if the latest applied
date has more events on the next run, it is reprocessed starting from the preceding state.
"""

from collections.abc import Iterator, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from airmart.functions.instants import DAY_S, period_start, utc_date
from airmart.functions.numbers import zero_if_null
from airmart.operators import curation, marts
from airmart.operators.frames import empty_dataframe
from airmart.schema import CLEAN_FIELDS, COUNTRY_MART_FIELDS
from airmart.scratch import releasing_stages, temporary_dir
from airmart.session import run_concurrently
from airmart.sources import files
from airmart.sources.tables import BatchTable, KeyedTable


class LatestStateMart:
    """The latest valid position of each aircraft, with its insert date, last update date and version count."""

    FIELDS = {
        **CLEAN_FIELDS,
        "inserted_on": "date",
        "changed_on": "date",
        "versions": "bigint",
    }

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._table = KeyedTable(spark, path, ["icao24"])

    @releasing_stages()
    def catch_up(self, events: DataFrame) -> None:
        """Merge the batches in `events` that follow the last completed batch, oldest first."""
        for day, candidates in _pending_batches(
            events, self.path, ["icao24"], marts.LATEST_MEASURES
        ):
            self._merge(day, candidates)

    def read(self) -> DataFrame:
        """Return the current mart."""
        return self._read_before(None)

    def _merge(self, day: date, candidates: DataFrame) -> None:
        existing = self._read_before(_batch_label(day))
        existing = existing.select(
            "icao24", marts.position().alias("stored"), "inserted_on", "versions"
        )
        changes = (
            candidates.join(existing, "icao24", "left")
            .filter(col("stored").isNull() | (col("latest") > col("stored")))
            .select(
                "latest.*",
                F.coalesce("inserted_on", "batch_date").alias("inserted_on"),
                col("batch_date").alias("changed_on"),
                (zero_if_null("versions") + 1).alias("versions"),
            )
        )
        self._table.upsert(changes, _batch_label(day))

    def _read_before(self, label: str | None) -> DataFrame:
        df = self._table.read_before(label)
        return empty_dataframe(self.spark, self.FIELDS) if df is None else df


class CountryMartHistory:
    """Versioned snapshots of the country mart, one per batch.

    Each version stores the exact totals used to compute its means, so the next version can add to them. A second
    table records the (country, aircraft) pairs first seen in each batch, which keeps distinct counts exact.
    """

    FIELDS = {"batch_date": "date", **COUNTRY_MART_FIELDS}
    _SIGHTING = ("origin_country", "icao24")

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._sightings = BatchTable(spark, f"{path}/sightings")
        self._versions = BatchTable(spark, f"{path}/versions")

    def catch_up(self, events: DataFrame) -> None:
        """Apply and publish the batches in `events` that follow the last completed batch, oldest first."""
        for day, activity in _pending_batches(
            events, self.path, self._SIGHTING, marts.TOTAL_MEASURES
        ):
            self._apply(day, activity)

    def read(self) -> DataFrame:
        """Return all published versions."""
        if not self._versions.labels():
            return empty_dataframe(self.spark, self.FIELDS)
        return self._versions.read().select(*self.FIELDS)

    def _apply(self, day: date, activity: DataFrame) -> None:
        label = _batch_label(day)
        # A struct join key is null-safe, so sightings with a null country still match.
        new_sightings = activity.select(F.struct(*self._SIGHTING).alias("sighting"))
        if previous_labels := self._sightings.labels(before=label):
            new_sightings = new_sightings.join(
                self._sightings.read(*previous_labels), "sighting", "left_anti"
            )
        increments = activity.unionByName(
            new_sightings.select(
                "sighting.origin_country", F.lit(1).alias("aircraft_count")
            ),
            allowMissingColumns=True,
        )
        totals = (
            self._versions.with_batch_before(increments, label)
            .groupBy("origin_country")
            .agg(
                F.sum("aircraft_count").alias("aircraft_count"),
                *marts.measure_aggregates(activity),
            )
        )
        version = marts.with_means(totals, rounded=True).withColumn(
            "batch_date", F.lit(day)
        )
        run_concurrently(
            self.spark,
            partial(self._sightings.put, new_sightings, label),
            partial(self._versions.put, version, label),
        )


def _pending_batches(
    events: DataFrame, path: str, grain: Sequence[str], measures: Sequence[str]
) -> Iterator[tuple[date, DataFrame]]:
    """Yield each pending landing date and its activity for the mart at `path`. All dates are aggregated together.

    After the caller applies a date, an empty marker file records that date and its event count.
    """
    spark = events.sparkSession
    last_day, applied_count = None, 0
    if marker := max(files.glob_names(spark, f"{path}/applied/*_*"), default=None):
        day_text, count_text = marker.split("_")
        last_day = date.fromisoformat(day_text)
        applied_count = int(count_text)
        events = events.filter(
            col("landed_at")
            >= period_start(F.unix_date(F.lit(last_day)).cast("long"), DAY_S)
        )
    dated_events = events.withColumn("batch_date", utc_date("landed_at"))
    activity = marts.to_activity(
        curation.clean_events(dated_events, keep=["batch_date"]), "batch_date"
    )
    aggregated = marts.merge_activity_two_pass(
        activity.select("batch_date", *grain, *measures), *grain, "batch_date"
    )

    with temporary_dir(spark, "batches") as staging_dir:
        daily_counts, _ = run_concurrently(
            spark,
            dated_events.groupBy("batch_date").count().collect,
            lambda: aggregated.write.mode("append")
            .partitionBy("batch_date")
            .parquet(staging_dir),
        )
        batches = spark.read.schema(aggregated.schema).parquet(staging_dir)
        for day, count in sorted(daily_counts):
            if day == last_day and count < applied_count:
                raise ValueError(
                    f"{applied_count} events of {day} were applied, but only {count} are given now"
                )
            if day != last_day or count > applied_count:
                yield day, batches.filter(col("batch_date") == day)
                files.write_text(spark, f"{path}/applied/{day}_{count:018d}", "")


def _batch_label(day: date) -> str:
    return f"day-{day}"
