"""Incremental repairs to stored tables: late data backfills and quarantine recovery."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from airmart.functions.conditions import is_true
from airmart.functions.instants import utc_date
from airmart.operators import curation, marts
from airmart.operators.frames import empty_dataframe
from airmart.schema import CLEAN_FIELDS, to_ddl
from airmart.sources import files
from airmart.sources.tables import BATCH
from airmart.sources.warehouse import BRONZE, CLEAN, REJECTED, Warehouse


class PartitionedPositionsTable:
    """Clean positions partitioned by `event_date`, then by `delivery`."""

    FIELDS = {**CLEAN_FIELDS, "event_date": "date", "delivery": "string"}

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def add_delivery(self, events: DataFrame, delivery: str) -> None:
        """Clean `events` and write them as a delivery. A rerun overwrites only this delivery's partitions."""
        self.add_positions(curation.clean_events(events), delivery)

    def add_positions(self, positions: DataFrame, delivery: str) -> None:
        """Write already cleaned positions, with the same overwrite behaviour as `add_delivery`."""
        df = positions.withColumns(
            {"event_date": utc_date("observed_at"), "delivery": F.lit(delivery)}
        )
        # Rebalance to avoid small files for late rows of old dates, and to split skewed dates across tasks.
        files.swap_partitions(
            df.hint("rebalance", "event_date"), self.path, "event_date", "delivery"
        )

    def read(self) -> DataFrame:
        """Read all positions, including the `event_date` and `delivery` partition columns."""
        return self.spark.read.schema(to_ddl(self.FIELDS)).parquet(self.path)

    def read_dates(self, dates: Iterable[str]) -> DataFrame:
        """Read the partitions for `dates` without listing files in other partitions."""
        paths = [
            path
            for day in dates
            if files.exists(self.spark, path := f"{self.path}/event_date={day}")
        ]
        reader = self.spark.read.schema(to_ddl(self.FIELDS)).option(
            "basePath", self.path
        )
        return (
            reader.parquet(*paths)
            if paths
            else empty_dataframe(self.spark, self.FIELDS)
        )

    def effect_of(self, delivery: str) -> DataFrame:
        """Return row and aircraft counts per event date, with and without `delivery`."""
        is_in_delivery = col("delivery") == delivery
        return (
            self.read()
            .groupBy("event_date", "icao24")
            .agg(
                F.count_if(~is_in_delivery).alias("before"),
                F.count_if(is_in_delivery).alias("added"),
            )
            .groupBy("event_date")
            .agg(
                F.sum("before").alias("rows_before"),
                F.sum("added").alias("rows_added"),
                (F.sum("before") + F.sum("added")).alias("rows_after"),
                F.count_if(col("before") > 0).alias("aircraft_before"),
                F.count("*").alias("aircraft_after"),
                (F.sum("added") > 0).alias("touched"),
            )
        )


class ReconciliationError(Exception):
    """Raised when the raw event count differs from the sum of the clean and rejected counts."""


def recover_quarantine(
    warehouse: Warehouse,
    apply_fix: Callable[[DataFrame], DataFrame] = curation.zero_ground_altitude,
    fix_name: str = "ground-altitude",
) -> DataFrame:
    """Move rejected events that pass validation after `apply_fix` to the clean table.

    Returns all rows recovered under `fix_name`, including those from earlier runs. `apply_fix` must preserve every
    row and column, and each fix needs a unique `fix_name`. Recovered rows are written to the clean table, labelled
    with their quarantine batch and `fix_name`, before they are removed from quarantine. If a run fails between these
    steps, a retry completes it without creating duplicates. Rebuild the gold tables afterwards.
    """
    clean_table = warehouse.table(CLEAN)
    rejected_table = warehouse.table(REJECTED)
    suffix = f".{fix_name}"
    corrected = apply_fix(
        rejected_table.read_labelled().withColumn("original", F.struct("*"))
    )
    lineage_columns = [
        name for name in clean_table.read().columns if name not in CLEAN_FIELDS
    ]
    recovered = curation.clean_events(corrected, keep=[*lineage_columns, BATCH])

    affected_batches = [
        label for (label,) in recovered.select(BATCH).distinct().collect()
    ]
    if affected_batches:
        relabelled = recovered.withColumn(BATCH, F.concat(BATCH, F.lit(suffix)))
        clean_table.put_labelled(
            relabelled, [label + suffix for label in affected_batches]
        )
        still_invalid = corrected.filter(
            col(BATCH).isin(affected_batches) & ~is_true(curation.is_valid())
        )
        rejected_table.put_labelled(
            still_invalid.select("original.*"), affected_batches
        )

    counts = marts.layer_counts(
        warehouse.read(BRONZE), clean_table.read(), rejected_table.read()
    ).first()
    if counts.raw_events != counts.clean_events + counts.rejected_events:
        raise ReconciliationError(
            f"The layers don't add up after recovery: {counts.asDict()}"
        )
    return (
        clean_table.read_labelled()
        .filter(col(BATCH).endswith(suffix))
        .select(*CLEAN_FIELDS)
    )
