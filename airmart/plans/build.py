"""Full and incremental warehouse builds, and gold table exports.

JSON is parsed once, into bronze. Splitting it into clean and rejected rows needs no shuffle. Clean rows are then
aggregated once into a rollup by aircraft, country and altitude band, which feeds all four gold tables. An incremental
batch upserts the rollup and latest state only for its own aircraft, and updates the running totals that feed the
other three tables.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airmart.operators import curation, marts, running_totals
from airmart.operators.typed_fields import with_typed_fields
from airmart.scratch import releasing_stages
from airmart.session import run_concurrently, default_settings
from airmart.sources.csv_files import write_csv
from airmart.sources.event_json import decode_with_additive_fields
from airmart.sources.files import small_file_settings
from airmart.sources.raw_log import RawLog, extract_file_name
from airmart.sources.tables import BASE_BATCH, FOLD_AFTER, KeyedTable
from airmart.sources.warehouse import (
    ALTITUDE_MART,
    BRONZE,
    CLEAN,
    COUNTRY_MART,
    GOLD,
    LATEST_MART,
    REJECTED,
    RUN_SUMMARY,
    Warehouse,
)

_LAYERS = (BRONZE, CLEAN, REJECTED)
# Suffix that makes a rebuild's state label sort after every batch it covers and before the next batch.
_REBUILD_MARKER = ".rebuilt"


def load_bronze(
    log: RawLog, warehouse: Warehouse, *, typed_fields: bool = False
) -> None:
    """Overwrite bronze with every log line and its `file_path`. Fails if there are no files or a line is malformed.

    With `typed_fields`, each additive field also gets its own column, at the cost of an extra pass over the log.
    """
    with default_settings(log.spark, small_file_settings(log.spark)):
        events = decode_with_additive_fields(
            log.read(), keep=["file_path", "line_text"]
        )
        warehouse.table(BRONZE).replace(
            (with_typed_fields(events) if typed_fields else events).drop("line_text")
        )


def split_bronze(warehouse: Warehouse) -> None:
    """Split bronze into valid and rejected rows, and overwrite the clean and quarantine tables."""
    bronze = warehouse.read(BRONZE)
    warehouse.replace(
        {
            CLEAN: curation.clean_events(bronze),
            REJECTED: curation.quarantine_events(bronze),
        }
    )


def load_events(events: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite the bronze, clean and quarantine tables from already parsed events."""
    warehouse.replace(
        {
            BRONZE: events,
            CLEAN: curation.clean_events(events),
            REJECTED: curation.quarantine_events(events),
        }
    )


@releasing_stages()
def rebuild_gold(warehouse: Warehouse) -> None:
    """Rebuild the marts and the run summary from the stored bronze and silver tables."""
    bronze, clean, rejected = map(warehouse.read, _LAYERS)
    activity_table, totals_table = _get_state_tables(warehouse)
    label = (
        max(
            [activity_table.last_label() or "", *warehouse.table(BRONZE).labels()]
        ).removesuffix(_REBUILD_MARKER)
        + _REBUILD_MARKER
    )
    activity_table.replace(marts.roll_up(clean), label)
    rollup = activity_table.read()
    counts = marts.layer_counts(bronze, clean, rejected)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(
            gold_tables(rollup, marts.run_summary(counts, rollup))
        ),
        lambda: totals_table.replace(
            running_totals.update_totals(rollup, counts), label
        ),
    )


def build_warehouse(
    log: RawLog,
    warehouse: Warehouse,
    export_dir: str | None = None,
    *,
    typed_fields: bool = False,
) -> DataFrame:
    """Rebuild all seven tables from the raw log, export CSVs if `export_dir` is given, and return the run summary."""
    load_bronze(log, warehouse, typed_fields=typed_fields)
    split_bronze(warehouse)
    rebuild_gold(warehouse)
    if export_dir:
        export_gold(warehouse, export_dir)
    return warehouse.read(RUN_SUMMARY)


def add_batch(
    events: DataFrame, warehouse: Warehouse, label: str, lineage: Sequence[str] = ()
) -> None:
    """Add a batch to the bronze, clean and quarantine tables. Clean rows also keep the `lineage` columns."""
    warehouse.table(BRONZE).put(events, label)
    bronze = warehouse.table(BRONZE).read(label)
    warehouse.put(
        {
            CLEAN: curation.clean_events(bronze, keep=lineage),
            REJECTED: curation.quarantine_events(bronze),
        },
        label,
    )


def is_file_in_last_rebuild(warehouse: Warehouse, file_name: str) -> bool:
    """Return whether the last full build ingested the given log file."""
    bronze = warehouse.table(BRONZE)
    if (
        BASE_BATCH not in bronze.labels()
        or "file_path" not in (base_batch := bronze.read(BASE_BATCH)).columns
    ):
        return False
    return (
        not base_batch.select("file_path")
        .distinct()
        .filter(extract_file_name(F.col("file_path")) == file_name)
        .isEmpty()
    )


@releasing_stages()
def refresh_gold(warehouse: Warehouse, label: str) -> None:
    """Incrementally update the gold tables with an added batch, unless a later rebuild already covers it."""
    activity_table, totals_table = _get_state_tables(warehouse)
    if (totals_table.last_label() or "") > label:
        return
    bronze, clean, rejected = (warehouse.table(name).read(label) for name in _LAYERS)
    incoming = marts.roll_up(clean)
    existing = activity_table.read_before(label, matching=clean.select("icao24"))
    merged = (
        incoming
        if existing is None
        else marts.merge_activity(incoming.unionByName(existing), *marts.ACTIVITY_GRAIN)
    )
    new_totals = running_totals.update_totals(
        incoming,
        marts.layer_counts(bronze, clean, rejected),
        existing,
        totals_table.read_before(label),
    )
    run_concurrently(
        warehouse.spark,
        partial(_publish_totals, warehouse, totals_table, new_totals, label),
        partial(activity_table.upsert, merged, label),
        partial(_upsert_latest_state, warehouse, marts.latest_state(merged), label),
    )


def gold_tables(rollup: DataFrame, summary: DataFrame) -> dict[str, DataFrame]:
    """Return the three marts built from `rollup` and the run summary with its completion time, keyed by table name."""
    return {
        COUNTRY_MART: marts.country_airspace(rollup),
        ALTITUDE_MART: marts.altitude_distribution(rollup),
        LATEST_MART: marts.latest_state(rollup),
        RUN_SUMMARY: summary.withColumn("completed_at", F.current_timestamp()),
    }


def export_gold(warehouse: Warehouse, export_dir: str) -> None:
    """Export the stored gold tables as CSV, overwriting previous exports."""
    export_tables({name: warehouse.read(name) for name in GOLD}, export_dir)


def export_tables(gold: Mapping[str, DataFrame], export_dir: str) -> None:
    """Write each gold table to `<export_dir>/<table>.csv/`. Country and altitude marts sort by descending traffic."""
    sorted_tables = {
        **gold,
        COUNTRY_MART: marts.sort_country_mart(gold[COUNTRY_MART]),
        ALTITUDE_MART: marts.sort_altitude_mart(gold[ALTITUDE_MART]),
    }
    writes = (
        partial(write_csv, df, export_dir, export_name(name))
        for name, df in sorted_tables.items()
    )
    run_concurrently(gold[RUN_SUMMARY].sparkSession, *writes)


def export_name(table: str) -> str:
    """Return a gold table's export name: the table name without its layer prefix."""
    return table.partition(".")[2]


def _get_state_tables(warehouse: Warehouse) -> tuple[KeyedTable, KeyedTable]:
    """Return the state tables that feed the gold layer: the activity rollup and the running totals."""
    return (
        KeyedTable(
            warehouse.spark,
            f"{warehouse.root}/state/aircraft_activity",
            marts.ACTIVITY_GRAIN,
        ),
        KeyedTable(
            warehouse.spark,
            f"{warehouse.root}/state/running_totals",
            running_totals.KEYS,
        ),
    )


def _publish_totals(
    warehouse: Warehouse, table: KeyedTable, totals: DataFrame, label: str
) -> None:
    table.replace(totals, label)
    stored_totals = table.read()
    warehouse.replace(
        {
            COUNTRY_MART: running_totals.country_airspace(stored_totals),
            ALTITUDE_MART: running_totals.altitude_distribution(stored_totals),
            RUN_SUMMARY: running_totals.run_summary(stored_totals).withColumn(
                "completed_at", F.current_timestamp()
            ),
        }
    )


def _upsert_latest_state(warehouse: Warehouse, touched: DataFrame, label: str) -> None:
    mart = warehouse.table(LATEST_MART)
    mart.put(touched, label)
    if len(mart.labels()) > FOLD_AFTER:
        mart.replace(warehouse.read(LATEST_MART))
