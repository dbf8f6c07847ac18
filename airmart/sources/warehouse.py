"""Medallion warehouse with bronze events, silver positions and gold marts under one root directory."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from airmart.session import run_concurrently
from airmart.sources import files
from airmart.sources.tables import (
    BATCH,
    SUCCESSOR_INFIX,
    BatchTable,
    get_latest_per_key,
)

BRONZE = "bronze.aircraft_state_events"
CLEAN = "silver.aircraft_positions_clean"
REJECTED = "silver.aircraft_positions_rejected"
COUNTRY_MART = "gold.mart_country_airspace"
ALTITUDE_MART = "gold.mart_altitude_distribution"
LATEST_MART = "gold.mart_aircraft_latest_state"
RUN_SUMMARY = "gold.pipeline_run_summary"

MARTS = (COUNTRY_MART, ALTITUDE_MART, LATEST_MART)
GOLD = (*MARTS, RUN_SUMMARY)
PUBLISHED = (BRONZE, CLEAN, REJECTED, *GOLD)
MODELS = "models"

_LAYERS = ("bronze", "silver", "gold", MODELS)
# View definitions for gold tables whose stored `{rows}` must be sorted or deduplicated on read.
_PRESENTATION_SQL = {
    COUNTRY_MART: f"""
        SELECT * EXCEPT ({BATCH}) FROM {{rows}} ORDER BY aircraft_count DESC, position_events DESC, origin_country""",
    ALTITUDE_MART: f"SELECT * EXCEPT ({BATCH}) FROM {{rows}} ORDER BY position_events DESC, altitude_band",
    LATEST_MART: f"""
        SELECT * EXCEPT ({BATCH}, age)
        FROM (SELECT *, rank() OVER (PARTITION BY icao24 ORDER BY {BATCH} DESC) AS age FROM {{rows}})
        WHERE age = 1""",
}


class Warehouse:
    """A warehouse that stores each table `layer.name` as a `BatchTable` at `<root>/layer/name`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._tables: dict[str, BatchTable] = {}

    def table(self, name: str) -> BatchTable:
        """Return the table with the given qualified name. The table need not exist yet."""
        return self._tables.setdefault(
            name, BatchTable(self.spark, f"{self.root}/{name.replace('.', '/')}")
        )

    def read(self, name: str) -> DataFrame:
        """Read the current rows of a table. Raises `FileNotFoundError` if the table is missing."""
        table = self.table(name)
        # Each batch of the latest-state mart contains only the updated aircraft and supersedes their earlier rows.
        is_upserted = name == LATEST_MART and len(table.labels()) > 1
        return (
            get_latest_per_key(table.read_labelled(), ["icao24"])
            if is_upserted
            else table.read()
        )

    def replace(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite several tables concurrently. The operation is atomic per table, but not across tables."""
        run_concurrently(
            self.spark,
            *(partial(self.table(name).replace, df) for name, df in tables.items()),
        )

    def put(self, tables: Mapping[str, DataFrame], label: str) -> None:
        """Write one batch to each of several tables concurrently."""
        run_concurrently(
            self.spark,
            *(partial(self.table(name).put, df, label) for name, df in tables.items()),
        )

    def define_view(self, name: str, statement: str) -> None:
        """Persist a view definition, making it available to every session that registers the warehouse."""
        files.write_text(self.spark, f"{self.table(name).path}.sql", statement)

    def register(self) -> None:
        """Register tables and views in the session catalog, for SQL such as `SELECT * FROM gold.mart_country_airspace`.

        Models can also be queried by unqualified name. The warehouse is not modified. Raises `FileNotFoundError` if
        the warehouse is missing.
        """
        layers = [
            name for name in _LAYERS if files.exists(self.spark, f"{self.root}/{name}")
        ]
        if not layers:
            raise FileNotFoundError(f"No warehouse at {self.root}")
        for layer in layers:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
            entries = files.glob_names(self.spark, f"{self.root}/{layer}/[a-z]*")
            for entry in (entry for entry in entries if SUCCESSOR_INFIX not in entry):
                name = entry.removesuffix(".sql")
                self.spark.sql(
                    f"CREATE OR REPLACE VIEW {layer}.{name} AS {self._definition(layer, entry)}"
                )
                if layer == MODELS:
                    self.spark.sql(
                        f"CREATE OR REPLACE TEMPORARY VIEW {name} AS TABLE {layer}.{name}"
                    )

    def sql(self, statement: str) -> DataFrame:
        """Register the warehouse and run a SQL statement against it."""
        self.register()
        return self.spark.sql(statement)

    def _definition(self, layer: str, entry: str) -> str:
        if entry.endswith(".sql"):
            return files.read_text(self.spark, f"{self.root}/{layer}/{entry}")
        escaped_path = self.table(f"{layer}.{entry}").readable_path().replace("`", "``")
        sql_template = _PRESENTATION_SQL.get(
            f"{layer}.{entry}", f"SELECT * EXCEPT ({BATCH}) FROM {{rows}}"
        )
        return sql_template.format(rows=f"parquet.`{escaped_path}`")
