"""Analytics models built on the published clean table, and their data tests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airmart.operators import marts
from airmart.operators.quality import (
    ColumnTest,
    accepted_values,
    column_test_results,
    not_null,
    unique,
)
from airmart.schema import ALTITUDE_BANDS, CLEAN_FIELDS
from airmart.scratch import materialize
from airmart.sources.warehouse import CLEAN, MODELS, Warehouse

STAGING = "stg_aircraft_positions"
LATEST_STATE = "int_aircraft_latest_state"
COUNTRY_AIRSPACE = "mart_country_airspace"
ALTITUDE_DISTRIBUTION = "mart_altitude_distribution"


def declared_tests() -> dict[str, list[ColumnTest]]:
    """Return the column tests declared for each model."""
    return {
        STAGING: [
            not_null("observed_at"),
            not_null("icao24"),
            not_null("origin_country"),
        ],
        LATEST_STATE: [not_null("icao24"), unique("icao24")],
        COUNTRY_AIRSPACE: [not_null("origin_country"), not_null("aircraft_count")],
        ALTITUDE_DISTRIBUTION: [
            not_null("altitude_band"),
            accepted_values("altitude_band", ALTITUDE_BANDS),
            not_null("position_events"),
        ],
    }


def build_models(warehouse: Warehouse) -> None:
    """Publish the staging model as a view, and rebuild the other models as tables in the `models` layer.

    The clean table is scanned once, into a rollup that feeds all three tables.
    """
    staging = read_model(warehouse, STAGING)
    staging.createOrReplaceTempView(STAGING)
    warehouse.define_view(
        _table(STAGING), f"SELECT {', '.join(CLEAN_FIELDS)} FROM {CLEAN}"
    )
    activity = materialize(marts.roll_up(staging))
    warehouse.replace(
        {
            _table(LATEST_STATE): marts.latest_state(activity).withColumn(
                "latest_rank", F.lit(1).cast("long")
            ),
            _table(COUNTRY_AIRSPACE): marts.country_airspace(activity),
            _table(ALTITUDE_DISTRIBUTION): marts.altitude_distribution(activity),
        }
    )


def read_model(warehouse: Warehouse, model: str) -> DataFrame:
    """Read a built model. The staging model reads directly from the clean table, which must exist."""
    if model == STAGING:
        return warehouse.read(CLEAN).select(*CLEAN_FIELDS)
    return warehouse.read(_table(model))


def model_test_results(warehouse: Warehouse) -> DataFrame:
    """Return the result of every declared test on the built models."""
    tests = declared_tests()
    return column_test_results(
        {model: read_model(warehouse, model) for model in tests}, tests
    )


def _table(model: str) -> str:
    return f"{MODELS}.{model}"
