"""Data-quality checks: the release gates of the warehouse and declarative column tests.

Every check counts failures and passes at zero. The checks of one table share one aggregation, and a suite is one
Spark query, so a failure never keeps another check from running.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from airmart import schema
from airmart.operators.frames import concat_columns, union_by_name
from airmart.sources.warehouse import (
    ALTITUDE_MART,
    BRONZE,
    CLEAN,
    COUNTRY_MART,
    LATEST_MART,
    REJECTED,
    RUN_SUMMARY,
)

PASS, FAIL = "PASS", "FAIL"

_MART_ROW_COUNT_COLUMNS = {
    COUNTRY_MART: "country_rows",
    ALTITUDE_MART: "band_rows",
    LATEST_MART: "latest_rows",
}


def build_quality_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Build a single-row report on `tables` with the overall `status`, `checks`, `metrics` and `mart_row_counts`."""
    gates = _gate_failure_counts()
    checks = [
        F.struct(
            F.lit(name).alias("name"), _status(failures), failures.alias("failed_rows")
        )
        for name, failures in gates.items()
    ]
    return concat_columns(
        tables[table].agg(*metrics) for table, metrics in _table_metrics().items()
    ).select(
        _status(sum(gates.values())),
        F.array(*checks).alias("checks"),
        "metrics",
        F.map_from_arrays(
            F.lit(list(_MART_ROW_COUNT_COLUMNS)),
            F.array(*_MART_ROW_COUNT_COLUMNS.values()),
        ).alias("mart_row_counts"),
    )


def _table_metrics() -> dict[str, list[Column]]:
    """Return the per-table aggregates used by the gates. In the range and band checks, null passes and NaN fails."""
    row_count = F.count("*")
    has_valid_coordinates = col("longitude").between(*schema.LONGITUDE_RANGE) & col(
        "latitude"
    ).between(*schema.LATITUDE_RANGE)
    return {
        BRONZE: [row_count.alias("raw_rows")],
        REJECTED: [row_count.alias("rejected_rows")],
        CLEAN: [
            row_count.alias("clean_rows"),
            F.count_if(col("icao24").isNull() | (col("icao24") == "")).alias(
                "without_id"
            ),
            F.count_if(~has_valid_coordinates).alias("off_the_globe"),
            F.count_if(~col("speed_kmh").between(*schema.SPEED_RANGE_KMH)).alias(
                "bad_speeds"
            ),
            F.count_if(~col("baro_altitude_m").between(*schema.ALTITUDE_RANGE_M)).alias(
                "bad_altitudes"
            ),
            F.count_if(~col("altitude_band").isin(*schema.ALTITUDE_BANDS)).alias(
                "unknown_bands"
            ),
        ],
        COUNTRY_MART: [row_count.alias("country_rows")],
        ALTITUDE_MART: [row_count.alias("band_rows")],
        LATEST_MART: [
            row_count.alias("latest_rows"),
            F.count_distinct("icao24").alias("latest_aircraft"),
        ],
        RUN_SUMMARY: [F.max(F.struct(*schema.SUMMARY_FIELDS)).alias("metrics")],
    }


def _gate_failure_counts() -> dict[str, Column]:
    """Return the failure count of each release gate, in report order, based on the `_table_metrics` columns."""
    return {
        "silver_has_events": (col("clean_rows") == 0).cast("long"),
        "icao24_present": col("without_id"),
        "valid_coordinates": col("off_the_globe"),
        "valid_speed": col("bad_speeds"),
        "valid_altitude": col("bad_altitudes"),
        "raw_events_reconciled": F.abs(
            col("raw_rows") - col("clean_rows") - col("rejected_rows")
        ),
        "latest_state_unique": col("latest_rows") - col("latest_aircraft"),
        "altitude_band_known": col("unknown_bands"),
        "gold_marts_have_rows": (F.least(*_MART_ROW_COUNT_COLUMNS.values()) == 0).cast(
            "long"
        ),
    }


@dataclass(frozen=True, eq=False)
class ColumnTest:
    """A test of one column. `failures` aggregates its rows or, if `per_value`, its distinct values and their `count`."""

    column: str
    name: str
    failures: Column
    per_value: bool = False


def not_null(column: str) -> ColumnTest:
    """Build a test that counts one failure per row in which `column` is null."""
    return ColumnTest(column, "not_null", F.count_if(col(column).isNull()))


def unique(column: str) -> ColumnTest:
    """Build a test that counts one failure per non-null value that occurs more than once."""
    return ColumnTest(
        column,
        "unique",
        F.count_if(col(column).isNotNull() & (col("count") > 1)),
        per_value=True,
    )


def accepted_values(column: str, values: Sequence[str]) -> ColumnTest:
    """Build a test that counts one failure per distinct non-null value not in `values`."""
    return ColumnTest(
        column,
        "accepted_values",
        F.count_if(~col(column).isin(*values)),
        per_value=True,
    )


def column_test_results(
    models: Mapping[str, DataFrame], tests: Mapping[str, Sequence[ColumnTest]]
) -> DataFrame:
    """Return one row per model and test, with its `failures` and `status`."""
    outcomes_by_grouping: dict[tuple[str, str | None], list[Column]] = {}
    for model, model_tests in tests.items():
        for test in model_tests:
            outcome = F.struct(
                F.lit(model).alias("model"),
                F.lit(test.column).alias("column_name"),
                F.lit(test.name).alias("test_name"),
                test.failures.alias("failures"),
            )
            outcomes_by_grouping.setdefault(
                (model, test.column if test.per_value else None), []
            ).append(outcome)

    results = []
    for (model, group_column), outcomes in outcomes_by_grouping.items():
        df = (
            models[model].groupBy(group_column).count()
            if group_column
            else models[model]
        )
        results.append(df.agg(F.array(*outcomes).alias("outcomes")))
    return (
        union_by_name(results)
        .select(F.inline("outcomes"))
        .select("*", _status(col("failures")))
    )


def _status(failures: Column) -> Column:
    return F.when(failures == 0, PASS).otherwise(FAIL).alias("status")
