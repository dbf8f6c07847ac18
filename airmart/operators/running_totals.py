"""Incremental aggregation of the small gold tables as running totals, with exact distinct counts.

The totals hold one row per country, one per altitude band, and one for the whole warehouse.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from airmart.functions.numbers import zero_if_null
from airmart.operators import marts
from airmart.operators.frames import union_by_name
from airmart.schema import ALTITUDE_MART_FIELDS, COUNTRY_MART_FIELDS

KEYS = ("scope", "name")
_COUNTRY = "origin_country"
_BAND = "altitude_band"
_WHOLE = "warehouse"
_SUM_COLUMNS = ("aircraft_count", *marts.LAYER_COUNTS)


def update_totals(
    activity: DataFrame,
    layer_counts: DataFrame,
    prior_activity: DataFrame | None = None,
    prior_totals: DataFrame | None = None,
) -> DataFrame:
    """Merge a batch's `activity` and `layer_counts` into `prior_totals`.

    `prior_activity` holds the earlier activity of the batch's aircraft, so that they are not counted twice.
    """

    def scope_key(scope: str, value: Column) -> Column:
        return F.struct(F.lit(scope).alias("scope"), value.cast("string").alias("name"))

    flagged_activity = activity.drop("latest").withColumn("is_new", F.lit(True))
    if prior_activity is not None:
        flagged_activity = union_by_name(
            [
                flagged_activity,
                prior_activity.select(
                    *marts.ACTIVITY_GRAIN, F.lit(False).alias("is_new")
                ),
            ]
        )
    scopes = F.array(
        scope_key(_COUNTRY, col(_COUNTRY)),
        scope_key(_BAND, col(_BAND)),
        scope_key(_WHOLE, F.lit(None)),
    )
    is_new_aircraft = (
        (F.bool_and("is_new") & col("icao24").isNotNull())
        .cast("long")
        .alias("aircraft_count")
    )
    by_aircraft = flagged_activity.select("*", F.inline(scopes)).groupBy(
        *KEYS, "icao24"
    )
    increments = by_aircraft.agg(
        is_new_aircraft, *marts.measure_aggregates(flagged_activity)
    )
    partial_totals = union_by_name(
        df
        for df in (
            increments,
            layer_counts.withColumn("scope", F.lit(_WHOLE)),
            prior_totals,
        )
        if df is not None
    )
    return partial_totals.groupBy(*KEYS).agg(
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
        *marts.measure_aggregates(flagged_activity)
    )


def country_airspace(totals: DataFrame) -> DataFrame:
    """Build the country mart from the running totals."""
    return _with_means(totals, _COUNTRY).select(*COUNTRY_MART_FIELDS)


def altitude_distribution(totals: DataFrame) -> DataFrame:
    """Build the altitude mart from the running totals."""
    return _with_means(totals, _BAND).select(*ALTITUDE_MART_FIELDS)


def run_summary(totals: DataFrame) -> DataFrame:
    """Build the run summary from the running totals."""
    coverage = (
        zero_if_null(F.max(F.when(col("scope") == _WHOLE, col("aircraft_count")))),
        *(
            F.count(F.when(col("scope") == scope, col("name")))
            for scope in (_COUNTRY, _BAND)
        ),
    )
    metrics = zip(
        (*map(F.max, marts.LAYER_COUNTS), *coverage),
        (*marts.LAYER_COUNTS, *marts.COVERAGE_COLUMNS),
        strict=True,
    )
    return marts.format_run_summary(
        totals.agg(*(metric.alias(name) for metric, name in metrics))
    )


def _with_means(totals: DataFrame, scope: str) -> DataFrame:
    return marts.with_means(
        totals.filter(col("scope") == scope).withColumnRenamed("name", scope),
        rounded=True,
    )
