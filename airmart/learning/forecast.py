"""Hourly traffic forecast for one day, used as the baseline for feed alerts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from airmart.functions.instants import HOUR_S, period_number, period_start
from airmart.functions.numbers import zero_if_null
from airmart.schema import ALTITUDE_BANDS
from airmart.scratch import materialize, drop_materialized

HOURS_PER_DAY = 24
# Candidate weights of a day relative to the next; 0 repeats the previous day. Ties go to the first candidate.
DECAY_FACTORS = (0.75, 0.98, 0.5, 0.25, 0.0)
# Gaps are zero-filled for up to this many hours. Anything beyond that is treated as a feed outage.
MAX_GAP_HOURS = 7 * HOURS_PER_DAY


def forecast_hourly_traffic(positions_df: DataFrame) -> DataFrame:
    """Forecast hourly aircraft counts per band for the latest 24 hours, with actuals and a previous-day baseline.

    The forecast is an exponentially weighted mean of the same hour on all earlier days, so bad timestamps from 1970
    carry no weight. The decay factor is selected by backtesting on those earlier days; the forecast day itself is
    held out.
    """
    hourly_groups = positions_df.groupBy(
        period_number("observed_at", HOUR_S).alias("hour_no"), "altitude_band"
    )
    counts_df = materialize(
        hourly_groups.agg(F.count_distinct("icao24").alias("aircraft"))
    )
    horizon_start = (
        counts_df.agg(zero_if_null(F.max("hour_no"))).first()[0] - HOURS_PER_DAY + 1
    )
    series_df = materialize(_build_hourly_series(counts_df, horizon_start))
    drop_materialized(counts_df)
    errors = series_df.agg(
        *(
            zero_if_null(F.sum(_exponential_smoothing(decay)["error"]))
            for decay in DECAY_FACTORS
        )
    ).first()
    return series_df.select(
        period_start(col("hour_no"), HOUR_S).alias("hour_start"),
        "altitude_band",
        "actual_aircraft",
        "naive_aircraft",
        _exponential_smoothing(DECAY_FACTORS[errors.index(min(errors))])["mean"].alias(
            "forecast_aircraft"
        ),
    )


def _build_hourly_series(counts_df: DataFrame, horizon_start: int) -> DataFrame:
    """Build one row per band and forecast hour, with the same hour's counts from earlier days in `past`."""
    hour = col("hour_no")
    last_hour = F.lit(horizon_start + HOURS_PER_DAY - 1)
    fill_hours = F.sequence(
        F.least(hour, F.lit(horizon_start)), F.least(hour + MAX_GAP_HOURS, last_hour)
    )
    zero_counts_df = (
        counts_df.select(F.explode(fill_hours).alias("hour_no"))
        .distinct()
        .select(
            hour,
            F.explode(F.lit(list(ALTITUDE_BANDS))).alias("altitude_band"),
            F.lit(0).alias("aircraft"),
        )
    )

    def get_lagged_count(days: int) -> Column:
        return zero_if_null(
            F.max(
                F.when(
                    F.floor((last_hour - hour) / HOURS_PER_DAY) == days, col("aircraft")
                )
            )
        )

    return (
        counts_df.unionByName(zero_counts_df)
        .groupBy(hour, "altitude_band")
        .agg(F.max("aircraft").alias("aircraft"))
        .groupBy(
            "altitude_band", F.pmod(hour, F.lit(HOURS_PER_DAY)).alias("hour_of_day")
        )
        .agg(
            F.max(hour).alias("hour_no"),
            get_lagged_count(0).alias("actual_aircraft"),
            get_lagged_count(1).alias("naive_aircraft"),
            F.sort_array(
                F.collect_list(F.when(hour < horizon_start, F.struct(hour, "aircraft")))
            ).alias("past"),
        )
    )


def _exponential_smoothing(decay: float) -> Column:
    """Compute the exponentially weighted `mean` of `past` and the total absolute one-step-ahead forecast `error`."""
    state_schema = "struct<mean double, weight double, error double, hour_no bigint>"

    def update_state(acc: Column, day: Column) -> Column:
        weight = 1 + zero_if_null(
            acc["weight"]
            * F.pow(decay, (day["hour_no"] - acc["hour_no"]) / HOURS_PER_DAY)
        )
        residual = day["aircraft"] - acc["mean"]
        mean = acc["mean"] + residual / weight
        error = acc["error"] + F.abs(residual)
        return F.struct(mean, weight, error, day["hour_no"]).cast(state_schema)

    return F.aggregate(
        "past",
        F.struct(F.lit(0), F.lit(0), F.lit(0), F.lit(None)).cast(state_schema),
        update_state,
    )
