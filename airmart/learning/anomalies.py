"""Multivariate anomaly detection for readings that are valid individually, such as taxiing at 800 km/h."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from airmart.functions.conditions import is_true
from airmart.functions.numbers import finite_or, quantize, is_finite
from airmart.operators.skew import lookup_join
from airmart.scratch import materialize

# Grid bin widths. Above the maximum typical climb rate, each climb bin doubles in width.
ALTITUDE_STEP_M = 1000
SPEED_STEP_KMH = 50
CLIMB_STEP_MS = 4
MAX_CLIMB_RATE_MS = 40

_GRID_AXES = ("altitude_step", "speed_step", "climb_step")
_CELL_KEYS = [*_GRID_AXES, "ground_flag", "climb_known"]
_MISSING_GROUND_FLAG = -1


def score_anomalies(
    positions_df: DataFrame, anomaly_fraction: float = 0.002
) -> DataFrame:
    """Score each clean position by the density around its altitude, speed, climb rate and ground flag.

    `rarity` is the fraction of positions with equal or lower local density, and `anomaly_score` is its negative
    log10: 3 means the rarest 0.1%. `is_anomaly` flags the rarest `anomaly_fraction`. Positions are ranked only against
    those with the same missing readings, so a missing flag or climb rate is not itself an anomaly.
    """
    binned_df = positions_df.withColumns(
        {
            "altitude_step": F.floor(col("baro_altitude_m") / ALTITUDE_STEP_M),
            "speed_step": F.floor(col("speed_kmh") / SPEED_STEP_KMH),
            "climb_step": quantize(
                finite_or(col("vertical_rate"), 0), CLIMB_STEP_MS, MAX_CLIMB_RATE_MS
            ).cast("long"),
            "ground_flag": F.coalesce(
                col("on_ground").cast("int"), F.lit(_MISSING_GROUND_FLAG)
            ),
            "climb_known": is_true(is_finite("vertical_rate")),
        }
    )
    rarity_df = materialize(_compute_rarity(binned_df.groupBy(*_CELL_KEYS).count()))
    return lookup_join(binned_df, rarity_df, _CELL_KEYS, "left").select(
        "icao24",
        "observed_at",
        "baro_altitude_m",
        "speed_kmh",
        "vertical_rate",
        "on_ground",
        "rarity",
        F.log10(1 / col("rarity")).alias("anomaly_score"),
        (col("rarity") <= anomaly_fraction).alias("is_anomaly"),
    )


def _compute_rarity(cells_df: DataFrame) -> DataFrame:
    # Smooth density across neighbouring cells, so that points at the edge of a cluster aren't flagged as outliers.
    neighbours_df = cells_df.withColumn("steps_away", F.lit(0))
    for axis in _GRID_AXES:
        neighbours_df = neighbours_df.withColumn(
            "step", F.explode(F.lit([-1, 0, 1]))
        ).withColumns(
            {
                axis: col(axis) + col("step"),
                "steps_away": col("steps_away") + F.abs("step"),
            }
        )
    peer_window = Window.partitionBy(
        col("ground_flag") == _MISSING_GROUND_FLAG, "climb_known"
    )
    return (
        neighbours_df.groupBy(*_CELL_KEYS)
        .agg(
            F.sum(col("count") * F.pow(0.5, "steps_away")).alias("density"),
            F.sum(F.when(col("steps_away") == 0, col("count"))).alias("own"),
        )
        .filter(col("own").isNotNull())
        .select(
            *_CELL_KEYS,
            (
                F.sum("own").over(peer_window.orderBy("density"))
                / F.sum("own").over(peer_window)
            ).alias("rarity")
        )
    )
