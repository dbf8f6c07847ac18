"""Imputation of missing telemetry. The latest day is held out of training for model evaluation."""

from collections.abc import Mapping

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from airmart.functions.conditions import is_true
from airmart.functions.instants import DAY_S, MICROS_PER_SECOND
from airmart.functions.numbers import (
    clamp,
    finite_or,
    quantize,
    is_finite,
    zero_if_null,
)
from airmart.operators import curation
from airmart.operators.points import deduplicate_points
from airmart.schema import SPEED_RANGE_KMH
from airmart.scratch import materialize

TREE_DEPTH = 7
# Minimum fraction of training rows per leaf, to avoid overfitting to a few incorrect labels.
MIN_LEAF_SHARE = 0.002

# Bin widths of the training grid. The tree can split between any two bins of a feature.
ALTITUDE_STEP_M = 100
SPEED_STEP_KMH = 20
CLIMB_STEP_MS = 2
MAX_CLIMB_RATE_MS = 30
_MAX_STEPS = 256


def predict_on_ground(positions_df: DataFrame) -> DataFrame:
    """Predict the on-ground probability for points with a null flag ('missing') and for the latest day ('holdout')."""
    points_df = materialize(
        deduplicate_points(
            positions_df, "baro_altitude_m", "speed_kmh", "vertical_rate", "on_ground"
        )
    )
    is_missing = col("on_ground").isNull()
    is_recent = _is_recent(points_df)
    return _fit_and_predict(
        training=points_df.filter(~is_missing & ~is_recent),
        wanted=points_df.filter(is_missing | is_recent),
        features={
            **_build_shared_features(),
            "speed": F.rint(col("speed_kmh") / SPEED_STEP_KMH),
        },
        label=col("on_ground").cast("double"),
        bounds=(0, 1),
    ).select(
        "icao24",
        "observed_at",
        _role_column(is_missing),
        "on_ground",
        col("prediction").alias("ground_probability"),
        (col("prediction") >= 0.5).alias("predicted_on_ground"),
    )


def estimate_missing_velocity(events_df: DataFrame) -> DataFrame:
    """Estimate speed for events rejected only for invalid velocity ('missing') and for the latest day ('holdout')."""
    other_rules = {
        name: rule
        for name, rule in curation.standard_rules().items()
        if name != "invalid_velocity"
    }
    flagged_df = events_df.withColumn(
        "missing", curation.violates_rule("invalid_velocity")
    )
    clean_df = curation.clean_events(flagged_df, keep=["missing"], rules=other_rules)
    is_missing = col("missing")
    is_recent = _is_recent(clean_df.filter(~is_missing))
    return _fit_and_predict(
        training=clean_df.filter(~is_missing & ~is_recent),
        wanted=clean_df.filter(is_missing | is_recent),
        features={
            **_build_shared_features(),
            "ground": F.coalesce(col("on_ground").cast("double"), F.lit(0.5)),
        },
        label=col("speed_kmh"),
        bounds=SPEED_RANGE_KMH,
    ).select(
        "icao24",
        "observed_at",
        _role_column(is_missing),
        F.when(~is_missing, col("speed_kmh")).alias("speed_kmh"),
        col("prediction").alias("estimated_speed_kmh"),
    )


def _build_shared_features() -> dict[str, Column]:
    """Build the features used by both models. Rows with a missing climb rate are flagged rather than dropped."""
    return {
        "altitude": F.rint(col("baro_altitude_m") / ALTITUDE_STEP_M),
        "climb": quantize(
            finite_or(col("vertical_rate"), 0), CLIMB_STEP_MS, MAX_CLIMB_RATE_MS
        ),
        "climb_known": is_true(is_finite("vertical_rate")),
    }


def _is_recent(df: DataFrame) -> Column:
    """Return a condition matching rows less than a day older than the latest row in `df`."""
    micros = F.unix_micros("observed_at")
    latest_micros = df.agg(zero_if_null(F.max(micros))).first()[0]
    return is_true(micros > latest_micros - DAY_S * MICROS_PER_SECOND)


def _role_column(is_missing: Column) -> Column:
    return F.when(is_missing, "missing").otherwise("holdout").alias("role")


def _fit_and_predict(
    training: DataFrame,
    wanted: DataFrame,
    features: Mapping[str, Column],
    label: Column,
    bounds: tuple[float, float],
) -> DataFrame:
    """Fit a regression tree and add its `prediction` to `wanted`. Use the midpoint of `bounds` if `training` is empty.

    Under squared error, training on count-weighted cells with mean labels yields the same tree as training on rows.
    """
    binned_features = {
        name: feature.cast("double") for name, feature in features.items()
    }
    feature_vector = array_to_vector(F.array(*features))
    cells_df = materialize(
        training.withColumns(binned_features)
        .groupBy(*features)
        .agg(F.count("*").alias("weight"), F.avg(label).alias("label"))
    )
    if cells_df.isEmpty():
        return wanted.withColumn("prediction", F.lit(sum(bounds) / 2))

    regressor = DecisionTreeRegressor(
        weightCol="weight",
        maxDepth=TREE_DEPTH,
        maxBins=_MAX_STEPS,
        minWeightFractionPerNode=MIN_LEAF_SHARE,
        seed=0,
    )
    model = regressor.fit(cells_df.withColumn("features", feature_vector))
    predictions_df = model.transform(
        wanted.withColumns(binned_features).withColumn("features", feature_vector)
    )
    return predictions_df.withColumn("prediction", clamp("prediction", *bounds))
