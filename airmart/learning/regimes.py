"""Operating regimes: k-means clusters of altitude, speed and climb rate."""

from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from airmart.functions.numbers import is_finite, zero_if_null
from airmart.scratch import materialize, drop_materialized
from airmart.session import run_concurrently

# Maps each feature to the output column for its centroid coordinate.
FEATURES = {
    "baro_altitude_m": "centre_altitude_m",
    "speed_kmh": "centre_speed_kmh",
    "vertical_rate": "centre_vertical_rate",
}
# In standard deviations: the initialization cell size, and the maximum distance from a centroid to its cluster mean.
GRID_CELL_SIZE = 0.15
CONVERGENCE_TOLERANCE = 0.02
NUM_INIT_RUNS = 4


def cluster_regimes(
    positions_df: DataFrame, num_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Return each regime's centroid, row count and standardized within-cluster sum of squares.

    Regimes are numbered by ascending altitude. Centroids are initialized from a grid summary, then refined with exact
    k-means iterations over all rows. This converges in one or two passes; starting from sampled rows would take dozens.
    """
    df = positions_df.filter(is_finite("vertical_rate"))
    row_count, max_abs = df.agg(
        F.count("*"), F.array(*(F.max(F.abs(name)) for name in FEATURES))
    ).first()
    if not row_count:
        return _build_cluster_summary(
            np.empty((0, len(FEATURES))),
            _assign_and_aggregate(df, np.zeros((1, len(FEATURES)))),
        )

    # Divide each feature by a power of two near its maximum, to avoid overflow when squaring without losing precision.
    scales = np.ldexp(0.5, np.frexp(max_abs)[1])
    df = df.select(
        *(
            (col(name) / scale).alias(name)
            for name, scale in zip(FEATURES, scales.tolist(), strict=True)
        )
    )
    means, stddevs = df.agg(
        F.array(*map(F.avg, FEATURES)), F.array(*map(F.stddev_pop, FEATURES))
    ).first()
    scaled_df = df.select(
        *(
            ((col(name) - mean) / stddev if stddev else F.lit(0.0)).alias(name)
            for name, mean, stddev in zip(FEATURES, means, stddevs, strict=True)
        )
    )
    centroids, stats_df = _refine_centroids(
        scaled_df, _initialize_centroids(scaled_df, num_clusters, seed)
    )
    return _build_cluster_summary((centroids * stddevs + means) * scales, stats_df)


def _initialize_centroids(
    scaled_df: DataFrame, num_clusters: int, seed: int
) -> np.ndarray:
    """Pick the best of several k-means fits on the grid. Too few cells yield duplicate centroids with no rows."""
    cell = F.array(*(F.floor(col(name) / GRID_CELL_SIZE) for name in FEATURES)).alias(
        "cell"
    )
    cell_mean = F.array(*map(F.avg, FEATURES)).alias("middle")
    cells_df = materialize(
        scaled_df.groupBy(cell).agg(F.count("*").alias("weight"), cell_mean)
    )
    training_df = cells_df.select(
        "weight", array_to_vector(col("middle")).alias("features")
    )

    def fit_kmeans(run_index: int) -> tuple[float, list[np.ndarray]]:
        kmeans = KMeans(
            k=num_clusters,
            weightCol="weight",
            tol=CONVERGENCE_TOLERANCE / 2,
            solver="row",
        )
        model = kmeans.setSeed(seed * NUM_INIT_RUNS + run_index).fit(training_df)
        return model.summary.trainingCost, model.clusterCenters()

    fits = run_concurrently(
        scaled_df.sparkSession,
        *(partial(fit_kmeans, run_index) for run_index in range(NUM_INIT_RUNS))
    )
    drop_materialized(cells_df)
    return np.resize(min(fits, key=itemgetter(0))[1], (num_clusters, len(FEATURES)))


def _refine_centroids(
    scaled_df: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, DataFrame]:
    """Run Lloyd's algorithm until the centroids converge. Each iteration lowers the cost, so the loop terminates."""
    while True:
        centroids = centroids[np.argsort(centroids[:, 0], kind="stable")]
        stats_df = materialize(_assign_and_aggregate(scaled_df, centroids))
        means = centroids.copy()
        for regime, mean in stats_df.select("regime", "mean").collect():
            means[regime - 1] = mean
        if not (
            np.linalg.norm(means - centroids, axis=1) > CONVERGENCE_TOLERANCE
        ).any():
            return centroids, stats_df
        centroids = means


def _assign_and_aggregate(scaled_df: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Assign each row to its nearest centroid (the first on a tie) and compute per-cluster statistics."""
    distances = F.array(
        *(
            sum(
                F.pow(col(name) - value, 2)
                for name, value in zip(FEATURES, centroid, strict=True)
            )
            for centroid in centroids.tolist()
        )
    )
    return (
        scaled_df.withColumn("distances", distances)
        .withColumn("nearest", F.array_min("distances"))
        .groupBy(
            F.array_position("distances", col("nearest")).cast("int").alias("regime")
        )
        .agg(
            F.count("*").alias("position_events"),
            F.sum("nearest").alias("within_ss"),
            F.array(*map(F.avg, FEATURES)).alias("mean"),
        )
    )


def _build_cluster_summary(centroids: np.ndarray, stats_df: DataFrame) -> DataFrame:
    columns = dict(zip(FEATURES.values(), centroids.T, strict=True))
    centroid_table = pa.table(
        {"regime": np.arange(1, len(centroids) + 1, dtype=np.int32), **columns}
    )
    return (
        stats_df.sparkSession.createDataFrame(centroid_table)
        .join(stats_df, "regime", "left")
        .select(
            *centroid_table.column_names,
            *(
                zero_if_null(name).alias(name)
                for name in ("position_events", "within_ss")
            )
        )
    )
