"""Machine learning queries on telemetry: clustering, imputation, forecasting and anomaly detection."""

from pyspark.sql import DataFrame, SparkSession

from airmart.learning import anomalies, forecast, imputation, regimes
from airmart.queries.curated import clean_positions
from airmart.sources.dataset import state_events


def cluster_flight_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster positions into five flight regimes by altitude, speed and climb rate."""
    return regimes.cluster_regimes(clean_positions(spark, data_dir))


def predict_on_ground(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the ground flag where it is missing, and on a holdout day for model evaluation."""
    return imputation.predict_on_ground(clean_positions(spark, data_dir))


def estimate_missing_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate speed for events rejected only for their velocity, and on a holdout day for model evaluation."""
    return imputation.estimate_missing_velocity(state_events(spark, data_dir))


def forecast_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual aircraft counts per altitude band for each of the latest 24 hours."""
    return forecast.forecast_hourly_traffic(clean_positions(spark, data_dir))


def telemetry_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each clean event from its altitude, speed, climb rate and ground flag."""
    return anomalies.score_anomalies(clean_positions(spark, data_dir))
