"""Training labels for the classifiers, and the holdout split that excludes a quarter of all documents from training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

FOLDS = 4
HELD_OUT_FOLD = 2


def is_held_out() -> Column:
    """Return whether a row's `doc_id` is held out for evaluation. Null ids are never held out."""
    return (F.crc32(col("doc_id").cast("string")) % FOLDS).eqNullSafe(HELD_OUT_FOLD)


def get_training_labels(labels: DataFrame, label_column: str) -> DataFrame:
    """Return `doc_id` and `label_column`, aliased as `label`, for the rows that are not held out."""
    return labels.filter(~is_held_out()).select(
        "doc_id", col(label_column).alias("label")
    )


def get_consistent_labels(labels: DataFrame) -> DataFrame:
    """Return one `label`, 0 or 1, per `doc_id`, dropping nulls, other values and ids with conflicting labels."""
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
    label_ranges = valid_labels.groupBy("doc_id").agg(
        F.min("label").alias("least"), F.max("label").alias("greatest")
    )
    return label_ranges.filter(col("least") == col("greatest")).select(
        "doc_id", col("least").cast("int").alias("label")
    )
