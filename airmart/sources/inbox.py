"""Parquet directories used as streaming sources, and helpers for replaying historical data through them."""

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType

BYTES_PER_BATCH = 64 * 2**30

_QUANTILE_ACCURACY = 100
# By default, a file stream ignores files over a week older than the newest one, which would drop late-arriving data.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Inbox:
    """An append-only Parquet directory that supports batch and streaming reads."""

    spark: SparkSession
    path: str
    schema: str

    def append(self, df: DataFrame) -> None:
        """Append rows to the inbox."""
        df.write.mode("append").parquet(self.path)

    def read(self) -> DataFrame:
        """Read all rows appended so far."""
        return self.spark.read.schema(self.schema).parquet(self.path)

    def stream(self, max_bytes_per_batch: int | None = BYTES_PER_BATCH) -> DataFrame:
        """Read the inbox as a stream of whole files. Without a size limit, each micro-batch includes all new files."""
        return (
            create_file_stream_reader(self.spark, max_bytes_per_batch)
            .schema(self.schema)
            .parquet(self.path)
        )


def create_file_stream_reader(
    spark: SparkSession, max_bytes_per_batch: int | None
) -> DataStreamReader:
    """Create a reader that ingests each new file once. A size limit splits a backlog into several committed batches."""
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    return (
        reader.option("maxBytesPerTrigger", max_bytes_per_batch)
        if max_bytes_per_batch
        else reader
    )


def split_into_batches(
    df: DataFrame, order_col: Column, num_batches: int
) -> list[DataFrame]:
    """Split `df` into up to `num_batches` consecutive ranges of a non-null integer, timestamp or string column.

    The range filters are pushed down to the scan, so each batch reads only its own row groups.
    """
    bounds = (
        _compute_range_bounds(df, order_col, num_batches) if num_batches > 1 else []
    )
    if not bounds:
        return [df]
    inner_ranges = [
        (order_col > low) & (order_col <= high) for low, high in pairwise(bounds)
    ]
    return [
        df.filter(condition)
        for condition in (order_col <= bounds[0], *inner_ranges, order_col > bounds[-1])
    ]


def _compute_range_bounds(
    df: DataFrame, order_col: Column, num_batches: int
) -> list[Column]:
    """Compute range bounds from approximate quantiles. Strings don't support quantiles, so they are sampled by hash."""
    data_type = df.select(order_col).schema[0].dataType
    if data_type == StringType():
        bounds = F.array_compact(
            F.array(
                *(
                    F.min_by(order_col, F.hash(order_col, F.lit(i)))
                    for i in range(1, num_batches)
                )
            )
        )
    else:
        bounds = F.percentile_approx(
            order_col.cast("long"),
            [i / num_batches for i in range(1, num_batches)],
            _QUANTILE_ACCURACY,
        )
    return [
        F.lit(bound).cast(data_type)
        for bound in sorted(set(df.select(bounds).first()[0] or []))
    ]
