"""Helpers for creating DataFrames and combining them without a join."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def concat_columns(dfs: Iterable[DataFrame]) -> DataFrame:
    """Concatenate single-row DataFrames column-wise into one row. Column names must not overlap."""
    unioned = union_by_name(dfs)
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))


def empty_dataframe(spark: SparkSession, fields: Mapping[str, str]) -> DataFrame:
    """Create an empty DataFrame with the given column names and types."""
    return spark.range(0).select(
        *(F.lit(None).cast(data_type).alias(name) for name, data_type in fields.items())
    )
