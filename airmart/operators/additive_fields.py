"""Handle fields added by newer producers, stored in the `additive_fields` map of the bronze and quarantine tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from airmart.schema import ADDITIVE_FIELDS


def count_field_usage(bronze: DataFrame, rejected: DataFrame) -> DataFrame:
    """For each additive field, count bronze and rejected rows with a non-null value, and bronze rows without one."""
    fields = F.explode(ADDITIVE_FIELDS).alias("field_name", "value")
    return (
        bronze.select(fields, F.lit(True).alias("in_bronze"))
        .union(rejected.select(fields, F.lit(False)))
        .filter(col("value").isNotNull())
        .groupBy("field_name")
        .agg(
            F.count_if("in_bronze").alias("bronze_rows"),
            F.count_if(~col("in_bronze")).alias("rejected_rows"),
        )
        .withColumn(
            "bronze_null_rows", bronze.agg(F.count("*")).scalar() - col("bronze_rows")
        )
    )


def promote_fields(df: DataFrame, field_types: Mapping[str, str]) -> DataFrame:
    """Add typed columns for the given additive fields, e.g. `{"squawk": "string", "sensors": "array<int>"}`."""
    columns = {}
    for name, data_type in field_types.items():
        raw_value = F.try_element_at(ADDITIVE_FIELDS, F.lit(name))
        is_complex_type = "<" in data_type
        columns[name] = (
            F.from_json(raw_value, data_type, {"mode": "FAILFAST"})
            if is_complex_type
            else raw_value.cast(data_type)
        )
    return df.withColumns(columns)
