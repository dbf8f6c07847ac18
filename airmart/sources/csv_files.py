"""Lossless CSV I/O: RFC 4180 quoting, microsecond precision, and nulls (no value) distinct from empty strings ("")."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from airmart.functions.instants import ISO_FORMAT

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # Defaults to the NUL character, which the reader would then drop from quoted strings.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": ISO_FORMAT,
    "timeZone": "UTC",
}


def write_csv(rows: DataFrame, folder: str, name: str) -> None:
    """Overwrite the export `<folder>/<name>.csv/`. Sort order is preserved across part files read in name order."""
    rows.write.mode("overwrite").options(**_CSV_OPTIONS).csv(f"{folder}/{name}.csv")


def read_csv(
    spark: SparkSession, folder: str, name: str, schema: StructType | str
) -> DataFrame:
    """Read an export written by `write_csv` using the given schema."""
    # The reader parses both missing fields and nullValue as null, so use a sentinel that never occurs in the data.
    return (
        spark.read.options(**_CSV_OPTIONS)
        .options(
            multiLine=True,
            mode="FAILFAST",
            enforceSchema=False,
            nullValue=uuid.uuid4().hex,
        )
        .schema(schema)
        .csv(f"{folder}/{name}.csv")
    )
