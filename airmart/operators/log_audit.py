"""Schema audits of archived log lines. Unlike a build, they report invalid lines instead of failing on them.

Most lines in a file share a schema: the same field names and JSON types. Lines are therefore aggregated by file and
schema first, and only the few distinct schemas are checked field by field.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from airmart.functions.instants import try_instant
from airmart.functions.json_text import (
    STRING_MARKER,
    json_type,
    map_from_entries_keep_last,
    parse_marked_fields,
    strip_string_marker,
)
from airmart.functions.numbers import zero_if_null
from airmart.functions.text import has_content
from airmart.schema import EVENT_FIELDS

_JSON_TYPES = {"string": "string", "double": "number", "boolean": "boolean"}
_EVENT_TIME_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?\z"


def compatibility_check(archive: DataFrame) -> DataFrame:
    """Classify each file as 'breaking', 'additive' or 'compatible' against the event schema, with line counts by cause."""
    time_fields = F.map_filter(
        "fields", lambda name, _: name == f"{STRING_MARKER}observed_at"
    )
    event_time = strip_string_marker(
        F.try_element_at(F.map_values(time_fields), F.lit(-1))
    )
    has_invalid_time = (
        ~(col("time").rlike(_EVENT_TIME_PATTERN) & try_instant(col("time")).isNotNull())
        & col("time").isNotNull()
    )
    lines = _parse_lines(archive).withColumn("time", event_time)
    schemas = _group_by_schema(
        lines,
        has_content("line_text").alias("filled"),
        has_invalid_time.alias("bad_time"),
    )

    json_types = [_JSON_TYPES[data_type] for data_type in EVENT_FIELDS.values()]
    expected_types = F.map_from_arrays(F.lit(list(EVENT_FIELDS)), F.lit(json_types))
    type_mismatches = F.map_filter(
        "types",
        lambda name, dtype: (dtype != "null")
        & (dtype != F.try_element_at(expected_types, name)),
    )
    is_malformed = col("filled") & col("types").isNull()
    is_incompatible = col("bad_time") | (F.size(type_mismatches) > 0)
    has_extra_fields = F.exists(
        F.map_keys("types"), lambda name: ~name.isin(*EVENT_FIELDS)
    )
    verdict = (
        F.when(col("first_bad_line").isNotNull(), "breaking")
        .when(col("additive_lines") > 0, "additive")
        .otherwise("compatible")
    )
    return (
        schemas.groupBy("file_name")
        .agg(
            _count_lines_where(col("filled")).alias("line_count"),
            _count_lines_where(is_malformed).alias("malformed_lines"),
            _count_lines_where(is_incompatible).alias("incompatible_lines"),
            _count_lines_where(has_extra_fields).alias("additive_lines"),
            F.min(F.when(is_malformed | is_incompatible, col("first_line"))).alias(
                "first_bad_line"
            ),
        )
        .withColumn("verdict", verdict)
    )


def schema_drift(archive: DataFrame) -> DataFrame:
    """List each top-level field and JSON type found in JSON object lines, with when it was first and last seen."""
    return (
        _group_by_schema(_parse_lines(archive))
        # With a plain explode, Spark would infer a filter and push it down, parsing every line twice.
        .select("*", F.explode_outer("types").alias("field_name", "json_type"))
        .filter(col("field_name").isNotNull())
        .groupBy("field_name", "json_type")
        .agg(
            F.sum("lines").alias("line_count"),
            F.count_distinct("file_name").alias("file_count"),
            F.min("first_landed_at").alias("first_landed_at"),
            F.max("last_landed_at").alias("last_landed_at"),
        )
        .withColumn("contracted", col("field_name").isin(*EVENT_FIELDS))
    )


def _parse_lines(archive: DataFrame) -> DataFrame:
    """Parse each line into `fields`. The explode ensures parsing runs once, however many expressions use the result."""
    return archive.withColumn(
        "fields", F.explode(F.array(parse_marked_fields(col("line_text"))))
    )


def _group_by_schema(lines: DataFrame, *extra_keys: Column) -> DataFrame:
    """Aggregate lines by file, schema and `extra_keys`. `types` maps field names to JSON types (null for non-objects)."""

    def type_tag(value: Column) -> Column:
        """Return the value's first character as a JSON type tag, normalised to "0" for all numbers."""
        first_char = F.substring(value, 1, 1)
        return F.when(first_char.between("-", "9"), "0").otherwise(first_char)

    def to_map_entry(name: Column, tag: Column) -> Column:
        return F.struct(strip_string_marker(name).alias("key"), json_type(tag))

    schema_columns = F.map_keys("fields").alias("names"), F.transform(
        F.map_values("fields"), type_tag
    ).alias("initials")
    return (
        lines.select("*", *schema_columns)
        .groupBy("file_name", "names", "initials", *extra_keys)
        .agg(
            F.count("*").alias("lines"),
            F.min("line_no").alias("first_line"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .withColumn(
            "types",
            map_from_entries_keep_last(F.zip_with("names", "initials", to_map_entry)),
        )
    )


def _count_lines_where(condition: Column) -> Column:
    return zero_if_null(F.sum(F.when(condition, col("lines"))))
