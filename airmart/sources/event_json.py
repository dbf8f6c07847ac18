"""JSON serialization and parsing of events, used for both log lines and message values."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from airmart.functions.json_text import (
    map_from_entries_keep_last,
    parse_record,
    to_json_object,
)
from airmart.schema import ADDITIVE_FIELDS, EVENT_FIELDS


def encode_lines(events: DataFrame) -> DataFrame:
    """Serialize each event to a JSON `line_text` containing exactly the event fields."""
    return events.select(to_json_object(EVENT_FIELDS).alias("line_text"))


def decode_events(
    lines: DataFrame,
    keep: Sequence[str] = (),
    fields: Sequence[str] = tuple(EVENT_FIELDS),
) -> DataFrame:
    """Parse each `line_text` into the event `fields`, followed by the columns in `keep`.

    Fields are matched by exact name and missing ones are null. The job fails unless each line is a single JSON object
    with compatible types. Numbers in string fields are kept verbatim. NaN, Infinity and -Infinity parse as numbers,
    quoted or not. Parsing is wrapped in a generator to block predicate pushdown, which would repeat it per field.
    """
    return lines.select(F.inline(F.array(_parse_event(*fields))), *keep)


def decode_with_additive_fields(
    lines: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse events like `decode_events`, collecting all other top-level fields in the `additive_fields` map.

    Strings are stored decoded and other values as JSON text. Using a map avoids a schema inference pass, keeps field
    names case-sensitive, and lets a running stream accept new fields.
    """
    events = decode_events(lines, keep if "line_text" in keep else ["line_text", *keep])
    return events.select(*EVENT_FIELDS, _parse_additive_fields(), *keep)


@cache
def _parse_event(*fields: str) -> Column:
    return parse_record(col("line_text"), {name: EVENT_FIELDS[name] for name in fields})


@cache
def _parse_additive_fields() -> Column:
    line = col("line_text")
    extra_fields = F.map_filter(
        F.from_json(line, "map<string,string>"),
        lambda name, _: ~name.isin(*EVENT_FIELDS),
    )
    # Skip the second parse if the non-null event fields account for every comma, as there can be no extra fields.
    non_null_count = sum(col(name).isNotNull().cast("int") for name in EVENT_FIELDS)
    comma_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(",")))
    additive_fields = F.when(
        comma_count >= non_null_count,
        map_from_entries_keep_last(F.map_entries(extra_fields)),
    ).otherwise(F.create_map())
    return additive_fields.alias(ADDITIVE_FIELDS)
