"""Strict JSON object parsing on top of Spark's permissive parser."""

import uuid
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from airmart.functions.conditions import any_of
from airmart.schema import to_ddl

# Prefix that `parse_marked_fields` adds to every key and string value.
STRING_MARKER = " "

_PARSER_OPTIONS = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "broken"}
# The key is random so that no input can close or reopen the wrapper object added by `_parse`.
_SENTINEL = f"end{uuid.uuid4().hex[:16]}"
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
# Matches Spark's normalized form of numbers such as 1.50, 4e14, -0 and 1e999 when parsed into a string field.
_NORMALIZED_NUMBER_PATTERN = r'^(?:-?\d++\.\d++(?:E-?\d++)?|0|"-?Infinity")\z'


def parse_object(text: Column, data_type: str) -> Column:
    """Parse JSON as a struct or map. Fail the job unless the input is exactly one object matching the type."""
    error_message = F.concat_ws(": ", F.lit("Malformed or incompatible JSON"), text)
    return _parse(text, data_type, F.raise_error(error_message))


def try_parse_object(text: Column, data_type: str) -> Column:
    """Like `parse_object`, but return null for invalid input."""
    return _parse(text, data_type, None)


def parse_record(text: Column, field_types: Mapping[str, str]) -> Column:
    """Like `parse_object`, but for a mapping of field names to primitive types, with strict number handling.

    Numbers in string fields keep their original formatting, and +INF, -INF and +Infinity are rejected as doubles.
    """
    string_fields, double_fields = (
        [name for name in field_types if field_types[name] == dtype]
        for dtype in ("string", "double")
    )
    if double_fields:
        invalidated = F.regexp_replace(
            text,
            rf'({_build_field_pattern(double_fields)})("?)([+-]INF|\+Infinity)\2',
            '$1"$3 "',
        )
        text = F.when(
            text.contains("INF") | text.contains("+I"), invalidated
        ).otherwise(text)
    data_type = f"struct<{to_ddl(field_types)}>"

    def preserve_number_format(record: Column) -> Column:
        # Quoting numbers costs more than parsing, so only do it for the rare lines that may need it.
        reparse_conditions = [
            (record[name] < ":") & record[name].rlike(_NORMALIZED_NUMBER_PATTERN)
            for name in string_fields
        ]
        quoted = F.regexp_replace(
            text,
            rf"({_build_field_pattern(string_fields)})({_NUMBER_PATTERN})(?=\s*[,}}])",
            '$1"$2"',
        )
        return F.when(
            any_of([F.lit(False), *reparse_conditions]), parse_object(quoted, data_type)
        ).otherwise(record)

    return _let(parse_object(text, data_type), preserve_number_format)


def to_json_object(columns: Iterable[str]) -> Column:
    """Serialize the columns as a JSON object, including null fields.

    NaN and infinities are written as quoted strings to keep the JSON valid. They are parsed back as numbers.
    """
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def map_from_entries_keep_last(entries: Column) -> Column:
    """Build a map from an object's entries, keeping the last value for each duplicate `key`."""

    def deduplicate_keys(all_entries: Column) -> Column:
        def is_last_occurrence(entry: Column, index: Column) -> Column:
            return ~F.array_contains(
                F.slice(all_entries["key"], index + 2, F.size(all_entries)),
                entry["key"],
            )

        return F.when(
            F.size(all_entries) > 1, F.filter(all_entries, is_last_occurrence)
        ).otherwise(all_entries)

    return F.map_from_entries(_let(entries, deduplicate_keys))


def parse_marked_fields(text: Column) -> Column:
    """Parse the top-level fields of a JSON object into a string map, keeping duplicate keys.

    Return null for invalid input, including unquoted NaN or Infinity.
    Parsed as strings, "1" and 1 would be indistinguishable, so every key and string value is first prefixed with
    `STRING_MARKER`. Once escaped backslashes and quotes are rewritten as Unicode escapes, every remaining quote is
    a string delimiter, and the marker is harmless after a closing quote.
    """
    unicode_escaped = F.replace(
        F.replace(text, F.lit("\\\\"), F.lit("\\u005c")), F.lit('\\"'), F.lit("\\u0022")
    )
    normalized = F.when(text.contains('\\"'), unicode_escaped).otherwise(text)
    marked = F.replace(normalized, F.lit('"'), F.lit('"' + STRING_MARKER))
    return _parse(marked, "map<string,string>", None, allowNonNumericNumbers="false")


def strip_string_marker(text: Column) -> Column:
    """Remove the marker from a key or string value returned by `parse_marked_fields`."""
    return F.substr(text, F.lit(len(STRING_MARKER) + 1))


def json_type(first_char: Column) -> Column:
    """Infer the JSON type of a `parse_marked_fields` value from its first character."""
    return (
        F.when(first_char.isNull(), "null")
        .when(first_char == STRING_MARKER, "string")
        .when(first_char.isin("t", "f"), "boolean")
        .when(first_char == "[", "array")
        .when(first_char == "{", "object")
        .otherwise("number")
    )


def _build_field_pattern(names: Iterable[str]) -> str:
    """Build a regex matching any of the field names followed by a colon. Any character may be Unicode-escaped."""
    name_patterns = (
        "".join(rf"(?:{char}|\\u(?i:{ord(char):04x}))" for char in name)
        for name in names
    )
    return rf'"(?:{"|".join(name_patterns)})"\s*+:\s*+'


def _parse(
    text: Column, data_type: str, fallback: Column | None, **options: str
) -> Column:
    # from_json ignores everything after the first value. Wrapping the input in a single-element array followed by the
    # sentinel turns concatenated objects and trailing characters into errors instead of silent data loss.
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL}":{{"items":['), text, F.lit(f'],"{_SENTINEL}":null}}}}')
    )

    def extract_single_item(parsed: Column) -> Column:
        keys = F.map_keys(parsed[_SENTINEL])
        items = F.get(F.map_values(parsed[_SENTINEL]), 0)
        is_valid = (
            parsed["broken"].isNull()
            & (F.get(keys, 1) == _SENTINEL)
            & (F.size(items) == 1)
        )
        return F.coalesce(F.when(is_valid, items[0]), F.lit(fallback))

    wrapper_schema = f"{_SENTINEL} map<string,array<{data_type}>>, broken string"
    return _let(
        F.from_json(wrapped, wrapper_schema, _PARSER_OPTIONS | options),
        extract_single_item,
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once regardless of how often `body` references it."""
    return F.get(F.transform(F.array(value), body), 0)
