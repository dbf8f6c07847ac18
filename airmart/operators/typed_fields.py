"""Schema inference and typed columns for additive fields whose names and types are not known in advance.

The first pass collects the JSON types at each path, and the second parses the lines. Both read the JSON in Python,
because Spark's schema inference merges names that differ only in case and reformats values read into string columns.
"""

import json
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    NumericType,
    StringType,
    StructType,
)
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_type

from airmart.functions.numbers import zero_if_null
from airmart.operators.frames import empty_dataframe, union_by_name
from airmart.schema import ADDITIVE_FIELDS, EVENT_FIELDS
from airmart.session import pickle_module_by_value

pickle_module_by_value(__name__)

MAX_PATHS = 10_000
# Metadata key that stores the original JSON name of a typed column or nested field.
JSON_NAME = "json_name"
PROFILE_FIELDS = {
    "field_path": "string",
    "data_type": "string",
    "bronze_values": "bigint",
    "rejected_values": "bigint",
    "distinct_values": "bigint",
    "min_number": "double",
    "max_number": "double",
}

# Field names from the event root to a value; None represents any array element.
Path = tuple[str | None, ...]

_PIPELINE_COLUMNS = ("batch", "rejection_reason")
_JSON_TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}
_SEPARATORS = re.compile(r"[\s,:]*")


def with_typed_fields(events: DataFrame) -> DataFrame:
    """Add a typed column for every additive field found in `events`. Requires `line_text` and `additive_fields`.

    Objects become structs of all observed fields, and JSON arrays become arrays. Numbers are `bigint` if all are
    64-bit integer literals, otherwise `double`. Conflicting or unknown types fall back to a string column that keeps
    non-string values as raw JSON. Names that would collide in Spark are suffixed with underscores. More than
    `MAX_PATHS` paths (e.g. from IDs used as keys) would not make a usable table schema, so this raises `ValueError`.
    """
    json_col = F.when(F.size(ADDITIVE_FIELDS) > 0, col("line_text"))
    field_types = events.select(json_col).mapInArrow(
        _infer_field_types, "path string, kind string"
    )
    rows = field_types.groupBy("path").agg(F.collect_set("kind")).take(MAX_PATHS + 1)
    if len(rows) > MAX_PATHS:
        raise ValueError(f"The additive fields have more than {MAX_PATHS} paths")
    if not rows:
        return events
    path_types = {
        tuple(json.loads(path)): set(types) - {"null"} for path, types in rows
    }
    children = defaultdict(list)
    for *parent, name in path_types:
        if name is not None:
            children[tuple(parent)].append(name)

    def build_struct_type(path: Path, used_names: Iterable[str] = ()) -> StructType:
        struct = StructType()
        used_names = {"", *map(str.lower, used_names)}
        for json_name in sorted(children[path]):
            name = _replace_lone_surrogates(json_name)
            while name.lower() in used_names:
                name += "_"
            used_names.add(name.lower())
            struct.add(
                name, resolve_type((*path, json_name)), metadata={JSON_NAME: json_name}
            )
        return struct

    def resolve_type(path: Path) -> DataType:
        match sorted(path_types.get(path, ())):
            case ["object"] if children[path]:
                return build_struct_type(path)
            case ["array"]:
                return ArrayType(resolve_type((*path, None)))
            case ["boolean"]:
                return BooleanType()
            case ["bigint"]:
                return LongType()
            case ["double"] | ["bigint", "double"]:
                return DoubleType()
        return StringType()

    schema = build_struct_type((), used_names=[*events.columns, *_PIPELINE_COLUMNS])
    arrow_type = to_arrow_type(schema)

    def parse_lines(lines: pa.Array) -> pa.Array:
        return pa.array(
            (
                line and _parse_json_value(line.strip(), schema)
                for line in lines.to_pylist()
            ),
            arrow_type,
        )

    # Field metadata is lost in the Arrow conversion, so reapply the schema to restore the original JSON names.
    typed_events = events.select(
        "*",
        F.inline(
            F.array(F.arrow_udf(parse_lines, from_arrow_type(arrow_type))(json_col))
        ),
    )
    return typed_events.to(StructType([*events.schema, *schema]))


def profile_typed_fields(bronze: DataFrame, rejected: DataFrame) -> DataFrame:
    """Profile each typed leaf field: path, type, value counts in both tables, and cardinality and range in bronze."""
    leaves = list(_iter_leaf_fields(bronze.schema, None, F.array(F.struct("*"))))
    if not leaves:
        return empty_dataframe(bronze.sparkSession, PROFILE_FIELDS)

    def to_leaf_structs(leaf_index: int, data_type: DataType, values: Column) -> Column:
        def to_struct(value: Column) -> Column:
            # Adding zero normalizes -0.0 to 0.0.
            normalized = value + 0 if isinstance(data_type, NumericType) else value
            number = normalized if isinstance(data_type, NumericType) else F.lit(None)
            return F.struct(F.lit(leaf_index), normalized, number).cast(
                "struct<leaf int, text string, number double>"
            )

        return F.transform(F.array_compact(values), to_struct)

    values = F.inline(
        F.concat(
            *(
                to_leaf_structs(leaf_index, *leaf[1:])
                for leaf_index, leaf in enumerate(leaves)
            )
        )
    )
    all_values = union_by_name(
        [bronze.select(values), rejected.select(values).select("leaf")]
    )
    stats = all_values.groupBy("leaf").agg(
        F.count("text"),
        F.count_if(col("text").isNull()),
        F.count_distinct("text"),
        F.min("number"),
        F.max("number"),
    )
    path_col, type_col, *count_cols, min_col, max_col = PROFILE_FIELDS
    paths, types = zip(
        *((path, data_type.simpleString()) for path, data_type, _ in leaves),
        strict=True,
    )
    leaf_metadata = bronze.sparkSession.createDataFrame(
        pa.table({"leaf": range(len(leaves)), path_col: paths, type_col: types})
    )
    return leaf_metadata.join(
        stats.toDF("leaf", *count_cols, min_col, max_col), "leaf", "left"
    ).select(
        path_col,
        type_col,
        *(zero_if_null(name).alias(name) for name in count_cols),
        min_col,
        max_col,
    )


def _iter_leaf_fields(
    data_type: DataType, path: str | None, values: Column
) -> Iterator[tuple[str, DataType, Column]]:
    """Yield the path and type of each typed leaf field, with an array column of all its values per row."""
    if isinstance(data_type, StructType):
        for field in (field for field in data_type if JSON_NAME in field.metadata):
            name = field.metadata[JSON_NAME]
            yield from _iter_leaf_fields(
                field.dataType,
                name if path is None else f"{path}.{name}",
                values.getField(field.name),
            )
    elif isinstance(data_type, ArrayType):
        yield from _iter_leaf_fields(
            data_type.elementType, f"{path}[]", F.flatten(F.array_compact(values))
        )
    else:
        yield path, data_type, values


def _infer_field_types(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        field_types = set()
        for line in batch[0].drop_null().to_pylist():
            pending = [
                ((name,), text)
                for name, text in _split_json_object(line.strip()).items()
                if name not in EVENT_FIELDS
            ]
            for path, text in pending:
                field_types.add((path, json_type := _infer_json_type(text)))
                if json_type == "object":
                    pending += [
                        ((*path, name), member)
                        for name, member in _split_json_object(text).items()
                    ]
                elif json_type == "array":
                    pending += [
                        ((*path, None), element)
                        for element in _split_json_elements(text)
                    ]
        paths = [json.dumps(path) for path, _ in field_types]
        json_types = [json_type for _, json_type in field_types]
        yield pa.record_batch(
            {
                "path": pa.array(paths, pa.string()),
                "kind": pa.array(json_types, pa.string()),
            }
        )


def _infer_json_type(text: str) -> str:
    is_integer = (
        text.removeprefix("-").isdigit()
        and len(text) <= 20
        and -(2**63) <= int(text) < 2**63
    )
    return _JSON_TYPE_BY_FIRST_CHAR.get(text[0], "bigint" if is_integer else "double")


def _parse_json_value(text: str, data_type: DataType) -> object:
    if text == "null":
        return None
    match data_type:
        case StructType():
            members = _split_json_object(text)
            return {
                f.name: _parse_json_value(
                    members.get(f.metadata[JSON_NAME], "null"), f.dataType
                )
                for f in data_type
            }
        case ArrayType():
            return [
                _parse_json_value(element, data_type.elementType)
                for element in _split_json_elements(text)
            ]
        case StringType():
            return (
                _replace_lone_surrogates(json.loads(text))
                if text.startswith('"')
                else text
            )
        case DoubleType():
            return float(text)
    return json.loads(text)


def _split_json_object(text: str) -> dict[str, str]:
    """Map each key of a valid JSON object to its raw value text. Duplicate keys keep the last value."""
    parts = _split_json_elements(text)
    return dict(zip(map(json.loads, parts[::2]), parts[1::2], strict=True))


def _split_json_elements(text: str) -> list[str]:
    """Return the raw text of each element of a valid JSON array, or of each key and value of an object."""
    decoder = json.JSONDecoder(parse_int=float)
    parts = []
    end = 1
    while (start := _SEPARATORS.match(text, end).end()) < len(text) - 1:
        end = decoder.raw_decode(text, start)[1]
        parts.append(text[start:end])
    return parts


def _replace_lone_surrogates(text: str) -> str:
    """Replace unpaired surrogates, which JSON can represent but UTF-8 cannot encode."""
    return text.encode(errors="replace").decode()
