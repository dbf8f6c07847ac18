"""Helpers for building small test inputs and comparing results. All telemetry built here is synthetic."""

import json
import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from airmart.operators import curation
from airmart.queries.plain_sql import load_plain_sql
from airmart.schema import EVENT_FIELDS

START = datetime(2026, 1, 1, tzinfo=UTC)
NAN, INF = math.nan, math.inf

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_TYPES = {"string": pa.string(), "double": pa.float64(), "boolean": pa.bool_()}
SCHEMAS = {
    "state_events": pa.schema(
        {
            **{name: _TYPES[dtype] for name, dtype in EVENT_FIELDS.items()},
            "squawk": pa.string(),
            "landed_at": _TIMESTAMP_TYPE,
        }
    ),
    "raw_log_lines": pa.schema(
        {
            "file_name": pa.string(),
            "line_no": pa.int64(),
            "landed_at": _TIMESTAMP_TYPE,
            "line_text": pa.string(),
        }
    ),
    "topic_messages": pa.schema(
        {
            "partition_id": pa.int64(),
            "message_offset": pa.int64(),
            "sent_at": _TIMESTAMP_TYPE,
            "message_key": pa.binary(),
            "message_value": pa.binary(),
        }
    ),
    "consumer_commits": pa.schema(
        {
            "group_id": pa.string(),
            "partition_id": pa.int64(),
            "committed_offset": pa.int64(),
            "committed_at": _TIMESTAMP_TYPE,
        }
    ),
    "api_snapshots": pa.schema(
        {
            "snapshot_id": pa.int64(),
            "fetched_at": _TIMESTAMP_TYPE,
            "payload": pa.string(),
        }
    ),
}


def at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after `START`."""
    return START + timedelta(seconds=seconds)


def event(seconds: float = 0, **changes) -> dict:
    """Build a valid event in the medium altitude band at 360 km/h; `changes` overrides or adds fields."""
    return {
        "observed_at": at(seconds).isoformat(),
        "icao24": "aa0001",
        "callsign": "TST1",
        "origin_country": "X",
        "longitude": 10.0,
        "latitude": 20.0,
        "baro_altitude": 5000.0,
        "velocity": 100.0,
        "true_track": 90.0,
        "vertical_rate": 0.0,
        "on_ground": False,
        "source": "sample",
    } | changes


def make_message(
    offset: int,
    value: dict | str,
    partition: int = 0,
    sent: float = 0,
    key: bytes | None = None,
) -> dict:
    """Build a topic message containing a JSON-encoded event or raw text."""
    text = value if isinstance(value, str) else json.dumps(value)
    return {
        "partition_id": partition,
        "message_offset": offset,
        "sent_at": at(sent),
        "message_key": key,
        "message_value": text.encode(),
    }


def make_log_lines(
    file_name: str, lines: Iterable[dict | str], landed: float = 0
) -> list[dict]:
    """Build the `raw_log_lines` rows for one raw log file."""
    texts = (line if isinstance(line, str) else json.dumps(line) for line in lines)
    return [
        {
            "file_name": file_name,
            "line_no": line_no,
            "landed_at": at(landed),
            "line_text": text,
        }
        for line_no, text in enumerate(texts, 1)
    ]


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with an input table's schema. `landed_at` defaults to `START`."""
    return pa.Table.from_pylist(
        [{"landed_at": START} | row for row in rows], SCHEMAS[table_name]
    )


def frame(
    spark: SparkSession, rows: Iterable[dict], table_name: str = "state_events"
) -> DataFrame:
    """Build a DataFrame with an input table's schema."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def make_clean_positions(spark: SparkSession, events: Iterable[dict]) -> DataFrame:
    """Build a DataFrame of clean positions from raw events."""
    return curation.clean_events(frame(spark, events))


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet and return the directory path. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_log_file(log_dir: Path, file_name: str, lines: Iterable[dict | str]) -> None:
    """Write a plain-text raw log file, simulating an external producer."""
    log_dir.mkdir(parents=True, exist_ok=True)
    (log_dir / file_name).write_text(
        "".join(f"{row['line_text']}\n" for row in make_log_lines(file_name, lines)),
        encoding="utf-8",
    )


def get_file_mtimes(directory: Path | str) -> dict[Path, int]:
    """Return the modification time of every file under a directory, for checking that nothing was rewritten."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration."""
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


class Interrupted(Exception):
    """A failure injected by a test."""


@contextmanager
def interrupted(owner: object, method: str, after_calls: int = 1) -> Iterator[None]:
    """Patch a method to raise once it has completed `after_calls` calls, and assert that the block fails."""
    original = getattr(owner, method)
    call_counter = count(1)

    def inject_failure(*args, **kwargs):
        original(*args, **kwargs)
        if next(call_counter) == after_calls:
            raise Interrupted("Interrupted on purpose")

    with patch.object(owner, method, inject_failure), pytest.raises(
        Exception, match="Interrupted on purpose"
    ):
        yield


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def run_reference_sql(query_name: str, data_dir: str) -> list[dict]:
    """Run one of the library's plain SQL queries in DuckDB and return its rows."""
    return collect_records(
        connect_duckdb(data_dir).sql(load_plain_sql(query_name)).to_arrow_table()
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def collect_records(data: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dictionaries, with timestamp columns cast to UTC."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    types = {
        field.name: _TIMESTAMP_TYPE if pa.types.is_timestamp(field.type) else field.type
        for field in table.schema
    }
    return table.cast(pa.schema(types)).to_pylist()


def column(df: DataFrame, column_name: str) -> list:
    """Collect the values of one column in row order."""
    return [row[column_name] for row in collect_records(df)]


def collect_tuples(df: DataFrame, *column_names: str) -> list[tuple]:
    """Collect the selected columns as tuples, sorted by their string representation."""
    return sorted(
        (tuple(row.values()) for row in collect_records(df.select(*column_names))),
        key=str,
    )


def assert_same_rows(
    actual: DataFrame | pa.Table | list[dict],
    expected: DataFrame | pa.Table | list[dict],
) -> None:
    """Assert that two results are equal as multisets of rows. NaN equals NaN, and floats use a small tolerance."""
    results = [
        data if isinstance(data, list) else collect_records(data)
        for data in (actual, expected)
    ]
    actual_rows, expected_rows = (sorted(rows, key=_sort_key) for rows in results)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} != {list(expected_row)}"
        assert all(
            map(_values_match, actual_row.values(), expected_row.values())
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows != {len(expected_rows)} rows"


def great_circle_km(lon_a: float, lat_a: float, lon_b: float, lat_b: float) -> float:
    """Compute the great-circle distance in km from the chord length, independently of the library's formula."""

    def to_unit_vector(longitude: float, latitude: float) -> tuple[float, float, float]:
        lon = math.radians(longitude)
        lat = math.radians(latitude)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * 6371
        * math.asin(
            min(
                1,
                math.dist(to_unit_vector(lon_a, lat_a), to_unit_vector(lon_b, lat_b))
                / 2,
            )
        )
    )


def _sort_key(row: dict) -> tuple:
    exact_keys = [
        "" if isinstance(value, float) else str(value) + type(value).__name__
        for value in row.values()
    ]
    float_keys = [
        (True, 0) if math.isnan(value) else (False, value)
        for value in row.values()
        if isinstance(value, float)
    ]
    return exact_keys, float_keys


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return type(got) is type(wanted) and got == wanted
