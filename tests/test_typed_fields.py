"""Tests for inferring typed columns from additive fields. The log lines are synthetic."""

import json
from collections import Counter

import pytest

from airmart.operators import typed_fields
from airmart.queries.warehouse import type_additive_fields
from airmart.schema import EVENT_FIELDS
from tests.support import (
    event,
    run_reference_sql,
    make_log_lines,
    collect_tuples,
    write_tables,
)


def build_field_profile(spark, data_dir, *fragments: str) -> dict[str, tuple]:
    """Profile JSON field fragments, adding the first to a clean event and each of the rest to a rejected event."""
    lines = [
        f"{json.dumps(event())[:-1]}, {fragments[0]}}}",
        *(f" {{{fields}}} " for fields in fragments[1:]),
    ]
    rows = collect_tuples(
        type_additive_fields(
            spark,
            write_tables(data_dir, raw_log_lines=make_log_lines("a.jsonl", lines)),
        ),
        "*",
    )
    return {path: tuple(stats) for path, *stats in rows}


def test_types_are_inferred_from_all_lines_and_conflicts_preserve_raw_text(
    spark, tmp_path
):
    assert build_field_profile(
        spark,
        tmp_path,
        '"n": 1, "x": 0, "mixed": 1.50, "receiver": {"id": "a", "gains": [[1, null], [2]]}, "none": null, "ok": true',
        '"n": -3, "x": -0.0, "mixed": 1.5, "receiver": {"ID": 9223372036854775808}, "empty": {}, "list": []',
        '"N": "b", "mixed": "1.5", "ICAO24": 7, "a.b`": [{"c": false}, null], "batch": "\\u00e9"',
        '"mixed": { "k" : 1 }, "n": "first", "n": 1',
    ) == {
        "n": ("bigint", 3, 2, 2, -3, 1),
        "N": ("string", 1, 1, 1, None, None),
        "x": ("double", 2, 1, 1, 0, 0),
        "mixed": ("string", 4, 3, 3, None, None),
        "receiver.id": ("string", 1, 0, 1, None, None),
        "receiver.ID": ("double", 1, 1, 1, 2**63, 2**63),
        "receiver.gains[][]": ("bigint", 2, 0, 2, 1, 2),
        "none": ("string", 0, 0, 0, None, None),
        "ok": ("boolean", 1, 0, 1, None, None),
        "empty": ("string", 1, 1, 1, None, None),
        "list[]": ("string", 0, 0, 0, None, None),
        "ICAO24": ("bigint", 1, 1, 1, 7, 7),
        "a.b`[].c": ("boolean", 1, 1, 1, None, None),
        "batch": ("string", 1, 1, 1, None, None),
    }


def test_too_many_field_paths_are_rejected(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(typed_fields, "MAX_PATHS", 2)
    with pytest.raises(ValueError, match="more than 2 paths"):
        build_field_profile(spark, tmp_path, '"a": 1, "b": 1, "c": 1')


def test_profile_is_empty_without_additive_fields(spark, tmp_path):
    assert build_field_profile(spark, tmp_path, '"source": "live"') == {}


def test_profile_counts_every_additive_value_in_stored_lines(spark, small_tables):
    def flatten(path, value):
        if isinstance(value, dict):
            return [
                leaf
                for name, member in value.items()
                for leaf in flatten(f"{path}.{name}", member)
            ]
        if isinstance(value, list):
            return [leaf for element in value for leaf in flatten(f"{path}[]", element)]
        return [] if value is None else [(path, value)]

    events = (
        json.loads(row["line_text"])
        for row in run_reference_sql("part_finished_lines", small_tables)
    )
    values = [
        leaf
        for fields in events
        for name in fields.keys() - EVENT_FIELDS
        for leaf in flatten(name, fields[name])
    ]
    counts, distinct_counts = (
        Counter(path for path, _ in leaves) for leaves in (values, set(values))
    )
    profile = type_additive_fields(spark, small_tables).filter("bronze_values > 0")
    expected = sorted(
        ((path, counts[path], distinct_counts[path]) for path in counts), key=str
    )
    assert (
        collect_tuples(profile, "field_path", "bronze_values", "distinct_values")
        == expected
    )
