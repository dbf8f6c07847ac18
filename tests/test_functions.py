import math
import sys
import unicodedata

import pytest
from pyspark.sql import functions as F

from airmart.functions import instants, json_text, numbers, text
from tests.support import INF, at, column, settings


def apply(spark, function, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return column(df.select(function(F.col("value")).alias("result")), "result")


def test_whitespace_constants_match_unicode():
    characters = [chr(code_point) for code_point in range(sys.maxunicode + 1)]
    assert set(text.SPACE_SEPARATORS) == {
        char for char in characters if unicodedata.category(char) == "Zs"
    }
    assert set(text.WHITESPACE) == {char for char in characters if char.isspace()}


def test_trimming_keeps_tabs_and_stripping_does_not(spark):
    values = ["  a b ", "\u00a0 a\u3000", " \ta\n ", "", None]
    assert apply(spark, text.trim_spaces, values) == ["a b", "a", "\ta\n", "", None]
    assert apply(spark, text.strip_white_space, values) == ["a b", "a", "a", "", None]


@pytest.mark.parametrize("zone", ["UTC", "America/St_Johns"])
def test_parses_iso_8601_timestamp_formats(spark, zone):
    cases = {
        "2026-01-01T00:00:00+00:00": at(0),
        "2026-01-01T00:00:00.000001+00:00": at(0.000001),
        "2026-01-01T00:00:00.25+00:00": at(0.25),
        "2026-01-01T00:00:00Z": at(0),
        "2026-01-01T00:00:00.000002Z": at(0.000002),
        "2026-01-01T05:45:00+05:45": at(0),
        "2025-12-31T20:30:00.000003-03:30": at(0.000003),
        "2025-12-31T23:30:00-00:30": at(0),
        "2026-01-01T18:00:00+18:00": at(0),
        "2026-01-01T00:00:00.00005": at(0.00005),
        "2026-01-01T00:00:00": at(0),
        "2026-01-01 00:01": at(60),
        "2026-01-01T05:30+05:30": at(0),
        "2025-12-31T19:00:00-0500": at(0),
        "2026-01-01": at(0),
        # This wall-clock time falls in a daylight saving gap in America/St_Johns.
        "2026-03-08T02:30:00+00:00": at(66 * 86400 + 9000),
    }
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        assert apply(spark, instants.instant, cases) == list(cases.values())


def test_invalid_timestamps_return_null_or_raise(spark):
    invalid_values = [
        "2026",
        "10:30",
        "now",
        "",
        "2026-02-30T00:00:00+00:00",
        "2026-01-01T00:00:00 Europe/Paris",
        None,
    ]
    invalid_values += [
        f"2026-01-01T00:00:00{offset}"
        for offset in ("+25:00", "+01:60", "+0x:00", "001:00")
    ]
    assert apply(spark, instants.try_instant, invalid_values) == [None] * len(
        invalid_values
    )
    with pytest.raises(Exception, match="Not an ISO-8601 instant: 2026"):
        apply(spark, instants.instant, ["2026"])


def test_period_number_rounds_down_before_unix_epoch(spark):
    def to_epoch_hour(value):
        return instants.period_number(instants.instant(value), instants.HOUR_S)

    assert apply(
        spark, to_epoch_hour, ["1969-12-31T23:59:59.999999Z", "1970-01-01T00:00:00Z"]
    ) == [-1, 0]


def test_rounds_to_two_decimals(spark):
    values = [0.125, -0.125, 388.89 * 3.6, 1e300, INF, None]
    assert apply(spark, numbers.two_decimals, values, "double") == [
        0.13,
        -0.13,
        1400.0,
        1e300,
        INF,
        None,
    ]


def test_try_parse_object_accepts_only_a_single_json_object(spark):
    # These inputs are intentionally invalid.
    invalid_texts = [
        '{"a": 1} x',
        '{"a": 1}{"a": 2}',
        '{"a": 1},{"a": 2}',
        '[{"a": 1}]',
        "null",
        "",
        '{"a":',
    ]
    texts = ['{"a": 1}', " {} ", *invalid_texts]
    parsed = apply(
        spark, lambda value: json_text.try_parse_object(value, "struct<a int>"), texts
    )
    assert parsed == [{"a": 1}, {"a": None}] + [None] * len(invalid_texts)
