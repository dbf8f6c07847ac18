"""Tests for data formats and table storage. All malformed input is synthetic."""

import json
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from airmart.operators import additive_fields
from airmart.plans import ingest
from airmart.schema import ADDITIVE_FIELDS, EVENT_FIELDS
from airmart.sources.csv_files import read_csv, write_csv
from airmart.sources.event_json import decode_events, decode_with_additive_fields
from airmart.sources.raw_log import RawLog
from airmart.sources.snapshots import parse_snapshot_events
from airmart.sources.tables import BatchTable, KeyedTable, format_version_label
from airmart.sources.topic import (
    KafkaTopic,
    TableTopic,
    encode_messages,
    messages_to_lines,
)
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    at,
    column,
    event,
    frame,
    interrupted,
    make_log_lines,
    make_message,
    get_physical_plan,
    make_clean_positions,
    collect_records,
    settings,
    collect_tuples,
    write_log_file,
)

VECTOR = ["AA0001", "\tTST1 \u2003", "X", 1, 2, 10, 20.5, None, False, 100, 90, -1e-3]


def make_raw_log_df(spark, *lines):
    return frame(spark, make_log_lines("a.jsonl", lines), "raw_log_lines")


def make_snapshot_df(spark, payload):
    text = payload if isinstance(payload, str) else json.dumps(payload)
    return frame(
        spark,
        [{"snapshot_id": 1, "fetched_at": at(0.5), "payload": text}],
        "api_snapshots",
    )


def test_decoding_widens_numbers_and_casts_scalars_to_strings(spark):
    decoded = decode_events(
        make_raw_log_df(
            spark, '{"icao24": 123, "callsign": true, "longitude": 7, "LATITUDE": 1}'
        )
    )
    assert collect_tuples(decoded, "icao24", "callsign", "longitude", "latitude") == [
        ("123", "true", 7.0, None)
    ]


def test_numbers_in_string_fields_are_preserved_verbatim(spark):
    text = r'{"icao24":400e12, "\u0063allsign" : 1.50 , "source": "\"icao24\":1.0}", "note": {"source": 1e2}}'
    decoded = decode_events(make_raw_log_df(spark, text))
    assert collect_tuples(decoded, "icao24", "callsign", "source") == [
        ("400e12", "1.50", '"icao24":1.0}')
    ]


def test_all_numeric_literal_formats_are_preserved_verbatim(spark):
    numbers = [
        "-0",
        "0",
        "1e999",
        "-1E400",
        "1e-400",
        "0.10",
        "12345678901234567890123",
        "1e2",
        "-7",
    ]
    assert (
        column(
            decode_events(
                make_raw_log_df(
                    spark, *(f'{{"icao24": {number}}}' for number in numbers)
                )
            ),
            "icao24",
        )
        == numbers
    )


def test_nan_and_infinity_tokens_decode_as_numbers(spark):
    text = '{"velocity": "NaN", "longitude": Infinity, "latitude": "-Infinity", "note": {"velocity": "+INF"}}'
    decoded = decode_events(make_raw_log_df(spark, text)).select(
        "velocity", "longitude", "latitude"
    )
    assert_same_rows(decoded, [{"velocity": NAN, "longitude": INF, "latitude": -INF}])


@pytest.mark.parametrize(
    "text",
    [
        *(
            '{"icao24": "a"',
            "[]",
            "null",
            "{} {}",
            '{"icao24":"a"},null]} junk',
            '{"icao24": 01}',
        ),
        *(
            '{"longitude": "1"}',
            '{"on_ground": 1}',
            '{"velocity": true}',
            '{"velocity": "+INF"}',
            '{"velocity": -INF}',
        ),
    ],
)
def test_decoding_fails_on_malformed_and_incompatible_lines(spark, text):
    with pytest.raises(Exception, match="Malformed or incompatible JSON"):
        decode_events(make_raw_log_df(spark, text)).select("icao24").collect()


def test_filter_on_decoded_fields_does_not_reparse_json(spark, tmp_path):
    write_log_file(tmp_path, "a.jsonl", [event()])
    decoded = decode_events(RawLog(spark, str(tmp_path)).read())
    # The second parse handles the few lines with a number in a string field.
    filtered = decoded.filter("longitude > 0 AND latitude > 0")
    assert (
        get_physical_plan(filtered).count("from_json")
        == get_physical_plan(decoded).count("from_json")
        == 2
    )


def test_additive_fields_are_preserved_and_can_be_promoted_to_columns(spark):
    lines = [
        event(squawk="0077", sensors=[1, 2]),
        event(),
        '{"n": 1, "N": "b", "n": null}',
    ]
    decoded = decode_with_additive_fields(make_raw_log_df(spark, *lines))
    extra_fields = [dict(entries) for entries in column(decoded, ADDITIVE_FIELDS)]
    assert extra_fields == [
        {"squawk": "0077", "sensors": "[1,2]"},
        {},
        {"N": "b", "n": None},
    ]

    promoted = additive_fields.promote_fields(
        decoded, {"squawk": "string", "sensors": "array<int>"}
    )
    assert collect_tuples(promoted, "squawk", "sensors") == [
        ("0077", [1, 2]),
        (None, None),
        (None, None),
    ]


def test_state_vector_is_parsed_into_event(spark):
    expected = event(
        observed_at="2026-01-01T00:00:00.500000+00:00",
        icao24="AA0001",
        latitude=20.5,
        baro_altitude=None,
        vertical_rate=-0.001,
        source="live",
    )
    assert_same_rows(
        parse_snapshot_events(make_snapshot_df(spark, {"states": [VECTOR]})), [expected]
    )


@pytest.mark.parametrize(
    ("payload", "complaint"),
    [
        ("[]", "Malformed"),
        ('{"states": [[', "Malformed"),
        ({"states": [VECTOR[:11]]}, "too short"),
        ({"states": [None]}, "too short"),
        ({"states": [[*VECTOR[:5], "east", *VECTOR[6:]]]}, "Incompatible longitude"),
    ],
)
def test_invalid_payloads_raise(spark, payload, complaint):
    with pytest.raises(Exception, match=complaint):
        parse_snapshot_events(make_snapshot_df(spark, payload)).collect()


def test_land_events_writes_exact_event_fields_and_overwrites_on_rerun(spark, tmp_path):
    log = RawLog(spark, str(tmp_path))
    ingest.land_events(frame(spark, [event(), event()]), log)
    ingest.land_events(frame(spark, [{"squawk": "7700"}]), log)
    assert [json.loads(text) for text in column(log.read(), "line_text")] == [
        dict.fromkeys(EVENT_FIELDS)
    ]

    ingest.land_events(frame(spark, []), log)
    assert log.read().count() == 0


def test_failed_write_leaves_log_unchanged(spark, tmp_path):
    log = RawLog(spark, str(tmp_path))
    log.write(make_raw_log_df(spark, "{}"), "a.jsonl")
    failing = spark.range(8).select(
        F.when(F.col("id") < 7, "{}")
        .otherwise(F.raise_error("lost"))
        .alias("line_text")
    )
    for name in ("a.jsonl", "b.jsonl"):
        with pytest.raises(Exception, match="lost"):
            log.write(failing, name)
    assert log.read().count() == 1


def test_log_reads_only_completed_plain_and_multipart_files(spark, tmp_path):
    log = RawLog(spark, str(tmp_path))
    write_log_file(tmp_path, "plain.jsonl", [event(icao24="plain"), "", " \t"])
    write_log_file(tmp_path, "unfinished.jsonl.part", ["{cut off"])
    ingest.land_events(frame(spark, [event(icao24="parts")]), log)
    assert sorted(column(decode_events(log.read()), "icao24")) == ["parts", "plain"]


def test_path_traversal_in_name_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="must consist of"):
        ingest.land_events(
            frame(spark, []), RawLog(spark, str(tmp_path)), name="../elsewhere"
        )


def test_messages_are_keyed_by_raw_icao24(spark):
    messages = encode_messages(
        frame(spark, [event(icao24=icao24) for icao24 in (" AA ", "  ", "", None)])
    )
    assert column(messages, "message_key") == [
        b" AA ",
        b"  ",
        b"invalid-aircraft",
        b"invalid-aircraft",
    ]


def test_table_topic_routes_key_to_one_partition_with_increasing_offsets(
    spark, tmp_path
):
    topic = TableTopic(spark, str(tmp_path / "topic"))
    for source in ("first", "second"):
        ingest.publish_events(frame(spark, [event(source=source)] * 3), topic)
    stored = collect_records(topic.read().orderBy("message_offset"))
    assert [json.loads(row["message_value"])["source"] for row in stored] == [
        "first"
    ] * 3 + ["second"] * 3
    assert len({row["partition_id"] for row in stored}) == 1
    assert len({row["message_offset"] for row in stored}) == 6


def test_multiline_message_is_converted_to_single_line(spark):
    value = event(callsign="a\nb")
    messages = frame(
        spark, [make_message(0, json.dumps(value, indent=2))], "topic_messages"
    )
    [line] = column(messages_to_lines(messages), "line_text")
    assert "\n" not in line
    assert json.loads(line) == value


def test_kafka_records_map_to_and_from_messages(spark, monkeypatch):
    """Check only the connector options and column mapping; the connector is mocked and no broker is used."""
    messages = frame(
        spark, [make_message(5, event(), partition=2, key=b"k")], "topic_messages"
    )
    mock_spark, mock_save = Mock(), Mock()
    mock_spark.read.load.return_value = messages.toDF(
        "partition", "offset", "timestamp", "key", "value"
    )
    monkeypatch.setattr(DataFrameWriter, "save", mock_save)
    topic = KafkaTopic(
        mock_spark, "broker.example:9092", "states", {"minPartitions": "64"}
    )
    common_options = {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker.example:9092",
        "minPartitions": "64",
    }

    assert_same_rows(topic.read(), messages)
    mock_spark.read.load.assert_called_once_with(
        subscribe="states",
        startingOffsets="earliest",
        maxRecordsPerPartition="500000",
        **common_options,
    )
    topic.publish(messages)
    mock_save.assert_called_once_with(mode="append", topic="states", **common_options)


def test_kafka_stream_sets_starting_offsets_and_limits_batch_size(spark):
    """Check the stream options and offset filter; the connector is mocked and no broker is used."""
    messages = frame(
        spark,
        [make_message(offset, event(), partition=1) for offset in (4, 5)],
        "topic_messages",
    )
    mock_spark = Mock()
    mock_spark.readStream.load.return_value = messages.toDF(
        "partition", "offset", "timestamp", "key", "value"
    )
    stream = KafkaTopic(
        mock_spark, "broker.example:9092", "states", partitions=3
    ).stream({1: 5})
    options = mock_spark.readStream.load.call_args.kwargs
    assert json.loads(options["startingOffsets"]) == {
        "states": {"0": -2, "1": 5, "2": -2}
    }
    assert int(options["maxOffsetsPerTrigger"]) > 0
    assert column(stream, "message_offset") == [5]


def test_offset_filter_is_pushed_down_to_table_topic_scan(spark, tmp_path):
    topic = TableTopic(spark, str(tmp_path))
    topic.append(
        frame(
            spark,
            [make_message(offset, event(), offset % 2) for offset in range(6)],
            "topic_messages",
        )
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "GreaterThanOrEqual(message_offset,3)" in get_physical_plan(
            topic.read({0: 3})
        )
    assert sorted(column(topic.read({0: 3}), "message_offset")) == [1, 3, 4, 5]


def test_csv_round_trip_preserves_all_values(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        " padded ",
        'a,"b"',
        '""',
        "back\\",
        '\\"',
        "line\nbreak",
        "cr\r\nlf\r",
        "#雲砂",
    ]
    texts += ["nul,\0", "x" * 5000]
    numbers = [NAN, INF, -INF, 0.1 + 0.2, 5e-324, None]
    events = [event(0.000001, origin_country=text, source=text) for text in texts]
    positions = make_clean_positions(
        spark, events + [event(true_track=number, on_ground=None) for number in numbers]
    )
    write_csv(positions, str(tmp_path), "export")
    assert_same_rows(
        read_csv(spark, str(tmp_path), "export", positions.schema), positions
    )


def test_rewriting_batch_overwrites_its_rows(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path / "table"))
    for label, row_count in (("a", 2), ("b", 3), ("b", 1), ("c", 4), ("c", 0)):
        table.put(spark.range(row_count), label)
    assert collect_tuples(
        BatchTable(spark, table.path).read_labelled(), "batch", "id"
    ) == [("a", 0), ("a", 1), ("b", 0)]

    table.replace(spark.range(7, 8))
    assert column(table.read(), "id") == [7]


@pytest.mark.parametrize("writes", [1, 2])
def test_interrupted_replace_leaves_table_readable(spark, tmp_path, writes):
    table = BatchTable(spark, str(tmp_path / "table"))
    for label in "ab":
        table.put(spark.range(1), label)
    with interrupted(DataFrameWriter, "parquet", after_calls=writes):
        table.replace(spark.range(7, 8))
    expected = [0, 0] if writes == 1 else [7]
    assert column(BatchTable(spark, table.path).read(), "id") == expected
    table.put(spark.range(9, 10), "c")
    assert sorted(column(table.read(), "id")) == [*expected, 9]


def test_compaction_bounds_directory_count_after_many_upserts(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], fold_after=4)
    for version in range(40):
        df = spark.range(version, version + 1, numPartitions=1).withColumn(
            "key", F.lit(version % 3)
        )
        table.upsert(df, format_version_label(version))
    assert sorted(column(table.read(), "id")) == [37, 38, 39]
    assert len(list(tmp_path.rglob("batch=*"))) == 8


def test_upserts_and_deletes_survive_compaction_and_retries(spark, tmp_path):
    table, expected = (
        KeyedTable(spark, str(tmp_path / "table"), ["key"], fold_after=2),
        {},
    )
    changes = [
        {"a": 1, None: 1},
        {"b": 2},
        {"a": None, "b": 3},
        {None: 4},
        {"a": 5, "b": None},
    ]
    for version, change in enumerate(changes):
        df = spark.createDataFrame(change.items(), "key string, value long").withColumn(
            "deleted", F.isnull("value")
        )
        for _ in range(2):
            table.upsert(df, format_version_label(version))
        expected = {
            key: value
            for key, value in (expected | change).items()
            if value is not None
        }
        assert collect_tuples(table.read(), "key", "value") == sorted(
            expected.items(), key=str
        )
