"""Test audits against intentionally corrupted input."""

import json
from random import Random

from airmart.operators import log_audit, monitoring, poll_audit, topic_audit
from tests.support import (
    at,
    column,
    event,
    frame,
    make_log_lines,
    make_message,
    get_physical_plan,
    collect_tuples,
)


def is_single_json_object(text: str) -> bool:
    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    try:
        return isinstance(json.loads(text, parse_constant=reject_constant), dict)
    except ValueError:
        return False


def test_malformed_line_detection_matches_strict_json_parser(spark):
    rng = Random(5)
    valid_json = json.dumps(event(callsign='a"\\ "', receiver={"ids": [1, "\\"]}))
    splits = [(valid_json[:i], valid_json[i:]) for i in range(1, len(valid_json))]
    texts = [head for head, _ in splits] + [head + tail[1:] for head, tail in splits]
    texts += [head + rng.choice('"\\{}[],: 0e-') + tail for head, tail in splits * 3]
    texts += [
        '{"velocity":NaN}',
        '{"velocity":-Infinity}',
        '{"icao24":"a"},null]} junk',
        '{},{}],"more":[{}',
    ]
    log_lines = [
        row
        for i, text in enumerate(texts)
        for row in make_log_lines(f"{i:05d}", [text])
    ]
    report = log_audit.compatibility_check(
        frame(spark, log_lines, "raw_log_lines")
    ).orderBy("file_name")
    assert column(report, "malformed_lines") == [
        int(not is_single_json_object(text)) for text in texts
    ]


def test_each_audit_parses_a_line_once(spark):
    log_lines = frame(spark, make_log_lines("a", [event()]), "raw_log_lines")
    for audit in (log_audit.compatibility_check, log_audit.schema_drift):
        assert get_physical_plan(audit(log_lines)).count("from_json") == 1


def test_partition_audit_expects_fallback_key_for_non_object_values(spark):
    messages = [
        make_message(0, "[1]", key=b"invalid-aircraft"),
        make_message(3, '{"icao24": "aa0001"', key=b"aa0001"),
    ]
    audit = topic_audit.partition_audit(frame(spark, messages, "topic_messages"))
    assert collect_tuples(
        audit, "messages", "skipped_offsets", "wrong_keys", "time_reversals"
    ) == [(2, 2, 1, 0)]


def test_unusable_polls_are_counted_by_category(spark):
    valid_payload = json.dumps({"time": at(0).timestamp(), "states": [["a"], ["b"]]})
    polls = [
        (0, valid_payload),
        (1, "<html>"),
        (60, '{"states": null}'),
        (90.5, valid_payload),
    ]
    snapshots = frame(
        spark,
        [{"fetched_at": at(second), "payload": payload} for second, payload in polls],
        "api_snapshots",
    )
    assert collect_tuples(poll_audit.hourly_polls(snapshots), "*") == [
        (at(0), 4, 2, 1, 1, 1, 4, 90.0)
    ]


def test_acceptance_rate_alert_requires_drop_over_five_points_within_a_day(spark):
    def make_hourly_events(hour, clean_count, rejected_count):
        landed_at = at(3600 * hour)
        return [event(landed_at=landed_at)] * clean_count + [
            event(landed_at=landed_at, velocity=None)
        ] * rejected_count

    events = frame(
        spark,
        make_hourly_events(0, 2, 1)
        + make_hourly_events(24, 37, 23)
        + make_hourly_events(48, 33, 27)
        + make_hourly_events(73, 0, 1),
    )
    alerts = monitoring.acceptance_rate_alerts(events).orderBy("hour_start")
    assert column(alerts, "alert") == [False, False, True, False]
