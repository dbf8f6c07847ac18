"""Small edge-case input tables covering ties, boundary values, nulls and unusual text. All data is synthetic."""

import json
import math
from datetime import timedelta, timezone
from random import Random

from airmart.schema import EVENT_FIELDS
from tests.support import INF, NAN, at, event, make_log_lines, make_message

DAY = 86400

AIRCRAFT = [
    "000000",
    "000000",
    "000000",
    "aa0001",
    "aa0002",
    "aa0003",
    "bb0001",
    "é00001",
    "\tcc0001",
    "𝔞00001",
    "ｚ1",
]
CALLSIGNS = [
    "ONE",
    "ONE",
    " ONE\u3000",
    "one",
    "TWO",
    "",
    "  ",
    None,
    'a,"b"\\\nc\r',
    "\tTAB",
    "\\N",
    "雲砂",
]
COUNTRIES = ["X", "X", "X", "x", " X ", "", None, 'The "Y", Isles', "雲砂国"]
PLACES = [
    (179.99, 0.0),
    (-179.995, 0.004),
    (180.0, -0.01),
    (-0.004, 51.5),
    (0.003, 51.51),
]
PLACES += [(40.0, 89.99), (-140.0, 90.0)]
ALTITUDES = [0.0, 2999.99, 3000.0, 3100.5, 3300.0, 8999.99, 9000.0, 20000.0]
EVENT_GAPS = [
    0,
    0.000001,
    1,
    15,
    30,
    60,
    60,
    299.5,
    300,
    300.000001,
    899,
    900,
    900.000001,
    3600,
    DAY,
]
DELAYS = [-1, 0, 0, 0, 599.5, 600, 3600, DAY, 2 * DAY]
INVALID_VALUES = {
    "observed_at": [None],
    "icao24": [None, "", " \u00a0"],
    "longitude": [None, 180.000001, NAN],
    "latitude": [None, -90.5, INF],
    "velocity": [None, -1.0, 388.9, NAN],
    "baro_altitude": [None, -7.62, 20000.5, -INF],
}

# Deliberately corrupted lines, such as an abandoned or trial file might contain.
MALFORMED_LINES = [
    '{"icao24": "aa0001", "longi',
    '{"icao24": "aa0001"} trailing',
    '{"icao24": "aa0001"}{"icao24": "aa0002"}',
    '{"icao24": "aa0001"},{"icao24": "aa0002"}',
    "{'icao24': 'aa0001'}",
    '[{"icao24": "aa0001"}]',
    "null",
    "42",
    '"text"',
    "{}",
    '{"longitude": "10.5"}',
    '{"icao24": 123456, "on_ground": 1}',
    '{"callsign": ["a"], "source": {"b": 1}}',
    '{"Longitude": "x", "": null, "a \\" \\\\": true}',
    '{"velocity": "fast", "velocity": 1}',
    '{"observed_at": "2026-01-01T00:00:00Z", "observed_at": "soon"}',
    *(
        json.dumps({"observed_at": text})
        for text in (
            "2026-02-30T00:00:00Z",
            "2026-01-01 00:00:00",
            "2026-01-01T25:00:00",
            "2026-01-01T00:00",
            "",
        )
    ),
]


def tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all five input tables."""
    rng = Random(seed)
    messages = _messages(rng)
    return {
        "state_events": _generate_events(rng, 500),
        "topic_messages": messages,
        "raw_log_lines": _generate_raw_log(rng, messages),
        "consumer_commits": _generate_commits(rng),
        "api_snapshots": _generate_snapshots(rng),
    }


def _generate_events(rng: Random, count: int) -> list[dict]:
    event_times = {
        aircraft: rng.choice([-900, 0, 7140, DAY - 60]) for aircraft in AIRCRAFT
    }
    events = [
        dict.fromkeys(EVENT_FIELDS),
        event(observed_at="1969-12-31T23:59:59.5Z", icao24="dd0001"),
        event(observed_at="garbled", icao24="dd0001", longitude=None),
        event(icao24="DD0001", velocity=-1.0),
    ]
    while len(events) < count:
        aircraft = rng.choice(AIRCRAFT)
        next_time = (event_times[aircraft] + rng.choice(EVENT_GAPS)) % (2 * DAY)
        event_times[aircraft] = (
            next_time if rng.random() < 0.8 else rng.randrange(0, 600, 20)
        )
        record = _generate_event(rng, aircraft, event_times[aircraft])
        events += [record] * rng.choice([1, 1, 1, 1, 2])
    return events


def _generate_event(rng: Random, aircraft: str, event_time_s: float) -> dict:
    longitude, latitude = rng.choice(PLACES)
    record = event(
        observed_at=_format_timestamp_randomly(rng, event_time_s),
        icao24=rng.choice([aircraft, aircraft, aircraft.upper(), f" {aircraft}\u2003"]),
        callsign=(
            rng.choice(CALLSIGNS) if aircraft < "b" else rng.choice([None, aircraft])
        ),
        origin_country=rng.choice(COUNTRIES),
        longitude=longitude,
        latitude=latitude,
        baro_altitude=rng.choice(ALTITUDES),
        velocity=rng.choice([0.0, 12.34, 100.0, 388.89]),
        true_track=rng.choice([0.0, 359.99, 0.1 + 0.2, None, NAN]),
        vertical_rate=rng.choice([0.0, -5.2, 1e-7, None, NAN, -INF]),
        on_ground=rng.choice([True, False, False, None]),
        source=rng.choice(["live", "sample", None]),
        squawk=rng.choice([None, "7700"]),
        landed_at=(
            at(event_time_s + rng.choice(DELAYS))
            if rng.random() < 0.5
            else at(math.ceil(event_time_s / 300) * 300)
        ),
    )
    for field in rng.sample(
        sorted(INVALID_VALUES), rng.choice([0, 0, 0, 0, 0, 0, 1, 1, 3])
    ):
        record[field] = rng.choice(INVALID_VALUES[field])
    return record


def _format_timestamp_randomly(rng: Random, event_time_s: float) -> str:
    timestamp = at(event_time_s)
    return rng.choice(
        [
            timestamp.isoformat(),
            timestamp.isoformat().replace("+00:00", "Z"),
            timestamp.replace(tzinfo=None).isoformat(),
            timestamp.astimezone(
                timezone(timedelta(hours=-3, minutes=-30))
            ).isoformat(),
        ]
    )


def _to_json_safe(record: dict) -> dict:
    """Return the event fields, replacing NaN and infinities with None because JSON can't represent them."""
    return {
        name: None if record[name] in (NAN, INF, -INF) else record[name]
        for name in EVENT_FIELDS
    }


def _generate_lines(rng: Random, count: int) -> list[str]:
    extra_fields = [
        {},
        {},
        {"squawk": "7700"},
        {"squawk": None},
        {"Squawk": 1, "sensors": []},
        {"é.x": {"icao24": "no"}},
    ]
    lines = []
    for record in _generate_events(rng, count):
        fields = [
            item
            for item in _to_json_safe(record).items()
            if item[1] is not None or rng.random() < 0.5
        ]
        fields += rng.choice(extra_fields).items()
        rng.shuffle(fields)
        separators = rng.choice([(",", ":"), (" , ", " : ")])
        line = json.dumps(
            dict(fields), ensure_ascii=rng.random() < 0.5, separators=separators
        )
        lines += [line] * rng.choice([1, 1, 1, 2])
    return lines


def _messages(rng: Random) -> list[dict]:
    offsets, messages = {0: 0, 1: 32_700, 5: 7}, []
    for line in _generate_lines(rng, 450):
        partition = rng.choice(sorted(offsets))
        key = rng.choice(
            [(json.loads(line).get("icao24") or "invalid-aircraft").encode()] * 4
            + [None, b"wrong"]
        )
        messages.append(
            make_message(
                offsets[partition], line, partition, rng.randrange(0, 3000, 150), key
            )
        )
        offsets[partition] += rng.choice([1, 1, 1, 2, 20_000])
    return messages


def _generate_raw_log(rng: Random, messages: list[dict]) -> list[dict]:
    topic_lines = [row["message_value"].decode() for row in messages]
    return [
        *make_log_lines(
            "direct_a.jsonl", [*_generate_lines(rng, 80), "", " \t"], landed=DAY - 1
        ),
        *make_log_lines(
            "direct_b c%20+é=[1].jsonl", _generate_lines(rng, 40), landed=DAY
        ),
        *make_log_lines("direct_blank.jsonl", ["", "  "]),
        *make_log_lines("_hidden.jsonl", [event(icao24=None)]),
        *make_log_lines("topic_a.jsonl", topic_lines[:200], landed=60),
        *make_log_lines(
            "topic_b.jsonl", [*topic_lines[180:400], event()], landed=2 * DAY
        ),
        *make_log_lines("topic_c.jsonl.part", topic_lines[400:410]),
        *(
            row
            for index, line in enumerate(MALFORMED_LINES)
            for row in make_log_lines(
                f"direct_{index}.jsonl.staged", ["", event(), line], landed=index
            )
        ),
    ]


def _generate_commits(rng: Random) -> list[dict]:
    partitions_by_group = {
        "warehouse-sink": [0, 1, 9],
        "Warehouse-Sink": [5],
        "archiver": [9],
        "alerts": [0, 1, 5],
    }
    return [
        {
            "group_id": group,
            "partition_id": partition,
            "committed_offset": rng.choice(
                [0, 32_768, 100_003, 400_000, 10**9 if group == "alerts" else 9]
            ),
            "committed_at": at(rng.randrange(3)),
        }
        for group, partitions in partitions_by_group.items()
        for partition in partitions * 4
    ]


def _generate_snapshots(rng: Random) -> list[dict]:
    def to_state_vector(record: dict) -> list:
        field_names = (
            "icao24",
            "callsign",
            "origin_country",
            None,
            None,
            "longitude",
            "latitude",
            "baro_altitude",
        )
        field_names += ("on_ground", "velocity", "true_track", "vertical_rate")
        return [
            _to_json_safe(record).get(name, 0) for name in field_names
        ] + rng.choice([[], [[1, 2], None, "7700"]])

    payloads = [{"time": 1}, {"states": None}, {"states": []}]
    payloads += [
        {
            "time": 1,
            "states": [to_state_vector(record) for record in _generate_events(rng, 20)],
        }
        for _ in range(5)
    ]
    return [
        {
            "snapshot_id": snapshot_id,
            "fetched_at": at(rng.choice([0, 0.000001, 60])),
            "payload": json.dumps(payload),
        }
        for snapshot_id, payload in enumerate([*payloads, payloads[-1]])
    ]
