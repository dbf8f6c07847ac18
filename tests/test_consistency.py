"""Test per-aircraft consistency checks on synthetic tracks with injected errors."""

from datetime import date

from airmart.operators import consistency, monitoring
from tests.support import at, event, frame, make_clean_positions, collect_tuples

DAY = 86400
# Degrees of latitude covered per second by an aircraft flying north at 360 km/h.
DEGREES_PER_SECOND = 0.1 / 111.195


def make_northbound_events(icao24: str, seconds: list[int], **changes) -> list[dict]:
    return [
        event(second, icao24=icao24, latitude=second * DEGREES_PER_SECOND) | changes
        for second in seconds
    ]


def test_detects_each_registration_conflict_type(spark):
    countries_by_aircraft = {
        "steady": ["X", "X"],
        "moved": ["Y", "X", "Y"],
        "sloppy": ["x ", "X"],
        "forgetful": [None, None, "X"],
        "nameless": [None, ""],
    }
    events = [
        event(icao24=icao24, origin_country=country)
        for icao24 in countries_by_aircraft
        for country in countries_by_aircraft[icao24]
    ]
    assert collect_tuples(
        consistency.registration_conflicts(make_clean_positions(spark, events)), "*"
    ) == [
        ("forgetful", "missing_country", 2, 3, "X", 1),
        ("moved", "different_countries", 2, 3, "Y", 2),
        ("nameless", "missing_country", 2, 2, None, None),
        ("sloppy", "spelling", 2, 2, "X", 1),
    ]


def test_speed_agreement_flags_wrong_units_and_frozen_positions(spark):
    seconds = [0, 60, 60, 65, 185, 400]
    events = [
        *make_northbound_events("sound", seconds),
        *make_northbound_events("in knots", seconds, velocity=194.4),
        *make_northbound_events("frozen", seconds, latitude=0.0),
        *make_northbound_events("too slow", seconds, velocity=50.0),
        *make_northbound_events("taxiing", seconds, on_ground=True),
    ]
    assert collect_tuples(
        consistency.speed_agreement(make_clean_positions(spark, events)), "*"
    ) == [
        ("frozen", 2, 0, 2, 0.0),
        ("in knots", 2, 0, 2, 0.0),
        ("sound", 2, 0, 0, 100.0),
        ("too slow", 2, 2, 0, 0.0),
    ]


def test_reception_gaps_count_only_airborne_intervals_within_contact_timeout(spark):
    events = [
        *make_northbound_events("patchy", [0, 300, 601, 1501, 2402]),
        *make_northbound_events("parked", [0, 600], on_ground=True),
        *make_northbound_events("well heard", [0, 60], longitude=50.0),
    ]
    assert collect_tuples(
        consistency.reception_gaps(make_clean_positions(spark, events)), "*"
    ) == [(10, 0, 3, 2, 1, 1201.0)]


def test_day_completeness_accumulates_by_arrival_delay(spark):
    arrivals = [("a", -1), ("a", 0), ("b", DAY - 1), ("b", 2 * DAY), ("c", 2 * DAY)]
    events = [event(icao24=icao24, landed_at=at(second)) for icao24, second in arrivals]
    assert collect_tuples(
        monitoring.day_completeness(frame(spark, [*events, event(velocity=None)])), "*"
    ) == [
        (date(2026, 1, 1), -1, 1, 1, 20.0),
        (date(2026, 1, 1), 0, 2, 1, 60.0),
        (date(2026, 1, 1), 2, 2, 1, 100.0),
    ]
