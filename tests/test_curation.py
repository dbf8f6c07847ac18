import pytest
from pyspark.sql import functions as F

from airmart.operators import curation, marts, points
from airmart.queries import curated
from airmart.schema import CLEAN_FIELDS, EVENT_FIELDS
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    at,
    column,
    event,
    frame,
    get_physical_plan,
    make_clean_positions,
    collect_records,
    collect_tuples,
)

BOUNDARY_EVENTS = [
    event(longitude=180.0, latitude=90.0, velocity=388.89, baro_altitude=20000.0),
    event(longitude=-180.0, latitude=-90.0, velocity=0.0, baro_altitude=0.0),
    event(
        icao24="\t",
        callsign=None,
        origin_country=None,
        on_ground=None,
        source=None,
        true_track=NAN,
    ),
]
INVALID_EVENT_CASES = [
    (event(observed_at=None), "missing_observed_at"),
    (event(icao24=" \u2003"), "missing_icao24"),
    (event(longitude=180.000001), "invalid_longitude"),
    (event(latitude=-INF), "invalid_latitude"),
    (event(velocity=388.9), "invalid_velocity"),
    (event(velocity=NAN, observed_at="garbage"), "invalid_velocity"),
    (event(baro_altitude=-1.0, on_ground=True), "invalid_altitude"),
    (
        dict.fromkeys(EVENT_FIELDS),
        "missing_observed_at; missing_icao24; invalid_longitude; invalid_latitude; invalid_velocity; invalid_altitude",
    ),
]


def test_events_are_accepted_or_quarantined_unchanged_with_all_rejection_reasons(spark):
    events = frame(spark, BOUNDARY_EVENTS + [row for row, _ in INVALID_EVENT_CASES])
    rejected = curation.quarantine_events(events)
    assert len(collect_records(curation.clean_events(events))) == len(BOUNDARY_EVENTS)
    assert column(rejected, "rejection_reason") == [
        reason for _, reason in INVALID_EVENT_CASES
    ]
    assert_same_rows(
        rejected.select(*EVENT_FIELDS), [row for row, _ in INVALID_EVENT_CASES]
    )


def test_clean_rows_are_normalised_and_match_schema(spark):
    clean = make_clean_positions(
        spark,
        [
            event(
                icao24=" AA0001\u00a0",
                callsign="  ",
                velocity=388.89,
                origin_country=" X",
            )
        ],
    )
    assert dict(clean.dtypes) == CLEAN_FIELDS
    assert collect_tuples(
        clean, "observed_at", "icao24", "callsign", "origin_country", "speed_kmh"
    ) == [(at(0), "aa0001", None, " X", 1400.0)]


def test_altitude_bands(spark):
    events = [
        event(baro_altitude=altitude_m)
        for altitude_m in (2999.99, 3000.0, 8999.99, 9000.0)
    ]
    events += [event(baro_altitude=10000.0, on_ground=True), event(on_ground=None)]
    bands = column(make_clean_positions(spark, events), "altitude_band")
    assert bands == ["low", "medium", "medium", "cruise", "ground", "medium"]


def test_unparsable_timestamp_in_otherwise_valid_event_raises(spark):
    with pytest.raises(Exception, match="Not an ISO-8601 instant: garbage"):
        make_clean_positions(spark, [event(observed_at="garbage")]).collect()


def test_supports_custom_validation_rules(spark):
    rules = {
        **curation.standard_rules(),
        "missing_country": F.col("origin_country").isNotNull(),
    }
    events = frame(
        spark,
        [
            event(),
            event(origin_country=None, velocity=-1.0),
            event(origin_country=None),
        ],
    )
    assert curation.clean_events(events, rules=rules).count() == 1
    reasons = column(curation.quarantine_events(events, rules), "rejection_reason")
    assert reasons == ["invalid_velocity; missing_country", "missing_country"]


def test_country_mart_measures_and_sort_order(spark):
    events = [
        event(0, origin_country=None),
        event(0, baro_altitude=0.01, on_ground=True),
        event(9, baro_altitude=0.02, on_ground=None, icao24="AA0001"),
        *(event(0, origin_country="Y", icao24=icao24) for icao24 in ("a", "b")),
    ]
    mart = marts.sort_country_mart(
        marts.country_airspace(marts.to_activity(make_clean_positions(spark, events)))
    )
    assert [tuple(row.values()) for row in collect_records(mart)] == [
        ("Y", 2, 2, 5000.0, 360.0, 2, at(0)),
        ("X", 1, 2, 0.02, 360.0, 1, at(9)),
        (None, 1, 1, 5000.0, 360.0, 1, at(0)),
    ]


def test_latest_state_selects_whole_row_by_timestamp_and_breaks_ties_by_value(spark):
    events = [
        event(observed_at="2026-01-01T09:00:00+09:00", callsign="OLDER"),
        event(1, callsign=None, longitude=99.0),
        event(1, true_track=359.0),
        event(1, true_track=NAN, source=None),
        event(2, velocity=-1.0),
    ]
    latest = marts.latest_state(marts.to_activity(make_clean_positions(spark, events)))
    assert_same_rows(latest, make_clean_positions(spark, events[3:4]))


def test_deduplication_counts_copies_and_variants(spark):
    events = [
        event(),
        event(observed_at="2026-01-01T01:00:00+01:00"),
        event(longitude=11.0),
        event(0.000001),
    ]
    deduplicated = points.deduplicate(make_clean_positions(spark, events))
    assert collect_tuples(deduplicated, "longitude", "copies", "variants") == [
        (10.0, 1, 1),
        (11.0, 3, 2),
    ]


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_tables, capsys):
    curated.altitude_distribution(spark, small_tables).explain("formatted")
    plan = capsys.readouterr().out
    assert "LessThanOrEqual(velocity,388.89)" in plan
    assert "callsign" not in plan


@pytest.mark.parametrize("query", [curated.clean_positions, curated.rejected_positions])
def test_clean_and_rejected_queries_do_not_shuffle(spark, small_tables, query):
    assert "Exchange" not in get_physical_plan(query(spark, small_tables))
