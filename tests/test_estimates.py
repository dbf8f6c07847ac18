"""Test sketches and sampling against exact results."""

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from airmart.operators import faults, sketches
from airmart.plans.summaries import AircraftSketchTable
from airmart.queries import airspace, audits
from airmart.schema import EVENT_FIELDS
from airmart.sources import dataset
from tests.support import (
    assert_same_rows,
    column,
    event,
    run_reference_sql,
    frame,
    get_physical_plan,
    make_clean_positions,
    collect_records,
    collect_tuples,
)


@pytest.fixture(params=["medium_tables", "awkward_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_aircraft_estimates_at_every_grain(spark, tables):
    groups = defaultdict(list)
    for row in run_reference_sql("clean_positions", tables):
        day = row["observed_at"].date()
        country = row["origin_country"]
        keys = (
            ("day_country", day, country),
            ("day", day, None),
            ("country", None, country),
            ("total", None, None),
        )
        for key in keys:
            groups[key].append(row["icao24"])

    estimates = collect_tuples(airspace.approx_aircraft_counts(spark, tables), "*")
    assert len(estimates) == len(groups)
    for *key, event_count, approx_aircraft in estimates:
        assert event_count == len(groups[tuple(key)])
        assert approx_aircraft == pytest.approx(
            len(set(groups[tuple(key)])), rel=0.05, abs=2
        )


def test_sketches_have_bounded_size_and_merge_without_double_counting(spark):
    positions = spark.range(600_000).select(
        F.timestamp_seconds(col("id") % 3 * 86400).alias("observed_at"),
        F.lit("X").alias("origin_country"),
        F.floor(col("id") / 3).cast("string").alias("icao24"),
    )
    daily_sketches = sketches.aircraft_sketches(positions)
    assert max(map(len, column(daily_sketches, "sketch"))) < 33_000
    assert column(
        sketches.estimate_aircraft(daily_sketches), "approx_aircraft"
    ) == pytest.approx([200_000] * 8, rel=0.03)


def test_sketch_table_refreshes_by_day_and_supports_filtered_estimates(spark, tmp_path):
    sketch_table = AircraftSketchTable(spark, str(tmp_path))
    sketch_table.refresh(
        make_clean_positions(
            spark,
            [
                event(0),
                event(0, icao24="b", origin_country="Y"),
                event(86400, icao24="c"),
            ],
        )
    )
    sketch_table.refresh(
        make_clean_positions(spark, [event(86400), event(86400, icao24="d")])
    )
    total = sketch_table.estimate(col("origin_country") == "X").filter(
        col("grain") == "total"
    )
    assert collect_tuples(total, "position_events", "approx_aircraft") == [(3, 2)]


def test_band_quantiles_are_within_rank_error_bound(spark, tables):
    clean = run_reference_sql("clean_positions", tables)
    estimates = collect_tuples(airspace.approx_band_quantiles(spark, tables), "*")
    assert len(estimates) == 4 * 2 * 6
    for band, measure, percentile, event_count, value in estimates:
        values = sorted(row[measure] for row in clean if row["altitude_band"] == band)
        ranks = range(bisect_left(values, value) + 1, bisect_right(values, value) + 1)
        assert event_count == len(values)
        assert (
            min(abs(rank - event_count * percentile / 100) for rank in ranks)
            <= 1 + event_count / 1000
        )


def assert_hot_keys(hot_keys, messages):
    key_counts = Counter(collect_tuples(messages, "partition_id", "message_key"))
    partition_sizes = Counter(partition for partition, _ in key_counts.elements())
    estimates = {
        (partition, key.encode()): metrics
        for partition, key, *metrics in collect_tuples(hot_keys, "*")
    }
    for (partition, key), count in key_counts.items():
        assert (
            key is None
            or count < 0.02 * partition_sizes[partition]
            or (partition, key) in estimates
        )
    for (partition, key), (estimate, size) in estimates.items():
        assert size == partition_sizes[partition]
        assert key_counts[partition, key] >= 0.015 * size
        assert abs(estimate - key_counts[partition, key]) <= 0.005 * size


def test_hot_keys(spark, tables):
    assert_hot_keys(
        audits.approx_hot_keys(spark, tables), dataset.topic_messages(spark, tables)
    )


def test_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    key = (
        F.when(row_id % 50 == 0, "hot")
        .when(row_id % 70 == 1, "warm")
        .when(row_id % 3 > 0, row_id.cast("string"))
    )
    messages = spark.range(70_000).select(
        F.lit(0).alias("partition_id"), key.cast("binary").alias("message_key")
    )
    assert_hot_keys(sketches.hot_keys(messages), messages)


def test_quarantine_sample_preserves_rows_and_is_order_independent(spark, tables):
    def to_multiset(rows):
        return Counter(
            repr([row[name] for name in ("rejection_reason", *EVENT_FIELDS)])
            for row in rows
        )

    events = dataset.state_events(spark, tables)
    rejected = run_reference_sql("rejected_positions", tables)
    sample = collect_records(faults.sample_quarantine(events))
    reason_counts = Counter(row["rejection_reason"] for row in rejected)
    assert sorted(
        (row["rejection_reason"], row["reason_events"], row["sample_no"])
        for row in sample
    ) == sorted(
        (reason, count, i + 1)
        for reason, count in reason_counts.items()
        for i in range(min(count, 20))
    )
    assert to_multiset(sample) <= to_multiset(rejected)
    assert_same_rows(faults.sample_quarantine(events.repartition(5)), sample)


def test_duplicate_and_unique_rows_have_equal_sampling_probability(spark):
    duplicate_rows = [event(velocity=None, source="copy")] * 1000
    unique_rows = [event(second, velocity=None) for second in range(3000)]
    events = frame(spark, duplicate_rows + unique_rows)
    samples = [
        column(faults.sample_quarantine(events, size=400, seed=seed), "source")
        for seed in range(3)
    ]
    assert sum(sample.count("copy") for sample in samples) == pytest.approx(300, abs=45)
    assert samples[0] != samples[1]


@pytest.mark.parametrize(
    "ranking", [faults.sample_quarantine, faults.top_faulty_aircraft]
)
def test_rankings_apply_window_group_limit_before_shuffle(spark, small_tables, ranking):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_physical_plan(ranking(dataset.state_events(spark, small_tables))),
    )
