"""Test aggregating positions into totals and latest records. All test events are synthetic."""

from itertools import product
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airmart.operators import marts, skew
from airmart.plans import build
from airmart.queries import curated
from airmart.sources.tables import BatchTable
from airmart.sources.warehouse import LATEST_MART, Warehouse
from tests.support import (
    NAN,
    assert_same_rows,
    at,
    column,
    event,
    frame,
    make_clean_positions,
    settings,
    collect_tuples,
    write_tables,
)

AIRCRAFT = [f"aa000{index}" for index in range(5)]
LONG_TRACKS = [
    event(second, icao24=aircraft) for second in range(2000) for aircraft in AIRCRAFT
]
LAST_REPORTS = [(aircraft, at(1999)) for aircraft in AIRCRAFT]


def count_sorted_rows(df: DataFrame) -> int:
    """Execute `df` and return the number of rows processed by Sort nodes in its physical plan."""

    def get_children(node) -> list:
        return [node.children().apply(index) for index in range(node.children().size())]

    def count_output_rows(node) -> int:
        metric = node.metrics().get("numOutputRows")
        return (
            metric.get().value()
            if metric.isDefined()
            else sum(map(count_output_rows, get_children(node)))
        )

    def count_sorted_in_subtree(node) -> int:
        return (count_output_rows(node) if node.nodeName() == "Sort" else 0) + sum(
            map(count_sorted_in_subtree, get_children(node))
        )

    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
        return count_sorted_in_subtree(df._jdf.queryExecution().executedPlan())


@pytest.mark.parametrize(
    "update",
    [build.rebuild_gold, lambda warehouse: build.refresh_gold(warehouse, "first")],
    ids=["whole", "batch"],
)
def test_gold_build_does_not_sort_full_history(spark, tmp_path, update):
    warehouse = Warehouse(spark, str(tmp_path))
    original_start_over = BatchTable.start_over
    sorted_row_counts = []

    def spy_start_over(table: BatchTable, rows: DataFrame, label: str) -> None:
        if "latest" in rows.columns:
            sorted_row_counts.append(count_sorted_rows(rows))
        original_start_over(table, rows, label)

    build.add_batch(frame(spark, LONG_TRACKS), warehouse, "first")
    with patch.object(BatchTable, "start_over", spy_start_over):
        update(warehouse)
    assert (
        collect_tuples(warehouse.read(LATEST_MART), "icao24", "observed_at")
        == LAST_REPORTS
    )
    assert max(sorted_row_counts) < len(LONG_TRACKS) / 100


def test_latest_state_query_does_not_sort_full_history(spark, tmp_path):
    latest_df = curated.aircraft_latest_state(
        spark, write_tables(tmp_path, state_events=LONG_TRACKS)
    )
    assert count_sorted_rows(latest_df) < len(LONG_TRACKS) / 100
    assert collect_tuples(latest_df, "icao24", "observed_at") == LAST_REPORTS


def test_roll_up_breaks_ties_and_keeps_duplicates_and_null_groups(spark):
    combinations = product(
        ("a", "b"), (None, "X"), (0, 1), (None, "TST1"), (None, 1.0, NAN), (True, None)
    )
    events = [
        event(
            second,
            icao24=aircraft,
            origin_country=country,
            callsign=callsign,
            true_track=track,
            on_ground=on_ground,
        )
        for aircraft, country, second, callsign, track, on_ground in combinations
    ]
    clean_df = make_clean_positions(spark, events * 2)
    expected_df = marts.merge_activity(
        marts.to_activity(clean_df), *marts.ACTIVITY_GRAIN
    )
    assert_same_rows(
        marts.roll_up(clean_df).select(*marts.TOTAL_MEASURES, "latest.*"),
        expected_df.select(*marts.TOTAL_MEASURES, "latest.*"),
    )


@pytest.mark.parametrize(
    ("words", "at_most"), [(1, 5000), (128, 750), (skew.BLOOM_FILTER_WORDS, 500)]
)
def test_bloom_filter_of_any_size_keeps_each_matching_row_once(spark, words, at_most):
    df = spark.range(5000).withColumn("key", F.nullif("id", F.lit(0)))
    retained_ids = column(
        skew.apply_bloom_filter(df, df.filter("id % 10 = 0"), ["key"], words), "id"
    )
    assert sorted(row_id for row_id in retained_ids if row_id % 10 == 0) == list(
        range(0, 5000, 10)
    )
    assert len(retained_ids) <= at_most
