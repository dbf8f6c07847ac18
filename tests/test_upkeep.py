"""Idempotency, restart and isolation tests for incremental marts, late data, quarantine recovery and compaction."""

import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from airmart.plans import build, compaction, incremental, log_repair, repairs
from airmart.queries import upkeep
from airmart.sources.dataset import state_events
from airmart.sources.raw_log import RawLog
from airmart.sources.tables import BatchTable
from airmart.sources.topic import TableTopic
from airmart.sources.warehouse import BRONZE, CLEAN, REJECTED, Warehouse
from tests.support import (
    INF,
    assert_same_rows,
    at,
    column,
    event,
    run_reference_sql,
    frame,
    interrupted,
    make_message,
    collect_records,
    get_file_mtimes,
    collect_tuples,
    write_log_file,
)

DAY = 86400


@pytest.mark.parametrize(
    ("kind", "name"),
    [
        (incremental.LatestStateMart, "upsert_latest_state"),
        (incremental.CountryMartHistory, "incremental_country_airspace"),
    ],
)
def test_interrupted_mart_resumes_without_already_processed_events(
    spark, awkward_tables, tmp_path, kind, name
):
    events = state_events(spark, awkward_tables)
    with interrupted(BatchTable, "put", after_calls=3):
        kind(spark, str(tmp_path)).catch_up(events)
    kind(spark, str(tmp_path)).catch_up(events.filter(F.col("landed_at") >= at(DAY)))
    assert_same_rows(
        kind(spark, str(tmp_path)).read(), run_reference_sql(name, awkward_tables)
    )

    mtimes_before = get_file_mtimes(tmp_path)
    kind(spark, str(tmp_path)).catch_up(events)
    assert get_file_mtimes(tmp_path) == mtimes_before


@pytest.mark.parametrize(
    "kind", [incremental.LatestStateMart, incremental.CountryMartHistory]
)
def test_partial_day_catch_up_loses_no_events(spark, tmp_path, kind):
    arrivals = [(0, "a"), (DAY, "a"), (DAY + 60, "b"), (DAY + 90, "a"), (2 * DAY, "c")]
    events = frame(
        spark,
        [
            event(second, icao24=icao24, landed_at=at(second))
            for second, icao24 in arrivals
        ],
    )
    resumed_mart, single_run_mart = (
        kind(spark, str(tmp_path / name)) for name in ("early", "whole")
    )
    resumed_mart.catch_up(events.filter(F.col("landed_at") <= at(DAY + 60)))
    with pytest.raises(ValueError, match="only 1 are given"):
        resumed_mart.catch_up(events.filter(F.col("landed_at") > at(DAY + 60)))
    for mart in (resumed_mart, single_run_mart):
        mart.catch_up(events)
    assert_same_rows(resumed_mart.read(), single_run_mart.read())


def test_day_with_only_invalid_events_still_creates_version(spark, tmp_path):
    history = incremental.CountryMartHistory(spark, str(tmp_path))
    invalid_events = [event(velocity=None, landed_at=at(day * DAY)) for day in (-1, 1)]
    history.catch_up(frame(spark, [event(), *invalid_events]))
    assert collect_tuples(history.read(), "batch_date", "aircraft_count") == [
        (date(2026, 1, 1), 1),
        (date(2026, 1, 2), 1),
    ]


def test_late_delivery_is_idempotent_and_preserves_existing_files(spark, tmp_path):
    table = repairs.PartitionedPositionsTable(spark, str(tmp_path))
    table.add_delivery(frame(spark, [event(0), event(DAY)]), "history")
    mtimes_before = get_file_mtimes(tmp_path)
    for _ in range(2):
        table.add_delivery(frame(spark, [event(DAY), event(2 * DAY)]), "late")
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()
    partition_stats = table.effect_of("late").orderBy("event_date")
    assert [tuple(row.values())[1:] for row in collect_records(partition_stats)] == [
        (1, 0, 1, 1, 1, False),
        (1, 1, 2, 1, 1, True),
        (0, 1, 1, 0, 1, True),
    ]


@pytest.fixture
def warehouse(spark, tmp_path):
    recoverable = [
        event(on_ground=True, baro_altitude=altitude) for altitude in (None, -3.0, -3.0)
    ]
    unrecoverable = [
        event(on_ground=True, baro_altitude=-INF),
        event(on_ground=None, baro_altitude=-1.0),
        event(on_ground=True, baro_altitude=-2.0, velocity=None),
    ]
    seeded_warehouse = Warehouse(spark, str(tmp_path))
    build.load_events(
        frame(spark, [event(), *recoverable, *unrecoverable]), seeded_warehouse
    )
    return seeded_warehouse


def test_recovery_resumes_after_interruption_and_is_idempotent(warehouse):
    with interrupted(BatchTable, "put_labelled"):
        repairs.recover_quarantine(warehouse)
    assert (
        collect_tuples(
            repairs.recover_quarantine(warehouse), "baro_altitude_m", "altitude_band"
        )
        == [(0.0, "ground")] * 3
    )
    assert warehouse.read(CLEAN).count() == 4
    assert collect_tuples(
        warehouse.read(REJECTED), "baro_altitude", "rejection_reason"
    ) == [
        (-1.0, "invalid_altitude"),
        (-2.0, "invalid_velocity; invalid_altitude"),
        (-INF, "invalid_altitude"),
    ]

    mtimes_before = get_file_mtimes(warehouse.root)
    repairs.recover_quarantine(warehouse)
    assert get_file_mtimes(warehouse.root) == mtimes_before


def test_recovery_raises_when_layers_do_not_reconcile(spark, warehouse):
    warehouse.table(BRONZE).put(frame(spark, [event()]), "unsplit")
    with pytest.raises(repairs.ReconciliationError):
        repairs.recover_quarantine(warehouse)


def test_compaction_reports_stats_per_date(spark, awkward_tables):
    daily_stats = upkeep.compact_raw_log(spark, awkward_tables)
    assert_same_rows(
        daily_stats.drop("output_files"),
        run_reference_sql("part_compacted_days", awkward_tables),
    )
    assert set(column(daily_stats, "output_files")) == {1}


def test_compaction_preserves_lines_distributes_duplicates_and_overwrites_output(
    spark, tmp_path
):
    source, target = (
        RawLog(spark, str(tmp_path / name)) for name in ("source", "target")
    )
    for i in range(6):
        write_log_file(tmp_path / "source", f"{i}.jsonl", [event()] * 50)

    for day in (0, 1):
        for path in (tmp_path / "source").iterdir():
            os.utime(path, (at(day * DAY).timestamp(),) * 2)
        mtimes_before = get_file_mtimes(source.folder)
        daily_stats = compaction.compact_log(source, target, part_bytes=20_000)
        assert collect_tuples(
            daily_stats, "landing_date", "source_files", "line_count"
        ) == [(date(2026, 1, 1 + day), 6, 300)]
        assert 1 < column(daily_stats, "output_files")[0] <= 4
        assert get_file_mtimes(source.folder) == mtimes_before

    rebuilt_warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    build.load_bronze(target, rebuilt_warehouse)
    assert rebuilt_warehouse.read(BRONZE).count() == 300


def test_compacting_blank_lines_returns_empty_result(spark, tmp_path):
    write_log_file(tmp_path / "source", "blank.jsonl", ["", " \t"])
    source, target = (
        RawLog(spark, str(tmp_path / name)) for name in ("source", "target")
    )
    assert compaction.compact_log(source, target).collect() == []


def test_compaction_rejects_same_source_and_target(spark, tmp_path):
    with pytest.raises(ValueError, match="own folder"):
        compaction.compact_log(
            RawLog(spark, str(tmp_path)), RawLog(spark, f"{tmp_path}/")
        )


def test_log_repair_fixes_only_topic_files_and_is_idempotent(spark, tmp_path):
    source, repaired, repaired_twice = (
        RawLog(spark, str(tmp_path / name)) for name in ("source", "repaired", "again")
    )
    topic = TableTopic(spark, str(tmp_path / "topic"))
    values = ["retried", "retried", "doubled", "lost"]
    topic.append(
        frame(
            spark,
            [make_message(*offset_value) for offset_value in enumerate(values)],
            "topic_messages",
        )
    )
    write_log_file(
        tmp_path / "source",
        "topic_a.jsonl",
        ["retried", "doubled", "doubled", "expired", "expired"],
    )
    write_log_file(tmp_path / "source", "direct_a.jsonl", ["doubled"])
    mtimes_before = get_file_mtimes(source.folder)

    repair_report = log_repair.repair_log(topic, source, repaired)
    assert collect_tuples(repair_report, "*") == [
        ("doubled", 1, 2),
        ("lost", 1, 0),
        ("retried", 2, 1),
    ]
    assert log_repair.repair_log(topic, repaired, repaired_twice).collect() == []
    assert sorted(column(repaired_twice.read(), "line_text")) == sorted(
        [*values, "expired", "expired", "doubled"]
    )
    assert get_file_mtimes(source.folder) == mtimes_before
