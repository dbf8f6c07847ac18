"""Tests for streaming jobs across restarts, micro-batch retries and late events."""

import json
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from airmart.plans import build, release, repairs, runs
from airmart.sources import dataset, files
from airmart.sources.inbox import Inbox, split_into_batches
from airmart.sources.raw_log import RawLog
from airmart.sources.topic import TableTopic
from airmart.sources.warehouse import BRONZE, GOLD, LATEST_MART, RUN_SUMMARY, Warehouse
from airmart.streaming import live_tables
from airmart.streaming.contact_sessions import ContactSessions
from airmart.streaming.curation import curate_log, build_file_ledger
from airmart.streaming.drain import (
    ConsumerGroup,
    drain_capped,
    drain_topic,
    resume_from_commits,
)
from tests.support import (
    NAN,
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


@pytest.fixture
def topic(spark, tmp_path):
    return TableTopic(spark, str(tmp_path / "topic"))


@pytest.fixture
def log(spark, tmp_path):
    return RawLog(spark, str(tmp_path / "raw"))


@pytest.fixture
def group(tmp_path):
    return ConsumerGroup("sink", str(tmp_path / "progress"))


def send_events(topic, *offsets, partition=0):
    """Append one event per offset, with the offset as its callsign."""
    messages = [
        make_message(offset, event(callsign=str(offset)), partition)
        for offset in offsets
    ]
    topic.append(frame(topic.spark, messages, "topic_messages"))


def read_logged_offsets(log) -> list[int]:
    return sorted(
        int(json.loads(line)["callsign"]) for line in column(log.read(), "line_text")
    )


def test_drain_interrupted_after_write_creates_no_duplicates(topic, group, log):
    send_events(topic, 0, 1)
    with interrupted(RawLog, "write"):
        drain_topic(topic, group, log)
    send_events(topic, 2)
    for _ in range(2):
        drain_topic(topic, group, log)
    assert read_logged_offsets(log) == [0, 1, 2]


def test_running_drain_consumes_new_messages(topic, group, log):
    send_events(topic, 0)
    query = drain_topic(topic, group, log, every="100 milliseconds")
    try:
        send_events(topic, 1)
        query.processAllAvailable()
    finally:
        query.stop()
    assert read_logged_offsets(log) == [0, 1]


def test_replay_does_not_affect_original_consumer_group(
    spark, tmp_path, topic, group, log
):
    send_events(topic, 0, 1)
    drain_topic(topic, group, log)
    mtimes_before = get_file_mtimes(log.folder), get_file_mtimes(group.checkpoint)
    replay_log = RawLog(spark, str(tmp_path / "replayed"))
    drain_topic(topic, ConsumerGroup("audit", group.progress_dir), replay_log)
    assert read_logged_offsets(replay_log) == [0, 1]
    assert (
        get_file_mtimes(log.folder),
        get_file_mtimes(group.checkpoint),
    ) == mtimes_before


def test_drain_fails_on_non_object_json_value(spark, topic, group, log):
    topic.append(
        frame(
            spark, [make_message(0, event()), make_message(1, "[1]")], "topic_messages"
        )
    )
    with pytest.raises(StreamingQueryException, match="Malformed"):
        drain_topic(topic, group, log)
    assert log.written("*") == []


def test_capped_drain_processes_only_lowest_unread_offsets(spark, topic, group, log):
    send_events(topic, 3, 9)
    send_events(topic, 1, 4, partition=1)
    topic.append(frame(spark, [make_message(10, "made-up junk")], "topic_messages"))
    with interrupted(RawLog, "write"):
        drain_capped(topic, group, log, 3)
    drain_capped(topic, group, log, 3)
    assert read_logged_offsets(log) == [1, 3, 4]
    drain_capped(topic, group, log, 1)
    assert read_logged_offsets(log) == [1, 3, 4, 9]
    with pytest.raises(ValueError, match="positive"):
        drain_capped(topic, group, log, 0)


def test_consumer_group_is_restricted_to_one_job_type(topic, group, log):
    send_events(topic, 0, 1)
    drain_capped(topic, group, log, 1)
    with pytest.raises(RuntimeError, match="belongs to"):
        drain_topic(topic, group, log)
    resume_from_commits(topic, group.commits(log.spark).read(), group, log)
    assert read_logged_offsets(log) == [0, 1]


def test_resume_commits_offsets_only_after_lines_are_written(spark, topic, group, log):
    send_events(topic, 1, 5, 6)
    send_events(topic, 2, partition=1)
    commit = {
        "group_id": "sink",
        "partition_id": 0,
        "committed_offset": 4,
        "committed_at": at(0),
    }
    commits = frame(spark, [commit], "consumer_commits")
    with interrupted(RawLog, "write"):
        resume_from_commits(topic, commits, group, log)
    assert group.commits(spark).labels() == []

    for _ in range(2):
        resume_from_commits(topic, commits, group, log)
    new_commits = group.commits(spark).read()
    assert collect_tuples(new_commits, "partition_id", "committed_offset") == [
        (0, 7),
        (1, 3),
    ]

    resume_from_commits(
        topic,
        new_commits,
        ConsumerGroup("sink", f"{group.progress_dir}-elsewhere"),
        log,
    )
    assert read_logged_offsets(log) == [2, 5, 6]


def test_resume_continues_from_capped_drain_offsets(spark, topic, group, log):
    no_commits = frame(spark, [], "consumer_commits")
    send_events(topic, 0, 1)
    resume_from_commits(topic, no_commits, group, log)
    send_events(topic, 2, 3)
    drain_capped(topic, group, log, 1)
    resume_from_commits(topic, no_commits, group, log)
    assert read_logged_offsets(log) == [0, 1, 2, 3]

    send_events(topic, 4)
    with interrupted(RawLog, "write"):
        resume_from_commits(topic, no_commits, group, log)
    drain_capped(topic, group, log, 1)
    resume_from_commits(topic, no_commits, group, log)
    assert read_logged_offsets(log) == [0, 1, 2, 3, 4]


def test_backlog_drains_fully_in_multiple_committed_batches(topic, group, log):
    for offset in range(3):
        send_events(topic, offset)
    drain_topic(replace(topic, bytes_per_batch=3000), group, log)
    assert read_logged_offsets(log) == [0, 1, 2]
    assert (
        len(log.written("*"))
        == len(list(Path(group.checkpoint, "commits").glob("[0-9]*")))
        >= 3
    )


@pytest.mark.parametrize(
    "rebuild",
    [lambda workspace: build.rebuild_gold(workspace.warehouse), runs.full_run],
)
def test_rebuild_between_interruption_and_retry_creates_no_duplicates(
    spark, tmp_path, topic, rebuild
):
    workspace = release.Site(spark, str(tmp_path / "site"))
    send_events(topic, 0, 1)
    with interrupted(build, "add_batch"):
        release.follow_topic(topic, workspace)
    rebuild(workspace)
    send_events(topic, 2)
    assert (
        release.release_topic(topic, workspace)["metrics"]["raw_events"]
        == workspace.warehouse.read(BRONZE).count()
        == 3
    )


def test_events_from_interrupted_catch_up_are_counted_in_next_run(
    spark, tmp_path, topic
):
    workspace = release.Site(spark, str(tmp_path / "site"))
    no_commits = frame(spark, [], "consumer_commits")
    send_events(topic, 0, 1)
    with interrupted(RawLog, "write"):
        runs.run_catch_up(topic, no_commits, workspace)
    runs.full_run(workspace)
    send_events(topic, 2)
    runs.run_catch_up(topic, no_commits, workspace)
    history = workspace.warehouse.read(runs.RUN_HISTORY)
    assert collect_tuples(
        history, "run_no", "new_events", "changed_aircraft", "raw_events"
    ) == [(1, 2, 1, 2), (2, 1, 1, 3)]


def test_batch_writes_only_affected_aircraft_and_marts_match_full_rebuild(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(build, "FOLD_AFTER", 2)
    warehouse = Warehouse(spark, str(tmp_path))

    def process_batch(label, events):
        build.add_batch(frame(spark, events), warehouse, label)
        build.refresh_gold(warehouse, label)

    process_batch("v0", [event(icao24=f"a{i}") for i in range(20)])
    for _ in range(2):
        process_batch(
            "v1",
            [
                event(9, icao24="a7", origin_country=None, on_ground=True),
                event(velocity=None),
            ],
        )
    for table in ("state/aircraft_activity/*", "gold/mart_aircraft_latest_state"):
        assert set(
            column(spark.read.parquet(f"{tmp_path}/{table}/batch=v1"), "icao24")
        ) == {"a7"}
    assert_same_rows(warehouse.sql(f"TABLE {LATEST_MART}"), warehouse.read(LATEST_MART))

    process_batch(
        "v2", [event(5, icao24="a7", origin_country="Y"), event(icao24="new")]
    )
    assert warehouse.table(LATEST_MART).labels() == ["base"]
    incremental_rows = {
        name: collect_records(warehouse.read(name).drop("completed_at"))
        for name in GOLD
    }
    build.rebuild_gold(warehouse)
    for name, rows in incremental_rows.items():
        assert_same_rows(rows, warehouse.read(name).drop("completed_at"))


def test_streaming_warehouse_resumes_after_interruption_and_batch_rebuild(
    spark, tmp_path, topic
):
    root = str(tmp_path / "site")
    send_events(topic, 0, 1)
    with interrupted(build, "refresh_gold"):
        release.follow_topic(topic, release.Site(spark, root))
    workspace = release.Site(spark, root)
    release.follow_topic(topic, workspace)
    assert column(workspace.warehouse.read(RUN_SUMMARY), "clean_events") == [2]

    build.build_warehouse(workspace.log, workspace.warehouse)
    send_events(topic, 2)
    assert (
        release.release_topic(topic, release.Site(spark, root))["metrics"][
            "clean_events"
        ]
        == 3
    )
    assert read_logged_offsets(workspace.log) == [0, 1, 2]

    with pytest.raises(StreamingQueryException, match="belongs to stream-"):
        release.follow_topic(topic, workspace, group="intruder")


def test_each_completed_file_is_curated_exactly_once(spark, tmp_path, log):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    checkpoint = str(tmp_path / "progress")
    write_log_file(
        tmp_path / "raw",
        "a.jsonl",
        [event(), event(5, on_ground=True, baro_altitude=None)],
    )
    write_log_file(tmp_path / "raw", "b.jsonl.part", [event(velocity=None)])
    with interrupted(build, "add_batch"):
        curate_log(log, warehouse, checkpoint)
    (tmp_path / "raw" / "b.jsonl.part").rename(tmp_path / "raw" / "b.jsonl")
    curate_log(log, warehouse, checkpoint)
    assert collect_tuples(build_file_ledger(warehouse), "*") == [
        ("a.jsonl", 2, 1, 1, at(0)),
        ("b.jsonl", 1, 0, 1, None),
    ]

    repairs.recover_quarantine(warehouse)
    assert collect_tuples(build_file_ledger(warehouse), "*") == [
        ("a.jsonl", 2, 2, 0, at(5)),
        ("b.jsonl", 1, 0, 1, None),
    ]


@pytest.mark.parametrize(
    ("kind", "name"),
    [
        (live_tables.CountryWindows, "stream_country_windows"),
        (ContactSessions, "stream_contact_sessions"),
    ],
)
def test_retried_batch_of_landed_events_is_counted_once(
    spark, awkward_tables, tmp_path, kind, name
):
    inbox = Inbox(spark, str(tmp_path / "inbox"), dataset.STATE_EVENT_SCHEMA)
    batches = split_into_batches(
        dataset.state_events(spark, awkward_tables), col("landed_at"), 3
    )
    result = run_stream_with_retry(
        kind, inbox, Inbox.stream, batches, str(tmp_path / "live")
    )
    assert_same_rows(result, run_reference_sql(name, awkward_tables))


def run_stream_with_retry(table_cls, inbox, read_stream, batches, location):
    """Stream three batches into a live table, interrupting the second after its write but before its commit."""
    first, second, third = batches
    inbox.append(first)
    table_cls(inbox.spark, location).follow(read_stream(inbox))
    inbox.append(second)
    with interrupted(files, "swap_partitions"):
        table_cls(inbox.spark, location).follow(read_stream(inbox))
    inbox.append(third)
    table_cls(inbox.spark, location).follow(read_stream(inbox))
    return table_cls(inbox.spark, location).read()


def count_updated_state_rows(query) -> int:
    return sum(
        state.numRowsUpdated
        for progress in query.recentProgress
        for state in progress.stateOperators
    )


def test_batch_updates_only_affected_altitude_mart_state(spark, tmp_path):
    inbox = Inbox(spark, str(tmp_path / "inbox"), dataset.STATE_EVENT_SCHEMA)
    mart = live_tables.AltitudeDistribution(spark, str(tmp_path / "live"))
    inbox.append(
        frame(spark, [event(icao24=f"a{i}", on_ground=i < 5) for i in range(20)])
    )
    mart.follow(inbox.stream())
    inbox.append(
        frame(
            spark,
            [event(icao24="a19", velocity=0.0), event(icao24="a0", velocity=30.0)],
        )
    )
    assert count_updated_state_rows(mart.follow(inbox.stream())) == 3
    assert collect_tuples(mart.read(), "*") == [
        ("ground", 5, 5, 360.0),
        ("medium", 17, 16, 324.0),
    ]


def test_deduplicates_without_streaming_state_or_scanning_other_date_partitions(
    spark, tmp_path
):
    inbox = Inbox(spark, str(tmp_path / "inbox"), dataset.STATE_EVENT_SCHEMA)
    distinct_positions = live_tables.DistinctPositions(spark, str(tmp_path / "live"))
    # This deliberately corrupt file would fail any batch that scanned its date partition.
    corrupt_file = (
        tmp_path / "live/table/event_date=2020-01-01/delivery=old/part-0.parquet"
    )
    corrupt_file.parent.mkdir(parents=True)
    corrupt_file.write_text("no Parquet")
    for zero in (0.0, -0.0):
        inbox.append(
            frame(
                spark, [event(vertical_rate=zero, true_track=NAN, callsign=None)] * 100
            )
        )
        assert count_updated_state_rows(distinct_positions.follow(inbox.stream())) == 0
    corrupt_file.unlink()
    assert distinct_positions.read().count() == 1


def test_late_event_merges_two_sessions(spark, tmp_path):
    inbox = Inbox(spark, str(tmp_path / "inbox"), dataset.STATE_EVENT_SCHEMA)
    sessions = ContactSessions(spark, str(tmp_path / "live"))

    def ingest_and_collect_sessions(*seconds):
        inbox.append(frame(spark, map(event, seconds)))
        sessions.follow(inbox.stream())
        return sorted(
            collect_tuples(sessions.read(), "started_at", "ended_at", "position_events")
        )

    assert ingest_and_collect_sessions(0, 1800) == [
        (at(0), at(0), 1),
        (at(1800), at(1800), 1),
    ]
    assert ingest_and_collect_sessions(900, -900) == [(at(-900), at(1800), 4)]
