from pathlib import Path

import pytest

from airmart.cli import main
from airmart.queries.catalog import all_queries
from airmart.sources.warehouse import CLEAN, Warehouse
from tests.support import (
    at,
    column,
    event,
    run_reference_sql,
    make_message,
    collect_tuples,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("spark")


def run(command: str, **options) -> int:
    return main(
        [
            command,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


def test_end_to_end_from_api_snapshots_through_topic_to_sql(
    small_tables, tmp_path, capsys
):
    topic, log, warehouse = (tmp_path / name for name in ("topic", "raw", "warehouse"))
    assert (
        run("publish", input=f"{small_tables}/api_snapshots.parquet", topic=topic) == 0
    )
    assert run("drain", topic=topic, log=log, progress=tmp_path / "progress") == 0
    assert run("compact", log=log, target=tmp_path / "compacted") == 0
    assert run("build-warehouse", log=tmp_path / "compacted", warehouse=warehouse) == 0
    assert run("recover", warehouse=warehouse) == 0
    assert run("check", warehouse=warehouse, reports=tmp_path / "reports") == 0
    capsys.readouterr()
    assert (
        run(
            "sql",
            warehouse=warehouse,
            statement="SELECT raw_events FROM gold.pipeline_run_summary",
        )
        == 0
    )
    assert (
        f"|{len(run_reference_sql('ingest_snapshots_to_log', small_tables))} "
        in capsys.readouterr().out
    )


def test_failed_quality_gates_and_model_tests_set_exit_code(tmp_path, capsys):
    for name, row, exit_code in (
        ("invalid", event(velocity=None), 1),
        ("stateless", event(origin_country=None), 0),
    ):
        events_path = (
            f"{write_tables(tmp_path / name, state_events=[row])}/state_events.parquet"
        )
        assert (
            run("release-events", input=events_path, site=tmp_path / "site")
            == exit_code
        )
    assert run("build-models", warehouse=tmp_path / "site" / "warehouse") == 1
    captured = capsys.readouterr()
    assert "Release blocked by silver_has_events" in captured.err
    assert "FAIL not_null stg_aircraft_positions.origin_country (1)" in captured.out


def test_resume_and_follow_log_load_unconsumed_messages_into_clean_table(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path / "data",
        topic_messages=[
            make_message(0, event(icao24="read")),
            make_message(1, event(icao24="unread")),
        ],
        consumer_commits=[
            {
                "group_id": "sink",
                "partition_id": 0,
                "committed_offset": 1,
                "committed_at": at(0),
            }
        ],
    )
    topic = f"{data_dir}/topic_*.parquet"
    commits = f"{data_dir}/consumer_commits.parquet"
    log = tmp_path / "raw"
    warehouse = str(tmp_path / "warehouse")
    assert (
        run(
            "resume",
            topic=topic,
            commits=commits,
            group="sink",
            progress=tmp_path / "progress",
            log=log,
        )
        == 0
    )
    assert (
        run(
            "follow-log",
            log=log,
            warehouse=warehouse,
            checkpoint=tmp_path / "checkpoint",
        )
        == 0
    )
    assert column(Warehouse(spark, warehouse).read(CLEAN), "icao24") == ["unread"]


def test_incremental_updates_and_backfill_write_readable_tables(spark, tmp_path):
    events_path = f"{write_tables(tmp_path / 'data', state_events=[event(9), event(3)])}/state_events.parquet"
    topic, live_dir, daily_dir, backfill_dir = (
        tmp_path / name for name in ("topic", "live", "daily", "dated")
    )
    assert run("publish", input=events_path, topic=topic) == 0
    assert (
        run("keep-live", live_table="latest-state", topic=topic, location=live_dir) == 0
    )
    assert (
        run(
            "catch-up", mart="daily-latest-state", input=events_path, location=daily_dir
        )
        == 0
    )
    for table, location in (
        ("latest-state", live_dir),
        ("daily-latest-state", daily_dir),
    ):
        assert run("show", table=table, location=location, output=tmp_path / table) == 0
        assert collect_tuples(
            spark.read.parquet(str(tmp_path / table)), "icao24", "observed_at"
        ) == [("aa0001", at(9))]

    assert (
        run("backfill", input=events_path, location=backfill_dir, delivery="late") == 0
    )
    assert column(spark.read.parquet(str(backfill_dir)), "delivery") == ["late"] * 2


def test_every_query_is_listed_and_documented(capsys):
    assert run("queries") == 0
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    readme = Path(__file__).parents[1].joinpath("README.md").read_text()
    assert list(descriptions) == list(all_queries())
    assert [
        name
        for name, description in descriptions.items()
        if description == "None" or f"`{name}`" not in readme
    ] == []
