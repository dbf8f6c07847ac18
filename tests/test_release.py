"""Test warehouse builds, data quality gates and publishing."""

import csv
import json
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from airmart.operators import quality
from airmart.plans import build, gates, models, release, runs
from airmart.schema import CLEAN_FIELDS
from airmart.sources.warehouse import (
    ALTITUDE_MART,
    BRONZE,
    CLEAN,
    GOLD,
    LATEST_MART,
    PUBLISHED,
    REJECTED,
    Warehouse,
)
from tests.support import (
    NAN,
    assert_same_rows,
    at,
    event,
    frame,
    get_file_mtimes,
    collect_tuples,
    write_log_file,
)

INVALID_OVERRIDES = [
    {"latitude": 91.0},
    {"icao24": ""},
    {"velocity": None},
    {"baro_altitude": -5.0},
    {"observed_at": None},
]


def make_fleet_events(count: int) -> list[dict]:
    """Generate events for 40 aircraft, 7 countries and all 4 altitude bands. The first few each have one invalid field."""
    return [
        event(
            index,
            icao24=f"{index % 40:06x}",
            origin_country=f"country {index % 40 % 7}",
            baro_altitude=index % 40 * 300.0,
            on_ground=index % 40 == 0,
        )
        | (INVALID_OVERRIDES[index] if index < len(INVALID_OVERRIDES) else {})
        for index in range(count)
    ]


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory):
    workspace = release.Site(spark, str(tmp_path_factory.mktemp("site")))
    release.release_events(
        frame(spark, [event(icao24="gone", origin_country="gone")]), workspace
    )
    release.release_events(frame(spark, make_fleet_events(500)), workspace)
    return workspace


def read_exported_csv(workspace, export_name: str) -> list[dict]:
    part_files = sorted(Path(workspace.export_dir, f"{export_name}.csv").glob("part-*"))
    return [
        row
        for part_file in part_files
        for row in csv.DictReader(part_file.read_text().splitlines())
    ]


def test_quality_report_covers_only_latest_release(site):
    report = json.loads(Path(site.report_dir, "data_quality_report.json").read_text())
    assert list(report) == [
        "generated_at",
        "status",
        "checks",
        "metrics",
        "mart_row_counts",
    ]
    assert [check["status"] for check in (report, *report["checks"])] == ["PASS"] * 10
    assert list(report["metrics"].values()) == [500, 495, 5, 40, 7, 4, 99.0]
    assert sorted(report["mart_row_counts"].values()) == [4, 7, 40]
    assert (
        "| raw_events_reconciled | PASS | 0 |"
        in Path(site.report_dir, "data_quality_report.md").read_text()
    )


def test_exports_have_headers_and_expected_sort_order(site):
    assert [
        len(read_exported_csv(site, build.export_name(table))) for table in GOLD
    ] == [7, 4, 40, 1]
    country_counts = [
        (int(row["aircraft_count"]), int(row["position_events"]))
        for row in read_exported_csv(site, "mart_country_airspace")
    ]
    band_counts = [
        int(row["position_events"])
        for row in read_exported_csv(site, "mart_altitude_distribution")
    ]
    assert country_counts == sorted(country_counts, reverse=True)
    assert band_counts == sorted(band_counts, reverse=True)
    assert list(read_exported_csv(site, "mart_aircraft_latest_state")[0]) == list(
        CLEAN_FIELDS
    )


def test_registered_warehouse_is_queryable_with_sql(spark, site):
    site.warehouse.register()
    assert (
        spark.sql(f"SELECT count(DISTINCT rejection_reason) FROM {REJECTED}").first()[0]
        == 5
    )
    assert spark.table(CLEAN).columns == list(CLEAN_FIELDS)


def test_quality_checks_do_not_modify_tables(spark, site, tmp_path):
    mtimes_before = get_file_mtimes(site.warehouse.root)
    gates.check_warehouse(Warehouse(spark, site.warehouse.root), str(tmp_path))
    assert get_file_mtimes(site.warehouse.root) == mtimes_before


def corrupt_one_row(column_name: str, value):
    def corrupt(df):
        return df.withColumn(
            column_name,
            F.when(F.col("observed_at") == at(60), value).otherwise(F.col(column_name)),
        )

    return corrupt


@pytest.mark.parametrize(
    ("table", "damage", "failures"),
    [
        (
            CLEAN,
            lambda df: df.limit(0),
            {"silver_has_events": 1, "raw_events_reconciled": 495},
        ),
        (CLEAN, corrupt_one_row("icao24", ""), {"icao24_present": 1}),
        (CLEAN, corrupt_one_row("latitude", NAN), {"valid_coordinates": 1}),
        (CLEAN, corrupt_one_row("longitude", None), {}),
        (CLEAN, corrupt_one_row("speed_kmh", 1400.01), {"valid_speed": 1}),
        (CLEAN, corrupt_one_row("baro_altitude_m", -1.0), {"valid_altitude": 1}),
        (CLEAN, corrupt_one_row("altitude_band", "orbit"), {"altitude_band_known": 1}),
        (REJECTED, lambda df: df.limit(3), {"raw_events_reconciled": 2}),
        (LATEST_MART, lambda df: df.union(df.limit(1)), {"latest_state_unique": 1}),
        (ALTITUDE_MART, lambda df: df.limit(0), {"gold_marts_have_rows": 1}),
    ],
)
def test_corrupted_data_fails_only_expected_quality_checks(
    site, table, damage, failures
):
    tables = {name: site.warehouse.read(name) for name in PUBLISHED}
    report = quality.build_quality_report(
        tables | {table: damage(tables[table])}
    ).first()
    assert {
        check.name: check.failed_rows
        for check in report.checks
        if check.status == "FAIL"
    } == failures
    assert report.status == ("FAIL" if failures else "PASS")


def test_blocked_release_writes_quality_report_but_no_exports(spark, tmp_path):
    workspace = release.Site(spark, str(tmp_path))
    with pytest.raises(gates.ReleaseBlocked, match="silver_has_events"):
        release.release_events(
            frame(spark, make_fleet_events(len(INVALID_OVERRIDES))), workspace
        )
    assert (
        gates.read_quality_report(spark, workspace.report_dir).first().status == "FAIL"
    )
    assert not Path(workspace.export_dir).exists()


def test_malformed_line_aborts_release_before_writing_tables(spark, tmp_path):
    workspace = release.Site(spark, str(tmp_path))
    # The JSON record is intentionally truncated.
    write_log_file(Path(workspace.log.folder), "bad.jsonl", ['{"icao24": '])
    with pytest.raises(Exception, match="Malformed"):
        release.release_events(frame(spark, [event()]), workspace)
    assert not list(tmp_path.rglob("batch=*/*.parquet"))
    assert not Path(workspace.report_dir).exists()


def test_write_task_retries_do_not_lose_or_duplicate_events(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("Lost on purpose")

    events_df = frame(spark, make_fleet_events(500)).repartition(4)
    report = release.release_events(
        events_df.mapInArrow(fail_first_attempt, events_df.schema),
        release.Site(spark, str(tmp_path)),
    )
    assert list(report["metrics"].values()) == [500, 495, 5, 40, 7, 4, 99.0]


@pytest.mark.parametrize(
    "job",
    [
        lambda warehouse: gates.check_warehouse(warehouse, warehouse.root),
        models.build_models,
        Warehouse.register,
    ],
)
def test_missing_warehouse_raises_file_not_found(spark, tmp_path, job):
    with pytest.raises(FileNotFoundError):
        job(Warehouse(spark, str(tmp_path)))


def test_models_match_marts_and_staging_does_not_copy_data(spark, site):
    for _ in range(2):
        models.build_models(site.warehouse)
    distribution_df = models.read_model(site.warehouse, models.ALTITUDE_DISTRIBUTION)
    assert_same_rows(distribution_df, site.warehouse.read(ALTITUDE_MART))
    assert sorted(spark.table(models.STAGING).inputFiles()) == sorted(
        site.warehouse.read(CLEAN).inputFiles()
    )
    assert (
        collect_tuples(models.model_test_results(site.warehouse), "status")
        == [("PASS",)] * 10
    )


def test_new_session_reads_named_logs_typed_fields_and_current_staging_view(
    spark, tmp_path
):
    workspace = release.Site(spark, str(tmp_path))
    for log_name, count in (("first", 9), ("second", 2), ("first", 1)):
        release.land_feeds(
            {log_name: frame(spark, [event(icao24=log_name)] * count)}, workspace
        )
    write_log_file(Path(workspace.log.folder), "outside.jsonl", [event(squawk="7700")])
    build.build_warehouse(workspace.log, workspace.warehouse, typed_fields=True)
    models.build_models(workspace.warehouse)
    summaries_df = runs.summaries_by_log(workspace.warehouse, ["none"])
    assert collect_tuples(summaries_df, "log_name", "raw_events") == [
        ("first", 1),
        ("none", 0),
        ("outside.jsonl", 1),
        ("second", 2),
    ]

    workspace.warehouse.table(CLEAN).put(
        workspace.warehouse.read(CLEAN).limit(1), "later"
    )
    mtimes_before = get_file_mtimes(workspace.warehouse.root)
    reopened_warehouse = Warehouse(spark.newSession(), workspace.warehouse.root)
    result_df = reopened_warehouse.sql(
        f"SELECT (SELECT max(squawk) FROM {BRONZE}), (SELECT count(*) FROM {models.STAGING})"
    )
    assert tuple(result_df.first()) == ("7700", 5)
    assert get_file_mtimes(workspace.warehouse.root) == mtimes_before


def test_column_tests_count_failing_rows_or_distinct_values(spark):
    df = spark.createDataFrame(
        [(band,) for band in ("low", "odd", "odd", "odd", None, None)], "band string"
    )
    tests = [
        quality.not_null("band"),
        quality.unique("band"),
        quality.accepted_values("band", ["low"]),
    ]
    results_df = quality.column_test_results({"model": df}, {"model": tests})
    assert collect_tuples(results_df, "test_name", "failures") == [
        ("accepted_values", 1),
        ("not_null", 2),
        ("unique", 1),
    ]
