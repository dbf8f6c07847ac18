"""Queries that build, validate, release and export the warehouse."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airmart.operators import additive_fields, curation, marts, typed_fields
from airmart.operators.frames import union_by_name
from airmart.plans import build, gates, models, release, runs
from airmart.queries.curated import clean_positions
from airmart.queries.replay import replay_log, replay_messages
from airmart.schema import CLEAN_FIELDS, EVENT_FIELDS, SUMMARY_FIELDS, to_ddl
from airmart.scratch import materialize, scratch_dir
from airmart.session import run_concurrently
from airmart.sources import dataset
from airmart.sources.csv_files import read_csv
from airmart.sources.snapshots import parse_snapshot_events
from airmart.sources.warehouse import (
    ALTITUDE_MART,
    BRONZE,
    CLEAN,
    COUNTRY_MART,
    LATEST_MART,
    REJECTED,
    RUN_SUMMARY,
    Warehouse,
)

logger = logging.getLogger(__name__)


def load_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every completed raw file into bronze, and return the stored events."""
    warehouse = create_scratch_workspace(spark).warehouse
    replay_log(spark, data_dir, lambda log: build.load_bronze(log, warehouse))
    return warehouse.read(BRONZE).select(*EVENT_FIELDS)


def carry_additive_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and split the raw files, and report how fields outside the event schema propagate through the layers."""
    warehouse = create_scratch_workspace(spark).warehouse
    replay_log(spark, data_dir, lambda log: build.load_bronze(log, warehouse))
    build.split_bronze(warehouse)
    return additive_fields.count_field_usage(
        warehouse.read(BRONZE), warehouse.read(REJECTED)
    )


def type_additive_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and split the raw files with a typed column for each additive field, and profile those columns."""
    warehouse = create_scratch_workspace(spark).warehouse
    replay_log(
        spark,
        data_dir,
        lambda log: build.load_bronze(log, warehouse, typed_fields=True),
    )
    build.split_bronze(warehouse)
    return typed_fields.profile_typed_fields(
        warehouse.read(BRONZE), warehouse.read(REJECTED)
    )


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and export the full warehouse from the raw files, and return its stored run summary."""
    workspace = create_scratch_workspace(spark)
    summary = replay_log(
        spark,
        data_dir,
        lambda log: build.build_warehouse(
            log, workspace.warehouse, workspace.export_dir
        ),
    )
    return summary.drop("completed_at")


def check_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse from `state_events`, run the quality gates, and return the results from the quality report."""
    workspace = create_scratch_workspace(spark)
    build.load_events(dataset.state_events(spark, data_dir), workspace.warehouse)
    build.rebuild_gold(workspace.warehouse)
    return gate_report(workspace)


def export_marts_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the gold tables of `state_events` as CSV, and return the latest-state export read back."""
    events = dataset.state_events(spark, data_dir)
    export_dir = create_scratch_workspace(spark).export_dir
    rollup = materialize(marts.roll_up(curation.clean_events(events)))
    build.export_tables(
        build.gold_tables(rollup, marts.run_summary_from_events(events, rollup)),
        export_dir,
    )
    return read_csv(
        spark, export_dir, build.export_name(LATEST_MART), to_ddl(CLEAN_FIELDS)
    )


def release_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an end-to-end release of `state_events`, and return the quality report even if the release is blocked."""
    workspace = create_scratch_workspace(spark)
    with _suppress_release_blocked():
        release.release_events(dataset.state_events(spark, data_dir), workspace)
    return gates.flatten_quality_report(
        gates.read_quality_report(spark, workspace.report_dir)
    )


def release_from_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release `api_snapshots` from end to end, and return the stored latest-state mart."""
    workspace = create_scratch_workspace(spark)
    with _suppress_release_blocked():
        release.release_snapshots(dataset.api_snapshots(spark, data_dir), workspace)
    return workspace.warehouse.read(LATEST_MART)


def release_from_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the topic in three micro-batches, release the result, and return the stored country mart."""
    workspace = create_scratch_workspace(spark)
    replay_messages(
        spark, data_dir, lambda topic: release.follow_topic(topic, workspace), count=3
    )
    with _suppress_release_blocked():
        release.publish(workspace)
    return marts.sort_country_mart(workspace.warehouse.read(COUNTRY_MART))


def release_from_all_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release events, API snapshots and the topic from one raw directory, and return per-feed and overall summaries."""
    workspace = create_scratch_workspace(spark)
    snapshots = {
        "snapshots": parse_snapshot_events(dataset.api_snapshots(spark, data_dir))
    }
    events = dataset.state_events(spark, data_dir)
    topic = dataset.archived_topic(spark, data_dir)
    feeds = {"events": events, **snapshots, "topic": topic}
    release.land_feeds(feeds, workspace)
    with _suppress_release_blocked():
        release.release_feeds(snapshots, workspace)
    totals = workspace.warehouse.read(RUN_SUMMARY).select(
        F.lit("all").alias("log_name"), *SUMMARY_FIELDS
    )
    status = (
        gates.read_quality_report(spark, workspace.report_dir).select("status").scalar()
    )
    return (
        runs.summaries_by_log(workspace.warehouse, list(feeds))
        .union(totals)
        .withColumn("status", status)
    )


def catch_up_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build from the raw files, run two incremental loads from `consumer_commits`, and return the run history."""
    workspace = create_scratch_workspace(spark)
    workspace.log.restore(dataset.raw_log_lines(spark, data_dir))
    with _suppress_release_blocked():
        runs.full_run(workspace)
    for _ in range(2):
        with _suppress_release_blocked():
            runs.run_catch_up(
                dataset.archived_topic(spark, data_dir),
                dataset.consumer_commits(spark, data_dir),
                workspace,
            )
    return workspace.warehouse.read(runs.RUN_HISTORY).drop("completed_at")


def query_published_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a warehouse and its models from `state_events`, and query the tables by name in a new session."""
    warehouse = create_scratch_workspace(spark).warehouse
    build.load_events(dataset.state_events(spark, data_dir), warehouse)
    run_concurrently(
        spark,
        partial(build.rebuild_gold, warehouse),
        partial(models.build_models, warehouse),
    )
    session = spark.newSession()
    Warehouse(session, warehouse.root).register()

    def read_in_scan_order(name: str, group_column: str) -> DataFrame:
        row_no = (
            F.row_number()
            .over(Window.partitionBy("table_name").orderBy("arrival"))
            .cast("long")
        )
        mart = session.table(name).withColumns(
            {"table_name": F.lit(name), "arrival": F.monotonically_increasing_id()}
        )
        return mart.select(
            "table_name", group_column, row_no, "position_events", "aircraft_count"
        )

    def compute_totals(name: str) -> DataFrame:
        return session.table(name).agg(
            F.lit(name), F.lit(None), F.lit(1), F.count("*"), F.count_distinct("icao24")
        )

    results = [
        read_in_scan_order(COUNTRY_MART, "origin_country"),
        read_in_scan_order(ALTITUDE_MART, "altitude_band"),
    ]
    results += map(compute_totals, (models.STAGING, models.LATEST_STATE, LATEST_MART))
    return union_by_name(
        df.toDF(
            "table_name", "group_name", "row_no", "position_events", "aircraft_count"
        )
        for df in results
    )


def build_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the analytics models on the stored clean table, and return the ranked latest-state model."""
    return models.read_model(
        _build_warehouse_with_models(spark, data_dir), models.LATEST_STATE
    )


def test_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the analytics models, and return the result of each declared data test."""
    return models.model_test_results(_build_warehouse_with_models(spark, data_dir))


def create_scratch_workspace(spark: SparkSession) -> release.Site:
    """Create an empty release workspace in a scratch directory."""
    return release.Site(spark, scratch_dir(spark, "site"))


def gate_report(site: release.Site) -> DataFrame:
    """Run the quality gates on a workspace's warehouse, and return the stored results whether or not they pass."""
    with _suppress_release_blocked():
        gates.check_warehouse(site.warehouse, site.report_dir)
    return gates.gate_results(
        gates.read_quality_report(site.warehouse.spark, site.report_dir)
    )


def _build_warehouse_with_models(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = create_scratch_workspace(spark).warehouse
    warehouse.table(CLEAN).replace(clean_positions(spark, data_dir))
    models.build_models(warehouse)
    return warehouse


@contextmanager
def _suppress_release_blocked() -> Iterator[None]:
    """Log and suppress `ReleaseBlocked`. A blocked release exports nothing, but its stored data is queryable."""
    try:
        yield
    except gates.ReleaseBlocked as error:
        logger.warning("%s", error)
