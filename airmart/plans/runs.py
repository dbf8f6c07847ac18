"""Scheduled pipeline runs for a release workspace. Each appends a row to the warehouse's run history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from airmart.operators import curation, marts
from airmart.plans import build, gates, release
from airmart.schema import SUMMARY_FIELDS
from airmart.scratch import materialize, releasing_stages
from airmart.sources.raw_log import extract_file_name, extract_log_name
from airmart.sources.tables import KeyedTable, format_version_label
from airmart.sources.topic import Topic
from airmart.sources.warehouse import BRONZE, LATEST_MART, RUN_SUMMARY, Warehouse
from airmart.streaming.curation import curate_logged_batch
from airmart.streaming.drain import (
    DEFAULT_GROUP,
    ConsumerGroup,
    LoggedBatch,
    resume_from_commits,
)

RUN_HISTORY = "gold.pipeline_run_history"


def full_run(site: release.Site) -> dict:
    """Rebuild the warehouse from the raw log, publish it and record the run. Returns the quality report."""
    build.build_warehouse(site.log, site.warehouse)
    return _publish_and_record(site)


def run_catch_up(
    topic: Topic, commits: DataFrame, site: release.Site, group: str = DEFAULT_GROUP
) -> dict:
    """Ingest a consumer group's unread messages into the raw log and warehouse, then publish and record the run.

    The group resumes from the offsets in `commits` or from where its last run ended. Earlier messages and raw files
    are not read.
    """

    def curate_batch(batch: LoggedBatch) -> None:
        curate_logged_batch(site.log, site.warehouse, batch)

    resume_from_commits(
        topic,
        commits,
        ConsumerGroup(group, site.progress_dir),
        site.log,
        then=curate_batch,
    )
    return _publish_and_record(site)


def summaries_by_log(warehouse: Warehouse, log_names: list[str]) -> DataFrame:
    """Return a run summary of the bronze rows per `log_name`. Logs in `log_names` get a row even if they are empty."""
    bronze = warehouse.read(BRONZE)
    log_name = extract_log_name(extract_file_name(col("file_path"))).alias("log_name")
    counts = (
        bronze.groupBy("file_path")
        .agg(F.count("*").alias("raw_events"))
        .select(log_name, "raw_events")
    )
    expected = warehouse.spark.range(1).select(
        F.explode(F.lit(log_names).cast("array<string>")).alias("log_name")
    )
    clean = (
        curation.clean_events(bronze, keep=["file_path"])
        .groupBy("file_path", *marts.ACTIVITY_GRAIN)
        .count()
    )
    activity = clean.select(
        log_name, *marts.ACTIVITY_GRAIN, col("count").alias("position_events")
    )
    return marts.run_summaries_by_key(
        "log_name", counts.unionByName(expected, allowMissingColumns=True), activity
    )


def _publish_and_record(site: release.Site) -> dict:
    """Publish and record the run. If a quality gate fails, record the run and re-raise `ReleaseBlocked`."""
    try:
        report = release.publish(site)
    except gates.ReleaseBlocked as error:
        _record_run(site.warehouse, error.evidence["status"])
        raise
    _record_run(site.warehouse, report["status"])
    return report


@releasing_stages()
def _record_run(warehouse: Warehouse, status: str) -> None:
    """Append a history row with changes since the last recorded run, including those made by interrupted runs."""
    history = warehouse.table(RUN_HISTORY)
    recorded_states = KeyedTable(
        warehouse.spark, f"{warehouse.root}/state/recorded_latest_state", ["icao24"]
    )
    prev_labels = history.labels()
    label = format_version_label(len(prev_labels) + 1)
    changed_states = warehouse.read(LATEST_MART)
    prev_event_count = 0
    if prev_labels:
        changed_states = changed_states.subtract(recorded_states.read_before(label))
        prev_event_count = history.read(prev_labels[-1]).first()["raw_events"]
    changed_states = materialize(changed_states)
    recorded_states.upsert(changed_states, label)
    run_record = warehouse.read(RUN_SUMMARY).select(
        F.lit(len(prev_labels) + 1).alias("run_no"),
        (col("raw_events") - prev_event_count).alias("new_events"),
        F.lit(changed_states.count()).cast("long").alias("changed_aircraft"),
        *SUMMARY_FIELDS,
        F.lit(status).alias("status"),
        F.current_timestamp().alias("completed_at"),
    )
    history.put(run_record, label)
