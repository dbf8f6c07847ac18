"""Incremental table maintenance: upserts, backfills, compaction and repairs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airmart.functions.instants import DAY_S, period_number, period_start
from airmart.plans import build, compaction, incremental, log_repair, repairs
from airmart.queries.replay import replay_log
from airmart.queries.warehouse import create_scratch_workspace
from airmart.scratch import scratch_dir
from airmart.sources.dataset import archived_topic, raw_log_lines, state_events
from airmart.sources.raw_log import RawLog
from airmart.sources.warehouse import CLEAN, Warehouse


def upsert_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each landing day into the latest-state mart, and return it with the history of each row's writes."""
    mart = incremental.LatestStateMart(spark, scratch_dir(spark, "latest-state"))
    mart.catch_up(state_events(spark, data_dir))
    return mart.read()


def incremental_country_airspace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the country mart for each ingestion date, and return every published version."""
    history = incremental.CountryMartHistory(
        spark, scratch_dir(spark, "country-history")
    )
    history.catch_up(state_events(spark, data_dir))
    return history.read()


def backfill_late_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the last ingestion date into a clean table partitioned by event date, and return the impact per date."""
    events = state_events(spark, data_dir)
    last_day = events.agg(period_number(F.max("landed_at"), DAY_S)).first()[0]
    is_late = F.col("landed_at") >= period_start(F.lit(last_day).cast("long"), DAY_S)
    table = repairs.PartitionedPositionsTable(
        spark, scratch_dir(spark, "dated-positions")
    )
    table.add_delivery(events.filter(~is_late), "history")
    table.add_delivery(events.filter(is_late), "late")
    return table.effect_of("late")


def recover_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess quarantined ground events with missing or negative altitudes, and return the recovered rows."""
    warehouse = Warehouse(spark, scratch_dir(spark, "warehouse"))
    build.load_events(state_events(spark, data_dir), warehouse)
    return repairs.recover_quarantine(warehouse)


def compact_raw_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the raw log into a few large files per ingestion date, and return a summary for each date."""
    target_log = RawLog(spark, scratch_dir(spark, "compacted"))
    log_lines = raw_log_lines(spark, data_dir)
    return replay_log(
        spark, data_dir, lambda log: compaction.compact_log(log, target_log, log_lines)
    )


def repair_log_from_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore lost messages and deduplicate the raw log, rebuild the warehouse, and return the impact per country."""
    topic = archived_topic(spark, data_dir)
    workspace = create_scratch_workspace(spark)
    corrections = replay_log(
        spark, data_dir, lambda log: log_repair.repair_log(topic, log, workspace.log)
    )
    build.build_warehouse(workspace.log, workspace.warehouse)
    return log_repair.repair_impact_by_country(
        corrections, workspace.warehouse.read(CLEAN)
    )
