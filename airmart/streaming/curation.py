"""Micro-batch curation: streams that append to the bronze, clean and quarantine tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from airmart.functions.numbers import zero_if_null
from airmart.operators.frames import empty_dataframe, union_by_name
from airmart.operators.marts import LAYER_COUNTS
from airmart.plans import build
from airmart.session import run_concurrently
from airmart.sources import files
from airmart.sources.event_json import decode_with_additive_fields
from airmart.sources.inbox import BYTES_PER_BATCH
from airmart.sources.raw_log import RawLog, extract_file_name
from airmart.sources.topic import Topic, messages_to_lines, with_value_text
from airmart.sources.warehouse import BRONZE, CLEAN, REJECTED, Warehouse
from airmart.streaming.drain import ConsumerGroup, LoggedBatch, get_logged_batch
from airmart.streaming.runner import get_current_stream_id, run_stream


def curate_topic(
    topic: Topic,
    group: ConsumerGroup,
    log: RawLog,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Append each micro-batch of the topic to the raw log and the warehouse, then refresh the gold tables."""
    group.use_for(log.spark, "curation")

    def process_batch(messages: DataFrame, label: str) -> None:
        _claim_warehouse(warehouse)
        batch = get_logged_batch(group, log, label)
        if batch.is_retry:
            curate_logged_batch(log, warehouse, batch)
            return
        lines = with_value_text(messages).withColumn(
            "file_path", F.lit(log.parts_of(batch.file_name))
        )
        run_concurrently(
            warehouse.spark,
            lambda: log.write(messages_to_lines(messages), batch.file_name),
            lambda: build.add_batch(
                decode_with_additive_fields(lines, keep=["file_path"]), warehouse, label
            ),
        )
        build.refresh_gold(warehouse, label)

    return run_stream(topic.stream(), process_batch, group.checkpoint, every=every)


def curate_logged_batch(log: RawLog, warehouse: Warehouse, batch: LoggedBatch) -> None:
    """Load a micro-batch's log file into the warehouse and refresh gold, unless a full rebuild already included it."""
    _claim_warehouse(warehouse)
    if not (
        batch.is_retry and build.is_file_in_last_rebuild(warehouse, batch.file_name)
    ):
        events = decode_with_additive_fields(
            log.only(batch.file_name).read(), keep=["file_path"]
        )
        build.add_batch(events, warehouse, batch.label)
        build.refresh_gold(warehouse, batch.label)


def curate_log(
    log: RawLog,
    warehouse: Warehouse,
    checkpoint: str,
    every: str | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> StreamingQuery:
    """Watch the raw log directory and curate each completed file once. Rows keep their `file_path` for lineage."""
    events = decode_with_additive_fields(
        log.stream(bytes_per_batch), keep=["file_path"]
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        _claim_warehouse(warehouse)
        build.add_batch(batch_df, warehouse, label, lineage=["file_path"])

    return run_stream(events, process_batch, checkpoint, every=every)


def build_file_ledger(warehouse: Warehouse) -> DataFrame:
    """Return the stored row counts and latest event time for each file ingested by `curate_log`."""
    latest_event_col = "latest_event_at"
    if not warehouse.table(BRONZE).labels():
        fields = {
            "file_name": "string",
            **dict.fromkeys(LAYER_COUNTS, "bigint"),
            latest_event_col: "timestamp",
        }
        return empty_dataframe(warehouse.spark, fields)
    aggs_by_table = {
        BRONZE: [F.count("*").alias("raw_events")],
        CLEAN: [
            F.count("*").alias("clean_events"),
            F.max("observed_at").alias(latest_event_col),
        ],
        REJECTED: [F.count("*").alias("rejected_events")],
    }
    return (
        union_by_name(
            warehouse.read(table).groupBy("file_path").agg(*aggs)
            for table, aggs in aggs_by_table.items()
        )
        .groupBy(extract_file_name(col("file_path")).alias("file_name"))
        .agg(
            *(zero_if_null(F.sum(name)).alias(name) for name in LAYER_COUNTS),
            F.max(latest_event_col).alias(latest_event_col),
        )
    )


def _claim_warehouse(warehouse: Warehouse) -> None:
    """Enforce one writer stream per warehouse. A second stream would reuse batch labels and overwrite existing data."""
    files.claim_folder(
        warehouse.spark,
        warehouse.root,
        f"stream-{get_current_stream_id(warehouse.spark)}",
    )
