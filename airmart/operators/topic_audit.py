"""Audits of the topic and its consumers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from airmart.functions.json_text import try_parse_object
from airmart.functions.numbers import zero_if_null
from airmart.functions.text import fingerprint
from airmart.operators.frames import union_by_name
from airmart.operators.sequences import (
    OFFSETS_PER_SLICE,
    offset_ordering,
    consecutive_pairs,
)
from airmart.scratch import materialize
from airmart.sources.topic import MESSAGE_POSITION, message_key


def partition_audit(messages: DataFrame) -> DataFrame:
    """Report volume, offset gaps, duplicate values, mismatched keys and out-of-order timestamps per partition."""
    payload = try_parse_object(
        col("message_value").cast("string"), "struct<icao24 string>"
    )
    row_count = F.count("*")
    first_offset = F.min("message_offset")
    last_offset = F.max("message_offset")
    partition_stats = (
        messages.select("*", F.inline(F.array(payload)))
        .groupBy("partition_id")
        .agg(
            row_count.alias("messages"),
            F.sum(F.octet_length("message_value")).alias("value_bytes"),
            first_offset.alias("first_offset"),
            last_offset.alias("last_offset"),
            (last_offset - first_offset - (row_count - 1)).alias("skipped_offsets"),
            (row_count - F.count_distinct(fingerprint("message_value"))).alias(
                "repeated_values"
            ),
            F.count_if(
                ~col("message_key").eqNullSafe(message_key(col("icao24")))
            ).alias("wrong_keys"),
        )
    )
    timestamps = messages.select(*MESSAGE_POSITION, "sent_at")
    out_of_order_counts = (
        consecutive_pairs(
            timestamps,
            offset_ordering("partition_id"),
            col("sent_at") < col("previous.sent_at"),
        )
        .groupBy("partition_id")
        .agg(row_count.alias("time_reversals"))
    )
    return partition_stats.join(out_of_order_counts, "partition_id", "left").withColumn(
        "time_reversals", zero_if_null("time_reversals")
    )


def latest_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return the latest `committed_offset` per consumer group and partition, even if that commit rewound the offset."""
    latest = F.max(F.struct("committed_at", "committed_offset"))
    return commits.groupBy("group_id", "partition_id").agg(
        latest["committed_offset"].alias("committed_offset")
    )


def consumer_lag(
    messages: DataFrame, commits: DataFrame, block_size: int = OFFSETS_PER_SLICE
) -> DataFrame:
    """Count unread messages per consumer group and partition, excluding offset gaps.

    Messages are pre-aggregated by offset block. Each group uses the running sum of the blocks after its committed
    offset and counts individual messages only in that offset's block, so work doesn't multiply by the number of groups.
    """
    messages_with_block = messages.select(
        *MESSAGE_POSITION,
        "sent_at",
        F.floor(col("message_offset") / block_size).alias("block")
    )
    block_stats = materialize(
        messages_with_block.groupBy("partition_id", "block").agg(
            F.count("*").alias("unread"), F.min("sent_at").alias("sent_at")
        )
    )

    group_partition_keys = ["group_id", "partition_id"]
    committed_block = col("own_block")
    group_offsets = materialize(
        commits.select("group_id")
        .distinct()
        .withColumn(
            "partition_ids", block_stats.agg(F.collect_set("partition_id")).scalar()
        )
        .select("group_id", F.explode("partition_ids").alias("partition_id"))
        .join(latest_committed_offsets(commits), group_partition_keys, "left")
        .withColumn("own_block", F.floor(col("committed_offset") / block_size))
    )
    remaining_blocks_window = Window.partitionBy("partition_id").orderBy(
        F.desc_nulls_last("block")
    )
    full_block_lag = (
        union_by_name(
            [block_stats, group_offsets.withColumn("block", committed_block + 1)]
        )
        .withColumns(
            {
                "unread": F.sum("unread").over(remaining_blocks_window),
                "sent_at": F.min("sent_at").over(remaining_blocks_window),
            }
        )
        .filter(col("group_id").isNotNull())
    )
    partial_block_lag = (
        group_offsets.join(
            messages_with_block.withColumnRenamed("block", "own_block"),
            ["partition_id", "own_block"],
        )
        .filter(col("message_offset") >= col("committed_offset"))
        .withColumn("unread", F.lit(1))
    )
    return (
        union_by_name([full_block_lag, partial_block_lag])
        .groupBy(*group_partition_keys, "committed_offset")
        .agg(
            zero_if_null(F.sum("unread")).alias("unread_messages"),
            F.min("sent_at").alias("oldest_unread_at"),
        )
    )


def reconcile(messages: DataFrame, log_lines: DataFrame) -> DataFrame:
    """Return the payloads whose occurrence counts differ between the topic and the log lines consumed from it."""
    topic_count = col("topic_copies")
    log_count = col("log_copies")
    finding = (
        F.when(log_count == 0, "not_in_log")
        .when(topic_count == 0, "not_in_topic")
        .when(log_count > topic_count, "extra_copies")
        .otherwise("missing_copies")
    )
    return (
        messages.select(
            col("message_value").cast("string").alias("event_text"),
            F.lit(True).alias("is_message"),
        )
        .union(log_lines.select("line_text", F.lit(False)))
        .groupBy("event_text")
        .agg(
            F.count_if("is_message").alias("topic_copies"),
            F.count_if(~col("is_message")).alias("log_copies"),
        )
        .filter(topic_count != log_count)
        .withColumn("finding", finding)
    )
