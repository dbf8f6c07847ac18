"""Repair of a raw log whose consumer dropped or duplicated messages, using the messages retained in the topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from airmart.functions.numbers import zero_if_null
from airmart.functions.text import fingerprint, has_content
from airmart.operators import curation
from airmart.operators.frames import union_by_name
from airmart.operators.skew import lookup_join
from airmart.operators.topic_audit import reconcile
from airmart.plans.repairs import ReconciliationError
from airmart.scratch import materialize, drop_materialized
from airmart.sources.event_json import decode_events
from airmart.sources.raw_log import (
    FINISHED_SUFFIX,
    TOPIC_PREFIX,
    RawLog,
    extract_file_name,
)
from airmart.sources.topic import Topic

RESTORED_FILE = f"{TOPIC_PREFIX}restored{FINISHED_SUFFIX}"


def repair_log(topic: Topic, source: RawLog, target: RawLog) -> DataFrame:
    """Copy `source` to `target` so that its `topic_` files hold each message value exactly as often as the topic does.

    Lines missing from the topic (they may have expired) and lines from all other files are copied unchanged. Values
    are compared as raw text, except that embedded newlines become spaces. The output log is reconciled against the
    topic. Returns each repaired `event_text` with its `topic_copies` and its `log_copies` before the repair.
    """
    if source.folder.rstrip("/") == target.folder.rstrip("/"):
        raise ValueError(
            "A log is repaired into another folder, so that its files stay as they are"
        )
    single_line = F.replace(
        col("message_value").cast("string"), F.lit("\n"), F.lit(" ")
    )
    messages = materialize(
        topic.read()
        .select(single_line.alias("message_value"))
        .filter(has_content("message_value"))
    )
    lines = _read_lines_with_file_name(source)
    is_from_topic = col("file_name").startswith(TOPIC_PREFIX)
    mismatches = materialize(reconcile(messages, lines.filter(is_from_topic)))

    expired = mismatches.filter(col("topic_copies") == 0).select(
        fingerprint("event_text").alias("digest")
    )
    consumed = lines.filter(is_from_topic).withColumn(
        "digest", fingerprint("line_text")
    )
    restored = union_by_name(
        [
            messages.toDF("line_text"),
            lookup_join(consumed, expired, ["digest"], "left_semi"),
        ]
    )
    passthrough = lines.filter(~is_from_topic).withColumn(
        "file_name", F.url_encode("file_name")
    )
    target.replace(
        union_by_name(
            [passthrough, restored.withColumn("file_name", F.lit(RESTORED_FILE))]
        ),
        [RESTORED_FILE],
    )

    if (
        not reconcile(
            messages, _read_lines_with_file_name(target).filter(is_from_topic)
        )
        .filter(col("topic_copies") > 0)
        .isEmpty()
    ):
        raise ReconciliationError(f"The log in {target.folder} differs from the topic")
    drop_materialized(messages)
    return mismatches.filter(col("topic_copies") > 0).drop("finding")


def repair_impact_by_country(
    repairs: DataFrame, repaired_positions: DataFrame
) -> DataFrame:
    """Compare clean event and aircraft counts per country before and after a repair.

    `repairs` is the result of `repair_log`, and `repaired_positions` is the clean table after the repair.
    """
    count_delta = (col("topic_copies") - col("log_copies")).alias("change")
    changed_events = decode_events(
        repairs.select(col("event_text").alias("line_text"), count_delta),
        keep=["change"],
    )
    after_count = col("after")
    restored_count = col("restored")
    dropped_count = col("dropped")
    before_count = after_count - restored_count + dropped_count
    return (
        union_by_name(
            [curation.clean_events(changed_events, keep=["change"]), repaired_positions]
        )
        .groupBy("origin_country", "icao24")
        .agg(
            F.count_if(col("change").isNull()).alias("after"),
            zero_if_null(F.sum(F.when(col("change") > 0, col("change")))).alias(
                "restored"
            ),
            zero_if_null(F.sum(F.when(col("change") < 0, -col("change")))).alias(
                "dropped"
            ),
        )
        .groupBy("origin_country")
        .agg(
            F.sum(before_count).alias("events_before"),
            F.sum(restored_count).alias("restored_events"),
            F.sum(dropped_count).alias("dropped_events"),
            F.sum(after_count).alias("events_after"),
            F.count_if(before_count > 0).alias("aircraft_before"),
            F.count_if(after_count > 0).alias("aircraft_after"),
        )
    )


def _read_lines_with_file_name(log: RawLog) -> DataFrame:
    return log.read().select(
        "line_text", extract_file_name(col("file_path")).alias("file_name")
    )
