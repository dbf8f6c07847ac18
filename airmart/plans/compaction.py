"""Small-file compaction for the raw log."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from airmart.functions.instants import utc_date
from airmart.functions.numbers import zero_if_null
from airmart.functions.text import fingerprint
from airmart.operators.skew import lookup_join
from airmart.scratch import materialize
from airmart.sources.raw_log import FINISHED_SUFFIX, RawLog, extract_file_name

COMPACTED_PREFIX = "compacted_"
PART_BYTES = 64 * 1024 * 1024


def compact_log(
    source: RawLog,
    target: RawLog,
    landing_times: DataFrame | None = None,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Copy every line of `source`, unparsed, to `target` as one log file per landing date, made of large part files.

    A file's landing time is its earliest `landed_at` in `landing_times`, falling back to its modification time.
    A rerun overwrites the compacted files. Returns one row per date with the source file count and the line, byte
    and part file counts read back from `target`.
    """
    if source.folder.rstrip("/") == target.folder.rstrip("/"):
        raise ValueError("Compacting a log into its own folder would double every line")
    lines = source.read()
    dated_files = materialize(_assign_landing_dates(lines, landing_times))
    daily_counts = dated_files.groupBy("landing_date").agg(
        F.count_distinct("file_name").alias("source_files"),
        F.greatest(F.floor(F.sum("bytes") / part_bytes), F.lit(1)).alias("parts"),
    )
    total_parts = daily_counts.agg(zero_if_null(F.sum("parts"))).first()[0]

    # Partition by a hash of the row ID rather than the content, so duplicate lines are also distributed evenly.
    indexed_lines = lines.select(
        "line_text", "file_path", F.monotonically_increasing_id().alias("place")
    )
    partitioned_lines = (
        lookup_join(
            indexed_lines,
            materialize(dated_files.join(daily_counts, "landing_date")),
            ["file_path"],
        )
        .select(
            "line_text",
            F.concat(
                F.lit(COMPACTED_PREFIX), "landing_date", F.lit(FINISHED_SUFFIX)
            ).alias("file_name"),
            F.pmod(F.xxhash64("place"), "parts").alias("part"),
        )
        .repartition(max(1, 2 * total_parts), "file_name", "part")
    )
    target.replace(partitioned_lines, target.written(f"{COMPACTED_PREFIX}*"))
    compacted = target.only(f"{COMPACTED_PREFIX}*{FINISHED_SUFFIX}")
    return daily_counts.drop("parts").join(
        _compute_compaction_stats(compacted.read() if total_parts else lines.limit(0)),
        "landing_date",
    )


def _assign_landing_dates(
    lines: DataFrame, landing_times: DataFrame | None
) -> DataFrame:
    """Return the `bytes` and `landing_date` of each file or part file with at least one line."""
    file_sizes = (
        lines.groupBy("file_path", "modified_at")
        .agg(F.sum(F.octet_length("line_text")).alias("bytes"))
        .withColumn("file_name", extract_file_name(col("file_path")))
    )
    landed_at = F.min("modified_at").over(Window.partitionBy("file_name"))
    if landing_times is not None:
        file_sizes = file_sizes.join(
            landing_times.groupBy("file_name").agg(F.min("landed_at").alias("known")),
            "file_name",
            "left",
        )
        landed_at = F.coalesce("known", landed_at)
    return file_sizes.select(
        "file_path", "file_name", "bytes", utc_date(landed_at).alias("landing_date")
    )


def _compute_compaction_stats(compacted: DataFrame) -> DataFrame:
    day = F.regexp_extract(
        "file_path", rf"{COMPACTED_PREFIX}([^/]+)\{FINISHED_SUFFIX}/[^/]+$", 1
    ).cast("date")
    return compacted.groupBy(day.alias("landing_date")).agg(
        F.count("*").alias("line_count"),
        F.count_distinct(fingerprint("line_text")).alias("distinct_lines"),
        F.sum(F.octet_length("line_text")).alias("line_bytes"),
        F.count_distinct("file_path").alias("output_files"),
    )
