"""The raw log: a directory of JSON Lines files from which all downstream data can be rebuilt.

A file is finished when its name ends in `.jsonl`. External producers write plain files. Spark writes each log file as
a directory of part files, `file_name=<name>.jsonl/`, to parallelize large files. Readers support both layouts.
"""

import re
from collections.abc import Collection
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader

from airmart.functions.text import has_content, null_if_empty
from airmart.schema import EVENT_FIELDS, to_ddl
from airmart.session import default_settings
from airmart.sources import files
from airmart.sources.inbox import BYTES_PER_BATCH, create_file_stream_reader

FINISHED_SUFFIX = ".jsonl"
DIRECT_PREFIX = "direct_"
TOPIC_PREFIX = "topic_"

# Lines per part file when restoring, so that a large log file is not written by a single task.
LINES_PER_PART = 200_000

_FOLDER_PREFIX = "file_name="


@dataclass(frozen=True)
class RawLog:
    """The finished log files in `folder` whose names match the glob `pattern`."""

    spark: SparkSession
    folder: str
    pattern: str = f"*{FINISHED_SUFFIX}"

    def read(self) -> DataFrame:
        """Read every non-blank `line_text` with its `file_path` and `modified_at`. Fails if no file matches."""
        return self._lines(self.spark.read)

    def read_events(self) -> DataFrame:
        """Read the event fields of every line using Spark's built-in JSON reader.

        This is faster than `decode_events` but ignores trailing content after an object, so it is best used for logs
        written by Spark.
        """
        return self._load(
            self.spark.read.format("json")
            .schema(to_ddl(EVENT_FIELDS))
            .option("mode", "FAILFAST")
        )

    def stream(self, max_bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
        """Stream the same rows as `read`, ingesting each new file once."""
        return self._lines(create_file_stream_reader(self.spark, max_bytes_per_batch))

    def only(self, pattern: str) -> "RawLog":
        """Return a `RawLog` for the same directory with a different glob pattern."""
        return RawLog(self.spark, self.folder, pattern)

    def write(self, lines: DataFrame, file_name: str) -> None:
        """Write `line_text` to `file_name`, replacing any existing file only after the write completes."""
        self.replace(lines.withColumn("file_name", F.lit(file_name)), [file_name])

    def replace(self, lines: DataFrame, file_names: Collection[str]) -> None:
        """Overwrite each file in `file_names` with the lines that have the matching `file_name`."""
        files.replace_partitions(
            lines.select("line_text", "file_name"),
            self.folder,
            "file_name",
            file_names,
            "text",
        )

    def restore(self, archive: DataFrame) -> None:
        """Rebuild the original log files from archived lines (`file_name`, `line_no`, `line_text`)."""
        lines = (
            archive.select(
                F.url_encode("file_name").alias("file_name"), "line_no", "line_text"
            )
            .repartition("file_name", F.floor(col("line_no") / LINES_PER_PART))
            .sortWithinPartitions("file_name", "line_no")
        )
        files.swap_partitions(
            lines.drop("line_no"), self.folder, "file_name", file_format="text"
        )

    def parts_of(self, file_name: str) -> str:
        """Return a wildcard `file_path` covering all part files of a Spark-written log file."""
        return f"{quote(self.folder, safe=':/')}/{_FOLDER_PREFIX}{file_name}/*"

    def written(self, pattern: str) -> list[str]:
        """List the names of Spark-written log files that match a glob pattern."""
        dir_names = files.glob_names(
            self.spark, f"{self.folder}/{_FOLDER_PREFIX}{pattern}"
        )
        return [dir_name.removeprefix(_FOLDER_PREFIX) for dir_name in dir_names]

    def _lines(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        lines = self._load(reader.format("text").option("lineSep", "\n")).select(
            col("value").alias("line_text"),
            "_metadata.file_path",
            col("_metadata.file_modification_time").alias("modified_at"),
        )
        return lines.filter(has_content("line_text"))

    def _load(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        # Putting the slash inside the braces lets Hadoop resolve an exact file name without listing the directory.
        path_glob = f"{self.folder.rstrip('/')}{{/,/{_FOLDER_PREFIX}}}{self.pattern}"
        with default_settings(self.spark, files.small_file_settings(self.spark)):
            return reader.option("recursiveFileLookup", True).load(path_glob)


def extract_file_name(file_path: Column) -> Column:
    """Extract the log file name from the path of a plain file or a Spark part file."""
    decoded_path = F.url_decode(F.replace(file_path, F.lit("+"), F.lit("%2B")))
    partition_value = F.regexp_extract(
        decoded_path, f"/{_FOLDER_PREFIX}([^/]+)/[^/]+$", 1
    )
    # The partition value is URL-encoded twice: once by `restore` and once by Spark.
    return F.when(
        partition_value == "", F.substring_index(decoded_path, "/", -1)
    ).otherwise(F.url_decode(F.url_decode(partition_value)))


def extract_log_name(file_name: Column) -> Column:
    """Extract the direct ingestion name or consumer group from a file name, falling back to the file name itself."""
    suffix_pattern = re.escape(FINISHED_SUFFIX)
    batch_pattern = r"(?:capped-|[0-9a-f-]{36}_)v\d+"
    direct_name = F.regexp_extract(
        file_name, f"^{DIRECT_PREFIX}(.+){suffix_pattern}$", 1
    )
    consumer_group = F.regexp_extract(
        file_name, f"^{TOPIC_PREFIX}(.+)_{batch_pattern}{suffix_pattern}$", 1
    )
    return F.coalesce(
        null_if_empty(direct_name), null_if_empty(consumer_group), file_name
    )


def filter_finished_lines(archive: DataFrame, prefix: str = "") -> DataFrame:
    """Return the non-blank archived lines of finished files whose names start with `prefix`."""
    file_name = col("file_name")
    return archive.filter(
        file_name.startswith(prefix)
        & file_name.endswith(FINISHED_SUFFIX)
        & has_content("line_text")
    )
