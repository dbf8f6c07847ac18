"""Command-line interface: `python -m airmart <command>`, or `spark-submit airmart/__main__.py <command>`."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from airmart.operators.quality import FAIL
from airmart.plans import (
    build,
    compaction,
    gates,
    incremental,
    ingest,
    log_repair,
    models,
    release,
    repairs,
    runs,
)
from airmart.queries.catalog import all_queries
from airmart.session import get_session
from airmart.sources.raw_log import FINISHED_SUFFIX, RawLog
from airmart.sources.snapshots import parse_snapshot_events
from airmart.sources.topic import KafkaTopic, TableTopic, Topic
from airmart.sources.warehouse import Warehouse
from airmart.streaming import live_tables
from airmart.streaming.band_changes import BandChanges
from airmart.streaming.contact_sessions import ContactSessions
from airmart.streaming.curation import curate_log
from airmart.streaming.drain import (
    DEFAULT_GROUP,
    DEFAULT_MESSAGE_CAP,
    ConsumerGroup,
    drain_capped,
    drain_topic,
    resume_from_commits,
)

MAX_DISPLAY_ROWS = 50

# Tables maintained incrementally outside the warehouse, each in its own directory.
LIVE_TABLES = {
    "latest-state": live_tables.LatestState,
    "altitude-distribution": live_tables.AltitudeDistribution,
    "country-windows": live_tables.CountryWindows,
    "rejection-monitor": live_tables.RejectionMonitor,
    "distinct-positions": live_tables.DistinctPositions,
    "band-changes": BandChanges,
    "contact-sessions": ContactSessions,
}
DAILY_MARTS = {
    "daily-latest-state": incremental.LatestStateMart,
    "daily-countries": incremental.CountryMartHistory,
}
MAINTAINED_TABLES = LIVE_TABLES | DAILY_MARTS

# argparse settings for each option, keyed by the name used in COMMANDS.
OPTIONS = {
    "input": {
        "required": True,
        "help": "Parquet table of events, or of service responses with a `payload` column",
    },
    "log": {"required": True, "help": "folder of the raw log"},
    "log-name": {
        "default": ingest.DEFAULT_LOG_NAME,
        "help": "name of the log to land or replace",
    },
    "feed": {
        "action": "append",
        "default": [],
        "metavar": "NAME=TABLE",
        "help": "events or service responses to land",
    },
    "typed-fields": {
        "action": "store_true",
        "help": "give each additive field a typed column of its own",
    },
    "pattern": {
        "default": f"*{FINISHED_SUFFIX}",
        "help": "glob of the log files to read",
    },
    "topic": {
        "required": True,
        "help": "name of a Kafka topic or, without --brokers, folder of a stored topic",
    },
    "brokers": {"help": "Kafka bootstrap servers"},
    "kafka-option": {
        "action": "append",
        "default": [],
        "metavar": "KEY=VALUE",
        "help": "option for Spark's connector",
    },
    "partitions": {
        "type": int,
        "default": 0,
        "help": "partitions of the Kafka topic, if the last may lack a commit",
    },
    "group": {
        "default": DEFAULT_GROUP,
        "help": "consumer group; a new one starts from the earliest offsets",
    },
    "progress": {
        "required": True,
        "help": "folder in which consumer groups keep their progress",
    },
    "commits": {
        "required": True,
        "help": "Parquet table of the offsets that consumer groups committed",
    },
    "checkpoint": {
        "required": True,
        "help": "folder in which the stream keeps its progress",
    },
    "every": {"help": "keep running with this trigger interval, such as '30 seconds'"},
    "max-messages": {
        "type": int,
        "default": DEFAULT_MESSAGE_CAP,
        "help": "how many messages to take",
    },
    "warehouse": {"required": True, "help": "folder of the warehouse"},
    "exports": {"help": "folder for the CSV exports"},
    "reports": {"required": True, "help": "folder for the quality evidence"},
    "site": {
        "required": True,
        "help": "folder for the raw log, warehouse, reports, exports and progress",
    },
    "target": {"required": True, "help": "folder of the new log"},
    "live-table": {"required": True, "choices": LIVE_TABLES},
    "mart": {"required": True, "choices": DAILY_MARTS},
    "table": {"required": True, "choices": MAINTAINED_TABLES},
    "location": {"required": True, "help": "folder of the table and its state"},
    "delivery": {
        "required": True,
        "help": "name of the delivery, so that adding it again changes nothing",
    },
    "statement": {
        "required": True,
        "help": "SQL over tables such as gold.mart_country_airspace",
    },
    "name": {
        "required": True,
        "choices": all_queries(),
        "metavar": "NAME",
        "help": "see the command `queries`",
    },
    "data": {"required": True, "help": "folder of the landed tables"},
    "output": {
        "help": f"new Parquet folder for the whole result; without it, {MAX_DISPLAY_ROWS} rows are printed"
    },
}

Command = Callable[[SparkSession, argparse.Namespace], int | None]


def land(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write events directly to the raw log."""
    ingest.land_events(
        _read_events(spark, args.input), RawLog(spark, args.log), args.log_name
    )


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish events to the topic, keyed by aircraft."""
    ingest.publish_events(_read_events(spark, args.input), _open_topic(spark, args))


def drain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append a consumer group's unread messages to the raw log."""
    group = ConsumerGroup(args.group, args.progress)
    _await_termination(
        drain_topic(
            _open_topic(spark, args), group, RawLog(spark, args.log), args.every
        )
    )


def drain_some(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append at most a given number of messages to the raw log, resuming from the group's last capped run."""
    group = ConsumerGroup(args.group, args.progress)
    drain_capped(
        _open_topic(spark, args), group, RawLog(spark, args.log), args.max_messages
    )


def resume(spark: SparkSession, args: argparse.Namespace) -> None:
    """Resume a consumer group from its committed offsets, and append its unread messages to the raw log."""
    group = ConsumerGroup(args.group, args.progress)
    commits_df = spark.read.parquet(args.commits)
    _await_termination(
        resume_from_commits(
            _open_topic(spark, args),
            commits_df,
            group,
            RawLog(spark, args.log),
            args.every,
        )
    )


def build_warehouse(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild bronze, silver and gold from the raw log, and print the run summary."""
    log = RawLog(spark, args.log, args.pattern)
    warehouse = Warehouse(spark, args.warehouse)
    build.build_warehouse(
        log, warehouse, args.exports, typed_fields=args.typed_fields
    ).show(vertical=True)


def check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply the release gates and write the quality reports. Exits with 1 if a gate fails."""
    gates.check_warehouse(Warehouse(spark, args.warehouse), args.reports)


def release_events(spark: SparkSession, args: argparse.Namespace) -> None:
    """Land events, rebuild the warehouse, apply the gates and export. Exits with 1 if a gate fails."""
    release.release_events(
        _read_events(spark, args.input), release.Site(spark, args.site), args.log_name
    )


def release_feeds(spark: SparkSession, args: argparse.Namespace) -> None:
    """Land tables and the topic as named logs, and release a combined warehouse. Exits with 1 if a gate fails."""
    feeds = {
        name: _read_events(spark, path)
        for name, path in _parse_key_value_pairs(args.feed).items()
    }
    release.release_feeds(
        feeds | {args.group: _open_topic(spark, args)}, release.Site(spark, args.site)
    )


def full_run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild and release the warehouse from the raw log, and record the run. Exits with 1 if a gate fails."""
    runs.full_run(release.Site(spark, args.site))


def catch_up_run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest from a group's committed offsets, release and record the run. Exits with 1 if a gate fails."""
    runs.run_catch_up(
        _open_topic(spark, args),
        spark.read.parquet(args.commits),
        release.Site(spark, args.site),
        args.group,
    )


def release_topic(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load unread messages into the warehouse, apply the gates and export. Exits with 1 if a gate fails."""
    release.release_topic(
        _open_topic(spark, args), release.Site(spark, args.site), args.group
    )


def follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream the topic into a workspace's raw log and warehouse, without releasing them."""
    _await_termination(
        release.follow_topic(
            _open_topic(spark, args),
            release.Site(spark, args.site),
            args.group,
            args.every,
        )
    )


def follow_log(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream new raw log files into the bronze, clean and quarantine tables."""
    log = RawLog(spark, args.log, args.pattern)
    _await_termination(
        curate_log(log, Warehouse(spark, args.warehouse), args.checkpoint, args.every)
    )


def keep_live(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally update a live table from the topic."""
    table = LIVE_TABLES[args.live_table](spark, args.location)
    _await_termination(table.follow_topic(_open_topic(spark, args), args.every))


def catch_up(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge unprocessed landing dates into a daily mart. The events must have a `landed_at` column."""
    DAILY_MARTS[args.mart](spark, args.location).catch_up(
        spark.read.parquet(args.input)
    )


def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill a delivery into a clean table partitioned by event date, updating only the affected partitions."""
    repairs.PartitionedPositionsTable(spark, args.location).add_delivery(
        _read_events(spark, args.input), args.delivery
    )


def show(spark: SparkSession, args: argparse.Namespace) -> None:
    """Read the current rows of a live table or a daily mart."""
    _write_or_show(MAINTAINED_TABLES[args.table](spark, args.location).read(), args)


def build_models(spark: SparkSession, args: argparse.Namespace) -> int:
    """Build the analytics models and run their tests. Exits with 1 if a test fails."""
    warehouse = Warehouse(spark, args.warehouse)
    models.build_models(warehouse)
    results = models.model_test_results(warehouse).collect()
    for test in results:
        print(
            f"{test.status} {test.test_name} {test.model}.{test.column_name} ({test.failures})"
        )
    return int(any(test.status == FAIL for test in results))


def recover(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recover quarantined ground events with a missing or negative altitude, and rebuild the gold tables."""
    warehouse = Warehouse(spark, args.warehouse)
    repairs.recover_quarantine(warehouse)
    build.rebuild_gold(warehouse)


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a compacted copy of the raw log, with a few large files per landing date."""
    daily_stats_df = compaction.compact_log(
        RawLog(spark, args.log, args.pattern), RawLog(spark, args.target)
    )
    daily_stats_df.show(MAX_DISPLAY_ROWS, truncate=False)


def repair_log(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the raw log, restoring missing messages from the topic and dropping duplicates, and list the repairs."""
    source = RawLog(spark, args.log, args.pattern)
    target = RawLog(spark, args.target)
    _write_or_show(
        log_repair.repair_log(_open_topic(spark, args), source, target), args
    )


def sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a SQL statement on the warehouse."""
    _write_or_show(Warehouse(spark, args.warehouse).sql(args.statement), args)


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query on a directory of landed tables."""
    _write_or_show(all_queries()[args.name](spark, args.data), args)


_TOPIC_OPTIONS = ("topic", "brokers", "kafka-option", "partitions")
COMMANDS: dict[Command, Sequence[str]] = {
    land: ("input", "log", "log-name"),
    publish: ("input", *_TOPIC_OPTIONS),
    drain: (*_TOPIC_OPTIONS, "group", "progress", "log", "every"),
    drain_some: (*_TOPIC_OPTIONS, "group", "progress", "log", "max-messages"),
    resume: (*_TOPIC_OPTIONS, "commits", "group", "progress", "log", "every"),
    build_warehouse: ("log", "pattern", "warehouse", "exports", "typed-fields"),
    check: ("warehouse", "reports"),
    release_events: ("input", "site", "log-name"),
    release_feeds: ("feed", *_TOPIC_OPTIONS, "group", "site"),
    full_run: ("site",),
    catch_up_run: (*_TOPIC_OPTIONS, "commits", "group", "site"),
    release_topic: (*_TOPIC_OPTIONS, "group", "site"),
    follow: (*_TOPIC_OPTIONS, "group", "site", "every"),
    follow_log: ("log", "pattern", "warehouse", "checkpoint", "every"),
    keep_live: ("live-table", *_TOPIC_OPTIONS, "location", "every"),
    catch_up: ("mart", "input", "location"),
    backfill: ("input", "location", "delivery"),
    show: ("table", "location", "output"),
    build_models: ("warehouse",),
    recover: ("warehouse",),
    compact: ("log", "pattern", "target"),
    repair_log: (*_TOPIC_OPTIONS, "log", "pattern", "target", "output"),
    sql: ("warehouse", "statement", "output"),
    query: ("name", "data", "output"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.run is None:
        for name, query_fn in all_queries().items():
            print(f"{name}: {inspect.getdoc(query_fn)}")
        return 0
    try:
        return args.run(SparkSession.getActiveSession() or get_session(), args) or 0
    except gates.ReleaseBlocked as error:
        print(error, file=sys.stderr)
        return 1


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="airmart", description="Aircraft telemetry on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, options in COMMANDS.items():
        help_text = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=help_text, description=help_text
        )
        subparser.set_defaults(run=command)
        for option in options:
            subparser.add_argument(f"--{option}", **OPTIONS[option])
    subparsers.add_parser("queries", help="List the ready-made queries.").set_defaults(
        run=None
    )
    return parser


def _read_events(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.parquet(path)
    return parse_snapshot_events(df) if "payload" in df.columns else df


def _open_topic(spark: SparkSession, args: argparse.Namespace) -> Topic:
    if args.brokers:
        return KafkaTopic(
            spark,
            args.brokers,
            args.topic,
            _parse_key_value_pairs(args.kafka_option),
            args.partitions,
        )
    return TableTopic(spark, args.topic)


def _parse_key_value_pairs(pairs: Sequence[str]) -> dict[str, str]:
    return dict(pair.split("=", 1) for pair in pairs)


def _await_termination(stream: StreamingQuery) -> None:
    try:
        stream.awaitTermination()
    finally:
        stream.stop()


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=False)
