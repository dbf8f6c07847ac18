"""End-to-end release pipelines. Stages run in order and the first failure stops the release."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from airmart.plans import build, gates, ingest
from airmart.sources.raw_log import RawLog
from airmart.sources.snapshots import parse_snapshot_events
from airmart.sources.topic import Topic
from airmart.sources.warehouse import Warehouse
from airmart.streaming.curation import curate_topic
from airmart.streaming.drain import DEFAULT_GROUP, ConsumerGroup, drain_topic


class Site:
    """The storage locations used by a release, under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.log = RawLog(spark, f"{root}/raw")
        self.warehouse = Warehouse(spark, f"{root}/warehouse")
        self.export_dir = f"{root}/exports"
        self.report_dir = f"{root}/reports"
        self.progress_dir = f"{root}/progress"


def release_feeds(feeds: Mapping[str, DataFrame | Topic], workspace: Site) -> dict:
    """Ingest each named feed into the raw log, rebuild and publish the warehouse, and return the quality report."""
    land_feeds(feeds, workspace)
    build.build_warehouse(workspace.log, workspace.warehouse)
    return publish(workspace)


def land_feeds(feeds: Mapping[str, DataFrame | Topic], workspace: Site) -> None:
    """Ingest each feed into the raw log.

    A DataFrame overwrites the log file named after the feed. For a topic, a consumer group named after the feed
    appends the unread messages.
    """
    for name, feed in feeds.items():
        if isinstance(feed, DataFrame):
            ingest.land_events(feed, workspace.log, name)
        else:
            drain_topic(
                feed, ConsumerGroup(name, workspace.progress_dir), workspace.log
            )


def release_events(
    events: DataFrame, workspace: Site, name: str = ingest.DEFAULT_LOG_NAME
) -> dict:
    """Run `release_feeds` on a single DataFrame of events."""
    return release_feeds({name: events}, workspace)


def release_snapshots(
    snapshots: DataFrame, workspace: Site, name: str = "snapshots"
) -> dict:
    """Run `release_events` on the events parsed from position service responses."""
    return release_events(parse_snapshot_events(snapshots), workspace, name)


def release_topic(topic: Topic, workspace: Site, group: str = DEFAULT_GROUP) -> dict:
    """Ingest the topic's unread messages into the raw log and warehouse, publish, and return the quality report."""
    follow_topic(topic, workspace, group)
    return publish(workspace)


def follow_topic(
    topic: Topic,
    workspace: Site,
    group: str = DEFAULT_GROUP,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Stream the topic into the workspace's raw log and warehouse. Call `publish` separately to release the data."""
    return curate_topic(
        topic,
        ConsumerGroup(group, workspace.progress_dir),
        workspace.log,
        workspace.warehouse,
        trigger_interval,
    )


def publish(workspace: Site) -> dict:
    """Run the quality checks and overwrite the exports only if all pass; otherwise raise `ReleaseBlocked`."""
    report = gates.check_warehouse(workspace.warehouse, workspace.report_dir)
    build.export_gold(workspace.warehouse, workspace.export_dir)
    return report
