"""Data quality gates that validate the stored warehouse before a release, and the report they produce."""

import json
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from airmart.operators.quality import FAIL, build_quality_report
from airmart.schema import SUMMARY_FIELDS, to_ddl
from airmart.sources import files
from airmart.sources.warehouse import PUBLISHED, Warehouse

REPORT_NAME = "data_quality_report"
REPORT_SCHEMA = f"""
    generated_at timestamp,
    status string,
    checks array<struct<name string, status string, failed_rows bigint>>,
    metrics struct<{to_ddl(SUMMARY_FIELDS)}>,
    mart_row_counts map<string, bigint>"""


class ReleaseBlocked(Exception):
    """Raised when a quality check fails. `evidence` holds the quality report, which has already been written."""

    def __init__(self, report: dict):
        failed = [
            f"{check['name']} ({check['failed_rows']})"
            for check in report["checks"]
            if check["failed_rows"]
        ]
        super().__init__(f"Release blocked by {', '.join(failed)}")
        self.evidence = report


def check_warehouse(warehouse: Warehouse, report_dir: str) -> dict:
    """Run all quality checks on the stored tables, write the report as JSON and Markdown, and return it.

    Raises `FileNotFoundError` if a table is missing. If a check fails, raises `ReleaseBlocked` after writing
    the report.
    """
    report_row = build_quality_report(
        {name: warehouse.read(name) for name in PUBLISHED}
    ).first()
    report = {
        "generated_at": datetime.now(UTC).isoformat(),
        **report_row.asDict(recursive=True),
    }
    files.write_text(
        warehouse.spark, f"{report_dir}/{REPORT_NAME}.json", json.dumps(report) + "\n"
    )
    files.write_text(
        warehouse.spark, f"{report_dir}/{REPORT_NAME}.md", _render_markdown(report)
    )
    if report["status"] == FAIL:
        raise ReleaseBlocked(report)
    return report


def read_quality_report(spark: SparkSession, report_dir: str) -> DataFrame:
    """Read the JSON quality report. Pass a glob as `report_dir` to get one row per matching release."""
    return spark.read.json(
        f"{report_dir}/{REPORT_NAME}.json", schema=REPORT_SCHEMA, mode="FAILFAST"
    )


def gate_results(report: DataFrame) -> DataFrame:
    """Return one row per quality check, with `name`, `status` and `failed_rows`."""
    return report.select(F.inline("checks"))


def flatten_quality_report(report: DataFrame) -> DataFrame:
    """Flatten the quality report into rows of `section`, `name`, `status` and `value`."""

    def make_entry(
        section: str,
        name: Column,
        status: Column | None = None,
        value: Column | None = None,
    ) -> Column:
        fields = F.struct(F.lit(section), name, F.lit(status), F.lit(value))
        return fields.cast(
            "struct<section string, name string, status string, value double>"
        )

    entries = F.concat(
        F.array(make_entry("release", F.lit("status"), col("status"))),
        F.transform(
            "checks",
            lambda check: make_entry(
                "check", check["name"], check["status"], check["failed_rows"]
            ),
        ),
        F.array(
            *(
                make_entry("metric", F.lit(name), value=col(f"metrics.{name}"))
                for name in SUMMARY_FIELDS
            )
        ),
        F.transform(
            F.map_entries("mart_row_counts"),
            lambda mart: make_entry("mart", mart["key"], value=mart["value"]),
        ),
    )
    return report.select(F.inline(entries))


def _render_markdown(report: dict) -> str:
    sections = (
        f"# Release check: {report['status']}\n\nChecked at {report['generated_at']}.",
        _table(
            ("Gate", "Status", "Failures"),
            (check.values() for check in report["checks"]),
        ),
        _table(("Metric", "Value"), (report["metrics"] or {}).items()),
        _table(("Mart", "Rows"), sorted(report["mart_row_counts"].items())),
    )
    return "\n\n".join(sections) + "\n"


def _table(header: Sequence[str], rows: Iterable[Iterable]) -> str:
    return "\n".join(
        f"| {' | '.join(map(str, row))} |"
        for row in (header, ["---"] * len(header), *rows)
    )
