"""Tests for the built-in catalog queries."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.errors import AnalysisException

from airmart.queries.catalog import all_queries
from airmart.queries.plain_sql import has_plain_sql
from tests.support import get_physical_plan, collect_records, settings

QUERIES = all_queries()
QUERIES_WITH_REFERENCE_SQL = [name for name in QUERIES if has_plain_sql(name)]
QUERIES_REQUIRING_RAW_FILE = [
    *(
        "load_bronze",
        "carry_additive_fields",
        "type_additive_fields",
        "build_warehouse",
        "catch_up_warehouse",
    ),
    *("compact_raw_log", "repair_log_from_topic"),
]


@pytest.fixture(scope="class")
def outcomes(request, spark) -> Iterator[dict[str, Future]]:
    """Yield a (rows, plan) future per query in the test class. The tables are small enough to query concurrently."""
    data_dir = request.getfixturevalue(request.cls.tables)
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]

    def run_query(name: str) -> tuple[list[dict], str]:
        result_df = QUERIES[name](spark, data_dir)
        return collect_records(result_df), get_physical_plan(result_df)

    with settings(
        spark, {"spark.sql.session.timeZone": request.cls.time_zone}
    ), ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_query, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


class TestEmptyTables:
    tables, time_zone = "empty_tables", "UTC"

    @pytest.mark.parametrize("name", QUERIES_REQUIRING_RAW_FILE)
    def test_fails_without_completed_raw_file(self, outcomes, name):
        with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
            outcomes[name].result()
