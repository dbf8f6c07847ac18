import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from airmart.scratch import CHECKPOINT_DIR
from airmart.session import SHUFFLE_PARTITIONS, get_session
from tests import awkward
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    root = tmp_path_factory.mktemp("spark")
    session = get_session(
        # Allow one retry per task to mimic a cluster.
        "local[*,2]",
        {
            SHUFFLE_PARTITIONS: "8",
            CHECKPOINT_DIR: str(root / "shared"),
            "spark.sql.warehouse.dir": str(root / "catalog"),
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables(seed=7))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
