from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from airmart import scratch
from airmart.session import SHUFFLE_PARTITIONS, run_concurrently, default_settings


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = scratch.materialize(spark.range(3))
    assert materialized_df.count() == 3
    assert all(
        spark.conf.get(scratch.CHECKPOINT_DIR) in path
        for path in materialized_df.inputFiles()
    )


def test_materialized_data_is_deleted_explicitly_or_on_context_exit(spark):
    unscoped_df = scratch.materialize(spark.range(1))
    with scratch.releasing_stages():
        dropped_df, scoped_df = (scratch.materialize(spark.range(1)) for _ in range(2))
        paths = [
            Path(urlparse(df.inputFiles()[0]).path)
            for df in (unscoped_df, dropped_df, scoped_df)
        ]
        scratch.drop_materialized(dropped_df)
        assert [path.exists() for path in paths] == [True, False, True]
    assert [path.exists() for path in paths] == [True, False, False]


def test_cluster_requires_checkpoint_dir():
    cluster_session = Mock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR):
        scratch.scratch_dir(cluster_session, "test")


def test_temporary_dir_cleanup_preserves_sibling_dirs(spark):
    sibling_dir = Path(scratch.scratch_dir(spark, "test"))
    with scratch.temporary_dir(spark, "test") as temp_dir:
        Path(temp_dir, "file").touch()
    assert sibling_dir.exists()
    assert not Path(temp_dir).exists()


def test_default_settings_preserve_session_config_and_reset_on_exit(spark):
    with default_settings(spark, {SHUFFLE_PARTITIONS: "99", "airmart.test": "on"}):
        assert (spark.conf.get(SHUFFLE_PARTITIONS), spark.conf.get("airmart.test")) == (
            "8",
            "on",
        )
    assert spark.conf.get("airmart.test", None) is None


def test_concurrent_actions_all_finish_before_a_failure_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
