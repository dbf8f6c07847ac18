"""Test that sliced windows match a standard window partitioned by key, regardless of slice width."""

import statistics
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from airmart.operators import sequences
from airmart.operators.sequences import Ordering
from airmart.queries.catalog import all_queries
from airmart.session import SHUFFLE_PARTITIONS
from tests.support import (
    assert_same_rows,
    column,
    run_reference_sql,
    get_physical_plan,
    settings,
    collect_tuples,
)


def make_key_window():
    return Window.partitionBy("key").orderBy("place")


@pytest.fixture(params=[1, 7, 10_000], ids="width {}".format)
def ordering(request):
    return Ordering(("key",), "place", request.param)


@pytest.fixture(scope="module")
def rows(spark):
    rng = Random(1)
    rows_per_key = {"busy": 150, "quiet": 12, "single": 1}
    records = [
        {"key": key, "place": position, "value": rng.choice([None, *range(50)])}
        for key, row_count in rows_per_key.items()
        for position in rng.sample(range(-100, 200), row_count)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records))


def test_consecutive_pairs_match_unsliced_window(rows, ordering):
    is_increase = col("value") > col("previous.value")
    expected_df = rows.withColumn(
        "previous", F.lag(F.struct("place", "value")).over(make_key_window())
    ).filter(is_increase)
    assert_same_rows(
        sequences.consecutive_pairs(rows, ordering, is_increase), expected_df
    )


def test_lookback_matches_unsliced_window(rows, ordering):
    def rolling_sum(window):
        return F.sum("value").over(window.rangeBetween(-10, 0))

    sliced_df = sequences.with_lookback(
        rows, ordering, 10, recent=rolling_sum(ordering.within_slice)
    )
    assert_same_rows(
        sliced_df.drop(sequences.SLICE),
        rows.withColumn("recent", rolling_sum(make_key_window())),
    )


def test_preceding_max_matches_unsliced_window(rows, ordering):
    expected_df = rows.withColumn(
        "record",
        F.max("value").over(make_key_window().rowsBetween(*sequences.PRECEDING_FRAME)),
    )
    assert_same_rows(
        sequences.with_preceding_max(rows, ordering, "value", "record"), expected_df
    )


def test_exact_medians_match_reference(spark, ordering):
    samples = {
        "even": [1, 8, 9, 40],
        "odd": [-3, 20, 21],
        "one": [5],
        "ties": [2, 2, 2, 30, 30, 30],
        "same": [4, 4],
    }
    df = spark.createDataFrame(
        [(key, value) for key in samples for value in samples[key]],
        "key string, place long",
    )
    expected = sorted(
        (key, statistics.median(values)) for key, values in samples.items()
    )
    assert (
        collect_tuples(sequences.exact_medians(df, ordering), "key", "median")
        == expected
    )


def test_single_key_is_distributed_across_partitions(spark):
    df = spark.range(8000).select(F.lit("only").alias("key"), col("id").alias("place"))
    ordering = Ordering(("key",), "place", 100)
    lagged_df = sequences.with_lookback(
        df, ordering, 1, previous=ordering.previous_row(df)
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        partition_sizes = column(
            lagged_df.groupBy(F.spark_partition_id()).agg(
                F.count("previous").alias("size")
            ),
            "size",
        )
    assert sum(partition_sizes) == 7999
    assert max(partition_sizes) <= 2000


def test_only_skewed_keys_use_narrow_slices_on_large_cluster(spark):
    def get_ordering_and_shuffle_count(df):
        ordering = sequences.time_ordering(df, "key", "id")
        return ordering, get_physical_plan(
            sequences.with_previous(df, ordering, 900)
        ).count("Exchange")

    uniform_df = spark.range(900_000).withColumn(
        "key", (col("id") % 5000).cast("string")
    )
    skewed_df = uniform_df.withColumn(
        "key", F.when(col("id") % 3 == 0, "hot").otherwise(col("key"))
    )
    with settings(spark, {SHUFFLE_PARTITIONS: "20000"}):
        assert get_ordering_and_shuffle_count(uniform_df) == (
            Ordering(("key",), "id", 7200, (), 30),
            1,
        )
        assert get_ordering_and_shuffle_count(skewed_df)[0] == Ordering(
            ("key",), "id", 7200, ("hot",), 30
        )


def test_narrow_slices_for_one_key_do_not_change_results(rows):
    mixed_ordering = Ordering(("key",), "place", 1000, ("busy",), 7)
    expected_lag_df = rows.withColumn(
        "previous", F.lag(F.struct("place", "value")).over(make_key_window())
    )
    assert_same_rows(
        sequences.with_previous(rows, mixed_ordering, 300).drop(sequences.SLICE),
        expected_lag_df,
    )
    expected_max_df = rows.withColumn(
        "record",
        F.max("value").over(make_key_window().rowsBetween(*sequences.PRECEDING_FRAME)),
    )
    assert_same_rows(
        sequences.with_recent_max(rows, mixed_ordering, 300, "value", "record"),
        expected_max_df,
    )


@pytest.mark.parametrize(
    "name",
    [
        "arrival_lateness",
        "rejected_last_known_position",
    ],
)
def test_queries_match_reference_sql_at_minimum_slice_width(
    spark, awkward_tables, monkeypatch, name
):
    monkeypatch.setattr(sequences, "MAX_SLICE_S", 1)
    assert_same_rows(
        all_queries()[name](spark, awkward_tables),
        run_reference_sql(name, awkward_tables),
    )
