"""Test salted joins, lookup joins and connected components against reference results."""

from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from airmart.operators.components import connected_components
from airmart.operators.skew import find_skewed_keys, lookup_join, salted_join
from tests.support import (
    assert_same_rows,
    column,
    get_physical_plan,
    settings,
    collect_tuples,
)


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame in which two thirds of the rows have key 0."""
    return spark.range(3000).withColumn(
        "key", F.when(col("id") < 2000, 0).when(col("id") < 2990, col("id") % 50)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_unsalted_join(spark, lopsided, how):
    lookup_df = spark.createDataFrame(
        [(0, "a"), (0, "b"), (1, "c"), (99, "d"), (None, "e")], "key long, label string"
    )
    salted_df = salted_join(lopsided, lookup_df, ["key"], how, rows_per_share=100)
    assert_same_rows(salted_df, lopsided.join(lookup_df, "key", how))


def test_salted_join_distributes_skewed_key_across_partitions(spark, lopsided):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = salted_join(
            lopsided, spark.range(50).toDF("key"), ["key"], rows_per_share=50
        )
        partition_sizes = column(
            joined_df.groupBy(F.spark_partition_id()).count(), "count"
        )
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_find_skewed_keys_does_not_limit_key_count(spark):
    df = spark.range(12_000 * 4).withColumn("key", col("id") % 12_000)
    assert collect_tuples(
        find_skewed_keys(df, ["key"], 2).groupBy("_shares").count(), "_shares", "count"
    ) == [(2, 12_000)]


def test_salted_join_matches_keys_of_narrower_type(spark, lopsided):
    lookup_df = spark.createDataFrame([(0,), (1,)], "key int")
    assert_same_rows(
        salted_join(lopsided, lookup_df, ["key"], rows_per_share=100),
        lopsided.join(lookup_df, "key"),
    )


@pytest.mark.parametrize(("max_bytes", "is_broadcast"), [(10_000, True), (100, False)])
def test_lookup_join_broadcasts_only_within_size_threshold(
    spark, lopsided, max_bytes, is_broadcast
):
    lookup_df = spark.range(50).toDF("key")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = lookup_join(lopsided, lookup_df, ["key"], "left", max_bytes)
        assert ("Broadcast" in get_physical_plan(joined_df)) == is_broadcast
        assert_same_rows(joined_df, lopsided.join(lookup_df, "key", "left"))


@pytest.mark.parametrize("rows_per_share", [100, 10_000])
def test_connected_components_of_long_chain_star_and_cycle(spark, rows_per_share):
    chain = Random(3).sample(range(400), 400)
    leaves = range(1001, 1200)
    cycle = [2000, 2001, 2002]
    edges = [
        *pairwise(chain),
        *((1000, leaf) for leaf in leaves),
        *pairwise([*cycle, 2000, 2001]),
        (3000, 3000),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), rows_per_share
    )

    nodes_by_component = {}
    for node, component in collect_tuples(components_df, "node", "component"):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        sorted(chain),
        [1000, *leaves],
        cycle,
        [3000],
    ]
    assert all(component in nodes for component, nodes in nodes_by_component.items())
