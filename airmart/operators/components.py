"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from airmart.operators.skew import ROWS_PER_BUCKET, salted_join
from airmart.scratch import materialize, drop_materialized


def connected_components(
    edges: DataFrame, rows_per_bucket: int = ROWS_PER_BUCKET
) -> DataFrame:
    """Label each `node` in the undirected `edges` (`a`, `b`) with its `component`, identified by a member node's ID.

    Each iteration merges every node into the node with the smallest hash within two hops. This shrinks the graph by a
    constant factor regardless of topology: a star takes one iteration and a chain O(log n). Iteration stops when no
    edges remain. Only pre-aggregated minima and salted joins are used, so no task collects all neighbours of a
    high-degree node.
    """
    edges = materialize(edges.select("a", "b"))
    edge_count = edges.count()
    iterations = []
    for seed in count():
        salt_options = {"rows_per_share": rows_per_bucket, "at_most": 2 * edge_count}
        node_mapping = materialize(_min_within_two_hops(edges, seed, salt_options))
        iterations.append((node_mapping, salt_options))
        contracted = materialize(_contract_edges(edges, node_mapping, salt_options))
        drop_materialized(edges)
        edges, edge_count = contracted, contracted.count()
        if not edge_count:
            break
    drop_materialized(edges)

    labels, _ = iterations.pop()
    for node_mapping, salt_options in reversed(iterations):
        joined = salted_join(
            node_mapping,
            labels.toDF("component", "final"),
            ["component"],
            "left",
            **salt_options,
        )
        labels = joined.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return labels


def with_component_id(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the `component` of each `node` in the materialized `df`. An isolated node forms its own component."""
    labelled = salted_join(df, connected_components(edges), ["node"], "left")
    return labelled.select(
        *df.columns, F.coalesce("component", "node").alias("component")
    )


def _min_within_two_hops(edges: DataFrame, seed: int, salt_options: dict) -> DataFrame:
    def hash_node(node_column: str) -> Column:
        return F.xxhash64(F.lit(seed), node_column)

    min_component = F.min_by("component", hash_node("component")).alias("component")
    directed_edges = edges.select(
        F.stack(F.lit(2), "a", "b", "b", "a").alias("node", "neighbour")
    )
    min_endpoint = F.when(
        hash_node("node") <= hash_node("neighbour"), col("node")
    ).otherwise(col("neighbour"))
    one_hop_min = (
        directed_edges.withColumn("component", min_endpoint)
        .groupBy("neighbour")
        .agg(min_component)
    )
    return (
        salted_join(directed_edges, one_hop_min, ["neighbour"], **salt_options)
        .groupBy("node")
        .agg(min_component)
    )


def _contract_edges(
    edges: DataFrame, node_mapping: DataFrame, salt_options: dict
) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = salted_join(
            edges,
            node_mapping.toDF(endpoint, f"new_{endpoint}"),
            [endpoint],
            **salt_options,
        )
    return (
        edges.filter(col("new_a") != col("new_b"))
        .select(
            F.least("new_a", "new_b").alias("a"),
            F.greatest("new_a", "new_b").alias("b"),
        )
        .distinct()
    )
