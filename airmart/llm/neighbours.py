"""Approximate nearest neighbour search by cosine similarity, with nprobe tuned and validated against brute force."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from airmart.llm.dimension_scan import (
    Matches,
    Vectors,
    adaptive_scan,
    to_column_blocks,
    full_scan,
    to_scaled_matrix,
)
from airmart.llm.vector_index import (
    VectorIndex,
    lookup_by_list_id,
    sample_vectors,
    rank_lists_by_distance,
    nearest_lists,
    read_shard,
    filter_valid_vectors,
)
from airmart.scratch import materialize, drop_materialized

NEIGHBOURS = 5
TARGET_RECALL = 0.95
RECALL_SAMPLE_SIZE = 256
QUERIES_PER_BLOCK = 1024

# Scan the nearest lists first: their scores give a threshold for pruning candidates early in the remaining lists.
_INITIAL_PROBE_LISTS = 3
_NO_SCORE_THRESHOLD = -2.0
_MATCH_SCHEMA = "query_id long, vec_id long, score double, list_id int"
_EMPTY_MATCHES = pa.schema(
    {"query_id": "int64", "vec_id": "int64", "score": "double", "list_id": "int32"}
).empty_table()


@dataclass(frozen=True)
class SearchResult:
    """The `neighbours`, the number of lists `probed` per query, and the `recall` on the validation sample."""

    neighbours: DataFrame
    probed: int
    recall: float


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int = NEIGHBOURS,
    target_recall: float = TARGET_RECALL,
    audited_queries: int = RECALL_SAMPLE_SIZE,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> SearchResult:
    """Find the `k` nearest neighbours of each query that passes `filter_valid_vectors` and has the index's dimension.

    The neighbours have columns `query_id`, `rank` (1-based), `vec_id` and `score`, the exact cosine similarity in
    double precision. Ties are broken by the smaller id. A query never matches its own id, and it matches all other
    rows if there are at most `k`.

    Two samples of at most `audited_queries` each are searched by brute force; they overlap only if there are too few
    queries. The first tunes the number of lists to probe, and the second measures the recall of the result. While
    recall is below `target_recall`, the search is retried with twice as many lists.
    """
    valid_queries = materialize(
        filter_valid_vectors(queries).filter(F.size("vector") == len(index.rotation))
    )
    sample = sample_vectors(valid_queries, valid_queries.count(), 2 * audited_queries)
    ground_truth = (
        find_exact_neighbours(index, sample, k).toArrow()
        if len(sample)
        else _EMPTY_MATCHES
    )
    if not len(ground_truth):
        empty_matches = valid_queries.sparkSession.createDataFrame([], _MATCH_SCHEMA)
        return SearchResult(
            _select_top_k(empty_matches, k).drop("list_id"), probed=0, recall=1.0
        )

    tuning_queries = sample[:audited_queries].sort_by("vec_id")
    validation_matches = _filter_matches_by_query(
        sample[-audited_queries:], ground_truth
    )
    # Allow half of the miss budget for unprobed lists. The rest covers the pruning tests and sampling error.
    nprobe = _estimate_nprobe(
        index,
        tuning_queries,
        _filter_matches_by_query(tuning_queries, ground_truth),
        (1 + target_recall) / 2,
    )
    true_pairs = valid_queries.sparkSession.createDataFrame(
        validation_matches.select(["query_id", "vec_id"])
    )
    while True:
        neighbours = _probe_index(index, valid_queries, nprobe, k, queries_per_block)
        recall = neighbours.join(
            F.broadcast(true_pairs), true_pairs.columns
        ).count() / len(validation_matches)
        if recall >= target_recall or nprobe == len(index.centroids):
            drop_materialized(valid_queries)
            return SearchResult(neighbours, nprobe, recall)
        drop_materialized(neighbours)
        nprobe = min(2 * nprobe, len(index.centroids))


def find_exact_neighbours(index: VectorIndex, queries: pa.Table, k: int) -> DataFrame:
    """Return the exact neighbours, with their `list_id`, for a small set of queries (`vec_id`, `vector`)."""
    query_vectors = _to_vectors(queries, index.rotation)

    def scan_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score_thresholds = np.full(len(query_vectors.ids), _NO_SCORE_THRESHOLD)
        for shard_row in (
            batch[row : row + 1].to_pylist()[0]
            for batch in batches
            for row in range(len(batch))
        ):
            shard = read_shard(shard_row)
            yield _to_match_batch(
                full_scan(query_vectors, score_thresholds, shard, k),
                query_vectors,
                shard,
                shard_row["list_id"],
            )

    return _select_top_k(index.shards.mapInArrow(scan_shards, _MATCH_SCHEMA), k)


def _filter_matches_by_query(queries: pa.Table, matches: pa.Table) -> pa.Table:
    return matches.filter(
        np.isin(matches["query_id"].to_numpy(), queries["vec_id"].to_numpy())
    ).combine_chunks()


def _estimate_nprobe(
    index: VectorIndex, queries: pa.Table, ground_truth: pa.Table, coverage: float
) -> int:
    list_ranks = np.argsort(
        rank_lists_by_distance(index.centroids, to_scaled_matrix(queries["vector"])),
        axis=1,
    )
    query_indices = np.searchsorted(
        queries["vec_id"].to_numpy(), ground_truth["query_id"].to_numpy()
    )
    return (
        int(
            np.quantile(
                list_ranks[query_indices, ground_truth["list_id"].to_numpy()],
                coverage,
                method="higher",
            )
        )
        + 1
    )


def _probe_index(
    index: VectorIndex, queries: DataFrame, nprobe: int, k: int, queries_per_block: int
) -> DataFrame:
    # Probing k + 1 non-empty lists guarantees at least k candidates.
    nprobe = max(nprobe, k + 1 + len(index.centroids) - len(index.shard_counts))
    routed_queries = materialize(
        queries.withColumn("lists", nearest_lists(index.centroids, nprobe))
    )
    initial_probes = routed_queries.withColumns(
        {
            "lists": F.slice("lists", 1, _INITIAL_PROBE_LISTS),
            "floor": F.lit(_NO_SCORE_THRESHOLD),
        }
    )
    initial_matches = materialize(
        _select_top_k(_scan_lists(index, initial_probes, k, queries_per_block), k)
    )

    score_thresholds = initial_matches.filter(col("rank") == k).select(
        col("query_id").alias("vec_id"), col("score").alias("floor")
    )
    remaining_probes = routed_queries.join(
        score_thresholds, "vec_id", "left"
    ).withColumns(
        {
            "lists": F.slice("lists", _INITIAL_PROBE_LISTS + 1, nprobe),
            "floor": F.coalesce("floor", F.lit(_NO_SCORE_THRESHOLD)),
        }
    )
    matches = _scan_lists(index, remaining_probes, k, queries_per_block).unionByName(
        initial_matches.drop("rank")
    )
    neighbours = materialize(_select_top_k(matches, k).drop("list_id"))
    drop_materialized(routed_queries, initial_matches)
    return neighbours


def _scan_lists(
    index: VectorIndex, queries: DataFrame, k: int, queries_per_block: int
) -> DataFrame:
    """Cogroup each shard of a list with each block of queries that probe that list, and scan for matches."""
    rotation = index.rotation

    def scan_shard(query_block: pa.Table, shard_rows: pa.Table) -> pa.Table:
        if not len(query_block) or not len(shard_rows):
            return _EMPTY_MATCHES
        query_vectors, (shard_row,) = (
            _to_vectors(query_block, rotation),
            shard_rows.to_pylist(),
        )
        shard = read_shard(shard_row)
        matches = adaptive_scan(
            query_vectors, query_block["floor"].to_numpy(), shard, k
        )
        return pa.table(
            _to_match_batch(matches, query_vectors, shard, shard_row["list_id"])
        )

    probes = queries.select(
        "vec_id", "vector", "floor", F.explode("lists").alias("list_id")
    )
    block_counts = probes.groupBy("list_id").agg(
        F.ceil(F.count("*") / queries_per_block)
    )
    num_blocks = lookup_by_list_id(dict(block_counts.collect()))
    num_shards = lookup_by_list_id(index.shard_counts)
    query_blocks = probes.withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), num_blocks).cast("int")
    )
    query_blocks = query_blocks.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), num_shards - 1))
    )
    replicated_shards = index.shards.withColumn(
        "block", F.explode(F.sequence(F.lit(0), num_blocks - 1))
    )
    group_keys = ("list_id", "shard", "block")
    return (
        query_blocks.groupBy(*group_keys)
        .cogroup(replicated_shards.groupBy(*group_keys))
        .applyInArrow(scan_shard, _MATCH_SCHEMA)
    )


def _to_vectors(queries: pa.Table, rotation: np.ndarray) -> Vectors:
    matrix = to_scaled_matrix(queries["vector"])
    return Vectors(
        queries["vec_id"].to_numpy(), matrix, to_column_blocks(matrix, rotation)
    )


def _to_match_batch(
    matches: Matches, query_vectors: Vectors, shard: Vectors, list_id: int
) -> pa.RecordBatch:
    list_ids = np.full(len(matches.score), list_id, np.int32)
    columns = [
        query_vectors.ids[matches.query],
        shard.ids[matches.candidate],
        matches.score,
        list_ids,
    ]
    return pa.record_batch(columns, schema=_EMPTY_MATCHES.schema)


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select(
        "query_id", rank.alias("rank"), "vec_id", "score", "list_id"
    ).filter(col("rank") <= k)
