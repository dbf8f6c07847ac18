"""Inverted file (IVF) index for cosine similarity search, stored as shards of rotated column blocks."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from airmart.llm.dimension_scan import (
    Vectors,
    to_column_blocks,
    to_scaled_matrix,
    l2_normalize,
)
from airmart.operators.skew import coalesce_to_parallelism
from airmart.scratch import materialize, drop_materialized

MAX_SAMPLE_SIZE = 32_768
VALUES_PER_SHARD = 2**17
SHARD_SCHEMA = "list_id int, shard int, ids binary, rows binary, blocks array<binary>"

_SAMPLES_PER_LIST = 16
_KMEANS_ITERATIONS = 8
_ROWS_PER_BATCH = 1024


@dataclass(frozen=True)
class VectorIndex:
    """An IVF index: list `centroids`, the `rotation` matrix, materialized `shards`, and the shard count per list."""

    centroids: np.ndarray
    rotation: np.ndarray
    shards: DataFrame
    shard_counts: dict[int, int]


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return the `vec_id` and `vector` of each row that is valid for search.

    Rows are dropped if their ID is null or their `embedding` is null, all zeros, or has a null or non-finite component.
    Rows are deduplicated by ID, keeping the lexicographically largest vector. Other columns are ignored.
    """
    vector = col("embedding").cast("array<double>")
    is_valid = F.forall(vector, lambda x: F.abs(x) < math.inf) & F.exists(
        vector, lambda x: x != 0
    )
    valid_embeddings = embeddings.filter(col("vec_id").isNotNull() & is_valid)
    return valid_embeddings.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.max(vector).alias("vector")
    )


def build_index(
    embeddings: DataFrame,
    max_sample: int = MAX_SAMPLE_SIZE,
    values_per_shard: int = VALUES_PER_SHARD,
) -> VectorIndex:
    """Index the vectors that pass `filter_valid_vectors` and have the most common dimensionality.

    Other vectors are excluded because cosine similarity is undefined across different dimensionalities.

    About sqrt(rows) centroids, capped at one per 16 sampled rows, are trained on a sample of at most `max_sample` rows.
    Each row is then assigned to the inverted list of its nearest centroid. Lists are split into shards of about
    `values_per_shard` components, so a heavily duplicated vector spans many shards instead of overloading one task.
    """
    valid_vectors = materialize(filter_valid_vectors(embeddings))
    most_common_size = (
        valid_vectors.groupBy(F.size("vector").alias("size"))
        .count()
        .orderBy(F.desc("count"), "size")
        .first()
    )
    if most_common_size is None:
        empty_shards = valid_vectors.sparkSession.createDataFrame([], SHARD_SCHEMA)
        return VectorIndex(np.zeros((0, 0)), np.zeros((0, 0)), empty_shards, {})

    dimensions, row_count = most_common_size
    vectors = valid_vectors.filter(F.size("vector") == dimensions)
    sample = l2_normalize(
        to_scaled_matrix(sample_vectors(vectors, row_count, max_sample)["vector"])
    )
    centroids = _train_centroids(
        sample, max(1, min(math.isqrt(row_count), len(sample) // _SAMPLES_PER_LIST))
    )
    rotation = np.linalg.qr(
        np.random.default_rng(0).normal(size=(dimensions, dimensions))
    ).Q

    def serialize_shard(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        rows = to_scaled_matrix(shard["vector"])
        return pa.table(
            {
                "list_id": pa.array([key[0]]),
                "shard": pa.array([key[1]]),
                "ids": [shard["vec_id"].to_numpy().tobytes()],
                "rows": [rows.tobytes()],
                "blocks": [
                    [block.tobytes() for block in to_column_blocks(rows, rotation)]
                ],
            }
        )

    assigned_vectors = materialize(
        vectors.withColumn("list_id", nearest_lists(centroids, 1)[0])
    )
    list_sizes = assigned_vectors.groupBy("list_id").count().collect()
    shard_counts = {
        list_id: math.ceil(size * dimensions / values_per_shard)
        for list_id, size in list_sizes
    }
    sharded_vectors = assigned_vectors.withColumn(
        "shard",
        F.pmod(F.xxhash64("vec_id"), lookup_by_list_id(shard_counts)).cast("int"),
    )
    shards = materialize(
        sharded_vectors.groupBy("list_id", "shard").applyInArrow(
            serialize_shard, SHARD_SCHEMA
        )
    )
    drop_materialized(valid_vectors, assigned_vectors)
    return VectorIndex(centroids, rotation, shards, shard_counts)


def read_shard(shard_row: dict) -> Vectors:
    """Deserialize the vectors in one row of an index's shard table."""
    ids = np.frombuffer(shard_row["ids"], np.int64)
    blocks = [
        np.frombuffer(block, np.float32).reshape(len(ids), -1)
        for block in shard_row["blocks"]
    ]
    return Vectors(ids, np.frombuffer(shard_row["rows"]).reshape(len(ids), -1), blocks)


def sample_vectors(vectors: DataFrame, row_count: int, limit: int) -> pa.Table:
    """Deterministically sample at most `limit` of `row_count` rows by hashing their IDs."""
    hash_bucket = F.pmod(F.xxhash64("vec_id", F.lit("draw")), F.lit(max(row_count, 1)))
    return (
        coalesce_to_parallelism(vectors.filter(hash_bucket < 2 * limit + 20))
        .orderBy(hash_bucket, "vec_id")
        .limit(limit)
        .toArrow()
    )


def rank_lists_by_distance(centroids: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Return all list IDs for each vector, ordered from nearest to farthest centroid."""
    return np.argsort(-vectors @ centroids.T, axis=1, kind="stable").astype(np.int32)


def nearest_lists(centroids: np.ndarray, num_lists: int) -> Column:
    """Return the IDs of the `num_lists` lists nearest to each row's `vector`, nearest first."""

    def find_nearest_lists(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            for start in range(0, len(vectors), _ROWS_PER_BATCH):
                list_ids = rank_lists_by_distance(
                    centroids,
                    to_scaled_matrix(vectors[start : start + _ROWS_PER_BATCH]),
                )[:, :num_lists]
                yield pa.ListArray.from_arrays(
                    np.arange(len(list_ids) + 1) * list_ids.shape[1], list_ids.ravel()
                )

    return F.arrow_udf(find_nearest_lists, "array<int>")("vector")


def lookup_by_list_id(values: dict[int, int]) -> Column:
    """Look up the value for each row's `list_id`, returning null if it is missing or zero."""
    lookup_array = F.lit(
        np.array(
            [values.get(list_id, 0) for list_id in range(max(values, default=0) + 1)],
            np.int32,
        )
    )
    return F.nullif(F.get(lookup_array, col("list_id")), F.lit(0))


def _train_centroids(sample: np.ndarray, num_centroids: int) -> np.ndarray:
    """Run spherical k-means, initialized with the first rows of the sample."""
    centroids = sample[:num_centroids].copy()
    for _ in range(_KMEANS_ITERATIONS):
        cluster_sums = np.zeros_like(centroids)
        for start in range(0, len(sample), _ROWS_PER_BATCH):
            batch = sample[start : start + _ROWS_PER_BATCH]
            np.add.at(cluster_sums, (batch @ centroids.T).argmax(axis=1), batch)
        is_nonzero = np.linalg.norm(cluster_sums, axis=1) > 0
        centroids[is_nonzero] = l2_normalize(cluster_sums[is_nonzero])
    return np.unique(centroids, axis=0)
