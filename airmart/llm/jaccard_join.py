"""Similarity self-join and deduplication of documents by the Jaccard similarity of their word shingles.

1. Documents with identical shingles are collapsed into one *shingle set*, so exact duplicates add no further cost.
2. The sets are indexed in an LSH forest, whose subtrees are distributed across partitions. Large subtrees are split
   into blocks, and each pair of blocks forms a *tile* of bounded size.
3. Candidate pairs are generated per tile from the MinHash labels alone. Only their texts are fetched and compared
   exactly.
4. Each tile emits one row per set instead of one per pair: a link count and one set that it is connected to.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from airmart.llm import batches
from airmart.llm.expressions import text_or_empty
from airmart.llm.forest import DIGIT_DTYPE, LSHForest
from airmart.llm.shingles import (
    SHINGLE_WORDS,
    count_shared_shingles,
    build_shingle_sets,
)
from airmart.operators.components import connected_components
from airmart.operators.skew import lookup_join, salted_join
from airmart.scratch import materialize, drop_materialized

DEFAULT_FOREST = LSHForest()
SETS_PER_BLOCK = 1024
SHINGLES_PER_BLOCK = 400_000

_TILE_KEYS = ("subtree", "low_block", "high_block")
_ENTRY_BYTES = 1024


def cluster_near_duplicates(
    docs: DataFrame,
    forest: LSHForest = DEFAULT_FOREST,
    width: int = SHINGLE_WORDS,
    sets_per_block: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Return each row's `doc_id`, its cluster (`class_id`) and the number of other rows linked to it (`n_links`).

    Two rows are linked if the Jaccard similarity of their full-text shingles is greater than or equal to the forest's
    threshold. A cluster is a connected component of these links, identified by its smallest `doc_id`. Null and empty
    texts are duplicates of each other, and repeated rows are linked like any other duplicates. `class_id` is null only
    if every id in the cluster is null. Other columns are ignored. `docs` is read twice, so it should be materialized.
    """
    sketches, set_clusters = _build_clusters(docs, forest, width, sets_per_block)
    doc_clusters = salted_join(
        sketches.select("row_key", "fingerprint"),
        set_clusters.drop("row_key"),
        ["fingerprint"],
    )
    return doc_clusters.select(
        "row_key.doc_id", col("first_row.doc_id").alias("class_id"), "n_links"
    )


def keep_one_per_class(
    docs: DataFrame, forest: LSHForest = DEFAULT_FOREST, width: int = SHINGLE_WORDS
) -> DataFrame:
    """Deduplicate `docs`, keeping the row with the smallest `doc_id` in each `cluster_near_duplicates` cluster.

    That row is returned unchanged, and only once even if it is repeated in the input.
    """
    sketches, set_clusters = _build_clusters(docs, forest, width, SETS_PER_BLOCK)
    drop_materialized(sketches)
    representatives = set_clusters.filter(col("row_key") == col("first_row")).select(
        "row_key"
    )
    duplicate_rank = F.row_number().over(
        Window.partitionBy("row_key").orderBy(F.xxhash64(F.to_json("row")))
    )
    ranked_docs = docs.select(_row_key(), F.struct("*").alias("row")).withColumn(
        "place", duplicate_rank
    )
    return (
        ranked_docs.filter(col("place") == 1)
        .join(representatives, "row_key", "left_semi")
        .select("row.*")
    )


def _row_key() -> Column:
    """Build a key that distinguishes rows with the same id but different texts, and sorts by id with nulls last."""
    doc_id = col("doc_id").alias("doc_id")
    text_hash = F.xxhash64(text_or_empty()).alias("text_hash")
    return F.struct(col("doc_id").isNull().alias("no_id"), doc_id, text_hash).alias(
        "row_key"
    )


def _build_clusters(
    docs: DataFrame, forest: LSHForest, width: int, sets_per_block: int
) -> tuple[DataFrame, DataFrame]:
    """Return the materialized `fingerprint` per `row_key`, and `n_links` and the cluster's `first_row` per fingerprint."""
    texts = docs.select(_row_key(), text_or_empty().alias("text"))
    sketch_col = batches.map_slices(
        col("text"),
        "fingerprint binary, size long, labels binary",
        lambda: partial(_compute_sketches, forest, width),
    )
    sketches = materialize(
        texts.select("row_key", sketch_col.alias("sketch")).select(
            "row_key", "sketch.*"
        )
    )
    sketch_aggs = (F.first(name).alias(name) for name in ("size", "labels"))
    distinct_sets = materialize(
        sketches.groupBy("fingerprint")
        .agg(
            F.min("row_key").alias("row_key"),
            F.count("*").alias("copies"),
            *sketch_aggs,
        )
        .withColumn("node", F.monotonically_increasing_id())
    )

    entries = _assign_tiles(distinct_sets, forest, sets_per_block)
    candidates = materialize(
        _partition_by_tile(entries).mapInArrow(
            partial(_filter_entries_with_candidates, forest), entries.schema
        )
    )
    candidate_texts = lookup_join(
        texts, candidates.select("row_key").distinct(), ["row_key"], "left_semi"
    )
    candidates_with_text = _partition_by_tile(
        candidates.join(candidate_texts.dropDuplicates(["row_key"]), "row_key").drop(
            "row_key"
        )
    )
    edges = materialize(
        candidates_with_text.mapInArrow(
            partial(_verify_candidates, forest, width), "a long, b long, links long"
        )
    )
    drop_materialized(candidates)

    degrees = edges.groupBy(col("a").alias("node")).agg(F.sum("links").alias("links"))
    components = connected_components(
        edges.filter(col("a") != col("b")).select("a", "b").distinct()
    )
    linked_nodes = materialize(
        distinct_sets.select("node", "row_key")
        .join(degrees, "node")
        .join(components, "node")
    )
    drop_materialized(edges)
    representatives = linked_nodes.groupBy("component").agg(
        F.min("row_key").alias("first_row")
    )
    node_clusters = salted_join(
        linked_nodes.drop("row_key"), representatives, ["component"]
    )
    return sketches, distinct_sets.join(node_clusters, "node", "left").select(
        "fingerprint",
        "row_key",
        F.coalesce("first_row", "row_key").alias("first_row"),
        (col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
    )


def _compute_sketches(forest: LSHForest, width: int, texts: pa.Array) -> pa.Array:
    shingle_sets = build_shingle_sets(texts, width)
    columns = [
        pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
        pa.array(map(len, shingle_sets), pa.int64()),
        pa.array(
            (labels.tobytes() for labels in forest.sign(shingle_sets)), pa.binary()
        ),
    ]
    return pa.StructArray.from_arrays(columns, ["fingerprint", "size", "labels"])


def _assign_tiles(
    distinct_sets: DataFrame, forest: LSHForest, sets_per_block: int
) -> DataFrame:
    """Return one row per set and tile. Most subtrees contain a single set and are dropped before labels are shuffled."""

    def subtree_key(tree_id: int) -> Column:
        prefix = F.substring(
            "labels",
            tree_id * forest.depth * DIGIT_DTYPE.itemsize + 1,
            forest.root_depth * DIGIT_DTYPE.itemsize,
        )
        return F.xxhash64(F.lit(tree_id), prefix)

    subtree_keys = F.posexplode(F.array(*map(subtree_key, range(forest.trees)))).alias(
        "tree", "subtree"
    )
    memberships = distinct_sets.select("node", "size", subtree_keys)
    n_blocks = F.ceil(
        F.greatest(F.count("*") / sets_per_block, F.sum("size") / SHINGLES_PER_BLOCK)
    )
    subtree_stats = memberships.groupBy("subtree").agg(
        (F.count("*") - 1).alias("others"), n_blocks.cast("int").alias("blocks")
    )
    subtrees_by_node = (
        memberships.join(subtree_stats.filter(col("others") > 0), "subtree")
        .groupBy("node")
        .agg(
            F.sum("others").alias("partners"),
            F.collect_list(F.struct("tree", "subtree", "blocks")).alias("places"),
        )
    )
    own_block = F.pmod(F.xxhash64("node"), "blocks").cast("int")
    other_block = col("other_block")
    return (
        distinct_sets.join(subtrees_by_node, "node")
        .select(
            "node",
            "row_key",
            "copies",
            "size",
            "labels",
            "partners",
            F.inline("places"),
        )
        .withColumn("other_block", F.explode(F.sequence(F.lit(0), col("blocks") - 1)))
        .withColumns(
            {
                "block": own_block,
                "low_block": F.least(own_block, other_block),
                "high_block": F.greatest(own_block, other_block),
            }
        )
        .drop("blocks", "other_block")
    )


def _partition_by_tile(entries: DataFrame) -> DataFrame:
    return entries.repartition(*_TILE_KEYS).sortWithinPartitions(*_TILE_KEYS)


def _generate_candidate_pairs(
    forest: LSHForest, batch: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    labels = (
        batches.to_bytes(batch["labels"])[1]
        .view(DIGIT_DTYPE)
        .reshape(-1, forest.trees, forest.depth)
    )
    tree_ids, block_ids, sizes, candidate_counts = (
        batch[name].to_numpy() for name in ("tree", "block", "size", "partners")
    )
    is_diagonal_tile = batch["low_block"].to_numpy() == batch["high_block"].to_numpy()
    join_sides = np.where(is_diagonal_tile, np.arange(len(batch)), block_ids)
    tile_ids = batches.offsets_to_segment_ids(
        batches.group_offsets_by_columns(batch, _TILE_KEYS)
    )
    for a, b in forest.candidates(
        labels, tree_ids, tile_ids, join_sides, forest.steps_needed(candidate_counts)
    ):
        passes_size_filter = (
            np.minimum(sizes[a], sizes[b]) / np.maximum(sizes[a], sizes[b])
            >= forest.threshold
        )
        yield a[passes_size_filter], b[passes_size_filter]


def _filter_entries_with_candidates(
    forest: LSHForest, entries: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _iter_tile_batches(entries, "labels"):
        has_candidate = np.zeros(len(batch), bool)
        for a, b in _generate_candidate_pairs(forest, batch):
            has_candidate[a] = has_candidate[b] = True
        yield batch.filter(has_candidate)


def _verify_candidates(
    forest: LSHForest, width: int, entries: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Verify candidate pairs by exact Jaccard similarity.

    For each set `a` with links in a tile, yield the number of rows it links to (`links`) and the first set `b` of its
    connected component within the tile.
    """
    for batch in _iter_tile_batches(entries, "text"):
        shingle_sets = build_shingle_sets(batch["text"], width)
        node_ids, sizes, copies = (
            batch[name].to_numpy() for name in ("node", "size", "copies")
        )
        pairs = np.hstack(
            [
                np.array(chunk, np.int32)
                for chunk in _generate_candidate_pairs(forest, batch)
            ]
        )
        a, b = pairs[:, np.argsort(pairs[0])]

        intersection_sizes = np.zeros(len(a), np.int32)
        for start, end in pairwise(
            batches.group_offsets_by_columns(batch, _TILE_KEYS).tolist()
        ):
            pair_slice = slice(*np.searchsorted(a, np.array([start, end], np.int32)))
            intersection_sizes[pair_slice] = count_shared_shingles(
                shingle_sets[start:end]
            )[a[pair_slice] - start, b[pair_slice] - start]
        is_match = (
            intersection_sizes / (sizes[a] + sizes[b] - intersection_sizes)
            >= forest.threshold
        )
        a, b = a[is_match], b[is_match]

        link_counts = (
            np.bincount(a, copies[b], len(node_ids))
            + np.bincount(b, copies[a], len(node_ids))
        ).astype(np.int64)
        yield pa.record_batch(
            {
                "a": node_ids,
                "b": node_ids[_find_connected_components(len(node_ids), a, b)],
                "links": link_counts,
            }
        ).filter(link_counts > 0)


def _iter_tile_batches(
    entries: Iterator[pa.RecordBatch], widest_column: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches.rebatch_by_key(entries, _TILE_KEYS):
        offsets = batches.group_offsets_by_columns(batch, _TILE_KEYS)
        tile_bytes = np.add.reduceat(
            pc.binary_length(batch[widest_column]).to_numpy() + _ENTRY_BYTES,
            offsets[:-1],
        )
        for tile_slice in batches.split_by_weight(tile_bytes, batches.SLICE_BYTES):
            yield batch[offsets[tile_slice.start] : offsets[tile_slice.stop]]


def _find_connected_components(
    n_nodes: int, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Return the smallest node index in each node's connected component, using hooking and pointer jumping."""
    root = np.arange(n_nodes, dtype=np.int32)
    while not np.array_equal(root[a], root[b]):
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while not np.array_equal(root, root[root]):
            root = root[root]
    return root
