"""Join and partitioning helpers that mitigate data skew."""

from collections.abc import Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from airmart.scratch import materialize
from airmart.session import SHUFFLE_PARTITIONS

ROWS_PER_BUCKET = 100_000
MAX_BROADCAST_BYTES = 32 * 2**20
# A Bloom filter of this many 64-bit words has a false positive rate of about 1% at five million keys.
BLOOM_FILTER_WORDS = 2**20
_BITS_PER_KEY = 4
_SAMPLES_PER_BUCKET = 20

JoinType = Literal["inner", "left", "left_semi"]


def coalesce_to_parallelism(df: DataFrame) -> DataFrame:
    """Coalesce `df` to no more partitions than it takes to saturate the cluster, without a shuffle.

    Use this for aggregates such as sketches and top-k lists, where every task sends a partial result to one final merge.
    """
    spark = df.sparkSession
    return df.coalesce(
        max(
            int(spark.conf.get(SHUFFLE_PARTITIONS)),
            2 * spark.sparkContext.defaultParallelism,
        )
    )


def salted_join(
    large_df: DataFrame,
    small_df: DataFrame,
    keys: Sequence[str],
    how: JoinType = "inner",
    rows_per_share: int = ROWS_PER_BUCKET,
    at_most: int | None = None,
) -> DataFrame:
    """Compute `large_df.join(small_df, keys, how)`, salting skewed keys to spread their rows across tasks.

    A skewed key's rows in `large_df` are assigned to salt buckets by a hash of their values, and its rows in `small_df`
    are replicated to every bucket. Skew is detected by sampling `large_df`, which affects balance but never the result.
    `large_df` is read twice, so it should be materialized or cheap to compute. It should also be deduplicated, since
    identical rows get the same salt. Sampling is skipped if `at_most`, an upper bound on its row count, fits one bucket.
    """
    fits_one_bucket = at_most is not None and at_most <= rows_per_share
    skewed_keys = (
        None if fits_one_bucket else find_skewed_keys(large_df, keys, rows_per_share)
    )
    if skewed_keys is None:
        return large_df.join(small_df, list(keys), how)

    is_skewed = F.xxhash64(
        *(col(key).cast(large_df.schema[key].dataType) for key in keys)
    ) == col("_key")
    num_buckets = F.coalesce("_shares", F.lit(1))
    salted = large_df.join(skewed_keys, is_skewed, "left").withColumn(
        "_share", F.pmod(F.xxhash64(*large_df.columns), num_buckets)
    )
    replicated = small_df.join(skewed_keys, is_skewed, "left").withColumn(
        "_share", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    # Force a sort-merge join: a broadcast join would not redistribute a key's salt buckets across tasks.
    joined = (
        salted.drop(*skewed_keys.columns)
        .hint("merge")
        .join(replicated.drop(*skewed_keys.columns), [*keys, "_share"], how)
    )
    return joined.drop("_share")


def lookup_join(
    large_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: JoinType = "inner",
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Join wide rows to a materialized lookup table, avoiding a shuffle if the table is small enough.

    The table is broadcast if its uncompressed size is at most `max_bytes`. Otherwise this falls back to a salted join.
    """
    size_bytes = (
        lookup_df.agg(
            F.sum(F.octet_length(F.to_json(F.struct(*lookup_df.columns))))
        ).first()[0]
        or 0
    )
    return (
        large_df.join(F.broadcast(lookup_df), list(keys), how)
        if size_bytes <= max_bytes
        else salted_join(large_df, lookup_df, keys, how)
    )


def apply_bloom_filter(
    large_df: DataFrame,
    small_df: DataFrame,
    keys: Sequence[str],
    num_words: int = BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Filter `large_df`, without shuffling it, to the rows whose `keys` may occur in `small_df`. Null keys match.

    The keys must have the same types on both sides. They are broadcast as a Bloom filter of at most `num_words` rows,
    which must be a power of two. False positives increase with the keys per word; there are no false negatives.
    """
    key_hash = F.xxhash64(*keys)
    one = F.lit(1).cast("long")
    bit_positions = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    bits = (F.call_function("shiftleft", one, position) for position in bit_positions)
    bloom_columns = {
        # Unlike a modulo, a bit mask is non-nullable, so the join infers no null filter that would recompute the keys.
        "_word": F.shiftright(key_hash, 6 * _BITS_PER_KEY).bitwiseAND(num_words - 1),
        "_bits": reduce(lambda mask, bit: mask.bitwiseOR(bit), bits),
    }
    bloom_filter = (
        small_df.withColumns(bloom_columns)
        .groupBy("_word")
        .agg(F.bit_or("_bits").alias("_set"))
    )
    probed = large_df.withColumns(bloom_columns).join(
        F.broadcast(bloom_filter), "_word"
    )
    return probed.filter(col("_set").bitwiseAND(col("_bits")) == col("_bits")).select(
        *large_df.columns
    )


def find_skewed_keys(
    df: DataFrame, keys: Sequence[str], rows_per_share: int
) -> DataFrame | None:
    """Return the hash `_key` and salt bucket count `_shares` of each key that needs several buckets, or None if none do.

    The result is materialized, so that it is consistent across reads and retries and Spark knows its size.
    """
    fraction = min(1.0, _SAMPLES_PER_BUCKET / rows_per_share)
    skewed_keys = (
        df.sample(fraction, seed=0)
        .groupBy(F.xxhash64(*keys).alias("_key"))
        .agg(F.ceil(F.count("*") / (fraction * rows_per_share)).alias("_shares"))
        .filter(col("_shares") > 1)
    )
    return None if skewed_keys.isEmpty() else materialize(skewed_keys)
