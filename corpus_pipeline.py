"""Pipeline that filters, deduplicates, redacts and packs raw documents into training sequences.

Each stage receives the full output of the previous stage. The classifiers are trained on the labelled documents in
`sf_dir`, the directory of input tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from airmart.llm import (
    jaccard_join,
    quality_classifier,
    queries,
    secret_scans,
    tables,
    toxicity,
)
from airmart.scratch import materialize, drop_materialized


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Null text is scored as an empty string."""
    return quality_classifier.filter_by_quality(
        docs, queries.quality_model(spark, sf_dir)
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the toxicity classifier. Null text is scored as an empty string."""
    return toxicity.filter_non_toxic(docs, queries.toxicity_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID document in each cluster of exact or near duplicates. Empty and null texts form one cluster."""
    return jaccard_join.keep_one_per_class(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a marker and update `n_chars`. All rows are kept; those without secrets are unchanged."""
    scanned_docs = secret_scans.scan_secrets(
        docs.select("text", F.struct("*").alias("row"))
    )
    n_chars = F.when(F.size("secrets") > 0, F.length("text")).otherwise(
        col("row.n_chars")
    )
    redacted_row = (
        col("row").withField("text", col("text")).withField("n_chars", n_chars)
    )
    return (
        secret_scans.redact(scanned_docs)
        .select(redacted_row.alias("row"))
        .select("row.*")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a training sequence. Null or empty text yields only the end-of-document token."""
    return queries.packing_plan(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scans", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each output as Parquet in shared scratch storage."""
    docs = tables.read_documents(spark, sf_dir)
    previous_outputs = []
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
        drop_materialized(*previous_outputs)
        previous_outputs = [docs]
    return docs
