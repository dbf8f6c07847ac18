"""Readers for the input tables, each stored as `<name>.parquet` in a single directory."""

from pyspark.sql import DataFrame, SparkSession

from airmart.sources.dataset import repartition_for_parsing


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return _read_text_table(spark, f"{data_dir}/documents.parquet")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pages table: `page_id`, `url` and raw `html`."""
    return _read_text_table(spark, f"{data_dir}/pages.parquet")


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `quality` and `toxic` labels (0 or 1), keyed by `doc_id`. Only some documents are labelled."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the conversations table: `conv_id`, `turn`, `role` and `text`."""
    return spark.read.parquet(f"{data_dir}/conversations.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table: `vec_id` and `embedding`."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def _read_text_table(spark: SparkSession, path: str) -> DataFrame:
    return repartition_for_parsing(spark.read.parquet(path), path)
