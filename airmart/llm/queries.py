"""Queries that run each operator on a full input table with default parameters.

Large outputs, such as token ids and formatted chats, are reported as counts and digests so that runs can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from airmart.llm import (
    byte_pairs,
    chat,
    extraction,
    jaccard_join,
    neighbours,
    packing,
    quality_classifier,
    quality_rules,
    secret_scans,
    tables,
    toxicity,
)
from airmart.llm.chunks import TOKEN_ID_DTYPE, resolve_tokenizer_path
from airmart.llm.labels import is_held_out, get_training_labels
from airmart.llm.vector_index import build_index

PACKING_TOKENIZER = "byte_bpe_50k.json"
BYTE_PAIR_RANKS = "byte_bpe_50k.tiktoken"
QUERY_ID_DIVISOR = 50


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extraction.extract_page_texts(tables.read_pages(spark, data_dir))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count, using 5-word shingles and a Jaccard threshold of 0.8."""
    return jaccard_join.cluster_near_duplicates(tables.read_documents(spark, data_dir))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's regex finding counts by kind, a digest of those findings, and the spans of all kinds."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return secret_scans.scan_secrets(tables.read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scans.PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*secret_scans.PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether its label was held out from training."""
    scored = toxicity.score(
        tables.read_documents(spark, data_dir), toxicity_model(spark, data_dir)
    )
    return _select_predictions(scored, toxicity.THRESHOLD)


def chat_digests(events: DataFrame) -> DataFrame:
    """Render the conversations in an event log, then return counts and digests parsed from the text and loss mask."""
    parsed = chat.parse_rendered(
        chat.render_conversations(chat.reconstruct_messages(events))
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest embeddings for each id divisible by 50, with recall measured against brute force."""
    embeddings = tables.read_embeddings(spark, data_dir)
    result = neighbours.search(
        build_index(embeddings),
        embeddings.filter(col("vec_id") % QUERY_ID_DIVISOR == 0),
    )
    return result.neighbours.withColumn("measured_recall", F.lit(result.recall))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return the sequence and offset of each piece."""
    return packing_plan(tables.read_documents(spark, data_dir))


def quality_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, whether it is too short or repetitive, and whether it is kept."""
    return quality_rules.apply_quality_rules(
        tables.read_documents(spark, data_dir)
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("broken_rules", F.lit(["too_short", "repetitive"])).alias(
            "base_failed"
        ),
        "kept",
        "host_failure_rate",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality and flag whether its label was held out from training."""
    scored = quality_classifier.score(
        tables.read_documents(spark, data_dir), quality_model(spark, data_dir)
    )
    return _select_predictions(scored, quality_classifier.THRESHOLD)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    vocabulary = byte_pairs.Vocabulary.read(resolve_tokenizer_path(BYTE_PAIR_RANKS))
    return byte_pairs.encode_and_decode(
        tables.read_documents(spark, data_dir), vocabulary
    ).select(
        "doc_id",
        (F.length("ids") / TOKEN_ID_DTYPE.itemsize).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_model(
    spark: SparkSession, data_dir: str
) -> quality_classifier.QualityModel:
    """Fit the quality classifier on the labelled documents that are not held out."""
    training_labels = get_training_labels(tables.labels(spark, data_dir), "quality")
    return quality_classifier.fit(
        tables.read_documents(spark, data_dir), training_labels
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Fit the toxicity classifier on the labelled documents that are not held out."""
    return toxicity.fit(
        tables.read_documents(spark, data_dir),
        get_training_labels(tables.labels(spark, data_dir), "toxic"),
    )


def packing_plan(docs: DataFrame) -> DataFrame:
    """Pack documents, replacing each piece's token ids with a checksum."""
    pieces = packing.tokenize_and_split(docs, resolve_tokenizer_path(PACKING_TOKENIZER))
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def _select_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )
