"""Helpers for building small test corpora. All text is synthetic."""

from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import collect_records

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "one",
    "naïve 😀 文字 \x00 end",
    "long " * 30_000,
]

_SYLLABLES = "ba ko ri mu te shi la no ve du pa ze".split()
# Column names that the operators use internally.
_CONFLICTING_COLUMNS = "score label host words ids row row_key place sketch piece length shard secrets kept vector age".split()


def prose(rng: Random, word_count: int) -> str:
    """Generate sentences of synthetic words, in which short words recur most often."""
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(word_count)
    )
    return " ".join(
        word + rng.choice(["", "", "", "", "", "", ",", "."]) for word in words
    )


def make_documents(
    spark: SparkSession, texts: Iterable[str | None | dict]
) -> DataFrame:
    """Create documents with sequential IDs starting at 0. Pass a dict instead of a text to override any column."""
    overrides = (text if isinstance(text, dict) else {"text": text} for text in texts)
    rows = [
        {
            "doc_id": doc_id,
            "lang": "xx",
            "source": "a",
            "n_chars": len(row.get("text") or ""),
        }
        | row
        for doc_id, row in enumerate(overrides)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, DOCUMENT_SCHEMA)).coalesce(
        2
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names may collide with an operator's internal columns."""
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in _CONFLICTING_COLUMNS
            if name not in df.columns
        }
    )


def collect_by_id(df: DataFrame, value_col: str, key: str = "doc_id") -> dict:
    """Collect the values of `value_col` into a dict keyed by the `key` column."""
    return {
        row[key]: row[value_col] for row in collect_records(df.select(key, value_col))
    }
