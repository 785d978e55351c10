"""Synthetic documents and helpers for the corpus tests."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "12 + 34 = !?",
    "it's  they'll\n\n 'tis ''s I'M   x\u00a0 y ",
    "a<|endoftext|> <|endoftext|><|endoftext",
    "naïve Ünïcode 日本語のテキスト。 😀👍🏽 e\u0301 \x00\x1c\x85 \ud7ff\U0010ffff",
    "z" * 5000,
]


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi ne su ra ti vo be du"
) -> str:
    """Generate random three-syllable words. Different seeds overlap only by chance."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=3)) for _ in range(num_words)
    )


def make_documents_df(spark, texts, ids=None, /, **columns) -> DataFrame:
    """Build a DataFrame of ``doc_id, text`` and any extra columns. IDs default to 0, 1, 2, ..."""
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    table = pa.table({"doc_id": ids, "text": pa.array(texts, pa.string()), **columns})
    return spark.createDataFrame(table).coalesce(2)


def collect_by_doc_id(df: DataFrame, *columns: str) -> list:
    """Collect one column as values, or several as tuples, sorted by ``doc_id`` with nulls last."""
    table = df.toArrow().sort_by("doc_id")
    values = [table[name].to_pylist() for name in columns]
    return values[0] if len(columns) == 1 else list(zip(*values))
