"""Small made-up documents with the odd rows that real tables hold."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "harbour lamp over the quiet river and a stone bridge where boats pass slowly under lanterns each night of winter".split()


def prose(n: int, seed: int) -> str:
    """n made-up words, some of which come from no list."""
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) if rng.random() < 0.5 else "".join(rng.choices("aeiourstln", k=rng.randint(2, 9))) for _ in range(n))


def odd_rows() -> list[tuple]:
    """Nulls, empty and white-space texts, repeated rows and ids, and a long text."""
    long = prose(30_000, 7)
    return [
        (1, "a b", "en", "x", 3), (2, "a  \t b", "en", "x", 6), (2, "a  \t b", "en", "x", 6), (2, "A b", None, None, None),
        (3, None, "en", "x", None), (4, "", None, "y", 0), (None, "", "en", "y", 0), (None, None, None, None, None),
        (5, " \n\r\x0b ", "fr", "x", 5), (6, long, "en", "z", len(long)), (7, long + " ", "en", "z", None), (8, "é 𝒳 \u00a0ß", "de", "y", 6),
    ]


def docs(spark: SparkSession, rows: list[tuple], folder: str, name: str = "docs") -> DataFrame:
    """The rows as a stored table in three files, which is what the operators read."""
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/{name}")
    return spark.read.parquet(f"{folder}/{name}")
