"""Helpers for building test documents. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [None, "", " \t\n", "one", "Ünï cödé 駅 😀\x1f\vz"]


def random_text(num_words: int, seed: int, vocabulary: int = 5000) -> str:
    """Generate a text of random words; texts with different seeds share no passages."""
    rng = random.Random(seed)
    word_ids = (rng.randrange(vocabulary) for _ in range(num_words))
    digits_to_letters = str.maketrans("0123456789", "ghjkmnpqrv")
    return " ".join(f"w{word_id}".translate(digits_to_letters) for word_id in word_ids)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of documents with sequential IDs starting at 0."""
    return table(spark, enumerate(texts), "doc_id bigint, text string")


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame with two partitions from the given rows."""
    return spark.createDataFrame(spark.sparkContext.parallelize(list(rows), 2), schema)


def collect_column(df: DataFrame, column: str) -> list:
    """Collect the values of one column, ordered by ``doc_id``."""
    return [row[column] for row in sorted(df.collect(), key=lambda row: row.doc_id)]
