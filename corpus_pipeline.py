"""Training corpus pipeline: filter, deduplicate, decontaminate, redact and mix raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing the
labels and the benchmark. Every stage except the last preserves its input columns, including extra
ones. Null and empty texts are treated as clean and as near-duplicates of one another. Empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewind.llm import tables
from spokewind.llm.contamination import drop_contaminated
from spokewind.llm.credentials import redact_secrets
from spokewind.llm.jobs import MIX_EXPONENT, toxicity_model
from spokewind.llm.mixing import mix_sources, tempered_weights
from spokewind.llm.rows import unused_column_name, materialise
from spokewind.llm.simhash import drop_near_duplicates
from spokewind.llm.toxicity import drop_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled data in ``sf_dir``."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near-duplicates, keeping the row with the lowest id in each group."""
    return drop_near_duplicates(docs)


def without_benchmark_overlap(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps with the benchmark."""
    return drop_contaminated(docs, tables.benchmark(spark, sf_dir))


def with_secrets_redacted(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace credentials with a placeholder and update ``n_chars``. No rows are dropped."""
    original_length_col = unused_column_name(docs, "length")
    redacted = redact_secrets(docs.withColumn(original_length_col, F.length("text")))
    length_changed = F.length("text") != F.col(original_length_col)
    n_chars = F.when(length_changed, F.length("text")).otherwise(F.col("n_chars"))
    return redacted.withColumn("n_chars", n_chars).drop(original_length_col)


def in_training_order(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document a ``position``, oversampling small sources to their target weight."""
    return mix_sources(docs, tempered_weights(docs, MIX_EXPONENT))


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_overlap),
    ("secrets", with_secrets_redacted),
    ("mixing", in_training_order),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each result as Parquet."""
    docs = tables.documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs
