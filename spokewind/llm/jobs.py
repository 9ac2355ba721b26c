"""Jobs that run each operator on its full table in a data directory, with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewind.llm import tables
from spokewind.llm.contamination import with_contamination
from spokewind.llm.credentials import STRONG_RULES, WEAK_RULES, with_secrets
from spokewind.llm.language_model import fit_ngram_model, with_log_probability
from spokewind.llm.main_text import with_main_text
from spokewind.llm.mixing import mix_sources, tempered_weights
from spokewind.llm.simhash import with_near_duplicate_groups
from spokewind.llm.substrings import remove_repeated_passages
from spokewind.llm.tokens import with_token_counts
from spokewind.llm.top_k import quantise, top_inner_products
from spokewind.llm.toxicity import THRESHOLD, ToxicityModel, fit_toxicity, with_toxicity
from spokewind.llm.unigrams import count_words, with_unigram_score

TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
MIX_EXPONENT = 0.7


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages and return each document's removed word count and output text hash."""
    deduplicated = remove_repeated_passages(tables.documents(spark, data_dir))
    kept_digest = F.sha2("kept_text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", kept_digest)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets; return counts and a hash of strong matches and all ``spans``.

    A strong span covers the full match, so for an assignment it includes the name.
    """
    strong_names = [rule.name for rule in STRONG_RULES]
    kind_order = F.lit([rule.name for rule in (*STRONG_RULES, *WEAK_RULES)])

    def to_sortable_span(span: Column) -> Column:
        return F.struct(
            F.when(span.kind.isin(strong_names), span.match_start)
            .otherwise(span.start)
            .alias("start"),
            F.array_position(kind_order, span.kind).alias("rank"),
            span.end.alias("end"),
            span.kind.alias("kind"),
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: str | Column) -> Column:
        spans = F.sort_array(F.transform(spans, to_sortable_span))
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    return with_secrets(tables.documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(name)).cast("bigint").alias(f"n_{name}")
            for name in strong_names
        ),
        F.sha2(format_spans(filter_by_kind(*strong_names)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. A third of the labels are ``held_out`` for evaluation."""
    scored = with_toxicity(
        tables.documents(spark, data_dir), toxicity_model(spark, data_dir)
    )
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", _in_fold(1, of=3).alias("held_out"), "score", predicted
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the labels in ``data_dir``, excluding the held-out fold."""
    train_labels = tables.labels(spark, data_dir).filter(~_in_fold(1, of=3))
    return fit_toxicity(tables.documents(spark, data_dir), train_labels)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability and unigram baseline. A seventh are ``held_out``."""
    docs = tables.documents(spark, data_dir).withColumn("held_out", _in_fold(2, of=7))
    train_docs = docs.filter(~F.col("held_out"))
    vocabulary = count_words(train_docs)
    model = fit_ngram_model(train_docs)
    return with_unigram_score(with_log_probability(docs, model), vocabulary).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def nearest_vectors(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the top-k inner products for every 50th embedding, quantised in steps of 1/256."""
    embeddings = tables.embeddings(spark, data_dir)
    vectors = embeddings.select("vec_id", quantise("embedding", 256).alias("vector"))
    return top_inner_products(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k)


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document. The default tokenizer is in ``$TOKENIZER_DIR``."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return with_token_counts(tables.documents(spark, data_dir), path).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all documents in a training order that upweights small sources."""
    docs = tables.documents(spark, data_dir)
    return mix_sources(docs, tempered_weights(docs, MIX_EXPONENT))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a hash of the matched item IDs."""
    overlap = with_contamination(
        tables.documents(spark, data_dir), tables.benchmark(spark, data_dir)
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = with_main_text(tables.pages(spark, data_dir))
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum ID in its near-duplicate group."""
    grouped = with_near_duplicate_groups(tables.documents(spark, data_dir))
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias(
        "fingerprint"
    )
    return grouped.select("doc_id", fingerprint_hex, "component_id")


def _in_fold(fold: int, of: int) -> Column:
    """Check whether ``crc32(doc_id) % of`` equals ``fold``. A null ID belongs to no fold."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )
