"""Unigram model with add-one smoothing over exact counts, the baseline for n-gram models."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewind.llm.rows import (
    map_text_batches,
    struct_array,
    row_key,
    materialise,
    materialise_lookup,
    join_results,
)
from spokewind.llm.words import (
    group_into_lists,
    slice_by_bytes,
    split_words,
    expand_runs,
)
from spokewind.operators.joins import SizedFrame, lookup_join

# Broadcast the most frequent words, which would otherwise be hot keys in the join.
COMMON_WORDS = 200_000
COMMON_WORD_BYTES = 32

# Bytes of text that a task aggregates at a time.
_BLOCK_BYTES = 8 << 20


@dataclass(frozen=True)
class Vocabulary:
    """The ``count`` of each ``word`` in a corpus, plus the total numbers of texts and words."""

    counts: SizedFrame
    texts: int
    words: int


def count_words(docs: DataFrame) -> Vocabulary:
    """Count all words, splitting on ASCII whitespace and lowercasing only A-Z."""

    def count_partition(batches):
        for batch in batches:
            for block in slice_by_bytes(batch["text"], _BLOCK_BYTES):
                texts = batch["text"][block].fill_null("")
                words = [
                    split_words(texts[chunk], lower=True).strings()
                    for chunk in slice_by_bytes(texts)
                ]
                block_counts = pa.chunked_array(words).value_counts()
                yield pa.record_batch(block_counts.flatten(), ["word", "count"])

    texts = docs.select(F.col("text").cast("string"))
    partial_counts = texts.mapInArrow(count_partition, "word binary, count bigint")
    counts = materialise_lookup(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    return Vocabulary(
        counts, docs.count(), counts.rows.agg(F.sum("count")).first()[0] or 0
    )


def with_unigram_score(
    docs: DataFrame, vocabulary: Vocabulary, common_words: int = COMMON_WORDS
) -> DataFrame:
    """Add ``base_score``, the sum of ``log10((c + 1) / (N + V + 1))`` over words and an end token.

    ``c`` is the token's training count, ``V`` the number of distinct training tokens and ``N`` their
    total count, which is added as ``train_tokens``. Also adds ``n_tokens``, the text's token count,
    and ``n_known``, the number of those tokens with ``c > 0``.
    """
    scored = _score_common_words(docs, vocabulary, common_words)
    partial_scores = materialise(scored.dropDuplicates(["key"]))
    rare_words = partial_scores.select("key", F.explode("rare").alias("word"))
    rare_counts = lookup_join(rare_words, vocabulary.counts, ["word"])
    sums = (
        partial_scores.drop("rare")
        .union(
            rare_counts.select("key", F.lit(0), F.lit(1), F.log10(F.col("count") + 1))
        )
        .groupBy("key")
        .agg(*(F.sum(name).alias(name) for name in ("words", "known", "logs")))
    )
    train_tokens = vocabulary.words + vocabulary.texts
    has_end_token = int(vocabulary.texts > 0)
    log_denominator = float(
        np.log10(train_tokens + vocabulary.counts.row_count + has_end_token + 1)
    )
    log_numerator = F.col("logs") + float(np.log10(vocabulary.texts + 1))
    scores = sums.select(
        "key",
        (F.col("words") + 1).alias("n_tokens"),
        (F.col("known") + has_end_token).alias("n_known"),
        F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        (log_numerator - (F.col("words") + 1) * log_denominator).alias("base_score"),
    )
    return join_results(docs, scores)


def _score_common_words(
    docs: DataFrame, vocabulary: Vocabulary, limit: int
) -> DataFrame:
    broadcast_counts = docs.sparkSession.sparkContext.broadcast(
        _common_words(vocabulary, limit)
    )

    def score_batch(texts: pa.Array) -> pa.Array:
        words = split_words(texts, lower=True)
        get_count = broadcast_counts.value.get
        encoded = words.strings().dictionary_encode()
        distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        counts = np.array([get_count(word, 0) for word in distinct_words])[
            encoded.indices.to_numpy()
        ]
        text_idx = expand_runs(words.counts)[0]
        is_rare = counts == 0
        return struct_array(
            words=words.counts,
            known=np.bincount(text_idx[~is_rare], minlength=len(texts)),
            logs=np.bincount(text_idx, np.log10(counts + 1), len(texts)).astype(float),
            rare=group_into_lists(
                text_idx[is_rare], len(texts), words.strings().filter(is_rare)
            ),
        )

    schema = "words bigint, known bigint, logs double, rare array<binary>"
    scored = docs.select(
        row_key().alias("key"),
        map_text_batches(score_batch, schema, "text").alias("sums"),
    )
    return scored.select("key", "sums.*")


def _common_words(vocabulary: Vocabulary, limit: int) -> dict[bytes, int]:
    """Return counts for at most ``limit`` short words, using a power-of-two minimum frequency."""
    short_words = vocabulary.counts.rows.filter(F.length("word") <= COMMON_WORD_BYTES)
    bit_length = F.length(F.bin("count"))
    histogram = dict(short_words.groupBy(bit_length).count().collect())
    top_buckets = [
        bucket
        for bucket in histogram
        if sum(histogram[b] for b in histogram if b >= bucket) <= limit
    ]
    return dict(
        zip(
            *short_words.filter(bit_length.isin(top_buckets))
            .toArrow()
            .to_pydict()
            .values()
        )
    )
