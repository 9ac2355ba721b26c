"""Toxicity scoring from weighted lexicon matches, normalised by text length.

Labelled documents extend a small seed lexicon with words and stems that indicate toxicity, in any
language, and with exceptions for harmless words that share those stems. They also calibrate the
logistic curve that converts the normalised weight to a probability.
"""

import heapq
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokewind.llm.lexicon import STEM_WILDCARD, Lexicon, normalise_words
from spokewind.llm.rows import (
    map_text_batches,
    struct_array,
    materialise,
    with_struct_fields,
)
from spokewind.llm.words import slice_by_bytes
from spokewind.operators.ranking import first_per
from spokewind.operators.skew import shuffle_partitions

# Common English insults, each with the assumed probability that a text containing it is toxic.
DEFAULT_TOXIC_TERMS = {
    "asshole*": 0.9,
    "bastard*": 0.7,
    "bitch*": 0.8,
    "dumb": 0.4,
    "fuck*": 0.8,
    "hate you": 0.7,
    "idiot*": 0.8,
    "imbecile*": 0.8,
    "jerk": 0.5,
    "kill yourself": 0.95,
    "loser": 0.6,
    "moron*": 0.8,
    "scum": 0.7,
    "shut up": 0.5,
    "stupid": 0.6,
}
# Phrases in which an otherwise insulting word is harmless.
HARMLESS_PHRASES = (
    "circus clown",
    "clown fish",
    "dumb terminal",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pond scum",
    "soap scum",
    "trash bag*",
    "trash can",
)

THRESHOLD = 0.7
MAX_EXAMPLES = 30_000
MAX_ENTRIES = 20_000

STEM_LENGTHS = (4, 5, 6)
MAX_WORD_LENGTH = 40

# Minimum log-likelihood ratio against the base rate, and minimum precision, for a learnt entry.
MIN_EVIDENCE = 10.0
MIN_PRECISION = 0.6
# Bonus per toxic text with several words of one rare stem, as they seldom co-occur by chance.
VARIED_STEM_EVIDENCE = 2.0
# A word is harmless if it occurs in this many clean texts and its toxic rate is near the base rate.
HARMLESS_TEXTS = 8

# Added to each text's word count, so that a single word cannot dominate a very short text's score.
PADDING_WORDS = 100
# For very short texts, the signal grows logarithmically above this weight.
WEIGHT_SCALE = 0.2
# Candidate exponents for length normalisation. Fitting selects the one with the lowest loss.
LENGTH_POWERS = (1.0, 0.75, 0.5)

# MinHash sketch size. Labelled texts are near-duplicates if their sketches share a hash.
_SKETCH_HASHES = 4


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and its logistic calibration. By default, 0.6 weight per 100 words scores 0.7."""

    lexicon: Lexicon
    intercept: float = -4.0
    slope: float = 3.5
    length_power: float = 1.0


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 and the ``matched`` lexicon entries, using only the text.

    Null and empty texts get the same score as any text without a match.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        word_counts, weight, matched = _match_lexicon(texts, model.lexicon).flatten()
        signal = _length_normalised_signal(
            word_counts.to_numpy(), weight.to_numpy(), model.length_power
        )
        score = _logistic(model.intercept + model.slope * signal)
        return struct_array(score=score, matched=matched)

    return with_struct_fields(
        docs,
        map_text_batches(score_batch, "score double, matched array<string>", "text"),
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, with their columns unchanged."""
    scored = with_toxicity(docs.select("text", F.struct("*").alias("row")), model)
    return scored.filter(F.col("score") < threshold).select("row.*")


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    seed_weights: Mapping[str, float] = DEFAULT_TOXIC_TERMS,
    exceptions: Iterable[str] = HARMLESS_PHRASES,
    max_examples: int = MAX_EXAMPLES,
    max_entries: int = MAX_ENTRIES,
) -> ToxicityModel:
    """Fit a model on the documents whose ``toxic`` value in ``labels`` is 0 or 1.

    Samples at most ``max_examples`` documents by id hash, then adds the ``max_entries`` words and
    stems with the strongest evidence and at most as many exceptions. Null ids and labels are
    ignored, and an id with conflicting labels counts as toxic. If either class has no examples,
    the seed lexicon is used unchanged.
    """
    examples = _training_examples(docs, labels, max_examples)
    base_rate = examples.agg(F.avg("toxic")).first()[0]
    if base_rate in (None, 0, 1):
        return ToxicityModel(Lexicon(seed_weights, exceptions))
    lexicon = _extend_lexicon(
        Lexicon(seed_weights, exceptions), examples, base_rate, max_entries
    )
    schema = "words bigint, weight double, matched array<string>"
    matches = with_struct_fields(
        examples,
        map_text_batches(partial(_match_lexicon, lexicon=lexicon), schema, "text"),
    )
    toxic, word_counts, weight = np.array(
        sorted(matches.select("toxic", "words", "weight").collect())
    ).T
    fits = [
        (
            *_fit_logistic_curve(
                toxic, _length_normalised_signal(word_counts, weight, p)
            ),
            p,
        )
        for p in LENGTH_POWERS
    ]
    return ToxicityModel(lexicon, *min(fits, key=lambda fit: fit[0])[1:])


def _match_lexicon(texts: pa.Array, lexicon: Lexicon) -> pa.StructArray:
    fields = {
        "words": pa.int64(),
        "weight": pa.float64(),
        "matched": pa.list_(pa.string()),
    }
    return pa.array(
        [lexicon.weigh(text) for text in texts.to_pylist()], pa.struct(fields)
    )


def _length_normalised_signal(
    word_counts: np.ndarray, weight: np.ndarray, length_power: float
) -> np.ndarray:
    return np.log1p(
        weight / WEIGHT_SCALE / (1 + word_counts / PADDING_WORDS) ** length_power
    )


def _logistic(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logits))


def _training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample labelled texts and drop near-duplicates, which would inflate their words' evidence."""
    sampled_labels = (
        labels.filter(
            F.col("doc_id").isNotNull() & F.col("toxic").cast("int").isin(0, 1)
        )
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )

    def compute_sketches(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_minhash_sketch(text.split()) for text in texts.to_pylist()],
            pa.list_(pa.int64()),
        )

    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    labelled = docs.select("doc_id", text).join(F.broadcast(sampled_labels), "doc_id")
    unique_docs = first_per(labelled, ["doc_id"], ["text"])
    repartitioned = unique_docs.repartition(shuffle_partitions(docs), "doc_id")
    sketched = materialise(
        repartitioned.withColumn(
            "sketch", map_text_batches(compute_sketches, "array<bigint>", "text")
        )
    )
    hash_window = Window.partitionBy("toxic", "hash").orderBy("doc_id")
    near_duplicates = (
        sketched.select("doc_id", "toxic", F.explode("sketch").alias("hash"))
        .withColumn("place", F.row_number().over(hash_window))
        .filter(F.col("place") > 1)
    )
    deduplicated = sketched.join(F.broadcast(near_duplicates), "doc_id", "anti")
    return materialise(deduplicated.select("toxic", "text"))


def _minhash_sketch(words: list[str]) -> list[int]:
    shingles = zip(*(words[offset:] for offset in range(min(5, len(words)))))
    hashes = set(map(xxhash.xxh3_64_intdigest, map(" ".join, shingles)))
    return [min_hash >> 1 for min_hash in heapq.nsmallest(_SKETCH_HASHES, hashes)]


def _extend_lexicon(
    seed_lexicon: Lexicon, examples: DataFrame, base_rate: float, max_entries: int
) -> Lexicon:
    """Extend the seed lexicon with words and stems learnt from the examples.

    Harmless words are excluded from the stem counts and become exceptions to any stem they match.
    """
    word_counts = _entry_counts(examples, list)
    n_toxic = F.col("toxic")
    n_clean = F.col("texts") - F.col("toxic")
    is_harmless = (n_clean >= HARMLESS_TEXTS) & (
        n_toxic < (base_rate + MIN_PRECISION) / 2 * F.col("texts")
    )
    top_harmless = (
        word_counts.filter(is_harmless)
        .orderBy(n_clean.desc(), "entry")
        .limit(max_entries)
    )
    harmless_words = {row.entry for row in top_harmless.collect()}

    stem_counts = _entry_counts(
        examples, lambda doc_words: _stems(doc_words - harmless_words)
    )
    weights = _estimate_weights(
        word_counts.union(stem_counts), base_rate, seed_lexicon.weights, max_entries
    )
    prefixes = tuple(
        " ".join(normalise_words(e)) for e in weights if e.endswith(STEM_WILDCARD)
    )
    new_exceptions = sorted(
        word for word in harmless_words if word.startswith(prefixes)
    )
    return Lexicon(weights, [*seed_lexicon.exceptions, *new_exceptions])


def _estimate_weights(
    counts: DataFrame,
    base_rate: float,
    seed_weights: Mapping[str, float],
    max_entries: int,
) -> dict[str, float]:
    """Estimate each entry's weight as its smoothed fraction of toxic texts.

    The prior is the entry's seed weight, or else the base rate, and counts as two observations.
    """
    n_toxic = F.col("toxic")
    n_clean = F.col("texts") - F.col("toxic")
    evidence = VARIED_STEM_EVIDENCE * F.greatest(
        F.col("varied") - n_clean, F.lit(0)
    ) + sum(
        F.when(
            observed > 0, observed * F.log(observed / F.col("texts") / expected_rate)
        ).otherwise(0)
        for observed, expected_rate in ((n_toxic, base_rate), (n_clean, 1 - base_rate))
    )
    is_predictive = (evidence >= MIN_EVIDENCE) & (
        n_toxic > max(MIN_PRECISION, base_rate) * F.col("texts")
    )
    top_entries = (
        counts.filter(is_predictive)
        .orderBy(evidence.desc(), "entry")
        .limit(max_entries)
        .collect()
    )

    # Drop stems whose evidence comes mostly from one word, as they would only add false positives.
    max_word_support = Counter()
    for row in (row for row in top_entries if not row.entry.endswith(STEM_WILDCARD)):
        for stem in _stems([row.entry]):
            max_word_support[stem] = max(max_word_support[stem], row.toxic)
    learnt_entries = [
        row for row in top_entries if 4 * max_word_support[row.entry] < 3 * row.toxic
    ]

    seed_by_normalised = {
        " ".join(normalise_words(e)) + STEM_WILDCARD * e.endswith(STEM_WILDCARD): e
        for e in seed_weights
    }
    weights = dict(seed_weights)
    for row in (
        learnt_entries
        + counts.filter(F.col("entry").isin(list(seed_by_normalised))).collect()
    ):
        entry = seed_by_normalised.get(row.entry, row.entry)
        weights[entry] = (row.toxic + 2 * seed_weights.get(entry, base_rate)) / (
            row.texts + 2
        )
    return weights


def _stems(words: Iterable[str]) -> list[str]:
    return [
        word[:n] + STEM_WILDCARD
        for word in words
        for n in STEM_LENGTHS
        if len(word) >= n
    ]


def _entry_counts(
    examples: DataFrame, extract_entries: Callable[[set[str]], list[str]]
) -> DataFrame:
    """Compute each entry's document frequency over all ``texts`` and over ``toxic`` ones.

    ``varied`` counts the toxic texts in which several distinct words map to the entry.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[chunk]
            for batch in batches
            for chunk in slice_by_bytes(batch["text"], 4 << 20)
        ):
            texts, toxic, varied = Counter(), Counter(), Counter()
            for row in rows.to_pylist():
                words = {
                    w
                    for w in set(normalise_words(row["text"]))
                    if len(w) <= MAX_WORD_LENGTH
                }
                entries = Counter(extract_entries(words))
                texts.update(entries.keys())
                if row["toxic"]:
                    toxic.update(entries.keys())
                    varied.update(
                        entry for entry, n_words in entries.items() if n_words > 1
                    )
            columns = {"entry": pa.array(list(texts), pa.string())}
            for name, counts in {
                "texts": texts,
                "toxic": toxic,
                "varied": varied,
            }.items():
                columns[name] = pa.array(
                    [counts.get(entry, 0) for entry in texts], pa.int64()
                )
            yield pa.record_batch(columns)

    return materialise(
        examples.mapInArrow(
            count_partition, "entry string, texts long, toxic long, varied long"
        )
        .groupBy("entry")
        .agg(*(F.sum(name).alias(name) for name in ("texts", "toxic", "varied")))
    )


def _fit_logistic_curve(
    labels: np.ndarray, signal: np.ndarray
) -> tuple[float, float, float]:
    """Fit a logistic regression and return its loss, intercept and slope.

    Uses damped Newton steps with a Gaussian prior centred on the default coefficients.
    """
    prior = np.array([ToxicityModel.intercept, ToxicityModel.slope])
    features = np.column_stack([np.ones_like(signal), signal])
    coefs = prior
    for _ in range(100):
        probs = _logistic(features @ coefs)
        gradient = features.T @ (probs - labels) + coefs - prior
        hessian = (features.T * probs * (1 - probs)) @ features + np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefs = coefs - step / max(1.0, 2 * np.linalg.norm(step))
    loss = np.logaddexp(0, (1 - 2 * labels) * (features @ coefs)).sum()
    return float(loss), float(coefs[0]), float(coefs[1])
