"""An n-gram language model that stores its counts in a log-frequency Bloom filter.

Text is tokenised on ASCII whitespace with A-Z lowercased, then followed by one end token, which
also serves as the history of the first word. Every n-gram in the training texts is counted. Tasks
pre-aggregate and shuffle packed counts to the filter's shards, so a frequent n-gram costs only one
entry per task. The number of shards scales with the corpus.

Probabilities are interpolated: each order's weight grows with the count of its history, and
unigrams use add-one smoothing.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewind.llm.bloom import (
    LogFrequencyFilter,
    dequantise_counts,
    build_shard,
    assign_shards,
)
from spokewind.llm.rows import map_text_batches, row_key, materialise, join_results
from spokewind.llm.words import (
    ODD_MULTIPLIER,
    splitmix64,
    slice_by_bytes,
    split_words,
    run_offsets,
    expand_runs,
)
from spokewind.operators.skew import shuffle_partitions

ORDER = 2
BROADCAST_BYTES = 128 << 20

# The maximum interpolation weight of an order, and the history count at which it gets half of that.
MAX_INTERPOLATION_WEIGHT = 0.6
HALF_WEIGHT_COUNT = 50

# Bytes of text per shard, and per block that a task counts or looks up at a time.
TEXT_BYTES_PER_SHARD = 4 << 20
TEXT_BYTES_PER_BLOCK = 4 << 20

# A key is a hash with the n-gram's order in its lowest bits.
_ORDER_BITS = np.uint64(7)
_END_TOKEN_HASH = np.uint64(0xE0D0E0D0E0D0E0D1)


@dataclass(frozen=True)
class NgramModel:
    """A fitted model: the filter table (``shard``, ``cells``) and the training corpus totals."""

    table: DataFrame
    shards: int
    order: int
    size_bytes: int
    tokens: int
    distinct_tokens: int


def fit_ngram_model(docs: DataFrame, order: int = ORDER) -> NgramModel:
    """Count the n-grams in all texts, including duplicates. A null text counts as one end token."""
    if not 1 <= order <= _ORDER_BITS:
        raise ValueError(f"the order must be from 1 to {_ORDER_BITS}")
    estimated_shards = math.ceil(
        _text_bytes(docs) * max(order - 1, 1) / TEXT_BYTES_PER_SHARD
    )
    num_shards = max(estimated_shards, 1)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"], TEXT_BYTES_PER_BLOCK):
                block = batch["text"][chunk].fill_null("")
                keys, counts = np.unique(
                    _valid_ngram_keys(block, order), return_counts=True
                )
                yield _group_by_shard(num_shards, keys, counts=counts.astype(np.uint32))

    def aggregate_shard(
        key: tuple[pa.Scalar, ...], partial_counts: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        keys, counts = np.zeros(0, np.uint64), np.zeros(0)
        for batch in partial_counts:
            keys, inverse = np.unique(
                np.append(keys, _unpack_runs(batch["keys"])), return_inverse=True
            )
            counts = np.bincount(
                inverse, np.append(counts, _unpack_runs(batch["counts"], np.uint32))
            )
        unigram_counts = counts[keys & _ORDER_BITS == 1]
        cells = build_shard(keys, counts).tobytes()
        totals = {
            "size": len(cells),
            "tokens": int(unigram_counts.sum()),
            "distinct": len(unigram_counts),
        }
        yield pa.RecordBatch.from_pylist(
            [{"shard": key[0].as_py(), "cells": cells} | totals]
        )

    table = materialise(
        docs.select(F.col("text").cast("string"))
        .mapInArrow(count_ngrams, "shard bigint, keys binary, counts binary")
        .groupBy("shard")
        .applyInArrow(
            aggregate_shard,
            "shard long, cells binary, size long, tokens long, distinct long",
        )
    )
    totals = table.agg(F.sum("size"), F.sum("tokens"), F.sum("distinct")).first()
    return NgramModel(
        table.select("shard", "cells"), num_shards, order, *(n or 0 for n in totals)
    )


def with_log_probability(
    docs: DataFrame, model: NgramModel, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Add ``score``, the log10 probability of the text and its end token; 0 for an empty model.

    A filter of up to ``broadcast_bytes`` is broadcast to avoid a shuffle. A larger one stays
    sharded, and the lookup keys are shuffled to its shards instead. Both give the same scores.
    """
    scorer = _InterpolatedScorer(model.order, model.tokens + model.distinct_tokens + 1)
    if model.size_bytes > broadcast_bytes:
        return join_results(docs, _scores_by_shuffle(docs, model, scorer))
    return docs.withColumn("score", _score_by_broadcast(model, scorer))


@dataclass(frozen=True)
class _InterpolatedScorer:
    order: int
    smoothed_total: int

    def scores(
        self, texts: pa.Array, lookup_levels: Callable[[np.ndarray], np.ndarray]
    ) -> pa.Array:
        """Return each text's log10 probability, using quantised counts from ``lookup_levels``."""

        def lookup_counts(keys: np.ndarray) -> np.ndarray:
            encoded = pa.array(keys).dictionary_encode()
            return dequantise_counts(lookup_levels(encoded.dictionary.to_numpy()))[
                encoded.indices.to_numpy()
            ]

        text_idx, positions, keys = _ngram_keys(texts, self.order)
        counts = lookup_counts(keys[0])
        probs = np.minimum((counts + 1) / self.smoothed_total, 1.0)
        for history_len in range(1, self.order):
            history_counts = np.roll(counts, 1) * (positions >= history_len - 1)
            # An n-gram cannot outnumber its prefix or suffix; capping removes most false positives.
            counts = np.minimum(
                lookup_counts(keys[history_len]), np.minimum(history_counts, counts)
            )
            probs += (
                MAX_INTERPOLATION_WEIGHT
                * (counts - history_counts * probs)
                / (history_counts + HALF_WEIGHT_COUNT)
            )
        return pa.array(
            np.bincount(text_idx, np.log10(probs), len(texts)), pa.float64()
        )


def _score_by_broadcast(model: NgramModel, scorer: _InterpolatedScorer) -> Column:
    # Reserve an empty first cell for shards that have no keys.
    cells = np.zeros(1 + model.size_bytes // 8, np.uint64)
    offset = 1
    starts = np.zeros(model.shards, np.int64)
    sizes = np.ones(model.shards, np.uint64)
    for shard, shard_bytes in model.table.toLocalIterator():
        starts[shard], sizes[shard] = offset, len(shard_bytes) // 8
        offset += len(shard_bytes) // 8
        cells[starts[shard] : offset] = np.frombuffer(shard_bytes, np.uint64)
    broadcast_filter = model.table.sparkSession.sparkContext.broadcast(
        (cells, starts, sizes)
    )

    def score_batch(texts: pa.Array) -> pa.Array:
        # Workers are reused, so release Arrow memory from earlier steps to make room for the filter.
        pa.default_memory_pool().release_unused()
        return scorer.scores(texts, LogFrequencyFilter(*broadcast_filter.value).levels)

    return map_text_batches(score_batch, "double", "text")


def _scores_by_shuffle(
    docs: DataFrame, model: NgramModel, scorer: _InterpolatedScorer
) -> DataFrame:
    """Score texts by shuffling each block's distinct keys to shards, which return a byte per key."""
    num_shards, order = model.shards, model.order
    num_blocks = max(
        math.ceil(_text_bytes(docs) / TEXT_BYTES_PER_BLOCK), shuffle_partitions(docs)
    )
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    keyed = docs.select(row_key().alias("key"), text)
    blocks = keyed.withColumn(
        "block", F.pmod(F.xxhash64("key"), F.lit(num_blocks))
    ).groupBy("block")

    def build_requests(block: pa.Table) -> pa.Table:
        requests = _group_by_shard(
            num_shards, _distinct_keys(block["text"].combine_chunks(), order)
        )
        return pa.table(requests).append_column(
            "block", pa.repeat(block["block"][0], len(requests))
        )

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        block_texts = block["text"].combine_chunks()
        lookup_keys = _distinct_keys(block_texts, order)
        levels = _unpack_runs(responses.sort_by("shard")["levels"], np.uint8)
        scores = scorer.scores(
            block_texts, lambda keys: levels[np.searchsorted(lookup_keys, keys)]
        )
        return pa.table({"key": block["key"], "score": scores})

    lookup_results = (
        blocks.applyInArrow(build_requests, "shard bigint, keys binary, block bigint")
        .union(model.table.withColumn("block", F.lit(None)))
        .repartition("shard")
        .sortWithinPartitions("shard", "block")
        .mapInArrow(_probe_shards, "shard bigint, levels binary, block bigint")
    )
    cogrouped = blocks.cogroup(materialise(lookup_results).groupBy("block"))
    return cogrouped.applyInArrow(
        score_block, "key binary, score double"
    ).dropDuplicates(["key"])


def _probe_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Look up keys in each shard. Its cells precede the requests, in a row with a null ``block``.

    As the corpus grows, each block has fewer keys per shard. All of a batch's requests for a shard
    are therefore probed together, so the cost scales with the number of keys rather than rows.
    """
    loaded_shard, shard_filter = None, None
    for batch in batches:
        shards, starts, sizes = np.unique(
            batch["shard"], return_index=True, return_counts=True
        )
        for shard, rows in zip(shards, map(batch.slice, starts, sizes)):
            if not rows["block"][0].is_valid:
                cells = _unpack_runs(rows["keys"][:1])
                rows = rows[1:]
                loaded_shard = shard
                shard_filter = LogFrequencyFilter.of_one_shard(cells)
            keys = _unpack_runs(rows["keys"])
            levels = (
                shard_filter.levels(keys)
                if shard == loaded_shard
                else np.zeros(len(keys), np.uint8)
            )
            keys_per_row = pc.binary_length(rows["keys"]).to_numpy() // keys.itemsize
            yield rows.set_column(1, "levels", _pack_runs(levels, keys_per_row))


def _ngram_keys(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return each token's text index, position and, per order, the key of the n-gram it ends."""
    words = split_words(texts, lower=True)
    tokens = np.insert(
        words.hashes() & ~_ORDER_BITS | 1, words.bounds[1:], _END_TOKEN_HASH
    )
    keys = [tokens]
    for length in range(2, order + 1):
        hashes = splitmix64(np.roll(keys[-1], 1) * ODD_MULTIPLIER + tokens)
        keys.append(hashes & ~_ORDER_BITS | length)
    return *expand_runs(words.counts + 1), keys


def _valid_ngram_keys(texts: pa.Array, order: int) -> np.ndarray:
    """Return the keys of all n-grams that start no earlier than the previous text's end token."""
    valid_keys = []
    for chunk in slice_by_bytes(texts):
        _, positions, keys = _ngram_keys(texts[chunk], order)
        valid_keys += [
            order_keys[positions >= history_len - 1]
            for history_len, order_keys in enumerate(keys)
        ]
    return np.concatenate(valid_keys)


def _distinct_keys(texts: pa.Array, order: int) -> np.ndarray:
    """Return the sorted distinct keys, plus a max-value sentinel that keeps searches in bounds."""
    keys = np.sort(np.append(_valid_ngram_keys(texts, order), ~np.uint64(0)))
    return keys[np.append(True, keys[1:] != keys[:-1])]


def _group_by_shard(
    num_shards: int, keys: np.ndarray, **columns: np.ndarray
) -> pa.RecordBatch:
    """Return one row per shard, with its packed slice of the sorted keys and aligned columns."""
    shard, sizes = np.unique(assign_shards(keys, num_shards), return_counts=True)
    arrays = {
        name: _pack_runs(values, sizes)
        for name, values in {"keys": keys, **columns}.items()
    }
    return pa.record_batch({"shard": shard} | arrays)


def _pack_runs(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Pack consecutive slices of the given sizes into one binary value each."""
    offsets = pa.py_buffer((run_offsets(sizes) * values.itemsize).astype(np.int32))
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, offsets, pa.py_buffer(values)]
    )


def _unpack_runs(runs: pa.Array, kind: type = np.uint64) -> np.ndarray:
    return np.frombuffer(b"".join(runs.to_pylist()), kind)


def _text_bytes(docs: DataFrame) -> int:
    row_bytes = F.coalesce(F.octet_length(F.col("text").cast("string")), F.lit(0)) + 8
    return docs.agg(F.sum(row_bytes)).first()[0] or 0
