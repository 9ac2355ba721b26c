"""Remove passages that occur more than once in a corpus, using one FM-index per shard.

Querying every shard with every document would be quadratic in the corpus size, so shards are
partitioned by content. Each window's anchor is its minimizer (the minimum hash of its word
n-grams), so identical windows have the same anchor. Documents are split into passages, which are
spans of consecutive windows sharing an anchor, and each passage is only searched in its anchor's
shard. Anchors that occur once cannot be part of a repeat and are filtered out. Each shard indexes
its passages, queries the index with those same passages, and returns the intervals whose matching
statistics reach the window length.

Identical passages are indexed once, with their count. Skewed anchors with many distinct passages,
such as those at the edges of common boilerplate, are split again with one anchor per window.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewind.llm.fm_index import FMIndex
from spokewind.llm.rows import (
    SPANS_TYPE,
    digest,
    map_text_batches,
    struct_array,
    row_key,
    materialise,
    materialise_lookup,
    with_struct_fields,
    join_results,
)
from spokewind.llm.words import (
    WORD_PATTERN,
    ngram_hashes,
    merged,
    slice_by_bytes,
    to_span_array,
    split_words,
    expand_runs,
)
from spokewind.operators.joins import lookup_join
from spokewind.operators.skew import shuffle_partitions

WINDOW_WORDS = 35

# Longer anchors produce fewer chance matches, but split documents into more passages.
ANCHOR_WORDS = 10
PASSAGES_PER_ANCHOR = 1_000


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    anchor_words: int = ANCHOR_WORDS,
    passages_per_anchor: int = PASSAGES_PER_ANCHOR,
) -> DataFrame:
    """Remove every window of words that also occurs elsewhere, in the same or another document.

    Words are split on ASCII whitespace and compared exactly. All occurrences are removed, and
    duplicate rows count as repeats of each other. Adds ``repeats`` (zero-based word offsets, end
    exclusive), ``n_words``, ``n_removed`` and ``kept_text`` (the remaining words joined by single
    spaces). Texts shorter than the window keep all their words. ``anchor_words`` and
    ``passages_per_anchor`` affect only performance.
    """
    text = F.col("text").cast("string")
    texts = docs.select(
        row_key().alias("key"), text, F.lit(1).cast("bigint").alias("copies")
    )
    intervals = _find_repeats(
        texts.filter(text.isNotNull()),
        window_words,
        min(anchor_words, window_words),
        passages_per_anchor,
    )
    repeats = intervals.groupBy("key").agg(
        F.collect_set(F.struct("start", "end")).alias("repeats")
    )
    return_type = (
        f"repeats {SPANS_TYPE}, n_words bigint, n_removed bigint, kept_text string"
    )
    result_struct = map_text_batches(
        _remove_intervals, return_type, "text", F.col("repeats")
    )
    return with_struct_fields(join_results(docs, repeats), result_struct)


def _find_repeats(
    texts: DataFrame, window_words: int, anchor_words: int, max_passages: int
) -> DataFrame:
    """Find repeated intervals in texts, each identified by ``key`` and seen ``copies`` times."""
    candidates = materialise(_candidate_passages(texts, window_words, anchor_words))
    passages = materialise(
        candidates.groupBy("anchor", F.col("passage").alias("key"), "text").agg(
            F.sum("copies").alias("copies")
        )
    )
    skewed_anchors = materialise_lookup(
        passages.groupBy("anchor")
        .count()
        .filter(F.col("count") > max_passages)
        .select("anchor")
    )
    if skewed_anchors.row_count and anchor_words < window_words:
        skewed = lookup_join(passages, skewed_anchors, ["anchor"], "semi").drop(
            "anchor"
        )
        non_skewed = lookup_join(passages, skewed_anchors, ["anchor"], "anti")
        repeats = _search_passages(non_skewed, window_words).union(
            _find_repeats(skewed, window_words, window_words, max_passages)
        )
    else:
        repeats = _search_passages(passages, window_words)

    repeats_by_passage = materialise_lookup(repeats.withColumnRenamed("key", "passage"))
    joined = lookup_join(
        candidates.select("key", "first", "passage"), repeats_by_passage, ["passage"]
    )
    return joined.select(
        "key", *((F.col("first") + F.col(c)).alias(c) for c in ("start", "end"))
    )


def _candidate_passages(
    texts: DataFrame, window_words: int, anchor_words: int
) -> DataFrame:
    """Return the passages whose anchor occurs more than once.

    Each row includes the ``text``, its digest (``passage``) and its word offset (``first``).
    """

    def find_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"]):
                row_idx, span_cols = _anchor_spans(
                    batch["text"][chunk], window_words, anchor_words
                )
                doc_cols = {
                    name: batch[name][chunk].take(row_idx) for name in ("key", "copies")
                }
                yield pa.record_batch(doc_cols | span_cols)

    schema = "key binary, copies bigint, anchor bigint, first int, length int, recurs boolean"
    spans = materialise(texts.mapInArrow(find_spans, schema))
    occurrences = F.sum(F.col("copies") + F.col("recurs").cast("int"))
    shared_anchors = (
        spans.groupBy("anchor").agg(occurrences.alias("n")).filter(F.col("n") > 1)
    )
    candidate_spans = materialise_lookup(
        lookup_join(
            spans,
            materialise_lookup(shared_anchors.select("anchor")),
            ["anchor"],
            "semi",
        )
        .groupBy("key")
        .agg(F.collect_set(F.struct("first", "length", "anchor")).alias("stretches"))
    )

    def extract_passages(words: Column) -> Column:
        return F.transform(
            F.sort_array("stretches"),
            lambda s: s.withField(
                "text", F.array_join(F.slice(words, s.first + 1, s.length), " ")
            ),
        )

    # Wrap the words in a one-element array so the text is tokenised once, not once per passage.
    words = F.array(F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0))
    return (
        texts.join(candidate_spans.for_join(), "key")
        .select("key", "copies", F.inline(F.transform(words, extract_passages)[0]))
        .withColumn("passage", digest(F.col("text")))
    )


def _anchor_spans(
    texts: pa.Array, window_words: int, anchor_words: int
) -> tuple[np.ndarray, dict]:
    """Return the row index, anchor, word offset and length of each span of same-anchor windows.

    If the anchor ``recurs`` within a span, it may contain a repeat even if no other span shares it.
    """
    words = split_words(texts)
    ngrams_per_window = window_words - anchor_words + 1
    min_hashes, min_idx = _sliding_minimum(
        ngram_hashes(words.hashes(), anchor_words), ngrams_per_window
    )

    row_idx, offsets = expand_runs(np.maximum(words.counts - window_words + 1, 0))
    window_starts = words.bounds[row_idx] + offsets
    anchors = min_hashes[window_starts]
    run_starts = np.flatnonzero((offsets == 0) | (anchors != np.roll(anchors, 1)))
    # Periodic text has the same anchor throughout, so split long runs to bound the passage length.
    run_idx, chunk_idx = expand_runs(
        -(-np.diff(run_starts, append=len(row_idx)) // ngrams_per_window)
    )
    span_starts = run_starts[run_idx] + chunk_idx * ngrams_per_window
    sizes = np.diff(span_starts, append=len(row_idx))
    return row_idx[span_starts], {
        "anchor": anchors[span_starts].view(np.int64),
        "first": offsets[span_starts].astype(np.int32),
        "length": (sizes + window_words - 1).astype(np.int32),
        "recurs": min_idx[window_starts[span_starts]]
        != min_idx[window_starts[span_starts] + sizes - 1],
    }


def _sliding_minimum(values: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum of each window of ``width`` values and the index where it first occurs."""
    indices = np.arange(len(values), dtype=np.int32)
    covered = 1
    while step := min(covered, width - covered):
        indices = np.where(
            values[step:] < values[:-step], indices[step:], indices[:-step]
        )
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values, indices


def _search_passages(passages: DataFrame, window_words: int) -> DataFrame:
    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _repeated_intervals(shard, window_words)
            for shard in _rebatch_by_anchor(batches)
        )

    partitioned = passages.repartition(shuffle_partitions(passages), "anchor")
    sorted_passages = partitioned.sortWithinPartitions("anchor")
    return sorted_passages.mapInArrow(search_shards, "key binary, start int, end int")


def _rebatch_by_anchor(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Realign sorted batches so that all passages with the same anchor are in one batch."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        anchors = combined["anchor"].to_numpy()
        split_idx = int(np.searchsorted(anchors, anchors[-1]))
        pending = [combined[split_idx:]]
        if split_idx:
            yield combined[:split_idx]
    yield from pending


def _repeated_intervals(shard: pa.RecordBatch, window_words: int) -> pa.RecordBatch:
    words = split_words(shard["text"])
    symbols = words.strings().dictionary_encode().indices.to_numpy() + 1
    # A passage always matches itself, which counts as a repeat only if it has multiple copies.
    min_matches = np.where(shard["copies"].to_numpy() > 1, 1, 2)
    lengths = FMIndex(symbols, words.bounds).matching_statistics(
        symbols, words.bounds, min_matches
    )
    match_idx = np.flatnonzero(
        (lengths >= window_words) & (np.append(0, lengths[:-1]) <= lengths)
    )
    row_idx = np.searchsorted(words.bounds, match_idx, "right") - 1
    start = (match_idx - words.bounds[row_idx]).astype(np.int32)
    intervals = {
        "key": shard["key"].take(row_idx),
        "start": start,
        "end": start + lengths[match_idx],
    }
    return pa.record_batch(intervals)


def _remove_intervals(texts: pa.Array, intervals: pa.Array) -> pa.Array:
    repeats = [
        merged((i["start"], i["end"]) for i in row or ())
        for row in intervals.to_pylist()
    ]
    word_counts = []
    removed_counts = []
    kept_texts = []
    for raw, spans in zip(texts.cast(pa.binary()).to_pylist(), repeats):
        words = raw.split()
        word_counts.append(len(words))
        for start, end in reversed(spans):
            del words[start:end]
        removed_counts.append(word_counts[-1] - len(words))
        kept_texts.append(b" ".join(words))
    return struct_array(
        repeats=to_span_array(repeats),
        n_words=pa.array(word_counts, pa.int64()),
        n_removed=pa.array(removed_counts, pa.int64()),
        kept_text=pa.array(kept_texts, pa.binary()).view(pa.string()),
    )
